"""Current-state tables kept in sync with their sources through incremental merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit

from dialtide.operators.changes import diff_by_key
from dialtide.operators.ranking import top_per_key
from dialtide.plans.orders.selections import (
    read_completed_orders,
    get_completed_orders_table,
)
from dialtide.session import cached, make_unique_path
from dialtide.sources.schemas import BIGINT, INT, TEXT, TIME, columns, conform_to_schema
from dialtide.sources.stored import KeyedTable
from dialtide.sources.tables import Source

TICKET_STATES = columns(id=BIGINT, version=INT, status=TEXT, changed_at=TIME)


def refresh_completed_orders(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Sync the completed orders table, partitioned by month, with the source.

    Only inserts, updates and deletes are written. ``load_no`` is the number of the refresh that
    first wrote an order to its month partition.
    """
    table = get_completed_orders_table(
        spark, target or make_unique_path(spark, "completed-orders")
    )
    key_cols = ["id", "month_start_date"]
    value_cols = ["customer_id", "order_id", "vehicle_id"]
    source_df = read_completed_orders(spark, source).select(*key_cols, *value_cols)
    load_no = coalesce("old.load_no", lit(table.last_load() + 1))
    is_deleted = col("new").isNull()
    with cached(
        diff_by_key(table.read(), source_df, key_cols, value_cols)
    ) as changes_df:
        table.merge(
            upserts=changes_df.filter(~is_deleted).select(
                "new.*", load_no.alias("load_no")
            ),
            deletes=changes_df.filter(is_deleted).select("old.*"),
        )
    return table.read()


def merge_ticket_changes(changes: DataFrame, target: str) -> DataFrame:
    """Upsert a batch of ticket changes into the current-state table.

    ``changes`` has the same columns as the table. A stored row is replaced only by a higher
    ``version``, regardless of timestamp, so batches can arrive out of order or be replayed.
    """
    table = KeyedTable(changes.sparkSession, target, TICKET_STATES, ["id"])
    sort_cols = [desc("version"), desc("changed_at"), "status"]
    latest_df = top_per_key(
        conform_to_schema(changes, TICKET_STATES), ["id"], sort_cols, 1, "place"
    )
    target_df = table.read().select("id", col("version").alias("stored_version"))
    should_upsert = col("stored_version").isNull() | (
        col("version") > col("stored_version")
    )
    table.merge(latest_df.join(target_df, "id", "left").filter(should_upsert))
    return table.read()
