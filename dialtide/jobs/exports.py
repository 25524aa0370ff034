"""File exports for consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, desc_nulls_first

from dialtide.session import make_unique_path, get_shuffle_partitions
from dialtide.sources.tables import Source, read_table

# Spark pads part file numbers to five digits; beyond that, names no longer sort in numeric order.
MAX_SORTED_FILES = 100_000


def with_file_position(df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number to a Parquet dataset, ordered by file name and row index.

    Row indexes come from file metadata, so the global window processes only one count per file.
    """
    indexed_df = df.select("*", "_metadata.file_name", "_metadata.row_index")
    offset = F.sum("count").over(Window.orderBy("file_name")) - col("count")
    offsets_df = (
        indexed_df.groupBy("file_name")
        .count()
        .select("file_name", offset.alias("earlier"))
    )
    position = col("earlier") + col("row_index") + 1
    return indexed_df.join(offsets_df, "file_name").select(
        *df.columns, position.alias(output_col)
    )


def sorted_order_export(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Export all orders to a new directory, globally sorted, and return their sort positions.

    Rows are sorted by region, pickup time (descending) and id. Null sorts as the largest value, as
    in the order database. ``files`` defaults to the number of shuffle partitions.
    """
    output_dir = target or make_unique_path(spark, "sorted-orders")
    files = files or get_shuffle_partitions(spark)
    if files > MAX_SORTED_FILES:
        raise ValueError(
            f"The names of {files} files would not sort; ask for {MAX_SORTED_FILES}."
        )
    sort_cols = [
        asc_nulls_last("geo_region_id"),
        desc_nulls_first("pickup_time"),
        asc("id"),
    ]
    orders_df = read_table(spark, source, "delivery_orders")
    orders_df.repartitionByRange(files, *sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.parquet(output_dir)
    exported_df = spark.read.schema(orders_df.schema).parquet(output_dir)
    return with_file_position(exported_df, "sort_position").select(
        "id", "geo_region_id", "pickup_time", "sort_position"
    )
