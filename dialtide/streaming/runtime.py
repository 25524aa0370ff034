"""Shared streaming utilities: the file source, deduplication and exactly-once table updates."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    current_timestamp,
    lit,
    struct,
)

from dialtide.operators.key_filters import Ranges
from dialtide.session import cached, resolve_hadoop_path
from dialtide.sources.schemas import SCHEMAS, create_empty_df
from dialtide.sources.stored import KeyedTable, StoredTable
from dialtide.sources.tables import table_path

# Maximum source bytes per table in a micro-batch; a batch always includes at least one file.
BATCH_BYTES = 64 << 30

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, source_dir: str, table_name: str, batch_bytes: int
) -> DataFrame:
    """Read a source table as a file stream, recursively and regardless of file age."""
    # A glob pattern lets the table be either a single file or a directory of files.
    glob_pattern = table_path(source_dir, f"{{{table_name}}}")
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(
            maxBytesPerTrigger=batch_bytes,
            maxFileAge="36500d",
            recursiveFileLookup=True,
        )
        .parquet(glob_pattern)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. An aggregation combines
    duplicates before the shuffle; a row is new if all its occurrences share one batch timestamp.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def filter_by_key_ranges(
    df: DataFrame, keys_df: DataFrame, key_col: str, margin: int = 0
) -> DataFrame:
    """Filter ``df`` to the numeric ranges of ``key_col`` in ``keys_df``, widened by ``margin``.

    IDs and time slots increase as data arrives, so the file scan skips most of the history. A
    late-arriving row adds only the range around its own key, rather than everything after it.
    """
    return df.filter(Ranges.of(keys_df, key_col, margin).contain(key_col))


def append_idempotently(
    history_table: StoredTable, batch_df: DataFrame, load_id: int
) -> DataFrame:
    """Append a micro-batch unless an earlier attempt committed it, and return the full history."""
    if history_table.last_load() < load_id:
        history_table.append(batch_df)
    return history_table.read(batch_df.schema)


def increment_counts(
    table: KeyedTable, increments_df: DataFrame, count_cols: Sequence[str]
) -> None:
    """Add ``increments_df`` (one row per key) to the stored ``count_cols`` and upsert the totals.

    The key must include ``day``; only the days present in the increments are read.
    """
    join_key = struct(*table.key).alias("_key")
    totals = {
        name: col(name) + coalesce(col("_stored")[name], lit(0)) for name in count_cols
    }
    with cached(increments_df):
        is_affected_day = col("day").isin(
            increments_df.agg(collect_set("day")).first()[0]
        )
        stored_df = (
            table.read()
            .filter(is_affected_day)
            .select(join_key, struct(*count_cols).alias("_stored"))
        )
        table.merge(
            increments_df.select(join_key, "*")
            .join(stored_df, "_key", "left")
            .withColumns(totals)
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Keep streaming state off-heap in RocksDB, without overriding existing session settings."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def stream_to_table(
    table: KeyedTable | StoredTable,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all available input, applying each micro-batch to ``table`` exactly once.

    ``process_batch`` receives a micro-batch and its 1-based load ID, and must finish by committing
    exactly one load to ``table``. Spark replays the in-flight batch after a restart; the table's
    load count shows whether that batch was already committed.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = f"{table.path}/_stream"
    fs, checkpoint_path = resolve_hadoop_path(spark, checkpoint_dir)
    if table.last_load() and not fs.exists(checkpoint_path):
        raise RuntimeError(f"{table.path} holds rows that did not come from a stream.")

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        load_id = batch_id + 1
        last_load_id = table.last_load()
        if last_load_id not in (load_id - 1, load_id):
            raise RuntimeError(
                f"{table.path} has {last_load_id} loads, but its stream is at batch {load_id}."
            )
        # AQE is off in a stateful stream's session; the union moves the batch to the outer session.
        with cached(
            create_empty_df(spark, batch_df.schema).union(batch_df)
        ) as cached_df:
            # State is only committed once the whole batch is consumed, so do this on replays too.
            cached_df.count()
            if last_load_id < load_id:
                process_batch(cached_df, load_id)

    writer = stream_df.writeStream.foreachBatch(process_batch_once).outputMode("update")
    with _use_rocksdb_state_store(spark):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_dir
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
