"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

The leading bits of a text's hash select a directory *slot*, which points to a *bucket*: a key range
processed by one task. While any bucket exceeds its capacity, the directory doubles and that bucket
splits. Each task groups its texts by key and compares their bytes, so a hash collision never merges
different texts.

Splitting cannot separate copies of the same text, so a bucket skewed by duplicates is salted across
several tasks (``lane`` is the salt and ``lanes`` the number of salts). Only one representative per
text and salt takes part in the final merge. The corpus is shuffled once, and only built-in
functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from dialtide.llm.corpus import document_texts, read_corpus, collapse_whitespace
from dialtide.operators.joins import lookup_join
from dialtide.session import (
    Materializer,
    materialize_as_table,
    scratch_folder,
    scratch_tables,
    get_shuffle_partitions,
    write_table,
)

# The directory is broadcast, so it is capped at 2 ** MAX_DEPTH slots. Salting handles any overflow.
MAX_DEPTH = 20
BUCKET_BYTES = 128 << 20
_MIN_BUCKET_BYTES = 128 << 10
_BUCKETS_PER_TASK = 4
_KEY_BITS = 63

Hasher = Callable[[Column], Column]


def _with_hash_key(docs_df: DataFrame, hasher: Hasher) -> DataFrame:
    return (
        document_texts(docs_df)
        .withColumn("text", collapse_whitespace("text"))
        .withColumn("key", shiftrightunsigned(hasher(col("text")), 1))
    )


def _directory_slot(depth: int) -> Column:
    return shiftright("key", _KEY_BITS - depth).alias("slot")


def _build_buckets(key_stats_df: DataFrame, depth: int, capacity: int) -> DataFrame:
    """Build one bucket per occupied slot at ``depth``, identified by the first key of its range."""
    return (
        key_stats_df.groupBy(_directory_slot(depth))
        .agg(
            (F.sum("size") - F.max("size") > capacity).alias("overfull"),
            ceil(F.sum("load") / (2 * capacity)).alias("lanes"),
        )
        .withColumn("bucket", shiftleft("slot", _KEY_BITS - depth))
        .withColumn("local_depth", lit(depth))
    )


def _grow_directory(
    hashed_df: DataFrame, bucket_bytes: int, materializer: Materializer
) -> DataFrame:
    """Size the directory for the average bucket, then double it until none overflow or ``MAX_DEPTH``."""
    row_bytes = octet_length("text").cast("long") + 64
    key_stats_df = materializer(
        hashed_df.groupBy("key").agg(
            F.max(row_bytes).alias("size"), F.sum(row_bytes).alias("load")
        )
    )
    total_bytes = key_stats_df.agg(F.sum("size")).first()[0] or 0
    target_bucket_bytes = total_bytes // (
        _BUCKETS_PER_TASK * get_shuffle_partitions(hashed_df.sparkSession)
    )
    capacity = min(bucket_bytes, max(target_bucket_bytes, _MIN_BUCKET_BYTES))

    depth = min((total_bytes // capacity).bit_length(), MAX_DEPTH)
    directory_df = materializer(_build_buckets(key_stats_df, depth, capacity))
    while depth < MAX_DEPTH and not directory_df.filter("overfull").isEmpty():
        depth += 1
        child_slots = array(col("slot") * 2, col("slot") * 2 + 1)
        doubled_df = directory_df.withColumn("slot", explode(child_slots))
        split_df = _build_buckets(key_stats_df, depth, capacity).join(
            doubled_df.filter("overfull"), "slot", "left_semi"
        )
        directory_df = materializer(
            doubled_df.filter(~col("overfull")).unionByName(split_df)
        )
    return directory_df.drop("overfull").withColumn("global_depth", lit(depth))


def _assign_buckets(hashed_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    depth = directory_df.agg(F.max("global_depth")).first()[0] or 0
    slots_df = broadcast(directory_df.select("slot", "bucket", "lanes"))
    return hashed_df.select("*", _directory_slot(depth)).join(slots_df, "slot", "left")


def _build_bucket_entries(bucketed_df: DataFrame) -> DataFrame:
    """Build entries per salted bucket. Only each group's lowest id (``head_id``) stores the text."""
    same_text_window = Window.partitionBy("bucket", "lane", "key", "text")
    return (
        bucketed_df.withColumn("lane", pmod(xxhash64("doc_id"), "lanes"))
        .repartition("bucket", "lane")
        .select(
            "*",
            F.min("doc_id").over(same_text_window).alias("head_id"),
            count("*").over(same_text_window).alias("copies"),
        )
        .select(
            "bucket",
            "key",
            "doc_id",
            "head_id",
            "copies",
            "lanes",
            sha2("text", 256).alias("text_sha256"),
            when(col("doc_id") == col("head_id"), col("text")).alias("text"),
        )
    )


def _merge_salted_groups(representatives_df: DataFrame) -> DataFrame:
    return representatives_df.groupBy("bucket", "key", "text").agg(
        F.min("head_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )


@dataclass(frozen=True)
class HashIndex:
    """A hash directory and one entry per document. Texts are compared with ASCII whitespace collapsed."""

    directory: DataFrame
    entries: DataFrame
    hasher: Hasher = xxhash64

    @classmethod
    def build(
        cls,
        docs_df: DataFrame,
        index_path: str,
        bucket_bytes: int = BUCKET_BYTES,
        hasher: Hasher = xxhash64,
    ) -> "HashIndex":
        """Index the documents at a new ``index_path``. ``hasher`` can be any 64-bit hash function."""
        hashed_df = _with_hash_key(docs_df, hasher)
        with scratch_tables(docs_df.sparkSession) as materializer:
            staged_directory_df = _grow_directory(hashed_df, bucket_bytes, materializer)
            directory_df = write_table(staged_directory_df, f"{index_path}/directory")
        entries_df = _build_bucket_entries(_assign_buckets(hashed_df, directory_df))
        options = {"parquet.block.size": 16 << 20}
        return cls(
            directory_df,
            write_table(entries_df, f"{index_path}/entries", options),
            hasher,
        )

    @classmethod
    def open(
        cls, spark: SparkSession, index_path: str, hasher: Hasher = xxhash64
    ) -> "HashIndex":
        """Load an existing index. ``hasher`` must match the one used to build it."""
        read_parquet = spark.read.parquet
        return cls(
            read_parquet(f"{index_path}/directory"),
            read_parquet(f"{index_path}/entries"),
            hasher,
        )

    def groups(self) -> DataFrame:
        """Return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per indexed document."""
        representatives_df = self.entries.filter(
            (col("lanes") > 1) & col("text").isNotNull()
        )
        merged_df = lookup_join(
            representatives_df,
            _merge_salted_groups(representatives_df),
            ["bucket", "key", "text"],
        )
        keep_id = coalesce("keep_id", "head_id")
        return lookup_join(
            self.entries,
            merged_df.select("head_id", "keep_id", "group_size"),
            "head_id",
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", "copies").alias("group_size"),
            (col("doc_id") == keep_id).alias("kept"),
            "text_sha256",
        )

    def find(self, docs_df: DataFrame) -> DataFrame:
        """Look up the ``keep_id`` of each new document's indexed duplicate, or null if there is none."""
        indexed_df = _merge_salted_groups(self.entries.filter(col("text").isNotNull()))
        probes_df = _assign_buckets(
            _with_hash_key(docs_df, self.hasher), self.directory
        )
        joined_df = lookup_join(
            probes_df, indexed_df, ["bucket", "key", "text"], spread_by="doc_id"
        )
        return joined_df.select("doc_id", "keep_id")


def find_exact_duplicates(
    docs_df: DataFrame, index_path: str | None = None
) -> DataFrame:
    """Return the documents' :meth:`HashIndex.groups`, marking the lowest id in each group as kept.

    Null and empty texts form one group, and whitespace-only texts form another. Long texts are
    never truncated. Empty input yields no rows. See :mod:`dialtide.llm.corpus` for how null or
    duplicate ids and extra columns are handled.
    """
    if index_path is not None:
        return HashIndex.build(docs_df, index_path).groups()
    with scratch_folder(docs_df.sparkSession) as scratch_dir:
        return materialize_as_table(
            HashIndex.build(docs_df, scratch_dir).groups(), "exact-duplicates"
        )


def exact_duplicates(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Map each document to its canonical copy, saving the index to ``target`` if provided."""
    return find_exact_duplicates(read_corpus(spark, source), target)
