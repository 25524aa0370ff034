from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, create_map, lit, repeat, when

from dialtide.llm.arrays import balanced_slices, is_run_start, splitmix64
from dialtide.llm.corpus import deduplicate_documents, document_texts
from dialtide.llm.shared_keys import make_records, map_shared_keys
from dialtide.llm.tasks import map_batches
from dialtide.llm.tiles import BLOCK_BYTES, make_tiles, tile_pairs
from dialtide.llm.words import Words
from tests.llm.texts import documents, make_documents_df, make_edge_case_rows
from tests.support import collect_sorted_rows


def test_deduplicates_documents_by_id_and_preserves_schema(spark):
    rows = make_edge_case_rows(long_words=10)
    docs_df = make_documents_df(spark, rows).select(
        create_map(lit("a"), lit(1)).alias("a.b"), "*"
    )
    assert dict(collect_sorted_rows(document_texts(docs_df))) == documents(rows)
    assert deduplicate_documents(docs_df).dtypes == docs_df.dtypes
    assert deduplicate_documents(docs_df).count() == len(documents(rows))


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 50)), st.integers(1, 80))
def test_balanced_slices_cover_input_within_size_limit(sizes, limit):
    parts = [sizes[part] for part in balanced_slices(np.array(sizes, int), limit)]
    assert sum(parts, []) == sizes
    assert all(part and sum(part[:-1]) <= limit for part in parts)


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab  \n\x0b", max_size=20), min_size=1), st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, width):
    tokenized = [text.encode().split() for text in texts]
    windows = [
        tuple(words[n : n + width])
        for words in tokenized
        for n in range(len(words) - width + 1)
    ]
    hashes = Words.of(pa.array(["cut off", *texts])[1:]).window_hashes(width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_batches_are_split_by_byte_size_not_row_count(spark):
    text_length = when(col("id") < 10, 50_000).otherwise(10)
    texts_df = spark.range(1000, numPartitions=1).select(
        repeat(lit("x"), text_length).alias("text")
    )
    batch_sizes_df = map_batches(
        texts_df, lambda batch: {"rows": [len(batch)]}, "rows int", "text", 100_000
    )
    row_counts = [row.rows for row in batch_sizes_df.collect()]
    assert sum(row_counts) == 1000 and row_counts[0] == 2 and row_counts[-1] > 100


def test_hot_key_is_not_concentrated_in_one_shard(spark):
    owners_df = spark.range(6000, numPartitions=6).withColumn("text", lit("x" * 10_000))

    def emit_constant_key(batch):
        keys = splitmix64(np.zeros(len(batch), int))
        return make_records(keys, batch["id"].to_numpy(), 0), keys

    def find_duplicate_owners(records):
        duplicate_owners = records["owner"][~is_run_start(records["key"])]
        return {
            "owner": duplicate_owners,
            "load": np.full(len(duplicate_owners), len(records)),
        }

    actual = map_shared_keys(
        owners_df,
        emit_constant_key,
        find_duplicate_owners,
        "owner long, load long",
        10**9,
    ).collect()
    assert {row.owner for row in actual} == set(range(1, 6000))
    assert max(row.load for row in actual) < 600


def test_large_bucket_splits_into_small_tiles_covering_each_pair_once(spark):
    members_df = spark.range(150).select(
        "id",
        (col("id") >= 140).cast("long").alias("bucket"),
        lit(BLOCK_BYTES // 10).alias("size"),
        (col("id") % 4 == 0).alias("probing"),
    )
    tiles = (
        make_tiles(members_df, spark.range(150), "id")
        .toArrow()["members"]
        .combine_chunks()
    )
    ids = tiles.flatten().field("id").to_numpy()
    pair_counts = Counter(
        pair for a, b in tile_pairs(tiles) for pair in zip(ids[a], ids[b])
    )
    assert pair_counts == Counter(
        (a, b)
        for a in range(0, 150, 4)
        for b in range(150)
        if a != b and (a >= 140) == (b >= 140)
    )
    assert tiles.value_lengths().to_numpy().max() < 40
