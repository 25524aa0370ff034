import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from dialtide.llm.exact_dedup import HashIndex, exact_duplicates, find_exact_duplicates
from tests.llm.texts import documents, make_documents_df, make_edge_case_rows
from tests.support import assert_matches_statement, assert_rows, collect_sorted_rows


def brute_force_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in documents(rows).items():
        ids_by_text[re.sub("[ \t-\r]+", " ", text)].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), doc_id == ids[0], sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def test_sample_matches_reference_sql(spark, sample, without_python):
    assert_matches_statement(
        exact_duplicates(spark, sample), sample, "exact_duplicates"
    )


@pytest.mark.parametrize(
    "rows",
    [[], [*make_edge_case_rows(), *enumerate(["a b", "a\t\n b", "a b ", "A b"])]],
)
def test_edge_cases_and_empty_input(spark, rows):
    assert_rows(
        find_exact_duplicates(make_documents_df(spark, rows)),
        brute_force_exact_dedup(rows),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    rows = [(n, f"text {n % 40}") for n in range(120)]
    index = HashIndex.build(
        make_documents_df(spark, rows),
        str(tmp_path),
        500,
        hasher=lambda text: xxhash64(length(text)),
    )
    assert index.entries.select("key").distinct().count() == 2
    assert_rows(index.groups(), brute_force_exact_dedup(rows))


def test_oversized_buckets_are_split_and_hot_keys_are_salted(spark, tmp_path):
    rows = [(n, "copy" if n % 3 == 0 else f"text {n}") for n in range(600)]
    index = HashIndex.build(
        make_documents_df(spark, rows), str(tmp_path), bucket_bytes=1000
    )
    assert_rows(index.groups(), brute_force_exact_dedup(rows))

    slots = index.directory.collect()
    assert len({slot.local_depth for slot in slots}) > 1
    assert all(
        slot.slot >> slot.global_depth - slot.local_depth
        == slot.bucket >> 63 - slot.local_depth
        for slot in slots
    )
    assert index.entries.agg(F.max("copies")).first()[0] < 50


def test_persisted_index_finds_duplicates_in_new_documents(spark, tmp_path):
    HashIndex.build(
        make_documents_df(spark, [(5, "a b"), (3, "a  b"), (4, None)]), str(tmp_path)
    )
    new_docs_df = make_documents_df(spark, [(10, "a\nb"), (11, "a c"), (12, "")])
    result_df = HashIndex.open(spark, str(tmp_path)).find(new_docs_df)
    assert collect_sorted_rows(result_df) == [(10, 3), (11, None), (12, 4)]
