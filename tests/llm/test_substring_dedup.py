import pytest
from pyspark.sql.functions import lit

from dialtide.llm import substring_dedup
from dialtide.llm.substring_dedup import (
    compact_paths,
    remove_repeated_spans,
    repeated_passages,
)
from tests.llm.texts import (
    documents,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
)
from tests.support import assert_matches_statement, collect_sorted_rows


def brute_force_substring_dedup(rows, width):
    seen, result = set(), []
    for doc_id, text in documents(rows).items():
        words = text.encode().split()
        windows = [tuple(words[n : n + width]) for n in range(len(words) - width + 1)]
        removed_positions = {
            n + k
            for n, window in enumerate(windows)
            if window in seen
            for k in range(width)
        }
        seen.update(windows)
        remaining_words = [
            word for n, word in enumerate(words) if n not in removed_positions
        ]
        result.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                removed_positions,
                remaining_words,
            )
        )
    return result


def test_repeated_passages_matches_reference_sql(spark, sample):
    assert_matches_statement(
        repeated_passages(spark, sample), sample, "repeated_passages"
    )


@pytest.mark.parametrize(("width", "vocabulary"), [(13, 2), (4, 12)])
def test_matches_brute_force_on_graph_with_branches_and_cycles(
    spark, width, vocabulary
):
    rows = [
        *make_edge_case_rows(),
        *((n, " ".join(generate_words(n, 2 * n, vocabulary))) for n in range(80)),
        *((100 + n, "la " * (20 + n) + f"pause{n} " + "la " * 30) for n in range(20)),
    ]
    actual = []
    for *id_and_counts, spans, text in collect_sorted_rows(
        remove_repeated_spans(make_documents_df(spark, rows), width)
    ):
        removed_positions = {
            start + k for start, length in spans for k in range(length)
        }
        actual.append((*id_and_counts, removed_positions, text.encode().split()))
    assert actual == brute_force_substring_dedup(rows, width)


def test_preserves_repeats_in_first_document_and_whitespace_in_others(spark):
    rows = [(1, "a b c x a b c"), (2, "Title\n\na b\nc  end.\ta b c")]
    assert collect_sorted_rows(
        remove_repeated_spans(make_documents_df(spark, rows), 3),
        "doc_id",
        "spans",
        "text",
    ) == [
        (1, [], "a b c x a b c"),
        (2, [(1, 3), (5, 3)], "Title\n\nend.\t"),
    ]


def test_compact_paths_splits_at_gaps_and_colour_changes(spark):
    colours = {0: 7, 1: 7, 2: 8, 3: 7, 4: 7, 5: 7, 9: 7}
    edges_df = spark.createDataFrame(colours.items(), "source_start int, colour long")
    paths_df = compact_paths(edges_df.withColumn("source_id", lit(1)))
    assert collect_sorted_rows(paths_df, "source_start", "edges") == [
        (0, 2),
        (2, 1),
        (3, 3),
        (9, 1),
    ]


def test_hash_collision_does_not_remove_non_matching_words(spark, monkeypatch):
    original_visits = substring_dedup._visits

    def colliding_visits(texts, width):
        return original_visits(texts.withColumn("text", lit("a b c d")), width)

    monkeypatch.setattr(substring_dedup, "_visits", colliding_visits)
    docs_df = make_documents_df(spark, [(1, "a b c d"), (2, "w x y z"), (3, "a b c d")])
    assert collect_sorted_rows(
        remove_repeated_spans(docs_df, 3), "doc_id", "n_removed"
    ) == [(1, 0), (2, 0), (3, 4)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []
