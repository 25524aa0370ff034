import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dialtide.llm import line_dedup
from dialtide.llm.edit_distance import Lines
from dialtide.llm.line_dedup import remove_repeated_lines, repeated_lines
from tests.llm.texts import (
    documents,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
)
from tests.support import collect_sorted_rows


@cache
def levenshtein(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(other):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_line_dedup(rows, max_edits, min_chars):
    def is_near_duplicate(one, other):
        is_comparable = min(len(one), len(other)) >= min_chars
        is_comparable &= abs(len(one) - len(other)) <= max_edits
        return is_comparable and levenshtein(one, other) <= max_edits

    first_occurrences, result = {}, []
    for doc_id, text in documents(rows).items():
        kept_lines, removed_lines = [], []
        for line_no, raw_line in enumerate(text.split("\n")):
            line = raw_line.strip(" \t\v\f\r")
            match = (
                line
                if line in first_occurrences
                else next(
                    (x for x in first_occurrences if is_near_duplicate(x, line)), None
                )
            )
            if match:
                removed_lines.append(
                    (
                        line_no,
                        *first_occurrences[match],
                        match != line and levenshtein(match, line),
                    )
                )
            else:
                kept_lines.append(raw_line)
            if line:
                first_occurrences.setdefault(line, (doc_id, line_no))
        result.append(
            (
                doc_id,
                len(kept_lines) + len(removed_lines),
                len(removed_lines),
                removed_lines,
                "\n".join(kept_lines),
            )
        )
    return result


def add_typos(line, rng, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "🙂"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab🙂", min_size=1, max_size=12), min_size=1),
    st.sampled_from([0, 1, 3, 30]),
)
def test_banded_distances_match_full_levenshtein(texts, max_edits):
    left_idx, right_idx = np.divmod(np.arange(len(texts) ** 2), len(texts))
    actual = Lines.of(pa.array(texts)).distances(left_idx, right_idx, max_edits)
    assert actual.tolist() == [
        min(levenshtein(a, b), max_edits + 1) for a in texts for b in texts
    ]


@pytest.mark.parametrize(("max_edits", "min_chars"), [(1, 2), (2, 30), (3, 12)])
def test_near_duplicate_line_removal_matches_brute_force(
    spark, monkeypatch, max_edits, min_chars
):
    monkeypatch.setattr("dialtide.llm.tiles.BLOCK_BYTES", 20_000)
    rng = random.Random(max_edits)
    base_lines = ["".join(rng.choices("abé ", k=min_chars + n)) for n in range(8)]
    lines = [
        add_typos(rng.choice(base_lines), rng, rng.randrange(6)) for _ in range(240)
    ]
    rows = [*make_edge_case_rows(), *((n, "\n".join(lines[n::60])) for n in range(60))]
    result_df = remove_repeated_lines(
        make_documents_df(spark, rows), max_edits, min_chars
    )
    assert collect_sorted_rows(result_df) == brute_force_line_dedup(
        rows, max_edits, min_chars
    )


def test_common_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    pair_counts = []
    original_make_tiles = line_dedup.make_tiles
    lines = [
        f"Posted by the editors under {rng.randbytes(16).hex()}" for _ in range(3000)
    ]

    def spy_make_tiles(*args):
        tiles_df = original_make_tiles(*args)
        pair_counts.extend(
            size**2 for (size,) in tiles_df.selectExpr("size(members)").collect()
        )
        return tiles_df

    monkeypatch.setattr(line_dedup, "make_tiles", spy_make_tiles)
    cleaned_df = remove_repeated_lines(
        make_documents_df(spark, enumerate([*lines, lines[5][:30] + lines[5][31:-1]]))
    )
    assert collect_sorted_rows(
        cleaned_df.filter("n_removed > 0"), "doc_id", "removed"
    ) == [(3000, [(0, 5, 0, 2)])]
    assert sum(pair_counts) < len(lines) ** 2 / 50


def test_long_lines_are_compared_in_full(spark):
    line = " ".join(generate_words(1, 2000))
    rows = [(1, f"a{line}a"), (2, f"intro\r\n\nb{line}b\r\n\nintro"), (3, f"c{line}cc")]
    assert collect_sorted_rows(
        remove_repeated_lines(make_documents_df(spark, rows)),
        "doc_id",
        "removed",
        "text",
    ) == [
        (1, [], rows[0][1]),
        (2, [(2, 1, 0, 2), (4, 2, 0, 0)], "intro\r\n\n"),
        (3, [], rows[2][1]),
    ]


def test_line_dedup_is_idempotent_on_sample(spark, tiny):
    cleaned_df = repeated_lines(spark, tiny)
    assert cleaned_df.filter("n_removed > 0").count() > 0
    assert remove_repeated_lines(cleaned_df).filter("n_removed > 0").count() == 0


def test_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_max_edits_must_be_less_than_min_chars(spark):
    with pytest.raises(ValueError, match="less than min_chars"):
        remove_repeated_lines(make_documents_df(spark, []), max_edits=3, min_chars=3)
