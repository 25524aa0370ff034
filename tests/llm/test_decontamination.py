import re

import pytest

from dialtide.llm import positional_index
from dialtide.llm.decontamination import benchmark_contamination, find_contamination
from dialtide.llm.positional_index import PositionalIndex, tokenize_for_index
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
)
from tests.support import assert_matches_statement, assert_rows, collect_sorted_rows


def items(spark, *rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def shortest_match(words, start, phrase, slop):
    for length in range(len(phrase), len(phrase) + slop + 1):
        remaining_words = iter(words[start : start + length])
        if words[start] == phrase[0] and all(
            word in remaining_words for word in phrase
        ):
            return length
    return None


def test_tokenizer_splits_on_non_alphanumeric_ascii(spark):
    texts = [
        "",
        *filter(None, EDGE_CASE_TEXTS),
        *(f"{x}Ab{x}{x}É9{x}" for x in map(chr, range(300))),
    ]
    lowercased = (text.encode().lower().decode() for text in texts)
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text) for text in lowercased
    ]
    result_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", tokenize_for_index("text")
    )
    assert_rows(result_df, enumerate(expected))


def test_sample_matches_reference_sql(spark, sample, without_python):
    result_df = benchmark_contamination(spark, sample)
    assert_matches_statement(result_df, sample, "benchmark_contamination")
    assert result_df.filter("contaminated").count() > 0


@pytest.mark.parametrize(("slop", "broadcast_terms"), [(0, 0), (2, 1000)])
def test_search_matches_brute_force(
    spark, tmp_path, monkeypatch, slop, broadcast_terms
):
    monkeypatch.setattr(positional_index, "BROADCAST_TERMS", broadcast_terms)
    words_by_doc = {n: generate_words(n, 3 * n, vocabulary=5) for n in range(25)}
    phrases = dict(
        enumerate(
            [
                *(generate_words(-n, n % 6 + 1, 5) for n in range(1, 19)),
                ["w1", "absent"],
            ]
        )
    )
    docs_df = make_documents_df(
        spark, [(n, " ".join(words)) for n, words in words_by_doc.items()]
    )
    PositionalIndex.build(docs_df, str(tmp_path / "index"))
    result_df = PositionalIndex.open(docs_df, str(tmp_path / "index")).search(
        spark.createDataFrame(phrases.items(), "phrase_id int, words array<string>"),
        slop,
    )
    expected = [
        (doc_id, phrase_id, start, length)
        for doc_id, words in words_by_doc.items()
        for phrase_id, phrase in phrases.items()
        for start in range(len(words))
        if (length := shortest_match(words, start, phrase, slop))
    ]
    assert_rows(result_df.select("doc_id", "phrase_id", "start", "length"), expected)


def test_ngram_matches_short_items_overlap_threshold_and_edge_cases(spark):
    item_words = generate_words(1, 20)
    rows = [
        *make_edge_case_rows(),
        (1, ", ".join(item_words[2:16]).upper()),
        (2, " ".join(item_words[:12])),
        (3, " ".join(item_words[:13] + generate_words(2, 247))),
        (4, " ".join(item_words[:13] + generate_words(3, 248))),
        (5, "Élan vital! élan vital, Élan-VITAL " + " ".join(item_words[7:])),
        (6, " ".join(generate_words(4, 40_000) + item_words)),
        (7, "a nameless item"),
    ]
    benchmark_df = items(
        spark,
        *[(9, " ".join(item_words))] * 2,
        (10, "Élan vital"),
        (11, "?!"),
        (12, None),
        (None, "nameless item"),
    )
    result_df = find_contamination(make_documents_df(spark, rows), benchmark_df)
    assert collect_sorted_rows(result_df.filter("n_hit > 0")) == [
        (1, 14, 14, ["9"], True),
        (3, 260, 13, ["9"], True),
        (4, 261, 13, ["9"], False),
        (5, 19, 17, ["10", "9"], True),
        (6, 40_020, 20, ["9"], False),
        (7, 3, 2, [], True),
    ]
    assert collect_sorted_rows(result_df.filter("doc_id BETWEEN 9000 AND 9002")) == [
        (doc_id, 0, 0, [], False) for doc_id in (9000, 9001, 9002)
    ]
    assert result_df.count() == len(documents(rows))


def test_empty_benchmark_and_empty_corpus(spark):
    result_df = find_contamination(make_documents_df(spark, [(1, "a b")]), items(spark))
    assert collect_sorted_rows(result_df) == [(1, 2, 0, [], False)]
    assert (
        find_contamination(
            make_documents_df(spark, []), items(spark, (1, "a b"))
        ).collect()
        == []
    )
