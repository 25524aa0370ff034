"""Test token encoding, counting and storage against the reference tokenizer libraries."""

import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from dialtide.llm.corpus import read_corpus
from dialtide.llm.encoding import Encoder, tokenizer_path
from dialtide.llm.token_counts import count_tokens, document_token_counts
from dialtide.llm.token_store import ParquetLayout, TokenStore, export_token_ids
from tests.llm.texts import (
    documents,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
)
from tests.support import assert_rows, collect_sorted_rows

PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"aZ7.,'!é́Σİ世🙂▁\x00\x1c\x7f\u0085  　\n\t\r   ",
    "'s",
    "the",
    "<s>",
]


@cache
def library(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def forgetful_encoder(name):
    return Encoder(tokenizer_path(name), batch_bytes=40, memo_bytes=2000)


@pytest.mark.parametrize("name", [PIECES, WORDS, BYTES])
@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"])).map("".join)
        | st.text()
    )
)
def test_split_encoding_matches_whole_text_encoding(name, texts):
    encoder = forgetful_encoder(name)
    expected = [library(name)(text) for text in texts]
    sliced_array = pa.array(["cut off", *texts])[1:]
    assert encoder.splits_texts
    assert encoder.encode(sliced_array, end_id=9).to_pylist() == [
        [*ids, 9] for ids in expected
    ]
    assert encoder.count(sliced_array).tolist() == [len(ids) for ids in expected]


def test_texts_are_not_split_when_tokenizer_merges_across_spaces(tmp_path):
    path = str(tmp_path / "phrases.json")
    vocabulary = {"a": 0, " ": 1, "b": 2, "a ": 3, "a b": 4}
    Tokenizer(models.BPE(vocabulary, [("a", " "), ("a ", "b")])).save(path)
    assert Encoder(path).encode(pa.array(["a b b", ""])).to_pylist() == [[4, 1, 2], []]


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_count_tokens_handles_edge_cases_and_empty_input(spark, rows):
    expected = [
        (doc_id, len((text or "").encode()), len(library(PIECES)(text or "")))
        for doc_id, text in rows
    ]
    assert_rows(
        count_tokens(make_documents_df(spark, rows), tokenizer_path(PIECES)), expected
    )


def test_document_token_counts_match_reference_tokenizer(spark, tiny):
    texts = collect_sorted_rows(read_corpus(spark, tiny), "doc_id", "text")
    counts = [(doc_id, len(library(PIECES)(text))) for doc_id, text in texts]
    limit = counts[0][1]
    actual_df = document_token_counts(spark, tiny, limit=limit).drop("n_bytes")
    assert_rows(actual_df, [(doc_id, count, count > limit) for doc_id, count in counts])


def test_export_token_ids_matches_reference_tokenizer(spark, tiny):
    texts = documents(collect_sorted_rows(read_corpus(spark, tiny), "doc_id", "text"))
    token_ids = [np.array([*library(BYTES)(text), 2], "<u4") for text in texts.values()]
    offsets = accumulate(map(len, token_ids), initial=0)
    assert_rows(
        export_token_ids(spark, tiny),
        zip(texts, offsets, map(len, token_ids), map(zlib.crc32, token_ids)),
    )


@pytest.mark.parametrize(
    ("encoding", "in_file"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_store_round_trips_ids_with_requested_parquet_layout(
    spark, tmp_path, encoding, in_file
):
    rows = [
        *make_edge_case_rows(),
        *((n, " ".join(generate_words(n, 300))) for n in range(400)),
    ]
    layout = ParquetLayout(
        encoding, row_group_bytes=16_000, page_bytes=4000, page_documents=4
    )
    store = TokenStore.write(
        make_documents_df(spark, rows), str(tmp_path), tokenizer_path(BYTES), 2, layout
    )
    expected = {
        doc_id: [*library(BYTES)(text), 2] for doc_id, text in documents(rows).items()
    }
    assert dict(collect_sorted_rows(store.documents())) == expected

    all_tokens = [token for ids in expected.values() for token in ids]
    slices = collect_sorted_rows(store.token_range(500, 3000), "start", "token_ids")
    assert (
        slices[0][0] == 500
        and [token for _, ids in slices for token in ids] == all_tokens[500:3000]
    )
    assert store.token_range(len(all_tokens), len(all_tokens) + 5).isEmpty()

    files = [pq.ParquetFile(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(expected)
    assert files[1].num_row_groups > 1
    doc_id_meta, *_, token_ids_meta = (
        files[1].metadata.row_group(0).column(n) for n in range(4)
    )
    assert (
        in_file in token_ids_meta.encodings
        and "DELTA_BINARY_PACKED" in doc_id_meta.encodings
    )
    assert doc_id_meta.has_column_index and token_ids_meta.has_offset_index


def test_store_accepts_empty_input_and_rejects_overwrite(spark, tmp_path):
    write_args = make_documents_df(spark, []), str(tmp_path), tokenizer_path(BYTES), 2
    store = TokenStore.write(*write_args)
    assert store.documents().isEmpty() and store.offsets().isEmpty()
    with pytest.raises(Exception, match="already exists"):
        TokenStore.write(*write_args)
