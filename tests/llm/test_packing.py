import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from dialtide.llm import packing
from dialtide.llm.corpus import read_corpus
from dialtide.llm.encoding import tokenizer_path
from dialtide.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_conversations,
    pack_documents,
    pack_examples,
    packed_documents,
    place,
)
from tests.llm.test_tokens import WORDS, library
from tests.llm.texts import documents, make_documents_df, make_edge_case_rows
from tests.support import collect_sorted_rows


def group_pieces(pieces, key_col, offset_col):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        end_offsets = list(accumulate(piece.length for piece in group))
        assert [piece[offset_col] for piece in group] == [0, *end_offsets[:-1]]
    return groups


def sequences_within(pieces, limits):
    sequences = group_pieces(pieces, "sequence_id", "offset")
    for sequence in sequences.values():
        assert sum(piece.length for piece in sequence) <= limits.tokens
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
        assert len(sequence) <= limits.segments
    return sequences


def ids_of(pieces):
    return np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()


def test_items_with_complementary_demands_share_a_bin():
    demands = np.array([[6, 6, 4, 4], [1, 1, 1, 1], [1, 1, 4, 4]])
    bins, _ = place(demands, np.array([10, 4, 5]))
    assert bins.tolist() == [0, 1, 0, 1]
    with pytest.raises(ValueError, match="exceeds"):
        place(demands, np.array([5, 4, 5]))


def test_sample_is_packed_losslessly_with_high_utilization(spark, sample):
    pieces = packed_documents(spark, sample).collect()
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in collect_sorted_rows(
        read_corpus(spark, sample), "doc_id", "text"
    ):
        token_ids = np.array([*library(WORDS)(text), 1], "<u4")
        assert sum(piece.length for piece in pieces_by_doc[doc_id]) == len(token_ids)
        for piece in pieces_by_doc[doc_id]:
            checksum = zlib.crc32(token_ids[piece.start : piece.start + piece.length])
            assert (piece.doc_tokens, piece.ids_crc32) == (len(token_ids), checksum)
    token_capacity = 2048 * len(sequences_within(pieces, SequenceLimits()))
    assert sum(piece.length for piece in pieces) > 0.99 * token_capacity


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_packs_edge_cases_and_empty_input_regardless_of_row_order(spark, rows):
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=50)
    path = tokenizer_path(WORDS)
    pieces = pack_documents(make_documents_df(spark, rows), path, 1, limits).collect()
    sequences_within(pieces, limits)
    actual = {
        doc_id: ids_of(doc_pieces)
        for doc_id, doc_pieces in group_pieces(pieces, "doc_id", "start").items()
    }
    assert actual == {
        doc_id: [*library(WORDS)(text), 1] for doc_id, text in documents(rows).items()
    }
    repacked_df = pack_documents(
        make_documents_df(spark, rows[::-1]).repartition(5), path, 1, limits
    )
    assert sorted(repacked_df.collect()) == sorted(pieces)


@pytest.mark.parametrize(("doc_id", "variants"), [(1, 1), (1, 600), (None, 600)])
def test_duplicates_and_skewed_ids_are_distributed_across_pools(
    spark, monkeypatch, doc_id, variants
):
    monkeypatch.setattr(packing, "POOL_PIECES", 50)
    rows = [(doc_id, (n % variants).to_bytes(4, "little"), None) for n in range(600)]
    examples_df = spark.createDataFrame(
        rows, "doc_id long, ids binary, loss_mask string"
    )
    # All examples fit in one sequence, so each pool produces exactly one sequence.
    limits = SequenceLimits(segments=len(rows))
    pieces = pack_examples(examples_df, limits).collect()
    assert sorted(ids_of(pieces)) == sorted(n % variants for n in range(600))
    assert max(map(len, sequences_within(pieces, limits).values())) < 100


def test_only_assistant_turns_contribute_to_loss(spark):
    # Synthetic chat turns.
    turns = [
        (1, 1, "assistant", "fine thanks"),
        *[(1, 0, "user", "how are you")] * 2,
        (2, None, None, None),
        (None, 0, "user", "lost"),
    ]
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn int, role string, text string"
    )
    pieces = sorted(pack_conversations(turns_df, tokenizer_path(WORDS), 1).collect())
    assert [(piece.doc_id, piece.loss_mask, piece.loss_tokens) for piece in pieces] == [
        (1, "0000111", 3),
        (2, "0", 0),
    ]
    encode = library(WORDS)
    assert ids_of(pieces[:1]) == [*encode("how are you"), 1, *encode("fine thanks"), 1]


def test_long_conversation_is_split_into_parts(spark):
    # Synthetic chat turns.
    turns = [(1, n, "assistant", f"answer {n}") for n in range(500)]
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn int, role string, text string"
    )
    pieces = sorted(
        pack_conversations(
            turns_df, tokenizer_path(WORDS), 1, part_tokens=100
        ).collect()
    )
    assert max(piece.doc_tokens for piece in pieces) < 110
    assert ids_of(pieces) == [
        token for *_, text in turns for token in [*library(WORDS)(text), 1]
    ]


def test_conversation_sequence_count_is_near_lower_bound(spark, sample):
    limits = SequenceLimits(tokens=2048, segments=8, loss_tokens=1024)
    turns_df = read_corpus(spark, sample, "conversations")
    pieces = pack_conversations(turns_df, tokenizer_path(WORDS), 1, limits).collect()
    assert all(piece.loss_tokens == piece.loss_mask.count("1") for piece in pieces)
    lower_bound = max(
        sum(piece.length for piece in pieces) / limits.tokens,
        sum(piece.loss_tokens for piece in pieces) / limits.loss_tokens,
        len(pieces) / limits.segments,
        sum(2 * piece.loss_tokens > limits.loss_tokens for piece in pieces),
    )
    assert len(sequences_within(pieces, limits)) <= 1.05 * lower_bound + 1


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    rows = [
        (1, np.arange(23, dtype="<u4").tobytes(), None),
        (2, bytes(16), "0110"),
        (3, None, None),
    ]
    examples_df = spark.createDataFrame(
        rows, "doc_id long, ids binary, loss_mask string"
    )
    sequences_df = assemble_sequences(
        pack_examples(examples_df, SequenceLimits(20, 1, 20)), width=20, pad_id=99
    )
    actual = [
        (row.segment_lengths, ids_of([row]), row.loss_mask)
        for row in sequences_df.collect()
    ]
    assert sorted(actual) == [
        ([3], [20, 21, 22] + [99] * 17, "111" + "0" * 17),
        ([4], [0] * 4, "0110"),
        ([20], list(range(20)), "1" * 20),
    ]
