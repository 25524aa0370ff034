"""Batch encoding with a public tokenizer, at a fraction of the cost of encoding whole texts.

Texts are split into segments at *safe boundaries*, which no token spans, so a text's token ids are
the concatenation of its segments' ids. Most segments are single words that recur often, so each
distinct segment is tokenized once and repeats are looked up with Arrow. Very long texts are
processed in multiple batches of segments.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dialtide.llm.arrays import (
    balanced_slices,
    runs_to_binary,
    run_offsets,
    run_sums,
    text_bytes,
)

ENCODING_BATCH_BYTES = 6 << 20
# Maximum size of the segments and token ids that a worker caches between batches.
SEGMENT_CACHE_BYTES = 64 << 20
_ENCODE_CALL_BYTES = 32 << 10

# Typical inputs and edge cases used to verify that a tokenizer respects the safe boundaries.
_VALIDATION_TEXTS = [
    "Plain words, and it's 12.50 each.  Two spaces,\nthen\ta tab \n and no end ",
    "  été \u0301x ΟΔΟΣ. ΟΔΟΣ a\u00a0 b▁ c 世界 🙂 a... <s> a  <|endoftext|> b",
    "",
]

EncodeFn = Callable[[list[str]], list[list[int]]]


def tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return a tokenizer file's path in ``folder`` (default ``$TOKENIZER_DIR``). Executors need access."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces after a visible character and commas or periods after a letter.

    Characters in the UTF-8 ranges that contain other whitespace or SentencePiece's space marker are
    treated as not visible. Only ASCII letters count as letters.
    """
    spaces = np.flatnonzero((data[1:] == ord(" ")) & (data[:-1] > ord(" "))) + 1
    second_last, third_last = (
        data.take(spaces - lookback, mode="clip") for lookback in (2, 3)
    )
    is_unsafe = (second_last == 0xC2) | ((third_last >= 0xE1) & (third_last <= 0xE3))
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    prev_lower = data[punctuation - 1] | 0x20
    return np.concatenate(
        [
            spaces[~is_unsafe],
            punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))],
        ]
    )


@dataclass(frozen=True)
class _TokenizerBackend:
    """A loaded tokenizer. ``lead`` is the prefix it implicitly adds to texts but not to segments."""

    encode_texts: EncodeFn
    encode_segments: EncodeFn
    lead: str
    vocabulary: list[str]


def _load_sentencepiece(path: str) -> _TokenizerBackend:
    processor = SentencePieceProcessor(model_file=path)
    encode = partial(processor.encode, num_threads=1)
    # A leading newline never merges into another piece and absorbs the model's dummy prefix space.
    num_prefix_tokens = len(encode("\n"))

    def encode_segments(segments: list[str]) -> list[list[int]]:
        return [
            ids[num_prefix_tokens:]
            for ids in encode(["\n" + segment for segment in segments])
        ]

    prefix = "" if encode(["a"]) == encode_segments(["a"]) else " "
    pieces = [
        processor.id_to_piece(id_).replace("▁", " ") for id_ in range(len(processor))
    ]
    return _TokenizerBackend(encode, encode_segments, prefix, pieces)


def _load_json(path: str) -> _TokenizerBackend:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    tokens = tokenizer.decode_batch([[id_] for id_ in tokenizer.get_vocab().values()])
    return _TokenizerBackend(encode, encode, "", tokens)


def _encode_all(encode_fn: EncodeFn, segments: pa.Array) -> pa.Array:
    chunks = [pa.array([], pa.list_(pa.int32()))]
    for batch_slice in balanced_slices(
        pc.binary_length(segments).to_numpy(), _ENCODE_CALL_BYTES
    ):
        raw_segments = segments[batch_slice].to_numpy(zero_copy_only=False)
        ids = encode_fn([segment.decode(errors="replace") for segment in raw_segments])
        chunks.append(pa.array(ids, chunks[0].type))
    return pa.concat_arrays(chunks)


class _SegmentCache:
    """Cache of token ids by segment. Evicts the least frequently used half when full."""

    def __init__(self, encode_fn: EncodeFn, limit: int):
        self._encode, self._limit = encode_fn, limit
        self._segments = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def ids_of(self, unique_segments: pa.Array) -> pa.Array:
        matches = pc.index_in(self._segments, value_set=unique_segments)
        slots = np.full(len(unique_segments), -1)
        slots[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._segments) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, _encode_all(self._encode, unique_segments.take(misses))]
        )
        self._segments = pa.concat_arrays(
            [self._segments, unique_segments.take(misses)]
        )
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[slots] += 1
        ids = self._ids.take(slots)
        while self._segments.nbytes + self._ids.nbytes > self._limit:
            retained_slots = np.argsort(-self._uses, kind="stable")[
                : len(self._uses) // 2
            ]
            self._segments, self._ids = self._segments.take(
                retained_slots
            ), self._ids.take(retained_slots)
            self._uses = self._uses[retained_slots] // 2
        return ids


class Encoder:
    """Batch encoder that matches the tokenizer's whole-text output, without adding special tokens.

    ``.model`` files are loaded with SentencePiece and all others with Tokenizers. Falls back to
    encoding whole texts if the tokenizer's vocabulary or behaviour violates the safe boundaries.
    """

    def __init__(
        self,
        path: str,
        batch_bytes: int = ENCODING_BATCH_BYTES,
        memo_bytes: int = SEGMENT_CACHE_BYTES,
    ):
        self._library = (
            _load_sentencepiece if path.endswith(".model") else _load_json
        )(path)
        self._memo = _SegmentCache(self._library.encode_segments, memo_bytes)
        self._batch_bytes = batch_bytes
        vocab_bytes = np.frombuffer(
            "\n".join(self._library.vocabulary).encode(), np.uint8
        )
        self.splits_texts = len(find_safe_boundaries(vocab_bytes)) == 0
        validation_ids = self.encode(pa.array(_VALIDATION_TEXTS)).to_pylist()
        self.splits_texts &= validation_ids == self._library.encode_texts(
            _VALIDATION_TEXTS
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text without materializing its full token id sequence."""
        segments, offsets = self._split(texts)
        lengths = [
            ids.value_lengths().to_numpy()[indices]
            for ids, indices in self._batches(segments)
        ]
        return run_sums(np.concatenate([np.zeros(0, np.int32), *lengths]), offsets)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.LargeListArray:
        """Return the token ids of each text, appending ``end_id`` if provided."""
        segments, offsets = self._split(texts)
        chunks = [ids.take(indices) for ids, indices in self._batches(segments)]
        encoded = pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()
        ids = encoded.flatten().to_numpy()
        counts = run_sums(encoded.value_lengths().to_numpy(), offsets)
        if end_id is not None:
            ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
        return pa.LargeListArray.from_arrays(run_offsets(counts), ids)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts and return a flat array of segments with each text's offset into it."""
        data, offsets = text_bytes(texts)
        if not self.splits_texts:
            return runs_to_binary(data, offsets), np.arange(len(offsets))
        if self._library.lead:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], ord(self._library.lead))
            offsets = offsets + run_offsets(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[find_safe_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        return runs_to_binary(data, boundaries), np.searchsorted(boundaries, offsets)

    def _batches(self, segments: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """For each batch, yield the distinct segments' token ids and each segment's dictionary index."""
        for batch_slice in balanced_slices(
            pc.binary_length(segments).to_numpy(), self._batch_bytes
        ):
            dict_array = pc.dictionary_encode(segments[batch_slice])
            if self.splits_texts:
                ids = self._memo.ids_of(dict_array.dictionary)
            else:
                ids = _encode_all(self._library.encode_texts, dict_array.dictionary)
            yield ids, dict_array.indices.to_numpy()


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> Encoder:
    """Return an encoder that is cached per Python worker and reused across tasks."""
    return Encoder(path)
