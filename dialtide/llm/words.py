"""Vectorised hashing of words and word n-grams for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from dialtide.llm.arrays import enumerate_runs, splitmix64, run_offsets, run_sums


@dataclass(frozen=True)
class Words:
    """A batch's 64-bit word hashes, flattened in text order, and the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, hashing each distinct word only once."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = pc.dictionary_encode(tokens.flatten())
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        token_ids = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[token_ids]
        counts = run_sums(is_word, run_offsets(tokens.value_lengths().to_numpy()))
        return cls(hashes[token_ids[is_word]], counts)

    def padded_to(self, width: int) -> "Words":
        """Zero-pad texts shorter than ``width`` words so that each yields one window."""
        pad_counts = np.maximum(width - self.counts, 0)
        pad_positions = np.repeat(run_offsets(self.counts)[1:], pad_counts)
        return Words(np.insert(self.hashes, pad_positions, 0), self.counts + pad_counts)

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of sliding windows of ``width`` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def window_hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """Hash every sliding window, in text order. Different seeds give independent hashes."""
        multiplier = splitmix64(np.array([seed]))[0] | np.uint64(1)
        rolling = np.zeros(max(len(self.hashes) - width + 1, 0), np.uint64)
        for shift in range(width):
            rolling *= multiplier
            rolling += self.hashes[shift : shift + len(rolling)]
        text_indices, window_starts = enumerate_runs(self.window_counts(width))
        return splitmix64(
            rolling[run_offsets(self.counts)[text_indices] + window_starts]
        )
