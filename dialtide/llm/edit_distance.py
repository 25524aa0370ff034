"""Vectorized edit distance for batches of line pairs, up to a small maximum distance."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dialtide.llm.arrays import splitmix64, run_offsets, text_bytes

# The band of 2 * max_distance + 1 cells must fit into one machine word.
MAX_EDIT_DISTANCE = 30


@dataclass(frozen=True)
class Lines:
    """A batch of non-empty lines, stored as a flat array of code points."""

    characters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Build a batch from an Arrow array of valid UTF-8 strings."""
        utf32_bytes = text_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
        lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        return cls(
            np.frombuffer(utf32_bytes, "<u4"), run_offsets(lengths)[:-1], lengths
        )

    def parities(self) -> np.ndarray:
        """Return a 64-bit character parity signature per line. One edit flips at most two bits."""
        bits = np.uint64(1) << (self.characters & 63).astype(np.uint64)
        return np.bitwise_xor.reduceat(bits, self.starts)

    def projections(self, num_classes: int) -> np.ndarray:
        """For each line and character class, hash the subsequence of characters in that class.

        One edit changes at most two of a line's hashes.
        """
        hashes = np.empty((len(self.starts), num_classes), np.uint64)
        char_hashes = splitmix64(self.characters)
        for class_idx in range(num_classes):
            in_class = self.characters % num_classes == class_idx
            prefix_counts = np.cumsum(in_class) - in_class
            positions = prefix_counts - np.repeat(
                prefix_counts[self.starts], self.lengths
            )
            hashes[:, class_idx] = np.add.reduceat(
                splitmix64(char_hashes + positions.view("u8")) * in_class, self.starts
            )
        return hashes.view(np.int64)

    def distances(
        self, left_idx: np.ndarray, right_idx: np.ndarray, max_distance: int
    ) -> np.ndarray:
        """Return the Levenshtein distance of each pair of lines, capped at ``max_distance + 1``.

        Uses the banded variant of Hyyrö's bit-vector algorithm (2003). For each pair, the bit
        vectors ``vp`` and ``vn`` mark the cells of the current column with a vertical delta of +1
        and -1. The score is tracked along the final cell's diagonal, where it never decreases, so a
        pair terminates early as soon as it exceeds ``max_distance``.
        """
        swap = self.lengths[left_idx] < self.lengths[right_idx]
        longer = np.where(swap, right_idx, left_idx)
        shorter = np.where(swap, left_idx, right_idx)
        length_diff = self.lengths[longer] - self.lengths[shorter]
        result = np.full(len(left_idx), max_distance + 1)

        band_mask = (1 << 2 * max_distance + 1) - 1
        above_first_row_mask = (1 << max_distance) - 1
        pair_idx = np.flatnonzero(length_diff <= max_distance)
        row = self.starts[longer[pair_idx]] - max_distance
        column = self.starts[shorter[pair_idx]]
        end = column + self.lengths[shorter[pair_idx]]
        score = length_diff[pair_idx]
        diagonal_bit = 1 << (score + max_distance)
        vn = np.full(len(pair_idx), above_first_row_mask)
        vp = vn ^ band_mask
        band_offsets = np.arange(2 * max_distance + 1)[:, None]

        while len(pair_idx):
            band_chars = self.characters.take(row + band_offsets, mode="clip")
            match_mask = ((band_chars == self.characters[column]) << band_offsets).sum(
                axis=0
            )
            d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
            hp, hn = vn | ~(d0 | vp), d0 & vp
            vp = (hn | ~(d0 >> 1 | hp)) & band_mask
            vn = d0 >> 1 & hp
            score = score + (d0 & diagonal_bit == 0)
            row = row + 1
            column = column + 1

            is_done = (score > max_distance) | (column == end)
            if is_done.any():
                result[pair_idx[is_done]] = score[is_done]
                state = (pair_idx, row, column, end, score, diagonal_bit, vp, vn)
                pair_idx, row, column, end, score, diagonal_bit, vp, vn = (
                    x[~is_done] for x in state
                )
        return result
