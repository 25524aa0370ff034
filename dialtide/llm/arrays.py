"""NumPy helpers for ragged arrays, stored as one flat array of consecutive variable-length runs."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with the SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - run_offsets(lengths)[run_idx]


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each run, or zero for an empty run."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    run_start_mask = np.ones(len(columns[0]), bool)
    run_start_mask[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return run_start_mask


def is_duplicated(run_start_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in runs of two or more, given the output of :func:`is_run_start`."""
    return ~(run_start_mask & np.roll(run_start_mask, -1))


def balanced_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Return consecutive slices of similar total size, each within ``max_size`` excluding its last item."""
    offsets = run_offsets(sizes)
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // max_size + 1, endpoint=False
    )
    boundaries = np.unique(
        np.append(np.searchsorted(offsets, target_offsets), len(sizes))
    )
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def runs_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the runs in an Arrow binary array, one value per run, without copying the data."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.LargeListArray.from_arrays(offsets, matrix.ravel())


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)
