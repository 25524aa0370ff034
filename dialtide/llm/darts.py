"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash", 2020).

Each element has a weight-by-rank region of pseudorandom points (*darts*), which are derived by
hashing and so are the same for every set. A dart *hits* a set if it falls below the set's weight
for that element. Each dart maps to one signature coordinate, which stores its lowest-rank hit. The
probability that two sets match in a coordinate equals their weighted Jaccard similarity.

Regions are divided into unit-weight cells and into rank strips that double in width. Darts are
generated strip by strip until every coordinate has a hit, which takes about ``k log k`` darts for
``k`` coordinates instead of ``k`` hashes per element.
"""

from functools import cache
from itertools import count

import numpy as np

from dialtide.llm.arrays import enumerate_runs, splitmix64

_EMPTY_HASH = np.iinfo(np.uint64).max
_INITIAL_STRIP_SIZE = 0.5


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).view(np.int64) * 2.0**-53


@cache
def _poisson_cdf(mean: float) -> np.ndarray:
    log_ratios = np.log(mean / np.arange(1, mean + 10 * mean**0.5 + 20))
    return np.cumsum(np.exp(np.cumsum(np.append(-mean, log_ratios))))


def dart_minhash_signatures(
    elements: np.ndarray, weights: np.ndarray, set_sizes: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a signature of ``num_hashes`` 64-bit values for each set, one per row.

    ``elements`` and ``weights`` hold the concatenated sets. Elements are hashes and must be unique
    within a set. Time and memory grow with the weights, so they should be counts or close to 1. All
    sets with zero total weight get the same signature.
    """
    element_idx, weight_level = enumerate_runs(np.ceil(weights).astype(np.int64))
    cell_hashes = splitmix64(elements[element_idx] + splitmix64(weight_level))
    cell_weights = np.minimum(weights[element_idx] - weight_level, 1)
    set_idx = enumerate_runs(set_sizes)[0][element_idx]
    all_integer_weights = bool((cell_weights == 1).all())

    signatures = np.full((len(set_sizes), num_hashes), _EMPTY_HASH)
    for strip in count():
        if not len(cell_hashes):
            return splitmix64(signatures)
        area_hashes = splitmix64(cell_hashes + np.uint64(strip))
        dart_counts = np.searchsorted(
            _poisson_cdf(_INITIAL_STRIP_SIZE * 2**strip), _hash_to_uniform(area_hashes)
        )
        cell_idx, dart_idx = enumerate_runs(dart_counts)
        # A dart's high bits give its rank within the strip; its low bits select the coordinate.
        darts = splitmix64(area_hashes[cell_idx] + dart_idx.view(np.uint64))
        if not all_integer_weights:
            is_hit = _hash_to_uniform(splitmix64(darts)) < cell_weights[cell_idx]
            cell_idx, darts = cell_idx[is_hit], darts[is_hit]
        coordinate = (darts & np.uint64(0xFFFFFFFF)).view(np.int64) * num_hashes >> 32
        min_hashes = np.full(signatures.size, _EMPTY_HASH)
        np.minimum.at(min_hashes, set_idx[cell_idx] * num_hashes + coordinate, darts)
        np.copyto(
            signatures,
            min_hashes.reshape(signatures.shape),
            where=signatures == _EMPTY_HASH,
        )

        is_active = (signatures == _EMPTY_HASH).any(axis=1)[set_idx]
        cell_hashes = cell_hashes[is_active]
        cell_weights = cell_weights[is_active]
        set_idx = set_idx[is_active]


def lsh_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and return a signed 64-bit key for each."""
    return signatures.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
