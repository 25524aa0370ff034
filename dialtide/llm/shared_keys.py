"""Finds keys shared by multiple owners when there are too many keys to shuffle as individual rows.

A text yields hundreds of keys, nearly all of them unique. As Spark rows they would take several
times the space of the text. Instead, each batch serializes its records into one binary payload per
*shard*, and each shard is small enough to sort in memory.

A hot key may belong to a third of all owners, so its records must be spread across shards. Its
owners within a batch form a group that goes to a salted shard, and only the minimum owner goes to
the key's primary shard. Every owner except the global minimum is therefore grouped with a smaller
one, and a shard receives at most one batch's records for a key, or one record per batch.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dialtide.llm.arrays import is_run_start, is_duplicated, splitmix64
from dialtide.llm.tasks import ColumnBatch, map_batches, map_groups
from dialtide.session import get_shuffle_partitions

RECORDS_PER_SHARD = 1_000_000

# ``detail`` is caller-defined; deduplicating by key and owner keeps the smallest value.
RECORD_DTYPE = np.dtype([("key", "<i8"), ("owner", "<i8"), ("detail", "<i4")])
_PAYLOAD_SCHEMA = "shard long, parcel binary"


def make_records(
    keys: np.ndarray, owners: np.ndarray, details: np.ndarray | int
) -> np.ndarray:
    """Build a structured array from unsigned 64-bit keys and their owners and details."""
    records = np.empty(len(keys), RECORD_DTYPE)
    records["key"], records["owner"], records["detail"] = (
        keys.view(np.int64),
        owners,
        details,
    )
    return records


def _find_min_and_shared_indices(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of each key's minimum record, and of one record per shared key and owner."""
    key_order = np.argsort(records["key"])
    is_repeated = is_duplicated(is_run_start(records["key"][key_order]))
    indices = key_order[is_repeated]
    indices = indices[
        np.lexsort([records[field][indices] for field in ("detail", "owner", "key")])
    ]
    indices = indices[is_run_start(records["key"][indices], records["owner"][indices])]
    is_first = is_run_start(records["key"][indices])
    return (
        np.sort(np.concatenate([key_order[~is_repeated], indices[is_first]])),
        indices[is_duplicated(is_first)],
    )


def _serialize_records(
    records: np.ndarray, indices: np.ndarray, hashes: np.ndarray, num_shards: int
) -> ColumnBatch:
    """Serialize one payload per shard, transposing the bytes to improve shuffle compression."""
    shard_ids = (hashes % np.uint64(num_shards)).astype(np.min_scalar_type(num_shards))
    order = np.argsort(shard_ids, kind="stable")
    record_bytes = (
        records.view(np.uint8)
        .reshape(-1, RECORD_DTYPE.itemsize)
        .take(indices[order], axis=0)
    )
    starts = np.flatnonzero(is_run_start(shard_ids[order]))
    return {
        "shard": shard_ids[order[starts]],
        "parcel": [part.T.tobytes() for part in np.split(record_bytes, starts)[1:]],
    }


def _deserialize_records(payloads: pa.Array) -> np.ndarray:
    parts = [np.frombuffer(payload.as_buffer(), np.uint8) for payload in payloads]
    record_bytes = np.concatenate(
        [part.reshape(RECORD_DTYPE.itemsize, -1).T for part in parts]
    )
    return np.ascontiguousarray(record_bytes).reshape(-1).view(RECORD_DTYPE)


def _build_shard_payloads(
    records: np.ndarray, hashes: np.ndarray, num_shards: int
) -> ColumnBatch:
    min_indices, shared_indices = _find_min_and_shared_indices(records)
    is_first = is_run_start(records["key"][shared_indices])
    salts = splitmix64(records["owner"][shared_indices][is_first])[
        np.cumsum(is_first) - 1
    ]
    hashes = np.concatenate(
        [hashes[min_indices], splitmix64(hashes[shared_indices] + salts)]
    )
    return _serialize_records(
        records, np.concatenate([min_indices, shared_indices]), hashes, num_shards
    )


def _read_shared_records(payloads: pa.Array) -> np.ndarray:
    records = _deserialize_records(payloads)
    return records[_find_min_and_shared_indices(records)[1]]


def _estimate_shard_count(df: DataFrame, expected_records: int) -> int:
    return max(
        get_shuffle_partitions(df.sparkSession), expected_records // RECORDS_PER_SHARD
    )


def map_shared_keys(
    df: DataFrame,
    extract: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    transform: Callable[[np.ndarray], ColumnBatch],
    schema: str,
    expected_records: int,
) -> DataFrame:
    """Apply ``transform`` to the record groups with two or more owners, sorted by key and owner.

    ``df`` must have a ``text`` column. ``extract`` returns the records of a batch and, for each
    record, a hash that selects its key's primary shard. Row order within a partition must be
    deterministic so that a retried task produces the same batches.
    """
    num_shards = _estimate_shard_count(df, expected_records)
    payloads = map_batches(
        df,
        lambda batch: _build_shard_payloads(*extract(batch), num_shards),
        _PAYLOAD_SCHEMA,
    )
    return map_groups(
        payloads,
        "shard",
        lambda shard: transform(_read_shared_records(shard["parcel"])),
        schema,
    )


def _deduplicate_by_key(records: np.ndarray) -> np.ndarray:
    """Return one record per key, setting ``detail`` to 0 for keys that had duplicates."""
    _, first_indices, counts = np.unique(
        records["key"], return_index=True, return_counts=True
    )
    distinct = records[first_indices]
    distinct["detail"][counts > 1] = 0
    return distinct


def sum_unshared_weights(
    df: DataFrame,
    extract: Callable[[pa.RecordBatch], np.ndarray],
    expected_records: int,
) -> DataFrame:
    """Sum the ``weight`` of the keys unique to each ``owner``, omitting owners that have none.

    ``extract`` returns one record per key and owner in a batch, with a positive weight as its
    detail. Each batch is deduplicated by key before the shuffle, so hot keys do not cause skew.
    """
    num_shards = _estimate_shard_count(df, expected_records)

    def shard_by_key(batch: pa.RecordBatch) -> ColumnBatch:
        records = _deduplicate_by_key(extract(batch))
        return _serialize_records(
            records, np.arange(len(records)), splitmix64(records["key"]), num_shards
        )

    def shard_by_owner(shard: pa.RecordBatch) -> ColumnBatch:
        records = _deduplicate_by_key(_deserialize_records(shard["parcel"]))
        unshared_indices = np.flatnonzero(records["detail"])
        return _serialize_records(
            records,
            unshared_indices,
            splitmix64(records["owner"][unshared_indices]),
            num_shards,
        )

    def sum_by_owner(shard: pa.RecordBatch) -> ColumnBatch:
        records = _deserialize_records(shard["parcel"])
        owners, owner_indices = np.unique(records["owner"], return_inverse=True)
        return {
            "owner": owners,
            "weight": np.bincount(owner_indices, records["detail"]).astype(np.int64),
        }

    unshared = map_groups(
        map_batches(df, shard_by_key, _PAYLOAD_SCHEMA),
        "shard",
        shard_by_owner,
        _PAYLOAD_SCHEMA,
    )
    return map_groups(unshared, "shard", sum_by_owner, "owner long, weight long")
