"""Partitions each bucket's pairwise comparisons into tiles of bounded size, regardless of skew.

The *probing* members of a bucket are compared with all of its members. Both sides are hashed into
blocks of about ``BLOCK_BYTES``, and a tile pairs one block from each side. Tiles are distributed
across all tasks, and their pairs are only materialized as slices of index arrays inside a task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dialtide.llm.arrays import balanced_slices, enumerate_runs, run_offsets, run_sums
from dialtide.llm.tasks import ColumnBatch, map_batches
from dialtide.operators.joins import skew_join

BLOCK_BYTES = 1 << 20
# Per-member overhead added to the text size, which limits a block to about 256 members.
MEMBER_BYTES = 4096
_BLOCKS_AT_ONCE, _PAIRS_AT_ONCE = 16, 50_000


def blocks_needed(size: Column) -> Column:
    """Aggregate member sizes into the number of blocks required, ignoring null sizes."""
    return ceil(F.sum(size.cast("long") + MEMBER_BYTES) / BLOCK_BYTES)


def make_tiles(members: DataFrame, payloads: DataFrame, item: str) -> DataFrame:
    """Return one row per tile with its ``bucket``, ``tile`` id, ``members`` and total ``size``.

    ``members`` has the columns ``bucket``, ``item``, ``size`` and ``probing``. Each tile member
    holds its item's columns from ``payloads``, plus the per-tile flags ``probes`` and ``is_probed``.
    Members are sorted so that tiles are deterministic across task retries.
    """
    size = col("size")
    grid_shapes = (
        members.groupBy("bucket")
        .agg(
            blocks_needed(when(col("probing"), size)).alias("rows"),
            blocks_needed(size).alias("columns"),
            count("*").alias("count"),
        )
        .filter((col("rows") > 0) & (col("count") > 1))
    )
    num_rows = col("rows")
    num_cols = col("columns")
    row_index = pmod(xxhash64(item), num_rows)
    col_index = pmod(xxhash64(item), num_cols)
    row_tiles = sequence(row_index * num_cols, (row_index + 1) * num_cols - 1)
    col_tiles = sequence(col_index, num_rows * num_cols - 1, num_cols)
    tile_ids = when(col("probing"), array_union(row_tiles, col_tiles)).otherwise(
        col_tiles
    )
    member = struct(
        (col("probing") & (expr("tile div columns") == row_index)).alias("probes"),
        (col("tile") % num_cols == col_index).alias("is_probed"),
        *payloads.columns,
    )
    return (
        skew_join(members, grid_shapes, "bucket")
        .join(payloads, item)
        .withColumn("tile", explode(tile_ids))
        .groupBy("bucket", "tile")
        .agg(
            sort_array(collect_list(member)).alias("members"),
            F.sum("size").alias("size"),
        )
    )


def map_tiles(
    tiles: DataFrame, func: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of tiles, balanced by byte size including per-member overhead."""
    sized_tiles = tiles.withColumn(
        "size", col("size") + F.size("members") * MEMBER_BYTES
    )
    return map_batches(sized_tiles, func, schema, "size", _BLOCKS_AT_ONCE * BLOCK_BYTES)


def tile_pairs(tiles: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the tiles' candidate pairs in chunks, as indices into the flattened members."""
    members = tiles.flatten()
    sizes = tiles.value_lengths().to_numpy()
    is_probed = members.field("is_probed").to_numpy(zero_copy_only=False)
    probes = np.flatnonzero(members.field("probes").to_numpy(zero_copy_only=False))
    candidates = np.flatnonzero(is_probed)
    candidates_per_tile = run_sums(is_probed, run_offsets(sizes))
    tile_indices = enumerate_runs(sizes)[0][probes]
    pair_counts = candidates_per_tile[tile_indices]
    candidate_starts = run_offsets(candidates_per_tile)[tile_indices]
    for chunk in balanced_slices(pair_counts, _PAIRS_AT_ONCE):
        probe_indices, offsets = enumerate_runs(pair_counts[chunk])
        left = probes[chunk][probe_indices]
        right = candidates[candidate_starts[chunk][probe_indices] + offsets]
        yield left[left != right], right[left != right]
