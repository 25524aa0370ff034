"""Line-level deduplication by exact match or small edit distance.

Near duplicates are found with a partition-based similarity join (Li et al., "Pass-Join", 2011).
Each line is split into ``max_edits + 1`` segments, so any near duplicate must contain at least one
segment unchanged. Segments are indexed by content, line length and segment number. Each line then
probes the index with the few substrings that could be a segment of a line of equal or slightly
shorter length. Only lines that share a key are fetched and compared, and each distinct line is
processed once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
)

from dialtide.llm.arrays import as_lists, is_run_start, splitmix64
from dialtide.llm.corpus import document_texts, read_corpus
from dialtide.llm.edit_distance import MAX_EDIT_DISTANCE, Lines
from dialtide.llm.shared_keys import make_records, map_shared_keys
from dialtide.llm.tasks import ColumnBatch, map_batches
from dialtide.llm.tiles import blocks_needed, make_tiles, map_tiles, tile_pairs
from dialtide.operators.joins import anti_join, semi_join, skew_join
from dialtide.operators.key_filters import might_contain
from dialtide.session import Materializer, materialize_as_table, scratch_tables

# Odd base for the rolling substring hash, and its inverse modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)

_MATCHES_SCHEMA = (
    "doc_id long, line_no int, match_doc_id long, match_line_no int, distance int"
)


def _extract_lines(texts: DataFrame) -> DataFrame:
    """Explode texts into trimmed, non-blank lines and hash each line."""
    lines = posexplode(split(make_valid_utf8("text"), "\n")).alias("line_no", "text")
    return (
        texts.select("doc_id", lines)
        .filter(col("text").rlike(r"\S"))
        .withColumn("text", btrim("text", lit(" \t\v\f\r")))
        .withColumn("line", xxhash64("text"))
    )


def enumerate_segment_probes(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length_diff, segment, shift)`` for each substring used to probe the index.

    ``length_diff`` is how much shorter the indexed line is, and ``shift`` is the segment's offset
    from its original position. At least one unchanged segment has no more edits than segments on
    either side of it, which limits the probes to twelve per line for two edits.
    """
    for length_diff in range(max_edits + 1):
        for segment in range(max_edits + 1):
            segments_after = max_edits - segment
            min_shift = max(-segment, length_diff - segments_after)
            max_shift = min(segment, length_diff + segments_after)
            for shift in range(min_shift, max_shift + 1):
                yield length_diff, segment, shift


def _segment_keys(
    batch: pa.RecordBatch, max_edits: int, min_chars: int
) -> tuple[np.ndarray, ...]:
    """Return one key record per line and probe substring, along with the hashes of the keys.

    ``detail`` holds the line length, negated if the substring is one of the line's own segments.
    """
    lines = Lines.of(batch["text"])
    line_hashes = batch["line"].to_numpy()
    num_chars = len(lines.characters)
    powers, inverse_powers = (
        np.full(num_chars, base, np.uint64).cumprod()
        for base in (_HASH_BASE, _HASH_BASE_INVERSE)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(powers * lines.characters)]
    )

    record_chunks = []
    for length_diff, segment, shift in enumerate_segment_probes(max_edits):
        is_eligible = lines.lengths - length_diff >= min_chars
        length, offset = (
            lines.lengths[is_eligible] - length_diff,
            lines.starts[is_eligible] + shift,
        )
        start, stop = (
            offset + length * i // (max_edits + 1) for i in (segment, segment + 1)
        )
        substring_hashes = (prefix_sums[stop] - prefix_sums[start]) * inverse_powers[
            start
        ]
        keys = splitmix64(
            substring_hashes + splitmix64(length * (max_edits + 1) + segment)
        )
        is_own_segment = length_diff == shift == 0
        signed_lengths = lines.lengths[is_eligible] * (-1 if is_own_segment else 1)
        record_chunks.append(
            make_records(keys, line_hashes[is_eligible], signed_lengths)
        )
    records = np.concatenate(record_chunks)
    return records, splitmix64(records["key"])


def _to_bucket_members(records: np.ndarray) -> ColumnBatch:
    return {
        "bucket": records["key"],
        "line": records["owner"],
        "size": np.abs(records["detail"]),
        "probing": records["detail"] < 0,
    }


def _find_earliest_matches(tiles: pa.RecordBatch, max_edits: int) -> ColumnBatch:
    """For each line in the tiles, find the earliest preceding line within ``max_edits`` edits."""
    members = tiles["members"].flatten()
    doc_id, line_no = (members.field(name).to_numpy() for name in ("doc_id", "line_no"))
    lines = Lines.of(members.field("text"))
    parities = lines.parities()
    rank = np.argsort(np.lexsort((line_no, doc_id)))

    match_chunks = [np.zeros((3, 0), np.int64)]
    for a, b in tile_pairs(tiles["members"]):
        is_candidate = np.bitwise_count(parities[a] ^ parities[b]) <= 2 * max_edits
        # Equal-length pairs appear as both (a, b) and (b, a), so keep only one ordering.
        is_candidate &= (lines.lengths[a] != lines.lengths[b]) | (rank[a] < rank[b])
        a, b = a[is_candidate], b[is_candidate]
        later, earlier = np.where(rank[a] < rank[b], [b, a], [a, b])
        matches = np.stack([later, earlier, lines.distances(a, b, max_edits)])
        matches = matches[:, matches[2] <= max_edits]
        matches = matches[:, np.lexsort((rank[matches[1]], matches[0]))]
        match_chunks.append(matches[:, is_run_start(matches[0])])
    later, earlier, distance = np.concatenate(match_chunks, axis=1)
    return {
        "doc_id": doc_id[later],
        "line_no": line_no[later],
        "match_doc_id": doc_id[earlier],
        "match_line_no": line_no[earlier],
        "distance": distance,
    }


def _split_skewed_buckets(
    members: DataFrame, candidate_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Split skewed buckets caused by very frequent segments, such as a common prefix.

    With the alphabet partitioned into ``2 * max_edits + 1`` classes, two near-duplicate lines have
    an identical character subsequence in at least one class. Re-bucketing by these projections
    therefore preserves every match.
    """
    skewed_buckets = members.groupBy("bucket").agg(
        blocks_needed(col("size")).alias("blocks")
    )
    skewed_buckets = skewed_buckets.filter(col("blocks") > 1)
    skewed_members = semi_join(members, skewed_buckets, "bucket")
    projections = map_batches(
        semi_join(candidate_lines, skewed_members, "line"),
        lambda batch: {
            "hashes": as_lists(Lines.of(batch["text"]).projections(2 * max_edits + 1))
        },
        "line long, hashes array<long>",
    )
    rebucketed = (
        skewed_members.join(projections, "line")
        .select("*", posexplode("hashes").alias("number", "hash"))
        .withColumn("bucket", xxhash64("bucket", "number", "hash"))
    )
    return anti_join(members, skewed_buckets, "bucket").unionByName(
        rebucketed.select(*members.columns)
    )


def _find_near_duplicate_lines(
    texts: DataFrame,
    line_count: int,
    max_edits: int,
    min_chars: int,
    store: Materializer,
) -> DataFrame:
    """Return the first occurrence of each line within ``max_edits`` of a different earlier line."""
    members = map_shared_keys(
        _extract_lines(texts.sortWithinPartitions("doc_id")).select("line", "text"),
        lambda batch: _segment_keys(batch, max_edits, min_chars),
        _to_bucket_members,
        "bucket long, line long, size int, probing boolean",
        line_count * len(list(enumerate_segment_probes(max_edits))),
    )
    members = store(members.distinct())
    members = store(semi_join(members, members.filter("probing"), "bucket"))
    # Pass the line hash through explode so Spark cannot inline it into every term of the filter.
    candidate_lines = store(
        _extract_lines(texts)
        .withColumn("line", explode(array("line")))
        .filter(might_contain(members, "line"))
        .groupBy("line", "text")
        .agg(F.min(struct("doc_id", "line_no")).alias("first"))
        .select("line", "text", "first.*")
    )
    tiles = make_tiles(
        store(_split_skewed_buckets(members, candidate_lines, max_edits)),
        candidate_lines,
        "line",
    )
    return (
        map_tiles(
            tiles,
            lambda batch: _find_earliest_matches(batch, max_edits),
            _MATCHES_SCHEMA,
        )
        .groupBy("doc_id", "line_no")
        .agg(F.min(struct("match_doc_id", "match_line_no", "distance")).alias("match"))
        .select("doc_id", "line_no", "match.*")
    )


def _find_exact_duplicate_lines(occurrences: DataFrame) -> DataFrame:
    """Return every repeated occurrence of a line, matched to its first occurrence."""
    position = struct("doc_id", "line_no")
    duplicate_digests = (
        occurrences.groupBy("digest")
        .agg(F.min(position).alias("first"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    return (
        skew_join(occurrences, duplicate_digests, "digest")
        .filter(position != col("first"))
        .select(
            "doc_id",
            "line_no",
            col("first.doc_id").alias("match_doc_id"),
            col("first.line_no").alias("match_line_no"),
            lit(0).alias("distance"),
        )
    )


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 30
) -> DataFrame:
    """Remove exact and near-duplicate lines across all documents.

    Returns one row per document with ``n_lines``, ``n_removed``, ``removed`` (the match for each
    removed line) and the deduplicated ``text``.

    Lines are split on line feeds, numbered from 0, and trimmed before comparison. A line is removed
    if an earlier line (by ``doc_id``, then line number) is identical, or is within ``max_edits``
    character edits and both have at least ``min_chars`` characters. Matching uses the original
    input, so a removed line can still be another line's match. An exact duplicate is matched to its
    first occurrence, and a first occurrence to its earliest near duplicate.

    Blank lines are preserved. A null or empty text counts as one blank line, and long lines are not
    truncated. Empty input returns no rows. See :mod:`dialtide.llm.corpus` for how ids and other
    columns are handled.
    """
    if not 0 <= max_edits <= min(MAX_EDIT_DISTANCE, min_chars - 1):
        raise ValueError(
            f"max_edits must be 0 to {MAX_EDIT_DISTANCE}, and less than min_chars."
        )
    texts = document_texts(docs)
    with scratch_tables(docs.sparkSession) as store:
        digest = unhex(sha2("text", 256)).alias("digest")
        occurrences = store(_extract_lines(texts).select("doc_id", "line_no", digest))
        near_matches = _find_near_duplicate_lines(
            texts, occurrences.count(), max_edits, min_chars, store
        )
        match = struct("line_no", "match_doc_id", "match_line_no", "distance")
        removals = materialize_as_table(
            _find_exact_duplicate_lines(occurrences)
            .unionByName(near_matches)
            .groupBy("doc_id")
            .agg(sort_array(collect_list(match)).alias("removed")),
            "repeated-lines",
        )

    retained_line_nos = array_except(
        sequence(lit(0), size("lines") - 1), "removed.line_no"
    )
    return (
        texts.join(removals, "doc_id", "left")
        .withColumns(
            {"lines": split("text", "\n"), "removed": coalesce("removed", array())}
        )
        .select(
            "doc_id",
            size("lines").cast("long").alias("n_lines"),
            size("removed").cast("long").alias("n_removed"),
            "removed",
            array_join(
                transform(retained_line_nos, lambda i: get("lines", i)), "\n"
            ).alias("text"),
        )
    )


def repeated_lines(
    spark: SparkSession, source: str, *, max_edits: int = 2
) -> DataFrame:
    """Read the corpus, remove duplicate lines, and report the match for each removed line."""
    return remove_repeated_lines(read_corpus(spark, source), max_edits)
