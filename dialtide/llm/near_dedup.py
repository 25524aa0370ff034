"""Near-duplicate clustering using DartMinHash LSH, with exact verification of every edge.

Documents whose signatures match on a full band share a *bucket*. Each pair is evaluated only in the
first bucket it shares. Pairs are pre-filtered on their sketches (one byte per coordinate) and then
verified by exact similarity. Pairs that are already in the same cluster are skipped.

Exact duplicates are collapsed first. In a skewed (``crowded``) bucket, a few pivots are compared
with all members, which merges a near-duplicate cluster of any size in linear time. Texts that only
share a template are also pruned in linear time, because each has too many unique shingles. Any
remaining member outside the bucket's largest cluster is then compared with all other members, so
no edge is lost.
"""

from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from dialtide.llm.arrays import (
    as_lists,
    as_matrix,
    runs_to_binary,
    run_offsets,
    text_bytes,
)
from dialtide.llm.corpus import document_texts, read_corpus
from dialtide.llm.darts import lsh_band_keys, dart_minhash_signatures
from dialtide.llm.shared_keys import make_records, sum_unshared_weights
from dialtide.llm.tasks import ColumnBatch, map_batches
from dialtide.llm.tiles import blocks_needed, make_tiles, map_tiles, tile_pairs
from dialtide.llm.words import Words
from dialtide.operators.graphs import connected_components, relabel
from dialtide.operators.joins import anti_join, semi_join, lookup_join, skew_join
from dialtide.operators.ranking import top_per_key
from dialtide.session import Materializer, materialize_as_table, scratch_tables

# Target pivots per skewed bucket, and the maximum buckets in which a document is compared to them.
_PIVOTS, _PIVOT_BUCKETS = 16, 3
# Pairs with sketch agreement up to this many standard deviations below the threshold are verified.
_SKETCH_TOLERANCE = 4.5
_SIGNATURE_BATCH_BYTES = 512 << 10

# A text's distinct shingle hashes in ascending order, and their counts.
ShingleCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Similarity:
    """Weighted Jaccard similarity over lowercased word shingle counts.

    With the default bands, the false negative rate is about 1 in 10,000 for a pair exactly at the
    threshold, and 1 in 3 million for a pair at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6

    @property
    def coordinates(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching sketch coordinates for a pair to be verified."""
        std_dev = sqrt(self.coordinates * self.threshold * (1 - self.threshold))
        return self.coordinates * self.threshold - _SKETCH_TOLERANCE * std_dev

    def bags(self, texts: pa.Array) -> list[ShingleCounts]:
        """Return each text's shingle counts. Short or empty texts are padded to one shingle."""
        words = Words.of(pc.utf8_lower(texts)).padded_to(self.shingle_words)
        end_offsets = np.cumsum(words.window_counts(self.shingle_words))
        shingles = np.split(words.window_hashes(self.shingle_words), end_offsets[:-1])
        return [
            np.unique(doc_shingles, return_counts=True) for doc_shingles in shingles
        ]

    def holds(self, left: ShingleCounts, right: ShingleCounts) -> bool:
        """Return whether the weighted Jaccard similarity of two texts meets the threshold."""
        indices = np.searchsorted(right[0], left[0]).clip(max=len(right[0]) - 1)
        intersection = np.minimum(left[1], right[1][indices])[
            right[0][indices] == left[0]
        ].sum()
        return (
            intersection / (left[1].sum() + right[1].sum() - intersection)
            >= self.threshold
        )


def _compute_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def minhash_batch(batch: pa.RecordBatch) -> ColumnBatch:
        shingles, counts = zip(*similarity.bags(batch["text"]))
        signatures = dart_minhash_signatures(
            np.concatenate(shingles),
            np.concatenate(counts),
            np.array([len(doc_shingles) for doc_shingles in shingles]),
            similarity.coordinates,
        )
        offsets = np.arange(len(batch) + 1) * similarity.coordinates
        return {
            "size": pc.binary_length(batch["text"]),
            "shingles": [doc_counts.sum() for doc_counts in counts],
            "buckets": as_lists(lsh_band_keys(signatures, similarity.bands)),
            "sketch": runs_to_binary(signatures.astype(np.uint8).ravel(), offsets),
        }

    return map_batches(
        texts.withColumn("digest", unhex(sha2("text", 256))),
        minhash_batch,
        "doc_id long, digest binary, size long, shingles long, buckets array<long>, sketch binary",
        batch_bytes=_SIGNATURE_BATCH_BYTES,
    )


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of each bucket with at least two documents.

    Buckets with identical membership are deduplicated, keeping the smallest bucket key.
    """
    members = signatures.select("doc_id", "size", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(
            count("*").alias("count"),
            F.min("doc_id").alias("first_id"),
            bit_xor(xxhash64("doc_id")).alias("ids"),
            (blocks_needed(col("size")) > 1).alias("crowded"),
        )
        .filter(col("count") > 1)
        .groupBy("ids", "first_id", "count", "crowded")
        .agg(F.min("bucket").alias("bucket"))
    )
    uniform_hash = pmod(F.hash("doc_id"), lit(1 << 30)) / (1 << 30)
    is_pivot = (col("doc_id") == col("first_id")) | (
        uniform_hash * col("count") < _PIVOTS
    )
    return skew_join(members, shared_buckets, "bucket").select(
        "bucket",
        "doc_id",
        "size",
        "crowded",
        (~col("crowded") | is_pivot).alias("probing"),
    )


def _find_candidates(tiles: pa.RecordBatch, similarity: Similarity) -> ColumnBatch:
    """Return the members that need exact verification, each with its candidate ``partners``."""
    members = tiles["members"].flatten()
    tile_index = np.repeat(np.arange(len(tiles)), tiles["members"].value_lengths())
    bucket = tiles["bucket"].to_numpy()[tile_index]
    doc_id, label = (members.field(name).to_numpy() for name in ("doc_id", "label"))
    buckets = as_matrix(members.field("buckets"))
    sketches = text_bytes(members.field("sketch"))[0].reshape(len(members), -1)

    pair_keys = [np.zeros(0, np.int64)]
    for a, b in tile_pairs(tiles["members"]):
        agreement = np.count_nonzero(sketches[a] == sketches[b], axis=1)
        is_candidate = (label[a] != label[b]) & (
            agreement >= similarity.least_agreement
        )
        a, b = a[is_candidate], b[is_candidate]
        in_earlier_bucket = (
            (buckets[a] == buckets[b]) & (buckets[a] < bucket[a, None])
        ).any(axis=1)
        pair_keys.append(
            (np.minimum(a, b) * len(members) + np.maximum(a, b))[~in_earlier_bucket]
        )
    a, b = np.divmod(np.unique(np.concatenate(pair_keys)), len(members))
    candidate_indices = np.union1d(a, b)
    partner_offsets = run_offsets(
        np.bincount(a, minlength=len(members))[candidate_indices]
    )
    return {
        "bucket": bucket[candidate_indices],
        "tile": tiles["tile"].to_numpy()[tile_index[candidate_indices]],
        "doc_id": doc_id[candidate_indices],
        "label": label[candidate_indices],
        "partners": pa.LargeListArray.from_arrays(partner_offsets, doc_id[b]),
    }


def _verify_candidates(tiles: pa.RecordBatch, similarity: Similarity) -> ColumnBatch:
    """Verify candidate pairs by exact similarity and merge their labels with union-find.

    The returned edges give the same connected components as all similar pairs in these tiles.
    """
    members = tiles["members"].flatten()
    doc_ids = members.field("doc_id").to_pylist()
    labels = dict(zip(doc_ids, members.field("label").to_pylist()))
    shingle_counts = dict(zip(doc_ids, similarity.bags(members.field("text"))))
    parents: dict[int, int] = {}

    def find_root(label: int) -> int:
        while label in parents:
            parent = parents[label]
            parents[label] = label = parents.get(parent, parent)
        return label

    for doc_id, partners in zip(doc_ids, members.field("partners")):
        for partner_id in partners.values.to_numpy().tolist():
            low, high = sorted(
                (find_root(labels[doc_id]), find_root(labels[partner_id]))
            )
            if low != high and similarity.holds(
                shingle_counts[doc_id], shingle_counts[partner_id]
            ):
                parents[high] = low
    return {"a": [find_root(label) for label in list(parents)], "b": list(parents)}


def _classes(
    members: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
    store: Materializer,
) -> DataFrame:
    """Compare probing members within their buckets and return the labels' connected components."""
    tiles = make_tiles(
        members, candidates.select("doc_id", "label", "buckets", "sketch"), "doc_id"
    )
    sketch_matches = map_tiles(
        tiles,
        lambda batch: _find_candidates(batch, similarity),
        "bucket long, tile long, doc_id long, label long, partners array<long>",
    )
    tiles_with_texts = (
        sketch_matches.join(candidates.select("doc_id", "text"), "doc_id")
        .groupBy("bucket", "tile")
        .agg(
            collect_list(struct("doc_id", "label", "partners", "text")).alias(
                "members"
            ),
            F.sum(octet_length("text")).alias("size"),
        )
    )
    edges = map_batches(
        tiles_with_texts,
        lambda batch: _verify_candidates(batch, similarity),
        "a long, b long",
        sized_by="size",
    )
    # The edges emitted for a component depend on row order. Materialize them before the shuffle
    # so that a retried task cannot mix its edges with those from the first attempt.
    return connected_components(store(edges))


def _first_round(members: DataFrame) -> DataFrame:
    """Select the first-pass members, limiting each document to a few buckets as a non-pivot.

    Pivot comparisons only reduce later work, so this limit does not affect correctness.
    """
    non_pivots = members.filter(~col("probing"))
    capped_non_pivots = top_per_key(
        non_pivots, ["doc_id"], ["bucket"], _PIVOT_BUCKETS, "place"
    ).drop("place")
    return members.filter("probing").unionByName(capped_non_pivots)


def _select_unresolved_buckets(
    skewed_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of skewed buckets that still span multiple clusters.

    Members outside the bucket's largest cluster are marked as ``probing``.
    """
    members = relabel(
        skewed_members.withColumn("label", col("doc_id")), "label", components
    )
    unresolved_buckets = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "label"))["label"].alias("commonest"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    return skew_join(members, unresolved_buckets, "bucket").select(
        "bucket", "doc_id", "size", (col("label") != col("commonest")).alias("probing")
    )


def _find_prunable_documents(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``doc_id`` of each text with too many unique shingles to match any other.

    The fraction of a text's shingles that occur in other texts is an upper bound on its similarity.
    """

    def build_shingle_records(batch: pa.RecordBatch) -> np.ndarray:
        shingles, counts = zip(*similarity.bags(batch["text"]))
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), [len(doc_shingles) for doc_shingles in shingles]
        )
        return make_records(np.concatenate(shingles), doc_ids, np.concatenate(counts))

    total_shingles = texts.agg(F.sum("shingles")).first()[0]
    unshared_weights = sum_unshared_weights(
        texts.select("doc_id", "text"), build_shingle_records, total_shingles
    )
    return (
        texts.join(unshared_weights.withColumnRenamed("owner", "doc_id"), "doc_id")
        .filter(
            (col("shingles") - col("weight")) / col("shingles") < similarity.threshold
        )
        .select("doc_id")
    )


def _find_unresolved_members(
    members: DataFrame,
    texts: DataFrame,
    components: DataFrame,
    similarity: Similarity,
    store: Materializer,
) -> DataFrame:
    """Return the members of skewed buckets that may have a match the pivot pass missed."""
    unresolved = store(
        _select_unresolved_buckets(members.filter("crowded"), components)
    )
    if unresolved.isEmpty():
        return unresolved
    prunable_docs = store(
        _find_prunable_documents(semi_join(texts, unresolved, "doc_id"), similarity)
    )
    return store(
        _select_unresolved_buckets(
            anti_join(unresolved, prunable_docs, "doc_id"), components
        )
    )


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster near duplicates and return ``class_id``, ``class_size`` and ``kept`` per document.

    A cluster is a connected component of the similarity graph. Its ``class_id`` is its smallest
    ``doc_id``, and that document is marked as ``kept``. The similarity threshold is inclusive.

    Null, empty and blank texts form one cluster. A text shorter than one shingle only matches texts
    with the same words, and long texts are not truncated. Empty input returns no rows. See
    :mod:`dialtide.llm.corpus` for how null or duplicate ids and other columns are handled.
    """
    texts = document_texts(docs).withColumn("text", make_valid_utf8("text"))
    with scratch_tables(docs.sparkSession) as store:
        signatures = store(_compute_signatures(texts, similarity))
        digest_labels = signatures.groupBy("digest").agg(F.min("doc_id").alias("label"))
        doc_labels = store(
            lookup_join(signatures, digest_labels, "digest").select("doc_id", "label")
        )
        distinct_docs = doc_labels.filter(col("doc_id") == col("label"))
        members = store(
            _bucket_members(signatures.join(distinct_docs, "doc_id", "left_semi"))
        )
        candidates = store(
            semi_join(signatures, members, "doc_id").join(texts, "doc_id")
        )
        candidates = candidates.withColumn("label", col("doc_id"))

        components = _classes(_first_round(members), candidates, similarity, store)
        doc_labels = relabel(doc_labels, "label", components)
        unresolved = _find_unresolved_members(
            members, candidates, components, similarity, store
        )
        if not unresolved.isEmpty():
            remaining_candidates = relabel(
                semi_join(candidates, unresolved, "doc_id"), "label", components
            )
            merged_components = _classes(
                unresolved, store(remaining_candidates), similarity, store
            )
            doc_labels = relabel(doc_labels, "label", merged_components)

        cluster_stats = doc_labels.groupBy("label").agg(
            F.min("doc_id").alias("class_id"), count("*").alias("class_size")
        )
        result = lookup_join(doc_labels, cluster_stats, "label").select(
            "doc_id",
            "class_id",
            "class_size",
            (col("doc_id") == col("class_id")).alias("kept"),
        )
        return materialize_as_table(result, "near-duplicates")


def near_duplicates(
    spark: SparkSession, source: str, *, threshold: float = 0.8
) -> DataFrame:
    """Assign each document in the corpus to a near-duplicate cluster using five-word shingles."""
    return find_near_duplicates(read_corpus(spark, source), Similarity(threshold))
