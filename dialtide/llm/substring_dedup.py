"""Removes passages duplicated from earlier documents by compacting a coloured De Bruijn graph.

1. Every window of ``width`` words is an edge from its first to its last ``width - 1`` words. Only
   edges that occur in multiple documents are kept; each occurrence is a *visit*. An edge and its
   nodes are identified by their *source*, their position in the first of those documents. The
   edge's *colour* is a hash of the other documents' ids and relative offsets.
2. Joining incoming to outgoing edges finds the nodes where a colour begins or ends. No visit
   branches off or merges between two such nodes, so those edges are compacted into one *path*.
3. Each path's words are hashed in the source document. A span is removed from a later document only
   if its words have the same SHA-256.

A window hash collision therefore never removes a word, but it could leave one duplicate window in
place. That requires a 64-bit collision within a shard of a million windows, less than one chance in
10^13.
"""

import re
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_list, lead, lit, sha2, struct, trim

from dialtide.llm.arrays import is_run_start, enumerate_runs, splitmix64
from dialtide.llm.corpus import (
    corpus_size,
    document_texts,
    read_corpus,
    collapse_whitespace,
)
from dialtide.llm.shared_keys import make_records, map_shared_keys
from dialtide.llm.tasks import ColumnBatch, map_batches
from dialtide.llm.words import Words
from dialtide.operators.joins import skew_join
from dialtide.session import materialize_as_table, scratch_tables

_BYTES_PER_WORD = 6
_WORD_AND_SPACE = re.compile(rb"\S+\s*")

_VISITS_SCHEMA = "source_id long, source_start int, colour long, names_edge boolean, doc_id long, start int"
_PATHS_SCHEMA = (
    "source_id long, source_start int, colour long, edges int, digest binary"
)
_CLEANED_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "spans array<struct<start: long, length: long>>, text binary"
)


def _visits(texts: DataFrame, width: int) -> DataFrame:
    """Return each non-source visit of a shared edge; ``names_edge`` marks one as representative."""

    def extract_windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(batch["text"])
        row_indices, starts = enumerate_runs(words.window_counts(width))
        records = make_records(
            words.window_hashes(width), batch["doc_id"].to_numpy()[row_indices], starts
        )
        return records, words.window_hashes(width, seed=1)

    def colour_edges(records: np.ndarray) -> ColumnBatch:
        doc_id = records["owner"]
        start = records["detail"]
        is_source = is_run_start(records["key"])
        source_indices = np.flatnonzero(is_source)
        edge_ids = np.cumsum(is_source) - 1
        source_id = doc_id[source_indices][edge_ids]
        source_start = start[source_indices][edge_ids]
        colours = np.add.reduceat(
            splitmix64(splitmix64(doc_id) + (start - source_start).astype("u8")),
            source_indices,
        )
        visit_indices = np.flatnonzero(~is_source)
        visit_indices = visit_indices[
            np.lexsort((source_start[visit_indices], source_id[visit_indices]))
        ]
        return {
            "source_id": source_id[visit_indices],
            "source_start": source_start[visit_indices],
            "colour": colours.view(np.int64)[edge_ids[visit_indices]],
            "names_edge": is_source[visit_indices - 1],
            "doc_id": doc_id[visit_indices],
            "start": start[visit_indices],
        }

    expected_records = corpus_size(texts)[1] // _BYTES_PER_WORD
    return map_shared_keys(
        texts.sortWithinPartitions("doc_id"),
        extract_windows,
        colour_edges,
        _VISITS_SCHEMA,
        expected_records,
    )


def compact_paths(edges: DataFrame) -> DataFrame:
    """Return the non-branching paths (``source_id``, ``colour``, ``source_start``, ``edges``)."""
    position = col("source_start")
    path_keys = ["source_id", "colour"]
    outgoing = edges.select(
        *path_keys, position.alias("node"), lit(True).alias("leaves")
    )
    incoming = edges.select(
        *path_keys, (position + 1).alias("node"), lit(True).alias("enters")
    )
    next_endpoint = lead("node").over(Window.partitionBy(*path_keys).orderBy("node"))
    return (
        outgoing.join(incoming, ["colour", "source_id", "node"], "full")
        .filter(col("leaves").isNull() | col("enters").isNull())
        .withColumn("edges", next_endpoint - col("node"))
        .filter("leaves")
        .select(*path_keys, col("node").alias("source_start"), "edges")
    )


def _raw_texts(batch: pa.RecordBatch) -> np.ndarray:
    return batch["text"].cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def _compute_path_digests(
    words: list[bytes], paths: pa.StructArray, width: int
) -> list[bytes]:
    starts, edge_counts = (
        paths.field(name).to_numpy().tolist() for name in ("start", "edges")
    )
    return [
        sha256(b" ".join(words[start : start + count + width - 1])).digest()
        for start, count in zip(starts, edge_counts)
    ]


def _with_source_digests(paths: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Add the digest of each path's source words. A source has at most two paths per word."""
    path = struct(col("source_start").alias("start"), "edges", "colour")
    paths_by_source = paths.groupBy(col("source_id").alias("doc_id")).agg(
        collect_list(path).alias("paths")
    )

    def compute_digests(batch: pa.RecordBatch) -> ColumnBatch:
        flat_paths = batch["paths"].flatten()
        return {
            "source_id": np.repeat(
                batch["doc_id"].to_numpy(), batch["paths"].value_lengths()
            ),
            "source_start": flat_paths.field("start"),
            "colour": flat_paths.field("colour"),
            "edges": flat_paths.field("edges"),
            "digest": [
                digest
                for text, doc_paths in zip(_raw_texts(batch), batch["paths"])
                for digest in _compute_path_digests(
                    text.split(), doc_paths.values, width
                )
            ],
        }

    return map_batches(
        texts.join(paths_by_source, "doc_id"), compute_digests, _PATHS_SCHEMA
    )


def _duplicate_word_mask(
    words: list[bytes], paths: pa.StructArray, width: int
) -> np.ndarray:
    """Flag the words in a verified path, or in another copy of one of its windows in this text."""
    expected = paths.field("digest").to_numpy(zero_copy_only=False)
    verified = paths.filter(
        [a == b for a, b in zip(_compute_path_digests(words, paths, width), expected)]
    )
    path_indices, offsets = enumerate_runs(verified.field("edges").to_numpy())
    is_repeated = np.zeros(len(words) - width + 1, bool)
    is_repeated[verified.field("start").to_numpy()[path_indices] + offsets] = True
    if not is_repeated.all():
        shifted = [words[shift:] for shift in range(width)]
        repeated_windows = set(compress(zip(*shifted), is_repeated.tolist()))
        is_repeated = np.fromiter(
            map(repeated_windows.__contains__, zip(*shifted)), bool, len(is_repeated)
        )
    return np.convolve(is_repeated, np.ones(width)) > 0


def _remove_spans(
    text: bytes, paths: pa.StructArray | None, width: int
) -> tuple[int, int, list, bytes]:
    words = text.split()
    if paths is None:
        return len(words), 0, [], text
    is_removed = _duplicate_word_mask(words, paths, width)
    bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False)).reshape(
        -1, 2
    )
    spans = [(start, stop - start) for start, stop in bounds.tolist()]
    cleaned_text = b"".join(
        compress(_WORD_AND_SPACE.findall(text), (~is_removed).tolist())
    )
    return len(words), int(is_removed.sum()), spans, cleaned_text


def remove_repeated_spans(docs: DataFrame, width: int = 13) -> DataFrame:
    """Return ``n_words``, ``n_removed``, removed word ``spans`` and cleaned ``text`` per document.

    Words are split on ASCII whitespace and compared without normalization. A word and its trailing
    whitespace are removed if it lies in a window of ``width`` words that also occurs in a document
    with a smaller id. Windows are matched against the original input, and repeats confined to a
    single document are kept.

    Null, empty and short texts have no windows and are kept; long texts are searched in full. Empty
    input returns no rows. See :mod:`dialtide.llm.corpus` for the handling of null or duplicate ids
    and other columns.
    """
    texts = document_texts(docs)
    with scratch_tables(docs.sparkSession) as materialize:
        visits = materialize(_visits(texts, width))
        paths = materialize(
            _with_source_digests(
                compact_paths(visits.filter("names_edge")), texts, width
            )
        )
        # Joining on a path's first edge is enough: any document that visits it has the whole path.
        paths_by_doc = (
            skew_join(visits, paths, ["colour", "source_id", "source_start"])
            .groupBy("doc_id")
            .agg(collect_list(struct("start", "edges", "digest")).alias("paths"))
        )
        paths_by_doc = materialize_as_table(paths_by_doc, "repeated-paths")

    def clean_batch(batch: pa.RecordBatch) -> ColumnBatch:
        rows = zip(_raw_texts(batch), batch["paths"])
        columns = zip(
            *(_remove_spans(text, doc_paths.values, width) for text, doc_paths in rows)
        )
        return dict(zip(("n_words", "n_removed", "spans", "text"), map(list, columns)))

    cleaned = map_batches(
        texts.join(paths_by_doc, "doc_id", "left"), clean_batch, _CLEANED_SCHEMA
    )
    return cleaned.withColumn("text", col("text").cast("string"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's total and removed word counts, and a digest of the remaining words."""
    normalized_text = trim(collapse_whitespace("text"))
    return remove_repeated_spans(read_corpus(spark, source)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
