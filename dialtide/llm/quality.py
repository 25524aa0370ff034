"""A quality classifier that compares how well two Zstandard dictionaries compress a text.

One dictionary is trained on good texts and one on bad. Texts are compressed in small blocks,
because on longer input the compressor favours back-references into the text over the dictionary.
A text's *margin* is the number of bytes the good dictionary saves over the bad one, per byte of
text. Platt scaling converts the margin to a probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from dialtide.llm.corpus import document_texts, read_corpus, text_or_empty
from dialtide.llm.tasks import ColumnBatch, map_batches
from dialtide.session import scratch_tables

BLOCK_BYTES = 1024
DICTIONARY_BYTES = 64 << 10
_COMPRESSION_LEVEL = 3
# The margin is halved at this text length, so a byte or two cannot dominate a short text's score.
_DAMPING_BYTES = 64
_RIDGE_PENALTY = 1e-3


def _split_blocks(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    )


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a dictionary, falling back to the concatenated texts if there is too little data."""
    if sum(map(len, texts)) <= 8 * BLOCK_BYTES:
        return b"\n".join(texts)
    blocks = [block for text in texts for block in _split_blocks(text)]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, blocks, k=200, d=8, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _compressed_sizes(texts: np.ndarray, dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
        write_dict_id=False,
    )
    return np.array(
        [sum(map(len, map(compressor.compress, _split_blocks(text)))) for text in texts]
    )


def _build_features(savings: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, margin, and the damping applied for short texts."""
    scale = sizes + _DAMPING_BYTES
    return np.column_stack(
        [np.ones(len(sizes)), savings / scale, _DAMPING_BYTES / scale]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _calibrate(features: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights to Platt's smoothed targets using Newton's method."""
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _RIDGE_PENALTY * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _logistic(features @ weights)
        gradient = features.T @ (probs - targets) + _RIDGE_PENALTY * weights
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
    return weights


def _sample_dictionary_texts(
    sample: DataFrame, label: bool, max_bytes: int
) -> list[bytes]:
    """Collect whole texts with the given label in hash order, up to a total of ``max_bytes``."""
    candidates = sample.filter(col("good") == label)
    selected_ids, remaining_bytes = [], max_bytes
    for _, doc_id, size in sorted(
        candidates.select("draw", "doc_id", octet_length("text")).collect()
    ):
        if size <= remaining_bytes:
            selected_ids.append(doc_id)
            remaining_bytes -= size
    ids = sample.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    texts = candidates.join(ids, "doc_id").select("draw", col("text").cast("binary"))
    return [bytes(text) for _, text in sorted(texts.collect())]


@dataclass(frozen=True)
class CompressionClassifier:
    """A classifier consisting of one compression dictionary per class and calibration weights."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        max_dictionary_input: int = 4 << 20,
    ) -> "CompressionClassifier":
        """Fit on at most ``max_rows`` of ``labels`` (``doc_id``, ``quality``), sampled by hash.

        Half of the sample is used to train the dictionaries, collecting at most
        ``max_dictionary_input`` bytes per label. The other half is held out to calibrate the
        score. Labels that are null, not 0 or 1, or conflicting are ignored. Without labels, every
        score is 0.5.
        """
        sampled_labels = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(
                (F.min("quality") == 1).alias("good"),
                (F.max("quality") == 0).alias("bad"),
            )
            .filter(col("good") | col("bad"))
            .select("doc_id", "good", xxhash64("doc_id").alias("draw"))
            .orderBy("draw")
            .limit(max_rows)
        )
        with scratch_tables(docs.sparkSession) as materialize:
            sample = materialize(
                document_texts(docs).join(broadcast(sampled_labels), "doc_id")
            )
            is_train = col("draw") % 2 == 0
            good_dict, bad_dict = (
                _train_dictionary(
                    _sample_dictionary_texts(
                        sample.filter(is_train), label, max_dictionary_input
                    )
                )
                for label in (True, False)
            )
            uncalibrated = cls(good_dict, bad_dict)
            calibration_set = (
                uncalibrated.score(sample.filter(~is_train))
                .join(sample.select("doc_id", "good"), "doc_id")
                .toArrow()
                .sort_by("doc_id")
            )
        features = _build_features(
            calibration_set["saving"].to_numpy(), calibration_set["n_bytes"].to_numpy()
        )
        weights = _calibrate(features, calibration_set["good"].to_numpy())
        return replace(uncalibrated, weights=tuple(weights.tolist()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, the good dictionary's ``saving`` and ``score`` per row.

        The score depends only on the row's full text. Null and empty texts have zero saving and
        get the corresponding calibrated score. Rows are scored independently, so duplicate rows
        and null ids are preserved, and empty input returns no rows. Other columns are ignored.
        """

        def score_batch(batch: pa.RecordBatch) -> ColumnBatch:
            texts = batch["text"].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
            sizes = np.fromiter(map(len, texts), np.int64)
            savings = _compressed_sizes(texts, self.bad) - _compressed_sizes(
                texts, self.good
            )
            logits = (_build_features(savings, sizes) * self.weights).sum(axis=1)
            return {"n_bytes": sizes, "saving": savings, "score": _logistic(logits)}

        schema = "doc_id long, n_bytes long, saving long, score double"
        return map_batches(docs.select("doc_id", text_or_empty()), score_batch, schema)


def is_held_out() -> Column:
    """Return a predicate selecting the third of all ids that is held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's probability of being good, training on labels not ``held_out``."""
    docs = read_corpus(spark, source)
    labels = read_corpus(spark, source, "labels")
    scores = CompressionClassifier.fit(docs, labels.filter(~is_held_out())).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
