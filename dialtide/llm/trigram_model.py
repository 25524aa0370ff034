"""Per-language text likelihoods from a naive Bayes model over hashed byte trigrams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    make_valid_utf8,
    regexp_extract,
    struct,
    when,
)

from dialtide.llm.arrays import run_sums, text_bytes
from dialtide.llm.corpus import ascii_lower, text_or_empty
from dialtide.llm.tasks import ColumnBatch, map_batches

# Fallback class for texts that no known language fits better than a uniform distribution.
UNDETERMINED = "und"

_BUCKET_BITS = 16
BUCKETS = 1 << _BUCKET_BITS
# Together with BUCKETS, this caps the broadcast model at 128 MiB.
MAX_LANGUAGES = 512
# Smoothing: the fraction of each language's trigrams attributed to names, codes and foreign words.
_NOISE_RATE = 0.02
# Each byte appears in three trigrams, which naive Bayes would treat as independent evidence.
_TRIGRAM_OVERLAP = 3

_SPACE = ord(" ")
_LETTERS = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)


def language_code(tag: Column | str) -> Column:
    """Return the lowercase primary subtag of a tag like ``de-AT``; null if invalid or ``und``."""
    code = ascii_lower(regexp_extract(tag, r"^\s*([A-Za-z]{2,3})(?![A-Za-z0-9])", 1))
    return when(~code.isin("", UNDETERMINED), code)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and per-text offsets."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    letters = np.insert(_LETTERS.take(data), offsets, _SPACE).astype(np.uint32)
    packed = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    centres = np.flatnonzero(letters[1:-1] != _SPACE)
    buckets = packed[centres] * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    return buckets.astype(np.intp), np.searchsorted(
        centres, offsets + np.arange(len(offsets))
    )


def _count_trigrams(batch: pa.RecordBatch) -> ColumnBatch:
    languages = pc.unique(batch["lang"])
    buckets = []
    counts = []
    for language in languages:
        histogram = np.bincount(
            _hash_trigrams(batch["text"].filter(pc.equal(batch["lang"], language)))[0]
        )
        buckets.append(np.flatnonzero(histogram))
        counts.append(histogram[histogram > 0])
    return {
        "lang": languages.take(
            np.repeat(np.arange(len(languages)), list(map(len, buckets)))
        ),
        "bucket": np.concatenate(buckets),
        "count": np.concatenate(counts),
    }


@dataclass(frozen=True)
class TrigramModel:
    """Trigram log probabilities, one row per entry in ``languages``, with ``UNDETERMINED`` last."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> "TrigramModel":
        """Fit on the full ``text`` of every row whose ``lang`` is a valid language tag."""
        training_df = labelled_df.select(
            language_code(col("lang").cast("string")).alias("lang"),
            make_valid_utf8(text_or_empty()).alias("text"),
        ).filter(col("lang").isNotNull())
        profiles = (
            map_batches(
                training_df, _count_trigrams, "lang string, bucket int, count long"
            )
            .groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
            .groupBy("lang")
            .agg(collect_list(struct("bucket", "count")).alias("seen"))
            .select("lang", "seen.bucket", "seen.count")
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .toArrow()
        )
        if len(profiles) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")

        probabilities = np.full((len(profiles) + 1, BUCKETS), 1 / BUCKETS, np.float32)
        for row, buckets, counts in zip(
            probabilities, profiles["bucket"], profiles["count"]
        ):
            counts = counts.values.to_numpy()
            row *= _NOISE_RATE
            row[buckets.values.to_numpy()] += (1 - _NOISE_RATE) * counts / counts.sum()
        return cls((*profiles["lang"].to_pylist(), UNDETERMINED), np.log(probabilities))

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language log-likelihood matrix and each text's letter byte count."""
        buckets, offsets = _hash_trigrams(texts)
        sums = [
            run_sums(row.take(buckets), offsets, np.float64)
            for row in self.log_probabilities
        ]
        return np.stack(sums, axis=1) / _TRIGRAM_OVERLAP, np.diff(offsets)
