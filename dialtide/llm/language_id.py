"""Bayesian language identification that combines text, markup and domain signals.

The posterior is proportional to:

    P(text | language) * P(declared | language) * suffix odds * P(language | host)

Priors are smoothed hierarchically: host towards site, site towards suffix (TLD), and suffix towards
the corpus. All four levels, and the reliability of declared languages, are estimated by summing
*votes*: the text-only posteriors. Each row's own vote is excluded from its prior. As a result, the
text likelihood dominates for long texts, while short or ambiguous texts rely more on the declared
language and the domain prior.
"""

from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    when,
)

from dialtide.llm import web_pages
from dialtide.llm.arrays import as_lists, as_matrix
from dialtide.llm.corpus import read_corpus, text_or_empty
from dialtide.llm.tasks import ColumnBatch, map_batches
from dialtide.llm.trigram_model import UNDETERMINED, TrigramModel, language_code
from dialtide.operators.joins import lookup_join
from dialtide.session import materialize_as_table

# Weight of the parent-level prior, as a pseudocount of votes.
SMOOTHING = 5.0
# Prior probability that a declared language is correct, before updating from the corpus.
DECLARED_LANGUAGE_RELIABILITY = 0.9
# Likelihood ratio applied when a country-code TLD matches the language.
SUFFIX_ODDS = 4.0

_DOMAIN_LEVELS = ("suffix", "site", "host")


def _softmax(log_weights: np.ndarray) -> np.ndarray:
    weights = np.exp(log_weights - log_weights.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _smooth_votes(votes: np.ndarray, prior: np.ndarray) -> np.ndarray:
    votes = np.maximum(votes, 0)
    return (votes + SMOOTHING * prior) / (votes.sum(axis=1, keepdims=True) + SMOOTHING)


def _sum_votes(num_classes: int) -> Column:
    return array(*(F.sum(col("votes")[i]) for i in range(num_classes))).alias("votes")


def _language_index(code: Column, languages: Sequence[str]) -> Column:
    """Map a language code to its class index: the last class if unknown, or -1 if null."""
    position = array_position(lit(list(languages)), code)
    return coalesce(
        when(position == 0, len(languages)).otherwise(position) - 1, lit(-1)
    )


def _score_texts(df: DataFrame, model: TrigramModel) -> DataFrame:
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> ColumnBatch:
        log_likelihoods, letter_counts = broadcast_model.value.log_likelihoods(
            batch["text"]
        )
        return {
            "n_letters": letter_counts,
            "likelihoods": as_lists(log_likelihoods),
            "votes": as_lists(_softmax(log_likelihoods) * (letter_counts > 0)[:, None]),
        }

    return map_batches(
        df,
        score_batch,
        "id long, host string, declared int, n_letters long, "
        "likelihoods array<double>, votes array<double>",
    )


def _aggregate_domain_votes(scored: DataFrame, num_classes: int) -> DataFrame:
    """Return one row per host with vote totals at the host, site and suffix levels."""
    hosts = (
        scored.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(_sum_votes(num_classes))
        .withColumns(
            {
                "site": web_pages.extract_registered_domain("host"),
                "suffix": web_pages.extract_tld("host"),
            }
        )
    )
    domain_votes = hosts.withColumnRenamed("votes", "host_votes")
    for level in ("site", "suffix"):
        level_votes = hosts.groupBy(level).agg(
            _sum_votes(num_classes).alias(f"{level}_votes")
        )
        domain_votes = lookup_join(domain_votes, level_votes, level, spread_by="host")
    return domain_votes


def _estimate_corpus_statistics(
    scored: DataFrame, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus vote totals and the log P(declared | language) matrix.

    The matrix has one row per declared language, plus a final row for a missing declaration.
    """
    votes = np.zeros((num_classes + 1, num_classes))
    for declared, vote_sums in (
        scored.groupBy("declared").agg(_sum_votes(num_classes)).take(num_classes + 1)
    ):
        votes[declared] = vote_sums
    prior = (
        DECLARED_LANGUAGE_RELIABILITY * np.eye(num_classes)
        + (1 - DECLARED_LANGUAGE_RELIABILITY) / num_classes
    )
    declared_log_probs = np.log(_smooth_votes(votes[:-1].T, prior)).T
    return votes.sum(axis=0), np.vstack([declared_log_probs, np.zeros(num_classes)])


def identify_languages(
    df: DataFrame,
    model: TrigramModel,
    *,
    id_column: str = "doc_id",
    host: Column | None = None,
    declared: Column | None = None,
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return ``language``, ``confidence``, ``text_language`` and ``accepted`` for each row.

    ``text_language`` is the text-only prediction. ``host`` and ``declared`` provide the row's host
    name and declared language tag. A row is accepted if its language is in ``wanted`` (by default,
    any known language) and its confidence is at least ``min_confidence``.

    Texts without letters, including null and empty texts, are labelled ``und`` with confidence 0.
    Texts that match no known language are also ``und``; neither kind is accepted. Long texts are
    not truncated. A null host or declared language contributes no evidence. Ties are broken
    alphabetically. Each input row produces one output row, so duplicate rows and null ids are
    preserved. Other columns are ignored.
    """
    languages = np.array(model.languages)
    num_classes = len(model.languages)
    null_string = lit(None).cast("string")
    declared = null_string if declared is None else language_code(declared)
    features = df.select(
        col(id_column).alias("id"),
        make_valid_utf8(text_or_empty()).alias("text"),
        (null_string if host is None else host.cast("string")).alias("host"),
        _language_index(declared, model.languages).alias("declared"),
    )
    scored = materialize_as_table(_score_texts(features, model), "language-votes")
    corpus_votes, declared_log_probs = _estimate_corpus_statistics(scored, num_classes)

    def predict_batch(batch: pa.RecordBatch) -> ColumnBatch:
        row_votes = as_matrix(batch["votes"])
        log_likelihoods = as_matrix(batch["likelihoods"])
        prior = _smooth_votes(
            corpus_votes - row_votes, np.full(num_classes, 1 / num_classes)
        )
        for level in _DOMAIN_LEVELS:
            level_votes = as_matrix(
                batch[f"{level}_votes"].fill_null([0.0] * num_classes)
            )
            prior = _smooth_votes(level_votes - row_votes, prior)
        suffix = batch["suffix"].fill_null("").to_numpy(zero_copy_only=False)
        suffix_matches = [
            np.isin(suffix, web_pages.SUFFIXES_BY_LANGUAGE.get(lang, ()))
            for lang in languages
        ]
        posterior = _softmax(
            log_likelihoods
            + declared_log_probs[batch["declared"].to_numpy()]
            + np.log(SUFFIX_ODDS) * np.stack(suffix_matches, axis=1)
            + np.log(prior)
        )
        has_letters = batch["n_letters"].to_numpy() > 0
        return {
            "language": languages[np.where(has_letters, posterior.argmax(axis=1), -1)],
            "confidence": posterior.max(axis=1) * has_letters,
            "text_language": languages[
                np.where(has_letters, log_likelihoods.argmax(axis=1), -1)
            ],
        }

    predictions = map_batches(
        lookup_join(
            scored, _aggregate_domain_votes(scored, num_classes), "host", spread_by="id"
        ),
        predict_batch,
        "id long, language string, confidence double, text_language string",
        sized_by=None,
    )
    allowed_languages = sorted(
        set(model.languages if wanted is None else wanted) - {UNDETERMINED}
    )
    is_accepted = col("language").isin(allowed_languages) & (
        col("confidence") >= min_confidence
    )
    return predictions.withColumn("accepted", is_accepted).withColumnRenamed(
        "id", id_column
    )


def identify_page_languages(pages: DataFrame, model: TrigramModel) -> DataFrame:
    """Run :func:`identify_languages` on raw pages with ``page_id``, ``url`` and ``html``."""
    return identify_languages(
        pages.select(
            "page_id",
            "url",
            "html",
            web_pages.extract_visible_text("html").alias("text"),
        ),
        model,
        id_column="page_id",
        host=web_pages.extract_host("url"),
        declared=web_pages.extract_declared_language("html"),
    )


def page_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify each page's language using a trigram model trained on all labelled documents."""
    model = TrigramModel.fit(read_corpus(spark, source))
    return identify_page_languages(read_corpus(spark, source, "pages"), model)
