"""Detect n-gram overlap between training documents and a benchmark, to keep its scores meaningful."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    unhex,
)

from dialtide.llm.corpus import read_corpus, text_or_empty
from dialtide.llm.positional_index import PositionalIndex, tokenize_for_index
from dialtide.operators.joins import skew_join
from dialtide.session import materialize_as_table, scratch_folder


def _extract_benchmark_ngrams(benchmark_df: DataFrame, ngram_size: int) -> DataFrame:
    """Extract the word n-grams of each benchmark item. Identical n-grams share a ``phrase_id``."""
    words = col("item_words")
    start_positions = sequence(lit(1), greatest(size(words) - ngram_size + 1, lit(1)))
    return (
        benchmark_df.select(col("item_id").cast("string"), text_or_empty())
        .withColumn("item_words", tokenize_for_index("text"))
        .filter(size(words) > 0)
        .withColumn("start", explode(start_positions))
        .select("item_id", F.slice(words, col("start"), ngram_size).alias("words"))
        .withColumn("phrase_id", unhex(sha2(array_join("words", " "), 256)))
    )


def _count_matched_words(matches_df: DataFrame) -> DataFrame:
    """Count the matched words in each document, counting overlaps only once."""
    spans_df = matches_df.groupBy("doc_id", "start").agg(
        F.max(col("start") + col("length")).alias("end")
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_word_count = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_window)), lit(0)
    )
    return (
        spans_df.withColumn("added", new_word_count)
        .groupBy("doc_id")
        .agg(F.sum("added").alias("n_hit"))
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 13,
    threshold_pct: int = 5,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, the matched ``item_ids`` and ``contaminated`` per document.

    An n-gram is ``ngram_size`` consecutive words of a benchmark item (``item_id``, ``text``), or the
    whole item if it is shorter. ``n_hit`` counts the document's words covered by a matching n-gram.
    A document is contaminated if at least one word and ``threshold_pct`` percent of its words match.

    Null and empty texts have no words, and long texts are never truncated. Duplicate items count
    once; items with a null id contribute to ``n_hit`` but are not listed. An empty benchmark yields
    no matches, and an empty corpus yields no rows. See :mod:`dialtide.llm.corpus` for how ids and
    extra columns are handled.
    """
    with scratch_folder(docs_df.sparkSession) as scratch_dir:
        index = PositionalIndex.build(docs_df, scratch_dir)
        return materialize_as_table(
            find_contamination_in_index(index, benchmark_df, ngram_size, threshold_pct),
            "contamination",
        )


def find_contamination_in_index(
    index: PositionalIndex,
    benchmark_df: DataFrame,
    ngram_size: int = 13,
    threshold_pct: int = 5,
) -> DataFrame:
    """Like :func:`find_contamination`, but use a prebuilt index that is reusable across benchmarks."""
    ngrams_df = _extract_benchmark_ngrams(benchmark_df, ngram_size)
    matches_df = materialize_as_table(
        index.search(ngrams_df.select("phrase_id", "words").distinct()), "matches"
    )
    matched_items_df = (
        skew_join(
            matches_df.select("doc_id", "phrase_id").distinct(),
            ngrams_df.select("phrase_id", "item_id").distinct(),
            "phrase_id",
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        index.lengths()
        .join(
            _count_matched_words(matches_df).join(matched_items_df, "doc_id"),
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= threshold_pct * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matched item ids."""
    contamination_df = find_contamination(
        read_corpus(spark, source), read_corpus(spark, source, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
