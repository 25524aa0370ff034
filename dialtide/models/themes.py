"""Recurring themes in agents' comments on escalated tickets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    lag,
    least,
    lit,
    lower,
    row_number,
    sequence,
    split,
    xxhash64,
)

from dialtide.functions import rules
from dialtide.functions.numbers import as_flag, holds, safe_ratio
from dialtide.functions.text import json_text, extract_words
from dialtide.operators.aggregates import grand_total
from dialtide.operators.joins import anti_join, skew_join
from dialtide.session import materialize
from dialtide.settings import COMMENT_KEY
from dialtide.sources.tables import Source, read_table

NO_ISSUE = "(no issue)"
CLAUSE_END = r"[.,;:!?।\n]+\s*| - "

# A theme has at least SHORTEST words. N-grams of up to LINK words are counted directly; longer
# phrases, of any length, are built by chaining overlapping n-grams of exactly LINK words.
SHORTEST, LINK = 2, 8

# A phrase is subsumed by a longer one that accounts for at least SUBSUMPTION_THRESHOLD of its
# mentions. A longer phrase with less than VARIANT_THRESHOLD of a theme's mentions is a variant.
SUBSUMPTION_THRESHOLD = 0.8
VARIANT_THRESHOLD = 0.25


def _explode_ngrams(
    df: DataFrame, words_col: str, output_col: str, min_length: int = SHORTEST
) -> DataFrame:
    """Explode ``words_col`` into one row per n-gram of ``min_length`` to ``LINK`` words."""
    size, length = F.size(words_col), col("length")
    return (
        df.filter(size >= min_length)
        .withColumn(
            "length", explode(sequence(lit(min_length), least(size, lit(LINK))))
        )
        .withColumn("first", explode(sequence(lit(1), size - length + 1)))
        .withColumn(output_col, F.slice(words_col, col("first"), length))
    )


def _count_clauses(comments: DataFrame) -> DataFrame:
    """Return the ``words`` and ``mentions`` of each distinct clause per issue."""
    clauses = array_distinct(split(lower("comment"), CLAUSE_END))
    return (
        comments.withColumn("text", explode(clauses))
        .groupBy("issue", extract_words("text").alias("words"))
        .agg(F.sum("comments").alias("mentions"))
        .withColumn("clause", xxhash64("words"))
    )


def _extract_long_phrases(clauses: DataFrame, ngram_counts: DataFrame) -> DataFrame:
    """Build phrases longer than ``LINK`` words by chaining adjacent n-grams of similar frequency.

    A phrase's count under other issues is bounded above by that of its rarest n-gram.
    """
    ngrams = _explode_ngrams(clauses, "words", "phrase", LINK).drop("words", "mentions")
    clause_window = Window.partitionBy("issue", "clause").orderBy("first")
    freq = col("mentions")
    prev_freq = lag("mentions").over(clause_window)
    is_adjacent = col("first") == lag("first").over(clause_window) + 1
    continues_span = is_adjacent & (
        least(freq, prev_freq) >= greatest(freq, prev_freq) * SUBSUMPTION_THRESHOLD
    )
    spans = (
        skew_join(ngrams, ngram_counts, ["issue", "phrase"])
        .withColumn("breaks", 1 - as_flag(continues_span))
        .withColumn("stretch", F.sum("breaks").over(clause_window))
        .groupBy("issue", "clause", "stretch")
        .agg(
            F.min("first").alias("first"),
            (F.count("*") + LINK - 1).cast("int").alias("length"),
            F.min("elsewhere").alias("elsewhere"),
        )
        .filter(col("length") > LINK)
    )
    return (
        spans.join(clauses, ["issue", "clause"])
        .groupBy("issue", F.slice("words", col("first"), col("length")).alias("phrase"))
        .agg(F.sum("mentions").alias("mentions"), F.min("elsewhere").alias("elsewhere"))
    )


def _explode_subphrases(phrases: DataFrame) -> DataFrame:
    """Explode each phrase into its shorter n-grams, in the ``run`` column."""
    return _explode_ngrams(phrases, "phrase", "run").filter(
        col("length") < F.size("phrase")
    )


def _drop_variants(themes: DataFrame) -> DataFrame:
    """Drop themes that only add words to a much more frequent theme."""
    prefix = F.slice("phrase", 1, LINK).alias("run")
    prefix_counts = themes.groupBy("issue", prefix).agg(
        F.max("mentions").alias("of_run")
    )
    variants = skew_join(
        _explode_subphrases(themes), prefix_counts, ["issue", "run"]
    ).filter(col("mentions") < col("of_run") * VARIANT_THRESHOLD)
    return anti_join(themes, variants, ["issue", "phrase"])


def _drop_subsumed_phrases(phrases: DataFrame) -> DataFrame:
    """Drop phrases that mostly occur as part of a longer phrase."""
    by_subphrase = _explode_subphrases(phrases).groupBy(
        "issue", col("run").alias("phrase")
    )
    subphrase_counts = by_subphrase.agg(F.max("mentions").alias("as_part"))
    is_subsumed = holds(col("as_part") >= col("mentions") * SUBSUMPTION_THRESHOLD)
    return (
        phrases.join(subphrase_counts, ["issue", "phrase"], "left")
        .filter(~is_subsumed)
        .drop("as_part")
    )


def escalation_comment_themes(
    spark: SparkSession,
    source: Source,
    *,
    count: int | None = None,
    min_mentions: int = 3,
    min_share: float = 0.02,
    min_lift: float = 3.0,
) -> DataFrame:
    """Return the distinctive phrases in each issue's escalation comments, ranked by mentions.

    ``mentions`` counts the phrase's occurrences, and ``comments`` counts all comments on the issue.
    A theme must reach both ``min_mentions`` and ``min_share`` of those comments. ``lift`` is the
    phrase's rate per comment divided by its smoothed rate under all other issues; ``min_lift``
    filters out boilerplate that agents use across issues. Pass ``count`` to return only that many
    top themes per issue.
    """
    comments = materialize(
        read_table(spark, source, "sf_case_cc_details")
        .filter(rules.is_escalated())
        .groupBy(
            coalesce(rules.main_issue(), lit(NO_ISSUE)).alias("issue"),
            json_text("extra_data", COMMENT_KEY).alias("comment"),
        )
        .agg(count_distinct("id").alias("comments"))
    ).filter(col("comment") != "")
    issue_totals = comments.groupBy("issue").agg(F.sum("comments").alias("comments"))
    clauses = _count_clauses(comments)
    mentions = col("mentions")
    ngram_counts = materialize(
        _explode_ngrams(clauses, "words", "phrase")
        .groupBy("issue", "phrase")
        .agg(F.sum(mentions).alias("mentions"))
        .withColumn(
            "elsewhere", F.sum(mentions).over(Window.partitionBy("phrase")) - mentions
        )
        .filter(mentions >= min_mentions)
    )
    phrases = ngram_counts.unionByName(
        _extract_long_phrases(clauses, ngram_counts).filter(mentions >= min_mentions)
    )
    background_rate = (col("elsewhere") + 1) / (
        col("all_comments") - col("comments") + 1
    )
    themes = (
        skew_join(_drop_subsumed_phrases(materialize(phrases)), issue_totals, "issue")
        .filter(mentions >= col("comments") * min_share)
        .withColumn("all_comments", grand_total(comments, "comments"))
        .withColumn("lift", safe_ratio("mentions", "comments") / background_rate)
        .filter((col("lift") >= min_lift) | (col("elsewhere") == 0))
        .withColumn("theme", array_join("phrase", " "))
    )
    rank = row_number().over(
        Window.partitionBy("issue").orderBy(mentions.desc(), "theme")
    )
    ranked = _drop_variants(materialize(themes)).select(
        "issue", rank.alias("place"), "theme", "mentions", "comments", "lift"
    )
    return ranked if count is None else ranked.filter(col("place") <= count)
