"""Document schema and helpers shared by all operators that compare documents.

A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty. Rows
with a null id cannot be referenced and are dropped. Rows that share an id are deduplicated, keeping
the one whose text sorts last. Operators read no other column, so extra columns may have any name.
"""

from os import PathLike
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    octet_length,
    regexp_replace,
    struct,
    to_json,
    translate,
)

from dialtide.sources.tables import table_path


def read_corpus(
    spark: SparkSession, corpus_dir: str | PathLike, table: str = "documents"
) -> DataFrame:
    """Read a table from a corpus directory with its stored schema."""
    return spark.read.parquet(table_path(corpus_dir, table))


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string and replace nulls with empty strings, preserving its name."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def ascii_lower(column: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(column, ascii_uppercase, ascii_lowercase)


def collapse_whitespace(column: str) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return regexp_replace(column, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def drop_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``doc_id`` is not in ``excluded_df``, with the same schema."""
    excluded_ids_df = excluded_df.select(col("doc_id").alias("dropped_id"))
    return docs_df.join(
        excluded_ids_df, col("doc_id") == excluded_ids_df["dropped_id"], "left_anti"
    )


def deduplicate_documents(docs_df: DataFrame) -> DataFrame:
    """Keep one full row per non-null ``doc_id``. Only ids are shuffled unless there are duplicates."""
    valid_df = docs_df.filter(col("doc_id").isNotNull())
    duplicate_ids_df = (
        valid_df.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids_df.isEmpty():
        return valid_df
    deduplicated_df = (
        valid_df.select("doc_id", struct("*").alias("row"))
        .join(duplicate_ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by("row", struct("row.text", to_json("row"))).alias("row"))
    )
    return drop_documents(valid_df, duplicate_ids_df).union(
        deduplicated_df.select("row.*")
    )


def document_texts(docs_df: DataFrame) -> DataFrame:
    """Return one row per document with a non-null ``doc_id`` and ``text``."""
    return deduplicate_documents(
        docs_df.select(col("doc_id").cast("long"), text_or_empty())
    )


def corpus_size(texts_df: DataFrame) -> tuple[int, int]:
    """Return the row count and total text size in bytes, which operators use to partition work."""
    row_count, total_bytes = texts_df.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    return row_count, total_bytes or 0
