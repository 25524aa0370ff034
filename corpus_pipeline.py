"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the corpus directory. Its result
is written to Parquet and read back, so losing an executor recomputes at most one stage. All stages
except the last filter their input and preserve all of its columns. They deduplicate by ``doc_id``
and drop rows where it is null; an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dialtide.cli import main
from dialtide.llm.corpus import deduplicate_documents, drop_documents, read_corpus
from dialtide.llm.decontamination import find_contamination
from dialtide.llm.exact_dedup import find_exact_duplicates
from dialtide.llm.language_id import identify_languages
from dialtide.llm.near_dedup import find_near_duplicates
from dialtide.llm.packing import packing_plan
from dialtide.llm.trigram_model import UNDETERMINED, TrigramModel
from dialtide.session import materialize_as_table, make_unique_path, write_table


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop the given documents, materializing their ids so Spark can size them for a broadcast."""
    return drop_documents(
        deduplicate_documents(docs),
        materialize_as_table(excluded_df.select("doc_id"), "dropped"),
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages, such as texts without letters.

    The model is trained on the documents that have a ``lang`` label; if there are none, no language
    filter is applied. Prediction ignores a document's own label and uses ``source`` as its host.
    """
    docs = deduplicate_documents(docs)
    model = TrigramModel.fit(docs)
    if model.languages == (UNDETERMINED,):
        return docs
    predictions_df = identify_languages(docs, model, host=col("source"))
    return _exclude_documents(docs, predictions_df.filter(~col("accepted")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest id."""
    return _exclude_documents(docs, find_exact_duplicates(docs).filter(~col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return _exclude_documents(docs, find_near_duplicates(docs).filter(~col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with the corpus benchmark reaches 5% of their words."""
    contamination_df = find_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, contamination_df.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens, returning one row per chunk."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, target: str | None = None) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output under a new ``target``."""
    output_dir = target or make_unique_path(spark, "corpus-pipeline")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    main(tasks={"run": run})
