import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from dialtide.llm.corpus import read_corpus
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_words
from tests.support import collect_sorted_rows


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows, benchmark_text):
        docs_df = make_documents_df(spark, rows).withColumns(
            {
                "lang": when(col("doc_id") != 2, "en"),
                "source": when(col("doc_id") > 3, "web"),
            }
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        benchmark_df = spark.createDataFrame(
            [(1, benchmark_text)], "item_id long, text string"
        )
        benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_only_its_target_documents(spark, corpus, tmp_path):
    clean_text, other_text, benchmark_text = (
        " ".join(generate_words(seed, 100)) for seed in (1, 2, 3)
    )
    rows = [
        (1, clean_text),
        (2, other_text),
        (3, "404"),
        (4, clean_text.replace(" ", "\n")),
        (5, f"{other_text} w1"),
    ]
    source = corpus(
        [*rows, (6, f"w1 {benchmark_text}"), *make_edge_case_rows(long_words=5000)],
        benchmark_text,
    )
    pieces_df = corpus_pipeline.run(spark, source, target=str(tmp_path / "out"))

    docs_df = read_corpus(spark, source)
    doc_ids_by_stage = []
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        output_df = spark.read.parquet(str(tmp_path / "out" / stage_name))
        assert (
            output_df.dtypes == docs_df.dtypes
            and output_df.exceptAll(docs_df).isEmpty()
        )
        doc_ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    output_df.filter("doc_id BETWEEN 1 AND 6"), "doc_id"
                )
            ]
        )
        docs_df = output_df
    assert doc_ids_by_stage == [[1, 2, 4, 5, 6], [1, 2, 5, 6], [1, 2, 6], [1, 2]]
    assert collect_sorted_rows(
        pieces_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")


def test_empty_corpus_produces_empty_output(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([], "an item")).collect() == []
