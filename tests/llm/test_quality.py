import zlib

import pytest
from pyspark.sql.functions import col, when

from dialtide.llm.corpus import read_corpus
from dialtide.llm.quality import CompressionClassifier, is_held_out, quality_scores
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_words
from tests.support import collect_sorted_rows


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_held_out_predictions_are_accurate_and_calibrated(spark, large):
    scores_df = quality_scores(spark, large).join(
        read_corpus(spark, large, "labels"), "doc_id"
    )
    held_out = scores_df.where("held_out").toPandas()
    assert all(
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in held_out["doc_id"]
    )
    is_correct = held_out["predicted"] == held_out["quality"]
    assert is_correct.groupby(held_out["quality"]).mean().min() > 0.9
    assert ((held_out["score"] - held_out["quality"]) ** 2).mean() < 0.02
    assert held_out["score"].mean() == pytest.approx(
        held_out["quality"].mean(), abs=0.02
    )


def test_scores_ignore_held_out_labels_and_extra_columns(spark, sample, tmp_path):
    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    flipped_labels_df = read_corpus(spark, sample, "labels").withColumn(
        "quality", flipped_quality
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    text_only_df = read_corpus(spark, sample).select("doc_id", "text").repartition(3)
    text_only_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(quality_scores(spark, sample))


def test_classifier_handles_edge_cases_and_considers_end_of_text(spark):
    # Synthetic low-quality text uses the same words, uppercased and with exclamation marks.
    def make_text(seed, high_quality, num_words=150):
        text = " ".join(generate_words(seed, num_words, 50))
        return text if high_quality else text.replace(" ", "!! ").upper()

    train_df = make_documents_df(
        spark, [*make_edge_case_rows(), *((n, make_text(n, n % 2)) for n in range(120))]
    )
    labels = [
        *((n, n % 2) for n in range(120)),
        (1, 1),
        (2, 1),
        (None, 1),
        (9000, 0),
        (9003, None),
    ]
    classifier = CompressionClassifier.fit(
        train_df, make_labels_df(spark, labels), max_rows=100
    )

    text_with_junk_suffix = make_text(500, True, 500) + make_text(501, False, 5000)
    rows = [
        *make_edge_case_rows(),
        (1, make_text(502, True)),
        (2, make_text(503, False)),
        (3, text_with_junk_suffix),
    ]
    scores = collect_sorted_rows(
        classifier.score(make_documents_df(spark, rows)), "doc_id", "score"
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    score_by_id = dict(scores)
    assert (
        score_by_id[1] > 0.9
        and score_by_id[2] < 0.1
        and score_by_id[3] < 0.5
        and score_by_id[9000] == score_by_id[9001]
    )


def test_classifier_handles_no_labels_single_class_and_empty_input(spark):
    docs_df = make_documents_df(spark, [(n, "same text " * 200) for n in range(20)])
    no_labels_model = CompressionClassifier.fit(docs_df, make_labels_df(spark, []))
    assert set(collect_sorted_rows(no_labels_model.score(docs_df), "score")) == {(0.5,)}
    positive_only_model = CompressionClassifier.fit(
        docs_df, make_labels_df(spark, [(n, 1) for n in range(20)])
    )
    assert positive_only_model.score(docs_df).first().score > 0.5
    assert positive_only_model.score(make_documents_df(spark, [])).collect() == []
