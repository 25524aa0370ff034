import pytest
from pyspark.sql.functions import col, lit, regexp_replace

from dialtide.llm import web_pages
from dialtide.llm.corpus import read_corpus
from dialtide.llm.language_id import (
    identify_languages,
    identify_page_languages,
    page_languages,
)
from dialtide.llm.trigram_model import TrigramModel
from tests.llm.texts import make_documents_df, make_edge_case_rows
from tests.support import collect_sorted_rows

# Two synthetic languages in which the word "hotel" is equally frequent.
GERMAN, FRENCH = "zug zug zug", "oui oui oui"


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (f"{GERMAN} hotel", "de-AT"),
        (f"{FRENCH} hotel", "FR"),
        ("x", None),
        (None, "it"),
    ]
    return TrigramModel.fit(
        spark.createDataFrame(training_rows, "text string, lang string")
    )


def test_classifies_held_out_documents_accurately(spark, sample):
    docs_df = read_corpus(spark, sample)
    model = TrigramModel.fit(docs_df.where("doc_id % 2 = 0"))
    result_df = identify_languages(
        docs_df.where("doc_id % 2 = 1"), model, host=col("source")
    )
    labeled_pdf = result_df.join(docs_df, "doc_id").toPandas()
    assert (labeled_pdf["language"] == labeled_pdf["lang"]).mean() > 0.98
    assert labeled_pdf["accepted"].mean() > 0.99


def test_sample_page_predictions_match_declared_language(spark, sample):
    pages_df = read_corpus(spark, sample, "pages")
    declared_df = pages_df.select(
        "page_id", web_pages.extract_declared_language("html").alias("declared")
    )
    labeled_pdf = page_languages(spark, sample).join(declared_df, "page_id").toPandas()
    assert len(labeled_pdf) == pages_df.count()
    text_accuracy, fused_accuracy = (
        (labeled_pdf[column] == labeled_pdf["declared"]).mean()
        for column in ("text_language", "language")
    )
    assert fused_accuracy >= text_accuracy > 0.9


def test_each_signal_resolves_ambiguous_text_without_overriding_clear_text(
    spark, model
):
    cases = {
        "markup": ("https://a.test/", '<html lang="fr-CA">hotel', "fr"),
        "suffix": ("https://example.fr/", "hotel", "fr"),
        "host": ("https://fr.german.example/", "hotel", "fr"),
        "site": ("https://new.french.example/", "hotel", "fr"),
        "other site": ("https://new.german.example/", "hotel", "de"),
        "corpus": (None, "hotel", "de"),
        "text": (
            "https://www.french.example/",
            f"<html lang=fr>{GERMAN} {GERMAN}",
            "de",
        ),
        "foreign": (
            "https://www.french.example/",
            "<html lang=fr>совсем другой язык",
            "und",
        ),
        "nothing": ("https://www.french.example/", None, "und"),
    }
    background_pages = [
        *[("https://www.german.example/", GERMAN)] * 30,
        *[("https://fr.german.example/", FRENCH)] * 10,
        *[("https://www.french.example/", f"<html lang=fr>{FRENCH}")] * 10,
    ]
    rows = [
        (n, *page[:2]) for n, page in enumerate([*cases.values(), *background_pages])
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    actual = dict(
        collect_sorted_rows(
            identify_page_languages(pages_df, model), "page_id", "language"
        )
    )
    assert {name: actual[n] for n, name in enumerate(cases)} == {
        k: v[2] for k, v in cases.items()
    }


def test_edge_cases_ties_and_language_allowlist(spark, model):
    rows = [*make_edge_case_rows(), (1, GERMAN), (2, FRENCH), (3, "12 + 30 = 42")]
    result_df = identify_languages(make_documents_df(spark, rows), model, wanted=["fr"])
    assert result_df.count() == len(rows)
    assert collect_sorted_rows(result_df.where("accepted"), "doc_id") == [(2,)]
    no_letters_df = result_df.where(col("doc_id").isin(3, 9000, 9001, 9002))
    assert (
        collect_sorted_rows(no_letters_df, "language", "confidence")
        == [("und", 0.0)] * 4
    )

    tied_df = identify_languages(make_documents_df(spark, [(1, "hotel")]), model)
    assert collect_sorted_rows(tied_df, "language", "accepted") == [("de", False)]


def test_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    empty_model = TrigramModel.fit(
        spark.createDataFrame([], "text string, lang string")
    )
    result_df = identify_languages(make_documents_df(spark, [(1, GERMAN)]), empty_model)
    assert collect_sorted_rows(result_df, "language", "accepted") == [("und", False)]


def test_extracts_url_and_html_fields(spark):
    host = web_pages.extract_host(lit("HTTPS://user@News.Example.co.uk.:8080/a.b?c=@d"))
    meta_html = '<META content="es" http-equiv="Content-Language"><html data-lang="x">'
    page_html = "<nav>menu</nav>a<!-- <p>b --><SCRIPT>x='</p>'</script><p>c&amp;d < e<style>open"
    result_df = spark.range(1).select(
        host,
        web_pages.extract_registered_domain(host),
        web_pages.extract_tld(host),
        web_pages.extract_tld(lit("192.0.2.1")),
        web_pages.extract_declared_language(lit(meta_html)),
        regexp_replace(web_pages.extract_visible_text(lit(page_html)), " ", ""),
    )
    assert result_df.first() == (
        "news.example.co.uk",
        "example.co.uk",
        "uk",
        None,
        "es",
        "acd<e",
    )
