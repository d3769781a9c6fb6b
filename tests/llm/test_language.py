from __future__ import annotations

import pytest
from data_paths import odd_tables, tables
from pyspark.sql import functions as F

from riskline.llm.language import drop_unidentified, fit_languages, identify_languages, languages_of_documents_and_pages, page_records


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.read.parquet(tables() + "/documents.parquet")
    return fit_languages(docs.filter("doc_id % 2 = 0"))


def records(spark, rows):
    return spark.createDataFrame(rows, "id long, text string, host string, suffix string, declared string")


def test_held_out_accuracy(spark, model):
    docs = spark.read.parquet(tables() + "/documents.parquet").filter("doc_id % 2 = 1 AND n_chars > 100")
    rows = docs.select("lang", "text", *(F.lit(None).cast("string").alias(c) for c in ("host", "suffix", "declared")))
    got = identify_languages(rows, model).collect()
    assert sum(r.lang == r.language for r in got) / len(got) > 0.97


def test_every_document_and_page(spark):
    got = languages_of_documents_and_pages(spark, odd_tables()).collect()
    assert sum(r.doc_id is not None for r in got) == 1000 and sum(r.page_id is not None for r in got) == 250
    declared = {r.page_id: r.declared for r in page_records(spark.read.parquet(odd_tables() + "/pages.parquet")).drop("text").collect()}
    pages = [r for r in got if r.page_id is not None and r.language != "und"]
    assert sum(declared[r.page_id] == r.language for r in pages) / len(pages) > 0.9
    assert all(0 <= r.posterior <= 1.0000001 for r in got)


def test_rare_languages_have_models_in_large_tables(corpus):
    # Made-up texts and labels.
    rows = [(i, "the cat sat on the mat", "en") for i in range(3000)] + [(5000 + i, "kot siedzi na macie", f"x{i}") for i in range(5)]
    assert sorted(fit_languages(corpus(rows), documents=30)) == ["en", "x0", "x1", "x2", "x3", "x4"]


def test_host_and_markup_decide_short_texts(spark, model):
    german = spark.read.parquet(tables() + "/documents.parquet").filter("lang = 'de' AND n_chars > 500").limit(30).collect()
    french = spark.read.parquet(tables() + "/documents.parquet").filter("lang = 'fr' AND n_chars > 500").limit(30).collect()
    rows = [(1000 + i, r.text, "a.de", "de", "de") for i, r in enumerate(german)] + [(2000 + i, r.text, "b.fr", "fr", "fr") for i, r in enumerate(french)]
    rows += [(1, "men", "a.de", "de", None), (2, "men", "b.fr", "fr", None), (3, "men", "new.de", "de", None), (4, "men", None, None, "fr")]
    got = {r.id: r.language for r in identify_languages(records(spark, rows), model).collect()}
    assert (got[1], got[2], got[3], got[4]) == ("de", "fr", "de", "fr")


def test_odd_rows(spark, corpus, model):
    rows = [(1, None, None, None, None), (2, "", "h", "s", "d"), (3, "12 $$ !", "h", "s", "d"), (3, "12 $$ !", "h", "s", "d"), (None, "the " * 50_000, None, None, None)]
    got = identify_languages(records(spark, rows), model).collect()
    assert sorted((r.language, r.posterior > 0) for r in got) == [("en", True)] + [("und", False)] * 4
    assert identify_languages(records(spark, rows).limit(0), model).count() == 0
    docs = spark.read.parquet(odd_tables() + "/documents.parquet").withColumn("scores", F.lit(1))
    kept = drop_unidentified(docs)
    assert kept.columns == docs.columns
    assert 0 < kept.count() < docs.count()
    assert not kept.filter("trim(text) = '' OR text IS NULL").count()
    assert drop_unidentified(docs.limit(0)).count() == 0
