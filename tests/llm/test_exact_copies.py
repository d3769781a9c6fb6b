from __future__ import annotations

import hashlib

from data_paths import tables
from pyspark.sql import functions as F
from sql_compare import assert_same

from riskline.llm.exact_copies import DOCUMENT_COPIES_SQL, document_copies, drop_exact_copies, exact_copies


def test_matches_sql(spark):
    assert_same(document_copies(spark, tables()), DOCUMENT_COPIES_SQL, tables())


def test_odd_rows(corpus):
    long_text = "word " * 50_000
    docs = corpus([(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (None, "a"), (None, "b"), (5, long_text), (6, long_text), (7, "a ")])
    docs = docs.withColumns({"keep_id": F.lit("x"), "digest": F.lit("y")})
    got = exact_copies(docs).collect()
    assert len(got) == 10
    by_text = {r.text_sha256: r for r in got if r.kept}
    assert len(by_text) == sum(r.kept for r in got) == 5
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (by_text[sha("a")].keep_id, by_text[sha("a")].group_size) == (2, 4)
    assert by_text[sha("")].keep_id == 4
    assert by_text[sha("b")].keep_id is None
    assert by_text[sha(long_text)].keep_id == 6
    smallest = [r for r in exact_copies(docs, keep="smallest").collect() if r.kept and r.text_sha256 == sha("a")]
    assert [r.doc_id for r in smallest] == [1]


def test_filter_keeps_one_row_of_each_text(corpus):
    docs = corpus([(1, "a"), (2, "a"), (2, "a"), (3, None), (None, ""), (None, "b"), (None, "b")]).withColumn("key_a", F.lit(1))
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text) == [(0, "b"), (2, "a")]
    assert kept.count() == 3


def test_many_runs_and_empty_table(corpus):
    docs = corpus([(i, str(i % 7)) for i in range(600)], partitions=40)
    kept = exact_copies(docs).filter("kept").collect()
    assert sorted(r.doc_id for r in kept) == list(range(593, 600))
    assert exact_copies(docs.limit(0)).count() == 0
