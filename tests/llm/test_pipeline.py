from __future__ import annotations

import corpus_pipeline
from data_paths import odd_tables


def test_stages_in_a_row(spark):
    folder = odd_tables()
    docs = before = spark.read.parquet(folder + "/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).toArrow())
        assert docs.columns == before.columns
        seen[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    assert len(seen["language"]) > len(seen["exact copies"]) > len(seen["near copies"]) > 500
    assert set(seen["mixture"]) == set(seen["near copies"])
    assert len(seen["mixture"]) > len(seen["near copies"])


def test_run(spark):
    result = corpus_pipeline.run(spark, odd_tables())
    assert result.filter("size(ids) = 0").count() == 0
    assert result.count() > 500
