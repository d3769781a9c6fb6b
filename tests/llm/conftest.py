"""Helpers for tests that build small corpora."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def corpus(spark):
    """Makes a table of documents from (doc_id, text) pairs or longer rows."""

    def build(rows, partitions=3):
        full = [(*row, *(None, None, None)[len(row) - 2 :]) for row in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(partitions)

    return build
