from __future__ import annotations

import re
from collections import defaultdict

import pytest
from data_paths import odd_tables, tables
from pyspark.sql import functions as F

from riskline.llm.mixing import deal_blocks, draw_mixture, mix_sources, mixed_documents, source_targets


def shared_by_hand(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0):
    """Deal by weight, fix the sources above their bound, deal what is left over again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        rate = left / sum(weight[s] for s in free)
        over = {s for s in free if rate * weight[s] > most * sizes[s]}
        target |= {s: most * sizes[s] if over else rate * weight[s] for s in over or free}
        left -= sum(target[s] for s in over)
        free = free - over if over else set()
    return target


@pytest.mark.parametrize("folder", [tables, odd_tables])
def test_targets_and_words_taken(spark, folder):
    got = mixed_documents(spark, folder()).collect()
    texts = {r.doc_id: r for r in spark.read.parquet(folder() + "/documents.parquet").collect()}
    assert sorted(r.doc_id for r in got) == sorted(texts)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id].text or ""))
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    want = shared_by_hand(sizes)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    for source, words in taken.items():
        assert abs(words - want[source]) <= 1


def test_lower_bound_is_reshared(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 100), ("c", 100), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes, [5, 2, 1], 1.5, 2.0, least=1.0).collect()}
    assert got["a"] == pytest.approx(1800 - got["b"] - got["c"])
    assert got["b"] == pytest.approx(200)
    assert 100 <= got["c"] <= 200
    assert got[None] == 0


def test_blocks_are_dealt_once_and_evenly(spark):
    quotas = spark.createDataFrame([(1, 100), (2, 37), (3, 1)], "source_key long, blocks int")
    dealt = deal_blocks(quotas, 6, seed=3).collect()
    assert len({(r.source_key, r.block) for r in dealt}) == len(dealt) == 138
    by_shard = defaultdict(int)
    for r in dealt:
        by_shard[r.shard] += 1
    assert sorted(by_shard) == list(range(6))
    assert max(by_shard.values()) - min(by_shard.values()) <= 3


def test_odd_rows(spark, corpus):
    rows = [(1, None, "en", None), (2, "", "en", "a"), (3, "one two", "en", "a"), (3, "one two", "en", "a"), (None, "x " * 30_000, "en", "b")]
    docs = corpus(rows).withColumn("slot", F.lit(1))
    plan = mix_sources(docs, shards=3).collect()
    assert len({r.row for r in plan}) == 5
    assert sum(r.words for r in plan) == round(1.5 * 30_004)
    drawn = draw_mixture(docs, least=1.0, shards=3)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {3, None}
    assert mix_sources(docs.limit(0)).count() == 0
    assert [r.words for r in mix_sources(docs.filter("doc_id < 3")).collect()] == [0, 0]


def test_same_mixture_for_any_partitioning(corpus):
    rows = [(i, "w " * (i % 9), "en", f"s{i % 4}") for i in range(300)]
    one, other = (sorted(map(str, mix_sources(corpus(rows, n), shards=5).drop("row").collect())) for n in (2, 9))
    assert one == other
