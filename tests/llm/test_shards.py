from __future__ import annotations

import zlib
from collections import Counter

from data_paths import tables
from pyspark.sql import functions as F

from riskline.llm.shards import assign_shards, even_topology, sharded_documents, tree_shard


def test_documents_fill_shards_without_gaps(spark):
    got = sharded_documents(spark, tables()).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(tables() + "/documents.parquet").collect()}
    assert len(got) == len(texts)
    slots = {}
    for r in got:
        assert (r.size, r.text_crc32, r.law) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]), "key")
        assert r.grown_shard in (r.shard, 24)
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 10 < sum(r.grown_shard == 24 for r in got) < 80


def test_share_follows_weight_and_moves_stay_in_the_changed_subtree(spark):
    before = [("a", "a1", 0, 1.0), ("a", "a1", 1, 3.0), ("a", "a2", 2, 2.0), ("b", "b1", 3, 2.0), ("c", "c1", 4, 0.0)]
    after = [("a", "a1", 0, 1.0), ("a", "a1", 1, 1.0), ("a", "a2", 2, 2.0), ("b", "b1", 3, 2.0)]
    ids = spark.range(20_000)
    got = ids.select(tree_shard(F.col("id"), before).alias("x"), tree_shard(F.col("id"), after).alias("y")).collect()
    counts = Counter(r.x for r in got)
    for shard, share in ((0, 1 / 8), (1, 3 / 8), (2, 1 / 4), (3, 1 / 4)):
        assert abs(counts[shard] / 20_000 - share) < 0.015
    assert 4 not in counts
    # Region a and rack a1 got lighter: nothing moves into them from b, nor within what kept its weight.
    assert not [r for r in got if r.x == 3 and r.y != 3]
    assert not [r for r in got if r.x == 2 and r.y in (0, 1)]


def test_odd_rows(corpus):
    docs = corpus([(1, None), (1, "a"), (None, "a"), (None, None), (None, "b " * 50_000), (2, "a"), (2, "a")]).withColumn("shard", F.lit("x"))
    got = assign_shards(docs, even_topology(5)).collect()
    assert len(got) == 7
    assert len({r.shard for r in got if r.doc_id is None}) == 1
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(docs.limit(0), even_topology(5)).count() == 0
