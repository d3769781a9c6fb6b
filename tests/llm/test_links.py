from __future__ import annotations

import random
from collections import Counter

import numpy as np

from riskline.llm.links import block_pairs, components, connect, pairs_within, whole_tasks


def by_hand(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_components(spark):
    random.seed(1)
    chain = [(i, i + 1) for i in range(100, 140)]
    links = [(random.randrange(300, 600), random.randrange(300, 600)) for _ in range(130)] + chain + [(7, 7), (900, -5), (900, -5)]
    want = {x: c for x, c in by_hand([p for p in links if p[0] != p[1]]).items()}
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(want) and {r.node: r.component for r in got} == want
    assert components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
    a, b = (np.array(x) for x in zip(*((a, b) for a, b in links if a > 0 and b > 0)))
    assert {i: c for i, c in enumerate(connect(901, a, b)) if i in want and i < 900} == {i: c for i, c in want.items() if 0 < i < 900}


def test_every_pair_meets_once(spark):
    members = [(g, m) for g, n in ((1, 35), (2, 4), (3, 1)) for m in range(n)]
    dealt = block_pairs(spark.createDataFrame(members, "g long, m long"), "g", "m", block=8)
    batches = dealt.orderBy("task").toArrow().to_batches(max_chunksize=7)
    met = Counter()
    for table in whole_tasks(iter(batches), rows=10):
        rows = table.to_pylist()
        for i, j in pairs_within(table.column("task").to_numpy(), table.column("side").to_numpy()):
            for x, y in zip(i, j):
                met[rows[x]["g"], *sorted((rows[x]["m"], rows[y]["m"]))] += 1
    assert set(met.values()) == {1}
    assert len(met) == 35 * 34 // 2 + 6
