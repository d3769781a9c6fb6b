from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from data_paths import odd_tables, tables
from pyspark.sql import functions as F

from riskline.llm.near_copies import drop_near_copies, fewest_matches, near_copies, overlaps


def runs(text, length=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def by_hand(texts, threshold=0.8):
    """Numbers of links and classes from all pairs that share a run."""
    sets = [runs(t) for t in texts]
    where = defaultdict(list)
    for i, s in enumerate(sets):
        for run in s:
            where[run].append(i)
    shared = Counter((i, j) for at in where.values() for i in at for j in at if i < j)
    links, root = Counter(), list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for (i, j), n in shared.items():
        if n / (len(sets[i]) + len(sets[j]) - n) >= threshold:
            links[i] += 1
            links[j] += 1
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [links[i] for i in range(len(texts))], [find(i) for i in range(len(texts))]


@pytest.mark.parametrize("folder", [tables, odd_tables])
def test_all_links_are_found(spark, folder):
    docs = spark.read.parquet(folder() + "/documents.parquet")
    texts = dict(sorted((r.doc_id, r.text) for r in docs.collect()))
    ids, (links, roots) = list(texts), by_hand(list(texts.values()))
    got = {r.doc_id: r for r in near_copies(docs).collect()}
    assert [got[i].n_links for i in ids] == links
    assert [got[i].class_id for i in ids] == [ids[r] for r in roots]
    assert [got[i].kept for i in ids] == [ids[r] == i for i, r in zip(ids, roots)]


def test_large_group_of_near_copies(corpus):
    random.seed(3)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(700):
        words = base.copy()
        for _ in range(random.randrange(4)):
            words[random.randrange(200)] = str(random.random())
        texts.append(" ".join(words))
    links, _ = by_hand(texts)
    got = sorted(near_copies(corpus(list(enumerate(texts)))).collect())
    assert [r.n_links for r in got] == links
    assert {r.class_id for r in got} == {0}


def test_odd_rows(corpus):
    long_text = " ".join(map(str, range(60_000)))
    rows = [(1, None), (2, ""), (3, "a b"), (4, "a  b"), (5, "a b c"), (5, "a b c"), (None, "a b c"), (None, "z"), (6, long_text), (7, long_text + " x")]
    docs = corpus(rows).withColumns({"row": F.lit("x"), "key_a": F.lit(1)})
    got = near_copies(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.class_id, r.n_links) for r in got if r.doc_id} == {1: (1, 0), 2: (2, 0), 3: (3, 1), 4: (3, 1), 5: (5, 2), 6: (6, 1), 7: (6, 1)}
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 5, 6]
    assert near_copies(docs.limit(0)).count() == 0


def test_pruning_bound():
    # 200,000 draws of a similarity and its matches: the share that reaches 0.8 with so few matches.
    draws = np.random.default_rng(1)
    similarity = draws.random(200_000)
    matches = draws.binomial(20, similarity)
    limit = fewest_matches(20, 0.8, 0.01)
    assert (similarity[matches == limit - 1] >= 0.8).mean() < 0.01 <= (similarity[matches == limit] >= 0.8).mean() + 0.005


def test_overlaps_in_parts():
    draws = np.random.default_rng(2)
    sets = [np.unique(draws.integers(0, 50, draws.integers(0, 40))) for _ in range(9)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert overlaps(sets, columns=40).tolist() == want
