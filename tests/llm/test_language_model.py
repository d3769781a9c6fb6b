from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from data_paths import odd_tables, tables
from pyspark.sql import functions as F

from riskline.llm import language_model
from riskline.llm.elias_fano import EliasFano
from riskline.llm.language_model import document_scores, score_texts
from riskline.llm.words import Words


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.mark.parametrize("top", [10, 5000, 2**40, 2**64 - 1])
@pytest.mark.parametrize("n", [1, 70, 3000])
def test_elias_fano_search(top, n):
    draws = np.random.default_rng(n)
    values = np.sort(draws.integers(0, top, n, dtype=np.uint64, endpoint=True))
    coded = EliasFano(values)
    asked = np.concatenate([values, draws.integers(0, top, 500, dtype=np.uint64, endpoint=True), np.array([0, top], np.uint64)])
    assert (coded.successor(asked) == np.searchsorted(values, asked)).all()
    assert ((coded.find(asked) >= 0) == np.isin(asked, values)).all()


@pytest.mark.parametrize("folder", [tables, odd_tables])
def test_counts_base_and_held_out_gain(spark, folder):
    docs = {r.doc_id: r.text for r in spark.read.parquet(folder() + "/documents.parquet").collect()}
    out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in docs}
    counts = Counter(t for i, text in docs.items() if not out[i] for t in tokens(text))
    total = counts.total()
    got = document_scores(spark, folder()).collect()
    assert len(got) == len(docs)
    for r in got:
        mine = tokens(docs[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[r.doc_id], len(mine), sum(t in counts for t in mine), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in mine))
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def by_hand(texts, text):
    """Log10 probability of a text under the bigram model of others, from plain counts."""
    pairs = Counter(p for t in texts for p in zip(["<begin>", *tokens(t)], tokens(t)))
    words, contexts = Counter(), Counter()
    for (context, word), n in pairs.items():
        words[word] += n
        contexts[context] += n
    mass = words.total() + len(words) + 1
    asked = zip(["<begin>", *tokens(text)], tokens(text))
    return sum(math.log10((pairs[c, w] + 20 * (words[w] + 1) / mass) / (contexts[c] + 20)) for c, w in asked)


def test_contexts_with_similar_hashes_stay_apart(corpus):
    names = [f"w{i}" for i in range(20_000)]
    high = Words(pa.array([" ".join(names)])).hashes() >> np.uint64(44)
    order = np.argsort(high, kind="stable")
    at = np.flatnonzero(np.diff(high[order]) == 0)[0]
    one, other = names[order[at]], names[order[at + 1]]
    texts = [f"{one} yes"] * 50 + [f"{other} no"] * 50  # made-up texts
    asked = [f"{one} no", f"{other} yes", f"{one} yes", "new"]
    got = {r.doc_id: r.score for r in score_texts(corpus(list(enumerate(texts + asked))), F.col("doc_id") >= 100).collect()}
    assert [got[100 + i] for i in range(4)] == pytest.approx([by_hand(texts, t) for t in asked], abs=0.01)


def test_frequent_words_spread_over_shards(corpus):
    texts = [f"the w{i} the w{i + 1} end" for i in range(300)]  # made-up texts
    sent = []
    the = Words(pa.array(["the"])).hashes()[0]
    batch = pa.RecordBatch.from_pydict({"row": range(300), "doc_id": range(300), "held_out": [False] * 300, "text": texts})
    frequent = language_model.Frequent(np.array([the]), np.array([600]))
    for routed in language_model._route(iter([batch]), 8, frequent):
        sent += [int((np.frombuffer(t, np.uint64) == the).sum()) for t in routed.column("tokens").to_pylist()]
    assert len(sent) == 8 and max(sent) < 2 * sum(sent) / 8
    asked = ["the w5 the end", "w7 the new"]
    got = {r.doc_id: r.score for r in score_texts(corpus(list(enumerate(texts + asked))), F.col("doc_id") >= 300).collect()}
    assert [got[300], got[301]] == pytest.approx([by_hand(texts, t) for t in asked], abs=0.05)


def test_smoothing_counts_all_words_exactly(corpus):
    texts = [" ".join(f"w{i}" for i in range(at, at + 100)) for at in range(0, 9000, 100)]  # made-up texts
    got = score_texts(corpus(list(enumerate([*texts, "new"]))), F.col("doc_id") == 90).filter("held_out").first()
    assert got.score == pytest.approx(by_hand(texts, "new"), abs=1e-6)


def test_odd_rows(corpus):
    docs = corpus([(1, None), (2, ""), (3, "a B"), (3, "a B"), (None, "a b"), (4, "the " * 40_000)]).withColumns({"row": F.lit("x"), "held_out": F.lit(1)})
    got = score_texts(docs, F.col("doc_id") == 3).collect()
    assert sorted((r.n_tokens, r.n_known) for r in got) == [(1, 1), (1, 1), (3, 3), (3, 3), (3, 3), (40_001, 40_001)]
    assert all(r.score < 0 for r in got)
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0
    assert score_texts(docs, F.lit(True)).filter("n_known = 0").count() == 6


def test_many_short_texts_in_one_slice():
    texts = [f"w{i % 1000} x" for i in range(70_000)]  # made-up texts
    batch = pa.RecordBatch.from_pydict({"row": range(70_000), "doc_id": range(70_000), "held_out": [i % 7 == 2 for i in range(70_000)], "text": texts})
    none = language_model.Frequent(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    routed = sorted((row for part in language_model._route(iter([batch]), 5, none) for row in part.to_pylist()), key=lambda row: row["shard"])
    scored = [part for k in range(5) for part in language_model._shard_scores((row for row in routed if row["shard"] == k), 1e6, none)]
    (got,) = language_model._documents(iter(scored))
    assert got.column("doc_id").to_pylist() == list(range(70_000))
    assert got.column("held_out").to_pylist() == [i % 7 == 2 for i in range(70_000)]
    assert set(got.column("n_tokens").to_pylist()) == {3}
    scores = got.column("score").to_numpy()
    assert scores[1000:2000] == pytest.approx(scores[69_000:])


def test_shards_answer_only_for_documents_they_hold():
    texts = [" ".join(f"w{i * j % 9973}" for j in range(1, 200)) for i in range(1, 1001)]  # made-up texts
    batch = pa.RecordBatch.from_pydict({"row": range(1000), "doc_id": range(1000), "held_out": [False] * 1000, "text": texts})
    none = language_model.Frequent(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    for shards in (50, 5000):
        routed = [row for part in language_model._route(iter([batch]), shards, none) for row in part.to_pylist()]
        assert sum(len(row["documents"]) // 4 for row in routed) <= 200 * 1000
