from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from data_paths import odd_tables, tables
from pyspark.sql import functions as F

from riskline.llm import repeated_passages
from riskline.llm.fm_index import FMIndex
from riskline.llm.repeated_passages import documents_without_repeats, remove_repeated_passages


def by_hand(texts, length=35):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    windows = Counter(tuple(w[i : i + length]) for w in split for i in range(len(w) - length + 1))
    out = []
    for words in split:
        gone = set()
        for i in range(len(words) - length + 1):
            if windows[tuple(words[i : i + length])] > 1:
                gone.update(range(i, i + length))
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def test_index_counts_back():
    draws = np.random.default_rng(1)
    lengths, weights = draws.integers(5, 40, 50), draws.integers(1, 3, 50)
    parts = [draws.integers(0, 3, n) for n in lengths]
    index = FMIndex(np.concatenate(parts).astype(np.uint32), lengths, weights)
    got = index.reach_back(index.starts + lengths, lengths)
    text = ["".join(map(str, p)) for p in parts]
    for t, reached in zip(text, got):
        often = [n for n in range(1, len(t) + 1) if sum(w * sum(o.startswith(t[-n:], i) for i in range(len(o))) for o, w in zip(text, weights)) >= 2]
        assert reached == max(often, default=0)


@pytest.mark.parametrize("folder", [tables, odd_tables])
def test_same_as_counting_all_windows(spark, folder):
    docs = {r.doc_id: r.text for r in spark.read.parquet(folder() + "/documents.parquet").collect()}
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in documents_without_repeats(spark, folder()).collect()}
    want = {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in zip(docs, by_hand(docs.values()))}
    assert got == want


def test_no_index_holds_a_very_common_anchor(corpus, monkeypatch):
    random.seed(6)
    word = lambda: str(random.randrange(10**9))
    passage = [word() for _ in range(40)]
    texts = [" ".join([*(word() for _ in range(30)), *passage[i % 4 :], *(word() for _ in range(30))]) for i in range(200)]
    texts += [" ".join(passage[:20] + [word() for _ in range(30)]), "loop " * 200, texts[0]]
    index = repeated_passages._indexed

    def small_only(batches, length):
        words, batches = Counter(), list(batches)
        for batch in batches:
            for anchor, held in zip(batch.column("anchor").to_pylist(), batch.column("words").to_pylist()):
                words[anchor] += len(held) // 4
        assert max(words.values(), default=0) <= 2000
        yield from index(iter(batches), length)

    monkeypatch.setattr(repeated_passages, "INDEX_WORDS", 2000)
    monkeypatch.setattr(repeated_passages, "_indexed", small_only)
    got = sorted(remove_repeated_passages(corpus(list(enumerate(texts)))).collect())
    assert [(r.n_words, r.n_removed, r.kept) for r in got] == by_hand(texts)


def test_odd_rows(corpus):
    random.seed(5)
    word = lambda: str(random.randrange(10**9))
    passage = [word() for _ in range(60)]
    texts = [None, "", "a b", "loop " * 300, " ".join(passage), " ".join(passage[:34]), " ".join(passage[:35])]
    texts += [" ".join([word(), *passage[i : i + 40], word()]) for i in range(20)]
    texts += [" ".join(word() for _ in range(70_000)) + " " + " ".join(passage)] * 2
    texts += [" ".join(passage[:30] + [word()] + passage[31:])]
    docs = corpus(list(enumerate(texts))).withColumns({"doc": F.lit("x"), "words": F.lit(1)})
    got = sorted(remove_repeated_passages(docs).collect())
    assert [(r.n_words, r.n_removed, r.kept) for r in got] == by_hand(texts)
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    twice = corpus([(1, texts[4]), (1, texts[4]), (None, texts[5])])
    assert sorted(r.n_removed for r in remove_repeated_passages(twice).collect()) == [0, 60, 60]
