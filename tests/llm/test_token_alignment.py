from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from data_paths import tables
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskline.llm.token_alignment import align_tokens, byte_level_tokens, piece_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
NOTHING = (0, 0, 0, 0, 0, 0, "")


def expected(texts: list[str | None]) -> list[tuple]:
    """The same measures by comparing all pairs of token ends, text by text."""
    a_model, b_model = Tokenizer.from_file(VOCABULARY), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    a_model.encode_special_tokens = True
    a_tokens, b_tokens = byte_level_tokens(open(VOCABULARY, encoding="utf-8").read()), piece_tokens(b_model)

    def ends(ids, tokens):
        at, out = 0, []
        for i in ids:
            at += len(tokens[i])
            out.append(at)
        return out

    found = []
    for text in texts:
        a, b = a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or "")
        data = (" " + (text or "")).encode()
        if not text or b"".join(a_tokens[i] for i in a) != data or b"".join(b_tokens[i] for i in b) != data:
            found.append(None)
            continue
        a_ends, b_ends = ends(a, a_tokens), ends(b, b_tokens)
        at = {end: i for i, end in enumerate(b_ends)}
        links = [(i, at[end]) for i, end in enumerate(a_ends) if end in at]
        groups, i0, j0 = [], 0, 0
        for i, j in links:
            groups.append(",".join(map(str, a[i0 : i + 1])) + "|" + ",".join(map(str, b[j0 : j + 1])))
            i0, j0 = i + 1, j + 1
        found.append((len(a), len(b), [(a[i], b[j]) for i, j in links], hashlib.sha256(";".join(groups).encode()).hexdigest()))
    count = Counter(pair for row in found if row for pair in row[2])
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    out = []
    for row in found:
        if row is None:
            out.append(NOTHING)
            continue
        n_a, n_b, links, digest = row
        best = sum(count[pair] == highest[pair[1]] for pair in links)
        out.append((n_a, n_b, len(links), len(links), best, sum(count[pair] for pair in links), digest))
    return out


def test_matches_plain_comparison(spark):
    docs = spark.read.parquet(tables("sf0.001") + "/documents.parquet")
    texts = docs.collect()
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, VOCABULARY, MODEL)[0].collect()}
    assert got == dict(zip((r.doc_id for r in texts), expected([r.text for r in texts])))


def test_odd_texts(corpus):
    texts = [None, "", " ", "a", "a", "a  b\n\n c", "<|endoftext|> <s> </s>", "▁x", "é \U0001f600 \x00", "word " * 50_000, "ﬁ  x"]
    docs = corpus([(i if i != 3 else None, t) for i, t in enumerate(texts)]).withColumns({"copies": F.lit("x"), "text_sha256": F.lit(1)})
    measures, pairs = align_tokens(docs, VOCABULARY, MODEL)
    want = expected(texts)
    assert sorted(tuple(r)[1:] for r in measures.collect()) == sorted(want)
    assert want[7] == NOTHING and want[6] != NOTHING
    assert pairs.agg(F.sum("links")).first()[0] == sum(row[3] for row in want)
    nothing, none = align_tokens(docs.limit(0), VOCABULARY, MODEL)
    assert nothing.count() == none.count() == 0
