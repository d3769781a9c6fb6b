from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import pytest
import tiktoken
from data_paths import odd_tables
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskline.llm import byte_pairs
from riskline.llm.byte_pairs import SPLIT_PATTERN, BytePairs, EditedPiece, decode_ids, encode_texts, tokenised_documents
from riskline.llm.words import slices

FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]


def rank_file(name=FILES[1]):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=FILES)
def vocabulary(request):
    with open(rank_file(request.param), "rb") as file:
        return BytePairs.from_file(file.read())


@pytest.fixture(scope="module")
def other(vocabulary):
    return tiktoken.Encoding("other", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_same_ids_as_the_merge_loop(vocabulary, other):
    @settings(max_examples=400, deadline=None)
    @given(st.text(st.sampled_from("abcdethionsTh éàü漢字ñ   \n\t\x1c\xa012.,'s!?😀\x00")) | st.text())
    def check(text):
        text = text.encode("utf-8", "ignore").decode()
        ids = vocabulary.encode(text)
        assert ids == other.encode_ordinary(text)
        assert vocabulary.decode(ids).decode() == text

    check()


def test_long_piece(vocabulary, other):
    text = "abracadabra" * 3000
    assert vocabulary.encode(text) == other.encode_ordinary(text)


def test_edits_keep_the_encoding_current(vocabulary):
    @settings(max_examples=150, deadline=None)
    @given(st.text("abenth", min_size=80, max_size=200), st.integers(0, 80), st.integers(0, 20), st.text("abenth", max_size=9))
    def check(text, start, length, new):
        piece = EditedPiece(vocabulary, text.encode())
        piece.replace(start, min(start + length, len(text)), new.encode())
        piece.append(b"tion")
        assert piece.last == vocabulary.extend(piece.text, [])

    check()


def test_odd_tables(spark, other):
    with open(rank_file(), "rb") as file:
        multi = tiktoken.Encoding("multi", pat_str=SPLIT_PATTERN, mergeable_ranks=BytePairs.from_file(file.read()).ranks, special_tokens={})
    got = {r.doc_id: r for r in tokenised_documents(spark, odd_tables()).collect()}
    docs = spark.read.parquet(odd_tables() + "/documents.parquet").collect()
    for d in docs:
        ids, r = multi.encode_ordinary(d.text or ""), got[d.doc_id]
        want = (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((d.text or "").encode()).hexdigest())
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == want


def test_odd_rows(corpus):
    docs = corpus([(1, None), (None, ""), (2, "a b"), (2, "a b"), (3, "x " * 100_000)]).withColumns({"ids": F.lit("old"), "n": F.lit(1)})
    got = decode_ids(encode_texts(docs, rank_file()), rank_file()).collect()
    assert sorted(len(r.ids) for r in got) == [0, 0, 2, 2, 100_001]
    assert all(bytes(r.decoded).decode() == (r.text or "") and r.n == 1 for r in got)
    assert encode_texts(docs.limit(0), rank_file()).count() == 0


def test_decoding_builds_no_tables_for_encoding(monkeypatch):
    # made-up vocabulary of two letters and their pair
    monkeypatch.setattr(BytePairs, "__init__", None)
    tokens = byte_pairs._vocabulary(b"YQ== 0\nYg== 1\nYWI= 2\n", byte_pairs.token_bytes)
    assert tokens == {0: b"a", 1: b"b", 2: b"ab"}
    assert byte_pairs._decoded(tokens, pa.array([[2, 0], None, []])).to_pylist() == [b"aba", None, b""]


def test_memory_follows_neither_the_batch_nor_the_words_in_it(monkeypatch):
    # made-up vocabulary of two letters and their pair
    vocabulary = BytePairs({b"a": 0, b"b": 1, b"ab": 2, b" ": 3})
    sizes, encode = [], vocabulary.encode_pieces
    monkeypatch.setattr(vocabulary, "encode_pieces", lambda pieces: sizes.append(len(pieces)) or encode(pieces))
    monkeypatch.setattr(byte_pairs, "PIECES_AT_ONCE", 5)
    words = [f"{n:b}".replace("0", "a").replace("1", "b") for n in range(1, 33)]
    vocabulary.learn([" ".join(words)])
    assert len(sizes) == 7 and max(sizes) == 5
    assert vocabulary.encode(" ".join(words[:3])) == [1, 3, 1, 0, 3, 1, 1]

    ids = pa.array([[1] * 10, None, [2] * 10, [], [0] * 10], pa.list_(pa.int32()))
    parts = list(slices(iter([pa.RecordBatch.from_arrays([ids], ["ids"])]), "ids", 80))
    assert [part.num_rows for part in parts] == [4, 1]
    assert pa.concat_arrays([part.column("ids") for part in parts]).equals(ids)


def test_a_worker_keeps_one_vocabulary():
    # made-up vocabulary of two letters
    content = b"YQ== 0\nYg== 1\n"
    for load in (BytePairs.from_file, byte_pairs.token_bytes):
        assert byte_pairs._vocabulary(content, load) is byte_pairs._vocabulary(content, load)
        assert len(byte_pairs._loaded) == 1


def test_words_that_recur_are_encoded_once(monkeypatch):
    # made-up vocabulary of two letters and a space
    vocabulary = BytePairs({b"a": 0, b"b": 1, b" ": 2})
    asked, encode = [], vocabulary.encode_pieces
    monkeypatch.setattr(vocabulary, "encode_pieces", lambda pieces: asked.extend(pieces) or encode(pieces))
    monkeypatch.setattr(byte_pairs, "CACHED_WORDS", 3)
    for text in ("a b", "a ab", "a ba", "a bb"):
        vocabulary.learn([text])
        assert vocabulary.encode(text) == [{"a": 0, "b": 1, " ": 2}[c] for c in text]
    assert asked.count(b" a") == 1 and len(vocabulary._words) <= 3
