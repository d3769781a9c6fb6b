"""Align the tokens of two tokenizers over a corpus, each distinct text once.

Both tokenizers cut the same bytes, so their tokens can be matched by where they
end. Offsets where a token of either ends cut a text into groups; the last tokens
of a group are linked. How often two ids are linked over the whole corpus tells
which tokens stand for each other.

Corpora repeat texts, and tokenising is the costly part. Rows are therefore first
grouped by their full text, and each distinct text is tokenised and aligned once.
Its links count as often as the text occurs, and its measures are joined back to
the ids of its documents.

Two linked tokens end at the same byte, so the bytes of the shorter one end the
longer one. That leaves few id pairs, found from the two vocabularies alone, and
the table of their counts has a fixed size however large the corpus is.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskline.llm.words import slices
from riskline.session import materialise, ship_package, table_path

ALIGNED = "text_sha256 binary, copies long, n_a long, n_b long, groups_sha256 string, pairs array<int>"
MEASURES = "text_sha256 binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others follow from code point 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_tokens(vocabulary: str) -> list[bytes]:
    """Bytes of each id of a byte-level BPE vocabulary in JSON."""
    alphabet = byte_level_alphabet()
    ids = json.loads(vocabulary)["model"]["vocab"]
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = bytes(alphabet[c] for c in token)
    return tokens


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Bytes of each id of a piece vocabulary, with U+2581 as space and <0xHH> as a byte."""
    piece = lambda i: bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return [piece(i) for i in range(model.get_piece_size())]


def possible_pairs(a_tokens: list[bytes], b_tokens: list[bytes]) -> np.ndarray:
    """Ids (a, b), as a * number of b tokens + b, where one token's bytes end the other's; ascending."""

    def by_bytes(tokens: list[bytes]) -> dict[bytes, list[int]]:
        found: dict[bytes, list[int]] = {}
        for i, token in enumerate(tokens):
            found.setdefault(token, []).append(i)
        return found

    a_ids, b_ids = by_bytes(a_tokens), by_bytes(b_tokens)
    pairs = {a * len(b_tokens) + b for b, token in enumerate(b_tokens) for k in range(len(token)) for a in a_ids.get(token[k:], ())}
    pairs |= {a * len(b_tokens) + b for a, token in enumerate(a_tokens) for k in range(len(token)) for b in b_ids.get(token[k:], ())}
    return np.array(sorted(pairs), np.int64)


class Aligner:
    """Both tokenizers, built from the contents of their files."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a = Tokenizer.from_str(vocabulary)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_tokens, self.b_tokens = byte_level_tokens(vocabulary), piece_tokens(self.b)
        self.pairs = possible_pairs(self.a_tokens, self.b_tokens)
        self._sizes = [np.array([len(t) for t in tokens]) for tokens in (self.a_tokens, self.b_tokens)]
        # Each id as text, with the mark that follows it inside a group and at its group's end.
        ids = lambda n, mark: np.array([f"{i}{mark}".encode() for i in range(n)], object)
        self._texts = [[ids(len(tokens), mark) for mark in marks] for tokens, marks in ((self.a_tokens, ",|"), (self.b_tokens, ",;"))]

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids by each tokenizer, of the text with a space before it; none where the ids don't give back that text."""
        a_ids = [found.ids for found in self.a.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)]
        b_ids = self.b.encode(texts, num_threads=1)
        for text, a, b in zip(texts, a_ids, b_ids):
            data = b" " + text.encode()
            whole = text and b"".join(map(self.a_tokens.__getitem__, a)) == data and b"".join(map(self.b_tokens.__getitem__, b)) == data
            yield (a, b) if whole else ([], [])

    def align(self, a: list[int], b: list[int]) -> tuple[np.ndarray, str]:
        """Numbers of the linked pairs in ``pairs``, one for each group, and a digest of the groups."""
        if not a:
            return np.zeros(0, np.int32), ""
        a, b = np.array(a), np.array(b)
        a_ends, b_ends = np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])
        a_last = b_ends[np.searchsorted(b_ends, a_ends)] == a_ends
        b_last = a_ends[np.searchsorted(a_ends, b_ends)] == b_ends
        # Tokens in the order of the groups, those of the first tokenizer before those of the second.
        a_at, b_at = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        order = np.empty(len(a) + len(b), object)
        order[np.arange(len(a)) + np.concatenate([[0], b_at])[a_group]] = np.where(a_last, self._texts[0][1][a], self._texts[0][0][a])
        order[np.arange(len(b)) + a_at[b_group]] = np.where(b_last, self._texts[1][1][b], self._texts[1][0][b])
        groups = hashlib.sha256(b"".join(order.tolist())[:-1]).hexdigest()
        return np.searchsorted(self.pairs, a[a_last] * len(self.b_tokens) + b[b_last]).astype(np.int32), groups


_loaded: dict[str, Aligner] = {}


def _aligner(vocabulary: str, model: bytes) -> Aligner:
    """Both tokenizers, built once in each process."""
    key = hashlib.sha256(vocabulary.encode() + model).hexdigest()
    if key not in _loaded:
        _loaded[key] = Aligner(vocabulary, model)
    return _loaded[key]


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).astype(np.int32)))


def align_texts(texts: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Tokenise and align distinct texts (text, copies): the columns of ``ALIGNED``."""
    files = texts.sparkSession.sparkContext.broadcast((vocabulary, model))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in slices(batches, "text", 1 << 19):
            found = batch.column("text").to_pylist()
            ids = list(aligner.encode(found))
            pairs, groups = zip(*(aligner.align(a, b) for a, b in ids))
            digests = [hashlib.sha256(text.encode()).digest() for text in found]
            sizes = [pa.array([len(side[k]) for side in ids], pa.int64()) for k in (0, 1)]
            columns = [pa.array(digests, pa.binary()), batch.column("copies"), *sizes, pa.array(groups, pa.string()), _lists(list(pairs))]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in ALIGNED.split(", ")])

    return texts.select("text", "copies").mapInArrow(rows, ALIGNED)


def count_pairs(aligned: DataFrame, n_pairs: int) -> np.ndarray:
    """How many links hold each possible pair, over all copies of all texts.

    Every task adds up its own texts first, so the shuffle carries at most one row for
    a pair and task. The result has ``n_pairs`` numbers, whatever the corpus.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_pairs, np.int64)
        for batch in batches:
            sizes = batch.column("pairs").value_lengths().to_numpy(zero_copy_only=False)
            np.add.at(total, batch.column("pairs").flatten().to_numpy(), np.repeat(batch.column("copies").to_numpy(), sizes))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["pair", "n"])

    counted = aligned.select("copies", "pairs").mapInArrow(sums, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_pairs, np.int64)
    counts[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    return counts


def measure_links(aligned: DataFrame, counts: np.ndarray, best: np.ndarray) -> DataFrame:
    """Add up, for each distinct text, its links and how common their pairs are: the columns of ``MEASURES``."""
    tables = aligned.sparkSession.sparkContext.broadcast((counts, best))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = tables.value
        for batch in batches:
            pairs, sizes = batch.column("pairs").flatten().to_numpy(), batch.column("pairs").value_lengths().to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            within = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])
            links = pa.array(sizes.astype(np.int64))
            columns = [batch.column(c) for c in ("text_sha256", "n_a", "n_b")] + [links, links]
            columns += [pa.array(within(best[pairs].astype(np.int64))), pa.array(within(counts[pairs])), batch.column("groups_sha256")]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in MEASURES.split(", ")])

    return aligned.mapInArrow(rows, MEASURES)


def align_tokens(docs: DataFrame, vocabulary_file: str, model_file: str) -> tuple[DataFrame, DataFrame]:
    """Align two tokenizers over all documents: measures of each document, and counts of linked ids.

    Reads ``doc_id`` and ``text``; other columns are ignored. The first result has
    one row per input row: doc_id, n_a and n_b (tokens), n_groups, n_links,
    n_best (links whose count is the highest of their second id, ties included),
    count_sum (counts added up over the links) and groups_sha256. A text that is null
    or empty, or that a tokenizer changes, has no tokens: zeros and an empty digest.
    As every token holds bytes, a group has exactly one link. The second result has a row
    for each linked pair: a_id, b_id, links.

    ``vocabulary_file`` is a byte-level BPE vocabulary in JSON, ``model_file`` a piece
    model; Spark's driver reads both and sends them to the tasks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary_file, encoding="utf-8") as a, open(model_file, "rb") as b:
        vocabulary, model = a.read(), b.read()
    aligner = _aligner(vocabulary, model)
    text = F.coalesce("text", F.lit(""))
    distinct = docs.groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    aligned = materialise(align_texts(distinct, vocabulary, model), "aligned-texts")
    counts = count_pairs(aligned, len(aligner.pairs))
    b_ids = aligner.pairs % len(aligner.b_tokens)
    highest = np.zeros(len(aligner.b_tokens), np.int64)
    np.maximum.at(highest, b_ids, counts)
    measures = measure_links(aligned, counts, counts == highest[b_ids])
    rows = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("text_sha256"))
    linked = np.flatnonzero(counts)
    pairs = pa.table({"a_id": aligner.pairs[linked] // len(aligner.b_tokens), "b_id": b_ids[linked], "links": counts[linked]})
    return rows.join(measures, "text_sha256").drop("text_sha256"), spark.createDataFrame(pairs)


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary cut each stored document; both lie in ``tokenizers``, by default TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))[0]
