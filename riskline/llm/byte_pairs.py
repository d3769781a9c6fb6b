"""Byte-level BPE encoding by a table over prefixes, and decoding.

Byte pair encoding has a property that makes it incremental: every prefix of a
string has exactly one encoding, and dropping the last token of an encoding
leaves the encoding of the shorter prefix. It is therefore enough to store, for
each prefix, its last token. That token is the one vocabulary entry which ends
there and may stand behind the last token of the prefix before it. Text can be
appended without touching earlier entries, and after an edit only the entries
from the edit to the end of its piece change.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.words import slices
from riskline.session import ship_package, table_path

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 100_000
CACHED_WORD_LENGTH = 64
# Pieces that are encoded together; the arrays for them take some hundred bytes for each byte of text.
PIECES_AT_ONCE = 5_000
# Bytes of texts or ids that a worker handles at once.
BYTES_AT_ONCE = 1 << 20
_NEVER = 1 << 62
_PAIR_BITS = 20
_SPLIT = regex.compile(SPLIT_PATTERN)
_SOLID = regex.compile(r"\S")


class _LooseSpace(Exception):
    """A space is followed by more white space, so the text can't be cut before it."""


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


class _EncodedWords(dict):
    """Encodings of words with the space before them, as packed 32-bit ids."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not _SOLID.match(word):
            raise _LooseSpace
        ids = _packed(self.encode(" " + word))
        if len(word) <= CACHED_WORD_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def make_room(self, used: list[str], n_new: int) -> None:
        """Before ``n_new`` words come in, drop those that aren't in ``used`` if all would be too many."""
        if len(self) + n_new > CACHED_WORDS:
            kept = {word: self[word] for word in used}
            self.clear()
            self.update(kept)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Read a rank file: a line for each token, its bytes in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def token_bytes(content: bytes) -> dict[int, bytes]:
    """The bytes of each token of a rank file: all that decoding needs, in a small part of the memory of ``BytePairs``."""
    return {rank: token for token, rank in read_ranks(content).items()}


class BytePairs:
    """A vocabulary of byte strings ranked by merge order; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # Every beginning of a token, with the rank of the token that it is itself, or -1.
        self._begins = {token[:n]: -1 for token in ranks for n in range(1, len(token))} | ranks
        # The same as a tree for numpy: an edge is a node's number and the next byte, the root has number 0.
        number = {b"": 0} | {begin: i for i, begin in enumerate(self._begins, 1)}
        edges = np.fromiter((number[begin[:-1]] * 256 + begin[-1] for begin in self._begins), np.int64, len(self._begins))
        order = np.argsort(edges)
        self._edges, self._below = edges[order], order + 1
        # The nodes of single bytes and of pairs of bytes, or -1: most walks end soon.
        self._firsts, self._seconds = np.full(256, -1), np.full(1 << 16, -1, np.int32)
        for begin, node in number.items():
            if len(begin) == 1:
                self._firsts[begin[0]] = node
            elif len(begin) == 2:
                self._seconds[begin[0] * 256 + begin[1]] = node
        self._token_at = np.fromiter(chain([-1], self._begins.values()), np.int64, len(number))
        self._sizes = np.zeros(max(self.bytes_of) + 1, np.int64)
        self._sizes[list(self.bytes_of)] = list(map(len, self.bytes_of.values()))
        self._answers = np.full(1 << _PAIR_BITS, -1)
        self._spines: dict[int, tuple] = {}
        self._fits: dict[tuple[int | None, int], bool] = {}
        self._pieces: dict[str, list[int]] = {}
        self._words = _EncodedWords(self._encode_part)

    @classmethod
    def from_file(cls, content: bytes) -> BytePairs:
        """The vocabulary of a rank file."""
        return cls(read_ranks(content))

    def _parts(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts that merge last into a token; None if merging its bytes never yields it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts)

    def _spine(self, token: int) -> tuple | None:
        """Parts on a token's left edge over its merge history and the ranks of the merges that end them, then those on its right edge."""
        if token in self._spines:
            return self._spines[token]
        text = self.bytes_of[token]
        spine = ((text,), (_NEVER,), (text,), (_NEVER,))
        if len(text) > 1:
            parts = self._parts(text)
            below = parts and [self._spine(self.ranks[p]) for p in parts]
            if not below or None in below:
                spine = None
            else:
                ends = lambda ranks: (_NEVER, *(min(rank, token) for rank in ranks))
                (parts, ranks, _, _), (_, _, parts_right, ranks_right) = below
                spine = ((text, *parts), ends(ranks), (text, *parts_right), ends(ranks_right))
        self._spines[token] = spine
        return spine

    def _compare(self, before: int | None, token: int) -> bool:
        """``fits`` without a memory."""
        a, b = ((),) * 4 if before is None else self._spine(before), self._spine(token)
        return a is not None and b is not None and not any(
            (rank := self.ranks.get(x + y, _NEVER)) < x_ends and rank <= y_ends and rank < _NEVER for x, x_ends in zip(a[2], a[3]) for y, y_ends in zip(b[0], b[1])
        )

    def fits(self, before: int | None, token: int) -> bool:
        """Whether a token can stand behind another, or first: no merge across their border comes before the merges that form them."""
        known = self._fits.get((before, token))
        if known is None:
            known = self._compare(before, token)
            if len(self._fits) > CACHED_WORDS:
                self._fits.clear()
            self._fits[before, token] = known
        return known

    def extend(self, text: bytes, last: list[int], stop: int | None = None) -> list[int]:
        """Add the last tokens of longer prefixes of ``text``, up to ``stop`` bytes; ``last`` holds those of the first ``len(last)``.

        Every start tries the tokens that begin there; by the time a start is
        reached, the tokens that end at it have all been tried.
        """
        begins, known = self._begins.get, self._fits.get
        done, stop = len(last), len(text) if stop is None else stop
        last += [-1] * (stop - done)
        for start in range(max(0, done + 1 - self.longest), stop):
            before = last[start - 1] if start else None
            if before == -1:
                break
            for end in range(start + 1, stop + 1):
                token = begins(text[start:end])
                if token is None:
                    break
                if token >= 0 and last[end - 1] < 0:
                    fits = known((before, token))
                    if self.fits(before, token) if fits is None else fits:
                        last[end - 1] = token
        if stop and last[-1] < 0:
            raise ValueError("the vocabulary lacks a byte of the text")
        return last

    def _all_fit(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """``fits`` for many pairs; -1 stands for no token before. Recent answers lie in a table by hash."""
        pair = (before + 1) * len(self._sizes) + token
        slot = (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _PAIR_BITS)
        answer = self._answers[slot]
        new = np.flatnonzero(answer >> 1 != pair)
        if len(new):
            _, at, same = np.unique(pair[new], return_index=True, return_inverse=True)
            asked = zip(before[new[at]].tolist(), token[new[at]].tolist())
            fit = np.array([self._compare(None if a < 0 else a, b) for a, b in asked])
            answer[new] = pair[new] * 2 + fit[same]
            self._answers[slot[new]] = answer[new]
        return answer & 1 == 1

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """``encode_piece`` for many pieces at once, by the same table of last tokens; each encoding is packed."""
        text = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(sizes)
        first, stop = np.repeat(ends - sizes, sizes), np.repeat(ends, sizes)
        place = np.arange(len(text)) - first
        # Walk down the tree from every byte and note the tokens on the way.
        start, node, size, found = np.arange(len(text)), self._firsts[text], 1, []
        while len(start):
            there = node >= 0
            start, node = start[there], node[there]
            token = self._token_at[node]
            whole = token >= 0
            found.append(np.stack([start[whole], start[whole] + size, token[whole]]))
            more = start + size < stop[start]
            start, node, size = start[more], node[more], size + 1
            if size == 2:
                node = self._seconds[text[start].astype(np.int64) * 256 + text[start + 1]]
            else:
                edge = node * 256 + text[start + size - 1]
                at = np.minimum(np.searchsorted(self._edges, edge), len(self._edges) - 1)
                node = np.where(self._edges[at] == edge, self._below[at], -1)
        found = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        # Few places, so the stable sort of small integers is a fast one.
        order = np.argsort(place[found[0]].astype(np.min_scalar_type(int(sizes.max(initial=0)))), kind="stable")
        found = found[:, order]
        bounds = np.searchsorted(place[found[0]], np.arange(int(sizes.max(initial=0)) + 1))
        last = np.full(len(text), -1)
        for a, b in zip(bounds[:-1], bounds[1:]):  # tokens that start at the same place of their pieces
            start, end, token = found[:, a:b]
            before = last[start - 1] if a else np.full(len(start), -1)
            free = (last[end - 1] < 0) & ((before >= 0) | (a == 0))
            end, token = end[free], token[free]
            fit = self._all_fit(before[free], token)
            last[end[fit] - 1] = token[fit]
        whole = np.fromiter((self.ranks.get(piece, -1) for piece in pieces), np.int64, len(pieces))
        last[ends[whole >= 0] - 1] = whole[whole >= 0]
        # Read the encodings off from the ends of all pieces.
        used, at = np.zeros(len(text) + 1, bool), ends[sizes > 0]
        while len(at):
            token = last[at - 1]
            if (token < 0).any():
                raise ValueError("the vocabulary lacks a byte of the text")
            used[at] = True
            begin = first[at - 1]
            at = at - self._sizes[token]
            at = at[at > begin]
        ids, upto = last[used[1:]].astype(np.int32).tobytes(), 4 * np.cumsum(used)
        return [ids[a:b] for a, b in zip(upto[ends - sizes].tolist(), upto[ends].tolist())]

    def learn(self, texts: list[str]) -> None:
        """Encode the words that are new in these texts together, many times faster than one by one, and remember them."""
        words = set(chain.from_iterable(text.split(" ") for text in texts))
        new = [word for word in words - self._words.keys() if len(word) <= CACHED_WORD_LENGTH and _SOLID.match(word)]
        self._words.make_room(list(words & self._words.keys()), len(new))
        # The pattern cuts before every word, and only the first piece of a word has a space.
        pieces = _SPLIT.findall(" " + " ".join(new)) if new else []
        known: dict[str, bytes] = dict.fromkeys(pieces)
        distinct = list(known)
        for at in range(0, len(distinct), PIECES_AT_ONCE):
            some = distinct[at : at + PIECES_AT_ONCE]
            known.update(zip(some, self.encode_pieces([piece.encode() for piece in some])))
        ids = list(map(known.__getitem__, pieces))
        starts = [i for i, piece in enumerate(pieces) if piece[0] == " "]
        self._words.update((word, ids[a] if b - a == 1 else b"".join(ids[a:b])) for word, a, b in zip(new, starts, [*starts[1:], len(pieces)]))

    def tokens(self, last: list[int]) -> list[int]:
        """Read the encoding off the last tokens, from the end to the start."""
        out, at = [], len(last)
        while at:
            out.append(last[at - 1])
            at -= len(self.bytes_of[out[-1]])
        return out[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode bytes that the split pattern keeps together. A whole vocabulary entry is one token."""
        token = self.ranks.get(piece)
        return [token] if token is not None else self.tokens(self.extend(piece, []))

    def _encode_part(self, text: str) -> list[int]:
        out: list[int] = []
        for piece in _SPLIT.findall(text):
            ids = self._pieces.get(piece)
            if ids is None:
                ids = self.encode_piece(piece.encode())
                if len(piece) <= CACHED_WORD_LENGTH:
                    if len(self._pieces) >= CACHED_WORDS // 4:
                        self._pieces.clear()
                    self._pieces[piece] = ids
            out += ids
        return out

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, without special tokens."""
        return np.frombuffer(self.encode_packed(text), np.int32).tolist()

    def encode_packed(self, text: str) -> bytes:
        """Token ids of a text as 32-bit integers in a row.

        The split pattern always cuts before a space that a solid character
        follows, so words can be encoded one by one and remembered. A text with
        other spaces goes through the pattern as a whole.
        """
        first, *rest = text.split(" ")
        try:
            return _packed(self._encode_part(first)) + b"".join(map(self._words.__getitem__, rest))
        except _LooseSpace:
            return _packed(self._encode_part(text))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


class EditedPiece:
    """A piece of text that can grow or change while its encoding stays current."""

    def __init__(self, vocabulary: BytePairs, text: bytes = b""):
        self.vocabulary, self.text, self.last = vocabulary, text, vocabulary.extend(text, [])

    def append(self, more: bytes) -> None:
        self.text += more
        self.vocabulary.extend(self.text, self.last)

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``stop``.

        Entries before the edit stay. Behind it, an entry depends on the text and
        entries of the longest token's length before it, so once that many in a
        row are as they were, all the rest are too.
        """
        old, window = self.last, self.vocabulary.longest
        shift = len(new) - (stop - start)
        self.text = self.text[:start] + new + self.text[stop:]
        last, same = old[:start], 0
        for end in range(start + 1, len(self.text) + 1):
            self.vocabulary.extend(self.text, last, end)
            past = end - shift > stop and min(end, end - shift) > window
            same = same + 1 if past and last[-1] == old[end - 1 - shift] else 0
            if same > window:
                last += old[end - shift :]
                break
        self.last = last

    def tokens(self) -> list[int]:
        return self.vocabulary.tokens(self.last)


_loaded: dict[tuple[Callable, str], Any] = {}


def _vocabulary(content: bytes, load: Callable[[bytes], Any]) -> Any:
    """What ``load`` makes of a rank file. A worker keeps the last one only: Spark hands the same workers to encoding and decoding in turn."""
    key = load, hashlib.sha256(content).hexdigest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = load(content)
    return _loaded[key]


def _add_column(
    df: DataFrame, rank_file: str, source: str, name: str, kind: str, load: Callable[[bytes], Any], convert: Callable[[Any, pa.Array], pa.Array]
) -> DataFrame:
    """Add column ``name``, computed by the loaded vocabulary from column ``source`` in Arrow batches."""
    spark = df.sparkSession
    ship_package(spark)
    with open(rank_file, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())
    kept = df.drop(name)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(content.value, load)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, convert(vocabulary, batch.column(source))], [*batch.schema.names, name])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows(slices(batches, source, BYTES_AT_ONCE))

    return kept.mapInArrow(cut, f"{kept.schema.toDDL()}, {name} {kind}" if kept.columns else f"{name} {kind}")


def _encoded(vocabulary: BytePairs, column: pa.Array) -> pa.Array:
    texts = [text or "" for text in column.to_pylist()]
    vocabulary.learn(texts)
    ids = [vocabulary.encode_packed(text) for text in texts]
    offsets = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _decoded(tokens: dict[int, bytes], column: pa.Array) -> pa.Array:
    ids, sizes = column.flatten().to_numpy(zero_copy_only=False), pc.list_value_length(column).to_pylist()
    ends = np.cumsum([size or 0 for size in sizes]).tolist()
    return pa.array([None if size is None else b"".join(map(tokens.__getitem__, ids[end - size : end].tolist())) for end, size in zip(ends, sizes)], pa.binary())


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode whole texts: adds ``ids`` (array of int) to the rows, in place of any such column.

    A null or empty text has no tokens. ``rank_file`` is read by Spark's driver
    and broadcast; its size is that of a vocabulary, whatever the corpus.
    """
    return _add_column(docs, rank_file, "text", "ids", "array<int>", BytePairs.from_file, _encoded)


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Decode column ``ids``: adds ``decoded`` (binary), in place of any such column. Null gives null."""
    return _add_column(encoded, rank_file, "ids", "decoded", "binary", token_bytes, _decoded)


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode texts, decode them again and report doc_id, n_tokens and SHA-256 digests of ids and decoded bytes."""
    encoded = encode_texts(docs.select("doc_id", "text"), rank_file).drop("text")
    return decode_ids(encoded, rank_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenised_documents(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token counts and digests of all stored documents, by the multilingual vocabulary in TOKENIZER_DIR unless another is given."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_digests(spark.read.parquet(table_path(tables_dir, "documents")), rank_file)
