"""Score texts with a bigram language model learned from the same corpus.

The model is a trie that starts at the predicted word and goes on to its context,
the word before it. It is split by predicted word into shards, whose number grows
with the corpus, so no machine holds it whole. The pairs of a frequent word are spread
over all shards by their context, and the word's count is known to each of them.
Pairs of word and context travel to their shard, once for each slice of documents. There the counts of the training pairs add up to the shard's trie. Then
it is asked about the pairs of one slice after the other, and each document gets the sum.

In a shard, a level is a sorted sequence of integers in Elias-Fano coding, memory
mapped, beside smoothed log counts of one byte each. A context is searched among
the successors of its word's own position.

Probabilities are counts with a Dirichlet prior in proportion to the word's
frequency: (count(context, word) + S * p(word)) / (count(context) + S), where
p(word) = (count(word) + 1) / (tokens + words + 1). Every word of a text is the
context of one token, and the begin of a text is one as often as its end is a token.
So the divisors of a text come from the counts of its own tokens, in their shards.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.elias_fano import EliasFano, mapped
from riskline.llm.words import Words, mix, slices
from riskline.session import materialise, ship_package, table_path

STRENGTH = 20.0
# A shard learns from about this many tokens at most.
SHARD_TOKENS = 2_000_000
# Counts are added up, and rows kept in memory, up to these sizes.
PILE = 1 << 20
IN_MEMORY = 32 << 20
_BEGIN, _END = np.uint64(0x5BF0_3635_16F9_D2A1), np.uint64(0x9E1D_4C11_7A38_60B7)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens (the words of each text, then an end), those of their contexts, and tokens for each text."""
    words = Words(texts, lower=True)
    counts = words.counts + 1
    ends = np.cumsum(counts)
    tokens = np.full(int(ends[-1]), _END, np.uint64)
    inside = np.ones(len(tokens), bool)
    inside[ends - 1] = False
    tokens[inside] = words.hashes()
    before = np.concatenate([[_BEGIN], tokens[:-1]])
    before[ends[:-1]] = _BEGIN
    return tokens, before, counts


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows start in sorted columns."""
    fresh = np.ones(len(columns[0]), bool)
    if len(fresh):
        fresh[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(fresh)


def _add_up(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Sort rows of keys and a number, and add up the numbers of equal keys."""
    *keys, times = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    starts = _starts(*keys)
    return *(k[starts] for k in keys), np.add.reduceat(times[order], starts) if len(starts) else times


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each token (``word``, a hash) occurs in the documents that are not ``held_out``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in slices(batches, "text"):
            parts.append(np.unique(_tokens(batch.column("text"))[0], return_counts=True))
            if sum(len(p[0]) for p in parts) >= PILE:
                yield rows(parts)
                parts = []
        if parts:
            yield rows(parts)

    def rows(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        words, times = _add_up(parts)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "times"])

    counted = docs.filter("NOT held_out").select("text").mapInArrow(count, "word long, times long")
    return counted.groupBy("word").agg(F.sum("times").alias("times"))


class Quantised:
    """Numbers in one byte each, by the means of 256 groups of equal width."""

    def __init__(self, values: np.ndarray):
        low, high = (values.min(), values.max()) if len(values) else (0.0, 0.0)
        codes = np.minimum((values - low) * (256 / max(high - low, 1e-9)), 255).astype(np.uint8)
        sums, sizes = np.bincount(codes, values, 256), np.bincount(codes, minlength=256)
        self.means, self.codes = sums / np.maximum(1, sizes), mapped(codes)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return self.means[self.codes[index]]


class Frequent:
    """Words too frequent for one shard, in order, with their counts in training."""

    def __init__(self, words: np.ndarray, times: np.ndarray):
        order = np.argsort(words)
        self.words, self.times = words[order], times[order]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the words are frequent, and the places of these."""
        if not len(self.words):
            return np.zeros(len(words), bool), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        found = self.words[place] == words
        return found, place[found]

    def counts_or(self, words: np.ndarray, times: np.ndarray) -> np.ndarray:
        found, place = self.find(words)
        times = times.copy()
        times[found] = self.times[place]
        return times


class Trie:
    """Words of one shard, each with the contexts it was seen in.

    Takes each pair of word and context once, in order, with its count, and the
    counts of the ``frequent`` words, of which other shards hold pairs too.
    """

    def __init__(self, tokens: np.ndarray, contexts: np.ndarray, times: np.ndarray, mass: float, frequent: Frequent):
        starts = _starts(tokens)
        self.mass, self.words, self.frequent = mass, EliasFano(tokens[starts]), frequent
        self.counts = frequent.counts_or(tokens[starts], np.add.reduceat(times, starts) if len(starts) else times)
        place = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(tokens))))
        known, rank = np.unique(contexts, return_inverse=True)
        self.contexts = EliasFano(known)
        self.pairs = EliasFano(place * len(known) + rank)
        self.seen = Quantised(np.log10(times + self._prior(self.counts)[place]))

    def _prior(self, times: np.ndarray) -> np.ndarray:
        return STRENGTH * (times + 1) / self.mass

    def count(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word in the trie (or -1), and how often it was seen in training."""
        place = self.words.find(words)
        return place, self.frequent.counts_or(words, np.where(place >= 0, np.append(self.counts, 0)[place], 0))

    def look_up(self, tokens: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each token was seen in training, and its part of the text's log10 probability.

        That is the dividend of its own probability and the divisor of the next
        token's. Equal tokens have to stand together.
        """
        starts = _starts(tokens)
        sizes = np.diff(np.append(starts, len(tokens)))
        place, times = self.count(tokens[starts])
        scores = np.repeat(np.log10(self._prior(times)), sizes)
        place, rank = np.repeat(place, sizes), self.contexts.find(contexts)
        both = np.flatnonzero((place >= 0) & (rank >= 0))
        pair = self.pairs.find(place[both] * self.contexts.size + rank[both])
        scores[both[pair >= 0]] = self.seen[pair[pair >= 0]]
        return np.repeat(times, sizes), scores - np.repeat(np.log10(times + STRENGTH), sizes)


def _shard_of(tokens: np.ndarray, contexts: np.ndarray, shards: int, frequent: Frequent) -> np.ndarray:
    spread, _ = frequent.find(tokens)
    keys = tokens.copy()
    keys[spread] = mix(tokens[spread] + mix(contexts[spread]))
    return (keys % np.uint64(shards)).astype(np.int64)


def _route(batches: Iterator[pa.RecordBatch], shards: int, frequent: Frequent) -> Iterator[pa.RecordBatch]:
    """Send pairs of word and context to their shard: a row for each shard and slice of documents, each pair once in it."""
    for batch in slices(batches, "text"):
        tokens, contexts, counts = _tokens(batch.column("text"))
        owner = np.repeat(np.arange(batch.num_rows, dtype=np.uint32), counts)
        shard = _shard_of(tokens, contexts, shards, frequent)
        order = np.lexsort((contexts, tokens, shard))
        tokens, contexts, owner, shard = tokens[order], contexts[order], owner[order], shard[order]
        pairs = _starts(tokens, contexts)
        repeats = np.diff(np.append(pairs, len(tokens)))
        bounds = np.searchsorted(shard, np.arange(shards + 1))
        pair_bounds = np.searchsorted(pairs, bounds)
        held_out = batch.column("held_out").to_numpy(zero_copy_only=False)
        rows = []
        names = batch.column("doc_id").to_pylist()
        for k in np.flatnonzero(np.diff(bounds)):
            mine = slice(pair_bounds[k], pair_bounds[k + 1])
            documents, owners = np.unique(owner[bounds[k] : bounds[k + 1]], return_inverse=True)
            rows.append(
                {
                    "shard": int(k),
                    "row": batch.column("row")[0].as_py(),
                    "documents": documents.tobytes(),
                    "held_out": np.packbits(held_out[documents]).tobytes(),
                    "tokens": tokens[pairs[mine]].tobytes(),
                    "contexts": contexts[pairs[mine]].tobytes(),
                    "repeats": _narrow(repeats[mine]),
                    "owners": _narrow(owners),
                    "doc_ids": None if rows else names,  # one of a slice's rows names its documents
                }
            )
        yield pa.RecordBatch.from_pylist(rows, _ROUTED)


_ROUTED = pa.schema(
    [("shard", pa.int32()), ("row", pa.int64())]
    + [(name, pa.binary()) for name in ("documents", "held_out", "tokens", "contexts", "repeats", "owners")]
    + [("doc_ids", pa.list_(pa.int64()))]
)
_SCORED = pa.schema([("row", pa.int64()), ("documents", pa.binary()), ("held_out", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("sums", pa.binary())])


def _narrow(values: np.ndarray) -> bytes:
    """Numbers from 0 in the fewest bytes each that hold the largest."""
    return values.astype(np.min_scalar_type(values.max())).tobytes()


def _widen(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}").astype(np.int64)


def _unpack(row: dict) -> tuple[np.ndarray, ...]:
    tokens, contexts = (np.frombuffer(row[name], np.uint64) for name in ("tokens", "contexts"))
    repeats = _widen(row["repeats"], len(tokens))
    return tokens, contexts, repeats, _widen(row["owners"], int(repeats.sum()))


def _shard_scores(rows: Iterator[dict], mass: float, frequent: Frequent) -> Iterator[pa.RecordBatch]:
    """Build a shard's trie while its rows pass into a file, then read them again and score them."""
    none = np.zeros(0, np.uint64)
    parts, waiting, n = [(none, none, np.zeros(0, np.int64))], 0, 0
    with tempfile.SpooledTemporaryFile(IN_MEMORY) as file:
        for row in rows:
            pickle.dump(row, file)
            n += 1
            tokens, contexts, repeats, owners = _unpack(row)
            trained = np.unpackbits(np.frombuffer(row["held_out"], np.uint8))[owners] == 0
            times = np.add.reduceat(trained, np.cumsum(repeats) - repeats, dtype=np.int64)
            parts.append((tokens[times > 0], contexts[times > 0], times[times > 0]))
            waiting += len(tokens)
            if waiting >= max(PILE, len(parts[0][0])):
                parts, waiting = [_add_up(parts)], 0
        trie = Trie(*_add_up(parts), mass, frequent)
        del parts
        file.seek(0)
        for _ in range(n):
            row = pickle.load(file)
            tokens, contexts, repeats, owners = _unpack(row)
            times, scores = trie.look_up(tokens, contexts)
            each = (np.ones(len(tokens)), times > 0, np.log10(times + 1.0), scores)
            sums = np.stack([np.bincount(owners, np.repeat(x, repeats)) for x in each])
            yield pa.RecordBatch.from_pylist([{name: row[name] for name in ("row", "documents", "held_out", "doc_ids")} | {"sums": sums.tobytes()}], _SCORED)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what the shards say about the documents of a slice; the batches are sorted by slice.

    A shard speaks only of documents that have tokens in it. Every document has one, its end.
    """
    rows = (row for batch in batches for part in range(batch.num_rows) for row in batch.slice(part, 1).to_pylist())
    for _, parts in groupby(rows, lambda row: row["row"]):
        doc_ids, held_out, sums = None, np.zeros(0, bool), np.zeros((4, 0))
        for part in parts:
            doc_ids = doc_ids or part["doc_ids"]
            documents = np.frombuffer(part["documents"], np.uint32)
            more = max(0, int(documents[-1]) + 1 - len(held_out))
            held_out, sums = np.pad(held_out, (0, more)), np.pad(sums, ((0, 0), (0, more)))
            held_out[documents] = np.unpackbits(np.frombuffer(part["held_out"], np.uint8), count=len(documents))
            sums[:, documents] += np.frombuffer(part["sums"]).reshape(4, -1)
        tokens, known, base, score = sums
        columns = [pa.array(doc_ids, pa.int64()), pa.array(held_out), *(pa.array(x.astype(np.int64)) for x in (tokens, known)), pa.array(base), pa.array(score)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "base", "score"])


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn a bigram model from the documents that are not ``held_out`` and score all.

    Reads ``doc_id`` and ``text``. Tokens are the words of a text, A-Z in lower
    case, and one end. Returns one row per input row: doc_id, held_out, n_tokens,
    n_known (tokens seen in training), train_tokens (all training tokens),
    base_score (log10 probability by add-one word frequencies) and score (that by
    the model). A null text equals an empty one: it has only an end. Where
    ``held_out`` is null the document is trained on. Repeated rows count each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    numbered = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")).withColumn("row", F.monotonically_increasing_id())
    counted = materialise(word_counts(numbered), "word-counts")
    total, words = counted.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("word")).first()
    mass = total + words + 1
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SHARD_TOKENS, 1)
    # Words with a quarter of a shard's share or more: at most four for each shard.
    often = counted.filter(F.col("times") * (4 * shards) >= total).toArrow()
    frequent = spark.sparkContext.broadcast(Frequent(often.column("word").to_numpy().view(np.uint64), often.column("times").to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in range(batch.num_rows) for row in batch.slice(part, 1).to_pylist())
        for _, mine in groupby(rows, lambda row: row["shard"]):
            yield from _shard_scores(mine, mass, frequent.value)

    schema = "shard int, row long, documents binary, held_out binary, tokens binary, contexts binary, repeats binary, owners binary, doc_ids array<long>"
    routed = numbered.mapInArrow(lambda batches: _route(batches, shards, frequent.value), schema)
    schema = "row long, documents binary, held_out binary, doc_ids array<long>, sums binary"
    scored = routed.repartitionById(shards, "shard").sortWithinPartitions("shard").mapInArrow(score, schema)
    sums = scored.repartition("row").sortWithinPartitions("row")
    return sums.mapInArrow(_documents, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(mass))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every stored document; a seventh of them, chosen by a checksum of the id, is not learned from."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
