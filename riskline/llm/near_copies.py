"""Join documents whose word n-grams overlap: Jaccard similarity of a threshold or more.

1. Texts with equal word sequences form one class, and only classes go on.
2. Every class gets a MinHash sketch. Classes that agree on one of the sketch's
   bands become candidates.
3. Candidate pairs are compared value by value, in growing steps. Given m equal
   values of n, the posterior of the similarity is a beta distribution (uniform
   prior); a pair is dropped as soon as the probability that it reaches the
   threshold falls below a tolerance.
4. Pairs that survive only say which classes belong together. Within each such
   cluster the exact similarity of all pairs is computed from whole n-gram sets.

Tasks report links as counts and connections, so a group of a thousand near
copies yields a thousand rows, not a million pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.links import block_pairs, components, connect, pairs_within, whole_tasks
from riskline.llm.rows import keep_named, row_keys
from riskline.llm.words import Words, mix, sequence_hashes, slices
from riskline.session import materialise, ship_package, table_path

BANDS, BAND_VALUES = 28, 5
VALUES = BANDS * BAND_VALUES
CHECKPOINTS = (20, 40, 80, VALUES)
TOLERANCE = 1e-6
_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**32, VALUES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, VALUES, dtype=np.uint32)


def fewest_matches(values: int, threshold: float, tolerance: float = TOLERANCE) -> int:
    """The fewest equal MinHash values, of ``values``, that leave a pair a chance of ``tolerance`` to reach the threshold.

    The posterior Beta(m + 1, n - m + 1) exceeds t with the probability that a
    binomial of n + 1 trials at t gives m or fewer.
    """
    total, trials = 0.0, values + 1
    for matches in range(values + 1):
        total += math.comb(trials, matches) * threshold**matches * (1 - threshold) ** (trials - matches)
        if total >= tolerance:
            return matches
    return values


def shingles(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, text by text, and how many each text has.

    A text with fewer words has one run: all its words. One without words has none.
    """
    counts = words.counts
    runs = np.zeros(len(hashes), np.uint64)
    long = sequence_hashes(hashes, length)
    runs[: len(long)] = long
    keep = np.ones(len(hashes), bool)
    for back in range(1, length):
        last = words.first[1:] - back
        keep[last[last >= words.first[:-1]]] = False
    for i in np.flatnonzero((counts > 0) & (counts < length)):
        at, n = words.first[i], counts[i]
        runs[at] = sequence_hashes(hashes[at : at + n], int(n))[0]
        keep[at] = True
    return runs[keep], np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))


def _sketch(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"))
        hashes = words.hashes()
        runs, counts = shingles(words, hashes, length)
        some = counts > 0
        starts = (np.cumsum(counts) - counts)[some]
        sketch = np.zeros((int(some.sum()), VALUES), np.uint32)
        narrow = (runs >> np.uint64(32)).astype(np.uint32)
        for k in range(VALUES if len(starts) else 0):
            sketch[:, k] = np.minimum.reduceat(narrow * _FACTORS[k] + _SHIFTS[k], starts)
        bands = np.zeros((len(sketch), BANDS), np.uint64)
        for k in range(BAND_VALUES):
            bands = mix(bands + sketch[:, k::BAND_VALUES] + np.arange(BANDS, dtype=np.uint64))
        # The word sequence as two sums over words, each weighted by its place in the text.
        place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(words.first[:-1], words.counts).astype(np.uint64)
        sums = []
        for seed in (1, 2):
            running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ mix(place * np.uint64(2) + np.uint64(seed))), dtype=np.uint64)])
            sums.append((running[words.first[1:]] - running[words.first[:-1]]).view(np.int64))
        offsets = np.concatenate([[0], np.cumsum(some)])
        low = (sketch & np.uint32(0xFFFF)).astype(np.uint16)
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in ("doc_id", "key_a", "key_b")),
                pa.array(sums[0]),
                pa.array(sums[1]),
                pa.array(counts.astype(np.int64)),
                pa.ListArray.from_arrays(pa.array((offsets * BANDS).astype(np.int32)), pa.array(bands.view(np.int64).ravel())),
                _binary(low, offsets),
            ],
            ["doc_id", "key_a", "key_b", "words_a", "words_b", "runs", "bands", "sketch"],
        )


def _binary(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each row of a table of numbers; rows between equal offsets are empty."""
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * width).astype(np.int32)), pa.py_buffer(rows.tobytes())])


_SKETCHES = "doc_id long, key_a long, key_b long, words_a long, words_b long, runs long, bands array<long>, sketch binary"


def _likely(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Connect the classes of each bucket that may reach the threshold: (a, b) leads from a class to one it belongs with."""
    limits = [fewest_matches(n, threshold) for n in CHECKPOINTS]
    for table in whole_tasks(batches):
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(-1, VALUES)
        left, right = [], []
        for i, j in pairs_within(table.column("task").to_numpy(), table.column("side").to_numpy()):
            matches, done = np.zeros(len(i), np.int64), 0
            for upto, limit in zip(CHECKPOINTS, limits):
                matches += (sketch[i, done:upto] == sketch[j, done:upto]).sum(1)
                alive = matches >= limit
                i, j, matches, done = i[alive], j[alive], matches[alive], upto
            left.append(i)
            right.append(j)
        if left:
            label = connect(len(sketch), np.concatenate(left), np.concatenate(right))
            linked = np.flatnonzero(label != np.arange(len(label)))
            node = table.column("node").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])], ["a", "b"])


def overlaps(sets: list[np.ndarray], columns: int = 1 << 22) -> np.ndarray:
    """Sizes of all intersections of sorted sets, by products of their membership tables in parts."""
    sizes = np.array([len(s) for s in sets])
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = times[item] > 1  # what only one set has is in no intersection
    number = np.cumsum(times > 1) - 1
    item, owner = number[item[shared]], owner[shared]
    order = np.argsort(item, kind="stable")
    item, owner = item[order], owner[order]
    out = np.zeros((len(sets), len(sets)), np.int64)
    width = max(1, columns // len(sets))
    for start in range(0, int(item[-1]) + 1 if len(item) else 0, width):
        a, b = np.searchsorted(item, [start, start + width])
        part = np.zeros((len(sets), min(width, int(item[-1]) + 1 - start)), np.float32)
        part[owner[a:b], item[a:b] - start] = 1
        out += (part @ part.T).astype(np.int64)
    out[np.diag_indices(len(sets))] = sizes
    return out


def _verified(batches: Iterator[pa.RecordBatch], length: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Exact links in clusters: for each class the documents it links to in this task, and one class it is connected to."""
    for table in whole_tasks(batches):
        words = Words(table.column("text").combine_chunks())
        runs, counts = shingles(words, words.hashes(), length)
        sets = [np.unique(part) for part in np.split(runs, np.cumsum(counts)[:-1])]
        tasks, sides, node, copies = (table.column(c).to_numpy() for c in ("task", "side", "node", "copies"))
        bounds = np.flatnonzero(np.concatenate([[True], tasks[1:] != tasks[:-1], [True]]))
        nodes, links, to = [], [], []
        for start, stop in zip(bounds[:-1], bounds[1:]):
            if stop - start < 2:
                continue
            both = overlaps(sets[start:stop])
            size, side = np.diag(both), sides[start:stop]
            near = both / np.maximum(1, size[:, None] + size[None, :] - both) >= threshold
            near &= (side[:, None] == 0) | (side[:, None] != side[None, :])
            near[np.diag_indices(len(size))] = False
            label = connect(len(size), *np.nonzero(near))
            nodes.append(node[start:stop])
            links.append(near @ copies[start:stop])
            to.append(node[start:stop][label])
        if nodes:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (nodes, links, to)], ["node", "links", "to"])


def near_copies(docs: DataFrame, threshold: float = 0.8, length: int = 5) -> DataFrame:
    """Find documents whose sets of ``length``-word runs have a Jaccard similarity of ``threshold`` or more.

    Reads ``doc_id`` and ``text``. Returns one row per input row: doc_id,
    class_id (the smallest id that links lead to), n_links (other documents
    linked directly, copies included), kept (true for one row of each class: one
    with the smallest id, null last), key_a and key_b (the row's keys).

    Words are separated by white space. A text of fewer than ``length`` words has
    one run, all its words; a text without words, or null, links with nothing.
    Repeated rows count as copies. Bands miss a pair at the threshold itself with
    a probability of 2e-5, and less above it; no group is cut or sampled.
    """
    ship_package(docs.sparkSession)
    sketched = docs.select("doc_id", "text", *row_keys()).mapInArrow(lambda batches: _sketch(batches, length), _SKETCHES)
    rows = materialise(sketched.withColumn("row", F.monotonically_increasing_id()), "text-sketches")
    classes = materialise(
        rows.filter("runs > 0")
        .groupBy("words_a", "words_b")
        .agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("copies"), F.min_by(F.struct("bands", "sketch", "key_a", "key_b"), "row").alias("of"))
        .select("words_a", "words_b", "node", "copies", "of.*"),
        "text-classes",
    )

    entries = classes.select("node", F.explode("bands").alias("band"))
    common = entries.groupBy("band").agg(F.count(F.lit(1)).alias("members")).filter("members > 1").select("band")
    members = block_pairs(entries.join(common, "band"), "band", "node").select("node", "task", "side").join(classes.select("node", "sketch"), "node")
    pairs = members.repartition("task").sortWithinPartitions("task", "node").mapInArrow(lambda batches: _likely(batches, threshold), "a long, b long")
    clusters = materialise(components(pairs), "near-clusters")

    tasks = block_pairs(clusters, "component", "node", 256).select("node", "task", "side")
    named = clusters.join(classes, "node").select("node", "key_a", "key_b", "copies")
    texts = docs.select("text", *row_keys()).join(named, ["key_a", "key_b"]).select("node", "copies", "text").dropDuplicates(["node"])
    checked = (
        texts.join(tasks, "node")
        .repartition("task")
        .sortWithinPartitions("task", "node")
        .mapInArrow(lambda batches: _verified(batches, length, threshold), "node long, links long, to long")
    )
    checked = materialise(checked, "near-links")
    groups = components(checked.select(F.col("node").alias("a"), F.col("to").alias("b")))
    linked = checked.groupBy("node").agg(F.sum("links").alias("links"))

    found = classes.select("words_a", "words_b", "node", "copies").join(linked, "node", "left").join(groups, "node", "left")
    found = found.select("words_a", "words_b", F.coalesce("component", "node").alias("group"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    # A text without words is a group of its own.
    result = rows.join(found, ["words_a", "words_b"], "left").withColumns(
        {"group": F.when(F.col("runs") > 0, F.col("group")).otherwise(F.col("row")), "n_links": F.when(F.col("runs") > 0, F.col("n_links")).otherwise(0)}
    )
    first = result.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    return result.join(first, "group").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "n_links", (F.col("row") == F.col("first.row")).alias("kept"), "key_a", "key_b"
    )


def drop_near_copies(docs: DataFrame, threshold: float = 0.8, length: int = 5) -> DataFrame:
    """One document of each class of near copies, all columns kept."""
    return keep_named(docs, near_copies(docs, threshold, length).filter("kept").select("key_a", "key_b"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class, number of links and survivor of every stored document at 0.8 on runs of five words."""
    return near_copies(spark.read.parquet(table_path(tables_dir, "documents"))).drop("key_a", "key_b")
