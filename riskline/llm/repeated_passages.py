"""Remove passages that occur more than once in a corpus.

1. Every window of ``length`` words is represented by its anchor, the run of
   ``ANCHOR`` words in it with the smallest hash. Neighbouring windows with one
   anchor form a segment. Equal windows have equal anchors, so a window can only
   repeat where its anchor does; all other segments are done.
2. Segments with repeated anchors go to the shard of their anchor, equal ones
   once with their number. Each shard builds an FM-index over its segments.
3. The segments are streamed against their shard's index: backward search finds
   how far back from each word a sequence still occurs twice. Stretches of
   ``length`` words or more are reported as intervals.
   An anchor with too many words for one index has its windows counted by their
   hashes instead, so that they spread over all tasks.
4. Intervals return to all documents that hold the segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.fm_index import FMIndex
from riskline.llm.words import Words, mix, sequence_hashes, slices
from riskline.session import materialise, ship_package, table_path

ANCHOR = 16
INDEX_WORDS = 1_000_000


def _anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` anchor hashes, the place of the smallest (the first of equal ones)."""
    place = np.arange(len(hashes), dtype=np.uint64)
    keys = (hashes & ~np.uint64((1 << 24) - 1)) | place
    low, span = keys, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    low = np.minimum(low[: len(low) - rest], low[rest:]) if rest else low
    return (low & np.uint64((1 << 24) - 1)).astype(np.int64)


def _segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"))
        hashes = words.hashes()
        if len(hashes) < length:
            continue
        owner = np.repeat(np.arange(batch.num_rows), words.counts)
        runs = sequence_hashes(hashes, ANCHOR)
        anchor = _anchors(runs, length - ANCHOR + 1) if len(hashes) < 1 << 24 else _long_anchors(runs, length - ANCHOR + 1)
        windows = np.flatnonzero(owner[: len(anchor)] == owner[length - 1 :])
        if not len(windows):
            continue
        fresh = np.concatenate([[True], (np.diff(anchor[windows]) != 0) | (np.diff(windows) != 1) | (np.diff(owner[windows]) != 0)])
        first = windows[fresh]
        last = windows[np.concatenate([fresh[1:], [True]])] + length  # one past the last word
        # A digest of each segment: sums of its words, weighted by their distance from its first.
        digest = np.zeros(len(first), np.uint64)
        for step in range(int((last - first).max())):
            inside = first + step < last
            digest[inside] = mix(digest[inside] + hashes[first[inside] + step])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(runs[anchor[first]].view(np.int64)),
                pa.array(digest.view(np.int64)),
                batch.column("doc").take(pa.array(owner[first])),
                pa.array((first - words.first[owner[first]]).astype(np.int32)),
                pa.array((last - first).astype(np.int32)),
            ],
            ["anchor", "digest", "doc", "start", "words"],
        )


def _long_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """The same for texts of over 16 million words, in overlapping parts."""
    step = (1 << 24) - width
    return np.concatenate([_anchors(hashes[at : at + step + width - 1], width) + at for at in range(0, len(hashes) - width + 1, step)])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the words of the wanted segments out of their documents, as 32-bit hashes."""
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"))
        hashes = (words.hashes() >> np.uint64(32)).astype(np.uint32)
        rows = []
        for first, wanted in zip(words.first, batch.column("wanted").to_pylist()):
            for s in wanted:
                at = first + s["start"]
                rows.append({"anchor": s["anchor"], "digest": s["digest"], "copies": s["copies"], "large": s["large"], "words": hashes[at : at + s["words"]].tobytes()})
        yield pa.RecordBatch.from_pylist(rows, _CUT)


_CUT = pa.schema([("anchor", pa.int64()), ("digest", pa.int64()), ("copies", pa.int64()), ("large", pa.bool_()), ("words", pa.binary())])


def _search(table: pa.Table, length: int) -> pa.RecordBatch:
    """Index the segments of a table and find the stretches in them that occur at least twice."""
    sequences = np.frombuffer(b"".join(table.column("words").to_pylist()), np.uint32)
    lengths = np.array([len(w) // 4 for w in table.column("words").to_pylist()])
    index = FMIndex(sequences, lengths, table.column("copies").to_numpy())
    ends = index.starts + lengths
    back = index.reach_back(ends, lengths)
    found = [(np.flatnonzero(back >= length), (lengths - back)[back >= length], lengths[back >= length])]
    # Where the end of a segment doesn't reach its start, every other window of it is asked for.
    part = np.flatnonzero(back < lengths)
    windows = lengths[part] - length
    segment = np.repeat(part, windows)
    offset = np.arange(int(windows.sum())) - np.repeat(np.cumsum(windows) - windows, windows) + length
    whole = index.reach_back(index.starts[segment] + offset, np.full(len(segment), length)) >= length
    found.append((segment[whole], offset[whole] - length, offset[whole]))
    at, start, stop = (np.concatenate(x) for x in zip(*found))
    names = [table.column(c).combine_chunks().take(pa.array(at)) for c in ("anchor", "digest")]
    return pa.RecordBatch.from_arrays([*names, pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))], ["anchor", "digest", "begins", "stops"])


def _indexed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Fill one index after the other with whole anchors, in the order of the batches."""
    held, words = [], 0
    for batch in batches:
        held.append(batch)
        words += pc.sum(pc.binary_length(batch.column("words"))).as_py() // 4 if batch.num_rows else 0
        if words >= INDEX_WORDS:
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut:
                yield _search(table.slice(0, cut), length)
                held = table.slice(cut).to_batches()
                words = sum(len(w) // 4 for b in held for w in b.column("words").to_pylist())
    if sum(b.num_rows for b in held):
        yield _search(pa.Table.from_batches(held), length)


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Hashes of all windows of the segments."""
    for batch in batches:
        if not batch.num_rows:
            continue
        words = batch.column("words").to_pylist()
        hashes = sequence_hashes(mix(np.frombuffer(b"".join(words), np.uint32).astype(np.uint64)), length)
        lengths = np.array([len(w) // 4 for w in words])
        windows = lengths - length + 1
        segment = np.repeat(np.arange(len(words)), windows)
        begins = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
        window = hashes[(np.cumsum(lengths) - lengths)[segment] + begins]
        names = [batch.column(c).take(pa.array(segment)) for c in ("anchor", "digest", "copies")]
        yield pa.RecordBatch.from_arrays([*names, pa.array(begins.astype(np.int32)), pa.array(window.view(np.int64))], ["anchor", "digest", "copies", "begins", "window"])


def _repeated_windows(cut: DataFrame, length: int) -> DataFrame:
    """Windows of the segments that occur at least twice, by their hashes and anchors."""
    windows = cut.mapInArrow(lambda b: _windows(b, length), "anchor long, digest long, copies long, begins int, window long")
    often = windows.groupBy("anchor", "window").agg(F.sum("copies").alias("times")).filter("times > 1")
    return windows.join(often, ["anchor", "window"], "left_semi").select("anchor", "digest", "begins", (F.col("begins") + length).alias("stops"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"))
        data, out = words.data.tobytes(), []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            first, n = words.first[i], int(words.counts[i])
            gone = np.zeros(n + 1, np.int64)
            for span in spans or ():
                gone[span["start"]] += 1
                gone[span["stop"]] -= 1
            keep = first + np.flatnonzero(np.cumsum(gone[:n]) == 0)
            kept = b" ".join([data[a:b] for a, b in zip(words.starts[keep].tolist(), words.ends[keep].tolist())])
            out.append((n, n - len(keep), kept.decode("utf-8", "replace")))
        columns = list(zip(*out))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove every word in a run of ``length`` words (17 to 48) that also starts elsewhere in the corpus.

    Reads ``doc_id`` and ``text``. All occurrences go, the first too; runs are
    judged on the texts as given. Returns one row per input row: doc_id, n_words,
    n_removed and kept, the other words joined by single spaces. A null text has
    no words. Repeated rows repeat each other's passages. Words are compared by
    32-bit hashes in runs of ``length``, anchors and whole segments by 64 bits; runs
    around a very common anchor by 64 bits more.
    """
    if not ANCHOR < length <= 48:
        raise ValueError("length has to be from 17 to 48")
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    segments = texts.select("doc", "text").mapInArrow(lambda b: _segments(b, length), "anchor long, digest long, doc long, start int, words int")
    occurrences = F.expr("count(1) OVER (PARTITION BY anchor)")
    repeated = materialise(segments.withColumn("occurrences", occurrences).filter("occurrences > 1").drop("occurrences"), "repeated-segments")

    one = F.min_by(F.struct("doc", "start", "words"), "doc").alias("one")
    distinct = repeated.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("copies"), one)
    large = repeated.groupBy("anchor").agg(F.sum("words").alias("size")).filter(F.col("size") > INDEX_WORDS)
    large = materialise(large.select("anchor", F.lit(True).alias("large")), "common-anchors")
    distinct = distinct.join(large, "anchor", "left").withColumn("large", F.coalesce("large", F.lit(False)))
    wanted = distinct.groupBy(F.col("one.doc").alias("doc")).agg(F.collect_list(F.struct("anchor", "digest", "copies", "large", "one.start", "one.words")).alias("wanted"))
    cut = texts.select("doc", "text").join(wanted, "doc").select("text", "wanted").mapInArrow(_cut, "anchor long, digest long, copies long, large boolean, words binary")
    common = not large.isEmpty()
    if common:
        cut = materialise(cut, "segment-words")
    found = cut.filter("NOT large").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(lambda b: _indexed(b, length), "anchor long, digest long, begins int, stops int")
    if common:
        found = found.unionByName(_repeated_windows(cut.filter("large"), length))
    found = materialise(found.groupBy("anchor", "digest").agg(F.collect_set(F.struct("begins", "stops")).alias("stretches")), "repeated-stretches")

    span = F.struct((F.col("start") + F.col("stretch.begins")).alias("start"), (F.col("start") + F.col("stretch.stops")).alias("stop"))
    spans = repeated.join(found, ["anchor", "digest"]).select("doc", "start", F.explode("stretches").alias("stretch")).groupBy("doc").agg(F.collect_set(span).alias("spans"))
    return texts.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(_remove, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and removed words of every stored document, and a digest of what is left."""
    cleaned = remove_repeated_passages(spark.read.parquet(table_path(tables_dir, "documents")))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
