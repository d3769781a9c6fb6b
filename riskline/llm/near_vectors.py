"""Find near-duplicate embeddings with lattice hashing.

In each of several tables, a random projection maps unit vectors to blocks of
eight dimensions, and every block is decoded to the nearest point of the E8
lattice, the densest packing there. A vector is filed under its own cell and
under the closest neighbouring cell of each block. Vectors that meet in a cell
are compared by their exact cosine. The connected groups found this way are then
compared in full, so a pair that no table brought together still counts if its
group is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.links import block_pairs, components, connect, whole_tasks
from riskline.llm.words import mix
from riskline.session import materialise, ship_package, table_path

TABLES, BLOCKS = 10, 2
# Length of a unit vector's projection, in units in which lattice points are at least the root of 2 apart.
SCALE = 0.8


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum of coordinates."""
    near = np.rint(x)
    error = x - near
    worst = np.abs(error).argmax(-1)[..., None]
    step = np.where(np.take_along_axis(error, worst, -1) >= 0, 1.0, -1.0) * (near.sum(-1, keepdims=True) % 2)
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + step, -1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest points of E8: integer points with an even sum, or those shifted by one half."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(-1) <= ((x - half) ** 2).sum(-1)
    return np.where(closer[..., None], whole, half)


def closest_neighbour(x: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Of the 240 lattice points next to ``point``, the one nearest to x."""
    rest = x - point
    size, sign = np.abs(rest), np.where(rest >= 0, 1.0, -1.0)
    top = np.argsort(size, -1)[..., -2:]
    pair = np.zeros_like(rest)  # a step of one in two coordinates
    np.put_along_axis(pair, top, np.take_along_axis(sign, top, -1), -1)
    spread = sign / 2  # a step of one half in all, an even number of them down
    least = size.argmin(-1)[..., None]
    flip = np.where((sign < 0).sum(-1, keepdims=True) % 2 == 1, -1.0, 1.0)
    np.put_along_axis(spread, least, np.take_along_axis(spread, least, -1) * flip, -1)
    better = (rest * pair).sum(-1) >= (rest * spread).sum(-1)
    return point + np.where(better[..., None], pair, spread)


@cache
def _projections(width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    draws = np.random.default_rng(width)
    size = SCALE * np.sqrt(width / 8) / np.sqrt(width)
    return [(draws.normal(size=(width, BLOCKS * 8)) * size, draws.random(BLOCKS * 8) * 2) for _ in range(TABLES)]


def lattice_cells(units: np.ndarray) -> np.ndarray:
    """Keys of the cells in which each unit vector is filed: its own in every table, then neighbouring ones."""
    cells = []
    for table, (projection, shift) in enumerate(_projections(units.shape[1])):
        x = (units @ projection + shift).reshape(len(units), BLOCKS, 8)
        own = nearest_e8(x)
        near = closest_neighbour(x, own)
        for moved in range(-1, BLOCKS):
            point = own.copy()
            if moved >= 0:
                point[:, moved] = near[:, moved]
            key = np.full(len(units), table + (units.shape[1] << 8), np.uint64)
            for coordinate in (point.reshape(len(units), -1) * 2).astype(np.int64).view(np.uint64).T:
                key = mix(key * np.uint64(31) + coordinate)
            cells.append(key)
    return np.stack(cells, 1).view(np.int64)


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = np.array(column.to_pylist(), np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = batch.column("width").to_numpy()
        for width in np.unique(widths):
            for rows in np.array_split(np.flatnonzero(widths == width), batch.num_rows // 1000 + 1):
                if len(rows):
                    part = batch.take(pa.array(rows))
                    cells = lattice_cells(_units(part.column("embedding")))
                    yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(list(cells), pa.list_(pa.int64()))], ["node", "cells"])


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """For each vector of a task: links to copies of others in it, and the first vector it is connected to."""
    for table in whole_tasks(batches):
        tasks, sides, node, copies = (table.column(c).to_numpy() for c in ("task", "side", "node", "copies"))
        vectors = table.column("embedding")
        bounds = np.flatnonzero(np.concatenate([[True], tasks[1:] != tasks[:-1], [True]]))
        found = []
        for start, stop in zip(bounds[:-1], bounds[1:]):
            if stop - start > 1:
                units, side = _units(vectors.slice(start, stop - start)), sides[start:stop]
                near = units @ units.T >= least
                near &= (side[:, None] == 0) | (side[:, None] != side[None, :])
                near[np.diag_indices(len(units))] = False
                label = connect(len(units), *np.nonzero(near))
                some = near.any(1)
                found.append((node[start:stop][some], (near @ copies[start:stop])[some], node[start:stop][label][some]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["node", "links", "to"])


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors with a cosine of ``least`` or more, computed in double precision.

    Reads ``vec_id`` and ``embedding`` (array of numbers). Returns one row per
    input row: vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id that links lead to) and kept (vec_id = component_id).

    Vectors that are null, empty or zero, or hold a null or non-finite component,
    link with nothing, and so do vectors of different lengths. Equal vectors are
    compared once and counted as often as they occur. Some pairs near the limit
    may be missed (about one in a hundred at 0.9 itself); none below it is linked.
    """
    ship_package(vectors.sparkSession)
    numbers = F.col("embedding").cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select(
        "vec_id",
        F.when(usable, numbers).alias("embedding"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = materialise(rows.withColumns({"a": F.xxhash64("embedding"), "b": F.xxhash64(F.lit(1), "embedding")}), "vectors")
    classes = materialise(
        rows.filter("embedding IS NOT NULL")
        .groupBy("a", "b")
        .agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("width", F.size("embedding")),
        "distinct-vectors",
    )

    def compared(members: DataFrame) -> DataFrame:
        full = members.select("node", "task", "side").join(classes.select("node", "copies", "embedding"), "node")
        return full.repartition("task").sortWithinPartitions("task").mapInArrow(lambda batches: _compare(batches, least), "node long, links long, to long")

    cells = classes.select("node", "width", "embedding").mapInArrow(_file, "node long, cells array<long>")
    entries = materialise(cells.select("node", F.explode("cells").alias("cell")), "lattice-cells").distinct()
    common = entries.groupBy("cell").agg(F.count(F.lit(1)).alias("members")).filter("members > 1").select("cell")
    links = compared(block_pairs(entries.join(common, "cell"), "cell", "node"))
    groups = materialise(components(links.select(F.col("node").alias("a"), F.col("to").alias("b"))), "vector-groups")
    counted = compared(block_pairs(groups, "component", "node")).groupBy("node").agg(F.sum("links").alias("links"))

    found = classes.select("a", "b", "node", "copies").join(groups, "node", "left").join(counted, "node", "left")
    found = found.select("a", "b", F.coalesce("component", "node").alias("group"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    result = rows.drop("embedding").join(found, ["a", "b"], "left").withColumns({"group": F.coalesce("group", "row"), "n_links": F.coalesce("n_links", F.lit(0))})
    first = result.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    return result.join(first, "group").select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all stored embeddings at a cosine of 0.9."""
    return near_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
