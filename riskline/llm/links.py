"""Compare the members of groups of any size, and connect what is linked.

A group with too many members for one task is split into blocks, and every pair
of blocks becomes a task of its own: all pairs meet, once, and no task holds more
than two blocks. Tasks report sums and connections of their members, never one
row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.session import materialise

BLOCK = 512


def block_pairs(members: DataFrame, group: str, member: str, block: int = BLOCK) -> DataFrame:
    """Deal members of groups to tasks: adds ``task`` and ``side``, with a row for each pair of blocks a member is in.

    Within a task, members of side 0 meet each other, and side 1 meets side 2.
    """
    counts = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).filter("blocks > 1")
    split = members.join(counts, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    split = split.withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    split = split.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    task = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    return split.withColumns({"task": task, "side": side.cast("int")}).drop("blocks", "own", "other")


def whole_tasks(batches: Iterator[pa.RecordBatch], rows: int = 4 * BLOCK) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``task`` into tables of complete tasks, of about ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            held.append(batch.slice(at, rows))
            table = pa.Table.from_batches(held)
            tasks = table.column("task").to_numpy()
            cut = int(np.searchsorted(tasks, tasks[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def pairs_within(tasks: np.ndarray, sides: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs (i, j), i < j, of rows that have to meet, a few at a time."""
    i = np.arange(len(tasks) - 1)
    for step in range(1, len(tasks)):
        i = i[: np.searchsorted(i, len(tasks) - step)]
        i = i[tasks[i] == tasks[i + step]]
        if not len(i):
            return
        meet = (sides[i] == 0) | (sides[i] != sides[i + step])
        yield i[meet], i[meet] + step


def connect(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n rows, the first row that the links a-b connect it to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


def _are_stars(links: DataFrame) -> bool:
    """Whether every node of the links (a, b) has one link to a centre or is a centre itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).filter("out > 1 OR out = 1 AND into = 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b: long): node, component (its smallest node).

    Alternates two steps that hook nodes to their smallest neighbour until all
    trees are stars. Each step joins and aggregates; a node with very many links
    is never gathered in one place. Nodes without links to others are left out.
    """
    links = materialise(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        hooked = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b")
        links = materialise(hooked.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
