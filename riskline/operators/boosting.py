"""Gradient boosting over histograms, which can go on from its last round.

Each round fits a regression tree to the gradient of the weighted logistic loss
under the trees so far. Feature values are put into bins once. After that a
tree level is one job: every partition adds up rows, weights and gradients by
node, feature and bin, the sums meet by feature, and only the best split of each
node reaches the driver. What is shuffled depends on features, bins and nodes, not on rows.

Rounds are added until an early-stopping rule ends them, and a stopped run can be taken
up again under another rule. Runs with other parameters over the same rows
advance together: one job serves the same level of all their trees.

For a small table the jobs would take much longer than their work. There every
run is one task, which has the binned rows to itself; all runs together are one job.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.operators.metrics import metrics_of_counts, score_counts
from riskline.operators.treeshap import Tree
from riskline.session import ship_package

# Rounds added between two looks at the validation AUC.
ROUNDS_PER_LOOK = 10
# Values by which a feature is summarised in each Arrow batch; cuts are off by a share of 1 / SUMMARY_VALUES of the rows at most.
SUMMARY_VALUES = 256
# Bytes of binned training and validation rows up to which a whole run is one task.
SMALL_TABLE = 8 << 20
# Values that are added up in one call, about.
VALUES_PER_CALL = 1 << 12
# Features whose sums travel together.
FEATURES_PER_KEY = 16


@dataclass(frozen=True)
class BoostParams:
    learning_rate: float = 0.05
    max_depth: int = 6
    subsample: float = 0.8
    colsample: float = 0.8
    min_child_weight: float = 5.0
    reg_alpha: float | None = None
    reg_lambda: float | None = None
    max_rounds: int = 1000
    patience: int = 50
    seed: int = 42
    max_bins: int = 32


def patience_rule(aucs: list[float | None], patience: int) -> tuple[int, int | None]:
    """(best round, round the run stops at or None) for per-round AUCs from round 1."""
    best, best_round = -math.inf, 0
    for r, auc in enumerate(aucs, start=1):
        if auc is not None and auc > best:
            best, best_round = auc, r
        elif r - max(best_round, 1) >= patience:
            return max(best_round, 1), r
    return max(best_round, 1), None


@dataclass
class Walk:
    """A tree's nodes as arrays; a row goes left where its value is at most ``limit``."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @staticmethod
    def of(tree: Tree, limit: list | None = None) -> Walk:
        return Walk(*map(np.array, (tree.feature, tree.threshold if limit is None else limit, tree.left, tree.right, tree.value)))

    def nodes(self, columns: np.ndarray) -> np.ndarray:
        """The node where each row ends; ``columns`` is (features, rows)."""
        rows = np.arange(columns.shape[1])
        node = np.zeros(len(rows), np.int64)
        while len(rows):
            at = node[rows]
            inner = self.left[at] >= 0
            rows, at = rows[inner], at[inner]
            node[rows] = np.where(columns[self.feature[at], rows] <= self.limit[at], self.left[at], self.right[at])
        return node


def add_trees(margin: np.ndarray, trees: list[Walk], columns: np.ndarray) -> np.ndarray:
    for tree in trees:
        margin = margin + tree.value[tree.nodes(columns)]
    return margin


@dataclass
class Booster:
    """Trees fitted so far, with log-odds in their leaves, and the validation AUC after each."""

    params: BoostParams
    trees: list[Tree] = field(default_factory=list)
    aucs: list[float | None] = field(default_factory=list)

    def walks(self) -> list[Walk]:
        return [Walk.of(tree) for tree in self.trees]

    def probability(self, rows: DataFrame) -> DataFrame:
        """Add column ``p``, the probability of the positive class under the trees so far."""
        ship_package(rows.sparkSession)
        trees = self.walks()

        def score(features: pd.Series) -> pd.Series:
            columns = np.stack(features.to_list()).T if len(features) else np.zeros((1, 0))
            return pd.Series(1 / (1 + np.exp(-add_trees(np.zeros(len(features)), trees, columns))))

        return rows.withColumn("p", F.pandas_udf(score, "double")(vector_to_array("fv")))

    def best_and_stop(self) -> tuple[int, int | None]:
        """The best round, and the round that ends the run or None if it should go on."""
        best, stop = patience_rule(self.aucs, self.params.patience)
        return best, stop or (self.params.max_rounds if len(self.aucs) >= self.params.max_rounds else None)


# ---------------------------------------------------------------------------
# Bins
# ---------------------------------------------------------------------------


def _columns(batch: pa.RecordBatch) -> np.ndarray:
    """(features, rows) of the arrays in column ``x``."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).T


def _numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each feature's distinct values in a batch with their rows, or evenly spaced ones of its sorted values."""
    for batch in batches:
        found = []
        for f, column in enumerate(_columns(batch) if batch.num_rows else ()):
            values, rows = np.unique(column[~np.isnan(column)], return_counts=True)
            if len(values) > SUMMARY_VALUES:
                upto = np.cumsum(rows)
                at = np.unique(np.searchsorted(upto, np.linspace(1, upto[-1], SUMMARY_VALUES)))
                values, rows = values[at], np.diff(upto[at], prepend=0)
            found.append((np.full(len(values), f), values, rows))
        if found:
            feature, values, rows = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(feature.astype(np.int32)), pa.array(values), pa.array(rows.astype(np.int64))], ["feature", "value", "rows"])


def cut_points(rows: DataFrame, max_bins: int) -> dict[int, np.ndarray]:
    """Where each feature of ``rows`` (x) may be split: between all its values if they are few, else into bins of about equal rows."""

    def cuts(table: pa.Table) -> pa.Table:
        values, place = np.unique(table.column("value").to_numpy(), return_inverse=True)
        between = (values[:-1] + values[1:]) / 2
        if len(values) > max_bins:
            upto = np.cumsum(np.bincount(place, table.column("rows").to_numpy()))
            # The border that is nearest to each even share of the rows.
            shares = upto[-1] * np.arange(1, max_bins) / max_bins
            at = np.clip(np.searchsorted(upto, shares), 1, len(between) - 1)
            between = between[np.unique(np.where(shares - upto[at - 1] < upto[at] - shares, at - 1, at))]
        return pa.table({"feature": table.column("feature")[:1], "cuts": pa.array([between], pa.list_(pa.float64()))})

    summaries = rows.select("x").mapInArrow(_summaries, "feature int, value double, rows long")
    return {r["feature"]: np.array(r["cuts"]) for r in summaries.groupBy("feature").applyInArrow(cuts, "feature int, cuts array<double>").collect()}


@dataclass
class Block:
    """Some training rows: the bin of every value (features, rows), and the margin under each booster's trees (boosters, rows)."""

    number: tuple[int, int]
    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    margins: np.ndarray


def binned_blocks(rows: DataFrame, cuts: dict[int, np.ndarray], max_bins: int, boosters: list[Booster]) -> RDD:
    """Training rows (x, label, w) as blocks, with margins under the trees that the boosters have."""
    trees, kind = [b.walks() for b in boosters], np.min_scalar_type(max_bins - 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _columns(batch)
                bins = np.stack([np.searchsorted(cuts.get(f, ()), column) for f, column in enumerate(x)]).astype(kind)
                margins = np.stack([add_trees(np.zeros(batch.num_rows), of_one, x) for of_one in trees])
                parts = [bins, _numbers(batch, "label"), _numbers(batch, "w"), margins]
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], ["bins", "label", "w", "margins"])

    def unpack(partition: int, packed: Iterator) -> Iterator[Block]:
        for i, row in enumerate(packed):
            label, weight, margins = (np.frombuffer(row[name]) for name in ("label", "w", "margins"))
            yield Block((partition, i), np.frombuffer(row["bins"], kind).reshape(-1, len(label)), label, weight, margins.reshape(-1, len(label)))

    return rows.mapInArrow(pack, "bins binary, label binary, w binary, margins binary").rdd.mapPartitionsWithIndex(unpack, True)


# ---------------------------------------------------------------------------
# Trees
# ---------------------------------------------------------------------------


@dataclass
class Growth:
    """A tree under way: the bin at which each node splits, and the nodes that may still be split."""

    params: BoostParams
    round: int
    tree: Tree = field(default_factory=lambda: Tree([-1], [0.0], [-1], [-1], [0.0], [0.0]))
    limit: list[int] = field(default_factory=lambda: [0])
    open: list[int] = field(default_factory=lambda: [0])

    @property
    def min_rows(self) -> int:
        return max(1, round(self.params.min_child_weight))

    def walk(self) -> Walk:
        return Walk.of(self.tree, self.limit)

    def sampled(self, block: Block) -> np.ndarray:
        """Which rows of a block this tree learns from."""
        return np.random.default_rng([self.params.seed, self.round, *block.number]).random(len(block.label)) < self.params.subsample

    def features(self, n_features: int) -> np.ndarray:
        """(open nodes, features): the random features that each node may split by."""
        chosen = np.zeros((len(self.open), n_features), bool)
        for row, node in zip(chosen, self.open):
            order = np.random.default_rng([self.params.seed, self.round, node]).permutation(n_features)
            row[order[: math.ceil(self.params.colsample * n_features)]] = True
        return chosen

    def leaf(self, sums: np.ndarray) -> tuple[float, float]:
        """Log-odds and cover of a node with these sums of rows, weights and gradients."""
        return (float(2 * self.params.learning_rate * sums[2] / sums[1]) if sums[1] > 0 else 0.0), float(sums[1])

    def split(self, best: np.ndarray, cuts: dict[int, np.ndarray]) -> None:
        """Split every open node that gains by it; ``best`` has a row of ``best_splits`` for each."""
        tree, opened = self.tree, []
        for node, (gain, feature, limit, *sums) in zip(self.open, best):
            whole, left = np.array(sums[:3]), np.array(sums[3:])
            tree.value[node], tree.cover[node] = self.leaf(whole)
            if gain > 0:
                tree.feature[node], tree.threshold[node], self.limit[node] = int(feature), float(cuts[int(feature)][int(limit)]), int(limit)
                tree.left[node], tree.right[node], tree.value[node] = len(tree.left), len(tree.left) + 1, 0.0
                for part in (left, whole - left):
                    value, cover = self.leaf(part)
                    if part[0] >= 2 * self.min_rows:
                        opened.append(len(tree.left))
                    for column, entry in zip((tree.feature, tree.threshold, tree.left, tree.right, tree.value, tree.cover, self.limit), (-1, 0.0, -1, -1, value, cover, 0)):
                        column.append(entry)
        self.open = opened


def histogram(
    block: Block, margin: np.ndarray, grown: list[Walk], growth: Growth, walk: Walk, max_bins: int, two_valued: np.ndarray | None = None
) -> np.ndarray:
    """(features, 3, open nodes * bins): rows, weights and weighted gradients of a block.

    Features marked in ``two_valued`` have bins 0 and 1 only. Their sums are matrix products, a fraction of the
    work of counting by bin; one-hot inputs are more than half of an encoded table.
    """
    slots = np.full(len(growth.limit), -1)
    slots[growth.open] = np.arange(len(growth.open))
    slot = slots[walk.nodes(block.bins)]
    rows = np.flatnonzero((slot >= 0) & growth.sampled(block))
    rows = rows[np.argsort(slot[rows], kind="stable")]
    # Unlike an index, ``take`` leaves the values of a feature side by side.
    bins, weight = block.bins.take(rows, axis=1), block.weight[rows]
    p = 1 / (1 + np.exp(-add_trees(margin[rows], grown, bins)))
    gradient = weight * 4 * (block.label[rows] - p)
    start, size = slot[rows] * max_bins, len(growth.open) * max_bins
    out = np.empty((len(bins), 3, size))
    counted = np.arange(len(bins)) if two_valued is None else np.flatnonzero(~two_valued)
    # Some features at a time, as a call for few values costs more than its work.
    step = min(len(bins), VALUES_PER_CALL // (len(rows) + 1) + 1)
    values, offset = [None, np.tile(weight, step), np.tile(gradient, step)], np.arange(step)[:, None] * size
    for first in range(0, len(counted), step):
        some = counted[first : first + step]
        at = (bins[some] + start + offset[: len(some)]).ravel()
        for i, value in enumerate(values):
            out[some, i] = np.bincount(at, value if value is None else value[: len(at)], len(some) * size).reshape(-1, size)
    if len(counted) < len(bins):
        ones, each = bins[two_valued].astype(float), np.column_stack([np.ones(len(rows)), weight, gradient])
        sums = np.zeros((len(ones), 3, len(growth.open), max_bins))
        ends = np.searchsorted(slot[rows], np.arange(len(growth.open) + 1))
        for node, (begin, end) in enumerate(zip(ends, ends[1:])):
            sums[:, :, node, 1] = ones[:, begin:end] @ each[begin:end]
            sums[:, :, node, 0] = each[begin:end].sum(axis=0) - sums[:, :, node, 1]
        out[two_valued] = sums.reshape(len(ones), 3, size)
    return out


def best_splits(sums: np.ndarray, first: int, features: np.ndarray, min_rows: int) -> np.ndarray:
    """The best split of each node by some features, the first of which has number ``first``.

    Gives gain, feature, last bin on the left, and the sums of the whole node and its left side.
    The gain is the fall in the weighted squared error of the gradient.
    """
    n_nodes = len(features)
    left = np.cumsum(sums.reshape(len(sums), 3, n_nodes, -1), axis=3)
    whole = left[:, :, :, -1:]
    right = whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[:, 2] ** 2 / left[:, 1] + right[:, 2] ** 2 / right[:, 1] - whole[:, 2] ** 2 / whole[:, 1]
    allowed = features[:, first : first + len(sums)].T[:, :, None] & (left[:, 0] >= min_rows) & (right[:, 0] >= min_rows)
    gain = np.where(allowed & (gain > 1e-9), gain, 0.0).transpose(1, 0, 2).reshape(n_nodes, -1)
    best, node = gain.argmax(axis=1), np.arange(n_nodes)
    f, limit = np.divmod(best, left.shape[3])
    return np.column_stack([gain[node, best], first + f, limit, whole[0, :, :, 0].T, left[f, :, node, limit]])


def grow_level(blocks: RDD, growths: dict[int, Growth], grown: list[list[Walk]], cuts: dict[int, np.ndarray], n_features: int, max_bins: int) -> None:
    """Split the open nodes of one tree for each booster in ``growths``; ``grown`` are trees that the blocks' margins lack."""
    features = {i: growth.features(n_features) for i, growth in growths.items()}
    walks = {i: growth.walk() for i, growth in growths.items()}
    two_valued = np.array([len(cuts.get(f, ())) < 2 for f in range(n_features)])

    def add_up(partition: Iterator[Block]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        totals: dict[int, np.ndarray] = {}
        for block in partition:
            for i, growth in growths.items():
                sums = histogram(block, block.margins[i], grown[i], growth, walks[i], max_bins, two_valued)
                totals[i] = totals[i] + sums if i in totals else sums
        for i, sums in totals.items():
            for first in range(0, n_features, FEATURES_PER_KEY):
                yield (i, first), sums[first : first + FEATURES_PER_KEY]

    sums, parts = blocks.mapPartitions(add_up), blocks.getNumPartitions()
    if parts > 1:
        sums = sums.reduceByKey(np.add, min(parts, blocks.context.defaultParallelism))
    found = sums.map(lambda item: (item[0], best_splits(item[1], item[0][1], features[item[0][0]], growths[item[0][0]].min_rows))).collect()
    for i, growth in growths.items():
        splits = np.stack([best for key, best in sorted(found, key=lambda item: item[0]) if key[0] == i])
        growth.split(splits[splits[:, :, 0].argmax(axis=0), np.arange(splits.shape[1])], cuts)


def grow(blocks: RDD, boosters: list[Booster], cuts: dict[int, np.ndarray], n_features: int, max_bins: int, rounds: int) -> None:
    """Add up to ``rounds`` trees to each booster, as many as its parameters allow."""
    grown: list[list[Walk]] = [[] for _ in boosters]
    for _ in range(rounds):
        growths = {i: Growth(b.params, len(b.trees)) for i, b in enumerate(boosters) if len(b.trees) < b.params.max_rounds}
        for depth in range(max((g.params.max_depth for g in growths.values()), default=0)):
            going = {i: g for i, g in growths.items() if g.open and depth < g.params.max_depth}
            if going:
                grow_level(blocks, going, grown, cuts, n_features, max_bins)
        for i, growth in growths.items():
            boosters[i].trees.append(growth.tree)
            grown[i].append(growth.walk())


def new_round_aucs(validation: DataFrame, boosters: list[Booster]) -> dict[tuple[int, int], float | None]:
    """Exact AUC on ``validation`` (x, label) by booster and round, for the rounds that have none yet."""
    trees, known = [b.walks() for b in boosters], [len(b.aucs) for b in boosters]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, label = (_columns(batch), batch.column("label")) if batch.num_rows else (None, None)
            for i, of_one in enumerate(trees if batch.num_rows else ()):
                margin = add_trees(np.zeros(batch.num_rows), of_one[: known[i]], x)
                for r, tree in enumerate(of_one[known[i] :], start=known[i] + 1):
                    margin = add_trees(margin, [tree], x)
                    ids = [pa.array(np.full(batch.num_rows, n, np.int32)) for n in (i, r)]
                    yield pa.RecordBatch.from_arrays([*ids, label, pa.array(margin)], ["booster", "round", "label", "score"])

    scores, groups = validation.mapInArrow(score, "booster int, round int, label double, score double"), ["booster", "round"]
    counts = score_counts(scores, "score", "label", groups).coalesce(validation.sparkSession.sparkContext.defaultParallelism).persist()
    try:
        return {(r["booster"], r["round"]): r["auc"] for r in metrics_of_counts(counts, groups).collect()}
    finally:
        counts.unpersist()


def exact_auc(score: np.ndarray, label: np.ndarray) -> float | None:
    """The AUC of ``binary_metrics`` for rows that one task holds."""
    values, place = np.unique(score, return_inverse=True)
    positive, negative = (np.bincount(place[label == y], minlength=len(values)) for y in (1, 0))
    pairs = float(positive.sum()) * float(negative.sum())
    above = positive.sum() - np.cumsum(positive)
    return float((negative * (above + positive / 2)).sum() / pairs) if pairs else None


def finish_run(booster: Booster, train: list[Block], validation: list[Block], cuts: dict[int, np.ndarray], max_bins: int) -> Booster:
    """Add rounds until the booster stops. The blocks' margins are those of its trees so far."""
    margins, scores = ([block.margins[0] for block in blocks] for blocks in (train, validation))
    labels = np.concatenate([block.label for block in validation]) if validation else np.zeros(0)
    while booster.best_and_stop()[1] is None:
        growth = Growth(booster.params, len(booster.aucs))
        for _ in range(booster.params.max_depth):
            if growth.open:
                walk = growth.walk()
                sums = sum(histogram(block, margin, [], growth, walk, max_bins) for block, margin in zip(train, margins))
                growth.split(best_splits(sums, 0, growth.features(len(sums)), growth.min_rows), cuts)
        walk = [growth.walk()]
        margins, scores = ([add_trees(m, walk, block.bins) for m, block in zip(old, blocks)] for old, blocks in ((margins, train), (scores, validation)))
        booster.trees.append(growth.tree)
        booster.aucs.append(exact_auc(np.concatenate(scores), labels) if scores else None)
    return booster


def finish_runs(boosters: list[Booster], train: RDD, validation: RDD, cuts: dict[int, np.ndarray], max_bins: int) -> None:
    """``finish_run`` for each booster in a task of its own, over all blocks of a small table."""
    known = [replace(b, trees=[], aucs=list(b.aucs)) for b in boosters]

    def for_each_run(use: int, blocks: RDD) -> RDD:
        return blocks.flatMap(lambda block: ((i, (use, replace(block, margins=block.margins[i : i + 1]))) for i in range(len(known))))

    def finish(items: Iterator[tuple[int, tuple[int, Block]]]) -> Iterator[tuple[int, list[Tree], list[float | None]]]:
        parts: tuple[list[Block], list[Block]] = ([], [])
        for i, (use, block) in items:
            parts[use].append(block)
        if parts[0]:
            done = finish_run(known[i], *(sorted(blocks, key=lambda block: block.number) for blocks in parts), cuts, max_bins)
            yield i, done.trees, done.aucs

    copies = for_each_run(0, train).union(for_each_run(1, validation)).partitionBy(len(boosters), int)
    for i, trees, aucs in copies.mapPartitions(finish).collect():
        boosters[i].trees += trees
        boosters[i].aucs = aucs


def boost(boosters: list[Booster], train: DataFrame, validation: DataFrame) -> None:
    """Add rounds to every booster until its patience or its rounds run out.

    ``train`` (fv, label, w) is put into bins once, ``validation`` (fv, label) is read at every look: pass
    cached tables. Rounds behind the one that ends a run are dropped. All boosters have the same ``max_bins``.
    """
    running = [b for b in boosters if b.best_and_stop()[1] is None]
    if not running:
        return
    (max_bins,) = {b.params.max_bins for b in running}
    ship_package(train.sparkSession)
    rows = train.select(vector_to_array("fv").alias("x"), "label", "w")
    validation = validation.select(vector_to_array("fv").alias("x"), "label")
    n_features = len(rows.select("x").first()[0])
    cuts = cut_points(rows, max_bins)
    if (rows.count() + validation.count()) * n_features <= SMALL_TABLE:
        parts = (binned_blocks(part, cuts, max_bins, running) for part in (rows, validation.withColumn("w", F.lit(1.0))))
        finish_runs(running, *parts, cuts, max_bins)
        return
    while running:
        blocks = binned_blocks(rows, cuts, max_bins, running).persist()
        grow(blocks, running, cuts, n_features, max_bins, ROUNDS_PER_LOOK)
        blocks.unpersist()
        found = new_round_aucs(validation, running)
        for i, booster in enumerate(running):
            booster.aucs += [found.get((i, r)) for r in range(len(booster.aucs) + 1, len(booster.trees) + 1)]
            stop = booster.best_and_stop()[1]
            if stop:
                del booster.trees[stop:], booster.aucs[stop:]
        running = [b for b in running if b.best_and_stop()[1] is None]
