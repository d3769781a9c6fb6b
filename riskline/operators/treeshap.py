"""Tree ensembles as arrays, scored and explained by exact TreeSHAP.

An ensemble is a list of binary trees whose leaves hold log-odds values;
a row goes left when ``x <= threshold``. The margin of a row is the sum of
its leaves. SHAP values follow the path-dependent game of Lundberg, Erion
and Lee (2018): for a feature set S the value is the expected margin when
features in S follow the row and every other split sends the row to both
children weighted by cover.

For one leaf, with the distinct features D on its path, that game is a
product: each feature j contributes o_j (1 if the row satisfies every
condition on j along the path, else 0) when in S, and r_j (the product of
the cover ratios of those conditions) when not. Its Shapley values have a
closed form through the polynomial prod_j (o_j t + r_j): feature i gets
value * (o_i - r_i) * sum_k w(k) q_k, where q is the polynomial with i's
factor divided out and w(k) = k! (|D| - k - 1)! / |D|!. Leaves are padded
to the same number of slots with (o = 1, r = 1), which are null players
and change nothing. Dividing out i's factor reduces to one matrix product
with a fixed weight matrix shared by all leaves and a short Horner pass,
so a batch of rows costs a handful of numpy array operations over
(rows x leaves x slots) and no Python loop over rows.

On Spark the kernel runs in ``mapInArrow`` over Arrow batches of the
encoded feature array; the ensemble is broadcast once per job.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riskline.session import ship_package

# Upper bound on elements of one (rows x leaves x slots) work array.
WORK_ELEMENTS = 2_000_000
# Largest per-leaf pattern table (leaves x 2^slots x slots values) kept in a worker.
PATTERN_TABLE_LIMIT = 16_000_000


@dataclass
class Tree:
    """One tree as parallel node arrays; children -1 and feature -1 at leaves."""

    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    value: list[float]
    cover: list[float]

    def to_dict(self) -> dict[str, Any]:
        return self.__dict__.copy()


@dataclass
class Ensemble:
    trees: list[Tree]
    feature_names: list[str]
    base_margin: float = 0.0
    meta: dict[str, Any] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(
            {"trees": [t.to_dict() for t in self.trees], "feature_names": self.feature_names, "base_margin": self.base_margin, "meta": self.meta}
        )

    @staticmethod
    def from_json(text: str) -> "Ensemble":
        d = json.loads(text)
        return Ensemble([Tree(**t) for t in d["trees"]], d["feature_names"], d.get("base_margin", 0.0), d.get("meta", {}))

    def head(self, n_trees: int) -> "Ensemble":
        """The first ``n_trees`` trees, for a model cut at its best round."""
        return Ensemble(self.trees[:n_trees], self.feature_names, self.base_margin, dict(self.meta, rounds=n_trees))

    def compile(self) -> "CompiledEnsemble":
        return CompiledEnsemble.build(self)


def _shapley_weights(d: int) -> np.ndarray:
    return np.array([math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d) for k in range(d)])


@dataclass
class CompiledEnsemble:
    """Leaf-path arrays of an ensemble, ready for the batch kernel."""

    n_features: int
    leaf_value: np.ndarray  # (L,)
    tree_starts: np.ndarray  # (T,) first leaf of each tree
    cond_feature: np.ndarray  # (L, K)
    cond_threshold: np.ndarray  # (L, K)
    cond_left: np.ndarray  # (L, K) bool
    cond_onehot: np.ndarray  # (L, K, D) bool, slot of each condition (all False for padding)
    cond_bit: np.ndarray  # (L, K) int, bit of each condition's slot (0 for padding)
    full_bits: np.ndarray  # (L,) int, bits of the leaf's real slots
    slot_feature: np.ndarray  # (L, D), n_features for padding
    slot_r: np.ndarray  # (L, D)
    shift: np.ndarray  # (D + 1, D) Shapley weights by polynomial degree
    weights: np.ndarray  # (D + 1,) Shapley weights, padded
    base_margin: float
    bias: float

    @staticmethod
    def build(ens: Ensemble) -> "CompiledEnsemble":
        leaves: list[tuple[int, float, list[tuple[int, float, bool, float]]]] = []
        tree_starts = []
        for t_index, tree in enumerate(ens.trees):
            tree_starts.append(len(leaves))
            stack = [(0, [])]
            found = []
            while stack:
                node, path = stack.pop()
                if tree.left[node] < 0:
                    found.append((node, path))
                    continue
                c = tree.cover[node]
                left, right = tree.left[node], tree.right[node]
                f, thr = tree.feature[node], tree.threshold[node]
                stack.append((right, path + [(f, thr, False, tree.cover[right] / c)]))
                stack.append((left, path + [(f, thr, True, tree.cover[left] / c)]))
            for node, path in sorted(found):
                leaves.append((t_index, tree.value[node], path))
        n_leaves = len(leaves)
        depth = max([len(p) for _, _, p in leaves] + [1])
        slots = max([len({f for f, _, _, _ in p}) for _, _, p in leaves] + [1])
        p = len(ens.feature_names)
        cond_feature = np.zeros((n_leaves, depth), dtype=np.int64)
        cond_threshold = np.zeros((n_leaves, depth))
        cond_left = np.ones((n_leaves, depth), dtype=bool)
        cond_onehot = np.zeros((n_leaves, depth, slots), dtype=bool)
        slot_feature = np.full((n_leaves, slots), p, dtype=np.int64)
        slot_r = np.ones((n_leaves, slots))
        values = np.zeros(n_leaves)
        for li, (_, value, path) in enumerate(leaves):
            values[li] = value
            order: list[int] = []
            for k, (f, thr, goes_left, ratio) in enumerate(path):
                if f not in order:
                    order.append(f)
                s = order.index(f)
                cond_feature[li, k], cond_threshold[li, k], cond_left[li, k] = f, thr, goes_left
                cond_onehot[li, k, s] = True
                slot_feature[li, s] = f
                slot_r[li, s] *= ratio
        w = _shapley_weights(slots)
        # shift[m, j] = w(m - 1 - j): with c = poly @ shift, the weighted sum of the
        # polynomial with a followed feature's factor (t + r) divided out is
        # sum_j c_j (-r)^j; for an unfollowed feature (factor r) it is (poly . w) / r.
        shift = np.zeros((slots + 1, slots))
        for mm in range(1, slots + 1):
            for j in range(mm):
                shift[mm, j] = w[mm - 1 - j]
        weights = np.concatenate([w, [0.0]])
        bias = float(np.sum(values * np.prod(slot_r, axis=1))) + ens.base_margin
        bits = 1 << np.arange(slots, dtype=np.int64)
        cond_bit = (cond_onehot * bits[None, None, :]).sum(axis=2)
        full_bits = np.bitwise_or.reduce(np.concatenate([cond_bit, np.zeros((n_leaves, 1), dtype=np.int64)], axis=1), axis=1)
        return CompiledEnsemble(
            p, values, np.array(tree_starts, dtype=np.int64), cond_feature, cond_threshold, cond_left, cond_onehot,
            cond_bit, full_bits, slot_feature, slot_r, shift, weights, ens.base_margin, bias,
        )

    # -- batch kernel ------------------------------------------------------------

    def _follow(self, x: np.ndarray) -> np.ndarray:
        """o[b, l, s]: row b satisfies every condition on slot s of leaf l."""
        n = x.shape[0]
        o = np.ones((n, self.leaf_value.size, self.slot_r.shape[1]), dtype=bool)
        for k in range(self.cond_feature.shape[1]):
            xv = x[:, self.cond_feature[:, k]]
            ok = (xv <= self.cond_threshold[None, :, k]) == self.cond_left[None, :, k]
            o &= ~(self.cond_onehot[None, :, k, :] & ~ok[:, :, None])
        return o

    def _failed(self, x: np.ndarray) -> np.ndarray:
        """(rows, leaves) bit mask of the slots whose conditions a row breaks."""
        failed = np.zeros((x.shape[0], self.leaf_value.size), dtype=np.int64)
        for k in range(self.cond_feature.shape[1]):
            ok = (x[:, self.cond_feature[:, k]] <= self.cond_threshold[None, :, k]) == self.cond_left[None, :, k]
            failed |= np.where(ok, 0, self.cond_bit[None, :, k])
        return failed

    def _phi_direct(self, o: np.ndarray) -> np.ndarray:
        """(n, leaves, slots) SHAP contributions for follow flags ``o``."""
        of = o.astype(np.float64)
        b, slots = o.shape[0], self.slot_r.shape[1]
        poly = np.zeros((b, self.leaf_value.size, slots + 1))
        poly[:, :, 0] = 1.0
        for j in range(slots):
            grown = poly * self.slot_r[None, :, j : j + 1]
            grown[:, :, 1:] += poly[:, :, :-1] * of[:, :, j : j + 1]
            poly = grown
        coef = (poly.reshape(-1, slots + 1) @ self.shift).reshape(b, -1, slots)
        neg_r = -self.slot_r[None]
        s_one = np.repeat(coef[:, :, slots - 1 : slots], slots, axis=2)
        for j in range(slots - 2, -1, -1):
            s_one = s_one * neg_r + coef[:, :, j : j + 1]
        s_zero = (poly @ self.weights)[:, :, None] / self.slot_r[None]
        return np.where(o, s_one, s_zero) * (of - self.slot_r[None]) * self.leaf_value[None, :, None]

    def _pattern_table(self) -> np.ndarray | None:
        """(leaves, 2^slots, slots) contributions for every follow pattern, built once."""
        slots = self.slot_r.shape[1]
        if self.leaf_value.size * (1 << slots) * slots > PATTERN_TABLE_LIMIT:
            return None
        table = getattr(self, "_table", None)
        if table is None:
            patterns = (np.arange(1 << slots)[:, None] >> np.arange(slots)[None, :]) & 1
            o = np.broadcast_to(patterns[:, None, :].astype(bool), (patterns.shape[0], self.leaf_value.size, slots))
            table = np.ascontiguousarray(self._phi_direct(o).transpose(1, 0, 2))
            self._table = table
        return table

    def _sum_trees(self, failed: np.ndarray) -> np.ndarray:
        """Each row's margin, added up tree by tree, so equal rows get equal bits in any batch."""
        reach = np.where(failed == 0, self.leaf_value[None, :], 0.0)
        return np.cumsum(np.add.reduceat(reach, self.tree_starts, axis=1), axis=1)[:, -1] + self.base_margin

    def margins(self, x: np.ndarray) -> np.ndarray:
        """(rows,) margin of each row."""
        out = np.empty(x.shape[0])
        for lo, hi in self._chunks(x.shape[0]):
            out[lo:hi] = self._sum_trees(self._failed(x[lo:hi]))
        return out

    def staged_margins(self, x: np.ndarray) -> np.ndarray:
        """(rows, trees) margin after each round, cumulatively."""
        out = np.empty((x.shape[0], self.tree_starts.size))
        for lo, hi in self._chunks(x.shape[0]):
            reach = (self._failed(x[lo:hi]) == 0) * self.leaf_value[None, :]
            out[lo:hi] = np.cumsum(np.add.reduceat(reach, self.tree_starts, axis=1), axis=1) + self.base_margin
        return out

    def shap(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rows, features) SHAP values and (rows,) margins."""
        n, p = x.shape[0], self.n_features
        values = np.zeros((n, p))
        margin = np.empty(n)
        slots = self.slot_r.shape[1]
        table = self._pattern_table()
        leaves = np.arange(self.leaf_value.size)[None, :]
        for lo, hi in self._chunks(n):
            failed = self._failed(x[lo:hi])
            b = hi - lo
            if table is not None:
                phi = table[leaves, ((1 << slots) - 1) ^ failed]
            else:
                o = ((~failed[:, :, None]) >> np.arange(slots)[None, None, :]) & 1
                phi = self._phi_direct(o.astype(bool) | (self.slot_feature[None] == p))
            rows = np.repeat(np.arange(b), self.leaf_value.size * slots)
            cols = np.broadcast_to(self.slot_feature[None], (b,) + self.slot_feature.shape).ravel()
            flat = np.bincount(rows * (p + 1) + cols, weights=phi.ravel(), minlength=b * (p + 1))
            values[lo:hi] = flat.reshape(b, p + 1)[:, :p]
            margin[lo:hi] = self._sum_trees(failed)
        return values, margin

    def _chunks(self, n: int):
        per_row = max(1, self.leaf_value.size * (self.slot_r.shape[1] + 1))
        step = max(1, WORK_ELEMENTS // per_row)
        for lo in range(0, n, step):
            yield lo, min(n, lo + step)


def brute_force_shap(ens: Ensemble, x: np.ndarray) -> np.ndarray:
    """Shapley values by enumerating feature subsets; for tests on small inputs."""
    p = len(ens.feature_names)

    def expected(tree: Tree, row: np.ndarray, subset: set[int], node: int = 0) -> float:
        if tree.left[node] < 0:
            return tree.value[node]
        f = tree.feature[node]
        left, right = tree.left[node], tree.right[node]
        if f in subset:
            return expected(tree, row, subset, left if row[f] <= tree.threshold[node] else right)
        c = tree.cover[node]
        return (tree.cover[left] * expected(tree, row, subset, left) + tree.cover[right] * expected(tree, row, subset, right)) / c

    out = np.zeros((x.shape[0], p))
    for b, row in enumerate(x):
        for i in range(p):
            others = [j for j in range(p) if j != i]
            total = 0.0
            for mask in range(1 << len(others)):
                s = {others[k] for k in range(len(others)) if mask >> k & 1}
                weight = math.factorial(len(s)) * math.factorial(p - len(s) - 1) / math.factorial(p)
                gain = sum(expected(t, row, s | {i}) - expected(t, row, s) for t in ens.trees)
                total += weight * gain
            out[b, i] = total
    return out


# ---------------------------------------------------------------------------
# Spark side
# ---------------------------------------------------------------------------

EXPLAINED_FIELDS = [
    T.StructField("margin", T.DoubleType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("shap", T.ArrayType(T.DoubleType())),
]


def explain(df: DataFrame, ensemble: Ensemble, features_col: str = "features", with_shap: bool = True) -> DataFrame:
    """Add margin, bias and (optionally) the SHAP array of every row.

    Rows whose feature array is NULL get NULL outputs. Runs in
    ``mapInArrow``; the compiled ensemble is broadcast once.
    """
    spark = df.sparkSession
    ship_package(spark)
    compiled = spark.sparkContext.broadcast(ensemble.compile())
    keep = [f for f in df.schema.fields if f.name not in ("margin", "bias", "shap")]
    schema = T.StructType(keep + EXPLAINED_FIELDS)
    p = len(ensemble.feature_names)
    keep_names = [f.name for f in keep]

    def run(batches):
        model: CompiledEnsemble = compiled.value
        for batch in batches:
            n = batch.num_rows
            arr = batch.column(features_col)
            valid = np.asarray(arr.is_valid()) if arr.null_count else np.ones(n, dtype=bool)
            x = np.zeros((n, p))
            if valid.any():
                dense = arr.filter(pa.array(valid)) if arr.null_count else arr
                x[valid] = np.asarray(dense.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(-1, p)
            margin = np.full(n, np.nan)
            shap_list = None
            if with_shap:
                values = np.zeros((n, p))
                if valid.any():
                    values[valid], margin[valid] = model.shap(x[valid])
                offsets = np.arange(0, (n + 1) * p, p, dtype=np.int32)
                flat = pa.array(values.ravel(), type=pa.float64())
                shap_list = pa.ListArray.from_arrays(pa.array(offsets), flat, mask=pa.array(~valid))
            elif valid.any():
                margin[valid] = model.margins(x[valid])
            cols = [batch.column(name) for name in keep_names]
            cols.append(pa.array(margin, mask=~valid, type=pa.float64()))
            cols.append(pa.array(np.full(n, model.bias), mask=~valid, type=pa.float64()))
            cols.append(shap_list if shap_list is not None else pa.nulls(n, type=pa.list_(pa.float64())))
            yield pa.RecordBatch.from_arrays(cols, names=keep_names + ["margin", "bias", "shap"])

    return df.mapInArrow(run, schema)


def staged_margins(df: DataFrame, ensemble: Ensemble, features_col: str = "features") -> DataFrame:
    """Add ``staged`` (array of the margin after each round) to every row."""
    spark = df.sparkSession
    ship_package(spark)
    compiled = spark.sparkContext.broadcast(ensemble.compile())
    keep = [f for f in df.schema.fields if f.name != features_col]
    schema = T.StructType(keep + [T.StructField("staged", T.ArrayType(T.DoubleType()))])
    p = len(ensemble.feature_names)
    keep_names = [f.name for f in keep]
    rounds = len(ensemble.trees)

    def run(batches):
        model: CompiledEnsemble = compiled.value
        for batch in batches:
            n = batch.num_rows
            x = np.asarray(batch.column(features_col).flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(n, p)
            staged = model.staged_margins(x) if n else np.zeros((0, rounds))
            offsets = np.arange(0, (n + 1) * rounds, rounds, dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(staged.ravel(), type=pa.float64()))
            cols = [batch.column(name) for name in keep_names] + [lists]
            yield pa.RecordBatch.from_arrays(cols, names=keep_names + ["staged"])

    return df.mapInArrow(run, schema)
