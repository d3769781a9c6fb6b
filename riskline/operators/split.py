"""Seeded, stratified and exact train / validation / test split.

Sizes follow the rule: test = ceil(test_size * n), validation =
ceil(val_size / (1 - test_size) * (n - test)), train = the rest. Each
split's positives are allocated by controlled rounding, so every split holds
within one row of its share of each label. Rows are ordered within their
label by md5 of seed and key, and cut by rank; the assignment therefore
depends on the seed and the key only, never on row order or partitioning.
Only keys and labels are ranked. What comes back are the md5 values at the
cuts, so every other column stays where it is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.operators.ranking import bucketed_rank, hash_bucket, hash_order_key

SPLITS = ("train", "validation", "test")


def split_sizes(n: int, val_size: float = 0.2, test_size: float = 0.2) -> dict[str, int]:
    test = math.ceil(test_size * n)
    val = math.ceil(val_size / (1 - test_size) * (n - test))
    return {"train": n - test - val, "validation": val, "test": test}


def allocate(label_counts: dict[int, int], sizes: dict[str, int]) -> dict[int, dict[str, int]]:
    """Rows of each label per split: each cell within one of its expectation.

    Row sums equal the label counts and column sums equal the split sizes.
    """
    n = sum(label_counts.values())
    labels = sorted(label_counts)
    cells: dict[int, dict[str, int]] = {lab: {} for lab in labels}
    remaining = dict(sizes)
    for lab in labels[:-1]:
        expected = {s: sizes[s] * label_counts[lab] / n if n else 0 for s in SPLITS}
        base = {s: math.floor(expected[s]) for s in SPLITS}
        short = label_counts[lab] - sum(base.values())
        for s in sorted(SPLITS, key=lambda s: -(expected[s] - base[s]))[:short]:
            base[s] += 1
        cells[lab] = base
        for s in SPLITS:
            remaining[s] -= base[s]
    cells[labels[-1]] = remaining
    return cells


def stratified_split(
    df: DataFrame,
    key: str = "sk_id_curr",
    label: str = "target",
    seed: int = 42,
    val_size: float = 0.2,
    test_size: float = 0.2,
    out: str = "split",
) -> DataFrame:
    """Add a ``split`` column ('train', 'validation' or 'test') to every row.

    Rows that repeat a key get the same split. ``df`` is read for the ranks
    first, so split a stored table before joining others to it.
    """
    keyed = df.select(key, label, hash_order_key(seed, F.col(key)).alias("__h"))
    keyed = keyed.withColumn("__b", hash_bucket(F.col("__h")))
    label_counts = {r[0]: r[1] for r in keyed.groupBy(label).count().collect()}
    sizes = split_sizes(sum(label_counts.values()), val_size, test_size)
    cells = allocate(label_counts, sizes)
    ranked = bucketed_rank(keyed, [label], "__h", key, "__b", out="__r")
    ranks = {value: (counts["test"], counts["test"] + counts["validation"]) for value, counts in cells.items()}
    at_cut = F.lit(False)
    for value, cuts in ranks.items():
        at_cut |= F.col(label).eqNullSafe(F.lit(value)) & F.col("__r").isin(*cuts)
    found = {(r[label], r["__r"]): r["__h"] for r in ranked.filter(at_cut).select(label, "__r", "__h").collect()}
    order, choice = hash_order_key(seed, F.col(key)), F.lit(None).cast("string")
    for value, cuts in ranks.items():
        # A cut behind the last row has no md5 value: every row lies before it.
        test, val = (order < found[value, cut] if (value, cut) in found else F.lit(True) for cut in cuts)
        per_label = F.when(test, "test").when(val, "validation").otherwise("train")
        choice = F.when(F.col(label).eqNullSafe(F.lit(value)), per_label).otherwise(choice)
    return df.withColumn(out, choice)


def class_balance(split_df: DataFrame, label: str = "target", split_col: str = "split") -> DataFrame:
    """Rows, positives and default rate per split; positive weight on train."""
    agg = split_df.groupBy(split_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("positives"),
    )
    rate = F.try_divide(F.col("positives").cast("double"), F.col("rows").cast("double"))
    weight = F.when(
        (F.col(split_col) == "train") & (F.col("positives") > 0),
        (F.col("rows") - F.col("positives")).cast("double") / F.col("positives"),
    )
    return agg.select(F.col(split_col).alias("split"), "rows", "positives", rate.alias("default_rate"), weight.alias("pos_weight"))
