"""Exact ranks and running sums without a window over a whole table.

A window with no partition (or partitioned only by a two-valued label)
puts every row in one task. Instead rows are first assigned to buckets
by their sort key, so that buckets follow the sort order; each bucket is
counted, the counts (one row per bucket, a table whose size is fixed by
the bucket count, not the data) turn into offsets, and the window runs
inside each bucket. Rank = offset of the bucket + rank within it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets keyed by the first three hex digits of an md5: 4096 per group.
HASH_BUCKET_DIGITS = 3


def hash_order_key(seed: int, key: Column) -> Column:
    """A reproducible pseudo-random sort key: md5 of seed and key, as hex."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))


def hash_bucket(order_key: Column) -> Column:
    return F.conv(F.substring(order_key, 1, HASH_BUCKET_DIGITS), 16, 10).cast("int")


def bucketed_rank(df: DataFrame, group_cols: list[str], order_key: str, tie_key: str, bucket_col: str, out: str = "rank") -> DataFrame:
    """0-based rank of each row within its group, in (order_key, tie_key) order.

    ``bucket_col`` must be monotone in ``order_key`` within each group.
    """
    counts = df.groupBy(*group_cols, bucket_col).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group_cols).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, bucket_col, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    inner = Window.partitionBy(*group_cols, bucket_col).orderBy(order_key, tie_key)
    ranked = df.join(offsets, on=[*group_cols, bucket_col], how="inner")
    return ranked.withColumn(out, F.col("__offset") + F.row_number().over(inner) - 1).drop("__offset")


# Quantile buckets of the distinct values of each group.
VALUE_BUCKETS = 256


def _bucketed_values(values: DataFrame, group: str, value: str) -> tuple[DataFrame, DataFrame]:
    """Rows per distinct value, in buckets that follow the values; and the buckets, with the rows in and before each."""
    counts = values.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("__n"))
    probs = [i / VALUE_BUCKETS for i in range(1, VALUE_BUCKETS)]
    bounds = counts.groupBy(group).agg(F.percentile_approx(value, probs, 10000).alias("__bounds"), F.sum("__n").alias("__all"))
    bucketed = counts.join(bounds, group).withColumn("__b", F.size(F.filter("__bounds", lambda b: b < F.col(value)))).drop("__bounds")
    upto = Window.partitionBy(group).orderBy("__b")
    totals = bucketed.groupBy(group, "__all", "__b").agg(F.sum("__n").alias("__in")).withColumn("__before", F.sum("__in").over(upto) - F.col("__in"))
    return bucketed, totals


def running_counts(values: DataFrame, group: str, value: str) -> DataFrame:
    """For each distinct non-null value of each group: rows with it, rows up to it and all rows (n, upto, total).

    No task holds all values of a group.
    """
    bucketed, totals = _bucketed_values(values, group, value)
    inner = Window.partitionBy(group, "__b").orderBy(value)
    ranked = bucketed.join(totals.select(group, "__b", "__before"), [group, "__b"])
    return ranked.select(group, value, F.col("__n").alias("n"), (F.col("__before") + F.sum("__n").over(inner)).alias("upto"), F.col("__all").alias("total"))


def grouped_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of each group's non-null values: (group, median).

    Rows are counted per distinct value, the values bucketed by approximate
    quantiles, and the middle rows looked for in the one or two buckets that
    the bucket counts point to. No task holds all values of a group.
    """
    bucketed, totals = _bucketed_values(values, group, value)
    # Numbers of the two middle rows, from 0; the same row twice if the count is odd.
    low, high = F.floor((F.col("__all") - 1) / 2), F.floor(F.col("__all") / 2)
    middle = totals.filter((F.col("__before") <= high) & (F.col("__before") + F.col("__in") > low)).select(group, "__b", "__before")
    inner = Window.partitionBy(group, "__b").orderBy(value)
    ranked = bucketed.join(middle, [group, "__b"]).withColumn("__to", F.col("__before") + F.sum("__n").over(inner))
    found = ranked.filter((F.col("__to") - F.col("__n") <= high) & (F.col("__to") > low))
    return found.groupBy(group).agg((F.min(value) * 0.5 + F.max(value) * 0.5).alias("median"))
