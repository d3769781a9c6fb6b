"""Exact ROC-AUC, Gini and average precision, and a bounded approximation.

Exact metrics need, for every distinct score, how many positives and
negatives score at least as high. Labels are first counted per distinct
score (a partial aggregate). Distinct scores are then bucketed by
approximate quantiles of the score within each group, so buckets follow
score order; per-bucket totals (a table of groups x buckets rows) become
offsets, and running sums are computed inside each bucket only. No step
sorts a whole group in one task.

AUC counts ties one half: the sum over distinct scores s of
neg(s) * (positives above s + pos(s) / 2), over P * N. Average precision
is the sum over distinct thresholds of recall gain times precision, with
no interpolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Quantile buckets of the distinct scores within each group.
SCORE_BUCKETS = 64
# Equal-width bins of the bounded AUC summary.
SUMMARY_BINS = 20000


def _labelled(df: DataFrame, score: str, label: str, group_cols: list[str]) -> tuple[DataFrame, list[str]]:
    """Scored, labelled rows; a constant group stands in when there is none."""
    groups = group_cols or ["__g"]
    keys = [F.col(c) for c in group_cols] or [F.lit(0).alias("__g")]
    data = df.select(*keys, F.col(score).cast("double").alias("__s"), F.col(label).cast("int").alias("__y")).filter(
        F.col("__s").isNotNull() & ~F.isnan("__s") & F.col("__y").isNotNull()
    )
    return data, groups


def _ungroup(result: DataFrame, group_cols: list[str]) -> DataFrame:
    return result if group_cols else result.drop("__g")


def _curve_terms(counts: DataFrame, group_cols: list[str], order_col: str) -> DataFrame:
    """Per distinct score: TP and FP at threshold >= score, via bucketed sums."""
    probs = [i / SCORE_BUCKETS for i in range(1, SCORE_BUCKETS)]
    bounds = counts.groupBy(*group_cols).agg(F.percentile_approx(order_col, probs, 1000).alias("__bounds"))
    with_bounds = counts.join(bounds, on=group_cols, how="inner")
    bucketed = with_bounds.withColumn(
        "__bk", F.size(F.filter("__bounds", lambda b: b > F.col(order_col)))
    ).drop("__bounds")
    totals = bucketed.groupBy(*group_cols, "__bk").agg(F.sum("__pos").alias("__tp_b"), F.sum("__neg").alias("__fp_b"))
    before = Window.partitionBy(*group_cols).orderBy("__bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "__bk",
        F.coalesce(F.sum("__tp_b").over(before), F.lit(0)).alias("__tp0"),
        F.coalesce(F.sum("__fp_b").over(before), F.lit(0)).alias("__fp0"),
    )
    joined = bucketed.join(offsets, on=[*group_cols, "__bk"], how="inner")
    inner = Window.partitionBy(*group_cols, "__bk").orderBy(F.desc(order_col)).rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *group_cols,
        "__pos",
        "__neg",
        (F.col("__tp0") + F.sum("__pos").over(inner)).alias("__tp"),
        (F.col("__fp0") + F.sum("__neg").over(inner)).alias("__fp"),
    )


def _finish(terms: DataFrame, group_cols: list[str], with_ap: bool = True) -> DataFrame:
    agg = terms.groupBy(*group_cols).agg(
        F.sum("__pos").alias("positives"),
        F.sum("__neg").alias("negatives"),
        F.sum(F.col("__neg").cast("double") * (F.col("__tp") - F.col("__pos") / 2.0)).alias("__auc_num"),
        F.sum(F.col("__pos").cast("double") * F.col("__tp") / (F.col("__tp") + F.col("__fp"))).alias("__ap_num"),
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    auc = F.when(both, F.col("__auc_num") / (F.col("positives").cast("double") * F.col("negatives")))
    cols = [
        *group_cols,
        (F.col("positives") + F.col("negatives")).cast("bigint").alias("rows"),
        F.col("positives").cast("bigint").alias("positives"),
        auc.alias("auc"),
    ]
    if with_ap:
        cols += [(2 * auc - 1).alias("gini"), F.when(both, F.col("__ap_num") / F.col("positives")).alias("average_precision")]
    return agg.select(*cols)


def binary_metrics(df: DataFrame, score: str, label: str, group_cols: list[str] | None = None) -> DataFrame:
    """Exact (group..., rows, positives, auc, gini, average_precision).

    Higher scores mean more likely positive; rows with a NULL or NaN score
    or a NULL label are left out. AUC and AP are NULL when a class is absent.
    """
    return metrics_of_counts(score_counts(df, score, label, group_cols), group_cols)


def score_counts(df: DataFrame, score: str, label: str, group_cols: list[str] | None = None) -> DataFrame:
    """Positives and negatives of each distinct score, for ``metrics_of_counts``."""
    data, groups = _labelled(df, score, label, list(group_cols or []))
    return data.groupBy(*groups, "__s").agg(F.count_if(F.col("__y") == 1).alias("__pos"), F.count_if(F.col("__y") != 1).alias("__neg"))


def metrics_of_counts(counts: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """The metrics of ``binary_metrics``. Reads ``counts`` several times: cache them where the scores are dear."""
    groups = group_cols or ["__g"]
    return _ungroup(_finish(_curve_terms(counts, groups, "__s"), groups), list(group_cols or []))


def approx_auc(df: DataFrame, score: str, label: str, group_cols: list[str] | None = None, bins: int = SUMMARY_BINS) -> DataFrame:
    """AUC from a fixed-size histogram per group; rows and positives exact.

    Scores are binned into ``bins`` equal-width bins between the group's
    minimum and maximum; values sharing a bin count as ties. The summary
    has at most ``bins`` rows per group whatever the number of rows.
    """
    data, groups = _labelled(df, score, label, list(group_cols or []))
    ranges = data.groupBy(*groups).agg(F.min("__s").alias("__lo"), F.max("__s").alias("__hi"))
    ranged = data.join(ranges, on=groups, how="inner")
    width = F.col("__hi") - F.col("__lo")
    binned = ranged.withColumn(
        "__bin",
        F.when(width > 0, F.least(F.floor((F.col("__s") - F.col("__lo")) / width * bins), F.lit(bins - 1))).otherwise(F.lit(0)).cast("int"),
    )
    counts = binned.groupBy(*groups, "__bin").agg(
        F.count_if(F.col("__y") == 1).alias("__pos"), F.count_if(F.col("__y") != 1).alias("__neg")
    )
    # A summary of at most `bins` rows per group: the running sums run per group.
    w = Window.partitionBy(*groups).orderBy(F.desc("__bin")).rowsBetween(Window.unboundedPreceding, 0)
    terms = counts.select(*groups, "__pos", "__neg", F.sum("__pos").over(w).alias("__tp"), F.sum("__neg").over(w).alias("__fp"))
    return _ungroup(_finish(terms, groups, with_ap=False), list(group_cols or []))
