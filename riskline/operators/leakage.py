"""Target-leakage screens: suspicious names and correlation with the label.

The name screen looks only at column names. The correlation screen is one
grouped aggregate over (column, value) pairs: for each numeric column the
``regr_*`` aggregates give the co-moments over rows where both the column
and the label are non-null, so a constant column yields an undefined
correlation (left out) instead of an error. The ranked result has one row
per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.sources.raw import is_numeric, nan_to_null, is_float

# Substrings of column names that suggest information recorded after the loan was granted.
LEAK_PATTERNS = (
    "past_due",
    "dpd",
    "delinquency",
    "charge_off",
    "recovery",
    "write_off",
    "default_flag",
    "npl",
    "restructur",
)
WARN_THRESHOLD = 0.3
CRITICAL_THRESHOLD = 0.95
TOP_INFO = 15


def find_label(columns: list[str], target: str = "target") -> str | None:
    """The label column, matched by name in any case."""
    return next((c for c in columns if c.lower() == target.lower()), None)


def name_matches(columns: list[str], target: str = "target") -> list[tuple[str, str]]:
    """(column, first matching pattern) for each screened column that matches."""
    out = []
    for c in columns:
        if c.lower() == target.lower():
            continue
        hit = next((p for p in LEAK_PATTERNS if p in c.lower()), None)
        if hit is not None:
            out.append((c, hit))
    return out


def name_screen(spark: SparkSession, df: DataFrame, target: str = "target") -> DataFrame:
    return spark.createDataFrame(name_matches(df.columns, target), "column_name string, pattern string")


def correlation_screen(spark: SparkSession, df: DataFrame, target: str = "target") -> DataFrame:
    """(column_name, abs_corr, pairs, rank) for every numeric non-label column."""
    schema = "column_name string, abs_corr double, pairs bigint, rank int"
    label = find_label(df.columns, target)
    if label is None:
        return spark.createDataFrame([], schema)
    fields = [f for f in df.schema.fields if f.name != label and is_numeric(f.dataType) and not isinstance(f.dataType, T.BooleanType)]
    if not fields:
        return spark.createDataFrame([], schema)
    values = []
    for f in fields:
        x = F.col(f"`{f.name}`").cast("double")
        values.append(F.struct(F.lit(f.name).alias("column_name"), (nan_to_null(x) if is_float(f.dataType) else x).alias("x")))
    # One (column, value) row per cell, grouped by column: partial aggregation
    # leaves one row per column per task, and the plan stays small however
    # wide the table is.
    long = df.select(F.col(f"`{label}`").cast("double").alias("__y"), F.inline(F.array(*values)))
    long = long.groupBy("column_name").agg(
        F.regr_sxy("__y", "x").alias("sxy"),
        F.regr_sxx("__y", "x").alias("sxx"),
        F.regr_syy("__y", "x").alias("syy"),
        F.regr_count("__y", "x").alias("pairs"),
    )
    defined = long.filter((F.col("pairs") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0))
    scored = defined.select(
        "column_name",
        F.abs(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("abs_corr"),
        F.col("pairs").cast("bigint").alias("pairs"),
    )
    # One row per column: this window sorts a table no larger than the column list.
    rank = F.row_number().over(Window.orderBy(F.desc("abs_corr"), F.asc("column_name")))
    return scored.withColumn("rank", rank.cast("int"))


def leakage_report(
    spark: SparkSession,
    df: DataFrame,
    target: str = "target",
    warn_threshold: float = WARN_THRESHOLD,
    critical_threshold: float = CRITICAL_THRESHOLD,
    top_n: int = TOP_INFO,
) -> DataFrame:
    """Findings: critical (near-perfect), warning (name match), info (top correlated)."""
    corr = correlation_screen(spark, df, target).cache()
    names = name_screen(spark, df, target)
    critical = corr.filter(F.col("abs_corr") > critical_threshold).select(
        F.lit("critical").alias("severity"), "column_name", "abs_corr", F.lit(None).cast("int").alias("position")
    )
    warning = names.join(corr.select("column_name", "abs_corr"), "column_name", "left").select(
        F.lit("warning").alias("severity"), "column_name", "abs_corr", F.lit(None).cast("int").alias("position")
    )
    info = (
        corr.filter(F.col("abs_corr") > warn_threshold)
        .orderBy("rank")
        .limit(top_n)
        .select(F.lit("info").alias("severity"), "column_name", "abs_corr", F.row_number().over(Window.orderBy("rank")).cast("int").alias("position"))
    )
    return critical.unionByName(warning).unionByName(info)
