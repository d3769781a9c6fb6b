"""Data-quality and leakage jobs, the split and the score-power report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.operators import leakage as L
from riskline.operators.metrics import approx_auc, binary_metrics
from riskline.operators.profile import missingness
from riskline.operators.rollups import HISTORY_ROLLUPS
from riskline.operators.split import class_balance, stratified_split as split_rows
from riskline.plans import features as FE
from riskline.sources.raw import LOAN_TABLES, read_table

KEY, LABEL = FE.KEY, FE.LABEL
# The outside scores screened as stand-alone default predictors.
OUTSIDE_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
SPLIT_SEED = 42


def missingness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of missing values in each column of the labelled applications."""
    return missingness(FE.applications(spark, tables_dir, True))


def missingness_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of missing values in every column of the eight raw tables."""
    parts = [missingness(read_table(spark, tables_dir, name), table_name=name) for name in LOAN_TABLES]
    return reduce(DataFrame.unionByName, parts)


def leak_name_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature-matrix columns whose names suggest post-grant information."""
    return L.name_screen(spark, FE.build_feature_matrix(spark, tables_dir))


def target_correlation_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute correlation of each numeric feature with the label, ranked."""
    return L.correlation_screen(spark, FE.build_feature_matrix(spark, tables_dir))


def leakage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leakage findings of the training feature matrix."""
    return L.leakage_report(spark, FE.build_feature_matrix(spark, tables_dir))


def leakage_report_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leakage findings of the raw labelled application table alone."""
    return L.leakage_report(spark, FE.applications(spark, tables_dir, True))


def split_applications(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    apps = FE.applications(spark, tables_dir, True).select(KEY, F.col(LABEL).cast("smallint").alias(LABEL))
    return split_rows(apps, KEY, LABEL, seed=seed).select(KEY, LABEL, "split")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """train / validation / test (60/20/20) for every labelled application."""
    return split_applications(spark, tables_dir)


def class_balance_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, positives, default rate per split and the train positive weight."""
    return class_balance(split_applications(spark, tables_dir))


def _outside_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form (source, risk score = 1 - value, target) in a single scan."""
    apps = FE.applications(spark, tables_dir, True)
    pairs = F.array(*[F.struct(F.lit(s).alias("source"), (1 - F.col(s)).alias("score")) for s in OUTSIDE_SCORES])
    return apps.select(F.col(LABEL), F.inline(pairs))


def score_power_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC, Gini and average precision of each outside score."""
    return binary_metrics(_outside_scores(spark, tables_dir), "score", LABEL, ["source"])


def approx_score_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of each outside score from a fixed-size histogram."""
    return approx_auc(_outside_scores(spark, tables_dir), "score", LABEL, ["source"])


SCORE_POWER_BY_SOURCE_SQL = """
WITH s AS (
  SELECT 'ext_source_1' AS source, 1 - nullif(ext_source_1, 'NaN'::double) AS score, target FROM application_train
  UNION ALL SELECT 'ext_source_2', 1 - nullif(ext_source_2, 'NaN'::double), target FROM application_train
  UNION ALL SELECT 'ext_source_3', 1 - nullif(ext_source_3, 'NaN'::double), target FROM application_train
),
d AS (
  SELECT source, score, count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target <> 1) AS neg
  FROM s WHERE score IS NOT NULL GROUP BY source, score
),
c AS (
  SELECT source, pos, neg,
         sum(pos) OVER (PARTITION BY source ORDER BY score DESC) AS tp,
         sum(neg) OVER (PARTITION BY source ORDER BY score DESC) AS fp
  FROM d
),
m AS (
  SELECT source, sum(pos + neg)::bigint AS rows, sum(pos)::bigint AS positives, sum(neg)::bigint AS negatives,
         sum(neg * (tp - pos / 2.0)) AS auc_num, sum(pos * tp / (tp + fp)) AS ap_num
  FROM c GROUP BY source
)
SELECT source, rows, positives,
       CASE WHEN positives > 0 AND negatives > 0 THEN auc_num / (positives * negatives) END AS auc,
       CASE WHEN positives > 0 AND negatives > 0 THEN 2 * auc_num / (positives * negatives) - 1 END AS gini,
       CASE WHEN positives > 0 AND negatives > 0 THEN ap_num / positives END AS average_precision
FROM m
"""


# Applicant ids that share a bucket when ranks are counted.
KEYS_PER_BUCKET = 100_000


def rollup_skew_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each applicant in each history table, ranked, with their share and the share up to their rank.

    Applicants with equally many rows are counted in ranges of their ids; ranks and running
    shares start from those counts, so no window runs over a whole table.
    """
    per_table = [
        read_table(spark, tables_dir, spec.table).groupBy(KEY).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(spec.table).alias("table_name"), KEY, "rows")
        for spec in HISTORY_ROLLUPS
    ]
    counts = reduce(DataFrame.union, per_table).withColumn("keys", F.floor(F.col(KEY) / KEYS_PER_BUCKET))
    table = Window.partitionBy("table_name")
    before = table.orderBy(F.desc("rows"), "keys").rowsBetween(Window.unboundedPreceding, -1)
    buckets = counts.groupBy("table_name", "rows", "keys").agg(F.count(F.lit(1)).alias("n"))
    offsets = buckets.select(
        "table_name",
        "rows",
        "keys",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranked"),
        F.coalesce(F.sum(F.col("n") * F.col("rows")).over(before), F.lit(0)).alias("held"),
        F.sum(F.col("n") * F.col("rows")).over(table).alias("total"),
    )
    place = F.row_number().over(Window.partitionBy("table_name", "rows", "keys").orderBy(KEY))
    return counts.join(offsets, ["table_name", "rows", "keys"]).withColumn("place", place).select(
        "table_name",
        KEY,
        "rows",
        (F.col("rows") / F.col("total")).alias("share"),
        (F.col("ranked") + F.col("place")).cast("long").alias("rank"),
        ((F.col("held") + F.col("place") * F.col("rows")) / F.col("total")).alias("cumulative_share"),
    )


ROLLUP_SKEW_PROFILE_SQL = """
WITH r AS (
  SELECT 'bureau' AS table_name, sk_id_curr, count(*) AS rows FROM bureau GROUP BY sk_id_curr
  UNION ALL SELECT 'previous_application', sk_id_curr, count(*) FROM previous_application GROUP BY sk_id_curr
  UNION ALL SELECT 'installments_payments', sk_id_curr, count(*) FROM installments_payments GROUP BY sk_id_curr
  UNION ALL SELECT 'pos_cash_balance', sk_id_curr, count(*) FROM pos_cash_balance GROUP BY sk_id_curr
  UNION ALL SELECT 'credit_card_balance', sk_id_curr, count(*) FROM credit_card_balance GROUP BY sk_id_curr
)
SELECT table_name, sk_id_curr, rows,
       rows / sum(rows) OVER (PARTITION BY table_name) AS share,
       row_number() OVER ranked AS rank,
       sum(rows) OVER ranked / sum(rows) OVER (PARTITION BY table_name) AS cumulative_share
FROM r
WINDOW ranked AS (PARTITION BY table_name ORDER BY rows DESC, sk_id_curr)
"""
