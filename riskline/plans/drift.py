"""Drift of the model's inputs: are the applicants scored each month still like those it learned from?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators.encoding import FEATURES_COL
from riskline.operators.ranking import running_counts
from riskline.plans import features as FE
from riskline.plans import preprocessing as PP
from riskline.plans import training as TR
from riskline.session import job_dir
from riskline.sources.raw import read_raw

# A feature with at most this many values has a bin for each.
FEW_VALUES = 10
# Empty bins count as this share of the rows, so that the index stays finite.
LEAST_SHARE = 0.0001


def utc_month(time: Column) -> Column:
    """First day of a time's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")), "month")


def feature_bins(values: DataFrame) -> DataFrame:
    """Bins of each feature (``pos``) by its baseline ``value``s: (pos, few, cuts).

    With few distinct values each is a bin, and all others are one more. Else the bins
    end at the distinct deciles; decile k is the smallest value that at least k tenths
    of the rows do not exceed.
    """
    counts = running_counts(values, "pos", "value")
    kinds = counts.groupBy("pos").agg((F.count(F.lit(1)) <= FEW_VALUES).alias("few"))
    is_decile = F.expr("least(10 * upto div total, 9) > 10 * (upto - n) div total")
    kept = counts.join(kinds, "pos").filter(F.col("few") | is_decile)
    return kept.groupBy("pos", "few").agg(F.array_sort(F.collect_list("value")).alias("cuts"))


def bin_counts(values: DataFrame, bins: DataFrame, groups: list[str]) -> DataFrame:
    """Weighted rows (``n``) of each group and feature, in all and by number of the bin: (groups, pos, rows, counts)."""
    above = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))
    number = F.when(F.col("few"), F.array_position("cuts", F.col("value")).cast("int")).otherwise(above)
    binned = values.join(bins, "pos").groupBy(*groups, "pos", number.alias("bin")).agg(F.sum("n").alias("n"))
    return binned.groupBy(*groups, "pos").agg(F.sum("n").alias("rows"), F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts"))


def population_stability(baseline: DataFrame, current: DataFrame, groups: list[str]) -> DataFrame:
    """Population stability index of each feature in each group of ``current``: (groups, pos, rows, psi).

    Both frames have a row for each value of each feature: ``pos``, ``value`` and the
    number of times it counts, ``n``. The index is 0 where the values are spread over
    the baseline's bins as they were there; above 0.25 is commonly called a shift.
    """
    bins = feature_bins(baseline)
    before = bin_counts(baseline, bins, []).select("pos", F.col("rows").alias("rows_before"), F.col("counts").alias("counts_before"))
    both = bin_counts(current, bins, groups).join(before, "pos").join(bins.select("pos", F.size("cuts").alias("last")), "pos")

    def share(counts: str, rows: str, number: Column) -> Column:
        return F.greatest(F.coalesce(F.try_element_at(counts, number), F.lit(0)) / F.col(rows), F.lit(LEAST_SHARE))

    def term(number: Column) -> Column:
        now, then = share("counts", "rows", number), share("counts_before", "rows_before", number)
        return (now - then) * F.ln(now / then)

    psi = F.aggregate(F.sequence(F.lit(0), "last"), F.lit(0.0), lambda total, number: total + term(number))
    return both.select(*groups, "pos", "rows", psi.alias("psi"))


def drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population stability of every encoded input between the training split and the applications scored in each month."""
    work = job_dir(spark, tables_dir, "drift")
    data = TR.prepare_training_data(spark, tables_dir, work)
    applications = data.stages.transform(FE.build_scoring_matrix(spark, tables_dir)).select(F.col(FE.KEY).cast("string").alias("application_id"), FEATURES_COL)
    applications = PP.materialise(spark, applications, f"{work}/applications")
    log = read_raw(spark, tables_dir, "score_log").groupBy(utc_month(F.col("written_at")).alias("month"), "application_id").agg(F.count(F.lit(1)).alias("n"))

    values = F.posexplode(FEATURES_COL).alias("pos", "value")
    baseline = data.encoded.filter(F.col("split") == "train").select(F.lit(1).alias("n"), values)
    found = population_stability(baseline, log.join(applications, "application_id").select("month", "n", values), ["month"])
    names = F.array(*(F.lit(name) for name in data.feature_names))
    return found.select("month", F.get(names, F.col("pos")).alias("feature_name"), F.col("rows").alias("scored_rows"), "psi")
