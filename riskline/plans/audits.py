"""Audits of a saved model: fairness between groups, quality on live requests, and reproducible scores."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions import columns as C
from riskline.operators.metrics import binary_metrics
from riskline.plans import features as FE
from riskline.plans import preprocessing as PP
from riskline.plans import requests as RQ
from riskline.plans import runs as RUNS
from riskline.plans import scoring as S
from riskline.plans import serving as SV
from riskline.plans import training as TR
from riskline.session import job_dir
from riskline.sources.raw import read_raw

KEY, LABEL = FE.KEY, FE.LABEL
UNKNOWN_GROUP = "Unknown"
# Lowest age of each band but the first.
AGE_BANDS = ((65, "65+"), (55, "55-64"), (45, "45-54"), (35, "35-44"), (25, "25-34"))


def age_band(days_birth: Column) -> Column:
    years = F.floor(-days_birth / 365)
    band = F.when(years.isNull(), UNKNOWN_GROUP)
    for lowest, name in AGE_BANDS:
        band = band.when(years >= lowest, name)
    return band.otherwise("under 25")


def scores_with_swapped_gender(rows: DataFrame, bundle: RUNS.Bundle) -> DataFrame:
    """Score each application, and once more with the other gender: its groups, p and swapped_p (NULL for other genders)."""
    gender = F.col("code_gender")
    other = F.when(gender == "F", "M").when(gender == "M", "F")
    group = lambda column: F.coalesce(column, F.lit(UNKNOWN_GROUP))
    groups = F.struct(
        group(gender).alias("code_gender"), group(F.col("name_family_status")).alias("name_family_status"), age_band(F.col("days_birth")).alias("age_band")
    )
    twice = rows.withColumn("audited", groups).withColumn("version", F.explode(F.when(other.isNull(), F.array(gender)).otherwise(F.array(gender, other))))
    twice = twice.withColumn("swapped", F.col("version").isNotNull() & (F.col("version") != gender)).withColumn("code_gender", F.col("version")).drop("version")
    scored = S.with_probability(bundle.stages.transform(twice), bundle.ensemble, with_shap=False)
    score = lambda swapped: F.max(F.when(F.col("swapped") == swapped, F.col("default_probability")))
    return scored.groupBy(KEY, LABEL, "audited").agg(score(False).alias("p"), score(True).alias("swapped_p"))


def group_report(scored: DataFrame) -> DataFrame:
    """Rates of each group of each audited attribute; see ``fairness_audit``."""
    high, defaulted = C.risk_band(F.col("p")) == "HIGH", F.col(LABEL) == 1
    share = lambda among: F.avg(F.when(among, high.cast("double")))
    overall = scored.agg(F.avg(high.cast("double"))).first()[0]
    attributes = ("code_gender", "name_family_status", "age_band")
    entries = F.array(*(F.struct(F.lit(name).alias("attribute"), F.col(f"audited.{name}").alias("group")) for name in attributes))
    swap = F.when(F.col("attribute") == "code_gender", F.abs(F.col("swapped_p") - F.col("p")))
    return (
        scored.select("*", F.inline(entries))
        .groupBy("attribute", "group")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(defaulted).alias("defaults"),
            F.avg("p").alias("mean_probability"),
            share(F.lit(True)).alias("high_share"),
            (share(F.lit(True)) - F.lit(overall)).alias("parity_gap"),
            share(defaulted).alias("true_positive_rate"),
            share(~defaulted).alias("false_positive_rate"),
            F.avg(swap).alias("swap_change"),
        )
    )


def fairness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare how the latest run treats groups of applicants on its test split.

    By gender, family status and age band: the share judged high risk and its gap to all
    rows (demographic parity), that share among defaults and others (equalised odds),
    and how far a probability moves when only the gender is exchanged.
    """
    bundle = TR.latest_bundle(spark, tables_dir)
    test = FE.build_split_matrix(spark, tables_dir, TR.SPLIT_SEED).filter(F.col("split") == "test").drop("split")
    scored = scores_with_swapped_gender(test, bundle)
    return group_report(PP.materialise(spark, scored, job_dir(spark, tables_dir, "fairness")))


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """The latest report on each application whose loan has ended one way or the other: application_id, defaulted, observed_at."""
    latest = F.max_by("defaulted", F.struct("observed_at", "outcome_id"))
    known = outcomes.filter(F.col("defaulted").isNotNull()).groupBy("application_id")
    return known.agg(latest.alias("defaulted"), F.max("observed_at").alias("observed_at"))


def score_quality(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compare scored requests (client, application_id, default_probability) with outcomes, overall and by client."""
    known = scored.join(latest_outcomes(outcomes), "application_id", "left")
    scopes = F.array(F.struct(F.lit("all").alias("scope"), F.lit("all").alias("client")), F.struct(F.lit("client").alias("scope"), F.col("client")))
    rows = known.select("default_probability", "defaulted", F.inline(scopes))
    counts = rows.groupBy("scope", "client").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.count("defaulted").alias("known_rows"),
        F.count_if(F.col("defaulted") == 1).alias("defaults"),
        F.avg(F.col("defaulted").cast("double")).alias("default_rate"),
        F.avg(F.when(F.col("defaulted").isNotNull(), F.col("default_probability"))).alias("mean_probability"),
    )
    metrics = binary_metrics(rows, "default_probability", "defaulted", ["scope", "client"]).drop("rows", "positives")
    return counts.join(metrics, ["scope", "client"], "left")


def request_score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the latest run's scores of live requests predicted the outcomes reported later."""
    bundle = TR.latest_bundle(spark, tables_dir)
    valid = RQ.validate(RQ.read_requests(spark, tables_dir)).filter("valid")
    applications = FE.add_domain_features(valid.select("client", "application_id", *RQ.REQUEST_FIELDS))
    scored = S.with_probability(bundle.stages.transform(applications), bundle.ensemble, with_shap=False)
    scored = PP.materialise(spark, scored.select("client", "application_id", "default_probability"), job_dir(spark, tables_dir, "request_scores"))
    return score_quality(scored, read_raw(spark, tables_dir, "request_outcomes"))


def score_applications_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all unlabelled applications, then again with a copy of the saved run in three other layouts of the rows."""
    bundle = TR.latest_bundle(spark, tables_dir)
    copy = job_dir(spark, tables_dir, "bundle_copy", uuid.uuid4().hex)
    RUNS.save_bundle(spark, copy, bundle.stages, bundle.ensemble, bundle.record)
    matrix = PP.materialise(spark, FE.build_scoring_matrix(spark, tables_dir), job_dir(spark, tables_dir, "scoring_matrix"))
    n = matrix.rdd.getNumPartitions()
    layouts = [
        matrix.repartition(n + 1, KEY).sortWithinPartitions(F.desc(KEY)),
        matrix.repartition(2 * n + 1).sortWithinPartitions("amt_credit"),
        matrix.repartitionByRange(3 * n + 2, KEY).sortWithinPartitions(KEY),
    ]
    score = lambda rows, run: S.with_probability(run.stages.transform(rows), run.ensemble, with_shap=False).select(KEY, "default_probability")
    reloaded = RUNS.load_bundle(spark, copy)
    scores = score(matrix, bundle).withColumn("layout", F.lit(0))
    for i, rows in enumerate(layouts, start=1):
        scores = scores.union(score(rows, reloaded).withColumn("layout", F.lit(i)))
    by_layout = [F.max(F.when(F.col("layout") == i, F.col("default_probability"))).alias(f"p{i}") for i in range(len(layouts) + 1)]
    differences = [F.abs(F.col(f"p{i}") - F.col("p0")) for i in range(1, len(layouts) + 1)]
    return scores.groupBy(KEY).agg(*by_layout).select(
        F.col(KEY).cast("string").alias("application_id"), F.col("p0").alias("default_probability"), F.greatest(*differences).alias("max_difference")
    )
