"""Calibrated default probabilities.

Training weights defaults up, so the model ranks applicants well but gives far too
high probabilities. An isotonic regression on the validation split maps them to
observed default rates without changing the ranking. It is saved in the run's bundle.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions import columns as C
from riskline.plans import features as FE
from riskline.plans import scoring as S
from riskline.plans import training as TR
from riskline.plans.runs import Bundle
from riskline.session import path_exists

BANDS = ("LOW", "MEDIUM", "HIGH")
LABEL = FE.LABEL


def fit_calibration(scored: DataFrame, label: str = LABEL, probability: str = "default_probability") -> IsotonicRegressionModel:
    """Learn a rising map from probabilities to the share of positive labels."""
    rows = scored.select(F.col(label).cast("double").alias("label"), F.col(probability).alias("score"))
    return IsotonicRegression(featuresCol="score", labelCol="label", predictionCol="calibrated_probability").fit(rows)


def calibrated(scored: DataFrame, model: IsotonicRegressionModel, probability: str = "default_probability") -> DataFrame:
    """Add ``calibrated_probability``. Between learned points it is interpolated, outside them constant."""
    return model.setFeaturesCol(probability).setPredictionCol("calibrated_probability").transform(scored)


def labelled_scores(spark: SparkSession, tables_dir: str, bundle: Bundle) -> DataFrame:
    """Every labelled application with its split and its unrounded probability under a saved run."""
    encoded = bundle.stages.transform(FE.build_split_matrix(spark, tables_dir, TR.SPLIT_SEED))
    return S.with_probability(encoded, bundle.ensemble, with_shap=False).select(FE.KEY, LABEL, "split", "default_probability")


def saved_calibration(spark: SparkSession, bundle: Bundle, scored: DataFrame) -> IsotonicRegressionModel:
    """The run's calibration; learned from the validation rows of ``scored`` and saved with the run if it has none."""
    path = f"{bundle.path}/calibration"
    if not path_exists(spark, path):
        fit_calibration(scored.filter(F.col("split") == "validation")).write().save(path)
    return IsotonicRegressionModel.load(path)


def band_report(scored: DataFrame, stages: dict[str, Column], label: str = LABEL) -> DataFrame:
    """Rows, defaults and rates in each risk band, by stage; empty bands have 0 rows."""
    entries = [F.struct(F.lit(name).alias("stage"), C.risk_band(p).alias("risk_band"), p.alias("p")) for name, p in stages.items()]
    found = scored.select(F.col(label).alias("y"), F.inline(F.array(*entries))).groupBy("stage", "risk_band")
    found = found.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("y") == 1).alias("defaults"), F.avg("p").alias("mean_probability"))
    bands = scored.sparkSession.createDataFrame([(stage, band) for stage in stages for band in BANDS], "stage string, risk_band string")
    zero = F.lit(0).cast("long")
    return bands.join(found, ["stage", "risk_band"], "left").select(
        "stage",
        "risk_band",
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("defaults", zero).alias("defaults"),
        "mean_probability",
        (F.col("defaults") / F.col("rows")).alias("default_rate"),
    )


def calibrate_default_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well raw and calibrated probabilities of the latest run match observed defaults on its test split."""
    bundle = TR.latest_bundle(spark, tables_dir)
    scored = labelled_scores(spark, tables_dir, bundle)
    test = calibrated(scored.filter(F.col("split") == "test"), saved_calibration(spark, bundle, scored))
    return band_report(test, {"raw": F.col("default_probability"), "calibrated": F.col("calibrated_probability")})
