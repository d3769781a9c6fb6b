"""Jobs that fit the cleaning and encoding stages and report their state.

The fit set is the labelled feature matrix, written once to the shared
folder so that the fitting passes (missing shares, medians, level counts)
each read only the columns they need from Parquet instead of recomputing
the five roll-ups and their joins.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators.encoding import (
    FEATURES_COL,
    FeatureEncoderModel,
    MissingnessDropperModel,
    SentinelReplacer,
    preprocessing_stages,
)
from riskline.plans import features as FE
from riskline.session import job_dir

KEY = FE.KEY


def materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a frame to a new folder below ``path`` and read it back, cutting lineage."""
    path = f"{path}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def feature_matrix_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialise(spark, FE.build_feature_matrix(spark, tables_dir), job_dir(spark, tables_dir, "feature_matrix"))


def fit_preprocessing(fit_set: DataFrame, median_accuracy: int = 0) -> PipelineModel:
    return Pipeline(stages=preprocessing_stages(median_accuracy=median_accuracy)).fit(fit_set)


def fitted_on_matrix(spark: SparkSession, tables_dir: str, median_accuracy: int = 0) -> PipelineModel:
    return fit_preprocessing(feature_matrix_table(spark, tables_dir), median_accuracy)


def stage(model: PipelineModel, kind: type):
    return next(s for s in model.stages if isinstance(s, kind))


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def sentinel_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """days_employed with the sentinel as NULL, and the 0/1 flag of where it was."""
    apps = FE.all_applications(spark, tables_dir).select(KEY, "days_employed")
    return SentinelReplacer().transform(apps).select(KEY, "days_employed", "days_employed_anom")


def high_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose missing share on the fit set is strictly above 0.6."""
    model = fitted_on_matrix(spark, tables_dir)
    dropped = stage(model, MissingnessDropperModel).dropped
    return spark.createDataFrame(dropped, "column_name string, missing_share double")


def _medians(spark: SparkSession, tables_dir: str, accuracy: int) -> DataFrame:
    model = fitted_on_matrix(spark, tables_dir, median_accuracy=accuracy)
    fills = stage(model, FeatureEncoderModel).numeric_fills
    return spark.createDataFrame(fills, "column_name string, fill_value double")


def median_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of every kept numeric feature on the fit set."""
    return _medians(spark, tables_dir, 0)


# Accuracy of percentile_approx: rank error at most n / 10000.
APPROX_MEDIAN_ACCURACY = 10000


def approx_median_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate medians (bounded memory, rank error at most 0.0001 n)."""
    return _medians(spark, tables_dir, APPROX_MEDIAN_ACCURACY)


def binary_mode_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels, codes and fill level of the two-valued columns."""
    model = stage(fitted_on_matrix(spark, tables_dir), FeatureEncoderModel)
    rows = [
        (b["name"], level, n, code, level == b["fill"])
        for b in model.binary_state
        for code, (level, n) in enumerate(zip(b["levels"], b["rows"]))
    ]
    return spark.createDataFrame(rows, "column_name string, level string, level_rows bigint, code int, is_fill boolean")


def categorical_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot vocabulary of each categorical column, rare levels pooled."""
    model = stage(fitted_on_matrix(spark, tables_dir), FeatureEncoderModel)
    columns = [(c["name"], c["kept"]) for c in model.categorical_state]
    vocabulary = model.levels(spark).join(F.broadcast(spark.createDataFrame(columns, "column_name string, kept array<string>")), "column_name")
    pooled = ~F.array_contains("kept", F.col("level"))
    return vocabulary.select(
        "column_name",
        "level",
        "level_rows",
        F.concat(F.lit("cat__"), "column_name", F.lit("_"), F.when(pooled, "infrequent").otherwise(F.col("level"))).alias("output_name"),
        F.when(pooled, F.size("kept")).otherwise(F.array_position("kept", F.col("level")).cast("int") - 1).alias("position"),
        pooled.alias("pooled"),
    )


def encoded_feature_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered names of the encoded model inputs."""
    model = stage(fitted_on_matrix(spark, tables_dir), FeatureEncoderModel)
    rows = [(i, name, source) for i, (name, source) in enumerate(model.feature_names())]
    return spark.createDataFrame(rows, "position int, feature_name string, source_column string")


def long_features(encoded: DataFrame, names: list[str], id_cols: list[str]) -> DataFrame:
    """One row per (row, encoded feature) from the encoded array column.

    Explode from a materialised table: exploding straight out of the
    interpreted encoding projection re-evaluates it per output row.
    """
    name_array = F.array(*[F.lit(n) for n in names])
    exploded = encoded.select(*id_cols, F.posexplode(FEATURES_COL).alias("pos", "value"))
    return exploded.select(*id_cols, F.element_at(name_array, F.col("pos") + 1).alias("feature_name"), "value")


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded input of every labelled and unlabelled application, long form."""
    model = fitted_on_matrix(spark, tables_dir)
    rows = FE.build_feature_matrix(spark, tables_dir).drop(FE.LABEL).unionByName(FE.build_scoring_matrix(spark, tables_dir))
    names = [n for n, _ in stage(model, FeatureEncoderModel).feature_names()]
    encoded = materialise(spark, model.transform(rows).select(KEY, FEATURES_COL), job_dir(spark, tables_dir, "encoded_applications"))
    return long_features(encoded, names, [KEY])
