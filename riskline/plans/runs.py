"""Model bundles and the run log.

A bundle is one folder per run holding everything scoring and explanation
need: the fitted cleaning and encoding stages (a ``PipelineModel``), the
boosted ensemble with all its rounds and cut at its best one, as node
tables, and a one-row run record. Everything is written with Spark
writers, so a bundle lives on the same shared storage as the tables and
loads on any machine of the cluster. No pickle is involved.

The run log is a Parquet table of run records, appended once per finished
run; the latest run of an experiment is the newest finished record.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators.encoding import FeatureEncoderModel
from riskline.session import path_exists
from riskline.operators.treeshap import Ensemble, Tree

DEFAULT_EXPERIMENT = "loan-default"
UNKNOWN_RUN = "unknown"

RUN_LOG_SCHEMA = (
    "run_id string, experiment string, status string, start_time timestamp, end_time timestamp, "
    "bundle_path string, params string, train_rows bigint, validation_rows bigint, test_rows bigint, "
    "pos_weight double, best_round int, rounds_fitted int, n_features int, val_auc double, val_gini double, "
    "val_average_precision double, test_auc double, test_gini double, test_average_precision double"
)

NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, value double, cover double"


def new_run_id() -> str:
    return uuid.uuid4().hex


def encoder_of(stages: PipelineModel) -> FeatureEncoderModel:
    return next(s for s in stages.stages if isinstance(s, FeatureEncoderModel))


@dataclass
class Bundle:
    """A loaded model: stages, cut ensemble, feature names and run record."""

    stages: PipelineModel
    ensemble: Ensemble
    record: dict[str, Any]
    path: str

    @property
    def run_id(self) -> str:
        return self.record.get("run_id") or UNKNOWN_RUN

    @property
    def feature_names(self) -> list[str]:
        return self.ensemble.feature_names

    @property
    def encoder(self) -> FeatureEncoderModel:
        return encoder_of(self.stages)

    def round_aucs(self) -> list[float | None]:
        return json.loads(self.record.get("round_aucs") or "[]")


def ensemble_nodes(spark: SparkSession, ensemble: Ensemble) -> DataFrame:
    rows = [
        (t, n, tree.feature[n], float(tree.threshold[n]), tree.left[n], tree.right[n], float(tree.value[n]), float(tree.cover[n]))
        for t, tree in enumerate(ensemble.trees)
        for n in range(len(tree.feature))
    ]
    return spark.createDataFrame(rows, NODE_SCHEMA)


def ensemble_from_nodes(nodes: list, feature_names: list[str], meta: dict[str, Any] | None = None) -> Ensemble:
    by_tree: dict[int, list] = {}
    for r in nodes:
        by_tree.setdefault(r["tree"], []).append(r)
    trees = []
    for t in sorted(by_tree):
        rows = sorted(by_tree[t], key=lambda r: r["node"])
        trees.append(
            Tree(
                feature=[r["feature"] for r in rows],
                threshold=[r["threshold"] for r in rows],
                left=[r["left"] for r in rows],
                right=[r["right"] for r in rows],
                value=[r["value"] for r in rows],
                cover=[r["cover"] for r in rows],
            )
        )
    return Ensemble(trees, feature_names, 0.0, meta or {})


def gbt_ensemble(spark: SparkSession, model_path: str, feature_names: list[str]) -> Ensemble:
    """The log-odds ensemble of a saved MLlib GBT classifier.

    MLlib's probability is sigmoid(2 * sum(weight_t * prediction_t)), so a
    leaf's log-odds value is 2 * tree weight * prediction. Cover is the
    weighted count.
    """
    weights = {r[0]: r[1] for r in spark.read.parquet(f"{model_path}/treesMetadata").toDF("tree", "metadata", "weight").select("tree", "weight").collect()}
    data = spark.read.parquet(f"{model_path}/data").select(
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("node"),
        F.col("nodeData.prediction").alias("prediction"),
        F.get("nodeData.impurityStats", 0).alias("cover"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
    )
    rows = []
    for r in data.collect():
        leaf = r["left"] < 0
        rows.append(
            {
                "tree": r["tree"],
                "node": r["node"],
                "feature": -1 if leaf else r["feature"],
                "threshold": 0.0 if leaf else float(r["threshold"]),
                "left": r["left"],
                "right": r["right"],
                "value": 2.0 * weights[r["tree"]] * r["prediction"] if leaf else 0.0,
                "cover": float(r["cover"]),
            }
        )
    return ensemble_from_nodes(rows, feature_names)


def save_ensemble(spark: SparkSession, path: str, ensemble: Ensemble) -> None:
    ensemble_nodes(spark, ensemble).coalesce(1).write.mode("overwrite").parquet(path)


def load_booster(spark: SparkSession, path: str, feature_names: list[str]) -> Ensemble:
    """All rounds of a run; runs of earlier versions keep them as an MLlib model."""
    if path_exists(spark, f"{path}/treesMetadata"):
        return gbt_ensemble(spark, path, feature_names)
    return ensemble_from_nodes([r.asDict() for r in spark.read.parquet(path).collect()], feature_names)


def save_bundle(spark: SparkSession, path: str, stages: PipelineModel, ensemble: Ensemble, record: dict[str, Any]) -> None:
    stages.write().overwrite().save(f"{path}/stages")
    encoder_of(stages).levels(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/levels")
    save_ensemble(spark, f"{path}/ensemble", ensemble)
    spark.createDataFrame([(json.dumps(ensemble.feature_names), json.dumps(record, default=str))], "features string, record string").coalesce(
        1
    ).write.mode("overwrite").parquet(f"{path}/run")


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load a bundle; a bundle without a run id reports ``unknown``."""
    meta = spark.read.parquet(f"{path}/run").collect()[0]
    names = json.loads(meta["features"])
    record = json.loads(meta["record"])
    nodes = [r.asDict() for r in spark.read.parquet(f"{path}/ensemble").collect()]
    ensemble = ensemble_from_nodes(nodes, names, {"run_id": record.get("run_id")})
    stages = PipelineModel.load(f"{path}/stages")
    encoder_of(stages).move_levels(f"{path}/levels")
    return Bundle(stages, ensemble, record, path)


def append_run(spark: SparkSession, log_path: str, record: dict[str, Any]) -> None:
    columns = [c.split(" ")[0] for c in RUN_LOG_SCHEMA.split(", ")]
    row = tuple(record.get(c) for c in columns)
    spark.createDataFrame([row], RUN_LOG_SCHEMA).write.mode("append").parquet(log_path)


def run_log(spark: SparkSession, log_path: str) -> DataFrame:
    """All logged runs; none if nothing was logged yet. Other read errors are raised."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(log_path)


def latest_run_record(spark: SparkSession, log_path: str, experiment: str = DEFAULT_EXPERIMENT) -> dict[str, Any]:
    """The newest finished run of an experiment; raises when there is none."""
    rows = (
        run_log(spark, log_path)
        .filter((F.col("experiment") == experiment) & (F.col("status") == "FINISHED"))
        .orderBy(F.desc("start_time"), F.desc("run_id"))
        .limit(1)
        .collect()
    )
    if not rows:
        raise LookupError(f"no finished run in experiment {experiment!r} at {log_path}")
    return rows[0].asDict()


def now() -> float:
    return time.time()
