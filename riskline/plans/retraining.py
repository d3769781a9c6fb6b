"""Retraining on reported loan outcomes, with promotion of the better model.

Outcomes reported before a cut-off date turn scored applications into labelled ones for a
new run. Later outcomes are kept back from it, and both models are compared on them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators.boosting import BoostParams
from riskline.operators.metrics import binary_metrics
from riskline.plans import audits
from riskline.plans import features as FE
from riskline.plans import preprocessing as PP
from riskline.plans import runs as RUNS
from riskline.plans import scoring as S
from riskline.plans import training as TR
from riskline.session import job_dir
from riskline.sources.raw import read_raw

KEY, LABEL = FE.KEY, FE.LABEL
# Outcomes observed from this time on are held out.
HOLDOUT_FROM = datetime(2026, 10, 1, tzinfo=timezone.utc)
# Retrained runs are logged apart, so that the default experiment's newest run stays the current model.
RETRAINED_EXPERIMENT = f"{RUNS.DEFAULT_EXPERIMENT}-retrained"

COMPARISON_SCHEMA = (
    "model string, run_id string, labelled_rows bigint, holdout_rows bigint, holdout_defaults bigint, "
    "auc double, gini double, average_precision double, promoted boolean"
)


def with_outcomes(applications: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Applications whose outcome is known, labelled with it, and when it was observed (``observed_at``)."""
    known = audits.latest_outcomes(outcomes).withColumnRenamed("application_id", "__id")
    labelled = applications.drop(LABEL).join(known, F.col(KEY).cast("string") == F.col("__id"))
    return labelled.withColumnRenamed("defaulted", LABEL).drop("__id")


def labelled_rows(record: dict) -> int:
    return record["train_rows"] + record["validation_rows"] + record["test_rows"]


def retrain(spark: SparkSession, tables_dir: str, holdout_from: datetime = HOLDOUT_FROM, params: BoostParams = BoostParams()) -> list[dict]:
    """Train on all outcomes known before ``holdout_from`` and compare with the current model on the later ones.

    Returns a dict for the current and one for the retrained model. The retrained one is
    promoted only if its AUC is strictly higher; without an AUC the current one stays.
    """
    current = TR.latest_bundle(spark, tables_dir)
    work = job_dir(spark, tables_dir, "retraining")
    scored_before = with_outcomes(FE.applications(spark, tables_dir, False), read_raw(spark, tables_dir, "request_outcomes"))
    early = F.col("observed_at") < F.lit(holdout_from)

    known = FE.applications(spark, tables_dir, True)
    labelled = known.unionByName(scored_before.filter(early).select(*known.columns))
    data = TR.prepare_training_data(spark, tables_dir, work, labelled=labelled)
    record = TR.train_run(spark, tables_dir, params, RETRAINED_EXPERIMENT, data)
    retrained = RUNS.load_bundle(spark, record["bundle_path"])

    holdout = scored_before.filter(~early).drop("observed_at")
    holdout = PP.materialise(spark, FE.with_history_and_ratios(spark, tables_dir, holdout), f"{work}/holdout")
    rows, defaults = holdout.agg(F.count(F.lit(1)), F.count_if(F.col(LABEL) == 1)).first()
    compared = []
    for model, bundle in (("current", current), ("retrained", retrained)):
        scored = S.with_probability(bundle.stages.transform(holdout), bundle.ensemble, with_shap=False)
        metrics = binary_metrics(scored, "default_probability", LABEL).first()
        measured = {name: metrics[name] if metrics else None for name in ("auc", "gini", "average_precision")}
        counts = {"labelled_rows": labelled_rows(bundle.record), "holdout_rows": rows, "holdout_defaults": defaults}
        compared.append({"model": model, "run_id": bundle.run_id} | counts | measured)
    before, after = (row["auc"] for row in compared)
    better = after is not None and before is not None and after > before
    return [row | {"promoted": (row["model"] == "retrained") == better} for row in compared]


def retrain_with_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain the default model with the outcomes reported since, and tell which model to use from now on."""
    columns = [c.split(" ")[0] for c in COMPARISON_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(row[c] for c in columns) for row in retrain(spark, tables_dir)], COMPARISON_SCHEMA)
