"""Training: split, class weights, encoding, boosted trees, early stopping.

The labelled feature matrix is split and written once; the encoding is
fitted on the train split only and the encoded matrix written once, so
every boosting fit and every search trial reads the same Parquet table.
Boosting adds regression trees round by round (logistic loss, positive
rows weighted by negatives / positives of train) until the exact AUC on the
validation split has not improved for as many rounds as the patience allows;
see ``operators/boosting.py``. The ensemble is then cut at its best round,
and probabilities and explanations both use that cut. The search advances all
its trials together, and the final model takes up the winner's rounds.

The trees are first-order and have no L1 or L2 leaf penalty, so the
learned numbers differ from a second-order booster's; the procedure and the
other parameters are the same.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators.boosting import Booster, BoostParams, boost
from riskline.operators.encoding import FeatureEncoderModel
from riskline.operators.metrics import binary_metrics
from riskline.operators.treeshap import Ensemble, explain, staged_margins
from riskline.plans import features as FE
from riskline.plans import preprocessing as PP
from riskline.plans import runs as RUNS
from riskline.session import job_dir

KEY, LABEL = FE.KEY, FE.LABEL
SPLIT_SEED = 42
# Fewer rows than this aren't worth a task of their own in every round.
ROWS_PER_PART = 5000
# More rows than this are split further, so that a lost or slow part costs little.
MOST_ROWS_PER_PART = 500_000


@dataclass
class TrainingData:
    encoded: DataFrame
    stages: PipelineModel
    feature_names: list[str]
    sizes: dict[str, int]
    positives: dict[str, int]
    pos_weight: float


@dataclass
class BoostResult:
    ensemble: Ensemble  # all rounds fitted
    round_aucs: list[float | None]
    best_round: int
    rounds_fitted: int

    @property
    def kept(self) -> Ensemble:
        return self.ensemble.head(self.best_round)


def prepare_training_data(spark: SparkSession, tables_dir: str, work: str, seed: int = SPLIT_SEED, labelled: DataFrame | None = None) -> TrainingData:
    """Split the labelled applications, write, fit the encoding on train, encode all splits, write."""
    split = PP.materialise(spark, FE.build_split_matrix(spark, tables_dir, seed, labelled), f"{work}/split_matrix")
    stages = PP.fit_preprocessing(split.filter(F.col("split") == "train").drop("split"))
    encoded = stages.transform(split).select(KEY, F.col(LABEL).cast("int").alias(LABEL), "split", "features")
    encoded = PP.materialise(spark, encoded, f"{work}/encoded")
    counts = {r["split"]: (r["rows"], r["positives"]) for r in encoded.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("positives")).collect()}
    sizes = {s: counts.get(s, (0, 0))[0] for s in ("train", "validation", "test")}
    positives = {s: counts.get(s, (0, 0))[1] for s in ("train", "validation", "test")}
    pos_weight = (sizes["train"] - positives["train"]) / positives["train"] if positives["train"] else 1.0
    names = [n for n, _ in PP.stage(stages, FeatureEncoderModel).feature_names()]
    return TrainingData(encoded, stages, names, sizes, positives, pos_weight)


def even_parts(rows: int, cores: int) -> int:
    """Parts that keep all cores equally busy; 0 if the rows aren't worth dealing out."""
    return min(cores * max(1, math.ceil(rows / cores / MOST_ROWS_PER_PART)), rows // ROWS_PER_PART)


@contextmanager
def cached_splits(data: TrainingData) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Weighted train rows and validation rows as vectors, cached while in use.

    A tree level takes as long as the core with most rows. So a table in too few parts, or in more than the cores
    can take up at once, is dealt out anew into equal ones, as far as they stay above ``ROWS_PER_PART`` rows.
    """
    weight = F.when(F.col(LABEL) == 1, F.lit(data.pos_weight)).otherwise(F.lit(1.0))
    rows = data.encoded.select("split", array_to_vector("features").alias("fv"), F.col(LABEL).cast("double").alias("label"), weight.alias("w"))
    cores = rows.sparkSession.sparkContext.defaultParallelism

    def part(split: str) -> DataFrame:
        chosen, wanted = rows.filter(F.col("split") == split), even_parts(data.sizes[split], cores)
        suits = not wanted or wanted <= chosen.rdd.getNumPartitions() <= max(wanted, cores)
        return chosen if suits else chosen.repartition(wanted)

    train = part("train").select("fv", "label", "w").persist()
    validation = part("validation").select("fv", "label").persist()
    try:
        yield train, validation
    finally:
        train.unpersist()
        validation.unpersist()


def round_aucs(encoded: DataFrame, ensemble: Ensemble, first_round: int) -> list[float | None]:
    """Exact validation AUC of the ensemble's prefixes from ``first_round`` on."""
    val = encoded.filter(F.col("split") == "validation").select(LABEL, "features")
    staged = staged_margins(val, ensemble).select(LABEL, F.posexplode("staged").alias("i", "margin"))
    staged = staged.filter(F.col("i") >= first_round - 1).withColumn("round", F.col("i") + 1)
    got = {r["round"]: r["auc"] for r in binary_metrics(staged, "margin", LABEL, ["round"]).collect()}
    return [got.get(r) for r in range(first_round, len(ensemble.trees) + 1)]


def fit_boosted(spark: SparkSession, data: TrainingData, booster: Booster, booster_path: str) -> BoostResult:
    """Take up a booster, new or not, until its early stopping; save all its rounds."""
    with cached_splits(data) as (train, validation):
        boost([booster], train, validation)
    ensemble = Ensemble(booster.trees, data.feature_names)
    RUNS.save_ensemble(spark, booster_path, ensemble)
    return BoostResult(ensemble, booster.aucs, booster.best_and_stop()[0], len(booster.trees))


def split_metrics(data: TrainingData, ensemble: Ensemble) -> dict[str, dict[str, float]]:
    scored = explain(data.encoded.select(KEY, LABEL, "split", "features"), ensemble, with_shap=False)
    scored = scored.withColumn("default_probability", F.lit(1.0) / (1 + F.exp(-F.col("margin"))))
    rows = binary_metrics(scored, "default_probability", LABEL, ["split"]).collect()
    return {r["split"]: r.asDict() for r in rows}


def train_run(
    spark: SparkSession,
    tables_dir: str,
    params: BoostParams = BoostParams(),
    experiment: str = RUNS.DEFAULT_EXPERIMENT,
    data: TrainingData | None = None,
    booster: Booster | None = None,
) -> dict:
    """One training run end to end: fit, evaluate, save the bundle, log the run.

    ``booster`` holds rounds already fitted to ``data`` with the same parameters.
    """
    start = datetime.now(timezone.utc)
    run_id = RUNS.new_run_id()
    root = job_dir(spark, tables_dir, "runs")
    bundle_path = f"{root}/{run_id}"
    data = data or prepare_training_data(spark, tables_dir, f"{bundle_path}/data")
    result = fit_boosted(spark, data, booster or Booster(params), f"{bundle_path}/booster")
    kept = result.kept
    metrics = split_metrics(data, kept)
    record = {
        "run_id": run_id,
        "experiment": experiment,
        "status": "FINISHED",
        "start_time": start,
        "end_time": datetime.now(timezone.utc),
        "bundle_path": bundle_path,
        "params": json.dumps(asdict(params)),
        "train_rows": data.sizes["train"],
        "validation_rows": data.sizes["validation"],
        "test_rows": data.sizes["test"],
        "pos_weight": float(data.pos_weight),
        "best_round": result.best_round,
        "rounds_fitted": result.rounds_fitted,
        "n_features": len(data.feature_names),
    }
    for split, prefix in (("validation", "val"), ("test", "test")):
        m = metrics.get(split, {})
        record[f"{prefix}_auc"], record[f"{prefix}_gini"], record[f"{prefix}_average_precision"] = m.get("auc"), m.get("gini"), m.get("average_precision")
    bundle_record = dict(record, round_aucs=json.dumps(result.round_aucs), start_time=start.isoformat(), end_time=record["end_time"].isoformat())
    RUNS.save_bundle(spark, bundle_path, data.stages, kept, bundle_record)
    RUNS.append_run(spark, f"{root}/_log", record)
    return record


_loaded: dict[str, RUNS.Bundle] = {}


def latest_bundle(spark: SparkSession, tables_dir: str, experiment: str = RUNS.DEFAULT_EXPERIMENT, train_if_missing: bool = True) -> RUNS.Bundle:
    """The newest finished run's bundle, loaded once per process.

    With ``train_if_missing`` a default run is trained when none exists;
    without it a missing run raises LookupError.
    """
    log = f"{job_dir(spark, tables_dir, 'runs')}/_log"
    try:
        record = RUNS.latest_run_record(spark, log, experiment)
    except LookupError:
        if not train_if_missing:
            raise
        record = train_run(spark, tables_dir, experiment=experiment)
    path = record["bundle_path"]
    if path not in _loaded:
        _loaded[path] = RUNS.load_bundle(spark, path)
    return _loaded[path]


# ---------------------------------------------------------------------------
# Search
# ---------------------------------------------------------------------------

SEARCH_TRIALS = 30
SEARCH_ROUNDS = 500
SEARCH_PATIENCE = 30
SEARCH_SEED = 42
# Tuned runs are logged apart, so that the default experiment's newest run stays the default one.
TUNED_EXPERIMENT = f"{RUNS.DEFAULT_EXPERIMENT}-tuned"


def draw_trials(n_trials: int = SEARCH_TRIALS, seed: int = SEARCH_SEED) -> list[dict]:
    """Seeded draws of the searched parameters, one dict per trial.

    L1 and L2 leaf penalties are not drawn: the trees have neither.
    """
    rng = np.random.default_rng(seed)
    trials = []
    for t in range(n_trials):
        trials.append(
            {
                "trial": t,
                "learning_rate": float(math.exp(rng.uniform(math.log(0.01), math.log(0.1)))),
                "max_depth": int(rng.integers(4, 9)),
                "subsample": float(rng.uniform(0.6, 1.0)),
                "colsample": float(rng.uniform(0.5, 1.0)),
                "min_child_weight": float(rng.integers(1, 11)),
                "reg_alpha": None,
                "reg_lambda": None,
            }
        )
    return trials


def tune(
    spark: SparkSession,
    tables_dir: str,
    n_trials: int = SEARCH_TRIALS,
    seed: int = SEARCH_SEED,
    rounds: int = SEARCH_ROUNDS,
    patience: int = SEARCH_PATIENCE,
    base: BoostParams = BoostParams(),
) -> tuple[list[dict], dict]:
    """Run the seeded search on one encoded matrix, then train the winner.

    The final model has the winner's values and the rounds and patience of ``base``. As data, seed
    and parameters are the trial's own, it takes up the trial where that stopped.
    """
    data = prepare_training_data(spark, tables_dir, f"{job_dir(spark, tables_dir, 'tuning')}/data")
    trials = draw_trials(n_trials, seed)
    drawn = [{k: v for k, v in t.items() if k != "trial"} for t in trials]
    boosters = [Booster(replace(base, **values, max_rounds=rounds, patience=patience)) for values in drawn]
    with cached_splits(data) as (train, validation):
        boost(boosters, train, validation)
    for trial, booster in zip(trials, boosters):
        trial["best_round"] = booster.best_and_stop()[0]
        trial["val_auc"] = booster.aucs[trial["best_round"] - 1]
    best = min(range(n_trials), key=lambda t: (-(trials[t]["val_auc"] or 0.0), t))
    for trial in trials:
        trial["is_best"] = trial["trial"] == best
    final = replace(base, **drawn[best])
    record = train_run(spark, tables_dir, final, TUNED_EXPERIMENT, data, replace(boosters[best], params=final))
    return trials, record


TRIALS_SCHEMA = (
    "trial int, learning_rate double, max_depth int, subsample double, colsample double, min_child_weight double, "
    "reg_alpha double, reg_lambda double, best_round int, val_auc double, is_best boolean"
)
RUN_COLUMNS = [
    "run_id",
    "train_rows",
    "validation_rows",
    "test_rows",
    "pos_weight",
    "best_round",
    "n_features",
    "val_auc",
    "val_gini",
    "val_average_precision",
    "test_auc",
    "test_gini",
    "test_average_precision",
]
RUN_SCHEMA = (
    "run_id string, train_rows bigint, validation_rows bigint, test_rows bigint, pos_weight double, best_round int, "
    "n_features int, val_auc double, val_gini double, val_average_precision double, test_auc double, test_gini double, "
    "test_average_precision double"
)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def train_default_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train with the base parameters, save the bundle, log and return the run."""
    record = train_run(spark, tables_dir)
    return spark.createDataFrame([tuple(record[c] for c in RUN_COLUMNS)], RUN_SCHEMA)


def tune_default_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded parameter search; returns the trials table (the winner is trained and saved)."""
    trials, _ = tune(spark, tables_dir)
    cols = [c.split(" ")[0] for c in TRIALS_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(t[c] for c in cols) for t in trials], TRIALS_SCHEMA)


def early_stopping_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation AUC after each fitted round of the latest run, and the kept rounds.

    The saved booster, with the rounds that were not kept, scores the validation split.
    """
    bundle = latest_bundle(spark, tables_dir)
    best = int(bundle.record["best_round"])
    booster = RUNS.load_booster(spark, f"{bundle.path}/booster", bundle.feature_names)
    split = FE.build_split_matrix(spark, tables_dir, SPLIT_SEED).filter(F.col("split") == "validation")
    encoded = bundle.stages.transform(split).select(F.col(LABEL).cast("int").alias(LABEL), "split", "features")
    rows = [(r, auc, r <= best) for r, auc in enumerate(round_aucs(encoded, booster, 1), start=1)]
    return spark.createDataFrame(rows, "round int, val_auc double, kept boolean")


def evaluate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC, Gini and average precision per split under the latest saved run."""
    bundle = latest_bundle(spark, tables_dir)
    split = FE.build_split_matrix(spark, tables_dir, SPLIT_SEED)
    encoded = bundle.stages.transform(split).select(KEY, F.col(LABEL).cast("int").alias(LABEL), "split", "features")
    scored = explain(encoded, bundle.ensemble, with_shap=False).withColumn("default_probability", F.lit(1.0) / (1 + F.exp(-F.col("margin"))))
    return binary_metrics(scored, "default_probability", LABEL, ["split"])
