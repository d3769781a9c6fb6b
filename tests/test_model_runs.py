"""A small training run, saved, reloaded and served."""

from __future__ import annotations

import json
import tempfile
from dataclasses import replace

import numpy as np
import pytest
from data_paths import tables
from pyspark.sql import functions as F

from riskline.operators.treeshap import explain
from riskline.plans import audits, calibration, retraining, training
from riskline.plans import features as FE


@pytest.fixture(scope="module")
def run(spark):
    params = training.BoostParams(max_rounds=6, patience=3, max_depth=3)
    return training.train_run(spark, tables(), params, experiment="small")


def test_split_and_metrics_of_a_run(spark, run):
    total = spark.read.parquet(tables() + "/application_train.parquet").count()
    assert run["train_rows"] + run["validation_rows"] + run["test_rows"] == total
    assert abs(run["train_rows"] - 0.6 * total) <= 2
    assert 1 <= run["best_round"] <= run["rounds_fitted"] <= 6
    assert run["val_gini"] == pytest.approx(2 * run["val_auc"] - 1)


def test_reloaded_model_explains_its_margins(spark, run):
    bundle = training.latest_bundle(spark, tables(), "small", train_if_missing=False)
    assert bundle.run_id == run["run_id"]
    draws = np.random.default_rng(1).normal(size=(60, len(bundle.feature_names))).tolist()
    rows = spark.createDataFrame([(i % 60, draws[i % 60]) for i in range(120)], "id long, features array<double>").repartition(7)
    got = explain(rows, bundle.ensemble).collect()
    assert all(r.bias + sum(r.shap) == pytest.approx(r.margin) for r in got)
    alone = explain(rows, bundle.ensemble, with_shap=False).groupBy("id").agg(F.countDistinct("margin").alias("n")).collect()
    assert {r.n for r in alone} == {1}
    assert {(r.id, r.margin) for r in got} == {(r.id, r.margin) for r in explain(rows.coalesce(1), bundle.ensemble, with_shap=False).collect()}


def test_round_aucs_come_from_the_saved_booster(spark, run, monkeypatch):
    bundle = training.latest_bundle(spark, tables(), "small", train_if_missing=False)
    bare = replace(bundle, record={k: v for k, v in bundle.record.items() if k != "round_aucs"})
    monkeypatch.setattr(training, "latest_bundle", lambda *args: bare)
    got = training.early_stopping_rounds(spark, tables()).orderBy("round").collect()
    assert [r.val_auc for r in got] == pytest.approx(bundle.round_aucs())
    assert len(got) == run["rounds_fitted"] and sum(r.kept for r in got) == run["best_round"]


def test_search_has_one_winner_and_trains_it(spark):
    base = training.BoostParams(max_rounds=6, patience=4)
    trials, record = training.tune(spark, tables(), n_trials=3, rounds=4, patience=2, base=base)
    assert [t["trial"] for t in trials] == [0, 1, 2]
    best = [t for t in trials if t["is_best"]]
    assert len(best) == 1 and best[0]["val_auc"] == max(t["val_auc"] for t in trials)
    assert all(1 <= t["best_round"] <= 4 for t in trials)
    assert json.loads(record["params"])["learning_rate"] == best[0]["learning_rate"]
    assert record["val_auc"] >= best[0]["val_auc"] - 0.01 and record["rounds_fitted"] <= 6


@pytest.fixture
def served(spark, run, monkeypatch):
    """The small run, taken as the latest one by every job."""
    bundle = training.latest_bundle(spark, tables(), "small", train_if_missing=False)
    monkeypatch.setattr(training, "latest_bundle", lambda *args, **kwargs: bundle)
    return bundle


def test_saved_model_evaluates_as_recorded(spark, served, run):
    got = {r.split: r for r in training.evaluate_saved_model(spark, tables()).collect()}
    for split, prefix in (("validation", "val"), ("test", "test")):
        assert got[split].auc == pytest.approx(run[f"{prefix}_auc"])
        assert got[split].average_precision == pytest.approx(run[f"{prefix}_average_precision"])


def test_calibration_keeps_order_and_meets_the_default_rate(spark, served, run):
    got = calibration.calibrate_default_probabilities(spark, tables()).collect()
    assert len(got) == 6
    for stage in ("raw", "calibrated"):
        assert sum(r.rows for r in got if r.stage == stage) == run["test_rows"]
    scored = calibration.labelled_scores(spark, tables(), served)
    model = calibration.saved_calibration(spark, served, scored)
    rows = calibration.calibrated(scored.filter("split = 'validation'"), model).orderBy("default_probability").collect()
    values = [r.calibrated_probability for r in rows]
    assert values == sorted(values) and 0 <= values[0] and values[-1] <= 1
    assert np.mean(values) == pytest.approx(np.mean([r.target for r in rows]), abs=1e-6)


def test_fairness_groups_add_up(spark, served, run):
    got = audits.fairness_audit(spark, tables()).collect()
    for attribute in ("code_gender", "name_family_status", "age_band"):
        groups = [r for r in got if r.attribute == attribute]
        assert sum(r.rows for r in groups) == run["test_rows"]
        assert sum(r.rows * r.parity_gap for r in groups) == pytest.approx(0, abs=1e-9)
    assert all((r.swap_change is not None) == (r.group in ("F", "M")) for r in got if r.attribute == "code_gender")


def test_age_bands(spark):
    ages = {24: "under 25", 25: "25-34", 34: "25-34", 35: "35-44", 64: "55-64", 65: "65+", 90: "65+"}
    rows = spark.createDataFrame([(-365 * age - 10, name) for age, name in ages.items()] + [(None, "Unknown")], "days int, want string")
    assert rows.filter(audits.age_band(F.col("days")) != F.col("want")).count() == 0


def test_request_scores_meet_the_latest_known_outcome(spark):
    # made-up scores and reports: the later report counts, an open loan doesn't
    scored = spark.createDataFrame([("a", "1", 0.9), ("a", "1", 0.9), ("b", "2", 0.2), ("b", "3", 0.4), ("b", None, 0.5)], "client string, application_id string, default_probability double")
    reports = [(1, "1", "2026-09-01", 0), (2, "1", "2026-10-01", 1), (3, "2", "2026-09-01", 0), (4, "2", "2026-11-01", None)]
    outcomes = spark.createDataFrame(reports, "outcome_id long, application_id string, observed_at string, defaulted short")
    got = {(r.scope, r.client): r for r in audits.score_quality(scored, outcomes).collect()}
    assert len(got) == 3
    whole, b = got["all", "all"], got["client", "b"]
    assert (whole.scored_rows, whole.known_rows, whole.defaults, whole.auc) == (5, 3, 2, 1.0)
    assert (b.scored_rows, b.known_rows, b.default_rate, b.mean_probability, b.auc) == (3, 1, 0.0, 0.2, None)


def test_retraining_learns_early_outcomes_and_is_judged_on_later_ones(spark, served, run):
    params = training.BoostParams(max_rounds=3, patience=3, max_depth=3)
    current, retrained = retraining.retrain(spark, tables(), params=params)
    latest = {}
    known = {str(r[0]) for r in spark.read.parquet(tables() + "/application_test.parquet").select("SK_ID_CURR").collect()}
    reports = spark.read.parquet(tables() + "/request_outcomes.parquet").withColumn("early", F.col("observed_at") < "2026-10-01")
    for r in sorted(reports.collect(), key=lambda r: (r.observed_at, r.outcome_id)):
        if r.defaulted is not None and r.application_id in known:
            latest[r.application_id] = r
    early = sum(r.early for r in latest.values())
    assert current["run_id"] == run["run_id"] != retrained["run_id"]
    assert retrained["labelled_rows"] == current["labelled_rows"] + early
    for row in (current, retrained):
        assert row["holdout_rows"] == len(latest) - early
        assert row["holdout_defaults"] == sum(r.defaulted for r in latest.values() if not r.early)
    better = retrained["auc"] is not None and retrained["auc"] > current["auc"]
    assert (current["promoted"], retrained["promoted"]) == (not better, better)
    assert training.latest_bundle(spark, tables()).run_id == run["run_id"]
