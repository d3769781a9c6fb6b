"""Missingness, leakage screens, split and metrics."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskline.operators import leakage as L
from riskline.operators.metrics import approx_auc, binary_metrics
from riskline.operators.split import split_sizes, stratified_split
from riskline.plans import quality as Q

from data_paths import odd_tables, tables
from sql_compare import assert_same


def brute_auc_ap(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y != 1]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    ap, prev = 0.0, 0.0
    for t in sorted(set(scores), reverse=True):
        tp = sum(1 for s, y in zip(scores, labels) if s >= t and y == 1)
        k = sum(1 for s in scores if s >= t)
        ap += (tp / len(pos) - prev) * tp / k
        prev = tp / len(pos)
    return auc, ap


def test_hand_computed_metrics(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "y int, s double")
    r = binary_metrics(df, "s", "y").collect()[0]
    assert math.isclose(r.auc, 0.75) and math.isclose(r.gini, 0.5) and math.isclose(r.average_precision, 5 / 6)


def test_metrics_match_pair_counting_with_ties(spark):
    rng = np.random.default_rng(7)
    scores = list(np.round(rng.random(400), 2))
    labels = list((rng.random(400) < 0.3).astype(int))
    df = spark.createDataFrame(pd.DataFrame({"s": scores, "y": labels, "g": ["a"] * 200 + ["b"] * 200}))
    got = {r.g: r for r in binary_metrics(df, "s", "y", ["g"]).collect()}
    for g, sl in (("a", slice(0, 200)), ("b", slice(200, 400))):
        auc, ap = brute_auc_ap(scores[sl], labels[sl])
        assert math.isclose(got[g].auc, auc, rel_tol=1e-12) and math.isclose(got[g].average_precision, ap, rel_tol=1e-12)
    approx = {r.g: r.auc for r in approx_auc(df, "s", "y", ["g"]).collect()}
    assert all(abs(approx[g] - got[g].auc) < 0.005 * got[g].auc for g in approx)


def test_metrics_null_when_one_class(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.5)], "y int, s double")
    r = binary_metrics(df, "s", "y").collect()[0]
    assert r.auc is None and r.average_precision is None and r.rows == 2


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_score_power_matches_sql(spark, where):
    folder = odd_tables() if where == "odd" else tables(where)
    assert_same(Q.score_power_by_source(spark, folder), Q.SCORE_POWER_BY_SOURCE_SQL, folder, rel=1e-9)


def test_split_sizes_rule():
    assert split_sizes(307511) == {"train": 184506, "validation": 61502, "test": 61503}


def test_split_is_stratified_exact_and_order_free(spark):
    rows = [(i * 7 + 3, int(i % 13 == 0)) for i in range(1000)]
    df = spark.createDataFrame(rows, "sk_id_curr long, target int")
    a = {r.sk_id_curr: r.split for r in stratified_split(df).collect()}
    b = {r.sk_id_curr: r.split for r in stratified_split(df.repartition(5).orderBy(F.rand(3))).collect()}
    assert a == b and len(a) == 1000
    sizes = split_sizes(1000)
    share = sum(y for _, y in rows) / 1000
    for s, n in sizes.items():
        members = [k for k, v in a.items() if v == s]
        assert len(members) == n
        pos = sum(1 for k, y in rows if a[k] == s and y == 1)
        assert abs(pos - n * share) <= 1
    c = {r.sk_id_curr: r.split for r in stratified_split(df, seed=7).collect()}
    assert c != a


def test_class_balance(spark):
    got = {r.split: r for r in Q.class_balance_by_split(spark, tables("sf0.01")).collect()}
    assert set(got) == {"train", "validation", "test"}
    t = got["train"]
    assert math.isclose(t.pos_weight, (t.rows - t.positives) / t.positives)
    assert got["test"].pos_weight is None


def test_missingness_matches_pandas(spark):
    folder = odd_tables()
    got = {r.column_name: r for r in Q.missingness_profile(spark, folder).collect()}
    pdf = pd.read_parquet(f"{folder}/application_train.parquet")
    assert len(got) == len(pdf.columns)
    for c in pdf.columns:
        assert got[c.lower()].missing_rows == int(pdf[c].isna().sum()), c


def test_correlation_screen_finds_planted_leak_and_skips_constants(spark):
    rng = np.random.default_rng(1)
    y = (rng.random(300) < 0.2).astype(int)
    pdf = pd.DataFrame({"target": y, "leak": y * 2.0 + 1e-3 * rng.random(300), "noise": rng.random(300), "const": 1.0, "days_past_due": rng.random(300)})
    df = spark.createDataFrame(pdf)
    corr = {r.column_name: r for r in L.correlation_screen(spark, df).collect()}
    assert "const" not in corr and corr["leak"].rank == 1
    assert math.isclose(corr["noise"].abs_corr, abs(np.corrcoef(pdf.noise, y)[0, 1]), rel_tol=1e-9)
    report = {(r.severity, r.column_name) for r in L.leakage_report(spark, df).collect()}
    assert ("critical", "leak") in report and ("warning", "days_past_due") in report and ("info", "leak") in report
    upper = df.withColumnRenamed("target", "TARGET")
    assert L.correlation_screen(spark, upper).count() == corr.__len__()
    no_label = df.drop("target")
    assert {r.severity for r in L.leakage_report(spark, no_label).collect()} == {"warning"}


@pytest.mark.parametrize("folder", [tables("sf0.01"), odd_tables()])
def test_skew_profile_matches_sql(spark, folder):
    assert_same(Q.rollup_skew_profile(spark, folder), Q.ROLLUP_SKEW_PROFILE_SQL, folder, rel=1e-12)
