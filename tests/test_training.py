"""Boosting pieces: model conversion, patience rule, seeded search draws."""

from __future__ import annotations

import tempfile
from dataclasses import replace

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import types as T

from riskline.operators import boosting
from riskline.operators.boosting import Block, Booster, BoostParams, Growth, binned_blocks, boost, cut_points, grow, histogram, patience_rule
from riskline.operators.treeshap import explain
from riskline.plans import runs as RUNS
from riskline.plans.training import TrainingData, cached_splits, draw_trials


def test_converted_ensemble_reproduces_mllib(spark):
    rng = np.random.default_rng(11)
    # made-up rows: two informative inputs and one of noise, with row weights
    x = rng.normal(size=(300, 3))
    y = ((x[:, 0] + 0.5 * x[:, 1] + 0.3 * rng.normal(size=300)) > 0.4).astype(float)
    rows = [(i, Vectors.dense(x[i].tolist()), float(y[i]), 3.0 if y[i] else 1.0) for i in range(300)]
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("fv", VectorUDT()),
            T.StructField("label", T.DoubleType()),
            T.StructField("w", T.DoubleType()),
        ]
    )
    df = spark.createDataFrame(rows, schema)
    model = GBTClassifier(featuresCol="fv", labelCol="label", weightCol="w", maxIter=10, maxDepth=3, stepSize=0.1, seed=7).fit(df)
    path = tempfile.mkdtemp(prefix="gbt-", dir="/tmp") + "/model"
    model.write().save(path)
    ens = RUNS.gbt_ensemble(spark, path, ["a", "b", "c"])
    want = {r.id: r.p for r in model.transform(df).select("id", vector_to_array("probability")[1].alias("p")).collect()}
    got = explain(df.select("id", vector_to_array("fv").alias("features")), ens).collect()
    for r in got:
        assert abs(1 / (1 + np.exp(-r.margin)) - want[r.id]) < 1e-9
        assert abs(sum(r.shap) + r.bias - r.margin) < 1e-9
    assert len(ens.head(4).trees) == 4


def test_patience_rule():
    aucs = [0.5, 0.6, 0.55, 0.6, 0.58, 0.57]
    assert patience_rule(aucs, 3) == (2, 5)
    assert patience_rule(aucs, 10) == (2, None)
    assert patience_rule([None, None], 1) == (1, 2)
    assert patience_rule([0.7], 50) == (1, None)


def test_search_draws_are_seeded_and_in_range():
    a, b = draw_trials(30, 42), draw_trials(30, 42)
    assert a == b and draw_trials(30, 7) != a
    for t in a:
        assert 0.01 <= t["learning_rate"] <= 0.1 and 4 <= t["max_depth"] <= 8
        assert 0.6 <= t["subsample"] <= 1.0 and 0.5 <= t["colsample"] <= 1.0 and 1 <= t["min_child_weight"] <= 10
    assert [t["trial"] for t in a] == list(range(30))


def test_boosting_goes_on_from_its_last_round(spark):
    rng = np.random.default_rng(3)
    # made-up rows: the label follows the first input
    x = rng.normal(size=(400, 4))
    y = (x[:, 0] + 0.5 * rng.normal(size=400) > 0.8).astype(float)
    table = spark.createDataFrame([(Vectors.dense(a.tolist()), float(b), 1.0 + 2 * float(b)) for a, b in zip(x, y)], ["fv", "label", "w"])
    train, validation = table.limit(250).persist(), table.subtract(table.limit(250)).select("fv", "label").persist()
    params = BoostParams(learning_rate=0.1, max_depth=3, max_rounds=14, patience=20)
    whole, parts = Booster(params), Booster(replace(params, max_rounds=5))
    boost([whole, parts], train, validation)
    assert (len(whole.trees), len(parts.trees)) == (14, 5)
    parts.params = params
    boost([parts], train, validation)
    assert parts.aucs == whole.aucs and max(whole.aucs) > 0.8
    scores = [{tuple(r.fv): r.p for r in b.probability(validation).collect()} for b in (whole, parts)]
    assert scores[0] == scores[1]


def test_a_round_is_a_regression_tree_of_the_gradient_at_one_job_a_level(spark):
    rng = np.random.default_rng(5)
    # made-up rows: few distinct values, so that every border between two may be a split
    x = rng.integers(0, 12, size=(600, 5)).astype(float)
    y = (x[:, 0] + x[:, 1] + 4 * rng.normal(size=600) > 14).astype(float)
    rows = [(Vectors.dense(a.tolist()), float(b), 1.0 + 2 * float(b), 4 * (float(b) - 0.5)) for a, b in zip(x, y)]
    table = spark.createDataFrame(rows, ["fv", "label", "w", "gradient"]).repartition(3).persist()
    booster = Booster(BoostParams(learning_rate=0.1, max_depth=3, subsample=1.0, colsample=1.0, max_rounds=1))
    boost([booster], table, table)
    tree = DecisionTreeRegressor(featuresCol="fv", labelCol="gradient", weightCol="w", maxDepth=3, minInstancesPerNode=5).fit(table)
    both = booster.probability(tree.transform(table)).select("p", "prediction").collect()
    assert len(both) == 600 and all(abs(r.p - 1 / (1 + np.exp(-0.2 * r.prediction))) < 1e-9 for r in both)

    arrays = table.select(vector_to_array("fv").alias("x"), "label", "w")
    cuts = cut_points(arrays, 32)
    blocks = binned_blocks(arrays, cuts, 32, [Booster(BoostParams())]).persist()
    spark.sparkContext.setJobGroup("rounds", "ten rounds of three levels")
    grow(blocks, [Booster(BoostParams(max_depth=3))], cuts, 5, 32, 10)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("rounds")) == 30
    spark.sparkContext.setJobGroup("", "")


def test_runs_over_a_small_table_are_one_job_with_the_same_trees(spark, monkeypatch):
    rng = np.random.default_rng(8)
    # made-up rows: the label follows two of five inputs
    x = rng.integers(0, 40, size=(900, 5)).astype(float)
    y = (x[:, 0] + x[:, 1] + 9 * rng.normal(size=900) > 45).astype(float)
    table = spark.createDataFrame([(Vectors.dense(a.tolist()), float(b), 1.0 + 2 * float(b)) for a, b in zip(x, y)], ["fv", "label", "w"])
    train, validation = table.limit(600).repartition(3).persist(), table.exceptAll(table.limit(600)).select("fv", "label").persist()
    assert (train.count(), validation.count()) == (600, 300)
    drawn = [BoostParams(learning_rate=0.1, max_depth=depth, max_rounds=25, patience=6, seed=depth) for depth in (2, 4, 5)]

    def fit():
        boosters = [Booster(params) for params in drawn]
        spark.sparkContext.setJobGroup("fit", "three runs")
        before = len(spark.sparkContext.statusTracker().getJobIdsForGroup("fit"))
        boost(boosters, train, validation)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("fit")) - before
        spark.sparkContext.setJobGroup("", "")
        return boosters, jobs

    alone, few = fit()
    monkeypatch.setattr(boosting, "SMALL_TABLE", 0)
    together, many = fit()
    assert few < 20 < many
    for a, b in zip(alone, together):
        assert [t.feature for t in a.trees] == [t.feature for t in b.trees] and len(a.trees) > 5
        assert np.allclose(a.aucs, b.aucs, atol=1e-12)
        assert all(np.allclose(s.value, t.value) and np.allclose(s.cover, t.cover) for s, t in zip(a.trees, b.trees))


def test_sums_of_two_valued_features_are_those_of_counting_by_bin():
    rng = np.random.default_rng(3)
    # made-up bins: two-valued features between others, one of them constant
    bins = np.stack([rng.integers(0, most, 500) for most in (32, 2, 7, 1, 2)]).astype(np.uint8)
    label = rng.integers(0, 2, 500).astype(float)
    block = Block((0, 0), bins, label, 1 + 2.5 * label, rng.normal(size=(1, 500)))
    growth = Growth(BoostParams(), 0)
    best = np.array([[1.0, 0, 15, *np.ones(3) * 500, *np.ones(3) * 250]])
    for _ in range(2):
        counted, mixed = (histogram(block, block.margins[0], [], growth, growth.walk(), 32, marks) for marks in (None, np.array([False, True, False, True, True])))
        assert counted[:, 0].sum() > 0 and np.array_equal(counted[:, 0], mixed[:, 0]) and np.allclose(counted, mixed)
        growth.split(best, {0: np.arange(31.0)})
    assert len(growth.open) == 2


def test_training_rows_are_dealt_out_so_that_no_core_waits(spark):
    cores = spark.sparkContext.defaultParallelism
    columns = ["'train' AS split", "array(double(id)) AS features", "int(id % 2) AS target"]
    encoded = spark.range(0, 10_000 * cores, 1, cores + 1).selectExpr(*columns)
    data = TrainingData(encoded, None, ["a"], {"train": 10_000 * cores, "validation": 0, "test": 0}, {"train": 5_000 * cores}, 1.0)
    with cached_splits(data) as (train, _):
        sizes = train.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(sizes) == cores and max(sizes) - min(sizes) <= cores + 1
