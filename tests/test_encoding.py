"""Fitted cleaning and encoding stages on small hand-made frames."""

from __future__ import annotations

import os
import statistics

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskline.operators.encoding import (
    FeatureEncoder,
    FeatureEncoderModel,
    MissingnessDropper,
    SentinelReplacer,
    fit_medians,
)
from riskline.plans import preprocessing as PP

from data_paths import tables


def test_sentinel_replaced_flagged_and_idempotent(spark):
    df = spark.createDataFrame([(1, 365243), (2, -100), (3, None)], "sk_id_curr long, days_employed int")
    once = SentinelReplacer().transform(df)
    twice = SentinelReplacer().transform(once)
    got = sorted(tuple(r) for r in once.collect())
    assert got == [(1, None, 1), (2, -100, 0), (3, None, 0)]
    assert sorted(tuple(r) for r in twice.collect()) == got
    assert dict(once.dtypes)["days_employed_anom"] == "tinyint"


def test_missingness_threshold_is_strict(spark):
    # 10 rows: a is 60% missing (kept), b is 70% missing (dropped)
    rows = [(i, None if i < 6 else 1.0, None if i < 7 else float("nan")) for i in range(10)]
    df = spark.createDataFrame(rows, "sk_id_curr long, a double, b double")
    model = MissingnessDropper().fit(df)
    assert [c for c, _ in model.dropped] == ["b"]
    assert MissingnessDropper(threshold=1.0).fit(df).dropped == []
    assert model.transform(df).columns == ["sk_id_curr", "a"]


def test_median_mode_codes_and_unseen(spark):
    df = spark.createDataFrame(
        [(1, 1.0, "M"), (2, 2.0, "F"), (3, 3.0, "M"), (4, 4.0, None), (5, None, "F")],
        "sk_id_curr long, x double, code_gender string",
    )
    model = FeatureEncoder().fit(df)
    assert model.numeric_fills == [("x", 2.5)]
    b = model.binary_state[0]
    assert b["levels"] == ["F", "M"] and b["fill"] == "F"
    probe = spark.createDataFrame([(9, None, None), (10, None, "M"), (11, None, "X")], "sk_id_curr long, x double, code_gender string")
    got = {r.sk_id_curr: r.features for r in model.transform(probe).collect()}
    assert got[9] == [2.5, 0.0] and got[10] == [2.5, 1.0] and got[11] == [2.5, -1.0]


def test_medians_equal_sorted_middles(spark):
    columns = {
        "even": [float(i * i % 977) for i in range(2000)],
        "odd": [float(i % 7) for i in range(1999)] + [None],
        "mostly_one": [5.0] * 1500 + [float(i) for i in range(500)],
        "halves": [1.0] * 1000 + [4.0] * 1000,
        "with_nan": [float("nan")] * 1990 + [float(i) for i in range(10)],
        "empty": [None] * 2000,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)).repartition(5)
    got = fit_medians(df, list(df.schema))
    for name, values in columns.items():
        known = [v for v in values if v is not None and v == v]
        assert got[name] == (statistics.median(known) if known else None)
    assert set(fit_medians(df.limit(0), list(df.schema)).values()) == {None}


def test_pooling_of_rare_levels(spark):
    rows = [(i, f"L{j:02d}") for i, j in enumerate(j for j in range(25) for _ in range(j + 1))]
    df = spark.createDataFrame(rows, "sk_id_curr long, org string")
    model = FeatureEncoder().fit(df)
    names = [n for n, _ in model.feature_names()]
    assert len(names) == 20 and names[-1] == "cat__org_infrequent"
    probe = spark.createDataFrame([(1, "L00"), (2, "L24"), (3, "never-seen"), (4, None)], "sk_id_curr long, org string")
    got = {r.sk_id_curr: r.features for r in model.transform(probe).collect()}
    assert got[1][-1] == 1.0 and sum(got[1]) == 1.0
    assert sum(got[2]) == 1.0 and got[2][-1] == 0.0
    assert sum(got[3]) == 0.0 and sum(got[4]) == 0.0


def test_vocabulary_ties_go_to_later_level(spark):
    df = spark.createDataFrame([(i, f"a{i:02d}") for i in range(21)], "sk_id_curr long, org string")
    model = FeatureEncoder().fit(df)
    (column,) = model.categorical_state
    assert column["kept"] == [f"a{i:02d}" for i in range(2, 21)] and column["pooled"]
    got = {r.sk_id_curr: r.features for r in model.transform(df).collect()}
    assert [i for i in got if got[i][-1] == 1.0] == [0, 1] and all(sum(v) == 1.0 for v in got.values())


def test_model_state_does_not_grow_with_the_levels(spark):
    few, many = (spark.range(n).select(F.col("id").alias("sk_id_curr"), F.concat(F.lit("level"), F.format_string("%06d", "id")).alias("org")) for n in (30, 50_000))
    sizes = [len(FeatureEncoder().fit(df).getOrDefault("state")) for df in (few, many)]
    assert sizes[0] == sizes[1]


def test_vocabulary_equals_plain_count(spark):
    folder = tables("sf0.01")
    got = {(r.column_name, r.level): tuple(r)[2:] for r in PP.categorical_vocabulary(spark, folder).collect()}
    want = {}
    rows = spark.read.parquet(folder + "/application_train.parquet").toPandas().rename(columns=str.lower)
    for name in {column for column, _ in got}:
        counts = rows[name].fillna("Unknown").value_counts().to_dict()
        ranked = sorted(counts, key=lambda level: (counts[level], level), reverse=True)
        kept = sorted(ranked if len(ranked) <= 20 else ranked[:19])
        for level in ranked:
            own = level in kept
            want[name, level] = (counts[level], f"cat__{name}_{level if own else 'infrequent'}", kept.index(level) if own else 19, not own)
    assert got == want and any(r[-1] for r in got.values())


def test_pipeline_roundtrip_and_no_nulls(spark, tmp_path):
    folder = tables("sf0.01")
    model = PP.fitted_on_matrix(spark, folder)
    path = str(tmp_path / "stages")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    rows = PP.FE.build_scoring_matrix(spark, folder)
    a = {r.sk_id_curr: r.features for r in model.transform(rows).collect()}
    b = {r.sk_id_curr: r.features for r in loaded.transform(rows.repartition(3)).collect()}
    assert a == b and len(a) == rows.count()
    assert all(v is not None for vec in a.values() for v in vec)
    names = PP.stage(model, FeatureEncoderModel).feature_names()
    assert len({n for n, _ in names}) == len(names) == len(next(iter(a.values())))


def test_empty_row_encodes_to_fills(spark):
    folder = tables("sf0.01")
    model = PP.fitted_on_matrix(spark, folder)
    empty = spark.createDataFrame([(1,)], "sk_id_curr long")
    out = model.transform(empty).collect()[0].features
    assert all(v is not None for v in out)
