"""Drift of model inputs against a plain recomputation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from data_paths import tables
from pyspark.sql import functions as F

from riskline.operators.ranking import running_counts
from riskline.plans import drift


def index(baseline, current):
    """Population stability index of one feature, from lists of its values."""
    ordered, distinct = sorted(baseline), sorted(set(baseline))
    if len(distinct) <= 10:
        place, last = {v: i + 1 for i, v in enumerate(distinct)}, len(distinct)
        number = lambda v: place.get(v, 0)
    else:
        cuts = sorted({ordered[math.ceil(k * len(ordered) / 10) - 1] for k in range(1, 10)})
        last = len(cuts)
        number = lambda v: sum(c < v for c in cuts)
    then, now = Counter(map(number, baseline)), Counter(map(number, current))
    pairs = [(max(now[i] / len(current), 0.0001), max(then[i] / len(baseline), 0.0001)) for i in range(last + 1)]
    return sum((s - b) * math.log(s / b) for s, b in pairs)


def long_rows(spark, columns, **more):
    rows = [(pos, float(v)) for pos, values in enumerate(columns) for v in values]
    return spark.createDataFrame(rows, "pos int, value double").repartition(5).withColumns({"n": F.lit(1)} | {k: F.lit(v) for k, v in more.items()})


def test_running_counts(spark):
    values = [random.Random(3).randrange(700) for _ in range(4000)]
    got = {r.value: (r.n, r.upto, r.total) for r in running_counts(long_rows(spark, [values]), "pos", "value").collect()}
    assert got == {v: (n, sum(x <= v for x in values), 4000) for v, n in Counter(values).items()}


def test_index_equals_plain_recomputation(spark):
    draw = random.Random(5)
    baseline = [
        [draw.gauss(0, 1) for _ in range(997)],
        [draw.randrange(2) for _ in range(997)],
        [draw.randrange(10) for _ in range(997)],
        [draw.randrange(11) for _ in range(997)],
        [max(0, draw.randrange(-80, 20)) for _ in range(997)],
        [7] * 997,
    ]
    months = {
        "same": baseline,
        "moved": [[v + 1 for v in column[:300]] for column in baseline],
        "one": [[v] for v in (0.5, 1, 3, 30, 0, 7)],
    }
    current = [long_rows(spark, columns, month=month) for month, columns in months.items()]
    got = drift.population_stability(long_rows(spark, baseline), current[0].union(current[1]).union(current[2]), ["month"]).collect()
    assert len(got) == 18
    for r in got:
        assert r.psi == pytest.approx(index(baseline[r.pos], months[r.month][r.pos]), abs=1e-9)
        assert r.rows == len(months[r.month][r.pos])


def test_months_are_those_of_utc(spark):
    times = spark.sql("SELECT timestamp'2026-03-01 00:30:00 UTC' AS t UNION ALL SELECT timestamp'2026-02-28 23:59:59 UTC'")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert sorted(str(r[0]) for r in times.select(drift.utc_month(F.col("t"))).collect()) == ["2026-02-01", "2026-03-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_drift_of_the_scored_applications(spark):
    got = drift.drift_by_month(spark, tables()).collect()
    log = spark.read.parquet(tables() + "/score_log.parquet").collect()
    known = {str(r[0]) for r in spark.read.parquet(tables() + "/application_test.parquet").select("SK_ID_CURR").collect()}
    rows = Counter(r.written_at.strftime("%Y-%m") for r in log if r.application_id in known)
    features = defaultdict(set)
    for r in got:
        assert r.scored_rows == rows[r.month.strftime("%Y-%m")] and r.psi >= 0
        features[r.month].add(r.feature_name)
    assert len(features) == len(rows) and len({len(names) for names in features.values()}) == 1
