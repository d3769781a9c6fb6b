from __future__ import annotations

import itertools

import numpy as np
import pytest
from data_paths import odd_tables, tables
from pyspark.sql import functions as F

from riskline.llm.links import connect
from riskline.llm.near_vectors import closest_neighbour, embedding_links, lattice_cells, near_vectors, nearest_e8


def test_nearest_lattice_points():
    draws = np.random.default_rng(1)
    steps = [p for p in itertools.product((-1, 0, 1), repeat=8) if sum(map(abs, p)) == 2]
    steps += [p for p in itertools.product((-0.5, 0.5), repeat=8) if sum(p) % 2 == 0]
    assert len(steps) == 240
    x = draws.normal(size=(200, 8)) * 3
    point = nearest_e8(x)
    around = point[:, None] + np.array(steps)
    distance = ((x[:, None] - around) ** 2).sum(-1)
    assert (((x - point) ** 2).sum(-1) <= distance.min(1) + 1e-9).all()
    assert np.allclose(((x - closest_neighbour(x, point)) ** 2).sum(-1), distance.min(1))


def test_pairs_at_the_limit_meet():
    draws = np.random.default_rng(2)
    a, noise = draws.normal(size=(2, 3000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    noise -= (noise * a).sum(1)[:, None] * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * noise / np.linalg.norm(noise, axis=1)[:, None]
    met = [bool(set(x) & set(y)) for x, y in zip(lattice_cells(a), lattice_cells(b))]
    assert np.mean(met) > 0.97


@pytest.mark.parametrize("folder", [tables, odd_tables])
def test_same_links_as_all_pairs(spark, folder):
    rows = [r for r in spark.read.parquet(folder() + "/embeddings.parquet").collect()]
    good = [r for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    units = np.array([r.embedding for r in good], float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= 0.9
    near[np.diag_indices(len(good))] = False
    order = np.argsort([r.vec_id for r in good])
    label = connect(len(good), *np.nonzero(near[order][:, order]))
    want = {r.vec_id: (0, r.vec_id) for r in rows}
    want |= {good[i].vec_id: (int(near[i].sum()), good[order[label[k]]].vec_id) for k, i in enumerate(order)}
    got = embedding_links(spark, folder()).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [1.0, None]), (7, [1.0, 2.0]), (8, [2.0, 4.0]), (8, [2.0, 4.0])]
    rows += [(None, [1.0, 2.0]), (9, [1.0, 2.0, 0.0]), (10, [-1.0, -2.0])] + [(100 + i, [5.0, 0.01 * i]) for i in range(1200)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({"row": F.lit("x"), "a": F.lit(0)})
    got = near_vectors(vectors.repartition(3)).collect()
    assert len(got) == len(rows)
    found = {r.vec_id: (r.n_links, r.component_id) for r in got if r.vec_id and r.vec_id < 100}
    assert all(found[i] == (0, i) for i in (1, 2, 3, 4, 5, 6, 9, 10))
    units = np.array([r[1] for r in rows if r[1] and len(r[1]) == 2 and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])])
    units /= np.linalg.norm(units, axis=1)[:, None]
    assert sum(r.n_links for r in got) == (units @ units.T >= 0.9).sum() - len(units)
    assert near_vectors(vectors.limit(0)).count() == 0
