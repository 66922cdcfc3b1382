"""Neighbour rates equal a comparison of all applicants with all."""

from __future__ import annotations

import numpy as np
import pytest

from riskfeat.operators.neighbours import blocks, squared_distances
from riskfeat.plans.similar_applicants import NEIGHBOUR_DEFAULT_RATE_SQL, neighbour_default_rate
from tests.conftest import assert_frames_match, duck

APPLICANT = "SK_ID_CURR long, TARGET int, EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double"


def write_applicants(spark, folder, labelled, unlabelled):
    spark.createDataFrame(labelled, APPLICANT).write.parquet(f"{folder}/application_train.parquet")
    spark.createDataFrame(unlabelled, APPLICANT).drop("TARGET").write.parquet(f"{folder}/application_test.parquet")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reference_sql(spark, data_root, tables):
    data_dir = f"{data_root}/{tables}"
    expected = duck(data_dir).execute(NEIGHBOUR_DEFAULT_RATE_SQL).df()
    assert_frames_match(neighbour_default_rate(spark, data_dir).toPandas(), expected, ["SK_ID_CURR"])


def test_many_cells_and_shared_places(spark, tmp_path):
    """Points on a coarse grid with many ties, a third of them in one place."""
    rng = np.random.default_rng(5)

    def applicants(ids):
        rows = []
        for i in ids:
            scores = [None] * 3 if i % 3 == 0 else [None if rng.random() < 0.3 else float(v) / 16 for v in rng.integers(0, 17, 3)]
            rows.append((int(i), int(rng.random() < 0.2), *scores))
        return rows

    ids = rng.permutation(4000)
    write_applicants(spark, tmp_path, applicants(ids[:3400]), applicants(ids[3400:]))
    expected = duck(str(tmp_path)).execute(NEIGHBOUR_DEFAULT_RATE_SQL.replace("<= 500", "<= 20")).df()
    actual = neighbour_default_rate(spark, str(tmp_path), neighbours=20, rows_per_cell=200).toPandas()
    assert_frames_match(actual, expected, ["SK_ID_CURR"])


def test_far_places_look_at_few_points():
    """Places far apart from each other don't make all of their cell look at everything."""
    rng = np.random.default_rng(6)
    points = np.concatenate([rng.random((4_000, 3)), 30 * rng.normal(size=(20, 3))])
    places = points
    found = list(blocks(places, points, 20))
    assert sorted(np.concatenate([rows for rows, *_ in found])) == list(range(len(places)))
    for rows, near, reach in found:
        away = np.sqrt(squared_distances(places[rows], points))
        assert np.isin(np.argsort(away, axis=1)[:, :20], near).all()
        assert (np.sort(away, axis=1)[:, 19] <= reach * (1 + 1e-9)).all()
    assert np.median([len(near) for _, near, _ in found]) < 0.25 * len(points)


def test_few_applicants(spark, tmp_path):
    write_applicants(spark, tmp_path, [(1, 1, 0.0, None, None), (2, 0, 3.0, None, float("nan"))], [(3, None, 0.0, 4.0, None)])
    got = {tuple(r) for r in neighbour_default_rate(spark, str(tmp_path)).collect()}
    assert got == {(1, 1, 0, 0.0, 3.0), (2, 1, 1, 1.0, 3.0), (3, 2, 1, 0.5, 5.0)}


@pytest.mark.parametrize("labelled", [[], [(1, 1, 0.5, 0.5, 0.5)]])
def test_without_neighbours(spark, tmp_path, labelled):
    write_applicants(spark, tmp_path, labelled, [] if labelled else [(3, None, 0.1, None, 0.2)])
    assert [tuple(r)[1:] for r in neighbour_default_rate(spark, str(tmp_path)).collect()] == [(0, 0, None, None)]
