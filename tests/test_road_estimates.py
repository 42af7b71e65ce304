"""Estimated road metres, on small matrices made up for the test."""

import datetime as dt
import json

import pytest

from depotflow import jobs, schemas
from depotflow.operators import road_estimates as estimates

DAY, NOW = dt.date(2024, 5, 1), dt.datetime(2024, 5, 1, 6)
KILOMETRE = 1 / 111.19492664  # degrees along the equator


def _response(key, matrix, kilometres, factor, depot=1, rows=None, without=()):
    """One block with nodes along the equator and roads ``factor`` times as long as the line."""
    n = len(kilometres)
    metres = [[None if (a, b) in without else abs(kilometres[a] - kilometres[b]) * 1000 * factor for b in range(n)]
              for a in range(n if rows is None else rows)]
    body = {"distances": metres, "destinations": [{"location": [k * KILOMETRE, 0.0]} for k in kilometres]}
    return (key, matrix, DAY, depot, 0, n, NOW, json.dumps(body))


def _estimate(spark, responses):
    found = estimates.estimate_road_distances(spark.createDataFrame(responses, schemas.MATRIX_RESPONSES)).collect()
    return {(r.matrix_id, r.src, r.dst): r for r in found}


def test_a_matrix_is_estimated_from_the_others_only(spark):
    found = _estimate(spark, [_response(1, 1, [0, 1, 3], 1.5, without={(0, 2)}), _response(2, 2, [0, 2], 1.2, rows=1),
                              (3, 3, DAY, 1, 0, 2, NOW, '{"error": {"code": 1}}')])
    assert len(found) == 6 + 2
    assert found[1, 0, 2].road_m is None and found[2, 1, 0].road_m is None
    assert found[1, 1, 2].road_m == pytest.approx(3000, abs=1)
    for (matrix, _, _), row in found.items():
        assert row.estimate_m == pytest.approx(row.line_m * {1: 1.2, 2: 1.5}[matrix], rel=1e-3)


def test_without_other_matrices_the_line_is_the_estimate(spark):
    found = _estimate(spark, [_response(1, 1, [0, 1, 1], 1.5)])
    assert len(found) == 6 and all(r.estimate_m == r.line_m for r in found.values())
    assert found[1, 1, 2].line_m == 0
    assert _estimate(spark, []) == {}


def test_unknown_points_have_no_estimate(spark):
    body = json.dumps({"distances": [[0, 5.9], [7, 0]], "destinations": [{"location": [1.0, 1.0]}]})
    found = _estimate(spark, [(1, 1, DAY, 1, 0, 2, NOW, body), _response(2, 2, [0, 2], 1.2)])
    assert tuple(found[1, 0, 1])[3:] == (5, None, None)


def test_kept_factors_serve_plans_without_a_matrix(spark):
    # depot 1 has enough pairs to have a factor of its own, depot 9 has none
    wide = [k * 0.9 for k in range(80)]
    responses = [_response(1, 1, wide, 1.8), _response(2, 2, wide, 1.2, depot=2)]
    observed = estimates.observed_metres(estimates.node_pairs(estimates.matrix_blocks(
        spark.createDataFrame(responses, schemas.MATRIX_RESPONSES))))
    path = estimates.save_factors(estimates.learned_factors(observed.where("matrix_id = 2")), NOW)
    estimates.save_factors(estimates.learned_factors(observed), dt.datetime(2100, 1, 1))
    pairs = spark.createDataFrame([(1, 10_000.0), (2, 10_000.0), (9, 10_000.0), (9, None)], "depot_id long, line_m double")
    found = estimates.estimated_metres(pairs, estimates.latest_factors(spark, path)).collect()
    by_depot = {(r.depot_id, r.line_m is None): r.estimate_m for r in found}
    assert by_depot[9, False] == pytest.approx(15_000, rel=1e-3) and by_depot[9, True] is None
    assert 16_000 < by_depot[1, False] < 18_000 and 12_000 < by_depot[2, False] < 14_000


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_estimates_are_no_worse_than_one_factor_for_all(spark, folder, request):
    found = jobs.estimate_road_distances(spark, request.getfixturevalue(folder)).toPandas()
    assert not found.duplicated(["matrix_id", "src", "dst"]).any()
    known = found.dropna(subset=["road_m"])
    per = known.groupby("matrix_id")[["road_m", "line_m"]].transform("sum")
    factor = (known.road_m.sum() - per.road_m) / (known.line_m.sum() - per.line_m)
    error = lambda metres: (metres - known.road_m).abs().mean()
    assert error(known.estimate_m) <= min(error(known.line_m), 1.01 * error(known.line_m * factor))
