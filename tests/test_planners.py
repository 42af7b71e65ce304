"""Planner checks: the audits find nothing in planner output.

The planners' assignments are open, so these tests check the rules (through
the audit operators, which tests/test_audits.py shows do find planted
breaches) and small hand-made fleets.
"""

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotflow import PLAN, jobs
from depotflow.jobs import PlanInputs
from depotflow.operators import demand, distances, fleet, loads


def _load_inputs(spark, data_dir):
    p = PlanInputs(spark, data_dir)
    routable = demand.routable_orders(p.orders, p.split)
    area_dist = distances.area_distances(demand.area_points(p.repaired))
    slots = fleet.fleet_slots(p.t.fleet())
    limits = slots.withColumnRenamed("slot_id", "load_id")
    return routable, area_dist, slots, limits


def _plan(clients, classes):
    """Column arrays of one plan to pack; all clients lie in area 1."""
    n = len(clients)
    column = lambda values: np.array([*values, None], dtype=object)
    return {"_kind": np.array([0] * n + [1]), "delivery_date": column(["day"] * n), "depot_id": column([1] * n),
            "client_id": column(range(n)), "slot_id": column([None] * n),
            "weight": column(clients), "orders": column([1] * n), "value": column([10.0] * n),
            "second_leg": column([0] * n), "restricted": column([0] * n), "areas": column([[1]] * n),
            "classes": column([classes] * n), "area_a": np.array([0.0] * n + [1.0]),
            "area_b": np.array([0.0] * n + [1.0])}


def _class(name, order, slots, weight, cost):
    return {"vehicle_class": name, "class_order": order, "slot_ids": slots, "max_weight": weight, "max_orders": 10,
            "slot_cost": cost, "min_value": 0.0, "restricted_ok": True}


@pytest.fixture(scope="module")
def depot(spark):
    return spark.createDataFrame([(1, 10.0, 10.0)], "depot_id long, latitude double, longitude double")


def _clients(spark, weights):
    """Clients of one plan in area 1, at bearings in the order given."""
    rows = [(dt.date(2024, 1, 2), 1, i, i, 1, 1, float(w), 1.0, 0, False, w * 1000, 1, 10 + math.cos(i), 10 + math.sin(i))
            for i, w in enumerate(weights)]
    return spark.createDataFrame(rows, "delivery_date date, depot_id long, client_id long, order_id long, "
                                 "sub_region_id long, region_id long, order_weight double, order_value double, "
                                 "second_leg int, restricted boolean, demand_g long, value_total long, "
                                 "stop_latitude double, stop_longitude double")


def _vans(spark, count, max_orders=9, max_runs=1):
    return spark.range(count).selectExpr(
        "date '2024-01-02' AS delivery_date", "1L AS depot_id", "cast(id AS int) AS slot_id", "cast(id AS int) AS vehicle_id",
        "'van' AS vehicle_class", f"{max_runs} AS max_runs", "1000D AS max_weight", f"{max_orders} AS max_orders",
        "1D AS slot_cost", "1D AS fixed_cost", "0D AS min_value", "true AS restricted_ok")


NEAR = "SELECT date '2024-01-02' AS delivery_date, 1L AS depot_id, 1L AS area_a, 1L AS area_b"


def test_packed_loads_stay_together_on_the_road(spark, sf001):
    routed = jobs.route_packed_loads(spark, sf001).cache()
    assert routed.count() == jobs.client_stops(spark, sf001).count()
    assert routed.where("(seq IS NULL) = (reason IS NULL)").count() == 0
    runs = routed.where("seq IS NOT NULL").groupBy(*PLAN, "vehicle_id", "run_number").agg(
        F.count_distinct("load_id").alias("loads"), F.max("seq").alias("last"), F.count("seq").alias("stops"))
    assert runs.where("loads != 1 OR last != stops").count() == 0


def _visits(runs, on_vehicles):
    return (runs.where(F.col("run_key").isNotNull())
            .join(on_vehicles.where(F.col("vehicle_id").isNotNull()), PLAN + ["run_key"])
            .select(*PLAN, "client_id", "vehicle_id", "run_number", "seq"))
