"""Planning takes no longer for a fleet of which most vehicles stand still."""

import datetime as dt

import numpy as np

from depotflow import PLAN
from depotflow.operators import distances, fleet

DAY = dt.date(2024, 4, 1)
LIMITS = {"max_runs": 2, "max_weight": 1500.0, "max_orders": 20, "fixed_cost": 1.0}
FLEET = ("delivery_date date, depot_id long, vehicle_class string, class_order int, vehicle_count int, max_runs int, "
         "max_weight double, max_orders int, fixed_cost double, restricted_ok boolean, slot_cost double, min_value double")


def _fleet(spark, tricycles, vans):
    return spark.createDataFrame([(DAY, 1, name, order, count, 2, 1500.0, 20, 1.0, True, 1.0, 0.0)
                                  for order, (name, count) in enumerate((("tricycle", tricycles), ("van", vans)))], FLEET)


def _clients(spark, count):
    return spark.createDataFrame([(DAY, 1, c) for c in range(count)], "delivery_date date, depot_id long, client_id long")


def test_needed_vehicles_keep_their_numbers(spark):
    whole = _fleet(spark, 3, 4)
    needed = fleet.needed_fleet(whole, _clients(spark, 1))
    rows = lambda df: {tuple(r) for r in fleet.with_reload_nodes(df).select("vehicle_id", "vehicle_class", "reload_node").collect()}
    assert rows(fleet.fleet_vehicles(needed)) == {(0, "tricycle", 1), (1, "tricycle", 2), (3, "van", 4), (4, "van", 5)}
    plain = fleet.fleet_vehicles(whole).drop("reload_node", "plan_vehicles")  # a table that does not know its reload nodes
    assert rows(plain) == rows(fleet.fleet_vehicles(whole)) > rows(fleet.fleet_vehicles(needed))
    assert [r.V for f in (whole, needed) for r in fleet.plan_sizes(fleet.fleet_vehicles(f)).collect()] == [7, 7]
    assert fleet.fleet_slots(needed).select("slot_id").toPandas().slot_id.tolist() == [0, 1, 2, 3, 6, 7, 8, 9]


def test_idle_vehicles_get_no_rows(spark):
    needed = fleet.needed_fleet(_fleet(spark, 10**8, 10**8), _clients(spark, 5))
    assert fleet.fleet_vehicles(needed).count() == 12
    stops = _clients(spark, 5).selectExpr("*", "1L region_id", "1L sub_region_id", "0D stop_latitude", "0D stop_longitude",
                                          "1L demand_g", "1 stop_count", "1L value_total")
    depots = spark.createDataFrame([(1, 0.0, 0.0)], "depot_id long, latitude double, longitude double")
    nodes = distances.route_nodes(stops, needed, depots)
    assert {r["kind"]: r["count"] for r in nodes.groupBy(*PLAN, "kind").count().collect()} == {"depot": 1, "reload": 12, "client": 5}
