"""The audits find every kind of breach planted in small hand-made plans, and nothing in a clean one."""

import datetime as dt

from depotflow.operators import loads, routes

DAY = dt.date(2024, 3, 2)


def _assigned(spark, rows):
    cols = ["delivery_date", "depot_id", "order_id", "client_id", "load_id", "order_weight",
            "order_value", "restricted", "sub_region_id", "second_leg"]
    return spark.createDataFrame(
        [(DAY, 1, *r) for r in rows],
        "delivery_date date, depot_id long, order_id long, client_id long, load_id int, "
        "order_weight double, order_value double, restricted int, sub_region_id long, "
        "second_leg int").select(*cols)


def _limits(spark):
    # load 0: a van slot; load 1: a tricycle slot that may not enter restricted areas
    return spark.createDataFrame(
        [(DAY, 1, 0, 100.0, 3, 10.0, 0.0, True), (DAY, 1, 1, 50.0, 2, 5.0, 0.0, False)],
        "delivery_date date, depot_id long, load_id int, max_weight double, max_orders int, "
        "slot_cost double, min_value double, restricted_ok boolean")


def _area_dist(spark):
    rows = []
    for a, b, d in [(10, 11, 5_000), (10, 12, 30_000), (11, 12, 28_000)]:
        rows += [(DAY, 1, a, b, d), (DAY, 1, b, a, d)]
    rows += [(DAY, 1, a, a, 0) for a in (10, 11, 12)]
    return spark.createDataFrame(
        rows, "delivery_date date, depot_id long, area_a long, area_b long, distance_fixed long")


def test_clean_assignment_has_no_breach(spark):
    assigned = _assigned(spark, [(1, 100, 0, 40.0, 5.0, 0, 10, 0), (2, 101, 0, 40.0, 5.0, 0, 11, 1),
                                 (3, 102, 1, 20.0, 1.0, 0, 12, 0)])
    assert loads.audit_loads(assigned, _limits(spark), _area_dist(spark)).count() == 0
    cost = loads.load_cost(assigned, _limits(spark)).collect()[0]
    assert cost["loads_used"] == 2 and cost["second_leg_loads"] == 1
    assert cost["cost"] == 10.0 * 2 + 5.0


def test_every_packing_rule_breach_is_found(spark):
    assigned = _assigned(spark, [
        (1, 100, None, 10.0, 1.0, 0, 10, 0),   # L1: no load
        (2, 101, 0, 60.0, 1.0, 0, 10, 0),
        (3, 101, 1, 10.0, 1.0, 0, 12, 0),      # L5: client 101 in two loads
        (4, 102, 0, 50.0, 1.0, 0, 12, 0),      # L2: load 0 weighs 112 > 100; L7: areas 10 and 12
        (5, 103, 0, 1.0, 1.0, 0, 10, 0),
        (7, 105, 0, 1.0, 1.0, 0, 11, 0),       # L4: load 0 holds 4 orders > 3
        (6, 104, 1, 1.0, 1.0, 1, 12, 0),       # L6: restricted order on the tricycle slot
    ])
    found = loads.audit_loads(assigned, _limits(spark), _area_dist(spark))
    rules = {r["rule"] for r in found.collect()}
    assert rules == {"L1", "L2", "L4", "L5", "L6", "L7"}
    l2 = found.where("rule = 'L2'").collect()[0]
    assert (l2["load_id"], l2["measured"], l2["limit"]) == (0, 112.0, 100.0)


def _stops(spark, rows):
    return spark.createDataFrame([(DAY, 1, *r) for r in rows],
                                 "delivery_date date, depot_id long, client_id long, "
                                 "demand_g long, value_total long")


def _vehicles(spark):
    # vehicle 0: a van that may reload once; vehicle 1: a truck
    return spark.createDataFrame(
        [(DAY, 1, 0, 100.0, 2, 2), (DAY, 1, 1, 500.0, 3, 1)],
        "delivery_date date, depot_id long, vehicle_id int, max_weight double, max_orders int, "
        "max_runs int")


def _visits(spark, rows):
    return spark.createDataFrame([(DAY, 1, *r) for r in rows],
                                 "delivery_date date, depot_id long, client_id long, "
                                 "vehicle_id int, run_number int, seq int")


def test_clean_routes_have_no_breach(spark):
    stops = _stops(spark, [(1, 50_000, 100), (2, 40_000, 100), (3, 90_000, 100), (4, 1, 1)])
    visits = _visits(spark, [(1, 0, 1, 1), (2, 0, 1, 2), (3, 0, 2, 1), (4, 1, 1, 1)])
    assert routes.audit_routes(visits, stops, _vehicles(spark)).count() == 0


def test_every_routing_rule_breach_is_found(spark):
    stops = _stops(spark, [(1, 60_000, 600_000), (2, 50_000, 1), (3, 1, 500_000), (4, 1, 1),
                           (5, 1, 1), (6, 1, 1), (7, 1, 1)])
    visits = _visits(spark, [
        (1, 0, 1, 1), (2, 0, 1, 2),                # V2: run 1 of van 0 carries 110 kg > 100
        (3, 0, 2, 1),                              # V4: van 0 carries 1,100,001 in value
        (4, 1, 1, 1), (5, 1, 1, 2), (6, 1, 1, 3),
        (6, 1, 1, 4),                              # V1: client 6 twice; V3: 4 stops > 3
        (7, 1, 2, 1),                              # V6: the truck runs twice; V1: client 7 ok
    ])
    stops_with_missing = stops.unionByName(_stops(spark, [(8, 1, 1)]))  # V1: client 8 never visited
    found = routes.audit_routes(visits, stops_with_missing, _vehicles(spark)).collect()
    rules = sorted(r["rule"] for r in found)
    assert rules == ["V1", "V1", "V2", "V3", "V4", "V6"]
    v1 = {(r["client_id"], r["measured"]) for r in found if r["rule"] == "V1"}
    assert v1 == {(6, 2.0), (8, 0.0)}
