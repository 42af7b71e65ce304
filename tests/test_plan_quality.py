"""Cost and use of built routes, on a plan worked out by hand."""

import datetime as dt

from depotflow import schemas
from depotflow.operators import plan_quality

DAY = dt.date(2024, 5, 1)
KEY = "delivery_date date, depot_id long, "


def table(spark, columns, rows):
    return spark.createDataFrame([(DAY, *r) for r in rows], KEY + columns)


def _plan(spark):
    """Depot 1: a van reloads between clients 11 and 12, a truck serves 13. Depot 2: nobody is served."""
    vehicles = table(spark, "vehicle_id int, vehicle_class string, fixed_cost double",
                     [(1, 0, "van", 10.0), (1, 1, "truck", 20.0), (1, 2, "truck", 20.0)])
    visits = table(spark, "vehicle_id int, run_number int, seq int, client_id long",
                   [(1, 0, 1, 1, 11), (1, 0, 2, 1, 12), (1, 1, 1, 1, 13)])
    stops = table(spark, "client_id long, demand_g long",
                  [(1, 11, 300_000), (1, 12, 500_000), (1, 13, 1_000_000), (2, 21, 1)])
    plans = spark.createDataFrame([(DAY, 1), (DAY, 2)], "delivery_date date, depot_id long")
    return plans, visits, stops, vehicles


def test_cost_counts_the_way_to_the_reload_but_not_the_last_return(spark):
    # along the equator; the reload node stands apart from the depot to tell the two
    nodes = table(spark, "node_id int, kind string, client_id long, latitude double, longitude double",
                  [(1, 0, "depot", None, 0.0, 0.0), (1, 1, "reload", None, 0.0, 3.0), (1, 2, "client", 11, 0.0, 1.0),
                   (1, 3, "client", 12, 0.0, 2.0), (1, 4, "client", 13, 0.0, -1.0)])
    responses = spark.createDataFrame([], schemas.MATRIX_RESPONSES)
    found = plan_quality.planned_route_cost(*_plan(spark), nodes, responses).orderBy("depot_id").collect()
    metres = 111194 + 222389 + 111194 + 111194
    assert [tuple(r)[1:] for r in found] == [(1, 3, 3, 2, 3, metres, metres + 30.0), (2, 1, 0, 0, 0, 0, 0.0)]


def test_unused_classes_have_rows_and_shares_of_nothing_are_null(spark):
    fleet = table(spark, "vehicle_class string, vehicle_count int, max_runs int, max_weight double, max_orders int",
                  [(1, "van", 1, 2, 1000.0, 4), (1, "truck", 2, 1, 2000.0, 10), (2, "van", 1, 2, 1000.0, 4),
                   (2, "truck", 0, 1, 2000.0, 10), (3, "van", 1, 2, 1000.0, 4)])
    found = plan_quality.vehicle_utilisation(*_plan(spark), fleet).collect()
    assert {(r.depot_id, r.vehicle_class): tuple(r)[3:] for r in found} == {
        (1, "van"): (1, 2, 1, 2, 2, 800.0, 0.4, 0.25, 0.4, 0.25),
        (1, "truck"): (2, 2, 1, 1, 1, 1000.0, 0.5, 0.1, 0.25, 0.05),
        (2, "van"): (1, 2, 0, 0, 0, 0.0, None, None, 0.0, 0.0),
        (2, "truck"): (0, 0, 0, 0, 0, 0.0, None, None, None, None)}


def test_cost_to_serve_splits_ways_and_vehicles(spark):
    nodes = table(spark, "node_id int, kind string, client_id long, latitude double, longitude double",
                  [(1, 0, "depot", None, 0.0, 0.0), (1, 1, "reload", None, 0.0, 0.0), (1, 2, "client", 11, 0.0, 1.0),
                   (1, 3, "client", 12, 0.0, 2.0), (1, 4, "client", 13, 0.0, -1.0)])
    _, visits, stops, vehicles = _plan(spark)
    lines = table(spark, "client_id long, product_value double",
                  [(1, 11, 100.0), (1, 11, None), (1, 12, 50.0), (1, 13, 0.0), (1, 14, 1000.0), (2, 14, 7.0), (2, 21, 9.0)])
    alone = table(spark, "client_id long, distance_m long", [(1, 14, 5000)])
    found = plan_quality.cost_to_serve(lines, visits, alone, stops, vehicles, nodes,
                                       spark.createDataFrame([], schemas.MATRIX_RESPONSES)).collect()
    there_and_back = 2 * 111194
    assert {r.client_id: tuple(r)[1:] for r in found} == {
        11: (1, 1, 0, there_and_back, 3.75, 0, 100.0, (there_and_back + 3.75) / 100),
        12: (1, 1, 0, 222389, 6.25, 0, 50.0, (222389 + 6.25) / 50),
        13: (1, 1, 0, 111194, 20.0, 0, 0.0, None),
        14: (2, 0, 1, 0, 0.0, 5000, 1000.0, 5.0),
        21: (1, 0, 0, 0, 0.0, 0, 0.0, None)}
