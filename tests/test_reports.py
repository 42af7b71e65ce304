"""Reports and distance tables on small tables worked out by hand."""

import datetime as dt
import json

from pyspark.sql import types as T

from depotflow.operators import distances, reports, routes
from depotflow.plans.grouped import map_sorted_groups

DAY = dt.date(2024, 5, 1)
KEY = "delivery_date date, depot_id long, "


def table(spark, columns, rows):
    return spark.createDataFrame([(DAY, 1, *r) for r in rows], KEY + columns)


def test_a_second_run_keeps_its_driver(spark):
    runs = table(spark, "run_id long, run_number int", [(1, 1), (2, 1), (6, 2), (10, 1)])
    found = reports.driver_labels(runs, table(spark, "V int", [(5,)])).orderBy("run_id").collect()
    assert [(r.second_run, r.driver_label.split()[1]) for r in found] == [
        (0, "1-1"), (0, "2-1"), (1, "1-2"), (0, "4-1")]


def _lines(spark):
    return table(spark, "run_id long, order_id long, product_weight double, product_value double, "
                        "delivery_period int, sub_region_name string",
                 [(0, 1, 2.0, 10.0, 1, "West"), (0, 1, 2.0, 10.0, 1, "West"), (0, 2, None, 5.0, 2, "East"),
                  (0, 3, 0.0, None, 2, None), (7, 4, 1.5, 1.0, 1, None)])


def test_footers_count_repeated_lines_but_not_repeated_orders(spark):
    first, second = reports.run_footers(_lines(spark)).orderBy("run_id").collect()
    assert tuple(first)[3:] == (4.0, 25.0, 3, 2, "West,East")
    assert tuple(second)[3:7] == (1.5, 1.0, 1, 0) and not second.area_list


def test_a_lost_line_unbalances_the_totals(spark):
    lines = _lines(spark)
    whole = reports.reconcile_totals(lines, lines).first()
    assert (whole.input_weight, whole.planned_value, whole.runs, whole.balanced) == (5.5, 26.0, 2, True)
    assert not reports.reconcile_totals(lines, lines.where("run_id = 0")).first().balanced


def test_legs_reload_between_runs_and_return_for_free(spark):
    visits = table(spark, "vehicle_id int, run_number int, seq int, client_id long",
                   [(0, 1, 1, 11), (0, 2, 1, 12)])
    stops = table(spark, "client_id long, stop_latitude double, stop_longitude double",
                  [(11, 0.0, 1.0), (12, 0.0, 2.0)])
    depots = spark.createDataFrame([(1, 0.0, 0.0)], "depot_id long, latitude double, longitude double")
    legs = routes.route_legs(visits, stops, depots).orderBy("leg_no").collect()
    assert [(r.from_kind, r.to_kind, r.to_client) for r in legs] == [
        ("depot", "client", 11), ("client", "reload", None), ("reload", "client", 12), ("client", "depot", None)]
    assert [r.distance_m for r in legs] == [111194, 111194, 222389, 222389]
    assert legs[-1].cost == 0 and legs[0].cost == 111194


def test_requests_cover_every_node_once(spark):
    nodes = table(spark, "node_id int, latitude double, longitude double", [(i, i / 10, -i / 10) for i in range(5)])
    found = distances.road_distance_requests(nodes, max_cells=10).orderBy("first_source").collect()
    assert [(r.first_source, r.source_count, r.node_count) for r in found] == [(0, 2, 5), (2, 2, 5), (4, 1, 5)]
    body = json.loads(found[1].body)
    assert body["sources"] == [2, 3] and body["destinations"] == [0, 1, 2, 3, 4]
    assert body["locations"][3] == [-0.3, 0.3] and body["metrics"] == ["distance"]


def test_coverage_equals_a_count_of_all_pairs(spark):
    nodes = spark.createDataFrame([(DAY, depot, i, i / 10, 0.0) for depot in (1, 2, 3) for i in range(3)],
                                  KEY + "node_id int, latitude double, longitude double")
    at = lambda hour: dt.datetime(2024, 4, 30, hour)
    body = lambda *rows: json.dumps({"distances": rows})
    # depot 1: an older block is replaced, one cell is null, an error comes last; depot 2: made for four nodes
    responses = spark.createDataFrame(
        [(1, DAY, 1, 0, 3, at(1), 1, body([0, 1, 1], [1, 0, 1])), (1, DAY, 1, 0, 3, at(2), 2, body([0, 7, None], [8, 0, 9])),
         (1, DAY, 1, 2, 3, at(1), 3, body([5, 6, 0])), (1, DAY, 1, 2, 3, at(3), 4, '{"error": "busy"}'),
         (2, DAY, 2, 0, 4, at(1), 5, body([0, 1, 2, 3]))],
        "matrix_id long, delivery_date date, depot_id long, first_source int, node_count int, "
        "received_at timestamp_ntz, response_id long, body string")
    found = distances.distance_source_coverage(nodes, responses).orderBy("depot_id").collect()
    assert [tuple(r)[2:] for r in found] == [
        (3, 9, 8, 1, 1, 3, True), (3, 9, 0, 9, 2, 4, False), (3, 9, 0, 9, None, None, False)]
    pairs = distances.stop_distances(nodes, responses)
    assert pairs.where("source = 'road'").groupBy("depot_id").count().collect() == [(1, 8)]
    assert pairs.where("depot_id = 1 and src = 0 and dst = 1").first().distance_m == 7


def test_a_failing_group_leaves_the_others(spark):
    def work(group):
        if group["x"][0] == 2:
            raise ValueError("made up for the test")
        return [(int(group["x"][0]), "done")]

    schema = T.StructType([T.StructField("x", T.LongType()), T.StructField("state", T.StringType())])
    found = map_sorted_groups(spark.range(4).withColumnRenamed("id", "x"), ["x"], work, schema,
                              on_error=lambda group: [(int(group["x"][0]), "failed")])
    assert sorted(map(tuple, found.collect())) == [(0, "done"), (1, "done"), (2, "failed"), (3, "done")]
