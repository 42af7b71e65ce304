"""Queries with a plain SQL statement of their result, compared row by row in DuckDB."""

import pytest

from depotflow import jobs
from depotflow.operators import reference_sql as R
from tests.helpers import assert_same, duck_df

CASES = {
    "fleet_slots": (jobs.fleet_slots, R.FLEET_SLOTS_SQL),
    "fleet_vehicles": (jobs.fleet_vehicles, R.FLEET_VEHICLES_SQL),
    "duplicate_lines": (jobs.duplicate_lines, R.DUPLICATE_LINES_SQL),
    "depot_product_totals": (jobs.depot_product_totals, R.DEPOT_PRODUCT_TOTALS_SQL),
    "area_points": (jobs.area_points, R.AREA_POINTS_SQL),
    "area_distances": (jobs.area_distances, R.AREA_DISTANCES_SQL),
    "unknown_product_lines": (jobs.unknown_product_lines, R.UNKNOWN_PRODUCT_LINES_SQL),
    "intake_profile": (jobs.intake_profile, R.INTAKE_PROFILE_SQL),
    "late_order_lines": (jobs.late_order_lines, R.LATE_ORDER_LINES_SQL),
    "dedicated_orders": (jobs.dedicated_orders, R.DEDICATED_ORDERS_SQL),
    "routable_orders": (jobs.routable_orders, R.ROUTABLE_ORDERS_SQL),
    "client_depot_distances": (jobs.client_depot_distances, R.CLIENT_DEPOT_DISTANCES_SQL),
    "client_points": (jobs.client_points, R.CLIENT_POINTS_SQL),
    "distinct_lines": (jobs.distinct_lines, R.DISTINCT_LINES_SQL),
    "load_products": (jobs.load_products, R.LOAD_PRODUCTS_SQL),
    "load_sub_regions": (jobs.load_sub_regions, R.LOAD_SUB_REGIONS_SQL),
    "area_demand_daily": (jobs.area_demand_daily, R.AREA_DEMAND_DAILY_SQL),
    "multi_area_clients": (jobs.multi_area_clients, R.MULTI_AREA_CLIENTS_SQL),
    "compatible_areas": (jobs.compatible_areas, R.COMPATIBLE_AREAS_SQL),
    "dense_codes": (jobs.dense_codes, R.DENSE_CODES_SQL),
    "road_distances": (jobs.road_distances, R.ROAD_DISTANCES_SQL),
    "plan_capacity_check": (jobs.plan_capacity_check, R.PLAN_CAPACITY_CHECK_SQL),
    "problem_profile": (jobs.problem_profile, R.PROBLEM_PROFILE_SQL),
    "matrix_response_errors": (jobs.matrix_response_errors, R.MATRIX_RESPONSE_ERRORS_SQL),
    "route_nodes": (jobs.route_nodes, R.ROUTE_NODES_SQL),
    "stop_distances": (jobs.stop_distances, R.STOP_DISTANCES_SQL),
    "arc_costs": (jobs.arc_costs, R.ARC_COSTS_SQL),
}


# All-pairs tables are compared on the smallest tables only, to keep the run short.
ALL_PAIRS = {"stop_distances", "arc_costs"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, folder, sf001, sf01, odd):
    if name in ALL_PAIRS:
        if folder == "odd":
            pytest.skip("all-pairs table: compared on sf0.001")
        data = sf001
    else:
        data = sf01 if folder == "sf0.01" else odd
    job, sql = CASES[name]
    assert_same(job(spark, data), duck_df(data, sql))
