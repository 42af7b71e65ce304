import datetime as dt

from depotflow import jobs
from depotflow.functions.coords import parsed_point
from depotflow.operators import demand
from depotflow.operators import reference_sql as R
from tests.helpers import assert_same, duck_df


def test_repair_coordinates_matches_sql(spark, sf01):
    assert_same(jobs.repair_coordinates(spark, sf01), duck_df(sf01, R.REPAIR_COORDINATES_SQL))


def test_roll_up_orders_matches_sql(spark, sf01):
    assert_same(jobs.roll_up_orders(spark, sf01), duck_df(sf01, R.ROLL_UP_ORDERS_SQL))


def test_client_weights_matches_sql(spark, sf01):
    assert_same(jobs.client_weights(spark, sf01), duck_df(sf01, R.CLIENT_WEIGHTS_SQL))


def test_dedicated_client_slice_matches_sql(spark, sf01):
    assert_same(jobs.dedicated_client_slice(spark, sf01),
                duck_df(sf01, R.DEDICATED_CLIENT_SLICE_SQL))


def test_client_stops_matches_sql(spark, sf01):
    assert_same(jobs.client_stops(spark, sf01), duck_df(sf01, R.CLIENT_STOPS_SQL))


def test_odd_tables_run(spark, odd):
    assert jobs.client_stops(spark, odd).count() > 0
    assert jobs.dedicated_client_slice(spark, odd).count() >= 0


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_not_sorted_for_client_stops(spark, sf001):
    # only the few rows per client and area are, to find the least area
    assert _plan_text(jobs.client_stops(spark, sf001)).count("SortAggregate") == 2


def test_a_stop_has_the_least_names_of_its_least_area(spark):
    line = {"delivery_date": dt.date(2024, 3, 31), "depot_id": 1, "client_id": 7, "product_weight": 1.5, "product_value": 2.0,
            "second_leg": 0, "order_latitude": 1.0, "order_longitude": 2.0}
    areas = [(1, 5, None, "south"), (1, 5, "east", None), (1, 5, "west", "north"), (1, 6, "a", "a"), (2, 4, "a", "a")]
    names = ["region_id", "sub_region_id", "region_name", "sub_region_name"]
    lines = spark.createDataFrame([line | dict(zip(names, a)) for a in areas])
    nobody = spark.createDataFrame([], "delivery_date date, depot_id long, client_id long, is_dedicated boolean")
    stop = demand.client_stops(lines, spark.createDataFrame([(6,)], "sub_region_id long"), nobody).first()
    assert (stop.region_id, stop.sub_region_id, stop.region_name, stop.area_name) == (1, 5, "east", "north")
    assert (stop.demand_g, stop.value_total, stop.restricted) == (7500, 10, 1)


def test_locations_are_read_alike_with_and_without_blanks(spark):
    # made-up texts, some of them broken on purpose
    texts = {"1.5,-2": (1.5, -2.0), " 1.5 , -2 ": (1.5, -2.0), "3.,+4.25": (3.0, 4.25), "1e1,2": (10.0, 2.0), "7": (7.0, None),
             "1,2,3": (0.0, None), "1,x": (0.0, None), "1.5,": (0.0, None), "": (0.0, None), None: (0.0, None)}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [tuple(r) for r in df.select(*parsed_point("text")).collect()] == list(texts.values())


def test_lines_are_dealt_out_before_copies_are_counted(spark, sf001):
    below_shuffle = _plan_text(jobs.duplicate_lines(spark, sf001)).split("Exchange", 1)[1]
    assert "Aggregate" not in below_shuffle
