"""What is written stays complete when days, regions or plans are written again."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from depotflow import PLAN, schemas
from depotflow.operators import demand, quality
from depotflow.sources.tables import Tables
from depotflow.streaming import intake

DAY = dt.date(2024, 3, 31)
NEXT = dt.date(2024, 4, 1)


def line(day, region, client, order, weight=1.0, created=dt.datetime(2024, 3, 30, 5)):
    values = dict.fromkeys(f.name for f in schemas.ORDER_LINES.fields)
    values |= {"delivery_date": day, "depot_id": 1, "region_id": region, "sub_region_id": region,
               "client_id": client, "order_id": order, "product_weight": weight, "created_at": created,
               "delivery_period": 1}
    return tuple(values[f.name] for f in schemas.ORDER_LINES.fields)


def save(spark, path, rows):
    spark.createDataFrame(rows, schemas.ORDER_LINES).coalesce(1).write.mode("append").parquet(path)


def test_the_weight_of_a_client_does_not_depend_on_partitions(spark):
    rows = [line(DAY, 1, 10, i, 0.1 * i + 0.3) for i in range(300)]
    restricted = spark.createDataFrame([], "sub_region_id long")
    found = {demand.client_weights(demand.roll_up_orders(
        spark.createDataFrame(rows, schemas.ORDER_LINES).repartition(n), restricted)).first().client_weight
        for n in (1, 3, 7)}
    assert found == {4575.0}


def test_minutes_late_ignore_clock_changes(spark):
    late = spark.createDataFrame([line(DAY, 1, 10, 1, created=dt.datetime(2024, 3, 31, 6, 0, 30))], schemas.ORDER_LINES)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert quality.late_order_lines(late).first().minutes_late == 360
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_each_alert_is_sent_once_and_its_moment_corrected(spark, tmp_out):
    source, out = f"{tmp_out}/source", f"{tmp_out}/out"
    fleet = spark.createDataFrame([(DAY, 1, "van", 1500.0), (DAY, 1, "tricycle", 300.0)],
                                  "delivery_date date, depot_id long, vehicle_class string, max_weight double")
    restricted = spark.createDataFrame([], "sub_region_id long")
    at = lambda hour: dt.datetime(2024, 3, 30, hour)
    # the 3 o'clock line arrives last and moves the first moment from 5 to 3 o'clock
    for rows in ([line(DAY, 1, 10, 1, 1000.0, at(1)), line(DAY, 1, 10, 2, 600.0, at(5))],
                 [line(DAY, 1, 10, 3, 5.0, at(6))], [line(DAY, 1, 10, 4, 900.0, at(3))]):
        save(spark, source, rows)
        intake.start_dedicated_alerts(spark, source, fleet, restricted, out, f"{tmp_out}/progress").awaitTermination()
    final = intake.read_dedicated_alerts(spark, out).collect()
    assert [(r.client_id, r.first_alert_at, r.weight_at_alert, r.dedicated_at_end) for r in final] == [
        (10, at(3), 1900.0, True)]
    sent = spark.read.parquet(f"{out}/alerts").select(*PLAN, "client_id", "first_alert_at").collect()
    assert [(r.client_id, r.first_alert_at) for r in sent] == [(10, at(5))]


def test_an_alert_batch_keeps_only_the_days_it_touches(spark, tmp_out):
    source, out = f"{tmp_out}/source", f"{tmp_out}/out"
    fleet = spark.createDataFrame([(d, 1, c, w) for d in (DAY, NEXT) for c, w in (("van", 1500.0), ("tricycle", 300.0))],
                                  "delivery_date date, depot_id long, vehicle_class string, max_weight double")
    restricted = spark.createDataFrame([(2,)], "sub_region_id long")
    at = lambda hour: dt.datetime(2024, 3, 30, hour)
    # client 11 is restricted: it outgrows a tricycle, weighs exactly what a van takes, and then more
    for rows in ([line(DAY, 1, 10, 1, 1000.0, at(1)), line(NEXT, 2, 11, 2, 400.0, at(1))],
                 [line(NEXT, 2, 11, 3, 1100.0, at(2)), line(NEXT, 1, None, 4, 9.0, None)],
                 [line(DAY, 1, 10, 5, 501.0, at(4))]):
        save(spark, source, rows)
        intake.start_dedicated_alerts(spark, source, fleet, restricted, out, f"{tmp_out}/progress").awaitTermination()
    days = lambda batch: sorted(f for f in os.listdir(f"{out}/timelines/batch_id={batch}") if f.startswith("delivery"))
    assert [days(n) for n in range(3)] == [[f"delivery_date={DAY}", f"delivery_date={NEXT}"], [f"delivery_date={NEXT}"],
                                           [f"delivery_date={DAY}"]]
    final = {r.client_id: (r.first_alert_at, r.weight_at_alert, r.dedicated_at_end)
             for r in intake.read_dedicated_alerts(spark, out).collect()}
    assert final == {10: (at(4), 1501.0, True), 11: (at(1), 400.0, False)}
    assert sorted(r.client_id for r in spark.read.parquet(f"{out}/alerts").collect()) == [10, 11]


def _planned_input(spark, folder):
    """Two plans of depot 1 with one van each; returns a function that adds order lines."""
    van = {"depot_id": 1, "vehicle_class": "van", "class_order": 0, "vehicle_count": 1, "max_runs": 2,
           "max_weight": 1500.0, "max_orders": 20, "slot_cost": 1.0, "min_value": 0.0, "fixed_cost": 1.0,
           "restricted_ok": True}
    rows = {"fleet": [van | {"delivery_date": DAY}, van | {"delivery_date": NEXT}],
            "depots": [{"depot_id": 1, "latitude": 1.0, "longitude": 2.0}],
            "sub_regions": [], "products": [], "restricted_areas": [], "matrix_responses": []}
    for name, found in rows.items():
        schema = getattr(schemas, name.upper())
        spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in found], schema).write.parquet(
            f"{folder}/{name}.parquet")
    known = {"product_value": 5.0, "latitude": 1.1, "longitude": 2.1, "order_coordinates": "1.1,2.1"}

    def add(*lines):
        names = [f.name for f in schemas.ORDER_LINES.fields]
        save(spark, f"{folder}/order_lines.parquet", [tuple((dict(zip(names, x)) | known).values()) for x in lines])
    return add


def _fleet_of(spark, folder, vehicle_count):
    """The tables of ``folder`` with another number of vans, in a folder of their own."""
    other = f"{folder}/fleet-of-{vehicle_count}"
    for name in ("order_lines", "depots", "sub_regions", "products", "restricted_areas", "matrix_responses", "fleet"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        if name == "fleet":
            table = table.withColumn("vehicle_count", F.lit(vehicle_count))
        table.write.parquet(f"{other}/{name}.parquet")
    return Tables(spark, other)
