"""The live intake profile: restarts, and what a batch reads and writes."""

import datetime as dt
import os

from pyspark.sql import functions as F

from depotflow import schemas
from depotflow.streaming import intake
from tests.helpers import assert_same, duck_df

PROFILE_SQL = """
SELECT delivery_date, depot_id, count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT client_id) AS clients,
       count(*) FILTER (WHERE created_at < delivery_date) AS on_time_lines,
       count(*) FILTER (WHERE created_at >= delivery_date) AS late_lines,
       sum(product_weight) FILTER (WHERE NOT isnan(product_weight)) AS total_weight,
       sum(product_value) FILTER (WHERE NOT isnan(product_value)) AS total_value, max(created_at) AS last_created_at
FROM order_lines GROUP BY ALL
"""


def _run(spark, base):
    intake.start_intake_profile(spark, f"{base}/in/*", f"{base}/out", f"{base}/progress", max_files=1).awaitTermination()


def test_equals_the_batch_result_after_a_restart(spark, sf001, tmp_out):
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet")
    part = F.pmod(F.hash("product_id", "order_id"), F.lit(3))
    for n in range(3):  # an order's lines arrive in several files
        lines.where(part == n).coalesce(1).write.parquet(f"{tmp_out}/in/{n}")
        if n != 0:
            _run(spark, tmp_out)
    assert_same(intake.read_intake_profile(spark, f"{tmp_out}/out"), duck_df(sf001, PROFILE_SQL))


def test_a_batch_keeps_only_the_days_it_touches(spark, tmp_out):
    def arrive(name, rows):
        spark.createDataFrame([dict(delivery_date=d, depot_id=p, order_id=o, client_id=o, created_at=dt.datetime(2024, 5, 1),
                                    product_weight=1.0) for d, p, o in rows], schemas.ORDER_LINES).coalesce(1).write.parquet(
            f"{tmp_out}/in/{name}")
        _run(spark, tmp_out)
    first, second = dt.date(2024, 5, 2), dt.date(2024, 5, 3)
    arrive("a", [(first, 1, 1), (first, 2, 2), (second, 1, 3)])
    arrive("b", [(second, 1, 3), (second, 1, 4)])
    arrive("c", [(first, 1, 5)])
    days = lambda batch: sorted(f for f in os.listdir(f"{tmp_out}/out/orders/batch_id={batch}") if f.startswith("delivery"))
    assert [days(n) for n in range(3)] == [[f"delivery_date={first}", f"delivery_date={second}"], [f"delivery_date={second}"],
                                           [f"delivery_date={first}"]]
    found = intake.read_intake_profile(spark, f"{tmp_out}/out").collect()
    assert {(r.delivery_date, r.depot_id): (r.lines, r.orders) for r in found} == {
        (first, 1): (2, 2), (first, 2): (1, 1), (second, 1): (3, 2)}
