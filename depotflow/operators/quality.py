"""Intake and data-quality reports over order lines.

Counts of distinct ids are computed by aggregating in levels (order, then
client, then plan) instead of several ``countDistinct`` in one aggregate,
which Spark would expand into one copy of every row per distinct column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow import PLAN
from depotflow.functions.coords import coordinate_parts, coordinate_status, parsed_point
from depotflow.functions.dates import day_start, next_delivery_date
from depotflow.functions.geo import haversine_km


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def intake_profile(lines: DataFrame) -> DataFrame:
    """Per plan: counts and totals of the raw intake, before any repair."""
    p_lat, p_lon = parsed_point("order_coordinates")
    zero_axis = F.coalesce((p_lat == 0.0) | (p_lon == 0.0), F.lit(False))
    unmatched = zero_axis | (F.col("location_matched") == 0)
    per_order = (lines.groupBy(*PLAN, "client_id", "order_id")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      _count_if(F.col("product_id").isNull()).alias("null_products"),
                      _count_if(F.col("product_weight") == 0.0).alias("zero_weight_lines"),
                      _count_if(zero_axis).alias("zero_coordinate_lines"),
                      F.max(F.coalesce(unmatched, F.lit(False)).cast("int")).alias("unmatched"),
                      F.sum("product_weight").alias("total_weight"),
                      F.sum("product_value").alias("total_value")))
    sums = ["lines", "null_products", "zero_weight_lines", "zero_coordinate_lines"]
    per_client = (per_order.groupBy(*PLAN, "client_id")
                  .agg(*[F.sum(c).alias(c) for c in sums],
                       F.count(F.lit(1)).alias("orders"),
                       F.max("unmatched").alias("unmatched"),
                       F.sum("total_weight").alias("total_weight"),
                       F.sum("total_value").alias("total_value")))
    return (per_client.groupBy(*PLAN)
            .agg(F.sum("lines").alias("lines"), F.sum("orders").alias("orders"),
                 F.count(F.lit(1)).alias("clients"),
                 *[F.sum(c).alias(c) for c in sums[1:]],
                 F.sum("unmatched").cast("long").alias("unmatched_clients"),
                 F.sum("total_weight").alias("total_weight"),
                 F.sum("total_value").alias("total_value"))
            .select(*PLAN, "lines", "orders", "clients", "null_products", "zero_weight_lines",
                    "zero_coordinate_lines", "unmatched_clients", "total_weight", "total_value"))


def area_demand_daily(orders: DataFrame, restricted_areas: DataFrame) -> DataFrame:
    """Per plan and area (the order's area): lines, orders, clients, weight, value."""
    areas = restricted_areas.select("sub_region_id").distinct().withColumn("_r", F.lit(1))
    return (orders.groupBy(*PLAN, "sub_region_id")
            .agg(F.sum("line_count").alias("lines"), F.count(F.lit(1)).alias("orders"),
                 F.countDistinct("client_id").alias("clients"),
                 F.sum("order_weight").alias("weight"), F.sum("order_value").alias("value"),
                 F.sum("second_leg").cast("long").alias("second_leg_orders"))
            .join(areas, "sub_region_id", "left")
            .select(*PLAN, "sub_region_id", "lines", "orders", "clients", "weight", "value",
                    "second_leg_orders", F.coalesce("_r", F.lit(0)).alias("restricted")))


def depot_product_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Picking totals per plan and product; lines without a product form one row."""
    per_order = (lines.groupBy(*PLAN, "product_id", "order_id")
                 .agg(F.sum("product_quantity").alias("quantity"),
                      F.sum("product_weight").alias("weight"),
                      F.sum("product_value").alias("value"),
                      F.count(F.lit(1)).alias("lines")))
    per_product = (per_order.groupBy(*PLAN, "product_id")
                   .agg(F.sum("quantity").alias("quantity"), F.sum("weight").alias("weight"),
                        F.sum("value").alias("value"), F.sum("lines").alias("lines"),
                        F.count(F.lit(1)).alias("orders")))
    names = products.select("product_id", "product_name", "case_content_description")
    return (per_product.join(names, "product_id", "left")
            .select(*PLAN, "product_id", "product_name", "case_content_description",
                    "quantity", "weight", "value", "lines", "orders"))


def unknown_product_lines(lines: DataFrame, product_status: DataFrame) -> DataFrame:
    """Lines that print without product details, per plan and reason."""
    status = product_status.select("product_id", F.col("is_active").alias("_active"),
                                   F.lit(True).alias("_known"))
    reason = (F.when(F.col("product_id").isNull(), F.lit("null_product"))
              .when(F.col("_known").isNull(), F.lit("unknown_product"))
              .when(~F.col("_active"), F.lit("inactive_product")))
    flagged = (lines.join(status, "product_id", "left").withColumn("reason", reason)
               .where(F.col("reason").isNotNull()))
    per_order = (flagged.groupBy(*PLAN, "reason", "order_id")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("product_weight").alias("weight"),
                      F.sum("product_value").alias("value")))
    return (per_order.groupBy(*PLAN, "reason")
            .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"),
                 F.sum("weight").alias("weight"), F.sum("value").alias("value")))


def duplicate_lines(raw_lines: DataFrame) -> DataFrame:
    """Groups of lines identical in every column (null equals null, NaN equals NaN).

    Nearly all lines differ, so counting them before the shuffle would keep every line of an
    input split in memory. They are dealt out first, to several small tasks for each split.
    """
    cols, splits = raw_lines.columns, raw_lines.rdd.getNumPartitions()
    # up to 200 parts are written straight to files; for more, a task buffers the rows of its split
    tasks = min(8 * splits, max(200, splits))
    dealt = raw_lines.repartition(tasks, "order_id", "product_id", "created_at")
    return (dealt.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(*PLAN, "order_id", "product_id", "product_quantity", "product_weight",
                    "product_value", "created_at", "copies"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines with exact repeats of product, order, quantity, weight and value collapsed."""
    keys = PLAN + ["order_id", "order_number", "product_id", "product_quantity",
                   "product_weight", "product_value"]
    return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


def _fold(c) -> F.Column:
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def area_name_variants(lines: DataFrame) -> DataFrame:
    """Per area: the distinct spellings of its name and the most frequent one."""
    per_name = (lines.groupBy("sub_region_id", "sub_region_name")
                .agg(F.count(F.lit(1)).alias("n")))
    named = F.col("sub_region_name").isNotNull()
    return (per_name.groupBy("sub_region_id")
            .agg(F.count(F.when(named, 1)).alias("variants"),
                 F.coalesce(F.sum(F.when(~named, F.col("n"))), F.lit(0)).alias("null_names"),
                 F.min(F.when(named, F.struct((-F.col("n")).alias("k"),
                                              F.col("sub_region_name").alias("name"))))
                 .alias("_best"),
                 F.countDistinct(_fold(F.col("sub_region_name"))).alias("_folded"))
            .select("sub_region_id", "variants", "null_names",
                    F.col("_best.name").alias("canonical"),
                    (F.col("_folded") <= 1).alias("fold_only")))


def multi_area_clients(lines: DataFrame) -> DataFrame:
    """Clients whose lines in one plan name two or more areas."""
    per_area = (lines.groupBy(*PLAN, "client_id", "sub_region_id")
                .agg(F.count(F.lit(1)).alias("n")))
    per_client = (per_area.groupBy(*PLAN, "client_id")
                  .agg(F.sort_array(F.collect_list("sub_region_id")).alias("areas"),
                       F.min(F.struct((-F.col("n")).alias("k"), F.col("sub_region_id").alias("a")))
                       .alias("_main"))
                  .where(F.size("areas") >= 2))
    orders = (lines.select(*PLAN, "client_id", "order_id").distinct()
              .groupBy(*PLAN, "client_id").agg(F.count(F.lit(1)).alias("orders")))
    return (per_client.join(orders, PLAN + ["client_id"], "inner")
            .select(*PLAN, "client_id", "areas", "orders", F.col("_main.a").alias("main_area")))


def coordinate_quality_by_area(repaired_steps: DataFrame, lines: DataFrame,
                               sub_regions: DataFrame) -> DataFrame:
    """Per area over all dates: how many lines needed which kind of coordinate repair.

    ``repaired_steps`` is the output of ``repair_coordinates(..., keep_steps=True)``
    and still carries the original ``latitude``/``longitude`` and text.
    """
    df = repaired_steps.withColumns({
        "_bad": coordinate_status("order_coordinates") != "ok",
        "_own_missing": F.col("latitude").isNull() | F.col("longitude").isNull(),
    })
    agg = (df.groupBy("sub_region_id")
           .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("client_id").alias("clients"),
                _count_if(F.col("_bad")).alias("bad_text_lines"),
                _count_if(F.col("snapped")).alias("snapped_lines"),
                _count_if(F.col("used_depot")).alias("depot_lines"),
                _count_if(F.col("_own_missing")).alias("own_point_missing_lines")))
    good = (sub_regions.where(F.col("subregion_latitude").isNotNull()
                              & F.col("subregion_longitude").isNotNull()
                              & (F.col("subregion_latitude") != 0.0)
                              & (F.col("subregion_longitude") != 0.0))
            .select("sub_region_id").distinct().withColumn("has_lookup", F.lit(True)))
    return (agg.join(good, "sub_region_id", "left")
            .withColumn("has_lookup", F.coalesce("has_lookup", F.lit(False))))


def client_location_drift(lines: DataFrame) -> DataFrame:
    """Per client over all dates: how far its readable locations wander from the usual one."""
    parts = coordinate_parts("order_coordinates")
    ok = lines.where(coordinate_status("order_coordinates") == "ok").select(
        "client_id", F.get(parts, 0).cast("double").alias("lat"),
        F.get(parts, 1).cast("double").alias("lon"))
    per_point = ok.groupBy("client_id", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    usual = (per_point.groupBy("client_id")
             .agg(F.count(F.lit(1)).alias("points"), F.sum("n").alias("lines"),
                  F.min(F.struct((-F.col("n")).alias("k"), "lat", "lon")).alias("_u"))
             .select("client_id", "points", "lines",
                     F.col("_u.lat").alias("usual_latitude"),
                     F.col("_u.lon").alias("usual_longitude")))
    drift = (per_point.join(usual, "client_id")
             .groupBy("client_id", "points", "usual_latitude", "usual_longitude", "lines")
             .agg(F.max(haversine_km("usual_latitude", "usual_longitude", "lat", "lon") * 1000.0)
                  .alias("drift_m")))
    return drift.select("client_id", "points", "usual_latitude", "usual_longitude", "drift_m",
                        "lines")


def late_flag(created_at="created_at", delivery_date="delivery_date", cutoff_hours: float = 0):
    """True when the line arrived at or after its cut-off (00:00 of the delivery day)."""
    cut = day_start(delivery_date)
    if cutoff_hours:
        cut = cut - F.make_interval(secs=F.lit(float(cutoff_hours) * 3600.0))
    return F.col(created_at) >= cut


def late_order_lines(lines: DataFrame) -> DataFrame:
    """Lines that arrived after their delivery day began, with whole minutes late."""
    start = day_start("delivery_date")
    # an interval of local times, so that a clock change does not count
    minutes = (F.col("created_at") - start).cast("interval minute")
    return (lines.where(late_flag())
            .select(*PLAN, "client_id", "order_id", "product_id", "created_at",
                    minutes.cast("long").alias("minutes_late")))


def late_plans(lines: DataFrame, cutoff_hours: float = 0) -> DataFrame:
    """Plans that received lines at or after their cut-off."""
    late = late_flag(cutoff_hours=cutoff_hours)
    per_order = (lines.groupBy(*PLAN, "order_id")
                 .agg(F.count(F.lit(1)).alias("n"), _count_if(late).alias("late_n"),
                      F.min(F.when(late, F.col("created_at"))).alias("first_late_at"),
                      F.max(F.when(late, F.col("created_at"))).alias("last_late_at")))
    return (per_order.groupBy(*PLAN)
            .agg(F.sum("late_n").alias("late_lines"),
                 _count_if(F.col("late_n") > 0).alias("late_orders"),
                 F.min("first_late_at").alias("first_late_at"),
                 F.max("last_late_at").alias("last_late_at"),
                 F.sum("n").alias("total_lines"))
            .where(F.col("late_lines") > 0))


def next_day_plan_keys(lines: DataFrame, as_of=None) -> DataFrame:
    """Plans to build for the day after ``as_of``, with their text and folder keys.

    Without ``as_of`` the run date is the day before the latest delivery date
    in the input, found by a one-row aggregate joined back (no collect).
    """
    if as_of is not None:
        target = lines.sparkSession.range(1).select(
            next_delivery_date(as_of).alias("delivery_date"))
    else:
        target = lines.agg(F.max("delivery_date").alias("delivery_date"))
    return (lines.join(target, "delivery_date", "left_semi")
            .groupBy("delivery_date", "depot_id").agg(F.count(F.lit(1)).alias("lines"))
            .select("delivery_date", "depot_id",
                    F.date_format("delivery_date", "yyyy-MM-dd").alias("date_text"),
                    F.date_format("delivery_date", "yyyyMMdd").alias("folder_key"), "lines"))
