"""Plan-level views that size and encode a planning problem."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow import PLAN
from depotflow.functions.dates import week_start
from depotflow.operators.numbering import numbered_by_area


def dense_codes(routable: DataFrame) -> DataFrame:
    """0-based codes per plan, in (region, area, order) order.

    Orders are numbered by position; clients, areas and regions by the
    position of their first order.
    """
    codes = numbered_by_area(routable.select(*PLAN, "region_id", "sub_region_id", "order_id", "client_id"),
                             "order_id", "order_code")
    first = codes.groupBy(*PLAN, "client_id").agg(
        F.min(F.struct("order_code", "region_id", "sub_region_id")).alias("first")).select(*PLAN, "client_id", "first.*")
    clients = numbered_by_area(first, "order_code", "client_code").select(*PLAN, "client_id", "client_code")
    places = codes.groupBy(*PLAN, "region_id", "sub_region_id").agg(F.min("order_code").alias("first"))
    for key, name in (("sub_region_id", "area_code"), ("region_id", "region_code")):
        places = places.withColumn("_first", F.min("first").over(Window.partitionBy(*PLAN, key))).withColumn(
            name, (F.dense_rank().over(Window.partitionBy(*PLAN).orderBy("_first")) - 1).cast("int"))
    return (codes.join(clients, PLAN + ["client_id"])
            .join(places.drop("first", "_first"), PLAN + ["region_id", "sub_region_id"])
            .select(*PLAN, "order_id", "order_code", "client_code", "area_code", "region_code"))


def problem_profile(orders: DataFrame, split: DataFrame, fleet: DataFrame,
                    area_dist: DataFrame) -> DataFrame:
    """Per plan: size of the packing and routing problems."""
    ded = split.where("is_dedicated").select(*PLAN, "client_id")
    routable = (orders.join(ded, PLAN + ["client_id"], "left_anti")
                .groupBy(*PLAN).agg(F.count(F.lit(1)).alias("routable_orders")))
    clients = (split.groupBy(*PLAN)
               .agg(F.count(F.when(F.col("is_dedicated"), 1)).alias("dedicated_clients"),
                    F.count(F.when(~F.col("is_dedicated"), 1)).alias("routable_clients")))
    reloads = (fleet.where(F.col("vehicle_class").isin("van", "tricycle"))
               .groupBy(*PLAN).agg(F.sum("vehicle_count").cast("long").alias("_reloads")))
    far = area_dist.groupBy(*PLAN).agg(F.max("km").alias("max_area_km"))
    return (clients.join(routable, PLAN, "left").join(reloads, PLAN, "left")
            .join(far, PLAN, "left")
            .select(*PLAN, F.coalesce("routable_orders", F.lit(0)).cast("long")
                    .alias("routable_orders"),
                    "dedicated_clients", "routable_clients",
                    (1 + F.coalesce("_reloads", F.lit(0)) + F.col("routable_clients"))
                    .cast("long").alias("node_count"),
                    F.coalesce("max_area_km", F.lit(0.0)).alias("max_area_km")))


def dedicated_demand_trend(split: DataFrame) -> DataFrame:
    """Weekly per depot: dedicated clients and their share of the floored weight."""
    ded = F.col("is_dedicated")
    per_plan = (split.groupBy(*PLAN)
                .agg(F.count(F.when(ded, 1)).alias("ded_clients"),
                     F.coalesce(F.sum(F.when(ded, F.col("client_weight"))), F.lit(0.0))
                     .alias("ded_w"),
                     F.sum("client_weight").alias("tot_w")))
    return (per_plan.withColumn("week_start", week_start("delivery_date"))
            .groupBy("depot_id", "week_start")
            .agg(F.count(F.lit(1)).alias("plans"),
                 F.sum("ded_clients").alias("dedicated_client_days"),
                 F.sum("ded_w").alias("dedicated_weight"),
                 F.sum("tot_w").alias("total_weight"))
            .withColumn("dedicated_share",
                        F.when(F.col("total_weight") != 0,
                               F.col("dedicated_weight") / F.col("total_weight"))))
