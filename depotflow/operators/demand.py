"""Demand roll-ups: lines to orders, orders to clients, and the dedicated split.

All roll-ups are ``groupBy`` aggregations, so Spark combines partial sums on
the map side before the shuffle; one very large client (a wholesaler with a
tenth of all lines) costs one pre-aggregated row per map task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow import PLAN
from depotflow.functions.fixed import floored_weight
from depotflow.functions.geo import haversine_km

# Exact types for sums that are truncated afterwards, so the result does not
# depend on the order in which partitions are added.
EXACT_WEIGHT = "decimal(30,9)"
EXACT_VALUE = "decimal(30,6)"

ORDER_COLUMNS = PLAN + ["order_id", "client_id", "region_id", "sub_region_id", "order_weight",
                        "order_value", "second_leg", "restricted", "line_count"]


def _exact_sum(weight):
    """Sum of weights that is the same in whatever order rows are added."""
    return F.sum(F.col(weight).cast(EXACT_WEIGHT) if isinstance(weight, str)
                 else weight.cast(EXACT_WEIGHT)).cast("double")


def flag_restricted(df: DataFrame, restricted_areas: DataFrame,
                    name: str = "restricted") -> DataFrame:
    """Add ``name`` = 1 if the row's sub_region_id is a restricted area, else 0."""
    areas = (restricted_areas.select("sub_region_id").distinct()
             .withColumn(name, F.lit(1)))
    return (df.join(areas, "sub_region_id", "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0))))


def roll_up_orders(lines: DataFrame, restricted_areas: DataFrame) -> DataFrame:
    """One row per (plan, order) with floored weight, value and flags.

    A line weight of exactly 0 counts as 0.1; null weights are skipped and an
    order whose weights are all null weighs 0.
    """
    df = flag_restricted(lines, restricted_areas)
    return (df.groupBy(*PLAN, "order_id")
            .agg(F.min("client_id").alias("client_id"),
                 F.min("region_id").alias("region_id"),
                 F.min("sub_region_id").alias("sub_region_id"),
                 F.coalesce(_exact_sum(floored_weight("product_weight")), F.lit(0.0))
                 .alias("order_weight"),
                 F.coalesce(F.sum("product_value"), F.lit(0.0)).alias("order_value"),
                 F.max(F.when(F.col("delivery_period") == 2, 1).otherwise(0)).alias("second_leg"),
                 F.max("restricted").alias("restricted"),
                 F.count(F.lit(1)).alias("line_count"))
            .select(*ORDER_COLUMNS))


def client_weights(orders: DataFrame) -> DataFrame:
    """Per plan and client: floored weight, value, restricted flag and orders."""
    return (orders.groupBy(*PLAN, "client_id")
            .agg(_exact_sum("order_weight").alias("client_weight"),
                 F.sum("order_value").alias("client_value"),
                 F.max("restricted").alias("restricted"),
                 F.count(F.lit(1)).alias("orders")))


def plan_weight_limits(fleet: DataFrame) -> DataFrame:
    """Per plan: the van and tricycle weight limits that decide dedicated clients."""
    return (fleet.groupBy(*PLAN)
            .agg(F.max(F.when(F.col("vehicle_class") == "van", F.col("max_weight")))
                 .alias("van_limit"),
                 F.max(F.when(F.col("vehicle_class") == "tricycle", F.col("max_weight")))
                 .alias("tricycle_limit")))


def mark_dedicated(clients: DataFrame, fleet: DataFrame) -> DataFrame:
    """Add ``is_dedicated`` to per-client rows that carry client_weight and restricted.

    A client needs its own vehicle when it outweighs a van, or when it lies in a
    restricted area and weighs strictly between the tricycle and van limits.
    A restricted client of exactly the van limit is not dedicated.
    """
    limits = plan_weight_limits(fleet)
    w = F.col("client_weight")
    dedicated = ((w > F.col("van_limit"))
                 | ((F.col("restricted") == 1) & (w > F.col("tricycle_limit"))
                    & (w < F.col("van_limit"))))
    return (clients.join(limits, PLAN, "left")
            .withColumn("is_dedicated", F.coalesce(dedicated, F.lit(False)))
            .drop("van_limit", "tricycle_limit"))


def client_split(orders: DataFrame, fleet: DataFrame) -> DataFrame:
    """client_weights with the ``is_dedicated`` flag."""
    return mark_dedicated(client_weights(orders), fleet)


def dedicated_orders(orders: DataFrame, split: DataFrame) -> DataFrame:
    """Orders of clients that get a vehicle of their own."""
    keys = split.where("is_dedicated").select(*PLAN, "client_id")
    return orders.join(keys, PLAN + ["client_id"], "left_semi").select(*ORDER_COLUMNS)


def routable_orders(orders: DataFrame, split: DataFrame) -> DataFrame:
    """All orders of clients that are not dedicated."""
    keys = split.where("is_dedicated").select(*PLAN, "client_id")
    return orders.join(keys, PLAN + ["client_id"], "left_anti").select(*ORDER_COLUMNS)


def client_points(repaired: DataFrame) -> DataFrame:
    """Per plan and client: per-axis maximum of the repaired order point, and lines."""
    return (repaired.groupBy(*PLAN, "client_id")
            .agg(F.max("order_latitude").alias("client_latitude"),
                 F.max("order_longitude").alias("client_longitude"),
                 F.count(F.lit(1)).alias("lines")))


def with_depot_km(df: DataFrame, depots: DataFrame, lat: str = "client_latitude",
                  lon: str = "client_longitude") -> DataFrame:
    depot = depots.select("depot_id", F.col("latitude").alias("_dlat"),
                          F.col("longitude").alias("_dlon"))
    return (df.join(depot, "depot_id", "left")
            .withColumn("depot_km", haversine_km("_dlat", "_dlon", lat, lon))
            .drop("_dlat", "_dlon"))


def client_depot_distances(repaired: DataFrame, depots: DataFrame) -> DataFrame:
    pts = client_points(repaired)
    return with_depot_km(pts, depots).select(
        *PLAN, "client_id", "client_latitude", "client_longitude", "depot_km", "lines")


def dedicated_client_slice(orders: DataFrame, repaired: DataFrame, fleet: DataFrame,
                           depots: DataFrame, split: DataFrame | None = None) -> DataFrame:
    """Clients that need a vehicle of their own, with weight, orders and depot distance.

    ``split`` is the clients' split if it has been made already.
    """
    split = (client_split(orders, fleet) if split is None else split).where("is_dedicated")
    pts = client_points(repaired).drop("lines")
    return (with_depot_km(split.join(pts, PLAN + ["client_id"], "left"), depots)
            .select(*PLAN, "client_id", "client_weight", "restricted",
                    F.col("orders").alias("order_count"), "client_latitude",
                    "client_longitude", "depot_km"))


def attach_client_points(orders: DataFrame, repaired: DataFrame) -> DataFrame:
    pts = client_points(repaired).drop("lines")
    return (orders.join(pts, PLAN + ["client_id"], "left")
            .select(*PLAN, "order_id", "client_id", "client_latitude", "client_longitude"))


def client_stops(repaired: DataFrame, restricted_areas: DataFrame, split: DataFrame) -> DataFrame:
    """One routing stop per routable client and plan.

    Two-level aggregation: first per (client, region, area) and spelling of their
    names, which also pre-aggregates the lines of very large clients, then per client,
    where the least (region, area) pair and its least non-null names are chosen by a
    ``min`` over structs. Lines are grouped by the names, as a least text per group
    would make Spark sort all lines.
    """
    df = flag_restricted(repaired, restricted_areas)
    area = ["region_id", "sub_region_id"]
    per_area = (df.groupBy(*PLAN, "client_id", *area, "region_name", "sub_region_name")
                .agg(F.sum(F.col("product_weight").cast(EXACT_WEIGHT)).alias("w"),
                     F.sum(F.col("product_value").cast(EXACT_VALUE)).alias("v"),
                     F.max("second_leg").alias("second_leg"),
                     F.max("restricted").alias("restricted"),
                     F.max("order_latitude").alias("lat"),
                     F.max("order_longitude").alias("lon")))
    # nulls come first in a struct, so a missing name is put behind the others of its area
    least = lambda name: F.min(F.struct(*area, F.col(name).isNull().alias("unnamed"), name))
    per_client = (per_area.groupBy(*PLAN, "client_id")
                  .agg(F.sum("w").alias("w"), F.sum("v").alias("v"),
                       F.max("second_leg").alias("second_leg"),
                       F.max("restricted").alias("restricted"),
                       least("region_name").alias("region"), least("sub_region_name").alias("area"),
                       F.max("lat").alias("stop_latitude"),
                       F.max("lon").alias("stop_longitude")))
    dedicated = split.where("is_dedicated").select(*PLAN, "client_id")
    return (per_client.join(dedicated, PLAN + ["client_id"], "left_anti")
            .select(*PLAN, "client_id",
                    F.coalesce(F.col("w") * 1000, F.lit(0)).cast("long").alias("demand_g"),
                    F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("value_total"),
                    F.col("second_leg").cast("int"), F.col("restricted").cast("int"),
                    F.col("area.region_id").alias("region_id"),
                    F.col("area.sub_region_id").alias("sub_region_id"),
                    F.col("region.region_name").alias("region_name"),
                    F.col("area.sub_region_name").alias("area_name"),
                    "stop_latitude", "stop_longitude",
                    F.lit(1).alias("stop_count")))


def area_points(repaired: DataFrame) -> DataFrame:
    """One point per plan and area: per-axis maximum of the repaired area points."""
    return (repaired.groupBy(*PLAN, "sub_region_id")
            .agg(F.min("region_id").alias("region_id"),
                 F.max("area_latitude").alias("area_latitude"),
                 F.max("area_longitude").alias("area_longitude")))
