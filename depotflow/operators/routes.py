"""Operators over routes.

A route table (``visits``) has one row per client visit:
``delivery_date, depot_id, vehicle_id, run_number, seq, client_id`` where
``seq`` is 1-based within the run. Run 1 starts at the depot; a run 2 starts
after a reload at the depot. The final return to the depot is free.

Every window here is partitioned by (plan, vehicle) and so spans at most two
runs of one vehicle, a size bounded by the vehicle's stop limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow import PLAN
from depotflow.functions.geo import haversine_km
from depotflow.operators.distances import DEPOT_RELOAD_PENALTY

VALUE_LIMIT = 1_000_000
VEHICLE = PLAN + ["vehicle_id"]


def vehicle_sequence(visits: DataFrame) -> DataFrame:
    """Visits of each vehicle in driving order: depot, run-1 clients, reload, run-2 clients.

    ``seq`` is 0 at the depot; ``run_number`` is 1 plus the reloads at or before
    the visit, so the reload itself starts run 2.
    """
    w = Window.partitionBy(*VEHICLE).orderBy("run_number", "seq")
    clients = visits.select(*VEHICLE, "run_number", "seq", "client_id")
    has_two = (clients.groupBy(*VEHICLE)
               .agg(F.count(F.when(F.col("run_number") == 1, 1)).alias("_n1"),
                    F.max("run_number").alias("_maxrun")))
    ordered = (clients.withColumn("_pos", F.row_number().over(w))
               .join(has_two, VEHICLE)
               .withColumn("_shift", F.when(F.col("run_number") > 1, 1).otherwise(0)))
    client_rows = ordered.select(*VEHICLE, (F.col("_pos") + F.col("_shift")).alias("seq"),
                                 F.lit("client").alias("kind"), "client_id")
    depot_rows = has_two.select(*VEHICLE, F.lit(0).alias("seq"), F.lit("depot").alias("kind"),
                                F.lit(None).cast("long").alias("client_id"))
    reload_rows = (has_two.where(F.col("_maxrun") > 1)
                   .select(*VEHICLE, (F.col("_n1") + 1).cast("int").alias("seq"),
                           F.lit("reload").alias("kind"),
                           F.lit(None).cast("long").alias("client_id")))
    seq = depot_rows.unionByName(reload_rows).unionByName(client_rows)
    wr = (Window.partitionBy(*VEHICLE).orderBy("seq")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return seq.withColumn(
        "run_number",
        (1 + F.sum(F.when(F.col("kind") == "reload", 1).otherwise(0)).over(wr)).cast("int")
    ).withColumn("seq", F.col("seq").cast("int"))


def split_runs(visits: DataFrame) -> DataFrame:
    return vehicle_sequence(visits).select(*VEHICLE, "seq", "kind", "client_id", "run_number")


def running_totals(visits: DataFrame, stops: DataFrame) -> DataFrame:
    """Load and stops carried before each stop (reset at a reload); value over the vehicle."""
    df = visits.join(stops.select(*PLAN, "client_id", "demand_g", "value_total"),
                     PLAN + ["client_id"], "left")
    before = (Window.partitionBy(*VEHICLE, "run_number").orderBy("seq")
              .rowsBetween(Window.unboundedPreceding, -1))
    through = (Window.partitionBy(*VEHICLE).orderBy("run_number", "seq")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.select(
        *VEHICLE, "run_number", "client_id",
        F.coalesce(F.sum("demand_g").over(before), F.lit(0)).cast("long").alias("weight_before_g"),
        F.count("client_id").over(before).cast("int").alias("stops_before"),
        F.coalesce(F.sum("value_total").over(through), F.lit(0)).cast("long")
        .alias("value_through"))


def _points(stops: DataFrame, depots: DataFrame):
    pts = stops.select(*PLAN, "client_id", F.col("stop_latitude").alias("_lat"),
                       F.col("stop_longitude").alias("_lon"))
    dep = depots.select("depot_id", F.col("latitude").alias("_dlat"),
                        F.col("longitude").alias("_dlon"))
    return pts, dep


def route_legs(visits: DataFrame, stops: DataFrame, depots: DataFrame,
               distance_fn=None) -> DataFrame:
    """Consecutive visits as legs, with metres and routing cost.

    The last leg of each vehicle is the free return from its last client to
    the depot (``from_kind`` client, ``to_kind`` depot, cost 0). Metres are
    great-circle between stop points, truncated, unless ``distance_fn`` maps
    the legs table (with ``from_node``/``to_node`` points) to another metric.
    """
    seq = vehicle_sequence(visits)
    last = seq.groupBy(*VEHICLE).agg(F.max("seq").alias("_last"))
    ret = last.select(*VEHICLE, (F.col("_last") + 1).cast("int").alias("seq"),
                      F.lit("depot").alias("kind"), F.lit(None).cast("long").alias("client_id"),
                      F.lit(None).cast("int").alias("run_number"))
    nodes = seq.unionByName(ret)
    pts, dep = _points(stops, depots)
    nodes = (nodes.join(pts, PLAN + ["client_id"], "left").join(dep, "depot_id", "left")
             .withColumn("lat", F.when(F.col("kind") == "client", F.col("_lat"))
                         .otherwise(F.col("_dlat")))
             .withColumn("lon", F.when(F.col("kind") == "client", F.col("_lon"))
                         .otherwise(F.col("_dlon"))))
    w = Window.partitionBy(*VEHICLE).orderBy("seq")
    legs = nodes.select(
        *VEHICLE, "seq", "run_number",
        F.col("kind").alias("from_kind"), F.col("client_id").alias("from_client"),
        F.col("lat").alias("from_lat"), F.col("lon").alias("from_lon"),
        F.lead("kind").over(w).alias("to_kind"), F.lead("client_id").over(w).alias("to_client"),
        F.lead("lat").over(w).alias("to_lat"), F.lead("lon").over(w).alias("to_lon"),
        F.lead("seq").over(w).alias("_next"))
    legs = legs.where(F.col("_next").isNotNull()).join(last, VEHICLE)
    metres = (haversine_km("from_lat", "from_lon", "to_lat", "to_lon") * 1000.0).cast("long")
    legs = legs.withColumn("distance_m", metres)
    if distance_fn is not None:
        legs = distance_fn(legs)
    is_return = F.col("_next") > F.col("_last")
    cost = (F.when(is_return, F.lit(0))
            .when(F.col("from_kind").isin("depot", "reload") & F.col("to_kind").isin("depot", "reload"),
                  F.lit(DEPOT_RELOAD_PENALTY))
            .otherwise(F.col("distance_m")))
    return legs.select(
        *VEHICLE, (F.col("seq") + 1).cast("int").alias("leg_no"), "from_kind", "from_client",
        "to_kind", "to_client", "distance_m", cost.cast("long").alias("cost"),
        is_return.alias("is_return"), F.col("run_number").alias("run_number"))


def route_summary(visits: DataFrame, legs: DataFrame, stops: DataFrame) -> DataFrame:
    """Per vehicle run: metres (no final return), load, value, stops, second-leg stops."""
    dist = (legs.where(~F.col("is_return"))
            .groupBy(*VEHICLE, "run_number").agg(F.sum("distance_m").alias("distance_m")))
    load = (visits.join(stops.select(*PLAN, "client_id", "demand_g", "value_total", "second_leg"),
                        PLAN + ["client_id"], "left")
            .groupBy(*VEHICLE, "run_number")
            .agg((F.coalesce(F.sum("demand_g"), F.lit(0)) / 1000.0).alias("load_kg"),
                 F.coalesce(F.sum("value_total"), F.lit(0)).cast("long").alias("value"),
                 F.count(F.lit(1)).alias("stops"),
                 F.count(F.when(F.col("second_leg") == 1, 1)).alias("second_leg_stops")))
    return (load.join(dist, VEHICLE + ["run_number"], "left")
            .select(*VEHICLE, F.col("run_number").cast("int"),
                    F.coalesce("distance_m", F.lit(0)).cast("long").alias("distance_m"),
                    "load_kg", "value", "stops", "second_leg_stops"))


def fleet_summary(summary: DataFrame) -> DataFrame:
    """route_summary totals per run, per vehicle and per plan, with vehicles used."""
    measures = ["distance_m", "load_kg", "value", "stops", "second_leg_stops"]

    def level(keys, name):
        df = summary.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures],
                                        F.countDistinct("vehicle_id").alias("vehicles_used"))
        for k in ("vehicle_id", "run_number"):
            if k not in keys:
                df = df.withColumn(k, F.lit(None).cast("int"))
        return df.withColumn("level", F.lit(name))

    cols = PLAN + ["level", "vehicle_id", "run_number"] + measures + ["vehicles_used"]
    return (level(PLAN, "plan").select(*cols)
            .unionByName(level(VEHICLE, "vehicle").select(*cols))
            .unionByName(level(VEHICLE + ["run_number"], "run").select(*cols))
            .withColumn("distance_m", F.col("distance_m").cast("long"))
            .withColumn("value", F.col("value").cast("long")))


def route_lists(visits: DataFrame, stops: DataFrame) -> DataFrame:
    """Per used vehicle: ordered stop kinds, client ids and area names with depot markers."""
    seq = vehicle_sequence(visits)
    last = seq.groupBy(*VEHICLE).agg(F.max("seq").alias("_last"))
    end = last.select(*VEHICLE, (F.col("_last") + 1).cast("int").alias("seq"),
                      F.lit("depot").alias("kind"), F.lit(None).cast("long").alias("client_id"),
                      F.lit(None).cast("int").alias("run_number"))
    names = stops.select(*PLAN, "client_id", "area_name")
    df = (seq.unionByName(end).join(names, PLAN + ["client_id"], "left")
          .withColumn("kind", F.when(F.col("kind") == "reload", "depot").otherwise(F.col("kind"))))
    agg = (df.groupBy(*VEHICLE)
           .agg(F.sort_array(F.collect_list(F.struct("seq", "kind", "client_id", "area_name")))
                .alias("_v")))
    return agg.select(*VEHICLE, F.col("_v.kind").alias("kinds"),
                      F.col("_v.client_id").alias("client_ids"),
                      F.col("_v.area_name").alias("area_names"))


def second_run_clients(visits: DataFrame) -> DataFrame:
    """Clients served after the reload, in visit order (seq 1-based within run 2)."""
    w = Window.partitionBy(*VEHICLE).orderBy("seq")
    return (visits.where(F.col("run_number") == 2)
            .select(*VEHICLE, "client_id", F.row_number().over(w).cast("int").alias("seq")))


def route_cost(legs: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per plan: metres driven (no final return), vehicles used, arc costs plus fixed costs."""
    per_vehicle = (legs.groupBy(*VEHICLE)
                   .agg(F.sum(F.when(~F.col("is_return"), F.col("distance_m"))).alias("m"),
                        F.sum("cost").alias("c"))
                   .join(vehicles.select(*VEHICLE, "fixed_cost"), VEHICLE, "left"))
    return (per_vehicle.groupBy(*PLAN)
            .agg(F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("distance_m"),
                 F.count(F.lit(1)).alias("vehicles_used"),
                 (F.coalesce(F.sum("c"), F.lit(0))
                  + F.coalesce(F.sum("fixed_cost"), F.lit(0.0))).cast("double").alias("cost")))


def audit_routes(visits: DataFrame, stops: DataFrame, vehicles: DataFrame,
                 value_limit: int = VALUE_LIMIT) -> DataFrame:
    """One row per breach of the routing rules V1-V4 and V6.

    ``vehicles`` carries per (plan, vehicle_id) the class limits max_weight,
    max_orders and max_runs.
    """
    cols = PLAN + ["rule", "vehicle_id", "run_number", "client_id", "measured", "limit"]

    def shape(df, rule, vehicle=None, run=None, client=None, measured=None, limit=None):
        return df.select(
            *PLAN, F.lit(rule).alias("rule"),
            (vehicle if vehicle is not None else F.lit(None)).cast("int").alias("vehicle_id"),
            (run if run is not None else F.lit(None)).cast("int").alias("run_number"),
            (client if client is not None else F.lit(None)).cast("long").alias("client_id"),
            measured.cast("double").alias("measured"), limit.cast("double").alias("limit"))

    counts = visits.groupBy(*PLAN, "client_id").agg(F.count(F.lit(1)).alias("n"))
    v1 = (stops.select(*PLAN, "client_id").join(counts, PLAN + ["client_id"], "full_outer")
          .withColumn("n", F.coalesce("n", F.lit(0))).where(F.col("n") != 1))
    v1 = shape(v1, "V1", client=F.col("client_id"), measured=F.col("n"), limit=F.lit(1))

    lim = vehicles.select(*VEHICLE, "max_weight", "max_orders", "max_runs")
    df = visits.join(stops.select(*PLAN, "client_id", "demand_g", "value_total"),
                     PLAN + ["client_id"], "left")
    runs = (df.groupBy(*VEHICLE, "run_number")
            .agg(F.coalesce(F.sum("demand_g"), F.lit(0)).alias("g"),
                 F.count(F.lit(1)).alias("clients"),
                 F.coalesce(F.sum("value_total"), F.lit(0)).alias("v"))
            .join(lim, VEHICLE, "left"))
    v2 = runs.where(F.col("g") > F.col("max_weight") * 1000)
    v2 = shape(v2, "V2", F.col("vehicle_id"), F.col("run_number"), measured=F.col("g"),
               limit=F.col("max_weight") * 1000)
    v3 = runs.where(F.col("clients") > F.col("max_orders"))
    v3 = shape(v3, "V3", F.col("vehicle_id"), F.col("run_number"), measured=F.col("clients"),
               limit=F.col("max_orders"))
    per_vehicle = (runs.groupBy(*VEHICLE)
                   .agg(F.sum("v").alias("v"), F.countDistinct("run_number").alias("runs"),
                        F.max("max_runs").alias("max_runs")))
    v4 = per_vehicle.where(F.col("v") > value_limit)
    v4 = shape(v4, "V4", F.col("vehicle_id"), measured=F.col("v"), limit=F.lit(value_limit))
    v6 = per_vehicle.where(F.col("runs") > F.coalesce(F.col("max_runs"), F.lit(0)))
    v6 = shape(v6, "V6", F.col("vehicle_id"), measured=F.col("runs"), limit=F.col("max_runs"))
    out = v1.unionByName(v2).unionByName(v3).unionByName(v4).unionByName(v6)
    return out.select(*cols)
