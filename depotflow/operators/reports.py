"""Dispatch outputs: run numbering, driver labels, plan lines, run sheets,
order manifests, map features and reconciliation.

``client_runs`` has one row per (plan, client_id) that is served: its
``run_id``, ``run_number``, ``vehicle_id`` (null for a dedicated run),
``is_dedicated`` and, for routed clients, its ``seq`` in the run.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow import PLAN
from depotflow.functions.geo import haversine_km
from depotflow.functions.labels import driver_label

RUN = PLAN + ["run_id"]

# Map colours for used vehicles, cycled in vehicle order.
DEFAULT_PALETTE = ["red", "blue", "gray", "darkred", "lightred", "orange", "green", "darkgreen",
                   "lightgreen", "darkblue", "lightblue", "purple", "darkpurple", "pink",
                   "cadetblue", "lightgray", "black"]

PLAN_LINE_COLUMNS = PLAN + [
    "order_id", "order_number", "client_id", "product_id", "product_quantity", "product_weight",
    "product_value", "order_weight", "order_value", "run_id", "run_number", "driver_label",
    "is_dedicated", "product_number", "product_name", "category", "brand",
    "case_content_description"]


def routed_run_ids(visits: DataFrame, vehicle_counts: DataFrame) -> DataFrame:
    """Per routed client: run_id = vehicle_id + V * (run_number - 1), V per plan."""
    return (visits.join(vehicle_counts.select(*PLAN, "V"), PLAN)
            .withColumn("run_id", (F.col("vehicle_id")
                                   + F.col("V") * (F.col("run_number") - 1)).cast("long")))


def number_dedicated(dedicated: DataFrame, offsets: DataFrame, depots: DataFrame) -> DataFrame:
    """One load and one single-stop run per dedicated client, numbered after the routed ones.

    ``offsets`` gives per plan ``next_load`` (loads in use) and ``V`` (vehicles);
    the k-th dedicated client by client_id gets load ``next_load + k`` and run
    ``2V + k``, which no routed run can take. No vehicle limit is checked.
    """
    w = Window.partitionBy(*PLAN).orderBy("client_id")
    dep = depots.select("depot_id", F.col("latitude").alias("_dlat"),
                        F.col("longitude").alias("_dlon"))
    df = (dedicated.join(offsets.select(*PLAN, "next_load", "V"), PLAN, "left")
          .join(dep, "depot_id", "left")
          .withColumn("_k", F.row_number().over(w) - 1))
    metres = (haversine_km("_dlat", "_dlon", "client_latitude", "client_longitude") * 1000.0)
    return df.select(
        *PLAN, "client_id",
        (F.coalesce("next_load", F.lit(0)) + F.col("_k")).cast("int").alias("load_id"),
        (2 * F.coalesce("V", F.lit(0)) + F.col("_k")).cast("long").alias("run_id"),
        F.lit(1).alias("run_number"),
        F.col("client_weight").alias("weight"), F.col("order_count").alias("orders"),
        metres.cast("long").alias("distance_m"))


def driver_labels(runs: DataFrame, vehicle_counts: DataFrame) -> DataFrame:
    """Driver numbers per plan so a vehicle's second run keeps its first run's driver.

    Runs in use are ranked densely by run_id from 1. A run with V <= run_id < 2V
    is a second run and takes the number of run ``run_id - V`` if that run is
    in use, else its own rank.
    """
    r = (runs.select(*RUN, "run_number").distinct()
         .join(vehicle_counts.select(*PLAN, "V"), PLAN, "left")
         .withColumn("V", F.coalesce("V", F.lit(0)))
         .withColumn("_rank", F.dense_rank().over(Window.partitionBy(*PLAN).orderBy("run_id"))))
    second = (F.col("run_id") >= F.col("V")) & (F.col("run_id") < 2 * F.col("V"))
    first = r.select(*PLAN, F.col("run_id").alias("_first_id"), F.col("_rank").alias("_first_rank"))
    df = (r.withColumn("_second", second)
          .withColumn("_first_id", F.col("run_id") - F.col("V"))
          .join(first, PLAN + ["_first_id"], "left"))
    number = F.when(F.col("_second"), F.coalesce("_first_rank", "_rank")).otherwise(F.col("_rank"))
    return (df.withColumn("driver_number", number.cast("int"))
            .select(*RUN, F.col("run_number").cast("int"),
                    F.when(F.col("_second"), 1).otherwise(0).alias("second_run"),
                    "driver_number", driver_label("driver_number", "run_number")
                    .alias("driver_label")))


def plan_lines(lines: DataFrame, orders: DataFrame, client_runs: DataFrame, labels: DataFrame,
               products: DataFrame) -> DataFrame:
    """Every line of a served client, with order totals, run, driver label and product."""
    o = orders.select(*PLAN, "order_id", "order_weight", "order_value")
    c = client_runs.select(*PLAN, "client_id", "run_id", "is_dedicated")
    lab = labels.select(*RUN, "run_number", "driver_label")
    return (lines.join(o, PLAN + ["order_id"], "inner")
            .join(c, PLAN + ["client_id"], "inner")
            .join(lab, RUN, "left")
            .join(products, "product_id", "left"))


def area_list(lines: DataFrame, keys) -> DataFrame:
    """Distinct non-null area names joined by ',' in order of each name's least order_id."""
    per = (lines.where(F.col("sub_region_name").isNotNull())
           .groupBy(*keys, "sub_region_name").agg(F.min("order_id").alias("_o")))
    return (per.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("_o", "sub_region_name"))).alias("_a"))
            .select(*keys, F.concat_ws(",", F.col("_a.sub_region_name")).alias("area_list")))


def run_footers(wide_lines: DataFrame) -> DataFrame:
    """Per run: weight, value, distinct orders, second-leg orders and the area list."""
    per_order = (wide_lines.groupBy(*RUN, "order_id")
                 .agg(F.sum("product_weight").alias("w"), F.sum("product_value").alias("v"),
                      F.max(F.when(F.col("delivery_period") == 2, 1).otherwise(0)).alias("sl")))
    totals = (per_order.groupBy(*RUN)
              .agg(F.sum("w").alias("weight"), F.sum("v").alias("value"),
                   F.count(F.lit(1)).alias("order_count"),
                   F.sum("sl").cast("long").alias("second_leg_orders")))
    return (totals.join(area_list(wide_lines, RUN), RUN, "left")
            .select(*RUN, "weight", "value", "order_count", "second_leg_orders", "area_list"))


def run_sheets(wide_lines: DataFrame) -> DataFrame:
    """Run sheet rows: one per line, then 'total', 'areas' and 'second_legs' footers."""
    wide_lines = wide_lines.drop("order_count")
    foot = run_footers(wide_lines)
    label = wide_lines.select(*RUN, "driver_label").distinct()
    head = foot.join(label, RUN, "left")
    null_s, null_d, null_l = (F.lit(None).cast("string"), F.lit(None).cast("double"),
                              F.lit(None).cast("long"))
    line_rows = (wide_lines.join(foot.select(*RUN, "order_count"), RUN, "left")
                 .select(*RUN, F.lit("line").alias("row_kind"), "product_name",
                         "case_content_description", "product_quantity", "product_value",
                         "product_weight", null_s.alias("area_list"), null_l.alias("count"),
                         "driver_label", "order_count"))
    total = head.select(*RUN, F.lit("total").alias("row_kind"), null_s.alias("product_name"),
                        null_s.alias("case_content_description"),
                        null_d.alias("product_quantity"), F.col("value").alias("product_value"),
                        F.col("weight").alias("product_weight"), null_s.alias("area_list"),
                        null_l.alias("count"), "driver_label", "order_count")
    areas = head.select(*RUN, F.lit("areas").alias("row_kind"), null_s.alias("product_name"),
                        null_s.alias("case_content_description"),
                        null_d.alias("product_quantity"), null_d.alias("product_value"),
                        null_d.alias("product_weight"), "area_list", null_l.alias("count"),
                        "driver_label", "order_count")
    legs = head.select(*RUN, F.lit("second_legs").alias("row_kind"), null_s.alias("product_name"),
                       null_s.alias("case_content_description"),
                       null_d.alias("product_quantity"), null_d.alias("product_value"),
                       null_d.alias("product_weight"), null_s.alias("area_list"),
                       F.col("second_leg_orders").alias("count"), "driver_label", "order_count")
    return line_rows.unionByName(total).unionByName(areas).unionByName(legs)


def sheet_order() -> Column:
    """Where a row stands on its run sheet: lines first, then total, areas and second legs."""
    kinds = F.array(*[F.lit(k) for k in ("line", "total", "areas", "second_legs")])
    return F.array_position(kinds, F.col("row_kind"))


def order_manifests(wide_lines: DataFrame, client_runs: DataFrame) -> DataFrame:
    """Per run: its distinct orders in delivery order (client's place, then order_id)."""
    seq = client_runs.select(*PLAN, "client_id", "run_id", "seq")
    orders = (wide_lines.select(*RUN, "client_id", "order_id", "order_number").distinct()
              .join(seq, PLAN + ["client_id", "run_id"], "left")
              .groupBy(*RUN, "order_id", "order_number").agg(F.min("seq").alias("seq")))
    w = Window.partitionBy(*RUN).orderBy("seq", "order_id", "order_number")
    return orders.select(*RUN, F.row_number().over(w).cast("int").alias("position"), "order_id",
                         "order_number")


def run_map_lines(client_runs: DataFrame, points: DataFrame, depots: DataFrame) -> DataFrame:
    """Per run, ``coordinates``: [longitude, latitude] of the depot and of its clients in visit order.

    ``points`` gives (plan, client_id, latitude, longitude).
    """
    stops = (client_runs.select(*RUN, "client_id", "seq").join(points, PLAN + ["client_id"], "left")
             .groupBy(*RUN).agg(F.array_sort(F.collect_list(F.struct(
                 "seq", "client_id", F.array("longitude", "latitude").alias("at")))).alias("stops")))
    start = depots.select("depot_id", F.array(F.array("longitude", "latitude")).alias("start"))
    return stops.join(start, "depot_id").select(*RUN, F.concat("start", F.col("stops.at")).alias("coordinates"))


def as_geojson(features: DataFrame) -> DataFrame:
    """Map features of :func:`route_geojson` per plan as GeoJSON texts, in the column ``feature``."""
    shape = lambda kind, at: F.to_json(F.struct(
        F.lit("Feature").alias("type"), F.struct("kind", "vehicle_number", "client_id", "area_name").alias("properties"),
        F.struct(F.lit(kind).alias("type"), at.alias("coordinates")).alias("geometry")))
    return features.select(*PLAN, F.when(F.col("kind") == "route", shape("LineString", F.col("coordinates")))
                           .otherwise(shape("Point", F.get("coordinates", F.lit(0)))).alias("feature"))


PAPERS = ["run_sheet", "order_manifest", "map_line"]


def run_papers(wide_lines: DataFrame, client_runs: DataFrame, points: DataFrame, depots: DataFrame) -> DataFrame:
    """All papers that drivers get, dedicated runs included, as rows of one table.

    ``paper`` says which of ``PAPERS`` a row belongs to and ``position`` where it stands on it.
    Run sheets have the columns of :func:`run_sheets`, manifests ``order_id`` and
    ``order_number``, and map lines a GeoJSON ``feature``.
    """
    line = F.struct(F.lit("LineString").alias("type"), "coordinates")
    maps = run_map_lines(client_runs, points, depots).select(*RUN, F.lit(1).alias("position"), F.to_json(F.struct(
        F.lit("Feature").alias("type"), F.struct("run_id").alias("properties"), line.alias("geometry"))).alias("feature"))
    sheets = run_sheets(wide_lines).withColumn("position", sheet_order().cast("int"))
    papers = [sheets, order_manifests(wide_lines, client_runs), maps]
    named = [df.withColumn("paper", F.lit(name)) for name, df in zip(PAPERS, papers)]
    return named[0].unionByName(named[1], allowMissingColumns=True).unionByName(named[2], allowMissingColumns=True)


def dispatch_pack(papers: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per run with what its papers say: driver, lines, weight, value, orders and way."""
    usable = lambda c: F.coalesce(F.sum(F.when(~F.isnan(c), F.col(c))), F.lit(0.0))
    sheets = papers.where("paper = 'run_sheet' AND row_kind = 'line'").groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("sheet_lines"), usable("product_weight").alias("weight"),
        usable("product_value").alias("value"), F.max("order_count").alias("order_count"))
    manifests = papers.where("paper = 'order_manifest'").groupBy(*RUN).agg(
        F.array_sort(F.collect_list(F.struct("position", "order_number")))["order_number"].alias("order_numbers"))
    way = F.from_json("feature", "geometry struct<coordinates: array<array<double>>>")["geometry"]["coordinates"]
    maps = papers.where("paper = 'map_line'").select(*RUN, way.alias("map_line"))
    return (labels.select(*RUN, "driver_label", "is_dedicated").join(sheets, RUN).join(manifests, RUN).join(maps, RUN)
            .select(*RUN, "driver_label", "is_dedicated", "sheet_lines", "weight", "value", "order_count",
                    "order_numbers", "map_line"))


def has_keys() -> Column:
    """Whether an order line names its date, depot, client and order; without them it can't be planned."""
    return reduce(and_, [F.col(c).isNotNull() for c in (*PLAN, "client_id", "order_id")])


def unassigned_lines(lines: DataFrame, served: DataFrame, reasons: DataFrame, without_key: DataFrame) -> DataFrame:
    """Order lines that are on no run, each with its ``reason``.

    ``served`` and ``reasons`` name clients of plans; ``without_key`` are lines that lack a
    date, depot, client or order.
    """
    client = PLAN + ["client_id"]
    left = lines.join(served.select(*client), client, "left_anti").join(reasons.select(*client, "reason"), client, "left")
    return left.unionByName(without_key.withColumn("reason", F.lit("null_key")), allowMissingColumns=True)


def colour_routes(visits: DataFrame, palette=None) -> DataFrame:
    """A colour per used vehicle, cycling through the palette in vehicle order."""
    palette = list(palette or DEFAULT_PALETTE)
    used = visits.select(*PLAN, "vehicle_id").distinct()
    k = F.row_number().over(Window.partitionBy(*PLAN).orderBy("vehicle_id")) - 1
    colours = F.array(*[F.lit(c) for c in palette])
    return used.select(*PLAN, "vehicle_id",
                       F.get(colours, F.pmod(k, F.lit(len(palette)))).alias("colour"))


def client_map_labels(visits: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per routed client: its last order in (region, area, order) order, for the map marker."""
    routed = visits.select(*PLAN, "client_id", "vehicle_id").distinct()
    last = (orders.join(routed.select(*PLAN, "client_id"), PLAN + ["client_id"], "left_semi")
            .groupBy(*PLAN, "client_id")
            .agg(F.max(F.struct("region_id", "sub_region_id", "order_id")).alias("_k"))
            .select(*PLAN, "client_id", F.col("_k.order_id").alias("order_id"),
                    F.col("_k.sub_region_id").alias("sub_region_id")))
    names = (lines.groupBy(*PLAN, "order_id").agg(F.min("sub_region_name").alias("area_name")))
    return (last.join(names, PLAN + ["order_id"], "left").join(routed, PLAN + ["client_id"])
            .select(*PLAN, "client_id", "order_id", "sub_region_id", "area_name",
                    (F.col("vehicle_id") + 1).cast("int").alias("vehicle_number")))


def route_geojson(visits: DataFrame, points: DataFrame, lines: DataFrame,
                  depots: DataFrame) -> DataFrame:
    """Map features: a line per used vehicle, a point per routed client and per depot.

    ``points`` gives (plan, client_id, latitude, longitude). Coordinates are
    [longitude, latitude] pairs; a route has no return leg at its end.
    """
    dep = depots.select("depot_id", F.col("latitude").alias("_dlat"),
                        F.col("longitude").alias("_dlon"))
    pts = points.select(*PLAN, "client_id", F.col("latitude").alias("_lat"),
                        F.col("longitude").alias("_lon"))
    w = Window.partitionBy(*PLAN, "vehicle_id").orderBy("run_number", "seq")
    v = (visits.join(pts, PLAN + ["client_id"], "left")
         .withColumn("_pos", 2 * F.row_number().over(w) + F.when(F.col("run_number") > 1, 1)
                     .otherwise(0)))
    client_pts = v.select(*PLAN, "vehicle_id", "_pos", F.array("_lon", "_lat").alias("_xy"))
    reload_pts = (v.where(F.col("run_number") > 1).groupBy(*PLAN, "vehicle_id")
                  .agg((F.min("_pos") - 1).alias("_pos")).join(dep, "depot_id")
                  .select(*PLAN, "vehicle_id", "_pos", F.array("_dlon", "_dlat").alias("_xy")))
    start_pts = (v.select(*PLAN, "vehicle_id").distinct().join(dep, "depot_id")
                 .select(*PLAN, "vehicle_id", F.lit(0).alias("_pos"),
                         F.array("_dlon", "_dlat").alias("_xy")))
    routes = (start_pts.unionByName(reload_pts).unionByName(client_pts)
              .groupBy(*PLAN, "vehicle_id")
              .agg(F.array_sort(F.collect_list(F.struct("_pos", "_xy"))).alias("_p"))
              .select(*PLAN, F.lit("route").alias("kind"),
                      (F.col("vehicle_id") + 1).cast("int").alias("vehicle_number"),
                      F.lit(None).cast("long").alias("client_id"),
                      F.lit(None).cast("string").alias("area_name"),
                      F.col("_p._xy").alias("coordinates")))
    first_name = (lines.where(F.col("sub_region_name").isNotNull())
                  .groupBy(*PLAN, "client_id")
                  .agg(F.min(F.struct("order_id", "sub_region_name")).alias("_n"))
                  .select(*PLAN, "client_id", F.col("_n.sub_region_name").alias("area_name")))
    clients = (v.select(*PLAN, "client_id", "vehicle_id", "_lat", "_lon")
               .join(first_name, PLAN + ["client_id"], "left")
               .select(*PLAN, F.lit("client").alias("kind"),
                       (F.col("vehicle_id") + 1).cast("int").alias("vehicle_number"),
                       "client_id", "area_name",
                       F.array(F.array("_lon", "_lat")).alias("coordinates")))
    depot_rows = (visits.select(*PLAN).distinct().join(dep, "depot_id")
                  .select(*PLAN, F.lit("depot").alias("kind"),
                          F.lit(None).cast("int").alias("vehicle_number"),
                          F.lit(None).cast("long").alias("client_id"),
                          F.lit(None).cast("string").alias("area_name"),
                          F.array(F.array("_dlon", "_dlat")).alias("coordinates")))
    return routes.unionByName(clients).unionByName(depot_rows)


def reconcile_totals(lines: DataFrame, wide_lines: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Input weight and value per plan against the planned lines' per-run totals."""
    inp = (lines.groupBy(*PLAN)
           .agg(F.sum("product_weight").alias("input_weight"),
                F.sum("product_value").alias("input_value")))
    per_run = (wide_lines.groupBy(*RUN)
               .agg(F.sum("product_weight").alias("w"), F.sum("product_value").alias("v")))
    planned = (per_run.groupBy(*PLAN)
               .agg(F.sum("w").alias("planned_weight"), F.sum("v").alias("planned_value"),
                    F.count(F.lit(1)).alias("runs")))

    def close(a, b):
        return F.coalesce(F.abs(F.col(a) - F.col(b))
                          <= F.lit(rel) * F.greatest(F.abs(F.col(a)), F.abs(F.col(b)), F.lit(1e-300)),
                          F.col(a).isNull() & F.col(b).isNull())

    return (inp.join(planned, PLAN, "left")
            .withColumn("runs", F.coalesce("runs", F.lit(0)))
            .select(*PLAN, "input_weight", "input_value", "planned_weight", "planned_value",
                    "runs", (close("input_weight", "planned_weight")
                             & close("input_value", "planned_value")).alias("balanced")))
