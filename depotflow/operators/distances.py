"""Distance tables: between areas, between routing nodes, and from the road feed.

Pair tables are built by self-joins *within one plan*, so their size is the
sum over plans of (nodes per plan) squared; there is no join across plans.
Areas per plan are bounded by the fixed area table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow import PLAN
from depotflow.functions.geo import haversine_km
from depotflow.operators.fleet import expanded_count
from depotflow.operators.numbering import numbered_by_area

MAX_MATRIX_CELLS = 3500
DEPOT_RELOAD_PENALTY = 100_000


def area_distances(area_points: DataFrame, scale: int = 1000) -> DataFrame:
    """Every ordered pair of a plan's areas (diagonal included): km and fixed point."""
    a = area_points.select(*PLAN, F.col("sub_region_id").alias("area_a"),
                           F.col("area_latitude").alias("lat_a"),
                           F.col("area_longitude").alias("lon_a"))
    b = area_points.select(*PLAN, F.col("sub_region_id").alias("area_b"),
                           F.col("area_latitude").alias("lat_b"),
                           F.col("area_longitude").alias("lon_b"))
    km = haversine_km("lat_a", "lon_a", "lat_b", "lon_b")
    return (a.join(b, PLAN)
            .withColumn("km", F.when(F.col("area_a") == F.col("area_b"), F.lit(0.0)).otherwise(km))
            .select(*PLAN, "area_a", "area_b", "km",
                    F.bround(F.col("km") * scale, 0).cast("long").alias("distance_fixed")))


def compatible_areas(area_dist: DataFrame, max_km: float = 12.0, scale: int = 1000) -> DataFrame:
    """Area pairs close enough to share one load."""
    return (area_dist.where(F.col("distance_fixed") <= F.lit(max_km * scale))
            .select(*PLAN, "area_a", "area_b", "distance_fixed"))


def route_nodes(stops: DataFrame, fleet: DataFrame, depots: DataFrame) -> DataFrame:
    """Routing nodes per plan with routable clients.

    Node 0 is the depot, then one reload node per van and per tricycle, then the
    clients by (region, area, client). Reload nodes carry minus their class's
    weight and stop limits, so a cumulative load drops back at a reload. With the fleet
    of :func:`depotflow.operators.fleet.needed_fleet` the other reload nodes keep their
    numbers but have no rows.
    """
    plans = stops.select(*PLAN).distinct()
    dep = depots.select("depot_id", F.col("latitude").alias("d_lat"),
                        F.col("longitude").alias("d_lon"))
    reload_fleet = (fleet.where(F.col("vehicle_class").isin("van", "tricycle")
                                & (F.col("vehicle_count") > 0))
                    .join(plans, PLAN, "left_semi"))
    w_cls = (Window.partitionBy(*PLAN).orderBy("class_order", "vehicle_class")
             .rowsBetween(Window.unboundedPreceding, -1))
    reloads = (reload_fleet
               .withColumn("_off", F.coalesce(F.sum("vehicle_count").over(w_cls), F.lit(0)))
               .withColumn("_k", F.explode(F.sequence(F.lit(0), expanded_count(fleet) - 1)))
               .join(dep, "depot_id")
               .select(*PLAN, (1 + F.col("_off") + F.col("_k")).cast("int").alias("node_id"),
                       F.lit("reload").alias("kind"), "vehicle_class",
                       F.lit(None).cast("long").alias("client_id"),
                       F.col("d_lat").alias("latitude"), F.col("d_lon").alias("longitude"),
                       (-F.col("max_weight") * 1000).cast("long").alias("demand_g"),
                       (-F.col("max_orders")).cast("int").alias("stops"),
                       F.lit(0).cast("long").alias("value")))
    n_reload = (reload_fleet.groupBy(*PLAN)
                .agg(F.sum("vehicle_count").cast("int").alias("_n_reload")))
    depot_nodes = (plans.join(dep, "depot_id")
                   .select(*PLAN, F.lit(0).alias("node_id"), F.lit("depot").alias("kind"),
                           F.lit(None).cast("string").alias("vehicle_class"),
                           F.lit(None).cast("long").alias("client_id"),
                           F.col("d_lat").alias("latitude"), F.col("d_lon").alias("longitude"),
                           F.lit(0).cast("long").alias("demand_g"), F.lit(0).alias("stops"),
                           F.lit(0).cast("long").alias("value")))
    clients = (numbered_by_area(stops, "client_id", "_position").join(n_reload, PLAN, "left")
               .withColumn("node_id", 1 + F.coalesce("_n_reload", F.lit(0)) + F.col("_position"))
               .select(*PLAN, "node_id", F.lit("client").alias("kind"),
                       F.lit(None).cast("string").alias("vehicle_class"), "client_id",
                       F.col("stop_latitude").alias("latitude"),
                       F.col("stop_longitude").alias("longitude"),
                       "demand_g", F.col("stop_count").cast("int").alias("stops"),
                       F.col("value_total").alias("value")))
    return depot_nodes.unionByName(reloads).unionByName(clients)


_DIST_SCHEMA = T.StructType([T.StructField("distances",
                                           T.ArrayType(T.ArrayType(T.DoubleType())))])


def good_responses(responses: DataFrame) -> DataFrame:
    """Responses whose body parses to JSON with a ``distances`` array."""
    parsed = responses.withColumn("_d", F.from_json("body", _DIST_SCHEMA).getField("distances"))
    return parsed.where(F.col("_d").isNotNull())


def latest_blocks(responses: DataFrame) -> DataFrame:
    """Per (matrix, first_source) the latest good response, ties by the highest response_id."""
    w = Window.partitionBy("matrix_id", "first_source").orderBy(
        F.col("received_at").desc(), F.col("response_id").desc())
    return good_responses(responses).withColumn("_rk", F.row_number().over(w)).where("_rk = 1")


def _matrix_rows(blocks: DataFrame) -> DataFrame:
    return blocks.select("matrix_id", "delivery_date", "depot_id", "node_count",
                         (F.col("first_source") + F.col("_i")).cast("int").alias("src"), "_row")


def _cells(rows: DataFrame) -> DataFrame:
    return rows.select("matrix_id", "delivery_date", "depot_id", "src",
                       F.posexplode("_row").alias("dst", "_m")).select(
        "matrix_id", "delivery_date", "depot_id", "src", F.col("dst").cast("int").alias("dst"),
        F.col("_m").cast("long").alias("distance_m"))


def road_distances(responses: DataFrame) -> DataFrame:
    """Directed road distances per matrix from stored responses, as (src, dst, distance_m) rows."""
    rows = _matrix_rows(latest_blocks(responses).select("*", F.posexplode("_d").alias("_i", "_row")))
    coverage = (rows.groupBy("matrix_id", "node_count")
                .agg(F.countDistinct("src").alias("_covered"))
                .select("matrix_id", (F.col("_covered") >= F.col("node_count"))
                        .alias("matrix_complete")))
    return _cells(rows).join(coverage, "matrix_id").select(
        "matrix_id", "delivery_date", "depot_id", "src", "dst", "distance_m", "matrix_complete")


def chosen_matrix(responses: DataFrame) -> DataFrame:
    """Per plan: the matrix with the latest good response (ties by highest matrix_id)."""
    good = good_responses(responses)
    per = (good.groupBy(*PLAN, "matrix_id", "node_count")
           .agg(F.max("received_at").alias("_latest")))
    return (per.groupBy(*PLAN)
            .agg(F.max(F.struct("_latest", "matrix_id", "node_count")).alias("_m"))
            .select(*PLAN, F.col("_m.matrix_id").alias("matrix_id"),
                    F.col("_m.node_count").alias("matrix_node_count")))


def usable_blocks(nodes: DataFrame, responses: DataFrame) -> DataFrame:
    """Latest blocks of each plan's chosen matrix, where it has as many nodes as the plan.

    Responses of other matrices are left out before their bodies are ranked.
    """
    # numbered from 0 without gaps, clients last: so the size holds although reload nodes may have no rows
    n = nodes.groupBy(*PLAN).agg((F.max("node_id") + 1).cast("int").alias("_n"))
    usable = (chosen_matrix(responses).join(n, PLAN)
              .where(F.col("matrix_node_count") == F.col("_n")).select(*PLAN, "matrix_id"))
    wanted = responses.join(usable.select("matrix_id").distinct(), "matrix_id", "left_semi")
    return latest_blocks(wanted).join(usable, ["matrix_id"] + PLAN, "left_semi")


def matrix_rows(nodes: DataFrame, responses: DataFrame) -> DataFrame:
    """Per plan with a usable matrix and node ``src``: ``metres`` to each node, by position."""
    blocks = usable_blocks(nodes, responses).select("*", F.posexplode("_d").alias("_i", "_row"))
    return _matrix_rows(blocks).select(*PLAN, "src", F.col("_row").alias("metres"))


def _metres_and_source() -> list[Column]:
    """``distance_m`` and ``source`` of a pair that has both points and the matrix row of ``src``."""
    road = F.get("_row", F.col("dst")).cast("long")
    line = (haversine_km("_la", "_oa", "_lb", "_ob") * 1000.0).cast("long")
    return [F.coalesce(road, line).alias("distance_m"),
            F.when(road.isNotNull(), F.lit("road")).otherwise(F.lit("great_circle")).alias("source")]


def pair_distances(pairs: DataFrame, nodes: DataFrame, responses: DataFrame) -> DataFrame:
    """Directed metres for the given (plan, src, dst) node pairs.

    The plan's chosen matrix (latest good response, ties by highest matrix_id)
    is used when its node_count equals the plan's node count and the cell is
    not null; otherwise the great-circle metres between the nodes' points,
    truncated toward zero.
    """
    rows = matrix_rows(nodes, responses).withColumnRenamed("metres", "_row")
    a = nodes.select(*PLAN, F.col("node_id").alias("src"), F.col("latitude").alias("_la"),
                     F.col("longitude").alias("_oa"))
    b = nodes.select(*PLAN, F.col("node_id").alias("dst"), F.col("latitude").alias("_lb"),
                     F.col("longitude").alias("_ob"))
    # a matrix row stays an array and is read by position: only the asked pairs' cells are touched
    df = pairs.join(b, PLAN + ["dst"]).join(a, PLAN + ["src"]).join(rows, PLAN + ["src"], "left")
    extra = [c for c in pairs.columns if c not in PLAN + ["src", "dst"]]
    return df.select(*PLAN, "src", "dst", *extra, *_metres_and_source())


def stop_distances(nodes: DataFrame, responses: DataFrame) -> DataFrame:
    """Directed metres between every two nodes of a plan; road where usable, else great-circle.

    This is the full N x N table per plan, for reports and for small plans;
    the planners ask only for pairs within a run. Nodes bring their points and matrix
    rows along, so that pairs are made last and never shuffled or kept.
    """
    rows = matrix_rows(nodes, responses).withColumnRenamed("metres", "_row")
    a = nodes.select(*PLAN, F.col("node_id").alias("src"), F.col("latitude").alias("_la"),
                     F.col("longitude").alias("_oa")).join(rows, PLAN + ["src"], "left")
    b = nodes.select(*PLAN, F.col("node_id").alias("dst"), F.col("latitude").alias("_lb"),
                     F.col("longitude").alias("_ob"))
    return a.join(b, PLAN).select(*PLAN, "src", "dst", *_metres_and_source())


def arc_costs(distances: DataFrame, nodes: DataFrame) -> DataFrame:
    """Routing cost of each arc: free return to the depot, a penalty between depot and reloads."""
    # depot and reload nodes are numbered before the clients, so one row per plan tells them apart
    first = nodes.groupBy(*PLAN).agg(F.min(F.when(F.col("kind") == "client", F.col("node_id"))).alias("_first"))
    df = distances.where(F.col("src") != F.col("dst")).join(first, PLAN)
    base = F.coalesce(F.greatest("src", "dst") < F.col("_first"), F.lit(True))
    cost = (F.when(base, F.lit(DEPOT_RELOAD_PENALTY))
            .when(F.col("dst") == 0, F.lit(0))
            .otherwise(F.col("distance_m")))
    return df.select(*PLAN, "src", "dst", "distance_m", cost.cast("long").alias("cost"))


def distance_source_coverage(nodes: DataFrame, responses: DataFrame) -> DataFrame:
    """Per plan: node pairs with a road distance, the rest, and the matrix chosen.

    Counts the cells inside the stored blocks; the pairs themselves are never made.
    """
    n = nodes.groupBy(*PLAN).agg(F.count(F.lit(1)).alias("node_count"))
    # a usable matrix has as many nodes as its plan; cells beyond them belong to no pair
    size = F.col("node_count").cast("int")
    rows = F.filter("_d", lambda row, i: row.isNotNull() & (F.col("first_source") + i < size))
    filled = F.aggregate(rows, F.lit(0).cast("long"), lambda total, row: total + F.size(
        F.filter(F.slice(row, F.lit(1), size), lambda metres: metres.isNotNull())))
    road = (usable_blocks(nodes, responses).select(*PLAN, filled.alias("_filled"))
            .groupBy(*PLAN).agg(F.sum("_filled").alias("_road")))
    pairs, road_pairs = F.col("node_count") * F.col("node_count"), F.coalesce("_road", F.lit(0))
    return (n.join(road, PLAN, "left").join(chosen_matrix(responses), PLAN, "left")
            .select(*PLAN, "node_count", pairs.alias("pairs"), road_pairs.alias("road_pairs"),
                    (pairs - road_pairs).alias("great_circle_pairs"),
                    "matrix_id", "matrix_node_count",
                    F.coalesce(F.col("matrix_node_count") == F.col("node_count"), F.lit(False))
                    .alias("node_match")))


def matrix_response_errors(responses: DataFrame) -> DataFrame:
    """Per stored matrix: errors, duplicate and missing blocks and null cells."""
    parsed = (responses
              .withColumn("_d", F.from_json("body", _DIST_SCHEMA).getField("distances"))
              .withColumn("_good", F.col("_d").isNotNull()))
    good = F.col("_good")
    w = Window.partitionBy("matrix_id", "first_source", "_good").orderBy(
        F.col("received_at").desc(), F.col("response_id").desc())
    ranked = parsed.withColumn("_rk", F.when(good, F.row_number().over(w)))
    nulls = F.aggregate(F.coalesce("_d", F.array().cast("array<array<double>>")), F.lit(0),
                        lambda acc, row: acc + F.size(F.filter(row, lambda x: x.isNull())))
    per = (ranked.groupBy("matrix_id")
           .agg(F.first("delivery_date").alias("delivery_date"),
                F.first("depot_id").alias("depot_id"),
                F.max("node_count").alias("node_count"),
                F.count(F.lit(1)).alias("responses"),
                F.count(F.when(~good, 1)).alias("error_responses"),
                F.count(F.when(good & (F.col("_rk") > 1), 1)).alias("duplicate_blocks"),
                F.countDistinct(F.when(good, F.col("first_source"))).alias("_blocks"),
                F.coalesce(F.sum(F.when(F.col("_rk") == 1, nulls)), F.lit(0)).cast("long")
                .alias("null_cells")))
    rows = F.greatest(F.floor(F.lit(MAX_MATRIX_CELLS) / F.col("node_count")), F.lit(1))
    expected = F.ceil(F.col("node_count") / rows).cast("long")
    return (per.withColumn("expected_blocks", expected)
            .withColumn("missing_blocks", F.col("expected_blocks") - F.col("_blocks"))
            .select("matrix_id", "delivery_date", "depot_id", "node_count", "responses",
                    "error_responses", "duplicate_blocks", "expected_blocks", "missing_blocks",
                    "null_cells", (F.col("missing_blocks") == 0).alias("complete")))


def road_distance_requests(nodes: DataFrame, max_cells: int = MAX_MATRIX_CELLS) -> DataFrame:
    """Matrix request bodies per plan: blocks of floor(3500 / N) source rows."""
    n = nodes.groupBy(*PLAN).agg(F.count(F.lit(1)).cast("int").alias("node_count"))
    small = n.where(F.col("node_count") <= max_cells)
    # collected per plan only for plans of at most max_cells nodes
    locs = (nodes.join(small, PLAN, "left_semi").groupBy(*PLAN)
            .agg(F.sort_array(F.collect_list(F.struct("node_id", "longitude", "latitude")))
                 .alias("_nodes")))
    df = small.join(locs, PLAN)
    r = F.floor(F.lit(max_cells) / F.col("node_count")).cast("int")
    df = (df.withColumn("_r", r)
          .withColumn("first_source",
                      F.explode(F.sequence(F.lit(0), F.col("node_count") - 1, F.col("_r"))))
          .withColumn("source_count",
                      F.least(F.col("_r"), F.col("node_count") - F.col("first_source")).cast("int")))
    body = F.to_json(F.struct(
        F.transform("_nodes", lambda x: F.array(x["longitude"], x["latitude"])).alias("locations"),
        F.sequence(F.col("first_source"), F.col("first_source") + F.col("source_count") - 1)
        .alias("sources"),
        F.sequence(F.lit(0), F.col("node_count") - 1).alias("destinations"),
        F.array(F.lit("distance")).alias("metrics")))
    return df.select(*PLAN, F.col("first_source").cast("int"), "source_count", "node_count",
                     body.alias("body"))
