"""How good the built routes are: cost per plan, and how full each vehicle class runs.

``visits`` has one row per client on a vehicle: its plan, ``vehicle_id``, ``run_number``,
``seq`` (from 1 within the run) and ``client_id``. Dedicated runs are not among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow import PLAN
from depotflow.operators import distances
from depotflow.operators.fleet import with_reload_nodes

VEHICLE = PLAN + ["vehicle_id"]


def stops_on_way(visits: DataFrame, nodes: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Add to each visit its ``node_id``, the node the vehicle ``came`` from and where it ``goes`` next.

    A second run starts where its vehicle reloads: ``visits`` needs that ``reload_node``. The
    vehicle's last visit goes nowhere, as the final return is free. Columns in ``also`` tell
    vehicles apart that share plan and number.
    """
    clients = nodes.where(F.col("kind") == "client").select(*PLAN, "client_id", "node_id")
    way = Window.partitionBy(*VEHICLE, *also).orderBy("run_number", "seq")
    run, node, reload = F.col("run_number"), F.col("node_id"), F.col("reload_node")
    return visits.join(clients, PLAN + ["client_id"]).withColumns({
        "came": F.when(F.lag(run).over(way).isNull(), 0).when(F.lag(run).over(way) < run, reload).otherwise(
            F.lag(node).over(way)),
        "reloads": F.coalesce(F.lead(run).over(way) > run, F.lit(False)),
        "goes": F.when(F.lead(run).over(way) > run, reload).otherwise(F.lead(node).over(way))})


def driven_legs(visits: DataFrame, nodes: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Node pairs ``src``, ``dst`` that the vehicles drive; the free final return is left out."""
    legs = F.array(F.struct(F.col("came").alias("src"), F.col("node_id").alias("dst")),
                   F.struct(F.col("node_id").alias("src"), F.when(F.col("reloads"), F.col("goes")).alias("dst")))
    return (stops_on_way(visits, nodes, also).select(*PLAN, *also, legs.alias("legs"))
            .select(*PLAN, *also, F.inline("legs")).where("dst is not null"))


def route_totals(visits: DataFrame, vehicles: DataFrame, nodes: DataFrame, responses: DataFrame,
                 also: tuple[str, ...] = ()) -> DataFrame:
    """Per plan with visits: routed clients, vehicles and runs in use, metres and cost.

    ``vehicles`` has ``fixed_cost`` and ``reload_node``. Columns in ``also`` are further keys
    of both tables, for several sets of routes per plan.
    """
    keys = [*PLAN, *also]
    legs = driven_legs(visits.join(vehicles.select(*VEHICLE, *also, "reload_node"), [*VEHICLE, *also], "left"), nodes, also)
    metres = (distances.pair_distances(legs, nodes, responses)
              .groupBy(*keys).agg(F.sum("distance_m").alias("distance_m")))
    used = (visits.groupBy(*VEHICLE, *also, "run_number").agg(F.count(F.lit(1)).alias("clients"))
            .groupBy(*VEHICLE, *also).agg(F.sum("clients").alias("clients"), F.count(F.lit(1)).alias("runs"))
            .join(vehicles.select(*VEHICLE, *also, "fixed_cost"), [*VEHICLE, *also], "left")
            .groupBy(*keys).agg(F.sum("clients").alias("routed_clients"), F.count(F.lit(1)).alias("vehicles_used"),
                                F.sum("runs").alias("runs"), F.sum("fixed_cost").alias("fixed_cost")))
    return used.join(metres, keys, "left").select(
        *keys, "routed_clients", "vehicles_used", "runs", "distance_m",
        (F.col("distance_m") + F.col("fixed_cost")).cast("double").alias("cost"))


def planned_route_cost(plans: DataFrame, visits: DataFrame, stops: DataFrame, vehicles: DataFrame,
                       nodes: DataFrame, responses: DataFrame) -> DataFrame:
    """Per plan: routable and routed clients, vehicles and runs in use, metres and cost.

    The cost is the metres driven plus the fixed cost of each used vehicle. Plans
    without routed clients have zeros.
    """
    numbered = with_reload_nodes(vehicles)
    routable = stops.groupBy(*PLAN).agg(F.count(F.lit(1)).alias("routable_clients"))
    found = (plans.join(routable, PLAN, "left")
             .join(route_totals(visits, numbered, nodes, responses), PLAN, "left").fillna(0))
    return found.select(*PLAN, "routable_clients", "routed_clients", "vehicles_used", "runs", "distance_m", "cost")


def vehicle_utilisation(plans: DataFrame, visits: DataFrame, stops: DataFrame, vehicles: DataFrame,
                        fleet: DataFrame) -> DataFrame:
    """Per plan and vehicle class: runs in use and the share of weight and stops they fill.

    Every class of a plan's fleet has a row, used or not. ``run_*`` shares are of the
    runs in use, ``fleet_*`` shares of all runs the class could drive; a share of
    nothing is null.
    """
    used = (visits.join(vehicles.select(*VEHICLE, "vehicle_class"), VEHICLE)
            .join(stops.select(*PLAN, "client_id", "demand_g"), PLAN + ["client_id"])
            .groupBy(*VEHICLE, "vehicle_class", "run_number")
            .agg(F.count(F.lit(1)).alias("clients"), F.sum("demand_g").alias("grams"))
            .groupBy(*VEHICLE, "vehicle_class")
            .agg(F.count(F.lit(1)).alias("runs"), F.sum("clients").alias("clients"), F.sum("grams").alias("grams"))
            .groupBy(*PLAN, "vehicle_class")
            .agg(F.count(F.lit(1)).alias("vehicles_used"), F.sum("runs").alias("runs_used"),
                 F.sum("clients").alias("clients"), F.sum("grams").alias("grams")))
    rows = (fleet.join(plans, PLAN, "left_semi").join(used, PLAN + ["vehicle_class"], "left")
            .fillna(0, ["vehicles_used", "runs_used", "clients", "grams"])
            .withColumns({"runs_available": F.col("vehicle_count").cast("long") * F.col("max_runs"),
                          "load_kg": F.col("grams") / 1000.0}))
    share = lambda part, runs, limit: F.try_divide(F.col(part).cast("double"), F.col(runs) * F.col(limit))
    return rows.select(
        *PLAN, "vehicle_class", "vehicle_count", "runs_available", "vehicles_used", "runs_used", "clients", "load_kg",
        share("load_kg", "runs_used", "max_weight").alias("run_weight_share"),
        share("clients", "runs_used", "max_orders").alias("run_stop_share"),
        share("load_kg", "runs_available", "max_weight").alias("fleet_weight_share"),
        share("clients", "runs_available", "max_orders").alias("fleet_stop_share"))


def cost_to_serve(lines: DataFrame, visits: DataFrame, dedicated: DataFrame, stops: DataFrame, vehicles: DataFrame,
                  nodes: DataFrame, responses: DataFrame) -> DataFrame:
    """Per client over all plans: what reaching it costs, against the value of the goods it gets.

    ``detour_m`` is what a visit adds to its vehicle's way: the metres to the client and on to the
    next node less those straight on, or for a vehicle's last client the metres to it.
    ``fixed_share`` splits each used vehicle's fixed cost by the clients' weight, evenly where
    nothing has a weight. ``dedicated`` has the ``distance_m`` of each client with a vehicle of
    its own. Goods of clients that nobody visits do not count as value.
    """
    client = PLAN + ["client_id"]
    numbered = with_reload_nodes(vehicles).select(*VEHICLE, "reload_node", "fixed_cost")
    way = stops_on_way(visits.join(numbered, VEHICLE, "left"), nodes)
    leg = lambda src, dst, sign: F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"), F.lit(sign).alias("sign"))
    legs = (way.select(*client, F.inline(F.array(leg("came", "node_id", 1), leg("node_id", "goes", 1), leg("came", "goes", -1))))
            .where("dst is not null and src != dst"))
    detours = (distances.pair_distances(legs, nodes, responses).groupBy(*client)
               .agg(F.sum(F.col("sign") * F.col("distance_m")).alias("detour_m")))
    on_board = Window.partitionBy(*VEHICLE)
    weight = F.sum("demand_g").over(on_board)
    share = F.when(weight > 0, F.col("demand_g") / weight).otherwise(1 / F.count(F.lit(1)).over(on_board))
    fixed = (visits.select(*client, "vehicle_id").join(stops.select(*client, "demand_g"), client)
             .join(numbered, VEHICLE, "left").select(*client, (F.col("fixed_cost") * share).alias("fixed_share")))
    own = dedicated.select(*client, F.lit(1).alias("dedicated_visits"), F.col("distance_m").alias("dedicated_m"))
    served = F.col("visits").isNotNull() | F.col("dedicated_visits").isNotNull()
    per_plan = (lines.groupBy(*client).agg(F.sum("product_value").alias("value"))
                .join(fixed.withColumn("visits", F.lit(1)), client, "left").join(detours, client, "left").join(own, client, "left"))
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    found = per_plan.withColumn("value", F.when(served, F.col("value"))).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("plans"), total("visits", "long"), total("dedicated_visits", "long"), total("detour_m", "long"),
        total("fixed_share", "double"), total("dedicated_m", "long"), total("value", "double"))
    return found.withColumn("cost_per_value", F.try_divide(
        F.col("detour_m") + F.col("fixed_share") + F.col("dedicated_m"), F.col("value")))
