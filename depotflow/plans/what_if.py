"""What one vehicle more or fewer of a class would change in each plan.

Every change of a plan's fleet starts from the routes at hand. An added vehicle takes over the
way of the dearest vehicle that it can relieve at a lower fixed cost; then clients left out are offered
the free room. The clients of a vehicle taken away look for room in the other runs. Nobody else moves,
so an added vehicle never makes a plan worse, and neither does taking away an unused one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow import PLAN
from depotflow.operators.fleet import plan_sizes, with_reload_nodes
from depotflow.operators.plan_quality import VEHICLE, route_totals
from depotflow.plans import room
from depotflow.plans.routing import PLAN_FAILED
from depotflow.session import cut_lineage

CHANGE = ["vehicle_class", "change"]


def fleet_changes(plans: DataFrame, fleet: DataFrame, vehicles: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per plan, vehicle class and ``change``: 1, or -1 where the class has a vehicle.

    ``vehicle_id`` is the vehicle added, or the one to go: of its class, the one with the fewest
    clients. ``fleet_key`` numbers the changes of each depot, to plan each as a depot of its own;
    the table it is numbered in has one row per depot, class and change.
    """
    clients = visits.groupBy(*VEHICLE).agg(F.count(F.lit(1)).alias("clients"))
    least = (vehicles.join(clients, VEHICLE, "left").groupBy(*PLAN, "vehicle_class")
             .agg(F.min(F.struct(F.coalesce("clients", F.lit(0)), "vehicle_id"))["vehicle_id"].alias("least")))
    size = plan_sizes(vehicles).withColumnRenamed("V", "size")
    changes = (fleet.join(plans, PLAN, "left_semi").dropDuplicates(PLAN + ["vehicle_class"])
               .join(least, PLAN + ["vehicle_class"], "left").join(size, PLAN, "left")
               .withColumn("change", F.explode(F.array(F.lit(1), F.lit(-1)))).where("change = 1 or least is not null")
               .withColumn("vehicle_id", F.when(F.col("change") == 1, F.coalesce("size", F.lit(0))).otherwise(F.col("least"))))
    keys = changes.select("depot_id", *CHANGE).distinct().withColumn(
        "fleet_key", F.row_number().over(Window.orderBy("depot_id", *CHANGE)).cast("long"))
    return changes.join(keys, ["depot_id", *CHANGE]).select(
        *PLAN, *CHANGE, "fleet_key", "vehicle_id", "max_runs", "max_weight", "max_orders", "fixed_cost")


def relieved_vehicles(changes: DataFrame, vehicles: DataFrame, visits: DataFrame) -> DataFrame:
    """Per added vehicle, ``relieved``: the vehicle in use with the highest fixed cost above its own whose runs it can drive."""
    runs = visits.groupBy(*VEHICLE, "run_number").agg(F.sum("demand_g").alias("grams"), F.count(F.lit(1)).alias("stops"))
    used = (runs.groupBy(*VEHICLE).agg(F.max("run_number").alias("runs"), F.max("grams").alias("grams"), F.max("stops").alias("stops"))
            .join(vehicles.select(*VEHICLE, F.col("fixed_cost").alias("saved")), VEHICLE)
            .withColumnRenamed("vehicle_id", "relieved"))
    able = (F.col("saved") > F.col("fixed_cost")) & (F.col("runs") <= F.col("max_runs")) & (
        F.col("grams") <= (F.col("max_weight") * 1000).cast("long")) & (F.col("stops") <= F.col("max_orders"))
    return (changes.where("change = 1").join(used, PLAN).where(able).groupBy(*PLAN, "fleet_key")
            .agg(F.max_by("relieved", F.struct("saved", -F.col("relieved"))).alias("relieved")))


def fleet_what_if(plans: DataFrame, fleet: DataFrame, vehicles: DataFrame, visits: DataFrame, left_out: DataFrame,
                  stops: DataFrame, nodes: DataFrame, responses: DataFrame, depots: DataFrame) -> DataFrame:
    """Per plan, class and change of one vehicle: clients routed, vehicles, metres and cost, and how they differ.

    ``visits`` and ``left_out`` are those of the real fleet, from :mod:`depotflow.plans.room`.
    An added vehicle reloads at the depot's node. Plans that failed stay without visits.
    """
    changes = cut_lineage(fleet_changes(plans, fleet, vehicles, visits))
    changed = (changes.join(relieved_vehicles(changes, vehicles, visits), PLAN + ["fleet_key"], "left")
               .select(*PLAN, "fleet_key", "change", F.col("vehicle_id").alias("which"), "relieved"))
    limits = ["max_runs", "max_weight", "max_orders", "fixed_cost"]
    numbered = with_reload_nodes(vehicles).select(*VEHICLE, *limits, "reload_node")
    kept = numbered.join(changed, PLAN).where("change = 1 or vehicle_id != which").drop("change", "which", "relieved")
    added = changes.where("change = 1").select(*VEHICLE, *limits, F.lit(0).alias("reload_node"), "fleet_key")
    fleets = cut_lineage(kept.unionByName(added))

    stays = (F.col("change") == 1) | (F.col("vehicle_id") != F.col("which"))
    takes_over = F.col("vehicle_id") == F.col("relieved")
    moved = visits.select(*room.LOADED).join(changed, PLAN).select(
        *PLAN, "client_id", "fleet_key", F.when(takes_over, F.col("which")).when(stays, F.col("vehicle_id")).alias("vehicle_id"),
        *[F.when(stays, F.col(c)).alias(c) for c in ("run_number", "seq")],
        "demand_g", "value_total", "stop_latitude", "stop_longitude")
    outside = (left_out.where(F.col("reason") != PLAN_FAILED).join(stops, PLAN + ["client_id"])
               .withColumns({c: F.lit(None).cast("int") for c in ("vehicle_id", "run_number", "seq")})
               .select(*room.LOADED).join(changed.select(*PLAN, "fleet_key"), PLAN))
    as_depot = lambda df: df.withColumn("depot_id", F.col("fleet_key")).drop("fleet_key")
    places = depots.join(changes.select("depot_id", "fleet_key").distinct(), "depot_id")
    routed = room.join_runs(as_depot(moved.where("seq is null").unionByName(outside)), as_depot(moved.where("seq is not null")),
                            as_depot(fleets), as_depot(places))
    keys = changes.select("fleet_key", F.col("depot_id").alias("real")).distinct()
    routed = routed.withColumnRenamed("depot_id", "fleet_key").join(keys, "fleet_key").withColumnRenamed("real", "depot_id")

    totals = route_totals(routed, fleets, nodes, responses, also=("fleet_key",))
    now = route_totals(visits, numbered, nodes, responses).select(
        *PLAN, F.col("routed_clients").alias("clients_now"), F.col("cost").alias("cost_now"))
    return (changes.select(*PLAN, *CHANGE, "fleet_key").join(totals, PLAN + ["fleet_key"], "left").join(now, PLAN, "left")
            .fillna(0).select(*PLAN, "vehicle_class", "change", "routed_clients", "vehicles_used", "distance_m", "cost",
                    (F.col("routed_clients") - F.col("clients_now")).alias("clients_change"),
                    (F.col("cost") - F.col("cost_now")).alias("cost_change")))
