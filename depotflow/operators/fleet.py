"""Fleet expansion: packing slots and numbered vehicles per plan.

Numbers are computed arithmetically from a running sum over the (at most
three) class rows of a plan, then expanded with ``sequence``/``explode``; no
window spans more than one plan's fleet rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow import PLAN

VEHICLE_COLUMNS = PLAN + ["vehicle_id", "vehicle_class", "max_runs", "max_weight", "max_orders",
                          "fixed_cost", "restricted_ok"]


def _offsets(fleet: DataFrame, size) -> DataFrame:
    w = (Window.partitionBy(*PLAN).orderBy("class_order", "vehicle_class")
         .rowsBetween(Window.unboundedPreceding, -1))
    return fleet.withColumn("_offset", F.coalesce(F.sum(size).over(w), F.lit(0)).cast("int"))


def needed_fleet(fleet: DataFrame, clients: DataFrame) -> DataFrame:
    """Add ``needed``: how many vehicles of a class the plan's clients could fill, and one to spare.

    ``clients`` has a row per plan and client. No plan uses more vehicles than it has clients, so
    planning with these alone gives the same routes, and its work grows with the clients instead
    of with a fleet that mostly stands still.
    """
    count = clients.groupBy(*PLAN).agg(F.count(F.lit(1)).alias("_clients"))
    return fleet.join(count, PLAN, "left").withColumn("needed", F.least(
        "vehicle_count", F.coalesce("_clients", F.lit(0)) + 1).cast("int")).drop("_clients")


def expanded_count(fleet: DataFrame) -> Column:
    """How many vehicles of a class get rows: all, or those of :func:`needed_fleet`."""
    return F.col("needed" if "needed" in fleet.columns else "vehicle_count")


def fleet_vehicles(fleet: DataFrame) -> DataFrame:
    """One row per vehicle, numbered from 0 in class order.

    Also ``reload_node``, the routing node where a van or tricycle reloads, and ``plan_vehicles``, the
    size of the plan's whole fleet.
    """
    whole = Window.partitionBy(*PLAN)
    reloads = F.col("vehicle_class").isin("van", "tricycle")
    before = whole.orderBy("class_order", "vehicle_class").rowsBetween(Window.unboundedPreceding, -1)
    df = (_offsets(fleet, F.col("vehicle_count"))
          .withColumn("plan_vehicles", F.sum("vehicle_count").over(whole))
          .withColumn("_reloads", F.coalesce(F.sum(F.when(reloads, F.col("vehicle_count"))).over(before), F.lit(0)))
          .where(F.col("vehicle_count") > 0))
    return (df.withColumn("_v", F.explode(F.sequence(F.lit(0), expanded_count(fleet) - 1)))
            .withColumn("vehicle_id", (F.col("_offset") + F.col("_v")).cast("int"))
            .withColumn("vehicle_index", F.col("_v").cast("int"))
            .withColumn("reload_node", F.when(reloads, 1 + F.col("_reloads") + F.col("_v")).cast("int"))
            .select(*VEHICLE_COLUMNS, "vehicle_index", "class_order", "reload_node", "plan_vehicles"))


def with_reload_nodes(vehicles: DataFrame) -> DataFrame:
    """``vehicles`` with the node where each van and tricycle reloads: numbered from 1 per plan, in vehicle order."""
    if "reload_node" in vehicles.columns:
        return vehicles
    nodes = vehicles.where(F.col("vehicle_class").isin("van", "tricycle")).select(
        *PLAN, "vehicle_id", F.row_number().over(Window.partitionBy(*PLAN).orderBy("vehicle_id")).alias("reload_node"))
    return vehicles.join(nodes, PLAN + ["vehicle_id"], "left")


def plan_sizes(vehicles: DataFrame) -> DataFrame:
    """Per plan: ``V``, the number of vehicles in its fleet."""
    size = F.max("plan_vehicles") if "plan_vehicles" in vehicles.columns else F.count(F.lit(1))
    return vehicles.groupBy(*PLAN).agg(size.alias("V"))


def fleet_slots(fleet: DataFrame) -> DataFrame:
    """Packing slots: one per vehicle run, numbered in (class, vehicle, run) order."""
    df = (_offsets(fleet, F.col("vehicle_count") * F.col("max_runs"))
          .where((F.col("vehicle_count") > 0) & (F.col("max_runs") > 0)))
    df = (df.withColumn("vehicle_index", F.explode(F.sequence(F.lit(0), expanded_count(fleet) - 1)))
          .withColumn("run", F.explode(F.sequence(F.lit(1), F.col("max_runs")))))
    slot = F.col("_offset") + F.col("vehicle_index") * F.col("max_runs") + F.col("run") - 1
    return df.select(*PLAN, slot.cast("int").alias("slot_id"), "vehicle_class",
                     F.col("vehicle_index").cast("int"), F.col("run").cast("int"),
                     "max_weight", "max_orders", "slot_cost", "min_value", "restricted_ok")


def fleet_capacity(fleet: DataFrame) -> DataFrame:
    """Per plan: run slots, weight capacity and stop capacity of the whole fleet."""
    runs = F.col("vehicle_count") * F.col("max_runs")
    return (fleet.groupBy(*PLAN)
            .agg(F.sum(runs).cast("long").alias("run_slots"),
                 F.sum(runs * F.col("max_weight")).alias("capacity_kg"),
                 F.sum(runs * F.col("max_orders")).cast("long").alias("stop_capacity"),
                 F.sum(F.when(F.col("vehicle_class").isin("van", "tricycle"),
                              F.col("vehicle_count")).otherwise(0)).alias("reload_nodes")))


def plan_capacity_check(split: DataFrame, fleet: DataFrame) -> DataFrame:
    """Routable demand against the fleet's run capacity, per plan with lines."""
    ded = F.col("is_dedicated")
    demand = (split.groupBy(*PLAN)
              .agg(F.count(F.when(~ded, 1)).alias("routable_clients"),
                   F.coalesce(F.sum(F.when(~ded, F.col("client_weight"))), F.lit(0.0))
                   .alias("routable_weight"),
                   F.count(F.when(ded, 1)).alias("dedicated_clients"),
                   F.coalesce(F.sum(F.when(ded, F.col("client_weight"))), F.lit(0.0))
                   .alias("dedicated_weight")))
    cap = fleet_capacity(fleet).drop("reload_nodes")
    df = demand.join(cap, PLAN, "left").fillna(0, ["run_slots", "stop_capacity"]).fillna(
        0.0, ["capacity_kg"])
    return df.select(
        *PLAN, "routable_clients", "routable_weight", "dedicated_clients", "dedicated_weight",
        "run_slots", "capacity_kg", "stop_capacity",
        F.greatest(F.lit(0.0), F.col("routable_weight") - F.col("capacity_kg")).alias("shortfall_kg"),
        ((F.col("routable_weight") > F.col("capacity_kg"))
         | (F.col("routable_clients") > F.col("stop_capacity"))).alias("tight"))
