"""Operators over an assignment of orders to loads (packing slots).

``assigned`` has one row per order: plan, order_id, client_id, sub_region_id,
order_weight, order_value, second_leg, restricted and ``load_id`` (null when
the order was not placed). ``load_limits`` gives, per (plan, load_id), the
slot's max_weight, max_orders, slot_cost, min_value and restricted_ok.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow import PLAN

LOAD = PLAN + ["load_id"]


def load_summary(assigned: DataFrame) -> DataFrame:
    """Per load: orders, weight, value, second-leg orders, areas; and loads in the plan."""
    per = (assigned.where(F.col("load_id").isNotNull())
           .groupBy(*LOAD)
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_weight").alias("weight"),
                F.sum("order_value").alias("value"),
                F.count(F.when(F.col("second_leg") == 1, 1)).alias("second_leg_orders"),
                F.sort_array(F.collect_set("sub_region_id")).alias("areas")))
    return per.withColumn("loads_in_plan", F.count(F.lit(1)).over(Window.partitionBy(*PLAN)))


def load_spread(assigned: DataFrame, area_dist: DataFrame) -> DataFrame:
    """Per load: sum of area distances over unordered pairs of its distinct areas."""
    areas = assigned.where(F.col("load_id").isNotNull()).select(*LOAD, "sub_region_id").distinct()
    a = areas.withColumnRenamed("sub_region_id", "area_a")
    b = areas.withColumnRenamed("sub_region_id", "area_b")
    pairs = (a.join(b, LOAD).where(F.col("area_a") < F.col("area_b"))
             .join(area_dist.select(*PLAN, "area_a", "area_b", "distance_fixed"),
                   PLAN + ["area_a", "area_b"], "left")
             .groupBy(*LOAD).agg(F.sum("distance_fixed").alias("spread_fixed")))
    counts = areas.groupBy(*LOAD).agg(F.count(F.lit(1)).alias("area_count"))
    return (counts.join(pairs, LOAD, "left")
            .select(*LOAD, "area_count",
                    F.coalesce("spread_fixed", F.lit(0)).cast("long").alias("spread_fixed")))


def load_cost(assigned: DataFrame, load_limits: DataFrame) -> DataFrame:
    """Per plan: loads used, loads with a second-leg order, and slot cost (doubled for those)."""
    per = (assigned.where(F.col("load_id").isNotNull()).groupBy(*LOAD)
           .agg(F.max("second_leg").alias("_sl"))
           .join(load_limits.select(*LOAD, "slot_cost"), LOAD, "left"))
    return (per.groupBy(*PLAN)
            .agg(F.count(F.lit(1)).alias("loads_used"),
                 F.count(F.when(F.col("_sl") == 1, 1)).alias("second_leg_loads"),
                 F.sum(F.col("slot_cost") * (1 + F.col("_sl"))).cast("double").alias("cost")))


def audit_loads(assigned: DataFrame, load_limits: DataFrame, area_dist: DataFrame,
                max_km: float = 12.0, enforce_min_value: bool = False) -> DataFrame:
    """One row per breach of the packing rules L1, L2, L4-L7 (and L3 when enforced)."""
    cols = PLAN + ["rule", "load_id", "client_id", "order_id", "area_a", "area_b", "measured",
                   "limit"]

    def shape(df, rule, load=None, client=None, order=None, a=None, b=None, measured=None,
              limit=None):
        def c(x, t):
            return (x if x is not None else F.lit(None)).cast(t)
        return df.select(*PLAN, F.lit(rule).alias("rule"), c(load, "int").alias("load_id"),
                         c(client, "long").alias("client_id"), c(order, "long").alias("order_id"),
                         c(a, "long").alias("area_a"), c(b, "long").alias("area_b"),
                         c(measured, "double").alias("measured"), c(limit, "double").alias("limit"))

    placed = assigned.where(F.col("load_id").isNotNull())
    l1 = shape(assigned.where(F.col("load_id").isNull()), "L1", client=F.col("client_id"),
               order=F.col("order_id"))
    per_load = (placed.groupBy(*LOAD)
                .agg(F.sum("order_weight").alias("w"), F.count(F.lit(1)).alias("n"),
                     F.sum("order_value").alias("v"))
                .join(load_limits, LOAD, "left"))
    l2 = shape(per_load.where(F.col("w") > F.col("max_weight")), "L2", F.col("load_id"),
               measured=F.col("w"), limit=F.col("max_weight"))
    l4 = shape(per_load.where(F.col("n") > F.col("max_orders")), "L4", F.col("load_id"),
               measured=F.col("n"), limit=F.col("max_orders"))
    per_client = (placed.groupBy(*PLAN, "client_id")
                  .agg(F.countDistinct("load_id").alias("loads")).where(F.col("loads") > 1))
    l5 = shape(per_client, "L5", client=F.col("client_id"), measured=F.col("loads"),
               limit=F.lit(1))
    l6 = (placed.where(F.col("restricted") == 1)
          .join(load_limits.select(*LOAD, "restricted_ok"), LOAD, "left")
          .where(~F.coalesce(F.col("restricted_ok"), F.lit(True))))
    l6 = shape(l6, "L6", F.col("load_id"), F.col("client_id"), F.col("order_id"))
    areas = placed.select(*LOAD, "sub_region_id").distinct()
    pairs = (areas.withColumnRenamed("sub_region_id", "area_a")
             .join(areas.withColumnRenamed("sub_region_id", "area_b"), LOAD)
             .where(F.col("area_a") < F.col("area_b"))
             .join(area_dist.select(*PLAN, "area_a", "area_b", "distance_fixed"),
                   PLAN + ["area_a", "area_b"], "left")
             .where(F.col("distance_fixed") > F.lit(max_km * 1000)))
    l7 = shape(pairs, "L7", F.col("load_id"), a=F.col("area_a"), b=F.col("area_b"),
               measured=F.col("distance_fixed"), limit=F.lit(max_km * 1000))
    out = l1.unionByName(l2).unionByName(l4).unionByName(l5).unionByName(l6).unionByName(l7)
    if enforce_min_value:
        l3 = shape(per_load.where(F.col("v") < F.col("min_value")), "L3", F.col("load_id"),
                   measured=F.col("v"), limit=F.col("min_value"))
        out = out.unionByName(l3)
    return out.select(*cols)


def seed_routes(client_loads: DataFrame, client_numbers: DataFrame) -> DataFrame:
    """Per load: its clients' 1-based positions in the routing stop order.

    ``client_loads`` maps (plan, client_id) to load_id; ``client_numbers``
    gives each client's 0-based number ``i`` among the plan's routable clients.
    """
    df = client_loads.join(client_numbers.select(*PLAN, "client_id", "i"), PLAN + ["client_id"])
    return (df.groupBy(*LOAD)
            .agg(F.sort_array(F.collect_set((F.col("i") + 1).cast("int"))).alias("positions"))
            .withColumn("clients", F.size("positions").cast("int")))
