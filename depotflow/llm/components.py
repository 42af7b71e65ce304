"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.columns import stage


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """``links`` with ``low``: the smallest of node ``a`` and its neighbours."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(low.select("a", F.least("a", "low").alias("low")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node: ``node`` and ``root``, the smallest node it can reach.

    ``links`` has two columns of equal type; direction and repeats do not matter.
    Each round ties every node's larger neighbours, then its smaller ones, to the
    smallest node nearby, until each component is a star around its root. All
    steps are joins and aggregates, so no component has to fit one task.
    """
    a, b = links.columns
    links = stage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                  .where("a > b").distinct(), "links")
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        state = seen
        both = links.union(links.select("b", "a"))
        large = (_smallest_neighbour(both).where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        small = _smallest_neighbour(large)
        links = stage(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(small.select("a", "low")).where("a > b").distinct(), "links")
