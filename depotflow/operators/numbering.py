"""Numbers for the rows of a plan, given without sorting a whole plan in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow import PLAN


def numbered_by_area(df: DataFrame, order: str, name: str) -> DataFrame:
    """Number each plan's rows from 0 by region, area and ``order``, in column ``name``.

    A row's number is its rank within its area plus the rows of the areas before,
    so that no task sorts a whole plan.
    """
    area = PLAN + ["region_id", "sub_region_id"]
    before = Window.partitionBy(*PLAN).orderBy("region_id", "sub_region_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(*area).agg(F.count(F.lit(1)).alias("_rows"))
               .select(*area, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    rank = F.row_number().over(Window.partitionBy(*area).orderBy(order)) - 1
    return (df.withColumn("_rank", rank).join(offsets, area)
            .withColumn(name, (F.col("_before") + F.col("_rank")).cast("int")).drop("_before", "_rank"))
