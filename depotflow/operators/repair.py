"""Coordinate repair of order lines.

Every line gets an order point (where the client is) and an area point (where
its district is). Steps run in a fixed order and treat each axis on its own:

1. parse the location text; null, non-numeric or three-part text reads as '0';
2. a null own area axis clears ``is_belong``; a zero parsed axis clears both
   ``is_belong`` and ``location_matched``;
3. the area point is the lookup's value where present, else the line's own;
4. an unconfirmed line (both flags 0) is snapped to its area point;
5. a null order axis takes the parsed axis back;
6. a null area axis takes the order axis;
7. any axis still null or 0 takes the depot's.

Both joins are to small fixed dimensions (areas and depots), which Spark
broadcasts under its size threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.coords import parsed_point


def _unknown(c: Column) -> Column:
    return c.isNull() | (c == 0.0)


def repair_coordinates(lines: DataFrame, sub_regions: DataFrame, depots: DataFrame,
                       keep_steps: bool = False) -> DataFrame:
    """Add order_latitude/longitude and area_latitude/longitude to each line.

    ``location_matched`` and ``is_belong`` are replaced by their values after
    step 2, and ``second_leg`` is 1 for delivery period 2. With ``keep_steps``
    the result also carries ``snapped`` (step 4 applied) and ``used_depot``
    (step 7 applied to some axis), for data-quality reports.
    """
    lookup = sub_regions.select(
        "sub_region_id",
        F.col("subregion_latitude").alias("_lk_lat"),
        F.col("subregion_longitude").alias("_lk_lon"))
    depot = depots.select("depot_id", F.col("latitude").alias("_dp_lat"),
                          F.col("longitude").alias("_dp_lon"))
    df = (lines.join(lookup, "sub_region_id", "left")
          .join(depot, "depot_id", "left"))

    p_lat, p_lon = parsed_point("order_coordinates")
    df = df.withColumns({"_p_lat": p_lat, "_p_lon": p_lon})

    # step 2: flags
    own_missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    order_zero = (F.col("_p_lat") == 0.0) | (F.col("_p_lon") == 0.0)
    order_zero = F.coalesce(order_zero, F.lit(False))
    df = df.withColumns({
        "is_belong": F.when(own_missing | order_zero, F.lit(0)).otherwise(F.col("is_belong")),
        "location_matched": F.when(order_zero, F.lit(0)).otherwise(F.col("location_matched")),
    })
    # step 3: area point
    df = df.withColumns({
        "_a_lat": F.coalesce(F.col("_lk_lat"), F.col("latitude")),
        "_a_lon": F.coalesce(F.col("_lk_lon"), F.col("longitude")),
    })
    # step 4: snap unconfirmed lines
    snapped = F.coalesce((F.col("location_matched") == 0) & (F.col("is_belong") == 0),
                         F.lit(False))
    df = df.withColumn("_snapped", snapped)
    df = df.withColumns({
        "_o_lat": F.when(F.col("_snapped"), F.col("_a_lat")).otherwise(F.col("_p_lat")),
        "_o_lon": F.when(F.col("_snapped"), F.col("_a_lon")).otherwise(F.col("_p_lon")),
    })
    # step 5: restore parsed axes
    df = df.withColumns({
        "_o_lat": F.coalesce(F.col("_o_lat"), F.col("_p_lat")),
        "_o_lon": F.coalesce(F.col("_o_lon"), F.col("_p_lon")),
    })
    # step 6: backfill area axes
    df = df.withColumns({
        "_a_lat": F.coalesce(F.col("_a_lat"), F.col("_o_lat")),
        "_a_lon": F.coalesce(F.col("_a_lon"), F.col("_o_lon")),
    })
    # step 7: fall back to the depot
    axes = {"order_latitude": ("_o_lat", "_dp_lat"), "order_longitude": ("_o_lon", "_dp_lon"),
            "area_latitude": ("_a_lat", "_dp_lat"), "area_longitude": ("_a_lon", "_dp_lon")}
    used_depot = F.lit(False)
    for own, _ in axes.values():
        used_depot = used_depot | _unknown(F.col(own))
    df = df.withColumn("_used_depot", used_depot)
    df = df.withColumns({
        name: F.when(_unknown(F.col(own)), F.col(dep)).otherwise(F.col(own))
        for name, (own, dep) in axes.items()
    })
    df = df.withColumn("second_leg",
                       F.when(F.col("delivery_period") == 2, F.lit(1)).otherwise(F.lit(0)))
    if keep_steps:
        df = df.withColumnsRenamed({"_snapped": "snapped", "_used_depot": "used_depot"})
    return df.drop(*[c for c in df.columns if c.startswith("_")])


REPAIR_COLUMNS = ["delivery_date", "depot_id", "client_id", "order_id", "product_id",
                  "sub_region_id", "order_latitude", "order_longitude", "area_latitude",
                  "area_longitude", "location_matched", "is_belong", "second_leg"]
