"""Great-circle distance as a JVM-side column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km on a sphere of radius 6,371 km.

    Null in any input gives null. The inner term is clamped to [0, 1] so that
    rounding never pushes ``asin`` out of its domain.
    """
    lat1, lon1, lat2, lon2 = (F.col(c) if isinstance(c, str) else c
                              for c in (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    # greatest and least skip nulls; naming the inner term once has it worked out once
    known = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    a = F.when(known, F.greatest(F.least(a, F.lit(1.0)), F.lit(0.0)))
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def haversine_m_trunc(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle metres truncated toward zero, as a long."""
    return (haversine_km(lat1, lon1, lat2, lon2) * 1000.0).cast("long")
