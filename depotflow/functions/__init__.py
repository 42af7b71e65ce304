"""Column expressions: distances, fixed point, coordinate text, dates, labels."""

from depotflow.functions.coords import coordinate_parts, coordinate_status, parsed_point
from depotflow.functions.fixed import (floored_weight, from_fixed, nan_to_null, to_fixed,
                                       truncate_fixed)
from depotflow.functions.geo import EARTH_RADIUS_KM, haversine_km, haversine_m_trunc
from depotflow.functions.labels import DRIVER_PREFIX, driver_label

__all__ = [
    "coordinate_parts", "coordinate_status", "parsed_point",
     "floored_weight", "from_fixed",
    "nan_to_null", "to_fixed", "truncate_fixed", "EARTH_RADIUS_KM", "haversine_km",
    "haversine_m_trunc", "DRIVER_PREFIX", "driver_label",
]
