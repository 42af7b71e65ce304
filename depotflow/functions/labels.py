"""Labels printed on run sheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Driver prefix used on run sheets: the Arabic word for delivery representative.
DRIVER_PREFIX = "مندوب"


def driver_label(driver_number, run_number, prefix: str = DRIVER_PREFIX) -> Column:
    """'<prefix> <driver>-<run>', for example 'مندوب 2-1'."""
    driver_number = F.col(driver_number) if isinstance(driver_number, str) else driver_number
    run_number = F.col(run_number) if isinstance(run_number, str) else run_number
    return F.concat(F.lit(prefix + " "), driver_number.cast("string"), F.lit("-"),
                    run_number.cast("string"))
