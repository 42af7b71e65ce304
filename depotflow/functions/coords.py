"""Reading the client location text ``"lat,lon"``.

The sales system sends the client's location as free text. Blanks around each
comma-separated part are ignored. A part is a number only if it matches a plain
decimal literal, so that engine-specific spellings (``1d``, ``NaN``) never count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


#: Two numbers without blanks or exponents, as nearly all texts are. They need no look at each part.
PLAIN_POINT = r"\A[+-]?[0-9]+([.][0-9]*)?,[+-]?[0-9]+([.][0-9]*)?\z"


def coordinate_parts(text) -> Column:
    """The text split on commas, each part stripped of surrounding white space."""
    text = F.col(text) if isinstance(text, str) else text
    return F.transform(F.split(text, ","),
                       lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))


def _all_numeric(parts: Column) -> Column:
    return F.forall(parts, lambda p: p.rlike(NUMBER_PATTERN))


def coordinate_status(text) -> Column:
    """'missing', 'invalid', 'zero', 'partial' or 'ok', first match wins."""
    text = F.col(text) if isinstance(text, str) else text
    parts = coordinate_parts(text)
    numeric = _all_numeric(parts)
    any_zero = F.exists(parts, lambda p: p.cast("double") == 0.0)
    return (F.when(text.isNull(), F.lit("missing"))
            .when(~numeric | (F.size(parts) > 2), F.lit("invalid"))
            .when(any_zero, F.lit("zero"))
            .when(F.size(parts) == 1, F.lit("partial"))
            .otherwise(F.lit("ok")))


def parsed_point(text) -> tuple[Column, Column]:
    """(latitude, longitude) read from the text.

    Null, non-numeric or more-than-two-part text reads as ``'0'``: latitude 0
    and longitude null. A missing second part is null.
    """
    text = F.col(text) if isinstance(text, str) else text
    parts = coordinate_parts(text)
    plain = text.rlike(PLAIN_POINT)
    usable = text.isNotNull() & _all_numeric(parts) & (F.size(parts) <= 2)
    lat = (F.when(plain, F.substring_index(text, ",", 1).cast("double"))
           .when(usable, F.get(parts, 0).cast("double")).otherwise(F.lit(0.0)))
    lon = (F.when(plain, F.substring_index(text, ",", -1).cast("double"))
           .when(usable, F.get(parts, 1).cast("double")))
    return lat, lon
