"""Fare parsing and banding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default fare band thresholds in the fare's own currency units:
# low <= 5000 < medium <= 10000 < high.
LOW_MAX = 5000
MEDIUM_MAX = 10000


def variant_price(v: Column, decimal_text: bool = False) -> Column:
    """Whole-number fare from a JSON price held as a variant.

    A JSON number is truncated toward zero. By default a JSON string keeps
    only its digits 0-9 read as one whole number, so sign and decimal point
    are lost ("6,200.50" gives 620050). With ``decimal_text`` a string is
    read as a number instead: grouping commas and symbols are dropped, a
    leading minus and the decimal point kept, then truncated ("6,200.50"
    gives 6200). A string without digits, JSON null, any other kind of value
    or an absent member gives NULL.
    """
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    if decimal_text:
        number = F.regexp_extract(F.regexp_replace(as_text, ",", ""), r"-?[0-9]+(\.[0-9]+)?", 0)
        from_text = F.when(number != "", number.try_cast("decimal(38,9)").try_cast("bigint"))
    else:
        digits = F.regexp_replace(as_text, r"[^0-9]", "")
        from_text = F.when(digits != "", digits.try_cast("bigint"))
    numeric = kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)")
    from_number = F.coalesce(
        F.try_variant_get(v, "$", "decimal(38,9)").try_cast("bigint"),
        F.try_variant_get(v, "$", "double").try_cast("bigint"),
    )
    return F.when(kind == "STRING", from_text).when(numeric, from_number)


def price_band(price: Column, low_max: float = LOW_MAX, medium_max: float = MEDIUM_MAX) -> Column:
    """'low', 'medium' or 'high' by inclusive upper bounds; NULL price, NULL band."""
    return (
        F.when(price <= low_max, F.lit("low"))
        .when(price <= medium_max, F.lit("medium"))
        .when(price > medium_max, F.lit("high"))
    )


def is_positive_finite(c: Column) -> Column:
    """Non-NULL, not NaN, not infinite and greater than zero."""
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c > 0)
    )
