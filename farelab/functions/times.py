"""Local departure and arrival times from search responses.

Leg times arrive in four shapes, tried in this order: 'yyyy-M-d H:mm',
'yyyy-M-d h:mm a', 'H:mm' and 'h:mm a', where ``a`` is AM or PM in any case
and hours have one or two digits. A bare time takes the search's travel date
and never rolls over to the next day. Anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FULL = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2})(?: ([AaPp][Mm]))?$"
_BARE = r"^\d{1,2}:\d{2}(?: [AaPp][Mm])?$"


def parse_leg_time(text: Column, travel_date: Column) -> Column:
    """Parse a leg time into TIMESTAMP_NTZ; a bare time uses ``travel_date``."""
    full = F.when(
        text.rlike(_BARE), F.concat(F.date_format(travel_date, "yyyy-M-d"), F.lit(" "), text)
    ).otherwise(text)

    def part(i: int) -> Column:
        return F.regexp_extract(full, _FULL, i)

    matched = full.rlike(_FULL)
    hour = part(4).cast("int")
    meridiem = F.upper(part(6))
    hour24 = (
        F.when(meridiem == "", F.when(hour <= 23, hour))
        .when((hour >= 1) & (hour <= 12) & (meridiem == "AM"), hour % 12)
        .when((hour >= 1) & (hour <= 12) & (meridiem == "PM"), hour % 12 + 12)
    )
    minute = part(5).cast("int")
    return F.when(
        matched & hour24.isNotNull() & (minute <= 59),
        F.try_make_timestamp_ntz(
            part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), hour24, minute, F.lit(0)
        ),
    )
