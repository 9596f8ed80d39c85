"""Convert and format ``timestamp_ntz`` values independently of the session time zone.

This module avoids ``date_format``, ``unix_millis`` and casts to ``timestamp`` because they apply
the session time zone and shift times that fall in a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlore.functions.text import render_template

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"

# The first and last millisecond of the years 1 to 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

_LONG_DATETIME_TEMPLATE = "{month} {day}, {year} at {hour}:{minute} {half}"
_MONTHS = "January February March April May June July August September October November December"
_MONTH_NAMES = ",".join(
    f"{number:02d}:{name}" for number, name in enumerate(_MONTHS.split(), 1)
)
_CLOCK_HOURS = ",".join(f"{hour:02d}:{hour % 12 or 12:02d}" for hour in range(24))

_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to ``timestamp_ntz``, or null outside the years 1 to 9999."""
    valid_millis = F.when(millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), millis)
    return F.timestamp_add("MILLISECOND", valid_millis, F.expr(_EPOCH))


def to_epoch_millis(time: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch milliseconds, rounding down."""
    return F.floor((time - F.expr(_EPOCH)).cast("decimal(18, 6)") * 1000).cast("bigint")


def to_epoch_micros(time: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds."""
    return ((time - F.expr(_EPOCH)).cast("decimal(18, 6)") * 1_000_000).cast("bigint")


def format_long_datetime(time: Column) -> Column:
    """A wall-clock time as text like ``March 05, 2024 at 09:05 AM``."""
    text = time.cast("string")
    hour = F.substring(text, 12, 2)
    parts = {
        "month": F.str_to_map(F.lit(_MONTH_NAMES))[F.substring(text, 6, 2)],
        "day": F.substring(text, 9, 2),
        "year": F.substring(text, 1, 4),
        "hour": F.str_to_map(F.lit(_CLOCK_HOURS))[hour],
        "minute": F.substring(text, 15, 2),
        "half": F.when(hour < "12", "AM").otherwise("PM"),
    }
    return render_template(_LONG_DATETIME_TEMPLATE, parts)


def format_epoch_millis(millis: Column) -> Column:
    """Format epoch milliseconds as a long datetime, or as the raw number outside years 1-9999."""
    return F.coalesce(
        format_long_datetime(from_epoch_millis(millis)), millis.cast("string")
    )


def format_time_text(text: Column) -> Column:
    """Text like ``2024-03-05 09:05:00`` or ``2024-3-5 9:5:0`` in long form; other text as it is."""
    parsed = F.when(text.rlike(_DATETIME_PATTERN), text).try_cast("timestamp_ntz")
    return F.coalesce(format_long_datetime(parsed), text)
