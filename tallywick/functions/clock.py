"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` use the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers are independent of the time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, format_string, substring, when

from tallywick.functions.columns import as_column
from tallywick.functions.numbers import int_div

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MILLISECOND = "INTERVAL '0.001' SECOND"

# Timestamps use the format yyyyMMddHHmmssSSS. The regex validates the time of day; the cast validates the date.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{8}(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9][0-9]{3}"
)
_TIMESTAMP_FIELDS = [(1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 5)]


def to_millis(ts: Column | str) -> Column:
    """Return whole milliseconds since midnight on 0001-01-01, so the result modulo ``DAY_MS`` is the time of day."""
    return int_div(as_column(ts) - expr(_ORIGIN), expr(_MILLISECOND))


def from_millis(millis: Column) -> Column:
    """Convert milliseconds back to a timestamp. Inverse of :func:`to_millis`."""
    return expr(_ORIGIN) + expr(_MILLISECOND) * millis


def parse_timestamp(text: Column) -> Column:
    """Parse the first 17 characters of ``text`` as a timestamp, returning null if invalid."""
    year, month, day, hour, minute, millis = (
        substring(text, *field) for field in _TIMESTAMP_FIELDS
    )
    midnight = concat_ws("-", year, month, day).try_cast("date").cast("timestamp_ntz")
    time_of_day = (
        hour.cast("int") * HOUR_MS + minute.cast("int") * MINUTE_MS + millis.cast("int")
    )
    return when(
        text.rlike(_TIMESTAMP_PATTERN), midnight + expr(_MILLISECOND) * time_of_day
    )


def format_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmssSSS``."""
    day = as_column(ts).cast("date")
    fields = (
        F.year(day),
        F.month(day),
        F.day(day),
        F.hour(ts),
        F.minute(ts),
        to_millis(ts) % MINUTE_MS,
    )
    return format_string("%04d%02d%02d%02d%02d%05d", *fields)
