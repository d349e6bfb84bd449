"""Date and time expressions that are independent of the session time zone.

All timestamps are stored as ``timestamp_ntz`` in UTC. Timezone-aware timestamps are used only
where Spark requires them: for offset parsing and watermarks.
"""

import re
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import divide_truncate

_FIXED_OFFSET = re.compile(r"(?:UTC)?([+-])(\d\d):(\d\d)")


def _epoch() -> Column:
    return midnight(date(1970, 1, 1))


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.expr("INTERVAL 1 MINUTE") * count


def midnight(day: Column | date) -> Column:
    """Return the timestamp at the start of ``day``."""
    return F.lit(day).cast("timestamp_ntz")


def date_of(time: Column | str) -> Column:
    """Return the calendar date of ``time``."""
    return F.to_date(time)


def is_weekend(day: Column | str) -> Column:
    """Check whether ``day`` is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def window_start(time: Column | str, window_minutes: int) -> Column:
    """Return the start of the tumbling window containing ``time``.

    Spark allows only one time window expression per projection and drops rows with a null time.
    """
    return F.window(time, f"{window_minutes} minutes")["start"]


def window_index(start: Column, window_minutes: int) -> Column:
    """Return the sequential index, counted from the epoch, of the window beginning at ``start``."""
    return divide_truncate(whole_seconds_between(_epoch(), start), 60 * window_minutes)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds elapsed from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, truncated to an integer."""
    return (end - start).cast("bigint")


def to_instant(time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a timezone-aware timestamp."""
    return F.timestamp_seconds(seconds_between(_epoch(), time))


def from_instant(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def utc_now() -> Column:
    """Return the start time of the current query or micro-batch in UTC."""
    return from_instant(F.current_timestamp())


def utc_today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def in_zone(time: Column, zone: str) -> Column:
    """Convert UTC ``time`` to local time in ``zone``, an offset like ``+05:30`` or a region ID."""
    if zone == "UTC":
        return time
    if offset_match := _FIXED_OFFSET.fullmatch(zone):
        sign, offset_hours, offset_minutes = offset_match.groups()
        return time + minutes(
            int(sign + offset_hours) * 60 + int(sign + offset_minutes)
        )
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), time)


def parse_iso_time(text: Column) -> Column:
    """An ISO-8601 date and time in UTC; null unless it is well formed and real.

    Seconds, fraction and offset are optional, and a missing offset means UTC. A bare cast would
    also take a lone year, surrounding blanks or a zone name.
    """
    prefix = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"
    seconds = r":[0-9]{2}(?:\.[0-9]+)?"
    offset = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
    normalised = (
        F.when(text.rlike(rf"{prefix}{seconds}{offset}\z"), text)
        .when(text.rlike(rf"{prefix}{seconds}\z"), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(rf"{prefix}{offset}\z"), F.regexp_replace(text, prefix, "$0:00")
        )
        .when(text.rlike(rf"{prefix}\z"), F.concat(text, F.lit(":00Z")))
    )
    return from_instant(normalised.try_cast("timestamp_ltz"))


def format_iso_time(time: Column) -> Column:
    """Format ``time`` as ISO-8601 with a UTC offset and, if non-zero, six-digit microseconds."""
    text = time.cast("string")
    padded = F.rpad(text, F.when(text.contains("."), 26).otherwise(19), "0")
    return F.concat(F.replace(padded, F.lit(" "), F.lit("T")), F.lit("+00:00"))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null if it is malformed or invalid."""
    return F.when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
