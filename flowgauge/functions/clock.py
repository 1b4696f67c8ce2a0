"""Wall-clock arithmetic that is independent of the session time zone.

Routers log local time without a zone. Spark's ``date_trunc`` and ``date_format`` convert such
timestamps through the session time zone, which shifts any that fall in a daylight-saving gap.
Operators therefore work in epoch microseconds (since 1970-01-01 00:00) and convert back to
timestamps as the last step.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    overlay,
    pmod,
    replace,
    substring,
    substring_index,
    when,
)

from flowgauge.functions.numbers import as_column, div

MILLISECOND = 1000
SECOND = 1000 * MILLISECOND
MINUTE = 60 * SECOND
FIVE_MINUTES = 5 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?\z"


def datetime_to_micros(dt: datetime) -> int:
    """Convert a naive Python datetime to epoch microseconds."""
    return (dt - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def timestamp_to_micros(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds."""
    return div(as_column(timestamp) - expr(_EPOCH), expr(_MICROSECOND))


def micros_to_timestamp(micros: Column | str) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``."""
    return expr(_EPOCH) + expr(_MICROSECOND) * as_column(micros)


def micros_to_date(micros: Column | str) -> Column:
    """Convert epoch microseconds to a date."""
    return micros_to_timestamp(micros).cast("date")


def floor_to_window(micros: Column | str, width: int) -> Column:
    """Round ``micros`` down to the start of its tumbling window of ``width`` microseconds."""
    micros = as_column(micros)
    return micros - pmod(micros, lit(width))


def flow_end() -> Column:
    """Return a flow's end time in epoch microseconds."""
    return timestamp_to_micros("start_ts") + col("duration_ms") * MILLISECOND


def flow_end_window(width: int) -> Column:
    """Return the start of the tumbling window in which a flow ends, in epoch microseconds."""
    return floor_to_window(flow_end(), width)


def minute_label(micros: Column | str) -> Column:
    """Format epoch microseconds as ``yyyy-MM-dd-HH:mm``."""
    minute_text = substring_index(micros_to_timestamp(micros).cast("string"), ":", 2)
    return replace(minute_text, lit(" "), lit("-"))


def hour_label(label: Column | str) -> Column:
    """Return the ``yyyy-MM-dd-HH`` prefix of a minute label."""
    return substring(label, 1, len("yyyy-MM-dd-HH"))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fraction]`` as a ``timestamp_ntz``, or null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_minute_label(label: Column | str) -> Column:
    """Parse a minute label into epoch microseconds, or null if invalid."""
    label = as_column(label)
    ts_text = concat(overlay(label, lit(" "), 11), lit(":00"))
    return when(
        substring(label, 11, 1) == "-", timestamp_to_micros(parse_timestamp(ts_text))
    )
