"""Column expressions that extract metadata from log file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, substring_index

from flowgauge.functions import clock
from flowgauge.functions.numbers import as_column

# File name prefix that the flow collector uses for every capture file.
LOG_PREFIX = "nfcapd"


def is_log_name(filename: Column | str = "filename") -> Column:
    """Check whether a file name has the flow log prefix (case-sensitive)."""
    return as_column(filename).startswith(LOG_PREFIX)


def batch_tag(filename: Column | str = "filename") -> Column:
    """Return the second-to-last dot-separated part of a name, or the whole name if it has no dot."""
    return substring_index(substring_index(filename, ".", -2), ".", 1)


def capture_time(filename: Column | str = "filename") -> Column:
    """Parse a name's first 12 consecutive digits (``yyyyMMddHHmm``) to epoch micros, or null."""
    ts_digits = regexp_extract(filename, r"\d{12}", 0)
    ts_text = regexp_replace(ts_digits, "(....)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:00")
    return clock.timestamp_to_micros(clock.parse_timestamp(ts_text))
