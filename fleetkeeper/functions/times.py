"""Expressions for ``timestamp_ntz`` values.

Spark's formatting and truncation functions convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def time_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def extract_timestamp(text: Column | str, pattern: str) -> Column:
    """Extract the pattern's first capture group as a timestamp, or null if it is invalid."""
    return F.regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")


def parse_leading_timestamp(line: Column | str) -> Column:
    """Parse a log line's leading ``yyyy-MM-dd HH:mm:ss`` timestamp. A space must follow it."""
    return extract_timestamp(line, rf"\A({DATE_PATTERN} {TIME_PATTERN}) ")


def strip_leading_timestamp(line: Column | str) -> Column:
    """Remove a line's leading timestamp and the space after it."""
    return F.substr(line, F.lit(TIMESTAMP_LENGTH + 2))


def format_timestamp(time_col: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.expr(f"substring_index(CAST({time_col} AS string), '.', 1)")


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.expr(f"CAST({end} - {start} AS bigint)")


def hour_start(time_col: str) -> Column:
    midnight = f"CAST(CAST({time_col} AS date) AS timestamp_ntz)"
    return F.expr(f"{midnight} + make_dt_interval(0, hour({time_col}))")


def weekly_partition_spec(time_col: str) -> dict[str, str]:
    """Return a spec that partitions a table by the Monday of the timestamp's ISO week."""
    return {
        time_col: f"date_sub(CAST({time_col} AS date), weekday(CAST({time_col} AS date)))"
    }


def week_start(time_col: str) -> Column:
    return F.expr(weekly_partition_spec(time_col)[time_col])
