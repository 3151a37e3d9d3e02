"""Parsing of the feeds' timestamp texts and calendar-day keys.

A timestamp text is valid when it is exactly ``yyyy-MM-dd HH:mm:ss`` or
exactly ``yyyy-MM-dd`` and names a real calendar moment: hours 00-23,
minutes and seconds 00-59, and a day that exists in its month.  Everything
else (``2023-02-30 10:15:00``, ``2023/03/05 09:00:00``, ``2023-03-05 junk``,
empty text) parses to NULL.  Values are zone-free wall-clock times
(``timestamp_ntz``), so results never depend on the session time zone.

All helpers are built-in column expressions and stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted text: a date, optionally followed by a clock time.
TIMESTAMP_TEXT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$")

# The same rule for DuckDB, used by the independent SQL beside the queries.
DUCKDB_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_timestamp(c: str | Column) -> Column:
    """Text to ``timestamp_ntz``; NULL for null, empty or invalid text."""
    text = _col(c)

    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).try_cast("int")

    has_time = F.length(text) == 19
    ts = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2),
        F.when(has_time, part(12, 2)).otherwise(F.lit(0)),
        F.when(has_time, part(15, 2)).otherwise(F.lit(0)),
        F.when(has_time, part(18, 2)).otherwise(F.lit(0)))
    # The pattern's end also matches before a final line feed, so the length is checked too.
    return F.when(text.rlike(TIMESTAMP_TEXT_PATTERN) & F.length(text).isin(10, 19), ts)


def is_valid_timestamp(c: str | Column) -> Column:
    """True when the text parses; false for null, empty and invalid text."""
    return parse_feed_timestamp(c).isNotNull()


def day_key(ts: str | Column) -> Column:
    """``yyyyMMdd`` integer of the calendar day of a timestamp or date."""
    t = _col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    t = _col(ts)
    return F.make_date(F.year(t), F.month(t), F.lit(1))


def duckdb_timestamp(col: str) -> str:
    """DuckDB expression parsing a feed text the same way (for the independent SQL)."""
    return (f"(CASE WHEN regexp_full_match({col}, '{DUCKDB_TIMESTAMP_PATTERN}') THEN "
            f"coalesce(try_strptime({col}, '%Y-%m-%d %H:%M:%S'), "
            f"try_strptime({col}, '%Y-%m-%d')) END)")


def duckdb_valid(col: str) -> str:
    return f"({duckdb_timestamp(col)} IS NOT NULL)"
