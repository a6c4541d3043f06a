"""Parsing of statement trade times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first statement time: d/M/yy H:m:s with one or two digit fields,
# '/' in the date, ':' in the time and exactly one space between.
TRADE_TIME_PATTERN = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
)

# Two-digit years below this pivot are 20yy, the rest 19yy.
CENTURY_PIVOT = 69


def parse_trade_time(col: Column | str) -> Column:
    """Parse ``d/M/yy H:m:s`` text (UTC) into a timestamp, or null.

    Null for null or empty text, another layout, surrounding white space, or
    an impossible date or time (31/02/25, 25:61:00).  Runs fully inside the
    JVM: a regex match plus ``try_make_timestamp``.
    """
    c = F.col(col) if isinstance(col, str) else col

    def part(i: int) -> Column:
        return F.regexp_extract(c, TRADE_TIME_PATTERN, i).try_cast("int")

    yy = part(3)
    year = F.when(yy < CENTURY_PIVOT, yy + 2000).otherwise(yy + 1900)
    hour, minute, second = part(4), part(5), part(6)
    ts = F.try_make_timestamp(
        year, part(2), part(1), hour, minute, second.cast("decimal(8,6)"), F.lit("UTC")
    )
    ok = c.rlike(TRADE_TIME_PATTERN) & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(F.coalesce(ok, F.lit(False)), ts)
