"""Time parsing, calendar parts and link normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ISO-8601 instants as the sports API writes them, with or without seconds and fractions.
ISO_PATTERNS = [
    "yyyy-MM-dd'T'HH:mm:ss.SSSX",
    "yyyy-MM-dd'T'HH:mm:ssX",
    "yyyy-MM-dd'T'HH:mmX",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text) -> Column:
    """Instant from ISO text in UTC (session zone), seconds optional; null when unparsable."""
    t = F.trim(_col(text))
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(p)) for p in ISO_PATTERNS])


def normalize_ref(link) -> Column:
    """Turn a leading 'http://' into 'https://' so equal links compare equal."""
    return F.regexp_replace(_col(link), r"^http://", "https://")


def calendar_parts(ts) -> dict[str, Column]:
    """Year, month, day of month and weekday (Monday = 0) of a timestamp, all null for null."""
    c = _col(ts)
    return {
        "game_year": F.year(c),
        "game_month": F.month(c),
        "game_day": F.dayofmonth(c),
        "game_dayofweek": F.weekday(c),
    }
