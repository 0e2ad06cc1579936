"""Date key and elapsed time expressions, all independent of the session time zone."""

from datetime import datetime

from fedstar.config import UNKNOWN_KEY, Settings
from fedstar.functions.literals import literal


def _build_date_key(year: str, month_and_day: str, settings: Settings) -> str:
    in_range = f"{year} BETWEEN {settings.first_year} AND {settings.last_year}"
    return f"IF({in_range}, {year} * 10000L + {month_and_day}, {UNKNOWN_KEY})"


def to_date_key(date_expr: str, settings: Settings) -> str:
    """Convert a date to a yyyyMMdd integer key, or -1 if it is null or outside the configured year range."""
    return _build_date_key(
        f"year({date_expr})", f"month({date_expr}) * 100 + day({date_expr})", settings
    )


def to_year_end_key(year: str, settings: Settings) -> str:
    """Return the 31 December date key used for annual figures, or -1 outside the configured year range."""
    return _build_date_key(year, "1231", settings)


def date_key_to_year(date_key: str) -> str:
    """Extract the year from a date key, returning null for the unknown key (-1)."""
    return f"IF({date_key} = {UNKNOWN_KEY}, NULL, CAST({date_key} DIV 10000 AS INT))"


def date_key_to_date(date_key: str) -> str:
    """Convert a date key to a date, returning null for the unknown key (-1)."""
    month = f"CAST({date_key} DIV 100 % 100 AS INT)"
    day = f"CAST({date_key} % 100 AS INT)"
    return f"make_date({date_key_to_year(date_key)}, {month}, {day})"


def timestamp_or_now(timestamp: datetime | None) -> str:
    """Return the timestamp as a SQL expression, defaulting to the query execution time in UTC."""
    return (
        literal(timestamp) if timestamp else "convert_timezone('UTC', localtimestamp())"
    )


def hours_between(start: str, end: str) -> str:
    """Return the signed number of hour boundaries crossed, e.g. 1 from 10:59 to 11:01."""
    return f"(datediff(CAST({end} AS DATE), CAST({start} AS DATE)) * 24L + hour({end}) - hour({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return the signed number of whole-second boundaries crossed."""
    minutes = f"{hours_between(start, end)} * 60 + minute({end}) - minute({start})"
    return f"(({minutes}) * 60 + second({end}) - second({start}))"
