"""Column expressions for parsing and deriving dates, independent of the session time zone."""

from collections.abc import Collection, Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    lit,
    month,
    regexp_replace,
    trunc,
    when,
    year,
)

# Spark casts accept padding, trailing text and the year 0, so validate the format first.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_YEAR_FIRST_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d?-\d\d?\z"
_DAY_FIRST_PATTERN = rf"\A(\d\d?)/(\d\d?)/({_YEAR_PATTERN})\z"
_TIMESTAMP_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-M-d`` or ``d/M/yyyy``. Other formats and invalid dates become null."""
    year_first = when(text.rlike(_YEAR_FIRST_PATTERN), text).when(
        text.rlike(_DAY_FIRST_PATTERN),
        regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1"),
    )
    return year_first.try_cast("date")


def parse_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``. Other formats and invalid timestamps become null."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text).try_cast("timestamp_ntz")


def date_key(day: Column | str) -> Column:
    """Return the date dimension key as a ``yyyymmdd`` integer."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return trunc(day, "month").alias("month_start")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two ``timestamp_ntz`` columns, rounded to two decimal places."""
    return F.round((end - start).cast("decimal(20,6)"), 2).cast("decimal(14,2)")


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a typed null if ``day`` is None."""
    return lit(day and day.isoformat()).cast("date")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would apply the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_array(dates: Iterable[date]) -> Column:
    """Return an array of date literals, preserving input order."""
    return expr(f"array({_format_date_literals(dates)})").cast("array<date>")


def is_in_dates(column: str, dates: Collection[date]) -> Column:
    """Build an ``IN`` predicate on ``dates`` that Spark can push down to the file scan."""
    return (
        expr(f"{column} IN ({_format_date_literals(sorted(dates))})")
        if dates
        else lit(False)
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the warehouse."""
    return datetime.now(UTC).replace(tzinfo=None)


def _format_date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
