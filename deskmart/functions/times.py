"""Timestamp parsing, truncation and formatting in UTC, regardless of the session time zone."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timezone,
    date_from_unix_date,
    expr,
    floor,
    length,
    lit,
    replace,
    rtrim,
    timestamp_add,
    timestamp_seconds,
    trim,
    trunc,
    unix_seconds,
    upper,
    when,
)

_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_TIMESTAMP_PATTERN = rf"(?i)\A *(?!0000)\d{{4}}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?{_TIMEZONE_PATTERN}?)? *\z"
_SECONDS_PER_DAY = 86_400


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime to a timestamp, or null if invalid. Values without an offset are UTC."""
    iso = upper(trim(text))
    with_zone = (
        when(length(iso) == len("YYYY-MM-DD"), concat(iso, lit("T00:00:00Z")))
        .when(iso.rlike(_TIMEZONE_PATTERN + "$"), iso)
        .otherwise(concat(iso, lit("Z")))
    )
    # Resolving a time zone suffix costs more than the rest of the parse, so omit the Z in a UTC session.
    # The optimizer constant-folds this branch.
    normalized = when(
        current_timezone().isin("UTC", "Etc/UTC"), rtrim(iso, lit("Z"))
    ).otherwise(with_zone)
    return when(text.rlike(_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(instant), "month")


def truncate_to_utc_day(instant: Column | str) -> Column:
    """Truncate a timestamp to midnight UTC."""
    return timestamp_seconds(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY) * _SECONDS_PER_DAY
    )


def start_of_day_literal(day: date) -> Column:
    """Return midnight UTC of ``day`` as a literal, which allows predicate pushdown."""
    return expr(f"TIMESTAMP '{day.isoformat()} 00:00:00Z'")


def date_partition_filter(date_col: str, days: Collection[date]) -> Column:
    """Build a predicate that matches ``date_col`` against ``days`` and supports partition pruning."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return expr(f"{date_col} IN ({literals})") if days else lit(False)


def format_iso_seconds(instant: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SSZ``, truncating fractional seconds."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(instant), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return concat(replace(utc_ntz.cast("string"), lit(" "), lit("T")), lit("Z"))


def format_utc_midnight(day: Column) -> Column:
    """Format a date as ``YYYY-MM-DD 00:00:00+00:00``, the format KPI consumers expect."""
    return concat(day.cast("string"), lit(" 00:00:00+00:00"))
