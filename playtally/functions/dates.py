"""Date arithmetic in UTC, independent of the session time zone."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    lit,
    substring_index,
    trunc,
    unix_seconds,
)

from playtally.functions.numbers import floor_div

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor_div(unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def day_literal(day: str) -> Column:
    return lit(day).cast("date")


def format_day(column: str) -> Column:
    """Format the named date column as yyyy-MM-dd, the date format used in all results."""
    return col(column).cast("string").alias(column)


def is_in_days(column: str, days: Iterable[str]) -> Column:
    """Build a predicate for the given yyyy-MM-dd days that can be pushed down to Parquet statistics."""
    return col(column).isin([day_literal(day) for day in sorted(days)])


def distinct_days(df: DataFrame, column: str = "listen_date") -> set[str]:
    """Collect the distinct days in a date column. The result size is bounded by the date range, not the row count."""
    return {
        day
        for (day,) in df.select(column)
        .distinct()
        .dropna()
        .select(format_day(column))
        .collect()
    }


def distinct_months(days: Iterable[str]) -> set[str]:
    """Return the distinct yyyy-MM months of the given yyyy-MM-dd days."""
    return {day.rpartition("-")[0] for day in days}


def period_start(grain: str, day: Column) -> Column:
    """Truncate `day` to the 'day', 'week' or 'month' grain. Return null for 'all', which has no start date."""
    if grain == "all":
        return lit(None).cast("date")
    return day if grain == "day" else trunc(day, grain)


def period_label(grain: str, day: Column) -> Column:
    """Return the period label for `grain`: the day, the week's Monday, yyyy-MM or 'all'."""
    if grain == "all":
        return lit("all")
    first_day = period_start(grain, day).cast("string")
    return substring_index(first_day, "-", 2) if grain == "month" else first_day


def date_genre_key(day: Column | str, genre: Column | str) -> Column:
    """Build the serving key '<day>#<genre>'. No escaping is needed, as the first '#' is always the delimiter."""
    return concat_ws("#", day, genre)
