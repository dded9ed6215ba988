"""Lenient parsers for raw CSV text: malformed values become null and never fail a job.

The results are the same in every session time zone and with ANSI mode on or off. Each value
is validated before the cast, because a failing cast costs an exception per row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    current_timezone,
    inline,
    lit,
    octet_length,
    regexp_replace,
    struct,
    substring,
    timestamp_seconds,
    when,
)

_WHOLE_NUMBER = r"\A\s*[+-]?\d+\s*\z"
_NUMBER_WITH_FRACTION = r"\A\s*(?<sign>[+-]?)(?<digits>\d*)\.\d*\s*\z"
_TIME_WITHOUT_ZONE = r"\A\s*\d{4}(?:-\d\d?(?:-\d\d?(?:[ T][\d:.]+)?)?)?\s*\z"
_TIME_WITH_ZONE = r"\A\s*\d{4}-\d\d?-\d\d?[ T]\d\d?:\d\d?:\d\d?(?:\.\d*)? ?[A-Z+-]"


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def readable_long(text: Column) -> Column:
    """Parse a 64-bit integer, truncating any fraction: ' +007.9 ' is 7, while '1e3' and '1,200' are null."""
    truncated = regexp_replace(text, _NUMBER_WITH_FRACTION, "${sign}0${digits}")
    # With a digit at both ends, the cast has nothing to trim and accepts only digits, so most values skip the regex.
    use_fast_path = (
        _starts_with_digit(text)
        & _starts_with_digit(substring(text, -1, 1))
        & ~text.contains(".")
    )
    return when(use_fast_path | text.rlike(_WHOLE_NUMBER), text.try_cast("long")).when(
        text.rlike(_NUMBER_WITH_FRACTION), truncated.try_cast("long")
    )


def readable_instant(text: Column) -> Column:
    """Parse an ISO-style date or timestamp, as UTC unless it has a zone. Omitted fields default to their minimum."""
    # Nearly all values look like '2024-06-25 17:43:13', and checking fixed positions is far cheaper than a regex.
    use_fast_path = (
        (octet_length(text) == 19)
        & (substring(text, 5, 1) == "-")
        & (substring(text, 17, 1) == ":")
    )
    return when(
        use_fast_path | text.rlike(_TIME_WITHOUT_ZONE), _to_utc_timestamp(text)
    ).when(text.rlike(_TIME_WITH_ZONE), text.try_cast("timestamp"))


def _starts_with_digit(text: Column) -> Column:
    return (text >= "0") & (text < ":")


def _to_utc_timestamp(text: Column) -> Column:
    """Parse as UTC, since a plain cast would use the session time zone. Spark picks the branch at planning time."""
    since_epoch = text.try_cast("timestamp_ntz") - lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    utc_timestamp = timestamp_seconds(since_epoch.cast("decimal(18,6)"))
    is_utc_session = current_timezone().isin("UTC", "Etc/UTC")
    return when(is_utc_session, text.try_cast("timestamp")).otherwise(utc_timestamp)


def pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive expressions in a generator to block predicate pushdown.

    Spark pushes a filter below a projection by copying the projected expressions into it, which
    would parse every row twice. It cannot push one below the generator returned here.
    """
    return inline(
        array(struct(*[value.alias(name) for name, value in columns.items()]))
    )
