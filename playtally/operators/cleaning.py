"""Parse raw string rows into typed rows. Invalid rows are dropped silently; duplicates are kept.

Extra columns, such as `source_file`, pass through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, min_by, struct, unix_micros

from playtally.functions.dates import utc_day
from playtally.functions.parsing import (
    empty_to_null,
    pushdown_barrier,
    readable_instant,
    readable_long,
)
from playtally.schemas import REQUIRED_COLUMNS


def _extra_columns(raw_df: DataFrame, dataset: str) -> list[str]:
    return [name for name in raw_df.columns if name not in REQUIRED_COLUMNS[dataset]]


def cast_plays(raw_df: DataFrame) -> DataFrame:
    """Parse each play into `user_id`, `track_id`, `listen_ts` and `listen_date`. Unparseable values become null."""
    typed_cols = pushdown_barrier(
        user_id=readable_long(col("user_id")),
        track_id=empty_to_null(col("track_id")),
        listen_ts=readable_instant(col("listen_time")),
    )
    return raw_df.select(*_extra_columns(raw_df, "streams"), typed_cols).withColumn(
        "listen_date", utc_day("listen_ts")
    )


def is_valid_play() -> Column:
    return (
        col("user_id").isNotNull()
        & col("track_id").isNotNull()
        & col("listen_ts").isNotNull()
    )


def valid_plays(raw_df: DataFrame) -> DataFrame:
    # Unlike the filters on parsed values, these predicates are pushed down to the scan.
    prefiltered_df = raw_df.filter(
        col("user_id").isNotNull()
        & (col("track_id") != "")
        & col("listen_time").isNotNull()
    )
    return cast_plays(prefiltered_df).filter(is_valid_play())


def cast_catalog(raw_df: DataFrame) -> DataFrame:
    """Parse each catalog row, casting the duration to an integer. Empty or unparseable values become null."""
    typed_cols = pushdown_barrier(
        track_id=empty_to_null(col("track_id")),
        track_name=empty_to_null(col("track_name")),
        track_genre=empty_to_null(col("track_genre")),
        duration_ms=readable_long(col("duration_ms")),
    )
    return raw_df.select(*_extra_columns(raw_df, "songs"), typed_cols)


def is_valid_track() -> Column:
    """Check that ID, genre and duration are non-null. Missing names and zero or negative durations are allowed."""
    return (
        col("track_id").isNotNull()
        & col("track_genre").isNotNull()
        & col("duration_ms").isNotNull()
    )


def get_valid_tracks(raw_df: DataFrame) -> DataFrame:
    prefiltered_df = raw_df.filter(
        (col("track_id") != "")
        & (col("track_genre") != "")
        & col("duration_ms").isNotNull()
    )
    return cast_catalog(prefiltered_df).filter(is_valid_track())


def get_account_ids(raw_df: DataFrame) -> DataFrame:
    """Return the distinct, parseable `user_id` values from the users file."""
    typed_df = raw_df.select(pushdown_barrier(user_id=readable_long(col("user_id"))))
    return typed_df.filter(col("user_id").isNotNull()).distinct()


def get_latest_user_profiles(raw_df: DataFrame) -> DataFrame:
    """Return each user's latest typed profile by creation time, breaking ties by country, age and name."""
    tie_breakers = ("user_country", "user_age", "user_name")
    typed_df = raw_df.select(
        pushdown_barrier(
            user_id=readable_long(col("user_id")),
            created_ts=readable_instant(col("created_at")),
            **{name: empty_to_null(col(name)) for name in tie_breakers},
        )
    ).filter(col("user_id").isNotNull())

    sort_keys = [col("created_ts").isNull(), -unix_micros("created_ts")]
    for name in tie_breakers:
        sort_keys += [col(name).isNull(), col(name)]
    latest_profile = min_by(struct("created_ts", *tie_breakers), struct(*sort_keys))
    return (
        typed_df.groupBy("user_id")
        .agg(latest_profile.alias("chosen"), count("*").alias("source_rows"))
        .select(
            "user_id",
            "chosen.user_name",
            readable_long(col("chosen.user_age")).alias("user_age"),
            "chosen.user_country",
            "chosen.created_ts",
            "source_rows",
        )
    )
