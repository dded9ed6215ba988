"""Data quality reports on records that the KPI job would silently drop or distort."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    struct,
    when,
)

from playtally.functions.parsing import empty_to_null, readable_instant, readable_long
from playtally.operators.cleaning import (
    is_valid_play,
    is_valid_track,
    cast_catalog,
    cast_plays,
)
from playtally.operators.frames import create_literal_df, union_by_name
from playtally.operators.skew import join_dimension
from playtally.schemas import REQUIRED_COLUMNS

# Parsers for the typed input columns. All other columns are plain strings.
_COLUMN_PARSERS = {
    "user_id": readable_long,
    "duration_ms": readable_long,
    "user_age": readable_long,
    "listen_time": readable_instant,
    "created_at": readable_instant,
}


def _with_valid_row_count(
    plays: DataFrame, raw_songs: DataFrame, count_column: str = "valid_rows"
) -> DataFrame:
    """Add each track's count of valid catalog rows: 0 if all are invalid, null if it is not in the catalog."""
    valid_counts = (
        cast_catalog(raw_songs)
        .groupBy("track_id")
        .agg(count_if(is_valid_track()).alias(count_column))
    )
    return join_dimension(plays, valid_counts, ["track_id"], "left")


def _sum_plays_where(condition: Column) -> Column:
    return F.sum(when(condition, col("plays")).otherwise(0))


def _listens(count_column: str) -> Column:
    return F.sum(col("plays") * coalesce(count_column, lit(0)))


def find_rejected_plays(raw_plays: DataFrame, raw_songs: DataFrame) -> DataFrame:
    """Return plays that produce no listens, with their raw values and the first applicable rejection `reason`."""
    fields = REQUIRED_COLUMNS["streams"]
    typed_plays = cast_plays(raw_plays.withColumn("raw", struct(*fields)))
    reason = (
        when(col("user_id").isNull(), "bad_user_id")
        .when(col("track_id").isNull(), "missing_track_id")
        .when(col("listen_ts").isNull(), "bad_listen_time")
        .when(col("valid_rows").isNull(), "unknown_track")
        .when(col("valid_rows") == 0, "invalid_track")
    )
    return (
        _with_valid_row_count(typed_plays, raw_songs)
        .select("source_file", "raw.*", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def audit_files(raw_plays: DataFrame, raw_songs: DataFrame) -> DataFrame:
    """Report each file's raw, invalid, unmatched and matched row counts, listen count and date range."""
    valid_date = when(is_valid_play(), col("listen_date"))
    play_counts = (
        cast_plays(raw_plays)
        .groupBy(
            "source_file", when(is_valid_play(), col("track_id")).alias("track_id")
        )
        .agg(
            count("*").alias("plays"),
            F.min(valid_date).alias("first_date"),
            F.max(valid_date).alias("last_date"),
        )
    )
    is_valid = col("track_id").isNotNull()
    is_matched = coalesce("valid_rows", lit(0)) > 0
    return (
        _with_valid_row_count(play_counts, raw_songs)
        .groupBy("source_file")
        .agg(
            F.sum("plays").alias("raw_rows"),
            _sum_plays_where(~is_valid).alias("invalid_rows"),
            _sum_plays_where(is_valid & ~is_matched).alias("unmatched_rows"),
            _sum_plays_where(is_matched).alias("matched_rows"),
            _listens("valid_rows").alias("listens"),
            F.min("first_date").cast("string").alias("first_date"),
            F.max("last_date").cast("string").alias("last_date"),
        )
    )


def find_unknown_tracks(plays: DataFrame, raw_songs: DataFrame) -> DataFrame:
    """Return played tracks with no valid catalog row. `listed` is true if the track has invalid rows."""
    return (
        _with_valid_row_count(plays, raw_songs)
        .filter(coalesce("valid_rows", lit(0)) == 0)
        .groupBy("track_id")
        .agg(
            count("*").alias("play_count"),
            count_distinct("user_id").alias("unique_listeners"),
            F.min("listen_date").cast("string").alias("first_date"),
            F.max("listen_date").cast("string").alias("last_date"),
            bool_or(col("valid_rows").isNotNull()).alias("listed"),
        )
    )


def find_files_to_backfill(
    plays: DataFrame, raw_songs: DataFrame, raw_songs_next: DataFrame
) -> DataFrame:
    """Return files that would recover or lose plays, or change listen count, if reprocessed with the next catalog."""
    play_counts = plays.groupBy("source_file", "track_id").agg(
        count("*").alias("plays")
    )
    joined = _with_valid_row_count(
        _with_valid_row_count(play_counts, raw_songs, "now"), raw_songs_next, "after"
    )
    matches_current = col("now") > 0
    matches_next = col("after") > 0
    return (
        joined.fillna(0, ["now", "after"])
        .groupBy("source_file")
        .agg(
            _sum_plays_where(matches_next & ~matches_current).alias("recovered_plays"),
            _sum_plays_where(matches_current & ~matches_next).alias("lost_plays"),
            _listens("now").alias("listens_now"),
            _listens("after").alias("listens_after"),
        )
        .filter("recovered_plays > 0 OR lost_plays > 0 OR listens_now != listens_after")
    )


def profile_columns(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing, unparseable and distinct values in each required column of each raw dataset."""
    spark = next(iter(datasets.values())).sparkSession
    unpivoted_dfs = [
        raw.unpivot(
            [], list(REQUIRED_COLUMNS[dataset]), "column_name", "value"
        ).withColumn("dataset", lit(dataset))
        for dataset, raw in datasets.items()
    ]
    value_counts = (
        union_by_name(unpivoted_dfs)
        .groupBy("dataset", "column_name", empty_to_null(col("value")).alias("value"))
        .agg(count("*").alias("rows"))
    )
    # Zero-count placeholder rows keep the columns of an empty dataset in the report.
    placeholder_rows = [
        {"dataset": dataset, "column_name": name, "rows": 0}
        for dataset in datasets
        for name in REQUIRED_COLUMNS[dataset]
    ]
    value = col("value")
    is_unparseable = coalesce(
        *[
            when(col("column_name") == name, parse(value).isNull())
            for name, parse in _COLUMN_PARSERS.items()
        ]
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        union_by_name([value_counts, create_literal_df(spark, placeholder_rows)])
        .groupBy("dataset", "column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            count_rows_where(value.isNull()).alias("missing"),
            count_rows_where(value.isNotNull() & is_unparseable).alias("unreadable"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )
