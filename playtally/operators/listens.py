"""Join plays to the track catalog and aggregate the resulting listens.

A *listen* is a valid play joined to one valid catalog row for its track: a track with three rows
produces three listens per play, and an unknown track produces none.

Reports rarely need one row per listen. They read *tallies*: pre-aggregated rows representing
`listen_count` listens with a total duration of `total_listening_time_ms`. Duplicate catalog rows
then scale the measures instead of fanning out the join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from playtally.functions.dates import format_day
from playtally.operators.skew import (
    fits_broadcast,
    join_dimension,
    join_balanced,
    join_skewed,
    repartition_by_size,
)
from playtally.schemas import LISTENS
from playtally.workspace import Scratch

_SUM_COLUMNS = ("listen_count", "total_listening_time_ms")


def enrich_plays(
    plays: DataFrame,
    tracks: DataFrame,
    on: Sequence[str] = ("track_id",),
    after_shuffle: Callable[[DataFrame], DataFrame] = lambda listens: listens,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return one row per listen, with the track name, genre and duration from the current catalog.

    If the catalog is too large to broadcast, only plays of non-hot tracks are shuffled and passed to `after_shuffle`.
    """
    catalog = tracks.select(*on, "track_name", "track_genre", "duration_ms")
    file_column = "source_file" if "source_file" in plays.columns else None
    return join_skewed(plays, catalog, on, after_shuffle, scratch, file_column)


def format_listens(listens: DataFrame) -> DataFrame:
    """Select the stored columns of `listens` and format the date for output."""
    return listens.select(LISTENS.names).withColumn(
        "listen_date", format_day("listen_date")
    )


def to_tallies(listens: DataFrame) -> DataFrame:
    return listens.withColumns(
        {
            "listen_count": lit(1).cast("long"),
            "total_listening_time_ms": col("duration_ms"),
        }
    )


def _per_play_increments(tracks: DataFrame, *columns: str) -> DataFrame:
    """Compute the listen count and duration that one play contributes, per track and `columns`."""
    return tracks.groupBy("track_id", *columns).agg(
        count("*").alias("listen_count"),
        F.sum("duration_ms").alias("total_listening_time_ms"),
    )


def _count_then_join(
    plays: DataFrame, increments: DataFrame, tracks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pre-aggregate plays before the join, so it never shuffles individual plays regardless of catalog size."""
    play_counts = plays.groupBy(*keys, "track_id").agg(count("*").alias("plays"))
    return (
        join_dimension(play_counts, increments, ["track_id"], origin=tracks)
        .withColumns({name: col("plays") * col(name) for name in _SUM_COLUMNS})
        .drop("plays")
    )


def sum_tallies(tallies: DataFrame, *keys: str) -> DataFrame:
    return tallies.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )


def aggregate_listener_days(tallies: DataFrame) -> DataFrame:
    """Sum tallies by day, genre and listener, repartitioning so task size does not grow with the history."""
    keys = ("listen_date", "track_genre", "user_id")
    return sum_tallies(repartition_by_size(tallies, *keys), *keys)


def join_by_track(
    plays: DataFrame,
    track_dim: DataFrame,
    origin: DataFrame | None = None,
    raw_plays: DataFrame | None = None,
) -> DataFrame:
    """Join plays with `join_balanced` to avoid skew from hot tracks. Pass `raw_plays` to sample without parsing."""
    salt_columns = [
        name for name in ("user_id", "listen_ts") if name in plays.columns
    ] or plays.columns
    return join_balanced(
        plays, track_dim, "track_id", salt_columns, origin, census=raw_plays
    )


def build_genre_tallies(
    plays: DataFrame, tracks: DataFrame, raw_plays: DataFrame | None = None
) -> DataFrame:
    """Return one tally per play and track genre, keeping all play columns."""
    return join_by_track(
        plays, _per_play_increments(tracks, "track_genre"), tracks, raw_plays
    )


def genre_counts(plays: DataFrame, tracks: DataFrame, *keys: str) -> DataFrame:
    """Aggregate listens by `keys` and genre. If the catalog is broadcast, only the aggregates are shuffled."""
    increments = _per_play_increments(tracks, "track_genre")
    if fits_broadcast(tracks) or fits_broadcast(increments):
        return sum_tallies(
            plays.join(broadcast(increments), "track_id"), *keys, "track_genre"
        )
    return sum_tallies(
        _count_then_join(plays, increments, tracks, keys), *keys, "track_genre"
    )


def song_counts(plays: DataFrame, tracks: DataFrame, *keys: str) -> DataFrame:
    """Aggregate listens by `keys`, genre and song, where a song is a (track ID, track name) pair."""
    return _count_then_join(
        plays, _per_play_increments(tracks, "track_genre", "track_name"), tracks, keys
    )


def count_daily_song_listens(listens: DataFrame) -> DataFrame:
    """Count stored listens by day, genre and song."""
    return listens.groupBy("listen_date", "track_genre", "track_id", "track_name").agg(
        count("*").alias("listen_count")
    )
