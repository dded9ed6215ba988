"""Leaderboard rankings. Every sort order breaks all ties, so ranks are unique and deterministic."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    count,
    desc,
    greatest,
    lead,
    lit,
    row_number,
    when,
)

from playtally.functions.dates import date_genre_key, format_day
from playtally.operators.kpis import DAY_AND_GENRE
from playtally.operators.skew import number_rows
from playtally.schemas import TOP_GENRES, TOP_SONGS


@dataclass(frozen=True)
class LeaderboardLimits:
    """Top-N limits for the published leaderboards: songs per day and genre, and genres per day."""

    top_songs: int = 3
    top_genres: int = 5

    def __post_init__(self):
        if min(self.top_songs, self.top_genres) < 1:
            raise ValueError(f"a leaderboard needs at least one place: {self}")


def song_order() -> list[Column]:
    return [desc("listen_count"), asc_nulls_first("track_name"), asc("track_id")]


def genre_order() -> list[Column]:
    return [desc("listen_count"), asc("track_genre")]


def rank_all(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add each row's `rank` within its group, regardless of group size."""
    return number_rows(rows, groups, order, "rank").withColumn(
        "rank", col("rank").cast("int")
    )


def top_per_group(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column], places: int
) -> DataFrame:
    """Return the top `places` rows of each group, with their `rank`.

    Up to `windowGroupLimitThreshold`, Spark applies the per-group limit before the shuffle. Above it,
    a window would sort each whole group in a single task, so ranking uses a distributed sort instead.
    """
    if places <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.withColumn(
            "rank", row_number().over(Window.partitionBy(*groups).orderBy(*order))
        )
    else:
        ranked = rank_all(rows, groups, order)
    return ranked.filter(col("rank") <= places)


def rank_songs(song_counts: DataFrame) -> DataFrame:
    """Rank every song within its day and genre."""
    columns = ("track_id", "track_name", "listen_count")
    ranked = rank_all(
        song_counts.select(*DAY_AND_GENRE, *columns), DAY_AND_GENRE, song_order()
    )
    return ranked.select(format_day("listen_date"), "track_genre", "rank", *columns)


def top_songs(
    song_counts: DataFrame, places: int = LeaderboardLimits.top_songs
) -> DataFrame:
    """Return the most played songs per day and genre. Expects one row per day, genre and song."""
    return (
        top_per_group(song_counts, DAY_AND_GENRE, song_order(), places)
        .withColumns(
            {
                "date_genre": date_genre_key(*DAY_AND_GENRE),
                "listen_date": format_day("listen_date"),
            }
        )
        .select(TOP_SONGS.schema.names)
    )


def top_genres(
    genre_counts: DataFrame, places: int = LeaderboardLimits.top_genres
) -> DataFrame:
    """Return the most played genres per day. Expects one row per day and genre."""
    return (
        top_per_group(genre_counts, ["listen_date"], genre_order(), places)
        .withColumn("listen_date", format_day("listen_date"))
        .select(TOP_GENRES.schema.names)
    )


def compute_cutoff_ties(
    song_counts: DataFrame, places: int = LeaderboardLimits.top_songs
) -> DataFrame:
    """Report ties at the song leaderboard cutoff for each day and genre.

    `cutoff_listens` is the listen count of the last published song. Of the songs with that count,
    `tied_on_board` are published and `tied_left_out` are excluded only by the name or ID tiebreaker.
    `lead_listens` is the margin over the highest-ranked excluded song, if any.

    The window runs over a group's distinct listen counts, of which there are at most sqrt(2n) for n listens.
    """
    num_tied = col("tied")
    max_rank = col("reached")
    listens = col("listen_count")
    window = Window.partitionBy(*DAY_AND_GENRE).orderBy(listens.desc())
    histogram = (
        song_counts.groupBy(*DAY_AND_GENRE, "listen_count")
        .agg(count("*").alias("tied"))
        .withColumns(
            {
                "reached": F.sum(num_tied).over(window),
                "next_count": lead(listens).over(window),
            }
        )
    )
    is_cutoff = (max_rank - num_tied < places) & (
        (max_rank >= places) | col("next_count").isNull()
    )
    num_excluded = greatest(max_rank - places, lit(0))
    return histogram.filter(is_cutoff).select(
        format_day("listen_date"),
        "track_genre",
        listens.alias("cutoff_listens"),
        (num_tied - num_excluded).alias("tied_on_board"),
        num_excluded.alias("tied_left_out"),
        when(num_excluded > 0, 0)
        .otherwise(listens - col("next_count"))
        .alias("lead_listens"),
    )
