"""Cleaned inputs, the daily genre metrics and the leaderboards."""

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.dates import format_day
from playtally.functions.decimals import floats_to_decimals
from playtally.operators import kpis, ranking
from playtally.operators.ranking import LeaderboardLimits
from playtally.queries.inputs import Inputs


def clean_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed plays that have a valid user, track and timestamp, with their UTC date."""
    plays = Inputs(spark, data_dir).valid_plays
    return plays.select(
        "source_file", "user_id", "track_id", "listen_ts", format_day("listen_date")
    )


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed catalog rows that have a valid id, genre and duration."""
    return Inputs(spark, data_dir).tracks.select(
        "track_id", "track_name", "track_genre", "duration_ms"
    )


def clean_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed profile per user, from their most recently created row."""
    return Inputs(spark, data_dir).profiles


def genre_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listens, unique listeners, total time and time per listener for each day and genre."""
    return kpis.genre_daily_kpis(Inputs(spark, data_dir).tallies)


def kpis_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily metrics from deduplicated plays and catalog rows, alongside the raw listen count."""
    inputs = Inputs(spark, data_dir)
    return kpis.compute_deduplicated_kpis(inputs.valid_plays, inputs.tracks)


def decimalize_nested_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested KPI document per day with exact decimals, for a store that does not support floats."""
    return floats_to_decimals(
        kpis.build_daily_documents(genre_daily_kpis(spark, data_dir))
    )


def song_daily_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every song's listen count and rank within its day and genre, with no top-N limit."""
    return ranking.rank_songs(Inputs(spark, data_dir).song_counts)


def top_songs_daily(
    spark: SparkSession, data_dir: str, top_n: int = LeaderboardLimits.top_songs
) -> DataFrame:
    """Return the most played songs for each day and genre."""
    return ranking.top_songs(Inputs(spark, data_dir).song_counts, top_n)


def top_genres_daily(
    spark: SparkSession, data_dir: str, top_n: int = LeaderboardLimits.top_genres
) -> DataFrame:
    """Return the most played genres for each day."""
    return ranking.top_genres(Inputs(spark, data_dir).genre_counts, top_n)
