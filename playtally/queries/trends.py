"""Exact and approximate queries for genre and song trends over time."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import audience, catalog, charts, estimates, periods, ranking
from playtally.operators.listens import enrich_plays
from playtally.queries.inputs import Inputs, resolve_output_folder
from playtally.sources import storage
from playtally.workspace import materialize


def genre_period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre KPIs by day, week, month and all time, with cross-genre totals and exact listener counts."""
    return periods.compute_genre_period_kpis(Inputs(spark, data_dir).tallies)


def rolling_week_genre_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre KPIs over a trailing seven-day window, with exact listener counts."""
    return periods.compute_rolling_genre_kpis(Inputs(spark, data_dir).tallies, days=7)


def genre_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's daily rank and share of listens, with day-over-day and week-over-week comparisons."""
    return charts.compute_genre_share_trend(Inputs(spark, data_dir).genre_counts)


def weekly_song_chart(
    spark: SparkSession, data_dir: str, top_n: int = 100
) -> DataFrame:
    """Build the weekly song chart across all genres, with the previous week's rank and weeks on the chart."""
    inputs = Inputs(spark, data_dir)
    return charts.build_weekly_song_chart(inputs.valid_plays, inputs.tracks, top_n)


def top_song_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each track's streaks of consecutive days on its genre's daily leaderboard."""
    return charts.find_top_song_streaks(Inputs(spark, data_dir).song_counts)


def top_songs_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played songs per country, genre and week."""
    inputs = Inputs(spark, data_dir)
    return charts.get_top_songs_by_country(
        audience.with_demographics(inputs.valid_plays, inputs.profiles), inputs.tracks
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog coverage and listen concentration per genre."""
    inputs = Inputs(spark, data_dir)
    return catalog.compute_catalog_coverage(inputs.tracks, inputs.valid_plays)


def approx_unique_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily genre KPIs with approximate listener counts to avoid shuffling every user ID."""
    return estimates.estimate_kpis(
        estimates.build_listener_sketches(Inputs(spark, data_dir).tallies)
    )


def mergeable_listener_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a listener sketch per day and genre to `sketches/`, then merge them to estimate longer periods."""
    sketches = estimates.build_listener_sketches(Inputs(spark, data_dir).tallies)
    stored_sketches = storage.write_table(
        sketches, resolve_output_folder(spark, out_dir, "reach"), "sketches"
    )
    return estimates.estimate_reach(stored_sketches)


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's heavy-hitter tracks using memory independent of catalog size."""
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_heavy_hitters(
        enrich_plays(inputs.valid_plays, inputs.tracks)
    )


def approx_listening_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of per-listener listening time for each day and genre."""
    return estimates.estimate_listening_time_quantiles(Inputs(spark, data_dir).tallies)


def top_songs_by_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top tracks per day and genre by unique listeners, so repeat plays cannot inflate a rank."""
    inputs = Inputs(spark, data_dir)
    return charts.get_top_songs_by_listeners(inputs.valid_plays, inputs.tracks)


def top_songs_from_plausible_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top songs excluding user-days with over 24 hours of listening, alongside their published ranks."""
    inputs = Inputs(spark, data_dir)
    implausible_days = materialize(
        audience.find_implausible_days(inputs.valid_plays, inputs.tracks)
    )
    return charts.get_top_songs_excluding(
        inputs.valid_plays, inputs.tracks, implausible_days
    )


def weekly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's 20 most played artists, with listener counts and the previous week's rank."""
    inputs = Inputs(spark, data_dir)
    return charts.build_weekly_artist_chart(inputs.valid_plays, inputs.tracks)


def rising_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 tracks by listener growth over their previous seven-day baseline."""
    return charts.find_rising_tracks(Inputs(spark, data_dir).valid_plays)


def top_song_cutoff_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lead at each song leaderboard's cutoff and the number of songs excluded by the name tie-breaker."""
    return ranking.compute_cutoff_ties(Inputs(spark, data_dir).song_counts)
