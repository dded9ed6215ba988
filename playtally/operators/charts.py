"""Genre and song trends over time. Window functions run on daily or weekly aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from playtally.functions.dates import format_day, week_start
from playtally.operators import listens
from playtally.operators.kpis import DAY_AND_GENRE
from playtally.operators.ranking import (
    LeaderboardLimits,
    genre_order,
    song_order,
    top_per_group,
)
from playtally.operators.skew import join_dimension, join_lookup
from playtally.workspace import materialize


def _lag_by_days(
    value_col: str, days: int, partition_col: str, date_col: str
) -> Column:
    """Return `value_col` from exactly `days` calendar days earlier in the same partition, or null if missing."""
    return F.max(value_col).over(
        Window.partitionBy(partition_col)
        .orderBy(unix_date(date_col))
        .rangeBetween(-days, -days)
    )


def compute_genre_share_trend(genre_counts: DataFrame) -> DataFrame:
    """Compute each genre's daily rank and share, with its previous-day rank and its listen count a week earlier."""
    day_window = Window.partitionBy("listen_date")
    return (
        genre_counts.select(
            *DAY_AND_GENRE,
            "listen_count",
            F.row_number().over(day_window.orderBy(*genre_order())).alias("rank"),
            (col("listen_count") / F.sum("listen_count").over(day_window)).alias(
                "share"
            ),
        )
        .withColumns(
            {
                "previous_rank": _lag_by_days("rank", 1, "track_genre", "listen_date"),
                "week_ago_count": coalesce(
                    _lag_by_days("listen_count", 7, "track_genre", "listen_date"),
                    lit(0),
                ),
            }
        )
        .withColumn("week_ratio", try_divide("listen_count", "week_ago_count"))
        .withColumn("listen_date", format_day("listen_date"))
    )


def build_weekly_song_chart(
    plays: DataFrame, tracks: DataFrame, top_n: int = 100
) -> DataFrame:
    """Rank each week's most played tracks across genres. A play counts once even with multiple catalog rows."""
    weekly_counts = plays.groupBy(
        week_start("listen_date").alias("week_start"), "track_id"
    ).agg(
        count("*").alias("play_count"),
        count_distinct("user_id").alias("unique_listeners"),
    )
    track_names = tracks.groupBy("track_id").agg(
        F.min("track_name").alias("track_name")
    )
    sort_order = [desc("play_count"), asc("track_id")]
    chart = top_per_group(
        weekly_counts.join(track_names, "track_id"), ["week_start"], sort_order, top_n
    )
    return chart.withColumns(
        {
            "previous_rank": _lag_by_days("rank", 7, "track_id", "week_start"),
            "weeks_on_chart": F.row_number().over(
                Window.partitionBy("track_id").orderBy("week_start")
            ),
        }
    ).select(
        format_day("week_start"),
        "rank",
        "track_id",
        "track_name",
        "play_count",
        "unique_listeners",
        "previous_rank",
        "weeks_on_chart",
    )


def find_top_song_streaks(
    song_counts: DataFrame, top_n: int = LeaderboardLimits.top_songs
) -> DataFrame:
    """Find each track's streaks of consecutive days on a genre leaderboard, regardless of track name."""
    daily_ranks = (
        top_per_group(song_counts, DAY_AND_GENRE, song_order(), top_n)
        .groupBy(*DAY_AND_GENRE, "track_id")
        .agg(F.min("rank").alias("rank"))
    )
    # Gaps and islands: date minus row number is constant over consecutive days, so it identifies the streak.
    row_number = F.row_number().over(
        Window.partitionBy("track_genre", "track_id").orderBy("listen_date")
    )
    return (
        daily_ranks.withColumn("streak", unix_date("listen_date") - row_number)
        .groupBy("track_genre", "track_id", "streak")
        .agg(
            F.min("listen_date").cast("string").alias("first_date"),
            F.max("listen_date").cast("string").alias("last_date"),
            count("*").cast("int").alias("streak_days"),
            F.min("rank").alias("best_rank"),
        )
        .drop("streak")
    )


def get_top_songs_by_country(
    plays: DataFrame, tracks: DataFrame, top_n: int = LeaderboardLimits.top_songs
) -> DataFrame:
    """Return the most played songs per week, country and genre. `plays` must have a `user_country` column."""
    plays_with_week = plays.withColumn("week_start", week_start("listen_date"))
    weekly_counts = listens.song_counts(
        plays_with_week, tracks, "week_start", "user_country"
    )
    return top_per_group(
        weekly_counts,
        ["week_start", "user_country", "track_genre"],
        song_order(),
        top_n,
    ).select(
        format_day("week_start"),
        "user_country",
        "track_genre",
        "rank",
        "track_id",
        "track_name",
        "listen_count",
    )


def get_top_songs_by_listeners(
    plays: DataFrame, tracks: DataFrame, top_n: int = LeaderboardLimits.top_songs
) -> DataFrame:
    """Return the top tracks per day and genre by unique listeners, so repeat plays cannot inflate a rank."""
    daily_counts = plays.groupBy("listen_date", "track_id").agg(
        count_distinct("user_id").alias("unique_listeners"),
        count("*").alias("play_count"),
    )
    track_genres = tracks.groupBy("track_id", "track_genre").agg(
        F.min("track_name").alias("track_name")
    )
    sort_order = [desc("unique_listeners"), asc("track_id")]
    return top_per_group(
        daily_counts.join(track_genres, "track_id"), DAY_AND_GENRE, sort_order, top_n
    ).select(
        format_day("listen_date"),
        "track_genre",
        "rank",
        "track_id",
        "track_name",
        "unique_listeners",
        "play_count",
    )


def get_top_songs_excluding(
    plays: DataFrame,
    tracks: DataFrame,
    excluded: DataFrame,
    top_n: int = LeaderboardLimits.top_songs,
) -> DataFrame:
    """Return the song leaderboard without plays from the (`user_id`, `listen_date`) pairs in `excluded`.

    `published_rank` is the song's rank on the unfiltered leaderboard, or null if it does not appear there.
    """
    excluded_user_days = excluded.select(
        "user_id", col("listen_date").cast("date"), lit(True).alias("excluded")
    )
    flagged_plays = join_lookup(
        plays, excluded_user_days, ["user_id", "listen_date"], "left"
    )
    counts = materialize(
        listens.song_counts(flagged_plays, tracks, "listen_date", "excluded")
        .groupBy(*DAY_AND_GENRE, "track_id", "track_name")
        .agg(
            F.sum("listen_count").alias("listen_count"),
            F.sum(when(col("excluded"), col("listen_count")).otherwise(0)).alias(
                "excluded_listens"
            ),
        )
    )
    song_key = struct(*DAY_AND_GENRE, "track_id", "track_name").alias("song")
    published_chart = top_per_group(counts, DAY_AND_GENRE, song_order(), top_n)
    adjusted_counts = counts.withColumn(
        "listen_count", col("listen_count") - col("excluded_listens")
    )
    return (
        top_per_group(
            adjusted_counts.filter(col("listen_count") > 0),
            DAY_AND_GENRE,
            song_order(),
            top_n,
        )
        .select("*", song_key)
        .join(
            published_chart.select(song_key, col("rank").alias("published_rank")),
            "song",
            "left",
        )
        .select(
            format_day("listen_date"),
            "track_genre",
            "rank",
            "track_id",
            "track_name",
            "listen_count",
            "excluded_listens",
            "published_rank",
        )
    )


def build_weekly_artist_chart(
    plays: DataFrame, tracks: DataFrame, top_n: int = 20
) -> DataFrame:
    """Rank each week's most played artists. A play counts once for each artist its track is listed under."""
    track_artists = (
        tracks.select("track_id", "artist_name")
        .filter(col("artist_name") != "")
        .distinct()
    )
    weekly_counts = (
        join_dimension(plays, track_artists, ["track_id"])
        .groupBy(week_start("listen_date").alias("week_start"), "artist_name")
        .agg(
            count("*").alias("play_count"),
            count_distinct("user_id").alias("unique_listeners"),
        )
    )
    chart = top_per_group(
        weekly_counts, ["week_start"], [desc("play_count"), asc("artist_name")], top_n
    )
    previous_rank = _lag_by_days("rank", 7, "artist_name", "week_start")
    return chart.withColumn("previous_rank", previous_rank).select(
        format_day("week_start"),
        "rank",
        "artist_name",
        "play_count",
        "unique_listeners",
        "previous_rank",
    )


def find_rising_tracks(
    plays: DataFrame, top_n: int = 10, lookback_days: int = 7
) -> DataFrame:
    """Find each day's tracks whose listener count most exceeds their daily average over the prior `lookback_days`.

    `surge` is a Poisson z-score with one listener added to the variance as smoothing, so that both
    normal fluctuation in a popular track and a track's first listener rank below a real breakout.

    The average includes only days the feed covers, meaning those whose listener total across all tracks
    is at least 10% of the current day's. Days with no covered day in the lookback window produce no rows.
    """
    listen_date = col("listen_date")
    listeners = col("listeners")
    avg_listeners = col("usual_listeners")
    daily_counts = materialize(
        plays.groupBy(listen_date, "track_id").agg(
            count_distinct("user_id").alias("listeners")
        )
    )
    daily_totals = daily_counts.groupBy(listen_date).agg(
        F.sum(listeners).alias("total")
    )
    next_dates = explode(
        sequence(date_add(listen_date, 1), date_add(listen_date, lookback_days))
    ).alias("listen_date")
    baseline_dates = (
        daily_totals.select(
            listen_date.alias("earlier_day"),
            col("total").alias("earlier_total"),
            next_dates,
        )
        .join(daily_totals, "listen_date")
        .filter(10 * col("earlier_total") >= col("total"))
        .groupBy(listen_date)
        .agg(collect_list("earlier_day").alias("covered"))
    )

    lookback_window = (
        Window.partitionBy("track_id")
        .orderBy(unix_date(listen_date))
        .rangeBetween(-lookback_days, -1)
    )
    with_history = daily_counts.withColumn(
        "history", collect_list(struct(listen_date, listeners)).over(lookback_window)
    )
    covered_history = F.filter(
        "history", lambda x: array_contains("covered", x["listen_date"])
    )
    baseline_total = aggregate(
        covered_history, lit(0).cast("long"), lambda acc, x: acc + x["listeners"]
    )
    surges = (
        join_lookup(with_history, baseline_dates, ["listen_date"])
        .withColumn("usual_listeners", baseline_total / size("covered"))
        .withColumn("surge", (listeners - avg_listeners) / sqrt(avg_listeners + 1))
        .filter(col("surge") > 0)
    )
    return top_per_group(
        surges, ["listen_date"], [desc("surge"), asc("track_id")], top_n
    ).select(
        format_day("listen_date"),
        "rank",
        "track_id",
        "listeners",
        "usual_listeners",
        "surge",
    )
