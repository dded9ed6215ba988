"""Detect accounts with anomalous listening behaviour.

There are no labels, so the baseline is estimated from the accounts themselves, using each signal's
median and spread, which are robust to a minority of abusive accounts. An account's score is the
highest robust z-score among its log-transformed signals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    log1p,
    percentile_approx,
    struct,
    unix_seconds,
)

from playtally.functions.dates import SECONDS_PER_HOUR
from playtally.functions.numbers import floor_div
from playtally.operators.skew import join_lookup
from playtally.workspace import Scratch, materialize

# Maps each signal, measured on the account's peak day or hour, to its reason code.
SIGNALS = {
    "looped_plays": "track_on_a_loop",
    "peak_hour_plays": "too_fast",
    "peak_day_ms": "too_long",
    "peak_day_hours": "never_sleeps",
}
FLAG_SCORE_THRESHOLD = 3.5

# 90th percentile of the standard normal distribution.
_P90_Z_SCORE = 1.2816
# Keeps scores finite when nearly all accounts have the same value.
_MIN_SPREAD = 0.25


def compute_account_signals(
    plays: DataFrame, tracks: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute the `SIGNALS` for each account, deduplicating plays that were redelivered by retries.

    `looped_plays` is the account's single-day play count for `looped_track_id` minus the count expected
    from the track's overall popularity, so that fans of popular tracks are not treated as outliers.
    """
    hour = floor_div(unix_seconds("listen_ts"), SECONDS_PER_HOUR)
    hourly_counts = scratch.keep(
        plays.select("user_id", "listen_date", "track_id", "listen_ts")
        .distinct()
        .groupBy("user_id", "listen_date", "track_id", hour.alias("hour"))
        .agg(count("*").alias("plays"))
    )
    total_plays = hourly_counts.agg(F.sum("plays")).first()[0]
    track_stats = (
        hourly_counts.groupBy("track_id")
        .agg((F.sum("plays") / lit(total_plays)).alias("popularity"))
        .join(
            tracks.groupBy("track_id").agg(F.max("duration_ms").alias("duration_ms")),
            "track_id",
            "left",
        )
    )
    daily_stats = (
        hourly_counts.groupBy("user_id", "listen_date", "hour")
        .agg(F.sum("plays").alias("plays"))
        .groupBy("user_id", "listen_date")
        .agg(
            F.sum("plays").alias("day_plays"),
            F.max("plays").alias("hour_plays"),
            count("*").alias("hours"),
        )
    )
    daily_track_counts = hourly_counts.groupBy(
        "user_id", "listen_date", "track_id"
    ).agg(F.sum("plays").alias("plays"))
    excess_plays = col("plays") - col("day_plays") * col("popularity")
    return (
        join_lookup(
            join_lookup(daily_track_counts, track_stats, ["track_id"]),
            daily_stats,
            ["user_id", "listen_date"],
        )
        .groupBy("user_id", "listen_date", "day_plays", "hour_plays", "hours")
        .agg(
            F.max(struct(excess_plays.alias("plays"), "track_id")).alias("loop"),
            F.sum(col("plays") * greatest("duration_ms", lit(0))).alias("ms"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("day_plays").alias("play_count"),
            F.max("loop")["track_id"].alias("looped_track_id"),
            greatest(F.round(F.max("loop")["plays"]), lit(0))
            .cast("long")
            .alias("looped_plays"),
            F.max("hour_plays").alias("peak_hour_plays"),
            F.max("ms").alias("peak_day_ms"),
            F.max("hours").alias("peak_day_hours"),
        )
    )


def score_accounts(
    plays: DataFrame,
    tracks: DataFrame,
    profiles: DataFrame,
    threshold: float = FLAG_SCORE_THRESHOLD,
) -> DataFrame:
    """Return each account's signals, anomaly `score` and `reason`, and whether it is `flagged` and `registered`."""
    with Scratch(plays.sparkSession) as scratch:
        signals = materialize(compute_account_signals(plays, tracks, scratch))
    quantiles = signals.agg(
        *[percentile_approx(log1p(name), [0.5, 0.9]).alias(name) for name in SIGNALS]
    ).first()

    z_scores = []
    for name, reason in SIGNALS.items():
        median, p90 = quantiles[name] or (0.0, 0.0)
        spread = max((p90 - median) / _P90_Z_SCORE, _MIN_SPREAD)
        z_scores.append(
            struct(
                ((log1p(name) - median) / spread).alias("score"),
                lit(reason).alias("reason"),
            )
        )
    top_signal = greatest(*z_scores)
    registered_users = profiles.select("user_id", lit(True).alias("registered"))
    return (
        signals.join(registered_users, "user_id", "left")
        .fillna(False, ["registered"])
        .withColumns(
            {
                "score": top_signal["score"],
                "reason": top_signal["reason"],
                "flagged": top_signal["score"] > threshold,
            }
        )
    )
