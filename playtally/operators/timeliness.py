"""Timeliness metrics for plays: arrival delays, as-of KPI snapshots, and hourly volume anomalies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from playtally.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    format_day,
    utc_day,
)
from playtally.functions.numbers import floor_div
from playtally.operators.kpis import DAY_AND_GENRE
from playtally.operators.quantiles import compute_exact_quantiles
from playtally.workspace import materialize

_HOURS_PER_DAY = 24


def compute_arrival_lateness(plays: DataFrame) -> DataFrame:
    """Compute late and future-dated play counts and exact arrival delay quantiles per listen date."""
    delay_seconds = floor_div(
        unix_micros("arrived_at") - unix_micros("listen_ts"), MICROS_PER_SECOND
    )
    plays_with_delay = plays.withColumns(
        {"delay_s": delay_seconds, "late": utc_day("arrived_at") > col("listen_date")}
    )
    counts = materialize(
        plays_with_delay.groupingSets(
            [["listen_date", "delay_s"], ["listen_date", "source_file"]],
            "listen_date",
            "delay_s",
            "source_file",
        ).agg(F.count("*").alias("count"), count_if("late").alias("late"))
    )
    is_delay_group = col("delay_s").isNotNull()
    totals = counts.groupBy("listen_date").agg(
        F.sum(when(is_delay_group, col("count"))).alias("play_count"),
        F.count("source_file").alias("source_files"),
        F.sum(when(is_delay_group, col("late"))).alias("late_plays"),
        F.sum(when(col("delay_s") < 0, col("count")).otherwise(0)).alias(
            "future_plays"
        ),
    )
    percentiles = {"median_delay_s": 50, "p95_delay_s": 95, "max_delay_s": 100}
    quantiles = compute_exact_quantiles(
        counts.filter(is_delay_group), ["listen_date"], "delay_s", percentiles
    )
    return totals.join(quantiles, "listen_date").withColumn(
        "listen_date", format_day("listen_date")
    )


def compute_kpis_as_of(
    listen_counts: DataFrame, days_after: Sequence[int] = (0, 1, 3, 7)
) -> DataFrame:
    """Compute listen and listener counts per day and genre at each `days_after` offset, plus the final counts.

    Each snapshot's cutoff is the end of the offset UTC day. All snapshots are aggregated in one row per
    listener, so the listens are shuffled once regardless of the number of snapshots.
    """
    delay_days = datediff(utc_day("arrived_at"), "listen_date")
    per_listener = listen_counts.groupBy(*DAY_AND_GENRE, "user_id").agg(
        F.sum("listen_count").alias("final"),
        *[
            F.sum(when(delay_days <= days, col("listen_count"))).alias(f"after_{days}")
            for days in days_after
        ],
    )
    snapshots = [
        struct(
            lit(days).alias("days_after"),
            coalesce(F.sum(f"after_{days}"), lit(0)).alias("listen_count"),
            F.count(f"after_{days}").alias("unique_listeners"),
        )
        for days in days_after
    ]
    final_aggs = {
        "final_listen_count": F.sum("final"),
        "final_unique_listeners": F.count("*"),
    }
    return (
        per_listener.groupBy(*DAY_AND_GENRE)
        .agg(
            array(snapshots).alias("stages"),
            *[expr.alias(name) for name, expr in final_aggs.items()],
        )
        .select(format_day("listen_date"), "track_genre", inline("stages"), *final_aggs)
    )


def check_hourly_volume(
    plays: DataFrame, lookback_days: int = 7, factor: int = 2, min_baseline: int = 10
) -> DataFrame:
    """Compare hourly play counts with `usual_plays`, the same hour's median over the previous `lookback_days`.

    `status` is 'drop' or 'spike' if the two differ by more than `factor`, which can indicate a missing or
    duplicate file, and 'unknown' if the baseline is below `min_baseline`. An hour with no plays is included
    if its baseline is positive and it had ended by the time the last play arrived.
    """
    hourly_counts = materialize(
        plays.groupBy(
            floor_div(unix_seconds("listen_ts"), SECONDS_PER_HOUR).alias("hour")
        ).agg(
            F.count("*").alias("plays"),
            F.max(unix_seconds("arrived_at")).alias("last_arrival"),
        )
    )
    last_arrival = hourly_counts.agg(F.max("last_arrival")).first()[0]
    prior_counts = sort_array(
        collect_list(when(col("age") > 0, col("plays"))), asc=False
    )
    count = col("play_count")
    baseline = col("usual_plays")
    status = (
        when(baseline < min_baseline, "unknown")
        .when(count * factor < baseline, "drop")
        .when(count > baseline * factor, "spike")
        .otherwise("normal")
    )
    hour_has_ended = (col("hour") + 1) * SECONDS_PER_HOUR <= lit(last_arrival)
    return (
        hourly_counts.withColumn("age", explode(sequence(lit(0), lit(lookback_days))))
        .groupBy((col("hour") + col("age") * _HOURS_PER_DAY).alias("hour"))
        .agg(
            F.sum(when(col("age") == 0, col("plays")).otherwise(0)).alias("play_count"),
            coalesce(get(prior_counts, lookback_days // 2), lit(0)).alias(
                "usual_plays"
            ),
        )
        .filter((count > 0) | ((baseline > 0) & hour_has_ended))
        .select(
            timestamp_seconds(col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
            count,
            baseline,
            status.alias("status"),
        )
    )
