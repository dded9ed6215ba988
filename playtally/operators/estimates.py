"""Approximate metrics from fixed-size, mergeable sketches, for histories too expensive to aggregate exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from playtally.functions.dates import format_day
from playtally.functions.numbers import average
from playtally.operators.kpis import DAY_AND_GENRE
from playtally.operators.listens import aggregate_listener_days
from playtally.operators.periods import explode_periods

# 2^14 registers: at most 16 KiB per sketch and a standard error of 0.8%, so 5% is six standard errors.
LISTENER_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Counters per genre. The count error is at most about 3.5 / 2048, or 0.17%, of the genre's listens.
TRACK_COUNTERS = 2048


def build_listener_sketches(tallies: DataFrame) -> DataFrame:
    """Compute exact totals and a HyperLogLog sketch of the listeners per day and genre."""
    return tallies.groupBy(*DAY_AND_GENRE).agg(
        F.sum("listen_count").alias("listen_count"),
        F.sum("total_listening_time_ms").alias("total_listening_time_ms"),
        hll_sketch_agg("user_id", LISTENER_SKETCH_BITS).alias("listeners"),
    )


def estimate_kpis(sketches: DataFrame) -> DataFrame:
    return sketches.select(
        format_day("listen_date"),
        "track_genre",
        "listen_count",
        "total_listening_time_ms",
        hll_sketch_estimate("listeners").alias("approx_listeners"),
    ).withColumn(
        "approx_avg_time_per_user_ms",
        average(col("total_listening_time_ms"), col("approx_listeners")),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate weekly, monthly and all-time listeners. An empty genre means all genres."""
    return (
        sketches.select(
            "listen_count", "listeners", explode_periods(("week", "month", "all"))
        )
        .groupBy("grain", "period", "track_genre")
        .agg(
            F.sum("listen_count").alias("listen_count"),
            hll_sketch_estimate(hll_union_agg("listeners")).alias("approx_listeners"),
        )
    )


def estimate_heavy_hitters(listens: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return the tracks estimated to account for at least `min_share` of their genre's listens.

    With the default threshold, every track above 1% is reported and none below 0.5%.
    """
    max_heavy_hitters = int(1 / min_share) + 1
    top_tracks = call_function(
        "approx_top_k", col("track_id"), lit(2 * max_heavy_hitters), lit(TRACK_COUNTERS)
    )
    return (
        listens.groupBy("track_genre")
        .agg(count("*").alias("genre_listens"), top_tracks.alias("frequent"))
        .select(
            "track_genre",
            "genre_listens",
            inline("frequent").alias("track_id", "approx_listens"),
        )
        .filter(col("approx_listens") >= min_share * col("genre_listens"))
        .select("track_genre", "track_id", "genre_listens", "approx_listens")
    )


def estimate_listening_time_quantiles(tallies: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of per-user listening time for each day and genre."""
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    estimates = percentile_approx(
        "total_listening_time_ms", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        aggregate_listener_days(tallies)
        .groupBy(*DAY_AND_GENRE)
        .agg(count("*").alias("unique_listeners"), estimates.alias("estimates"))
        .select(
            format_day("listen_date"),
            "track_genre",
            "unique_listeners",
            *[
                col("estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            ],
        )
    )
