"""Audience analytics: listener summaries, demographic breakdowns, cohort retention and genre overlap."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    datediff,
    inline,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playtally.functions.dates import format_day, utc_day, week_start
from playtally.functions.numbers import floor_div
from playtally.operators.kpis import DAY_AND_GENRE
from playtally.operators.listens import sum_tallies
from playtally.operators.skew import join_dimension, repartition_by_size

UNKNOWN_COUNTRY = "unknown"
UNKNOWN_DECADE = -1
MAX_AGE = 119
MS_PER_DAY = 86_400_000

_SALT_BUCKETS_PER_LISTENER = 8


def _most_played(name: Column, count: Column) -> Column:
    """Return the non-null `name` with the highest `count`, breaking ties by the smallest name."""
    return min_by(name, when(name.isNotNull(), struct(-count, name)))


def with_demographics(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `user_country` and `age_decade`, using placeholders for missing profile data or out-of-range ages."""
    age = col("user_age")
    decade = when(age.between(0, MAX_AGE), (age - age % 10).cast("int"))
    demographics = profiles.select(
        "user_id", "user_country", decade.alias("age_decade")
    )
    return join_dimension(df, demographics, ["user_id"], "left").fillna(
        {"user_country": UNKNOWN_COUNTRY, "age_decade": UNKNOWN_DECADE}
    )


def compute_kpis_by_audience(tallies: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute daily genre KPIs by country and age decade. Each user has one profile, so the groups are additive."""
    return (
        with_demographics(sum_tallies(tallies, *DAY_AND_GENRE, "user_id"), profiles)
        .groupBy(*DAY_AND_GENRE, "user_country", "age_decade")
        .agg(
            F.sum("listen_count").alias("listen_count"),
            F.count("*").alias("unique_listeners"),
            F.sum("total_listening_time_ms").alias("total_listening_time_ms"),
        )
        .withColumn("listen_date", format_day("listen_date"))
    )


def summarize_listeners(tallies: DataFrame) -> DataFrame:
    """Return one summary row per listener, aggregating by day, by track and by genre in a single scan.

    Each listener is salted into a few buckets, which spreads out hot keys while keeping the final merge cheap.
    """
    dims = ("listen_date", "track_id", "track_genre")
    grouping_sets = [
        struct(*[when(lit(name == dim), col(name)).alias(name) for name in dims])
        for dim in dims
    ]
    exploded = tallies.select(
        "user_id",
        "listen_count",
        "total_listening_time_ms",
        inline(array(grouping_sets)),
    )
    subtotals = (
        repartition_by_size(
            exploded.withColumn(
                "piece", pmod(xxhash64(*dims), lit(_SALT_BUCKETS_PER_LISTENER))
            ),
            "user_id",
            "piece",
        )
        .groupBy("user_id", "piece", *dims)
        .agg(
            F.sum("listen_count").alias("listens"),
            F.sum("total_listening_time_ms").alias("ms"),
        )
    )
    is_daily_total = col("listen_date").isNotNull()
    return subtotals.groupBy("user_id").agg(
        F.sum(when(is_daily_total, col("listens"))).alias("listen_count"),
        F.sum(when(is_daily_total, col("ms"))).alias("total_listening_time_ms"),
        F.count("listen_date").alias("active_days"),
        F.count("track_id").alias("tracks"),
        F.count("track_genre").alias("genres"),
        F.min("listen_date").cast("string").alias("first_date"),
        F.max("listen_date").cast("string").alias("last_date"),
        _most_played(col("track_genre"), col("listens")).alias("top_genre"),
        _most_played(col("track_id"), col("listens")).alias("top_track_id"),
    )


def find_implausible_days(
    plays: DataFrame, tracks: DataFrame, limit_ms: int = MS_PER_DAY
) -> DataFrame:
    """Find user-days with listening time above `limit_ms`. Each play counts once, at its track's maximum duration."""
    max_durations = tracks.groupBy("track_id").agg(
        F.max("duration_ms").alias("duration_ms")
    )
    play_counts = plays.groupBy("user_id", "listen_date", "track_id").agg(
        F.count("*").alias("plays")
    )
    return (
        join_dimension(play_counts, max_durations, ["track_id"], "left")
        .groupBy("user_id", "listen_date")
        .agg(
            F.sum(col("plays") * coalesce("duration_ms", lit(0))).alias(
                "listening_time_ms"
            ),
            F.sum("plays").alias("play_count"),
            F.count("*").alias("tracks"),
            _most_played(col("track_id"), col("plays")).alias("top_track_id"),
        )
        .filter(col("listening_time_ms") > limit_ms)
        .withColumn("listen_date", format_day("listen_date"))
    )


def compute_cohort_retention(plays: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute weekly active listeners and retention for each signup cohort, starting with the signup week."""
    user_cohorts = profiles.select(
        "user_id", week_start(utc_day("created_ts")).alias("cohort_week")
    ).filter(col("cohort_week").isNotNull())
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size")
    )
    active_weeks = plays.select(
        "user_id", week_start("listen_date").alias("week")
    ).distinct()
    return (
        active_weeks.join(user_cohorts, "user_id")
        .filter(col("week") >= col("cohort_week"))
        .groupBy(
            "cohort_week",
            floor_div(datediff("week", "cohort_week"), 7)
            .cast("int")
            .alias("weeks_since_signup"),
        )
        .agg(F.count("*").alias("active_listeners"))
        .join(cohort_sizes, "cohort_week")
        .select(
            format_day("cohort_week"),
            "weeks_since_signup",
            "cohort_size",
            "active_listeners",
            (col("active_listeners") / col("cohort_size")).alias("retention"),
        )
    )


def compute_genre_overlap(tallies: DataFrame, rows_per_block: int = 1024) -> DataFrame:
    """Compute the shared listener count and Jaccard similarity for each pair of genres.

    To avoid exploding users into genre pairs, users with the same genre set are grouped, and each
    task computes the Gram matrix of its block of the user-by-genre matrix. These partial results sum
    to the genre co-occurrence matrix, whose diagonal holds the audience sizes.
    """

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_block):
                block = batch.slice(start, rows_per_block)
                genres = block["genres"].flatten().dictionary_encode()
                row_indices = np.repeat(
                    np.arange(block.num_rows),
                    block["genres"].value_lengths().to_numpy(),
                )
                indicators = np.zeros((block.num_rows, len(genres.dictionary)))
                indicators[row_indices, genres.indices.to_numpy()] = 1
                counts = (indicators.T * block["users"].to_numpy()) @ indicators
                a, b = np.nonzero(counts)
                columns = [
                    genres.dictionary.take(a),
                    genres.dictionary.take(b),
                    counts[a, b].astype(np.int64),
                ]
                yield pa.record_batch(columns, names=["genre_a", "genre_b", "users"])

    cooccurrences = (
        tallies.select("user_id", "track_genre")
        .distinct()
        .groupBy("user_id")
        .agg(sort_array(collect_list("track_genre")).alias("genres"))
        .groupBy("genres")
        .agg(F.count("*").alias("users"))
        .mapInArrow(count_cooccurrences, "genre_a string, genre_b string, users long")
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("users").alias("shared_listeners"))
    )
    diagonal = F.max(when(col("genre_a") == col("genre_b"), col("shared_listeners")))
    union_size = col("listeners_a") + col("listeners_b") - col("shared_listeners")
    return (
        cooccurrences.select(
            "genre_a",
            "genre_b",
            diagonal.over(Window.partitionBy("genre_a")).alias("listeners_a"),
            diagonal.over(Window.partitionBy("genre_b")).alias("listeners_b"),
            "shared_listeners",
        )
        .filter(col("genre_a") < col("genre_b"))
        .withColumn("similarity", col("shared_listeners") / union_size)
    )
