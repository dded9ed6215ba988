"""Metrics over calendar periods and rolling windows, with exact unique listener counts.

Distinct counts are not additive, and exploding each listen into every period that contains it would
multiply the largest shuffle. Instead, each user's active days are sorted once. The previous and next
active day then reduce "distinct users in a period" to a sum over small daily aggregates. Each user
has at most one row per day and genre here, regardless of play count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from playtally.functions.dates import format_day, period_label, period_start, week_start
from playtally.operators.kpis import MEASURES, time_per_listener
from playtally.operators.listens import aggregate_listener_days
from playtally.operators.skew import repartition_by_size

GRAINS = ("day", "week", "month", "all")
ALL_GENRES = ""


def explode_periods(
    grains: Sequence[str], **extra_columns: dict[tuple[str, bool], Column]
) -> Column:
    """Explode a (day, genre) row into two rows per grain: one for the genre and one for the all-genres rollup.

    Each keyword argument adds a column, given as a mapping from (grain, is_rollup) to its expression.
    """
    period_structs = [
        struct(
            lit(grain).alias("grain"),
            period_label(grain, col("listen_date")).alias("period"),
            (lit(ALL_GENRES) if is_rollup else col("track_genre")).alias("track_genre"),
            *[
                exprs[grain, is_rollup].alias(name)
                for name, exprs in extra_columns.items()
            ],
        )
        for grain in grains
        for is_rollup in (False, True)
    ]
    return inline(array(period_structs))


def compute_genre_period_kpis(tallies: DataFrame) -> DataFrame:
    """Compute genre KPIs by day, week, month and all time. An empty genre marks the all-genres rollup."""
    user_genre_window = Window.partitionBy("user_id", "track_genre").orderBy(
        "listen_date"
    )
    user_window = Window.partitionBy("user_id").orderBy("listen_date", "track_genre")
    # Both windows share one shuffle by user. Spark collapses consecutive repartitions into the last one.
    activity = repartition_by_size(
        aggregate_listener_days(tallies).repartition("user_id"), "user_id"
    ).withColumns(
        {
            "seen_in_genre": lag("listen_date").over(user_genre_window),
            "seen": lag("listen_date").over(user_window),
        }
    )

    def is_first_in_period(grain: str, is_rollup: bool) -> Column:
        previous_date = col("seen" if is_rollup else "seen_in_genre")
        return previous_date.isNull() | (
            previous_date < period_start(grain, col("listen_date"))
        )

    aliases = {
        (grain, is_rollup): f"first_{grain}_{is_rollup}"
        for grain in GRAINS
        for is_rollup in (False, True)
    }
    daily = activity.groupBy("listen_date", "track_genre").agg(
        F.sum("listen_count").alias("listen_count"),
        F.sum("total_listening_time_ms").alias("total_listening_time_ms"),
        *[
            count_if(is_first_in_period(*level)).alias(name)
            for level, name in aliases.items()
        ],
    )
    periods = explode_periods(
        GRAINS, unique_listeners={level: col(name) for level, name in aliases.items()}
    )
    return (
        daily.select("listen_count", "total_listening_time_ms", periods)
        .groupBy("grain", "period", "track_genre")
        .agg(*[F.sum(name).alias(name) for name in MEASURES])
        .select("*", time_per_listener())
    )


def _days_until_next_activity(user_window: Window, max_days: int) -> Column:
    """Return the days until the user's next active day, capped at `max_days` (also used if there is none)."""
    return least(
        datediff(lead("listen_date").over(user_window), "listen_date"), lit(max_days)
    )


def _explode_trailing_windows(daily: DataFrame, days: int) -> DataFrame:
    """Explode each row into the `days` trailing windows that contain it, setting `listen_date` to the window end."""
    exploded = daily.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    return exploded.withColumn("listen_date", date_add("listen_date", col("age")))


def compute_rolling_genre_kpis(tallies: DataFrame, days: int = 7) -> DataFrame:
    """Compute genre KPIs over a trailing window of `days` days, for each day on which the genre has listens."""
    user_genre_window = Window.partitionBy("track_genre", "user_id").orderBy(
        "listen_date"
    )
    daily = (
        repartition_by_size(aggregate_listener_days(tallies), "track_genre", "user_id")
        .withColumn("latest_for", _days_until_next_activity(user_genre_window, days))
        .groupBy("listen_date", "track_genre", "latest_for")
        .agg(
            F.sum("listen_count").alias("listen_count"),
            count("*").alias("users"),
            F.sum("total_listening_time_ms").alias("total_listening_time_ms"),
        )
    )
    rolling_totals = (
        _explode_trailing_windows(daily, days)
        .groupBy("listen_date", "track_genre")
        .agg(
            F.sum("listen_count").alias("listen_count"),
            F.sum(when(col("age") < col("latest_for"), col("users"))).alias(
                "unique_listeners"
            ),
            F.sum("total_listening_time_ms").alias("total_listening_time_ms"),
            collect_set("age").alias("ages"),
        )
        .filter(array_contains("ages", 0))
    )
    return rolling_totals.select(
        format_day("listen_date"),
        "track_genre",
        *[col(name).alias(f"{name}_{days}d") for name in MEASURES],
        time_per_listener().alias(f"avg_listening_time_per_user_ms_{days}d"),
        size("ages").alias("days_with_listens"),
    )


def active_listeners(
    plays: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Count daily active, new and retained users, plus active users over each trailing window (sized in days)."""
    user_window = Window.partitionBy("user_id").orderBy("listen_date")
    gap_days = datediff("listen_date", lag("listen_date").over(user_window))
    daily = (
        plays.select("user_id", "listen_date")
        .distinct()
        .withColumns(
            {
                "absence": gap_days,
                "latest_for": _days_until_next_activity(user_window, max(window_sizes)),
            }
        )
        .groupBy("listen_date", "latest_for")
        .agg(
            count("*").alias("active"),
            count_if(col("absence").isNull()).alias("new"),
            count_if(col("absence") == 1).alias("retained"),
        )
    )

    def count_users_in_window(days: int, column: str) -> Column:
        return F.sum(
            when((col("age") < days) & (col("age") < col("latest_for")), col(column))
        )

    return (
        _explode_trailing_windows(daily, max(window_sizes))
        .groupBy("listen_date")
        .agg(
            *[
                count_users_in_window(1, kind).alias(f"{kind}_listeners")
                for kind in ("active", "new", "retained")
            ],
            *[
                count_users_in_window(days, "active").alias(f"active_{days}d")
                for days in window_sizes
            ],
        )
        .filter(col("active_listeners").isNotNull())
        .withColumn("listen_date", format_day("listen_date"))
    )


def compute_listener_flows(tallies: DataFrame) -> DataFrame:
    """Count new, retained and returning listeners by week and genre, plus churn from the previous week.

    A genre whose listeners all churn gets a row with zero listeners. A week with no listeners in any genre is
    treated as missing data and omitted, so no churn is reported for the week after the data ends.
    """
    user_genre_window = Window.partitionBy("track_genre", "user_id").orderBy(
        "week_start"
    )
    gap_days = datediff("week_start", lag("week_start").over(user_genre_window))
    activity = tallies.select(
        "track_genre", "user_id", week_start("listen_date").alias("week_start")
    )
    weekly = (
        repartition_by_size(
            repartition_by_size(activity, *activity.columns).distinct(),
            "track_genre",
            "user_id",
        )
        .withColumn("absence", gap_days)
        .groupBy("week_start", "track_genre")
        .agg(
            count("*").alias("listeners"),
            count_if(col("absence").isNull()).alias("new_listeners"),
            count_if(col("absence") == 7).alias("retained_listeners"),
            count_if(col("absence") > 7).alias("returning_listeners"),
        )
    )
    # Carry each week forward to the next, where its listeners are either retained or churned.
    is_same_week = col("shift") == 0
    count_columns = [name for name in weekly.columns if name.endswith("listeners")]
    return (
        weekly.withColumn("shift", explode(lit([0, 7])))
        .groupBy(
            date_add("week_start", col("shift")).alias("week_start"), "track_genre"
        )
        .agg(
            *[
                F.sum(when(is_same_week, col(name)).otherwise(0)).alias(name)
                for name in count_columns
            ],
            F.sum(
                when(is_same_week, -col("retained_listeners")).otherwise(
                    col("listeners")
                )
            ).alias("lost_listeners"),
        )
        .withColumn(
            "is_covered", F.max("listeners").over(Window.partitionBy("week_start")) > 0
        )
        .filter("is_covered")
        .select(
            format_day("week_start"), "track_genre", *count_columns, "lost_listeners"
        )
    )
