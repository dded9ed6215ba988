"""Forecast next week's listens per genre as the genre's recent level times a weekday seasonality factor.

The factors are pooled across genres, which is far less noisy than using each genre's previous week.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, explode, get, lit

from playtally.functions.dates import format_day

HORIZON_DAYS = 7
HALF_LIFE_DAYS = 7


def forecast_listens(
    genre_counts: DataFrame, start_date: date, cutoff: date
) -> DataFrame:
    """Return `forecast_count` and `actual_count` for the week starting at `cutoff`, training from `start_date`.

    `baseline_count` is the count from seven days earlier. `genre_counts` has one row per day and genre
    with listens and is scanned several times.
    """
    training_days = [
        start_date + timedelta(offset) for offset in range((cutoff - start_date).days)
    ]
    if len(training_days) < 7:
        raise ValueError("learning weekday factors takes at least seven days")
    history = genre_counts.filter(
        col("listen_date").between(training_days[0], training_days[-1])
    )
    totals = dict(
        history.groupBy(F.weekday("listen_date")).agg(F.sum("listen_count")).collect()
    )
    factors = [
        totals.get(weekday, 0) / sum(day.weekday() == weekday for day in training_days)
        for weekday in range(7)
    ]

    # Days without listens are treated as zeros: they add nothing to a genre's sum but still count towards exposure.
    exposure = sum(
        0.5 ** ((cutoff - day).days / HALF_LIFE_DAYS) * factors[day.weekday()]
        for day in training_days
    )
    decay = F.pow(0.5, datediff(lit(cutoff), "listen_date") / HALF_LIFE_DAYS)
    levels = history.groupBy("track_genre").agg(
        (F.sum(decay * col("listen_count")) / exposure).alias("level")
    )

    def shift_counts(name: str, lag_days: int) -> DataFrame:
        return genre_counts.select(
            "track_genre",
            date_add("listen_date", lag_days).alias("listen_date"),
            col("listen_count").alias(name),
        )

    forecast_days = lit([cutoff + timedelta(offset) for offset in range(HORIZON_DAYS)])
    return (
        levels.withColumn("listen_date", explode(forecast_days))
        .join(shift_counts("actual_count", 0), ["track_genre", "listen_date"], "left")
        .join(shift_counts("baseline_count", 7), ["track_genre", "listen_date"], "left")
        .fillna(0, ["actual_count", "baseline_count"])
        .select(
            "track_genre",
            format_day("listen_date"),
            "actual_count",
            (col("level") * get(lit(factors), F.weekday("listen_date"))).alias(
                "forecast_count"
            ),
            "baseline_count",
        )
    )


def evaluate_forecast(forecasts: DataFrame) -> dict:
    """Return total actual listens and the total absolute errors of the forecast and the baseline."""
    errors = [
        F.sum(F.abs(col(f"{name}_count") - col("actual_count"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    return (
        forecasts.agg(F.sum("actual_count").alias("actual_listens"), *errors)
        .first()
        .asDict()
    )
