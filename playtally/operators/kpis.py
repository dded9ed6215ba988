"""Genre KPIs: listen count, unique listeners, total listening time and average time per listener."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    sort_array,
    struct,
    when,
)

from playtally.functions.dates import date_genre_key, format_day
from playtally.functions.numbers import average
from playtally.operators.frames import union_by_name
from playtally.operators.listens import join_by_track
from playtally.operators.skew import join_dimension, repartition_by_size
from playtally.schemas import GENRE_KPIS

DAY_AND_GENRE = ("listen_date", "track_genre")
MEASURES = ("listen_count", "unique_listeners", "total_listening_time_ms")

_SIDES = ("old", "new")


def time_per_listener() -> Column:
    return average(col("total_listening_time_ms"), col("unique_listeners")).alias(
        "avg_listening_time_per_user_ms"
    )


def genre_daily_kpis(tallies: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the KPIs for each day and genre with listens, followed by any `extra_aggs`.

    Spark counts distinct listeners in two stages, first by day, genre and user, so a skewed day, genre or
    user is spread across many tasks. The partition count of the first stage scales with the input size.
    """
    daily_metrics = (
        repartition_by_size(tallies, *DAY_AND_GENRE, "user_id")
        .groupBy(*DAY_AND_GENRE)
        .agg(
            F.sum("listen_count").alias("listen_count"),
            count_distinct("user_id").alias("unique_listeners"),
            F.sum("total_listening_time_ms").alias("total_listening_time_ms"),
            *extra_aggs,
        )
    )
    return format_kpis(daily_metrics)


def format_kpis(daily_metrics: DataFrame) -> DataFrame:
    """Project the `MEASURES` of each day and genre to the output schema, followed by any extra columns."""
    return daily_metrics.select(
        date_genre_key(*DAY_AND_GENRE).alias("date_genre"),
        format_day("listen_date"),
        "track_genre",
        *MEASURES,
        time_per_listener(),
        *[
            name
            for name in daily_metrics.columns
            if name not in GENRE_KPIS.schema.names
        ],
    )


def compute_deduplicated_kpis(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute daily KPIs with listens deduplicated by user, track, timestamp and genre, using the longest duration."""
    distinct_plays = plays.groupBy(
        "user_id", "track_id", "listen_ts", "listen_date"
    ).agg(count("*").alias("copies"))
    track_genres = tracks.groupBy("track_id", "track_genre").agg(
        count("*").alias("catalog_rows"),
        F.max("duration_ms").alias("total_listening_time_ms"),
    )
    distinct_listens = join_dimension(
        distinct_plays, track_genres, ["track_id"]
    ).withColumn("listen_count", lit(1))
    return genre_daily_kpis(
        distinct_listens,
        F.sum(col("copies") * col("catalog_rows")).alias("raw_listen_count"),
    )


def diff_kpis(old_kpis: DataFrame, new_kpis: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two KPI tables, with the old and new measures."""

    def pack_measures(kpis: DataFrame, side: str) -> DataFrame:
        return kpis.select(*DAY_AND_GENRE, struct(*MEASURES).alias(side))

    return _classify_changes(
        pack_measures(old_kpis, "old").join(
            pack_measures(new_kpis, "new"), list(DAY_AND_GENRE), "full"
        )
    )


def compute_catalog_switch_impact(
    plays: DataFrame,
    tracks: DataFrame,
    next_tracks: DataFrame,
    raw_plays: DataFrame | None = None,
) -> DataFrame:
    """Return the KPI changes (see `diff_kpis`) from backfilling all plays with `next_tracks` instead of `tracks`.

    Both catalog versions are combined before the join, so the plays are read and shuffled only once.
    """

    def aggregate_measures(side: str) -> Column:
        listener_count = count(f"{side}_listens")
        values = (F.sum(f"{side}_listens"), listener_count, F.sum(f"{side}_ms"))
        return when(
            listener_count > 0,
            struct(*[value.alias(name) for value, name in zip(values, MEASURES)]),
        )

    catalog_versions = union_by_name(
        catalog.select(
            "track_id",
            "track_genre",
            lit(1).alias(f"{side}_listens"),
            col("duration_ms").alias(f"{side}_ms"),
        )
        for side, catalog in zip(_SIDES, (tracks, next_tracks))
    )
    sum_exprs = [
        F.sum(f"{side}_{name}").alias(f"{side}_{name}")
        for side in _SIDES
        for name in ("listens", "ms")
    ]
    per_play = catalog_versions.groupBy("track_id", "track_genre").agg(*sum_exprs)
    per_listener = (
        join_by_track(plays, per_play, raw_plays=raw_plays)
        .groupBy(*DAY_AND_GENRE, "user_id")
        .agg(*sum_exprs)
    )
    daily_metrics = per_listener.groupBy(*DAY_AND_GENRE).agg(
        *[aggregate_measures(side).alias(side) for side in _SIDES]
    )
    return _classify_changes(
        daily_metrics.withColumn("listen_date", format_day("listen_date"))
    )


def _classify_changes(kpi_pairs: DataFrame) -> DataFrame:
    """Return rows whose `old` and `new` measures differ, with a `change_type`. A side with no listens is null."""
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    return kpi_pairs.filter(~col("old").eqNullSafe(col("new"))).select(
        *DAY_AND_GENRE,
        change_type.alias("change_type"),
        *[
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in MEASURES
            for side in _SIDES
        ],
    )


def build_daily_documents(kpis: DataFrame) -> DataFrame:
    """Build one nested document per day, with a record for each genre."""
    genre_average = col("avg_listening_time_per_user_ms")
    genre_record = struct(
        "track_genre", "unique_listeners", genre_average.alias("avg_ms")
    )
    return kpis.groupBy("listen_date").agg(
        F.sum("listen_count").alias("listen_count"),
        F.max(genre_average).alias("top_avg_ms"),
        sort_array(collect_list(genre_average)).alias("avg_ms_list"),
        sort_array(collect_list(genre_record)).alias("genres"),
    )
