"""Track catalog reports: conflicts, snapshot diffs, coverage and re-releases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping,
    grouping_id,
    least,
    lit,
    sort_array,
    try_divide,
    when,
)

from playtally.functions.numbers import ceil_div
from playtally.operators.graphs import connected_components
from playtally.operators.skew import join_lookup
from playtally.workspace import materialize


def _with_play_counts(df: DataFrame, plays: DataFrame) -> DataFrame:
    counts = plays.groupBy("track_id").agg(count("*").alias("play_count"))
    return df.join(counts, "track_id", "left").fillna(0, ["play_count"])


def find_catalog_conflicts(tracks: DataFrame, plays: DataFrame) -> DataFrame:
    """Report track ids with multiple valid rows, how the rows differ, and the extra listens from join fan-out."""
    duplicates = (
        tracks.groupBy("track_id")
        .agg(
            count("*").alias("catalog_rows"),
            sort_array(collect_set("track_genre")).alias("genres"),
            count_distinct(coalesce("track_name", lit(""))).alias("names"),
            count_distinct("duration_ms").alias("durations"),
        )
        .filter(col("catalog_rows") > 1)
    )
    extra_listens = col("play_count") * (col("catalog_rows") - 1)
    return _with_play_counts(duplicates, plays).withColumn(
        "extra_listens", extra_listens
    )


def diff_catalogs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return tracks whose valid rows (counting duplicates) differ between two snapshots, flagging changed columns."""
    fields = {"name": "track_name", "genre": "track_genre", "duration": "duration_ms"}
    snapshots = before.withColumn("is_after", lit(False)).unionByName(
        after.withColumn("is_after", lit(True))
    )
    # Count each track's rows in both snapshots in a single pass, by full row and by individual field.
    grouping_sets = [
        ["track_id", *fields.values()],
        *[["track_id", column] for column in fields.values()],
    ]
    counts = snapshots.groupingSets(grouping_sets, "track_id", *fields.values()).agg(
        count_if(~col("is_after")).alias("before"),
        count_if("is_after").alias("after"),
        (grouping_id() == 0).alias("by_row"),
        *[
            (grouping(column) == 0).alias(f"by_{name}")
            for name, column in fields.items()
        ],
    )
    is_full_row = col("by_row")
    is_unmatched = (col("before") == 0) | (col("after") == 0)

    def count_rows(side: str) -> Column:
        return F.sum(when(is_full_row, col(side))).alias(f"rows_{side}")

    change_type = (
        when(col("rows_before") == 0, "added")
        .when(col("rows_after") == 0, "removed")
        .otherwise("changed")
    )
    return (
        counts.groupBy("track_id")
        .agg(
            bool_or(is_full_row & (col("before") != col("after"))).alias("differs"),
            count_rows("before"),
            count_rows("after"),
            *[
                bool_or(col(f"by_{name}") & ~is_full_row & is_unmatched).alias(
                    f"{name}_changed"
                )
                for name in fields
            ],
        )
        .filter("differs")
        .select(
            "track_id",
            change_type.alias("change_type"),
            "rows_before",
            "rows_after",
            *[f"{name}_changed" for name in fields],
        )
    )


def compute_catalog_coverage(
    tracks: DataFrame, plays: DataFrame, percent: int = 80
) -> DataFrame:
    """Compute each genre's played track count, top track share, and fewest tracks covering `percent` of listens.

    Tracks with equal listen counts are interchangeable, so the running total is computed over each
    genre's small histogram of listen counts instead of over individual tracks.
    """
    genre_tracks = tracks.groupBy("track_genre", "track_id").agg(
        count("*").alias("catalog_rows")
    )
    histogram = (
        _with_play_counts(genre_tracks, plays)
        .groupBy(
            "track_genre", (col("play_count") * col("catalog_rows")).alias("listens")
        )
        .agg(count("*").alias("tracks"))
    )
    genre_window = Window.partitionBy("track_genre")
    listens = col("listens")
    bucket_total = col("listens") * col("tracks")
    preceding_total = (
        F.sum(bucket_total).over(genre_window.orderBy(desc("listens"))) - bucket_total
    )
    remaining = greatest(
        percent * F.sum(bucket_total).over(genre_window) - 100 * preceding_total, lit(0)
    )
    tracks_needed = when(
        listens > 0, least("tracks", ceil_div(col("still_needed"), 100 * listens))
    ).otherwise(0)
    return (
        histogram.withColumn("still_needed", remaining)
        .groupBy("track_genre")
        .agg(
            F.sum("tracks").alias("catalog_tracks"),
            F.sum(when(listens > 0, col("tracks")).otherwise(0)).alias("played_tracks"),
            F.sum(bucket_total).alias("listen_count"),
            try_divide(F.max(listens), F.sum(bucket_total)).alias("top_track_share"),
            F.sum(tracks_needed).alias(f"tracks_for_{percent}_percent"),
        )
    )


def group_recordings(tracks: DataFrame, plays: DataFrame) -> DataFrame:
    """Group track ids transitively connected by matching name and duration, and count each group's plays.

    Each id is linked only to the minimum id with the same name and duration, which yields the same
    connected components as linking every pair.
    """
    join_keys = ["track_name", "duration_ms"]
    releases = (
        tracks.filter(col("track_name").isNotNull())
        .select("track_id", *join_keys)
        .distinct()
    )
    min_ids = releases.groupBy(*join_keys).agg(F.min("track_id").alias("other"))
    edges = join_lookup(releases, min_ids, join_keys).select(
        col("track_id").alias("node"), "other"
    )
    components = connected_components(edges).withColumnRenamed("node", "track_id")

    members = materialize(
        _with_play_counts(tracks.select("track_id").distinct(), plays)
        .join(components, "track_id", "left")
        .select(
            "track_id",
            coalesce("component", "track_id").alias("group_id"),
            "play_count",
        )
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("play_count").alias("group_plays")
    )
    return join_lookup(members.drop("play_count"), groups, ["group_id"])
