"""Cluster listeners by their share of listens in each genre.

Uses k-means initialized from each listener's top genre. MLlib's k-means does not accept initial
centroids, and its random initialization often ends up worse than simply grouping by top genre. With
this initialization, iterations can only improve on that grouping, and segment ids are stable across runs.

Listener vectors and centroids are stored in long format (a row per genre), so any number of genres works.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    desc,
    get,
    lit,
    min_by,
    struct,
    when,
)

from playtally.operators.skew import join_dimension, join_lookup
from playtally.workspace import Scratch, materialize


def segment_listeners(
    tallies: DataFrame, num_segments: int = 8, convergence_threshold: float = 0.99
) -> tuple[DataFrame, DataFrame]:
    """Return each listener's `listen_count` and `segment`, and each segment's `size` and mean `share` per genre.

    Iterates until the fraction of listeners already assigned to their nearest centroid reaches `convergence_threshold`.
    """
    with Scratch(tallies.sparkSession) as scratch:
        listens = scratch.keep(
            tallies.groupBy("user_id", "track_genre").agg(
                F.sum("listen_count").alias("listens")
            )
        )
        favourite = min_by("track_genre", struct(-col("listens"), "track_genre")).alias(
            "favourite"
        )
        listeners = scratch.keep(
            listens.groupBy("user_id").agg(
                F.sum("listens").alias("listen_count"), favourite
            )
        )
        top_genres = (
            listeners.groupBy("favourite")
            .count()
            .orderBy(desc("count"), "favourite")
            .take(num_segments - 1)
        )
        rank = array_position(
            lit([row.favourite for row in top_genres]).cast("array<string>"),
            col("favourite"),
        )
        initial_segment = (
            when(rank > 0, rank - 1).otherwise(len(top_genres)).cast("int")
        )

        assignments = listeners.select(
            "user_id", "listen_count", initial_segment.alias("segment")
        )
        while True:
            genre_shares = join_lookup(listens, assignments, ["user_id"])
            genre_shares = genre_shares.withColumn(
                "share", col("listens") / col("listen_count")
            )
            sizes = dict(assignments.groupBy("segment").count().collect())
            centroids = scratch.keep(_compute_centroids(genre_shares, sizes))
            if not sizes:
                break
            reassigned = scratch.keep(
                _assign_nearest_centroid(genre_shares, centroids, sorted(sizes))
            )
            if (
                reassigned.agg(
                    avg((col("nearest") == col("segment")).cast("int"))
                ).first()[0]
                >= convergence_threshold
            ):
                break
            assignments = reassigned.select(
                "user_id", "listen_count", col("nearest").alias("segment")
            )
        return materialize(assignments), materialize(centroids)


def _compute_centroids(genre_shares: DataFrame, sizes: dict[int, int]) -> DataFrame:
    dense_sizes = [
        sizes.get(segment_id, 0) for segment_id in range(max(sizes, default=0) + 1)
    ]
    size = get(lit(dense_sizes).cast("array<long>"), col("segment"))
    totals = genre_shares.groupBy("segment", "track_genre").agg(
        F.sum("share").alias("shares")
    )
    return totals.select(
        "segment",
        size.alias("size"),
        "track_genre",
        (col("shares") / size).alias("share"),
    )


def _assign_nearest_centroid(
    genre_shares: DataFrame, centroids: DataFrame, segment_ids: list[int]
) -> DataFrame:
    """Assign each listener x to the centroid c minimizing |c|^2 - 2 * dot(c, x), which needs only their played genres."""

    def centroid_share(segment_id: int) -> Column:
        return F.sum(when(col("segment") == segment_id, col("share")).otherwise(0))

    def dot_product(segment_id: int) -> Column:
        return F.sum(col("share") * col(f"centre_{segment_id}"))

    squared_norms = dict(
        centroids.groupBy("segment").agg(F.sum(col("share") ** 2)).collect()
    )
    pivoted = centroids.groupBy("track_genre").agg(
        *[centroid_share(i).alias(f"centre_{i}") for i in segment_ids]
    )
    distances = [
        struct((squared_norms[i] - 2 * dot_product(i)).alias("gap"), lit(i).alias("n"))
        for i in segment_ids
    ]
    return (
        join_dimension(genre_shares, pivoted, ["track_genre"])
        .groupBy("user_id", "listen_count", "segment")
        .agg(array_min(array(distances))["n"].alias("nearest"))
    )
