"""Infer missing track genres from the genres of each track's artists and listeners.

Each artist and listener has a genre distribution computed from their labelled tracks. The predicted
genre maximizes the sum of the track's mean artist distribution and mean listener distribution.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit, min_by, struct

from playtally.functions.parsing import empty_to_null
from playtally.operators.skew import join_lookup
from playtally.workspace import Scratch, materialize


def get_track_labels(catalog: DataFrame) -> DataFrame:
    return catalog.select("track_id", "track_genre").dropna().distinct()


def _compute_genre_votes(
    edges: DataFrame, labels: DataFrame, targets: DataFrame
) -> DataFrame:
    """Average the genre distributions of the voters (artists or listeners) linked to each target track."""

    def normalize(value_col: str, partition_col: str) -> Column:
        return col(value_col) / F.sum(value_col).over(Window.partitionBy(partition_col))

    distributions = (
        join_lookup(edges, labels, ["track_id"])
        .groupBy("voter", "track_genre")
        .agg(count("*").alias("tracks"))
        .select("voter", "track_genre", normalize("tracks", "voter").alias("share"))
    )
    target_edges = join_lookup(
        edges, targets.select("track_id"), ["track_id"], "left_semi"
    )
    return (
        join_lookup(target_edges, distributions, ["voter"])
        .groupBy("track_id", "track_genre")
        .agg(F.sum("share").alias("share"))
        .select("track_id", "track_genre", normalize("share", "track_id").alias("vote"))
    )


def infer_genres(plays: DataFrame, catalog: DataFrame, is_holdout: Column) -> DataFrame:
    """Return a `predicted_genre` for each played catalog track that has no genre or is `held_out`.

    `catalog` is typed but unfiltered, since a row with an invalid duration still provides a genre label.
    `is_holdout` is a predicate on `track_id`; the labels of matching tracks are excluded from training.
    Tracks with no votes fall back to the most common genre.
    """
    with Scratch(plays.sparkSession) as scratch:
        listeners = scratch.keep(
            plays.select(col("user_id").alias("voter"), "track_id").distinct()
        )
        artists = (
            catalog.select(empty_to_null(col("artist_name")).alias("voter"), "track_id")
            .dropna()
            .distinct()
        )
        training_labels = scratch.keep(get_track_labels(catalog).filter(~is_holdout))
        targets = scratch.keep(
            catalog.groupBy("track_id")
            .agg((count("track_genre") > 0).alias("held_out"))
            .filter(is_holdout | ~col("held_out"))
            .join(listeners.select("track_id").distinct(), "track_id", "left_semi")
        )
        most_common = (
            training_labels.groupBy("track_genre")
            .count()
            .orderBy(desc("count"), "track_genre")
            .first()
        )
        # Round the votes so that order-dependent floating-point error cannot break ties.
        top_genres = (
            _compute_genre_votes(artists, training_labels, targets)
            .unionByName(_compute_genre_votes(listeners, training_labels, targets))
            .groupBy("track_id", "track_genre")
            .agg(F.round(F.sum("vote"), 9).alias("vote"))
            .groupBy("track_id")
            .agg(
                min_by("track_genre", struct(-col("vote"), "track_genre")).alias(
                    "winner"
                )
            )
        )
        predicted = coalesce(
            "winner", lit(most_common.track_genre if most_common else None)
        )
        return materialize(
            targets.join(top_genres, "track_id", "left").select(
                "track_id", "held_out", predicted.alias("predicted_genre")
            )
        )


def evaluate_genres(predictions: DataFrame, catalog: DataFrame) -> dict:
    """Compute accuracy on held-out tracks. A prediction is correct if it matches any of the track's genres."""
    labels = (
        get_track_labels(catalog)
        .toDF("track_id", "predicted_genre")
        .withColumn("right", lit(1))
    )
    scored = predictions.filter("held_out").join(
        labels, ["track_id", "predicted_genre"], "left"
    )
    metrics = scored.agg(
        count("*").alias("held_out_tracks"),
        avg(coalesce("right", lit(0))).alias("accuracy"),
    )
    return metrics.first().asDict()
