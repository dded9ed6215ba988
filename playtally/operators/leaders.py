"""Incrementally maintain the exact top-k songs (leaders) per day and genre (Yi et al., 2003).

The leaders of a day and genre are always a prefix of its ranking: at least SURE_PLACES songs, or all of
them if it has fewer. An unchanged non-leader stays below the cutoff, the last leader's previous sort key,
so the songs at or above that cutoff after an update again form a contiguous prefix of the ranking.
Retractions can shrink this prefix. A genre is fully re-ranked only when it drops below SURE_PLACES songs.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
    xxhash64,
)

from playtally.operators.frames import union_by_name
from playtally.operators.kpis import DAY_AND_GENRE
from playtally.operators.ranking import song_order, top_per_group
from playtally.operators.skew import (
    ids_fit_broadcast,
    fits_single_task,
    join_dimension,
    repartition_by_count,
)
from playtally.operators.tallies import BY_SONG
from playtally.workspace import Scratch

SURE_PLACES = 10
KEPT_PLACES = 40

LEADERS = replace(BY_SONG, name="leaders")


def select_leaders(songs: DataFrame) -> DataFrame:
    """Return the top KEPT_PLACES songs per day and genre. Expects one row per song."""
    return top_per_group(songs, DAY_AND_GENRE, song_order(), KEPT_PLACES).select(
        LEADERS.schema.names
    )


def compute_initial_leaders(songs: DataFrame, scratch: Scratch) -> DataFrame:
    """Apply `select_leaders` to stored songs, sorting only those with enough listens to qualify.

    The threshold is derived from a histogram of listen counts. The result reads a table in `scratch`.
    """
    if fits_single_task(songs):
        return select_leaders(songs)
    histogram = songs.groupBy(*DAY_AND_GENRE, "listen_count").agg(
        count("*").alias("songs")
    )
    cumulative_songs = F.sum("songs").over(
        Window.partitionBy(*DAY_AND_GENRE).orderBy(desc("listen_count"))
    )
    candidate_thresholds = histogram.withColumn("reached", cumulative_songs).filter(
        col("reached") >= KEPT_PLACES
    )
    thresholds = candidate_thresholds.groupBy(*DAY_AND_GENRE).agg(
        F.max("listen_count").alias("floor")
    )
    return select_leaders(_filter_by_min_listens(songs, scratch.keep(thresholds)))


def compute_leader_deltas(
    changes: DataFrame,
    size: int,
    songs: DataFrame,
    leaders: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Compute the deltas to the existing `leaders` tallies from applying `changes` (`size` rows) to `songs`.

    Unchanged songs are filtered out without a shuffle, unless `changes` is too large to broadcast.
    The result reads a table in `scratch`.
    """
    changed_songs = (
        _filter_changed_songs(songs, changes)
        if ids_fit_broadcast(changes.sparkSession, size)
        else songs
    )
    candidates = _get_candidates(union_by_name([changes, changed_songs]), leaders, size)
    if not fits_single_task(changes):
        candidates = _filter_by_min_listens(
            candidates, scratch.keep(_floors(LEADERS.net(leaders)))
        )
    checked_leaders = _check_leader_cutoffs(
        select_leaders(candidates), LEADERS.net(leaders)
    )
    checked_leaders, metrics = scratch.keep_measured(
        checked_leaders, too_short=count_if("too_short")
    )

    leader_dfs = [checked_leaders.filter(col("in_front") & ~col("too_short"))]
    if metrics["too_short"]:
        groups_to_rerank = checked_leaders.filter(
            col("too_short") & col("track_id").isNull()
        ).select(*DAY_AND_GENRE)
        songs_to_rerank = join_dimension(
            union_by_name([changes, songs]),
            groups_to_rerank,
            DAY_AND_GENRE,
            "left_semi",
        )
        leader_dfs.append(select_leaders(BY_SONG.net(songs_to_rerank)))
    return LEADERS.net(
        *leader_dfs, leaders.withColumn("listen_count", -col("listen_count"))
    )


def _filter_by_min_listens(songs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Keep songs that meet the minimum listen count (`floor`) for their day and genre, or all if there is none."""
    joined = join_dimension(songs, thresholds, DAY_AND_GENRE, "left")
    return joined.filter(
        col("floor").isNull() | (col("listen_count") >= col("floor"))
    ).drop("floor")


def _filter_changed_songs(songs: DataFrame, changes: DataFrame) -> DataFrame:
    """Semi-join to `changes` on a key hash to bound broadcast size. A collision only adds all rows of another song."""
    song_hash = xxhash64(*BY_SONG.keys).alias("song")
    return (
        songs.select("*", song_hash)
        .join(broadcast(changes.select(song_hash)), "song", "left_semi")
        .drop("song")
    )


def _get_candidates(
    updated_tallies: DataFrame, leaders: DataFrame, size: int
) -> DataFrame:
    """Sum listens for the songs in `updated_tallies`, which must hold all their tallies, and for leaders not in it.

    A track has few tallies per day regardless of play count, so partitioning by track avoids skew at any `size`.
    """
    combined = union_by_name(
        [updated_tallies, leaders.withColumnRenamed("listen_count", "led_with")]
    )
    listen_count = coalesce(F.sum("listen_count"), F.sum("led_with")).alias(
        "listen_count"
    )
    by_track = repartition_by_count(combined, size, "track_id")
    return (
        by_track.groupBy(*BY_SONG.keys)
        .agg(listen_count)
        .filter(col("listen_count") > 0)
    )


def _floors(leaders: DataFrame) -> DataFrame:
    """Return the last leader's listen count for truncated rankings. Songs below it miss the cutoff and need no sort."""
    min_listens = when(count("*") >= SURE_PLACES, F.min("listen_count"))
    return leaders.groupBy(*DAY_AND_GENRE).agg(min_listens.alias("floor"))


def _check_leader_cutoffs(candidates: DataFrame, leaders: DataFrame) -> DataFrame:
    """Flag candidates guaranteed to outrank all other songs (`in_front`) and groups with too few (`too_short`).

    Each day and genre with a truncated ranking gets an extra sentinel row with no song, even if no candidate remains.
    """
    cutoffs = leaders.groupBy(*DAY_AND_GENRE).agg(
        when(count("*") >= SURE_PLACES, F.max(_song_sort_key())).alias("bar")
    )
    group_window = Window.partitionBy(*DAY_AND_GENRE)
    with_cutoff = union_by_name([candidates, cutoffs.dropna(subset="bar")]).withColumn(
        "bar", F.max("bar").over(group_window)
    )
    meets_cutoff = col("track_id").isNotNull() & coalesce(
        _song_sort_key() <= col("bar"), lit(True)
    )
    needs_rerank = col("bar").isNotNull() & (
        count_if(meets_cutoff).over(group_window) < SURE_PLACES
    )
    return with_cutoff.withColumns(
        {"in_front": meets_cutoff, "too_short": needs_rerank}
    ).drop("bar")


def _song_sort_key() -> Column:
    """Return a struct that sorts in the same order as `song_order`."""
    return struct((-col("listen_count")).alias("behind"), "track_name", "track_id")
