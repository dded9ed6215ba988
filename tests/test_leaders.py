"""Test incrementally maintained top songs (leaders) against a full ranking."""

import itertools
import random
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from playtally.operators import leaders
from playtally.operators.leaders import LEADERS, compute_leader_deltas, select_leaders
from playtally.operators.ranking import LeaderboardLimits
from playtally.plans.warehouse import Warehouse
from playtally.schemas import GENRE_KPIS
from playtally.workspace import Scratch, materialize
from tests.support import to_multiset, corrupt_partition, table, collect_job_metrics
from tests.test_views import assert_serving_tables_match
from tests.test_warehouse import DAYS, ingest

DAY = date(2024, 6, 25)


def tallies(spark, counts: dict):
    return table(
        spark,
        LEADERS.schema,
        [(*song, listens) for song, listens in counts.items() if listens],
    )


def rank_songs_by_genre(counts: Counter) -> dict[tuple, list]:
    sorted_songs = sorted(
        +counts, key=lambda song: (song[:2], -counts[song], song[3] or "", song[2])
    )
    genre_groups = itertools.groupby(sorted_songs, lambda song: song[:2])
    return {
        genre: [(song, counts[song]) for song in songs] for genre, songs in genre_groups
    }


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_leaders_remain_prefix_of_full_ranking_as_counts_change(
    spark, configured, monkeypatch, threshold
):
    configured({"spark.sql.autoBroadcastJoinThreshold": threshold})
    monkeypatch.setattr(leaders, "SURE_PLACES", 2)
    monkeypatch.setattr(leaders, "KEPT_PLACES", 4)
    rng = random.Random(3)
    song_counts = Counter()
    leader_counts = Counter()
    prefix_lengths = set()
    catalog = [
        (DAY, f"g{n}", f"t{track}", name)
        for n in range(150)
        for track in range(n % 7)
        for name in (None, "x")
    ]
    for change_rate in (0.7, 0.2, 0.5, 0.1, 0.4):
        deltas = {
            song: rng.choice([0, 0, 1, 2, 3, 9]) - song_counts[song]
            for song in catalog
            if rng.random() < change_rate
        }
        previous_dfs = tallies(spark, song_counts), tallies(spark, leader_counts)
        for *song, listens in to_multiset(
            compute_leader_deltas(
                tallies(spark, deltas), len(deltas), *previous_dfs, Scratch(spark)
            )
        ):
            leader_counts[tuple(song)] += listens
        song_counts.update(deltas)

        full_ranking, prefixes = rank_songs_by_genre(song_counts), rank_songs_by_genre(
            leader_counts
        )
        assert not -leader_counts and prefixes.keys() == full_ranking.keys()
        assert all(
            prefix == full_ranking[genre][: max(len(prefix), 2)]
            for genre, prefix in prefixes.items()
        )
        prefix_lengths |= {
            len(prefix)
            for genre, prefix in prefixes.items()
            if prefix != full_ranking[genre]
        }
    assert prefix_lengths == {2, 3, 4}


def test_unchanged_songs_are_shuffled_only_for_genres_with_too_few_leaders(spark):
    def measure_update(deltas: dict):
        deltas_df = tallies(spark, deltas)
        return collect_job_metrics(
            spark,
            lambda: compute_leader_deltas(
                deltas_df, len(deltas), songs_df, leaders_df, Scratch(spark)
            ).collect(),
        )

    column_exprs = f"date'{DAY}'", "'g' || id % 10", "'t' || id", "'x'", "id + 1"
    songs_df = materialize(
        spark.range(50_000).selectExpr(*column_exprs).toDF(*LEADERS.schema.names)
    )
    leaders_df = materialize(select_leaders(songs_df))
    decrements_by_rank = [
        ((DAY, "g0", f"t{track}", "x"), -track) for track in range(49_990, 0, -10)
    ]
    assert (
        measure_update(
            dict(decrements_by_rank[:20]) | {(DAY, "g1", "t1", "x"): 10**6}
        ).rows_moved
        < 5000
    )
    assert 5000 < measure_update(dict(decrements_by_rank[:35])).rows_moved < 15_000


def test_full_song_tallies_are_read_only_for_long_leaderboards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(leaders, "SURE_PLACES", 1)
    monkeypatch.setattr(leaders, "KEPT_PLACES", 1)
    warehouse = Warehouse(spark, str(tmp_path))
    files = {"f": [(1, "a", DAYS[0])] * 2, "g": [(2, "b", DAYS[0])]}
    ingest(warehouse, files)
    warehouse.publish("long")
    assert_serving_tables_match(warehouse, files)

    ingest(warehouse, {"f": []})
    warehouse.views.settle()
    for month_dir in tmp_path.glob("tallies/songs/*/month=*"):
        corrupt_partition(month_dir)
    warehouse.publish("short", limits := LeaderboardLimits(top_songs=1))
    assert_serving_tables_match(warehouse, files | {"f": []}, limits)


def test_tallies_stored_without_leaders_are_recomputed(spark, tmp_path):
    full_warehouse = Warehouse(spark, str(tmp_path))
    kpi_warehouse = Warehouse(spark, str(tmp_path), [GENRE_KPIS])
    ingest(full_warehouse, {"f": [(1, "a", DAYS[0])]})
    full_warehouse.views.save(
        replace(full_warehouse.views.settle(), kept=["listeners", "songs"])
    )
    ingest(kpi_warehouse, files := {"f": [(2, "b", DAYS[0])]})
    kpi_warehouse.views.settle()
    full_warehouse.publish("run")
    assert_serving_tables_match(full_warehouse, files)
