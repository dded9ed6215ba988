"""Test the shuffle and write costs of maintaining the listen store and its tallies."""

from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from playtally.operators import leaders, skew
from playtally.operators.leaders import LEADERS, compute_leader_deltas, select_leaders
from playtally.operators.tallies import BY_SONG
from playtally.plans.warehouse import Warehouse
from playtally.schemas import RAW_SONGS
from playtally.sources import storage
from playtally.workspace import Scratch
from tests.support import to_multiset, get_final_plan, table, collect_job_metrics

NUM_PLAYS = 40_000
FILES = [str(number) for number in range(4)]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Build a warehouse with one play per user: 20% on a single hot track and the rest on distinct tracks."""
    plays_df = spark.range(0, NUM_PLAYS, 1, len(FILES)).selectExpr(
        "string(spark_partition_id()) source_file",
        "string(id) user_id",
        "if(id % 5 = 0, '0', string(id)) track_id",
        "string(date'2024-06-01' + int(id % 13)) listen_time",
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.ingest(
        plays_df,
        table(
            spark,
            RAW_SONGS,
            [(str(track), None, "1", "pop") for track in range(NUM_PLAYS)],
        ),
    )
    return warehouse


def test_tallies_are_shuffled_once_before_write(spark, warehouse):
    warehouse.views.settle()
    assert (
        collect_job_metrics(spark, lambda: warehouse.views.withdraw(FILES)).rows_moved
        < 4 * NUM_PLAYS
    )


def test_large_song_tallies_spread_hot_key_across_partitions_and_stay_exact(
    warehouse, monkeypatch
):
    monkeypatch.setattr(skew, "SOURCE_BYTES_PER_TASK", 4000)
    monkeypatch.setattr(skew, "FACTS_PER_TASK", 8000)
    tallies_df = BY_SONG.of(warehouse.store.read())
    aggregated_df = BY_SONG.net_for_storage(tallies_df)
    rows_with_partition_id = to_multiset(
        aggregated_df.select("*", spark_partition_id())
    )
    assert to_multiset(
        row[:-1] for row in rows_with_partition_id.elements()
    ) == to_multiset(BY_SONG.net(tallies_df))
    assert len({row[-1] for row in rows_with_partition_id if row[2] == "0"}) > 4


def test_large_delta_is_partitioned_by_track_and_yields_correct_leaders(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(skew, "FACTS_PER_TASK", 2000)
    songs_df, deltas_df = (
        BY_SONG.net(BY_SONG.of(warehouse.store.read(files)))
        for files in (FILES[:2], FILES[2:])
    )
    with Scratch(spark) as scratch, mock.patch.object(
        scratch, "keep_measured", wraps=scratch.keep_measured
    ) as keep_measured_spy:
        previous_leaders_df = scratch.keep(select_leaders(songs_df))
        leader_deltas_df = compute_leader_deltas(
            deltas_df, deltas_df.count(), songs_df, previous_leaders_df, scratch
        )
        assert "Exchange hashpartitioning(track_id" in get_final_plan(
            keep_measured_spy.call_args.args[0]
        )
        assert to_multiset(
            LEADERS.net(previous_leaders_df, leader_deltas_df)
        ) == to_multiset(select_leaders(BY_SONG.net(songs_df, deltas_df)))


def test_markers_for_replaced_partitions_are_written_in_parallel(spark, warehouse):
    store = warehouse.store
    num_cores = spark.sparkContext.defaultParallelism
    with mock.patch.object(storage, "replace_partitions") as replace_partitions_mock:
        store.replace(
            store.read([]),
            spark.range(100 * num_cores).selectExpr("string(id) source_file"),
            regroup=False,
        )
    assert (
        len(
            to_multiset(
                replace_partitions_mock.call_args.args[0].select(spark_partition_id())
            )
        )
        == num_cores
    )


def test_listens_and_tallies_use_zstd_compression(warehouse, tmp_path):
    warehouse.views.settle()
    footers = [
        pq.read_metadata(path)
        for name in ("listens", "tallies")
        for path in (tmp_path / name).rglob("*.parquet")
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def make_song_counts(spark, ids: range):
    """Build one row per song in three genres: one large, one fully tied, and one with fewer songs than the rank limit."""
    return spark.range(ids.start, ids.stop, ids.step, 2).selectExpr(
        "date'2024-06-25' listen_date",
        "case when id < 6 then 'rare' when id < 300 then 'tied' else 'pop' end track_genre",
        "string(id) track_id",
        "if(id % 7 = 0, null, string(id % 11)) track_name",
        "if(id < 300, 1, 1 + id % 997) listen_count",
    )


def test_initial_load_sorts_only_leader_candidates(spark, warehouse, monkeypatch):
    monkeypatch.setattr(skew, "_SMALL_BYTES_PER_CORE", 0)
    songs_df = make_song_counts(spark, range(NUM_PLAYS))
    with Scratch(spark) as scratch, mock.patch.object(
        leaders, "top_per_group", wraps=leaders.top_per_group
    ) as top_per_group_spy:
        actual = to_multiset(leaders.compute_initial_leaders(songs_df, scratch))
        assert top_per_group_spy.call_args.args[0].count() < 400
    assert actual == to_multiset(select_leaders(songs_df))
    warehouse.publish("first")
    assert warehouse.audit().isEmpty()


@pytest.mark.parametrize("withdraw_leaders", [False, True])
def test_large_delta_sorts_only_songs_reaching_leader_cutoff(
    spark, monkeypatch, withdraw_leaders
):
    monkeypatch.setattr(skew, "_SMALL_BYTES_PER_CORE", 0)
    songs_df = make_song_counts(spark, range(0, NUM_PLAYS, 2))
    deltas_df = make_song_counts(spark, range(0, NUM_PLAYS, 3))
    with Scratch(spark) as scratch:
        previous_leaders_df = scratch.keep(select_leaders(songs_df))
        if withdraw_leaders:
            deltas_df = previous_leaders_df.withColumn(
                "listen_count", -col("listen_count")
            )
        with mock.patch.object(
            leaders, "top_per_group", wraps=leaders.top_per_group
        ) as top_per_group_spy:
            leader_deltas_df = compute_leader_deltas(
                deltas_df, deltas_df.count(), songs_df, previous_leaders_df, scratch
            )
        assert top_per_group_spy.call_args_list[0].args[0].count() < NUM_PLAYS / 8
        assert to_multiset(
            LEADERS.net(previous_leaders_df, leader_deltas_df)
        ) == to_multiset(select_leaders(BY_SONG.net(songs_df, deltas_df)))
