"""Tests for the warehouse store and incremental publishing."""

from collections import defaultdict

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st

from playtally.operators.ranking import LeaderboardLimits
from playtally.plans.compaction import compact_by_day
from playtally.plans.warehouse import Warehouse
from playtally.schemas import GENRE_KPIS, RAW_SONGS, TOP_GENRES
from tests.support import (
    PLAY_SCHEMA,
    to_multiset,
    file_states,
    corrupt_partition,
    table,
)

CATALOG = [("a", "A", "10", "pop"), ("a", "A", "30", "rock"), ("b", None, "-5", "pop")]
DAYS = ["2024-06-24", "2024-06-25", "2024-06-26"]


def ingest(warehouse: Warehouse, files: dict[str, list[tuple]]) -> None:
    spark = warehouse.spark
    rows = [(name, *map(str, play)) for name, plays in files.items() for play in plays]
    files_df = table(spark, "source_file string", [(name,) for name in files])
    warehouse.ingest(
        table(spark, f"source_file string, {PLAY_SCHEMA}", rows),
        table(spark, RAW_SONGS, CATALOG),
        files_df,
    )


def read_genre_kpis(warehouse: Warehouse):
    return to_multiset(
        warehouse.serving[GENRE_KPIS]
        .read_current()
        .drop("date_genre", "avg_listening_time_per_user_ms")
    )


def reference_genre_kpis(files: dict[str, list[tuple]]):
    listens = defaultdict(list)
    for user, track, day in (play for plays in files.values() for play in plays):
        for _, _, duration, genre in (song for song in CATALOG if song[0] == track):
            listens[day, genre].append((user, int(duration)))
    return to_multiset(
        (*key, len(rows), len(dict(rows)), sum(ms for _, ms in rows))
        for key, rows in listens.items()
    )


play_lists = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from("abx"), st.sampled_from(DAYS)),
    max_size=5,
)
batches = st.dictionaries(st.sampled_from(["1", "001", "x=y"]), play_lists, min_size=1)


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    phases=[Phase.explicit, Phase.generate],
)
@given(st.lists(st.tuples(batches, st.booleans()), min_size=2, max_size=4))
@example(
    [
        ({"1": [(1, "a", DAYS[0])]}, True),
        ({"1": [(1, "a", DAYS[1])]}, False),
        ({"1": [], "001": []}, True),
    ]
)
def test_incremental_publish_matches_full_recomputation(spark, tmp_path_factory, steps):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    latest_files = {}
    for files, should_publish in steps:
        warehouse = Warehouse(spark, warehouse_dir, [GENRE_KPIS])
        ingest(warehouse, files)
        latest_files |= files
        if should_publish:
            warehouse.publish("run")
    warehouse.publish("last")
    assert read_genre_kpis(warehouse) == reference_genre_kpis(latest_files)


def test_correction_rewrites_only_affected_source_and_date_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), [GENRE_KPIS])
    files = {
        "fixed": [(1, "a", DAYS[0])],
        "kept": [(2, "b", DAYS[1]), (3, "b", DAYS[2])],
    }
    ingest(warehouse, files)
    warehouse.publish("first", prune=True)
    unaffected_dirs = [
        tmp_path / "listens/source_file=kept",
        tmp_path / f"serving/genre_daily_kpis/key_group={DAYS[2]}",
    ]
    states_before = list(map(file_states, unaffected_dirs))

    correction = {"fixed": [(2, "a", DAYS[1])]}
    ingest(warehouse, correction)
    assert warehouse.publish("second", prune=True) == {"genre_daily_kpis": 2}
    assert read_genre_kpis(warehouse) == reference_genre_kpis(files | correction)
    assert (
        all(states_before) and list(map(file_states, unaffected_dirs)) == states_before
    )


def test_publish_reads_only_partitions_containing_affected_dates(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), [GENRE_KPIS])
    files = {
        "other day": [(1, "a", DAYS[0])],
        "same day": [(2, "a", DAYS[1])],
        "around": [(3, "b", DAYS[0]), (3, "b", DAYS[2])],
    }
    ingest(warehouse, files | {"left": [(4, "a", DAYS[1])]})
    warehouse.publish("first")
    files["left"] = [(4, "a", DAYS[2])]
    ingest(warehouse, {"left": files["left"]})
    warehouse.publish("second")

    for name in ("other day", "around", "left"):
        corrupt_partition(tmp_path / f"listens/source_file={name}")
    late_files = {"late": [(2, "a", DAYS[1]), (5, "b", DAYS[1])]}
    ingest(warehouse, late_files)
    warehouse.publish("third")
    assert read_genre_kpis(warehouse) == reference_genre_kpis(files | late_files)


def test_special_file_names_are_preserved_on_ingest_and_reingest(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a [b]"), [GENRE_KPIS])
    names = ["", "__HIVE_DEFAULT_PARTITION__", "/", "null", "a:b%20{c}[d]*\\é"]
    for day in DAYS[:2]:
        files = {name: [(user, "b", day)] for user, name in enumerate(names)}
        ingest(warehouse, files)
        warehouse.publish(day)
        assert to_multiset(
            warehouse.store.read().select("user_id", "source_file")
        ) == to_multiset(enumerate(names))
        assert read_genre_kpis(warehouse) == reference_genre_kpis(files)


def test_changed_limit_or_corrupt_backlog_republishes_all_dates(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), [TOP_GENRES])
    ingest(warehouse, {"f": [(1, "a", day) for day in DAYS]})
    assert warehouse.publish("1", LeaderboardLimits(top_genres=1)) == {"top_genres": 3}
    assert warehouse.publish("2", LeaderboardLimits(top_genres=1)) == {"top_genres": 0}
    assert warehouse.publish("3") == {"top_genres": 6}

    for file in tmp_path.glob("*backlog.json*"):
        file.unlink()
    (tmp_path / "backlog.json").write_text('{"published_as": {"top_s')
    assert warehouse.publish("4") == {"top_genres": 6}


def test_audit_counts_rows_changed_by_unpublished_correction(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), [GENRE_KPIS])
    ingest(warehouse, {"f": [(1, "a", DAYS[0]), (1, "b", DAYS[1])]})
    warehouse.publish("first")
    ingest(warehouse, {"f": [(1, "b", DAYS[0]), (1, "b", DAYS[1])]})
    assert to_multiset(warehouse.audit()) == to_multiset(
        [("genre_daily_kpis", DAYS[0], 1, 2)]
    )


def test_leaderboard_limits_reject_zero():
    with pytest.raises(ValueError):
        LeaderboardLimits(top_songs=0)


def test_compact_by_day_preserves_rows_without_modifying_store(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    ingest(
        warehouse,
        {
            "1": [(1, "a", DAYS[0])] * 2 + [(1, "b", DAYS[1])],
            "001": [(1, "b", DAYS[1])],
            "empty": [],
        },
    )
    states_before = file_states(tmp_path / "listens")

    assert to_multiset(
        compact_by_day(warehouse.store, str(tmp_path / "by_day"))
    ) == to_multiset(warehouse.store.read())
    partition_dirs = sorted(
        path.name for path in (tmp_path / "by_day").glob("listen_date=*")
    )
    assert partition_dirs == [f"listen_date={day}" for day in DAYS[:2]]
    assert file_states(tmp_path / "listens") == states_before
