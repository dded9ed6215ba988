"""Test views maintained from signed deltas under corrections, compaction, crashes and partially written state files."""

import itertools
import random
from collections import Counter

import pytest

from playtally.operators.ranking import LeaderboardLimits
from playtally.plans.views import IncrementalViews
from playtally.plans.warehouse import Warehouse
from playtally.schemas import GENRE_KPIS, LONG, TOP_GENRES, TOP_SONGS, record
from playtally.sources import storage
from playtally.sources.batch_log import BatchLog
from tests.support import SimulatedCrash, to_multiset, file_states, corrupt_partition
from tests.test_warehouse import (
    CATALOG,
    DAYS,
    reference_genre_kpis,
    read_genre_kpis,
    ingest,
)


def compute_expected_top_n(
    listens: list[tuple], num_group_fields: int, top_n: int
) -> Counter:
    """Return the `top_n` most frequent tuples per group, grouping by the first `num_group_fields` fields.

    Each result row contains the group fields, the rank, the tuple's last field and its count.
    """
    counts = Counter(listens)
    sorted_keys = sorted(
        counts, key=lambda key: (key[:num_group_fields], -counts[key], key)
    )
    groups = (
        list(keys)[:top_n]
        for _, keys in itertools.groupby(
            sorted_keys, lambda key: key[:num_group_fields]
        )
    )
    return to_multiset(
        (*key[:num_group_fields], rank, key[-1], counts[key])
        for keys in groups
        for rank, key in enumerate(keys, 1)
    )


def assert_serving_tables_match(
    warehouse: Warehouse,
    files: dict[str, list[tuple]],
    limits: LeaderboardLimits = LeaderboardLimits(),
) -> None:
    pairs = itertools.product(itertools.chain(*files.values()), CATALOG)
    listens = [
        (day, genre, name or "", track)
        for (_, track, day), (catalog_track, name, _, genre) in pairs
        if catalog_track == track
    ]
    songs_df, genres_df = (
        warehouse.serving[table].read_current() for table in (TOP_SONGS, TOP_GENRES)
    )
    songs_df = songs_df.select(
        "listen_date", "track_genre", "rank", "track_id", "listen_count"
    )
    assert read_genre_kpis(warehouse) == reference_genre_kpis(files)
    assert to_multiset(songs_df) == compute_expected_top_n(listens, 2, limits.top_songs)
    assert to_multiset(genres_df) == compute_expected_top_n(
        [listen[:2] for listen in listens], 1, limits.top_genres
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_ingesting_late_corrected_and_emptied_files_reads_only_affected_partitions(
    spark, tmp_path, configured, threshold
):
    configured({"spark.sql.autoBroadcastJoinThreshold": threshold})
    warehouse = Warehouse(spark, str(tmp_path))
    files = {
        "kept": [
            (1, "a", DAYS[0]),
            (2, "b", DAYS[0]),
            (2, "b", DAYS[1]),
            (3, "a", "2024-01-31"),
        ],
        "corrected": [(1, "b", DAYS[0]), (3, "b", DAYS[0])],
        "emptied": [(2, "a", DAYS[1]), (4, "a", DAYS[2])],
    }
    ingest(warehouse, files)
    warehouse.publish("first")
    corrupt_partition(tmp_path / "listens/source_file=kept")

    changes = {
        "late": [(1, "a", DAYS[0]), (5, "b", DAYS[1])],
        "corrected": [(3, "a", DAYS[1])],
        "emptied": [],
    }
    ingest(warehouse, changes)
    warehouse.publish("new limits", limits := LeaderboardLimits(1, 1))
    assert_serving_tables_match(warehouse, files | changes, limits)

    for month_dir in tmp_path.glob("tallies/*/*/month=2024-01"):
        corrupt_partition(month_dir)
    ingest(warehouse, {"late": []})
    assert warehouse.publish("third", limits) == {
        "genre_daily_kpis": 4,
        "top_songs": 4,
        "top_genres": 2,
    }
    assert_serving_tables_match(warehouse, files | changes | {"late": []}, limits)


def test_results_stay_exact_across_random_replacements_and_compaction(spark, tmp_path):
    rng = random.Random(8)
    warehouse = Warehouse(spark, str(tmp_path))
    files = {}
    for _ in range(10):
        days = rng.choices([*DAYS[:2], "2024-07-01"], k=rng.randrange(8))
        change = {
            rng.choice("xyz"): [
                (rng.randrange(4), rng.choice("ab"), day) for day in days
            ]
        }
        ingest(warehouse, change)
        files |= change
        warehouse.views.settle()
    warehouse.publish("run")
    assert_serving_tables_match(warehouse, files)
    assert (
        spark.read.parquet(str(tmp_path / "tallies/listeners/part=settled-1-0"))
        .filter("listen_count <= 0")
        .isEmpty()
    )


def test_retry_after_crash_at_any_save_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    def crash_on_alternate_saves(views: IncrementalViews, backlog):
        if next(save_counter) % 2 == 0:
            raise SimulatedCrash
        return original_save(views, backlog)

    warehouse = Warehouse(spark, str(tmp_path), [GENRE_KPIS])
    save_counter = itertools.count()
    original_save = IncrementalViews.save
    files = {"f": [(1, "a", DAYS[0])], "g": [(1, "b", DAYS[0])]}
    correction = {"f": [(2, "a", DAYS[1])]}
    ingest(warehouse, files)
    warehouse.publish("first")
    monkeypatch.setattr(IncrementalViews, "save", crash_on_alternate_saves)
    for step in (
        lambda: ingest(warehouse, correction),
        warehouse.views.settle,
        lambda: warehouse.publish("second"),
    ):
        with pytest.raises(SimulatedCrash):
            step()
        step()
    assert read_genre_kpis(warehouse) == reference_genre_kpis(files | correction)


def test_warehouse_serving_subset_of_tables_keeps_all_tallies_in_sync(spark, tmp_path):
    kpi_warehouse = Warehouse(spark, str(tmp_path), [GENRE_KPIS])
    full_warehouse = Warehouse(spark, str(tmp_path))
    for user, warehouse in enumerate([kpi_warehouse, full_warehouse, kpi_warehouse]):
        ingest(warehouse, files := {"f": [(user, "ab"[user % 2], DAYS[0])]})
        warehouse.views.settle()
    full_warehouse.publish("run")
    assert_serving_tables_match(full_warehouse, files)


@pytest.mark.parametrize("torn", [b"", b'{"batc'])
def test_truncating_any_single_state_file_loses_no_data(spark, tmp_path, torn):
    log = BatchLog(spark, str(tmp_path), record(id=LONG), ["id"])
    log.write(spark.range(1), 0)
    for name in [name for name in file_states(tmp_path) if name.startswith("length")]:
        num_batches = log.length()
        (tmp_path / name).write_bytes(torn)
        assert log.read().count() == num_batches
        log.write(spark.range(1), num_batches)
    assert log.length() == 3


def test_state_writes_are_atomic_across_consecutive_crashes(
    spark, tmp_path, monkeypatch
):
    def flaky_write_json(_, path: str, document: dict) -> None:
        if rng.random() < 0.5:
            open(path, "wb").close()
            raise SimulatedCrash
        original_write_json(spark, path, document)

    rng = random.Random(2)
    path = str(tmp_path / "state.json")
    original_write_json = storage.write_json
    last_version = 0
    storage.write_state(spark, path, {"n": last_version})
    monkeypatch.setattr(storage, "write_json", flaky_write_json)
    for version in range(1, 25):
        try:
            storage.write_state(spark, path, {"n": version})
            allowed_versions = {version}
        except SimulatedCrash:
            allowed_versions = {last_version, version}
        assert (
            last_version := storage.read_state(spark, path)["n"]
        ) in allowed_versions
