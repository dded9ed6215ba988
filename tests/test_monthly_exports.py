"""Test month-partitioned exports, where each run rewrites only the partitions it changes."""

from unittest import mock

import pytest
from playtally.operators.ranking import LeaderboardLimits
from playtally.plans.warehouse import Warehouse
from playtally.schemas import GENRE_KPIS, TOP_GENRES
from playtally.sources import exports, storage
from tests.support import SimulatedCrash, to_multiset, file_states
from tests.test_warehouse import ingest

FILES = {
    "winter": [(1, "a", "2024-01-31")],
    "spring": [(2, "a", "2024-03-31"), (2, "b", "2024-04-01")],
}


def published(warehouse: Warehouse, files: dict[str, list[tuple]]) -> Warehouse:
    ingest(warehouse, files)
    warehouse.publish("run")
    return warehouse


def assert_exports_match_serving_tables(warehouse: Warehouse) -> None:
    for table, serving_table in warehouse.serving.items():
        assert to_multiset(
            exports.read_export(warehouse.spark, warehouse.export_folder, table)
        ) == to_multiset(serving_table.read_current())


def test_rewrites_only_changed_new_and_emptied_months_without_full_scan(
    spark, tmp_path
):
    warehouse = published(Warehouse(spark, str(tmp_path), [GENRE_KPIS]), FILES)
    assert warehouse.export_by_month() is None
    january_dir = tmp_path / "exports/genre_daily_kpis/month=2024-01"
    states_before = file_states(january_dir)

    with mock.patch.object(
        storage, "read_table", wraps=storage.read_table
    ) as read_table_spy:
        published(
            warehouse, {"spring": [(3, "b", "2024-03-31"), (3, "b", "2024-05-01")]}
        )
        with mock.patch.object(
            exports, "write_month", side_effect=SimulatedCrash
        ), pytest.raises(SimulatedCrash):
            warehouse.export_by_month()
        assert warehouse.export_by_month() == ["2024-03", "2024-04", "2024-05"]
    assert str(tmp_path / "serving/genre_daily_kpis") not in [
        call.args[1] for call in read_table_spy.call_args_list
    ]
    assert states_before and file_states(january_dir) == states_before
    assert warehouse.export_by_month() == []
    assert_exports_match_serving_tables(warehouse)


def test_rewrites_all_months_after_limit_change_flat_export_or_crashed_full_export(
    spark, tmp_path, monkeypatch
):
    warehouse = published(Warehouse(spark, str(tmp_path), [TOP_GENRES]), FILES)
    warehouse.export_by_month()

    def crash_during_full_export() -> None:
        published(warehouse, {"spring": []})
        with monkeypatch.context() as patcher, pytest.raises(SimulatedCrash):
            patcher.setattr("playtally.plans.warehouse.MAX_SEPARATE_MONTHS", 1)
            patcher.setattr(
                exports, "write_export_by_month", mock.Mock(side_effect=SimulatedCrash)
            )
            warehouse.export_by_month()

    for step in (
        crash_during_full_export,
        warehouse.export_published,
        lambda: warehouse.publish("fewer", LeaderboardLimits(1, 1)),
    ):
        step()
        assert warehouse.export_by_month() is None
        assert_exports_match_serving_tables(warehouse)
