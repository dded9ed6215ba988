"""Test that report aggregations use more shuffle partitions for larger inputs, even when the catalog is broadcast."""

import re

import pytest

from playtally.operators import skew
from playtally.queries import daily, trends
from playtally.schemas import RAW_SONGS
from playtally.sources import storage
from tests.support import to_multiset, get_final_plan, table


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("history")
    plays = spark.range(0, 20_000, 1, 2).selectExpr(
        "'file' source_file",
        "timestamp'2024-07-27' arrived_at",
        "string(if(id % 7 = 0, 7, id % 501)) user_id",
        "string(id % 103) track_id",
        "string(timestamp_seconds(1718000000 + 97 * id)) listen_time",
    )
    songs = [
        (str(i % 100), None, str(1000 + i), ("pop", "acoustic", "rock")[i % 3])
        for i in range(110)
    ]
    storage.write_table(plays, str(folder), "plays.parquet")
    storage.write_table(table(spark, RAW_SONGS, songs), str(folder), "songs.parquet")
    return folder


@pytest.fixture
def assert_spread(spark, folder, monkeypatch):
    """Check that a report returns the same rows with more partitions than the session default when its input is treated as large."""

    def check_report(report) -> None:
        expected = to_multiset(report(spark, str(folder)))
        min_partitions = 2 * max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        input_bytes = sum(
            file.stat().st_size for file in folder.glob("plays.parquet/*.parquet")
        )
        monkeypatch.setattr(
            skew, "SOURCE_BYTES_PER_TASK", input_bytes // min_partitions, raising=False
        )
        result = report(spark, str(folder))
        partition_counts = re.findall(
            r"Exchange hashpartitioning\([^)]*user_id[^)]*, (\d+)\)",
            get_final_plan(result),
        )
        assert max(map(int, partition_counts)) >= min_partitions
        assert expected and to_multiset(result) == expected

    return check_report


def test_nested_kpi_documents_scale_shuffle_partitions(assert_spread):
    assert_spread(daily.decimalize_nested_kpis)


def test_daily_kpis_scale_shuffle_partitions(assert_spread):
    assert_spread(daily.genre_daily_kpis)


def test_period_kpis_scale_shuffle_partitions(assert_spread):
    assert_spread(trends.genre_period_kpis)


def test_rolling_kpis_scale_shuffle_partitions(assert_spread):
    assert_spread(trends.rolling_week_genre_kpis)


def test_listening_time_quantiles_scale_shuffle_partitions(assert_spread):
    assert_spread(trends.approx_listening_time_quantiles)
