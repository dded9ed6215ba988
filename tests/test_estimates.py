"""Compare approximate and exact results on sample data, edge cases, and input large enough to saturate the sketches."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playtally.queries import daily_sql, trends, trends_sql
from playtally.queries.sql_fragments import LISTENS, time_per_listener
from tests.odd_tables import write_odd_tables, write_tables
from tests.support import parse_utc, connect_duckdb, records


def write_large_tables(folder):
    """Write 120,000 plays of 30,000 tracks by 50,000 users.

    One track accounts for a third of the plays, and a few others are near the heavy-hitter thresholds.
    """
    write_tables(
        folder,
        {"songs": [(f"t{n}", None, str(1000 + n), "pop") for n in range(30_000)]},
    )
    tracks = (
        [0] * 40_000
        + [1] * 1200
        + [2] * 599
        + [3] * 1300
        + [4 + n % 29_996 for n in range(76_901)]
    )
    columns = {
        "source_file": ["f"] * len(tracks),
        "arrived_at": [parse_utc("2024-07-02")] * len(tracks),
        "user_id": [str(2**53 + n * 7919 % 50_000) for n in range(len(tracks))],
        "track_id": [f"t{tracks[n * 7919 % len(tracks)]}" for n in range(len(tracks))],
        "listen_time": [
            ("2024-06-29", "2024-06-30", "2024-07-01")[n % 3]
            for n in range(len(tracks))
        ],
    }
    pq.write_table(pa.table(columns), folder / "plays.parquet")
    return folder


@pytest.fixture(scope="module", params=["sample", "odd", "large"])
def folder(request, test_data, tmp_path_factory):
    if request.param == "sample":
        return str(test_data / "sf0.01")
    write = write_odd_tables if request.param == "odd" else write_large_tables
    return str(write(tmp_path_factory.mktemp(request.param)))


def index_by_key(rows: list[dict], *key_columns: str) -> dict:
    rows_by_key = {tuple(row[column] for column in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def query_exact_results(folder: str, sql: str, *key_columns: str) -> dict:
    result = connect_duckdb(folder).execute(sql)
    column_names = [column[0] for column in result.description]
    return index_by_key(
        [dict(zip(column_names, row)) for row in result.fetchall()], *key_columns
    )


def assert_close_listeners(estimates: dict, expected: dict) -> None:
    assert estimates.keys() == expected.keys()
    for key, expected_row in expected.items():
        assert estimates[key]["listen_count"] == expected_row["listen_count"]
        assert estimates[key]["approx_listeners"] == pytest.approx(
            expected_row["unique_listeners"], rel=0.05, abs=2
        )


def test_daily_listeners_are_within_five_percent(spark, folder):
    result = trends.approx_unique_listeners(spark, folder).toArrow()
    expected = query_exact_results(
        folder, daily_sql.GENRE_DAILY_KPIS, "listen_date", "track_genre"
    )
    estimates = index_by_key(result.to_pylist(), "listen_date", "track_genre")
    assert_close_listeners(estimates, expected)
    for key, row in estimates.items():
        assert (
            row["total_listening_time_ms"] == expected[key]["total_listening_time_ms"]
        )

    connection = connect_duckdb(folder).register("estimated", result)
    average_sql = time_per_listener("total_listening_time_ms", "approx_listeners")
    assert (
        connection.execute(
            f"FROM estimated WHERE approx_avg_time_per_user_ms <> {average_sql}"
        ).fetchall()
        == []
    )


def test_reach_from_stored_sketches_is_within_five_percent(spark, folder, tmp_path):
    reach = trends.mergeable_listener_counts(spark, folder, str(tmp_path))
    assert all(str(tmp_path) in file for file in reach.inputFiles())
    assert (
        max(
            len(sketch)
            for sketch in pq.read_table(tmp_path / "sketches")["listeners"].to_pylist()
        )
        < 17_000
    )
    key = ("grain", "period", "track_genre")
    expected = query_exact_results(
        folder, f"FROM ({trends_sql.GENRE_PERIOD_KPIS}) WHERE grain <> 'day'", *key
    )
    assert_close_listeners(index_by_key(records(reach), *key), expected)


def test_heavy_hitters_include_all_above_one_percent_and_none_below_half_percent(
    spark, folder
):
    counts_sql = f"""SELECT track_genre, track_id, count(*) AS n, sum(count(*)) OVER (PARTITION BY track_genre) AS total
                 FROM {LISTENS} GROUP BY track_genre, track_id"""
    expected = query_exact_results(folder, counts_sql, "track_genre", "track_id")
    estimates = index_by_key(
        records(trends.approx_heavy_tracks(spark, folder)), "track_genre", "track_id"
    )
    assert estimates.keys() >= {
        key for key, row in expected.items() if 100 * row["n"] >= row["total"]
    }
    for key, row in estimates.items():
        n = expected[key]["n"]
        total = expected[key]["total"]
        assert row["genre_listens"] == total
        assert 200 * n >= total >= 200 * abs(row["approx_listens"] - n)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    per_user_sql = f"SELECT listen_date, track_genre, sum(duration_ms) AS ms FROM {LISTENS} GROUP BY 1, 2, user_id"
    key = ("listen_date", "track_genre")
    sorted_totals_sql = f"SELECT listen_date, track_genre, list(ms ORDER BY ms) AS sums FROM ({per_user_sql}) GROUP BY ALL"
    expected = query_exact_results(folder, sorted_totals_sql, *key)
    estimates = index_by_key(
        records(trends.approx_listening_time_quantiles(spark, folder)), *key
    )
    assert estimates.keys() == expected.keys()
    for key, row in estimates.items():
        totals = expected[key]["sums"]
        assert row["unique_listeners"] == len(totals)
        for percentile in (50, 90, 99):
            min_rank = max((percentile - 1) * len(totals) // 100, 1)
            max_rank = math.ceil((percentile + 1) * len(totals) / 100)
            assert (
                totals[min_rank - 1] <= row[f"p{percentile}_ms"] <= totals[max_rank - 1]
            )
