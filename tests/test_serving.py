"""Test serving tables, exports and the load job."""

import json
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from playtally.plans.load import BadExportError, apply_loads, load_exports
from playtally.schemas import (
    EXPORT_FILES,
    GENRE_KPIS,
    RESULT_TABLES,
    TOP_GENRES,
    TOP_SONGS,
)
from playtally.sources.exports import read_export, write_export
from playtally.sources.serving import ServingTable
from tests.support import (
    to_multiset,
    file_states,
    killed_during_swap,
    corrupt_partition,
    table,
)
from tests.worked_example import DAY, NEXT_DAY, EXPECTED_RESULTS

EXPECTED_TOP_GENRES = EXPECTED_RESULTS["top_genres"]


@pytest.fixture
def board(spark, tmp_path):
    serving_table = ServingTable(spark, str(tmp_path), TOP_GENRES)
    serving_table.publish(table(spark, TOP_GENRES.schema, EXPECTED_TOP_GENRES), "first")
    return serving_table


def test_lookup_on_unwritten_table_returns_no_rows(spark, tmp_path):
    assert (
        ServingTable(spark, str(tmp_path), TOP_SONGS).lookup(f"{DAY}#rock").collect()
        == []
    )


def test_upsert_replaces_whole_rows_and_rewrites_only_affected_partitions(
    spark, tmp_path, board
):
    next_day_states = file_states(tmp_path / f"top_genres/key_group={NEXT_DAY}")
    updates = [(DAY, 1, None, 9), ("someday", 1, "pop", 1)]
    updates_df = table(spark, TOP_GENRES.schema, updates).withColumn(
        "written_by", lit("2")
    )
    for _ in range(2):
        board.upsert(updates_df)
        assert to_multiset(board.read()) == to_multiset(
            updates + EXPECTED_TOP_GENRES[1:]
        )
    assert file_states(tmp_path / f"top_genres/key_group={NEXT_DAY}") == next_day_states
    assert board.lookup("someday").count() == 1


def test_publish_keeps_missing_keys_as_stale_until_republished(spark, board):
    for _ in range(2):
        board.publish(
            table(spark, TOP_GENRES.schema, EXPECTED_TOP_GENRES[:2]), "second"
        )
        assert to_multiset(board.read()) == to_multiset(EXPECTED_TOP_GENRES)
        assert to_multiset(board.read_current()) == to_multiset(EXPECTED_TOP_GENRES[:2])
    board.publish(
        table(spark, TOP_GENRES.schema, EXPECTED_TOP_GENRES[-1:]),
        "third",
        days=[NEXT_DAY],
    )
    assert to_multiset(board.read_current()) == to_multiset(
        EXPECTED_TOP_GENRES[:2] + EXPECTED_TOP_GENRES[-1:]
    )


def test_prune_deletes_stale_ranks_and_days(spark, board):
    board.publish(
        table(spark, TOP_GENRES.schema, EXPECTED_TOP_GENRES[:2]),
        "second",
        days=[DAY],
        prune=True,
    )
    assert to_multiset(board.read()) == to_multiset(
        EXPECTED_TOP_GENRES[:2] + EXPECTED_TOP_GENRES[-1:]
    )
    for _ in range(2):
        board.publish(
            table(spark, TOP_GENRES.schema, EXPECTED_TOP_GENRES[:1]),
            "third",
            prune=True,
        )
        assert to_multiset(board.read()) == to_multiset(EXPECTED_TOP_GENRES[:1])


def test_lookup_matches_exact_key_sorts_by_rank_and_reads_one_partition(
    spark, tmp_path
):
    row_with_delimiter = (f"{DAY}#drum#bass", 1, DAY, "drum#bass", "t", None, 1)
    serving_table = ServingTable(spark, str(tmp_path), TOP_SONGS)
    serving_table.publish(
        table(
            spark,
            TOP_SONGS.schema,
            [*reversed(EXPECTED_RESULTS["top_songs"]), row_with_delimiter],
        ),
        "first",
    )
    corrupt_partition(tmp_path / f"top_songs/key_group={NEXT_DAY}")

    assert [row.track_id for row in serving_table.lookup(f"{DAY}#rock").collect()] == [
        "t1",
        "t2",
        "t4",
    ]
    assert to_multiset(serving_table.lookup(row_with_delimiter[0])) == to_multiset(
        [row_with_delimiter]
    )
    assert all(
        serving_table.lookup(key).isEmpty()
        for key in (f"{DAY}#Rock", f"{DAY}#rock ", DAY, "", "2000-01-01#rock")
    )


def test_exports_load_into_serving_tables_unchanged(spark, tmp_path):
    export_dir = tmp_path / "exports"
    serving_dir = str(tmp_path / "serving")
    for result_table in RESULT_TABLES:
        write_export(
            table(spark, result_table.schema, EXPECTED_RESULTS[result_table.name]),
            str(export_dir),
            result_table,
            single_file=True,
        )
    assert len(list((export_dir / "top_songs").glob("*.json"))) == 1

    for load_id in ("a", "b"):
        loaded_counts = load_exports(spark, str(export_dir), serving_dir, load_id)
        assert loaded_counts == {
            name: len(rows) for name, rows in EXPECTED_RESULTS.items()
        }
    for result_table in RESULT_TABLES:
        assert to_multiset(
            ServingTable(spark, serving_dir, result_table).read()
        ) == to_multiset(EXPECTED_RESULTS[result_table.name])
    stored_row = (
        ServingTable(spark, serving_dir, GENRE_KPIS)
        .read_stored()
        .filter(col("date_genre") == f"{DAY}#rock")
        .first()
    )
    assert (stored_row.avg_listening_time_per_user_ms, stored_row.written_by) == (
        Decimal("306666.67"),
        "b",
    )


def make_genre_json_line(rank: int, listen_count: int) -> str:
    return (
        json.dumps({"listen_date": DAY, "rank": rank, "listen_count": listen_count})
        + "\n"
    )


def test_load_deduplicates_by_last_file_and_line_across_file_splits(
    spark, tmp_path, configured
):
    configured(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    export_dir = tmp_path / "exports/top_genres"
    (export_dir / "a").mkdir(parents=True)
    (export_dir / "a/early.json").write_text(
        make_genre_json_line(1, -1) + "\n  \n" + make_genre_json_line(2, 7)
    )
    (export_dir / "b.json").write_text(
        "".join(make_genre_json_line(1, count) for count in range(200))
    )
    (export_dir / "c.json.tmp").write_text("{")

    assert (
        load_exports(spark, str(tmp_path / "exports"), str(tmp_path), "1")["top_genres"]
        == 202
    )
    assert to_multiset(
        ServingTable(spark, str(tmp_path), TOP_GENRES).read()
    ) == to_multiset([(DAY, 1, None, 199), (DAY, 2, None, 7)])


def test_malformed_line_aborts_entire_load(spark, tmp_path):
    export_dir = tmp_path / "exports/top_genres"
    export_dir.mkdir(parents=True)
    (export_dir / "a.json").write_text(
        make_genre_json_line(1, 1) + make_genre_json_line(2, 1)[:-5]
    )
    with pytest.raises(BadExportError, match="a.json"):
        load_exports(spark, str(tmp_path / "exports"), str(tmp_path / "serving"), "1")
    assert not (tmp_path / "serving").exists()
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        read_export(spark, str(tmp_path / "exports"), TOP_GENRES).collect()


@pytest.mark.parametrize(
    "tail", [',"x":1', ',"record":{"listen_date":"b","rank":1}', ",{}", " {}"]
)
def test_trailing_content_after_json_object_fails_load(spark, tmp_path, tail):
    files_df = table(
        spark,
        EXPORT_FILES,
        [(1, "processed/top_genres/a.json", make_genre_json_line(1, 1).strip() + tail)],
    )
    assert (
        apply_loads(files_df, str(tmp_path), str(tmp_path / "reports"))["top_genres"]
        == 0
    )
    failed_loads_df = spark.read.parquet(str(tmp_path / "reports/failed_loads"))
    assert to_multiset(failed_loads_df) == to_multiset(
        [(1, 1, "processed/top_genres/a.json")]
    )


def test_hidden_export_files_are_loaded_in_filename_order(spark, tmp_path):
    export_dir = tmp_path / "exports/top_genres"
    export_dir.mkdir(parents=True)
    files = {
        ".a.json": make_genre_json_line(1, 1) + make_genre_json_line(3, 3),
        "B.json": make_genre_json_line(1, 5) + make_genre_json_line(2, 5),
    }
    for name, text in (
        files | {"_c.json": make_genre_json_line(2, 2), "empty.json": ""}
    ).items():
        (export_dir / name).write_text(text)
    assert (
        load_exports(spark, str(tmp_path / "exports"), str(tmp_path / "serving"), "1")[
            "top_genres"
        ]
        == 5
    )
    serving_df = ServingTable(spark, str(tmp_path / "serving"), TOP_GENRES).read()
    assert to_multiset(serving_df.select("rank", "listen_count")) == to_multiset(
        [(1, 5), (2, 2), (3, 3)]
    )
    assert read_export(spark, str(tmp_path / "exports"), TOP_GENRES).count() == 5


def test_crash_during_partition_swap_loses_no_keys(spark, tmp_path, board):
    updates_df = table(spark, TOP_GENRES.schema, [(DAY, 1, "new", 9)]).withColumn(
        "written_by", lit("second")
    )
    with killed_during_swap(tmp_path / "top_genres"):
        board.upsert(updates_df)
    assert board.lookup(DAY).isEmpty()

    ServingTable(spark, str(tmp_path), TOP_GENRES).upsert(updates_df)
    assert to_multiset(board.read()) == to_multiset(
        [(DAY, 1, "new", 9), *EXPECTED_TOP_GENRES[1:]]
    )


def test_apply_loads_upserts_into_existing_rows_and_reports_failures(
    spark, tmp_path, board
):
    files = [
        (
            1,
            "processed/top_genres/a.json",
            make_genre_json_line(1, 11) + make_genre_json_line(2, 12),
        ),
        (2, "processed/top_genres/a.json", make_genre_json_line(1, 21)),
        (2, "processed/top_songs/a.json", '{"rank": 1}\n[]\n'),
        (3, "processed/top_genres/a.json", make_genre_json_line(2, 32)),
    ]
    loaded_counts = apply_loads(
        table(spark, EXPORT_FILES, files), str(tmp_path), str(tmp_path / "reports")
    )

    assert loaded_counts == {"genre_daily_kpis": 0, "top_songs": 0, "top_genres": 3}
    assert (
        json.loads((tmp_path / "reports/loaded_records.json").read_text())
        == loaded_counts
    )
    failed_loads_df = spark.read.parquet(str(tmp_path / "reports/failed_loads"))
    assert to_multiset(failed_loads_df) == to_multiset(
        [(2, 2, "processed/top_songs/a.json")]
    )
    assert to_multiset(board.read()) == to_multiset(
        [(DAY, 1, None, 11), (DAY, 2, None, 32), *EXPECTED_TOP_GENRES[2:]]
    )
