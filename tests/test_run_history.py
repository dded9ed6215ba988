"""Test the side effects and exceptions of jobs that process run history."""

import pytest

from playtally.operators.validation import MissingColumnsError, check_headers
from playtally.plans import history
from playtally.plans.warehouse import Warehouse
from playtally.schemas import LANDING_FILES, REQUIRED_COLUMNS
from tests.support import parse_utc, to_multiset, table
from tests.worked_example import (
    EVENING_PLAYS_CSV,
    MORNING_PLAYS_CSV,
    SONGS_CSV,
    USERS_CSV,
)

REFERENCE_FILES = {
    "raw/reference/songs.csv": SONGS_CSV,
    "raw/reference/users.csv": USERS_CSV,
}
RUNS = {
    1: REFERENCE_FILES
    | {
        "raw/streams/": "",
        "raw/streams/a.csv": MORNING_PLAYS_CSV,
        "raw/streams/deep/é 1.txt": "ünïcode",
    },
    2: REFERENCE_FILES
    | {"raw/streams/a.csv": EVENING_PLAYS_CSV, "raw/streams/b.csv": "track_id\n"},
    3: REFERENCE_FILES,
}


@pytest.fixture(scope="module")
def landed(spark):
    rows = [
        (run_id, key, parse_utc("2024-06-25"), text)
        for run_id, objects in RUNS.items()
        for key, text in objects.items()
    ]
    return table(spark, LANDING_FILES, rows)


@pytest.mark.parametrize(
    "dataset, header, missing",
    [
        ("streams", "user_id,track_id", ["listen_time"]),
        ("streams", "listen_time,user_id,track_id", []),
        ("streams", "user_id,track_id,listen_time,device,region", []),
        ("streams", "User_id,track_id ,listen_time", ["track_id", "user_id"]),
        ("songs", "track_id", ["duration_ms", "track_genre", "track_name"]),
    ],
)
def test_reports_missing_columns_in_sorted_order(spark, dataset, header, missing):
    files_df = table(
        spark,
        "dataset string, header_names array<string>",
        [(dataset, header.split(","))],
    )
    assert check_headers(files_df).first()[2:] == (missing, not missing)


def test_validation_reports_first_invalid_file_and_missing_columns(landed):
    history.validate_run(landed, 1)
    history.validate_run(landed, 3)
    with pytest.raises(
        MissingColumnsError,
        match="raw/streams/b.csv lacks the required columns listen_time, user_id",
    ):
        history.validate_run(landed, 2)
    with pytest.raises(
        MissingColumnsError, match="users.csv lacks the required columns plan"
    ):
        history.validate_run(landed, 1, required=REQUIRED_COLUMNS | {"users": ["plan"]})
    with pytest.raises(LookupError):
        history.validate_run(landed, 4)


def test_failed_run_is_reported_and_overwrites_no_partitions(spark, tmp_path, landed):
    warehouse = Warehouse(spark, str(tmp_path))
    (tmp_path / "notes.txt").write_text("kept")
    history.rebuild_store(landed, warehouse, str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "kept"
    failed_runs_df = spark.read.parquet(str(tmp_path / "failed_runs"))
    assert to_multiset(failed_runs_df) == to_multiset(
        [(2, "raw/streams/b.csv", ["listen_time", "user_id"])]
    )
    assert to_multiset(
        warehouse.store.read().groupBy("source_file").count()
    ) == to_multiset([("a", 7)])
