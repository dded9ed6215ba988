"""Helpers for building test tables and comparing results against expected rows or DuckDB."""

import shutil
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.operators.cleaning import valid_plays
from playtally.sources import storage

TABLE_SCHEMAS = {
    "plays": schemas.RAW_PLAYS,
    "resent_plays": schemas.RAW_PLAYS,
    "songs": schemas.RAW_SONGS,
    "songs_next": schemas.RAW_SONGS,
    "user_accounts": schemas.RAW_USERS,
    "landing_files": schemas.LANDING_FILES,
    "export_files": schemas.EXPORT_FILES,
    "key_lookups": schemas.KEY_LOOKUPS,
}
PLAY_SCHEMA = "user_id string, track_id string, listen_time string"


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, padding rows shorter than the schema with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def plays(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of valid plays from (user_id, track_id, listen_time) tuples."""
    return valid_plays(
        table(
            spark,
            PLAY_SCHEMA,
            [(str(user), track, str(time)) for user, track, time in rows],
        )
    )


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.13g}")
    if isinstance(value, datetime):
        return value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset of tuples, with floats rounded to 13 significant digits and timestamps marked as UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return Counter(_normalize_value(tuple(row)) for row in rows)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(result: pa.Table, sql: str, folder: Path | str) -> None:
    expected = connect_duckdb(folder).execute(sql)
    assert result.column_names == [column[0] for column in expected.description]
    assert to_multiset(result) == to_multiset(expected.fetchall())


def file_states(folder: Path) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of every file under `folder`, for detecting rewrites."""
    files = [path for path in Path(folder).rglob("*") if path.is_file()]
    return {
        str(path.relative_to(folder)): (path.stat().st_size, path.stat().st_mtime_ns)
        for path in files
    }


def corrupt_partition(folder: Path) -> None:
    """Corrupt a partition's Parquet files so a test can verify that it is never read."""
    files = list(folder.glob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"not parquet")


class SimulatedCrash(Exception):
    pass


@contextmanager
def killed_during_swap(table_folder: Path) -> Iterator[None]:
    """Simulate a crash in the table's next write, after old partitions are deleted but before new ones are committed."""
    replace_partitions = storage.replace_partitions

    def replace_and_crash(df: DataFrame, path: str, *args) -> None:
        if Path(path) != table_folder:
            return replace_partitions(df, path, *args)
        files_before = file_states(table_folder)
        replace_partitions(df, path, *args)
        for partition in {
            name.split("/")[0]
            for name in file_states(table_folder).keys() - files_before.keys()
        }:
            shutil.rmtree(table_folder / partition)
        raise SimulatedCrash

    with mock.patch.object(
        storage, "replace_partitions", replace_and_crash
    ), pytest.raises(SimulatedCrash):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def gathered(spark: SparkSession) -> Iterator[list]:
    """Capture the result of every `DataFrame.collect()` call within the block."""
    dataframe_cls, results = type(spark.range(0)), []
    original_collect = dataframe_cls.collect

    def collect_and_record(df: DataFrame) -> list:
        results.append(rows := original_collect(df))
        return rows

    with mock.patch.multiple(
        dataframe_cls,
        collect=collect_and_record,
        toArrow=None,
        toPandas=None,
        toLocalIterator=None,
    ):
        yield results


class JobMetrics(NamedTuple):
    jobs: int
    rows_read: int
    rows_moved: int


def collect_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> JobMetrics:
    """Run `action` and count its Spark jobs, input rows, and rows shuffled or written."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "")
    try:
        action()
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = list(map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = [
        store.lastStageAttempt(n)
        for n in {n for job in jobs for n in job.stageIds}
        if tracker.getStageInfo(n)
    ]
    rows_written = sum(
        stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages
    )
    return JobMetrics(
        len(jobs), sum(stage.inputRecords() for stage in stages), rows_written
    )
