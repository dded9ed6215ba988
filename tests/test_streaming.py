"""Test streaming jobs on edge-case tables with random micro-batches, restarts and batch replays."""

import os
import random
import time
import uuid
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.operators.cleaning import get_valid_tracks
from playtally.operators.files import with_headers
from playtally.operators.validation import MissingColumnsError
from playtally.queries import sql_fragments as sql
from playtally.schemas import LANDING_FILES, LONG, RAW_PLAYS, RAW_SONGS, record
from playtally.sources.batch_log import BatchLog
from playtally.sources.tables import RawTables
from playtally.streaming.leaderboards import LiveTopSongs
from tests.odd_tables import write_odd_tables
from tests.support import PLAY_SCHEMA, parse_utc, to_multiset, killed_during_swap, table


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return RawTables(spark, str(write_odd_tables(tmp_path_factory.mktemp("odd"))))


def make_shuffled_batches(
    raw_tables: RawTables, table_name: str, num_batches: int = 3
) -> list[pa.Table]:
    arrow_table = pq.read_table(f"{raw_tables.folder}/{table_name}.parquet")
    shuffled_indices = random.Random(1).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    return [
        arrow_table.take(shuffled_indices[start::num_batches])
        for start in range(num_batches)
    ]


def delete_last_commit(job) -> None:
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    commits_dir = Path(job.folder, "progress", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def wait_until(condition: Callable[[], bool]) -> None:
    deadline = time.monotonic() + 180
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_crash_during_partition_swap_preserves_earlier_batches(spark, tmp_path):
    def make_batch(users: range):
        rows = [("f", 0, str(user), "t", "2024-06-25") for user in users]
        return table(spark, f"source_file string, delivery long, {PLAY_SCHEMA}", rows)

    job = LiveTopSongs(spark, str(tmp_path))
    tracks_df = get_valid_tracks(table(spark, RAW_SONGS, [("t", "T", "1", "pop")]))
    job.apply(make_batch(range(3)), tracks_df, 0)
    with killed_during_swap(tmp_path / "listens"):
        job.apply(make_batch(range(3, 5)), tracks_df, 1)
    LiveTopSongs(spark, str(tmp_path)).apply(make_batch(range(3, 5)), tracks_df, 1)
    assert [row.listen_count for row in job.read().collect()] == [5]


def test_batch_log_auto_compacts_and_replays_are_idempotent(spark, tmp_path):
    log = BatchLog(
        spark,
        str(tmp_path),
        record(n=LONG),
        ["n"],
        compact=lambda df: df.agg(F.sum("n").alias("n")),
    )
    for batch_id in [*range(8), 7, 8, 8, *range(9, 17)]:
        assert log.read(before_batch=batch_id).agg(F.sum("n")).first()[0] == (
            2**batch_id - 1 or None
        )
        log.write(table(spark, "n long", [(2**batch_id,)]), batch_id)
    assert to_multiset(log.read()) == to_multiset(
        [(2**8 - 1,), (2**16 - 2**8,), (2**16,)]
    )


def rows_moved(spark, start_query: Callable[[], StreamingQuery]) -> int:
    """Run a streaming query and return the total number of rows it shuffles and writes."""
    sc = spark.sparkContext
    query = start_query()
    query.awaitTermination()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    # Skipped stages are evicted from the status store early. They process no rows, so they are safe to ignore.
    stages = [
        status_store.lastStageAttempt(n)
        for n in {n for job in jobs for n in job.stageIds}
        if tracker.getStageInfo(n)
    ]
    return sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)
