"""Test join skew handling when the catalog is too large to broadcast and one hot track has a third of the plays."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from playtally.operators import skew
from playtally.queries.inputs import Inputs
from playtally.schemas import RAW_SONGS
from playtally.sources import storage
from tests.support import table

NUM_PLAYS = 60_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("hit"))
    plays = spark.range(0, NUM_PLAYS, 1, 4).selectExpr(
        "'file' source_file",
        "timestamp'2024-06-27' arrived_at",
        "string(id % 101) user_id",
        "if(id % 3 = 0, 'hit', string(id % 1000)) track_id",
        "string(timestamp_seconds(1719273600 + 7 * id)) listen_time",
    )
    songs = [
        (str(track), "T", str(1000 + track), ("pop", "acoustic")[track % 2])
        for track in range(990)
    ]
    songs += [
        ("hit", "H", "5", "pop"),
        ("hit", "H", "6", "pop"),
        ("hit", "H", "7", "acoustic"),
        (None, "", "1", "pop"),
    ]
    storage.write_table(plays, folder, "plays.parquet")
    storage.write_table(table(spark, RAW_SONGS, songs), folder, "songs.parquet")
    storage.write_table(
        table(spark, RAW_SONGS, songs[5:]), folder, "songs_next.parquet"
    )
    return folder


def lower_skew_thresholds(monkeypatch) -> None:
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(skew, "FACTS_PER_TASK", 3000, raising=False)


def test_hot_join_key_is_split_across_partitions(spark, folder, monkeypatch):
    lower_skew_thresholds(monkeypatch)
    df = Inputs(spark, folder).tallies.filter(
        "track_id != 'hit' or track_genre = 'pop'"
    )
    assert (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3 * 3000
    )
