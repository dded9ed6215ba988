"""Streaming jobs that turn raw plays into enriched listens, deduplicated plays and windowed genre counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds, window
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.dates import SECONDS_PER_HOUR, distinct_days, is_in_days
from playtally.functions.numbers import floor_div
from playtally.operators.cleaning import valid_plays, get_valid_tracks
from playtally.operators.listens import enrich_plays, genre_counts, sum_tallies
from playtally.operators.skew import join_dimension
from playtally.schemas import DAY, INSTANT, LISTENS, LONG, TEXT, record
from playtally.sources import storage
from playtally.sources.batch_log import BatchLog
from playtally.streaming.runtime import StreamJob
from playtally.workspace import Scratch, materialize


class ListenAppender(StreamJob):
    """Enriches incoming plays and appends them as listens. The file sink's log ensures exactly-once output."""

    def start(
        self, raw_plays: DataFrame, raw_songs: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. The catalog is snapshotted until restart, so its measured size holds for every batch."""
        listens = enrich_plays(
            valid_plays(raw_plays), materialize(get_valid_tracks(raw_songs))
        ).select(LISTENS.names)
        return self._start(
            listens.writeStream.format("parquet").option("path", self._path("listens")),
            interval,
        )

    def read(self) -> DataFrame:
        return storage.read_table(self.spark, self._path("listens"), LISTENS)


class PlayDeduplicator(StreamJob):
    """Deduplicates plays across batches, no matter how late a duplicate arrives.

    Duplicates share a `listen_date`, so a batch is compared only with stored plays from the same dates.
    Those are semi-joined to the batch's keys without a shuffle, unless the batch is too large to broadcast.
    """

    KEY = ["user_id", "track_id", "listen_ts"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = record(user_id=LONG, track_id=TEXT, listen_ts=INSTANT, listen_date=DAY)
        self._plays = BatchLog(spark, self._path("plays"), schema, ["listen_date"])

    def start(
        self, raw_plays: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return self._start_batches(
            valid_plays(raw_plays).select(*self.KEY, "listen_date"),
            self.apply,
            interval,
        )

    def apply(self, plays: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            incoming = scratch.keep(plays.distinct())
            existing = self._plays.read(before_batch=batch_id).filter(
                is_in_days("listen_date", distinct_days(incoming))
            )
            duplicates = join_dimension(
                existing, incoming.select(self.KEY), self.KEY, "left_semi"
            )
            self._plays.write(
                incoming.join(duplicates, self.KEY, "left_anti"), batch_id
            )

    def read(self) -> DataFrame:
        return self._plays.read().select(self.KEY)


class SlidingGenreCounts(StreamJob):
    """Aggregates listen count and listening time per genre over `hours`-hour windows that slide every UTC hour.

    Both metrics are additive, so each batch stores only its increment to each window. Plays are
    pre-aggregated by hour and track before they are joined to the catalog or expanded into windows.
    """

    def __init__(self, spark: SparkSession, folder: str, hours: int = 3):
        super().__init__(spark, folder)
        self.hours = hours
        schema = record(
            window_start=INSTANT,
            window_end=INSTANT,
            track_genre=TEXT,
            listen_count=LONG,
            total_listening_time_ms=LONG,
        )
        self._increments = BatchLog(
            spark, self._path("increments"), schema, ["window_start"], self._summed
        )

    def start(
        self, raw_plays: DataFrame, raw_songs: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        tracks = get_valid_tracks(raw_songs)
        plays = valid_plays(raw_plays).select("track_id", "listen_ts")
        return self._start_batches(
            plays, lambda batch, batch_id: self.apply(batch, tracks, batch_id), interval
        )

    def apply(self, plays: DataFrame, tracks: DataFrame, batch_id: int) -> None:
        hour = timestamp_seconds(
            floor_div(unix_seconds("listen_ts"), SECONDS_PER_HOUR) * SECONDS_PER_HOUR
        )
        hourly_counts = genre_counts(plays.withColumn("hour", hour), tracks, "hour")
        windowed = hourly_counts.withColumn(
            "window", window("hour", f"{self.hours} hours", "1 hour")
        ).withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        self._increments.write(self._summed(windowed), batch_id)

    def read(self) -> DataFrame:
        return self._summed(self._increments.read())

    def _summed(self, increments: DataFrame) -> DataFrame:
        return sum_tallies(increments, "window_start", "window_end", "track_genre")
