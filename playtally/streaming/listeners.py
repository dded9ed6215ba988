"""Streaming jobs that maintain per-listener totals and sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    explode,
    flatten,
    lit,
    max_by,
    size,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.dates import distinct_days, is_in_days, utc_day
from playtally.operators.cleaning import valid_plays
from playtally.operators.sessions import SESSION_GAP_SECONDS, merge_spans, slot_spans
from playtally.operators.skew import join_dimension
from playtally.schemas import DAY, INSTANT, INT, LONG, TEXT, record
from playtally.sources.batch_log import BatchLog
from playtally.streaming.runtime import StreamJob
from playtally.workspace import Scratch


class ListenerTotals(StreamJob):
    """Maintains per-user totals from a streaming aggregation, updated after each micro-batch.

    Partial aggregation reduces plays to one row per user before the shuffle, and a user's state
    grows only with their active days. Each batch appends rows only for the users it contains;
    reads and compaction select the latest row per user.
    """

    TOTALS = record(
        user_id=LONG,
        play_count=LONG,
        active_days=LONG,
        first_ts=INSTANT,
        last_ts=INSTANT,
        last_track_id=TEXT,
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._versions = BatchLog(
            spark, self._path("totals"), self.TOTALS, ["user_id"], self._latest
        )

    def start(
        self, raw_plays: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        totals = (
            valid_plays(raw_plays)
            .groupBy("user_id")
            .agg(
                count("*").alias("play_count"),
                size(collect_set("listen_date")).alias("active_days"),
                F.min("listen_ts").alias("first_ts"),
                F.max(struct("listen_ts", "track_id")).alias("last"),
            )
            .withColumns(
                {
                    "last_ts": col("last.listen_ts"),
                    "last_track_id": col("last.track_id"),
                }
            )
        )
        return self._start_batches(
            totals, self._versions.write, interval, mode="update"
        )

    def read(self) -> DataFrame:
        return self._latest(self._versions.read())

    def _latest(self, versions: DataFrame) -> DataFrame:
        """Return the latest row per user. Every update adds plays, so it has the highest `play_count`."""
        return (
            versions.groupBy("user_id")
            .agg(max_by(struct("*"), "play_count").alias("row"))
            .select("row.*")
        )


class LiveSessions(StreamJob):
    """Maintains listening sessions, which late-arriving plays may extend or merge at any time.

    The stored table is a changelog: a batch inserts new sessions with `change` 1 and retracts
    superseded ones with -1. Each batch reprocesses only its users' sessions near its play dates.
    """

    SESSION = ["user_id", "session_start", "session_end", "play_count"]

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        schema = record(
            user_id=LONG,
            session_start=INSTANT,
            session_end=INSTANT,
            play_count=LONG,
            home_day=DAY,
            change=INT,
        )
        self.changelog = BatchLog(
            spark, self._path("changelog"), schema, ["home_day", "user_id"], self._net
        )

    def start(
        self, raw_plays: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return self._start_batches(
            valid_plays(raw_plays).select("user_id", "listen_ts"), self.apply, interval
        )

    def apply(self, plays: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            new_spans = scratch.keep(slot_spans(plays, self.gap_seconds))
            play_days = array(utc_day("session_start"), utc_day("session_end"))
            home_days = flatten(
                transform(play_days, lambda day: array(day, date_sub(day, 1)))
            )
            day_filter = is_in_days(
                "home_day",
                distinct_days(new_spans.select(explode(home_days).alias("day")), "day"),
            )
            candidates = self.changelog.read(before_batch=batch_id).filter(
                day_filter | col("home_day").isNull()
            )
            users = new_spans.select("user_id").distinct()
            existing = scratch.keep(
                self._live(join_dimension(candidates, users, ["user_id"], "left_semi"))
            )

            merged = merge_spans(new_spans.unionByName(existing), self.gap_seconds)
            changes = merged.withColumn("change", lit(1)).unionByName(
                existing.withColumn("change", lit(-1))
            )
            self.changelog.write(self._net(changes), batch_id)

    def read(self) -> DataFrame:
        return self._live(self.changelog.read())

    def _home_day(self) -> Column:
        """Return the first UTC day on which a play could join the session, or null if more than two days qualify."""
        gap = self.gap_seconds
        first_day = utc_day(timestamp_seconds(unix_seconds("session_start") - gap))
        last_day = utc_day(timestamp_seconds(unix_seconds("session_end") + gap))
        return when(datediff(last_day, first_day) <= 1, first_day)

    def _net(self, changes: DataFrame) -> DataFrame:
        net_changes = changes.groupBy(self.SESSION).agg(
            F.sum("change").cast("int").alias("change")
        )
        return net_changes.filter(col("change") != 0).withColumn(
            "home_day", self._home_day()
        )

    def _live(self, changes: DataFrame) -> DataFrame:
        return self._net(changes).filter(col("change") > 0).select(self.SESSION)
