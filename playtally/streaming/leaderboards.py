"""Streaming song leaderboard in which a redelivered file retracts its earlier plays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playtally.operators.cleaning import valid_plays, get_valid_tracks
from playtally.operators.frames import union_by_name
from playtally.operators.listens import enrich_plays
from playtally.operators.ranking import LeaderboardLimits
from playtally.operators.skew import join_lookup
from playtally.plans.warehouse import Warehouse
from playtally.schemas import LISTENS, LONG, REQUIRED_COLUMNS, TOP_SONGS
from playtally.streaming.runtime import StreamJob
from playtally.workspace import Scratch

# Redeliveries are versioned by arrival time. The initial delivery gets the lowest version so it sorts first.
_MIN_DELIVERY_VERSION = -(2**63)
_DELIVERY_KEY_COLUMNS = ["source_file", "delivery"]


class LiveTopSongs(StreamJob):
    """Keeps each file's latest delivery in the listen store and republishes the affected dates.

    Deliveries can span micro-batches and arrive out of order, so stored rows track their delivery
    version and batch ID, and each slice has a marker row with its current delivery version.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limits: LeaderboardLimits = LeaderboardLimits(),
    ):
        super().__init__(spark, folder)
        self.limits = limits
        self._schema = (
            StructType(list(LISTENS)).add("delivery", LONG).add("batch_id", LONG)
        )
        self.warehouse = Warehouse(
            spark, folder, [TOP_SONGS], self._schema, journaled=True
        )

    def start(
        self,
        raw_plays_df: DataFrame,
        resent_plays_df: DataFrame,
        raw_songs_df: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        deliveries_df = (
            raw_plays_df.withColumn("delivery", lit(_MIN_DELIVERY_VERSION))
            .unionByName(
                resent_plays_df.withColumn("delivery", unix_micros("arrived_at"))
            )
            .select(*_DELIVERY_KEY_COLUMNS, *REQUIRED_COLUMNS["streams"])
        )
        tracks_df = get_valid_tracks(raw_songs_df)
        return self._start_batches(
            deliveries_df,
            lambda batch_df, batch_id: self.apply(batch_df, tracks_df, batch_id),
            interval,
        )

    def apply(
        self, raw_plays_df: DataFrame, tracks_df: DataFrame, batch_id: int
    ) -> None:
        self.warehouse.store.recover()
        with Scratch(self.spark) as scratch:
            incoming_versions_df = scratch.keep(
                raw_plays_df.groupBy("source_file").agg(
                    F.max("delivery").alias("delivery")
                )
            )
            stored_df = self.warehouse.store.slices(
                [
                    name
                    for (name,) in incoming_versions_df.select("source_file").collect()
                ]
            )
            is_marker = col("listen_date").isNull()

            stored_versions_df = (
                stored_df.filter(is_marker)
                .groupBy("source_file")
                .agg(F.max("delivery").alias("held"))
            )
            is_latest = col("held").isNull() | (col("held") <= col("delivery"))
            changed_files_df = scratch.keep(
                incoming_versions_df.join(stored_versions_df, "source_file", "left")
                .filter(is_latest)
                .select(_DELIVERY_KEY_COLUMNS)
            )

            plays_df = valid_plays(
                join_lookup(
                    raw_plays_df, changed_files_df, _DELIVERY_KEY_COLUMNS, "left_semi"
                )
            )
            enriched_df = enrich_plays(plays_df, tracks_df, scratch=scratch)
            other_batches_df = stored_df.filter(
                ~is_marker & (col("batch_id") != batch_id)
            )
            retained_df = join_lookup(
                other_batches_df, changed_files_df, _DELIVERY_KEY_COLUMNS, "left_semi"
            )
            new_listens_df = enriched_df.withColumn("batch_id", lit(batch_id)).select(
                self._schema.names
            )
            self.warehouse.replace_slices(
                union_by_name([new_listens_df, retained_df, changed_files_df]),
                changed_files_df,
            )
        self.warehouse.publish(f"batch-{batch_id}", self.limits, prune=True)

    def read(self) -> DataFrame:
        return self.warehouse.serving[TOP_SONGS].read()
