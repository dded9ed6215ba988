"""The listen store and its derived results, kept in sync as files are added or replaced."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from playtally.functions.dates import distinct_days, distinct_months
from playtally.operators import ranking
from playtally.operators.cleaning import valid_plays, get_valid_tracks
from playtally.operators.deliveries import get_file_names
from playtally.operators.frames import union_by_name
from playtally.operators.kpis import genre_daily_kpis
from playtally.operators.listens import (
    to_tallies,
    enrich_plays,
    count_daily_song_listens,
)
from playtally.operators.ranking import LeaderboardLimits
from playtally.operators.skew import fits_broadcast, is_clustered, join_dimension
from playtally.plans.parallel import parallel_map, run_in_parallel
from playtally.plans.views import ViewCheckpoint, IncrementalViews
from playtally.schemas import (
    GENRE_KPIS,
    LISTENS,
    RESULT_TABLES,
    TOP_GENRES,
    TOP_SONGS,
    ResultTable,
)
from playtally.sources import exports, storage
from playtally.sources.listen_store import ListenStore
from playtally.sources.roster import UserAllowlist
from playtally.sources.serving import ServingTable
from playtally.workspace import Scratch, materialize

log = logging.getLogger(__name__)

# Each month is exported by a separate job. Above this many months, a single full export is cheaper.
MAX_SEPARATE_MONTHS = 12


def compute_results(
    listens: DataFrame,
    limits: LeaderboardLimits,
    scratch: Scratch,
    tables: Sequence[ResultTable] = RESULT_TABLES,
) -> dict[ResultTable, DataFrame]:
    """Fully recompute the requested results from stored listens. The genre leaderboard reuses the KPIs."""

    def compute_genre_results() -> dict[ResultTable, DataFrame]:
        kpis = scratch.keep(genre_daily_kpis(to_tallies(listens)))
        return {
            GENRE_KPIS: kpis,
            TOP_GENRES: ranking.top_genres(kpis, limits.top_genres),
        }

    def compute_song_results() -> dict[ResultTable, DataFrame]:
        return {
            TOP_SONGS: scratch.keep(
                ranking.top_songs(count_daily_song_listens(listens), limits.top_songs)
            )
        }

    tasks = {
        compute_song_results if table == TOP_SONGS else compute_genre_results
        for table in tables
    }
    task_results = run_in_parallel(listens.sparkSession, *tasks)
    return {
        table: df
        for results in task_results
        for table, df in results.items()
        if table in tables
    }


class Warehouse:
    """The datasets that runs maintain under `folder`: `listens/`, `tallies/`, `serving/` and `exports/`.

    A late, corrected or emptied file updates the tallies in `views` using only its own listens, and
    publishing upserts the changed days from those tallies. No other slice is listed or read, and
    distinct listener counts stay exact however late the data arrives.

    After a user erasure, `roster/` holds the allowlist of users whose plays may be stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Sequence[ResultTable] = RESULT_TABLES,
        listen_schema: StructType = LISTENS,
        journaled: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.tables = list(tables)
        self.roster = UserAllowlist(spark, storage.join(folder, "roster"))
        self.store = ListenStore(
            spark, storage.join(folder, "listens"), listen_schema, journaled
        )
        self.serving = {
            table: ServingTable(spark, storage.join(folder, "serving"), table)
            for table in tables
        }
        self.export_folder = storage.join(folder, "exports")
        self.views = IncrementalViews(self.store, folder, tables)

    def ingest(
        self,
        raw_plays: DataFrame,
        raw_songs: DataFrame,
        files: DataFrame | None = None,
        scanned: bool = False,
    ) -> None:
        """Clean plays, join them to the current catalog, and replace the slices of their source files.

        Pass `files` when a file may have no rows, so that its slice is emptied too. Plays already clustered
        by file are written without a shuffle where a broadcast covers their tracks. Clustering is assumed
        if they were `scanned` directly from their files, and is checked otherwise.
        """
        plays, clustered_by_file = valid_plays(raw_plays), scanned or is_clustered(
            raw_plays, "source_file"
        )
        if self.roster.in_force():
            allowed_users = self.roster.read()
            plays = join_dimension(plays, allowed_users, ["user_id"], "left_semi")
            clustered_by_file = clustered_by_file and fits_broadcast(allowed_users)

        def rebalance_by_file(shuffled: DataFrame) -> DataFrame:
            return (
                shuffled.hint("rebalance", "source_file")
                if clustered_by_file
                else shuffled
            )

        with Scratch(self.spark) as scratch:
            listens = enrich_plays(
                plays,
                get_valid_tracks(raw_songs),
                after_shuffle=rebalance_by_file,
                scratch=scratch,
            )
            self.replace_slices(
                listens,
                get_file_names(raw_plays) if files is None else files,
                regroup=not clustered_by_file,
            )

    def replace_slices(
        self, listens: DataFrame, files: DataFrame, regroup: bool = True
    ) -> None:
        """Overwrite the slices named in the `source_file` column of `files` with `listens`."""
        # An initial load has nothing to replace or checkpoint, so skip collecting the file names.
        is_initial_load = not self.store.exists() and not self.views.backlog().kept
        file_names = (
            ()
            if is_initial_load
            else {name for (name,) in files.select("source_file").collect()}
        )
        self.views.withdraw(file_names)
        self.store.replace(listens, self.store.slices(file_names), regroup)

    def rewrite_slices(
        self, file_names: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the named slices by applying `transform` to their listens. A crash midway loses no data."""
        self.views.withdraw(file_names)
        self.store.rewrite(
            transform(self.store.read(file_names)), self.store.slices(file_names)
        )

    def remove_listeners(
        self, file_names: Collection[str], user_ids: DataFrame
    ) -> None:
        """Delete the listens matching `user_ids` on `user_id` from the named slices, without re-aggregating the rest."""
        self.views.settle()
        slices = self.store.slices(file_names)
        listens = slices.filter(col("listen_date").isNotNull())
        removed, retained = (
            join_dimension(listens, user_ids, ["user_id"], how)
            for how in ("left_semi", "left_anti")
        )
        with self.views.removing(removed, distinct_days(listens)):
            self.store.rewrite(retained, slices, regroup=not fits_broadcast(user_ids))

    def publish(
        self,
        run_id: str,
        limits: LeaderboardLimits = LeaderboardLimits(),
        prune: bool = False,
        prune_changed: bool = False,
    ) -> dict[str, int]:
        """Bring the serving tables up to date with the store, and return the upserted row count per table.

        `prune` deletes stale keys on all days, and `prune_changed` only on the days already being published.
        """
        settings = {
            **asdict(limits),
            "tables": sorted(table.name for table in self.tables),
        }
        checkpoint = self.views.settle()
        days = (
            checkpoint.days
            if checkpoint.published_as == settings and (checkpoint.pruned or not prune)
            else None
        )
        if days == []:
            return {table.name: 0 for table in self.tables}
        prune = prune or prune_changed

        def publish_table(table: ResultTable) -> tuple[str, int]:
            df, metrics = scratch.keep_measured(
                self.views.result(table, checkpoint, limits, days), rows=count("*")
            )
            self.serving[table].publish(df, run_id, days, prune)
            return table.name, metrics["rows"]

        if days is None and checkpoint.published_as:
            self.views.save(replace(checkpoint, published_as=None))
        with Scratch(self.spark) as scratch:
            row_counts = dict(parallel_map(self.spark, publish_table, self.tables))
        pruned = prune and (days is None or checkpoint.pruned)
        needs_full_export = days is None or checkpoint.unexported is None
        unexported = (
            None
            if needs_full_export
            else sorted(distinct_months(days).union(checkpoint.unexported))
        )
        self.views.save(
            replace(
                checkpoint,
                days=[],
                published_as=settings,
                pruned=pruned,
                unexported=unexported,
            )
        )
        log.info(
            "run %s published %s for %s days",
            run_id,
            row_counts,
            "all" if days is None else len(days),
        )
        return row_counts

    def forget_publications(self) -> None:
        """Reset the checkpoint so that the next publish re-aggregates the whole store and upserts every day."""
        self.views.save(ViewCheckpoint())

    def audit(self, limits: LeaderboardLimits = LeaderboardLimits()) -> DataFrame:
        """Count the missing and wrong rows for each day on which a serving table differs from a full recomputation."""

        def count_mismatches(table: ResultTable, expected: DataFrame) -> DataFrame:
            actual = self.serving[table].read_current()
            signed = expected.withColumn("sign", lit(1)).unionByName(
                actual.withColumn("sign", lit(-1))
            )
            mismatches = (
                signed.groupBy(table.schema.names)
                .agg(F.sum("sign").alias("net"))
                .filter(col("net") != 0)
            )
            return mismatches.groupBy(
                lit(table.name).alias("result_name"), "listen_date"
            ).agg(
                count_if(col("net") > 0).alias("missing_rows"),
                count_if(col("net") < 0).alias("wrong_rows"),
            )

        with Scratch(self.spark) as scratch:
            results = compute_results(self.store.read(), limits, scratch, self.tables)
            return materialize(
                union_by_name(
                    count_mismatches(table, df) for table, df in results.items()
                )
            )

    def export_published(self) -> None:
        """Replace the exports with the published results, avoiding a full scan of the store."""
        self._export(
            {table: self.serving[table].read_current() for table in self.tables}
        )

    def export_by_month(self) -> list[str] | None:
        """Refresh the month-partitioned exports; return the months rewritten, or None if all were.

        Only the months published since the last call are read and written. They are cleared from the
        checkpoint last, so the next call catches up after an interrupted or skipped one.
        """
        checkpoint = self.views.backlog()
        folder = self.export_folder
        months = checkpoint.unexported

        def export_all_months(table: ResultTable) -> None:
            exports.write_export_by_month(
                self.serving[table].read_current(), folder, table
            )

        def export_month(table: ResultTable, month: str) -> None:
            exports.write_month(
                self.serving[table].read_current(month), folder, table, month
            )

        if months is None or len(months) > MAX_SEPARATE_MONTHS:
            months = None
            self._forget_exports()
            parallel_map(self.spark, export_all_months, self.tables)
        else:
            parallel_map(
                self.spark,
                lambda table_month: export_month(*table_month),
                product(self.tables, months),
            )
        if months != []:
            self.views.save(replace(checkpoint, unexported=[]))
        return months

    def export_from_store(
        self, limits: LeaderboardLimits = LeaderboardLimits()
    ) -> None:
        """Replace the exports with results computed from the whole store, leaving the serving tables unchanged."""
        with Scratch(self.spark) as scratch:
            self._export(
                compute_results(self.store.read(), limits, scratch, self.tables)
            )

    def _forget_exports(self) -> None:
        """Mark every month as unexported, ahead of a write that starts by deleting all of them."""
        if (checkpoint := self.views.backlog()).unexported is not None:
            self.views.save(replace(checkpoint, unexported=None))

    def _export(self, results: dict[ResultTable, DataFrame]) -> None:
        self._forget_exports()
        parallel_map(
            self.spark,
            lambda table: exports.write_export(
                results[table], self.export_folder, table
            ),
            self.tables,
        )
