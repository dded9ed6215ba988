"""The three result tables as incrementally maintained views of the listen store."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count

from playtally.functions.dates import distinct_days
from playtally.operators import leaders, ranking
from playtally.operators.frames import union_by_name
from playtally.operators.kpis import format_kpis
from playtally.operators.leaders import (
    LEADERS,
    compute_initial_leaders,
    compute_leader_deltas,
)
from playtally.operators.ranking import LeaderboardLimits
from playtally.operators.skew import ids_fit_broadcast
from playtally.operators.tallies import (
    BY_GENRE,
    BY_LISTENER,
    BY_SONG,
    TallySpec,
    compute_genre_deltas,
)
from playtally.plans.parallel import parallel_map, run_in_parallel
from playtally.schemas import GENRE_KPIS, TOP_SONGS, ResultTable
from playtally.sources import storage
from playtally.sources.batch_log import Filter, MonthlyLog
from playtally.sources.listen_store import ListenStore
from playtally.workspace import Scratch

_WITHDRAWN = "withdrawn"


@dataclass(frozen=True)
class ViewCheckpoint:
    """Tally progress and pending serving table updates. Saving the checkpoint commits a step.

    For the tallies named in `kept`, the first `batches` batches and first `withdrawals` retractions cover
    exactly the slices not listed in `files`. If `kept` is empty, nothing has been aggregated yet.

    `days` lists the days changed since the last publish, and `published_as` holds that publish's settings.
    If it is None, every day must be published. `pruned` means the serving tables contain no stale keys.

    `unexported` lists the months published since the last monthly export, or is None if all need exporting.
    """

    kept: list[str] = field(default_factory=list)
    batches: int = 0
    withdrawals: int = 0
    files: list[str] = field(default_factory=list)
    days: list[str] = field(default_factory=list)
    published_as: dict | None = None
    pruned: bool = False
    unexported: list[str] | None = None

    @property
    def tallies(self) -> list[TallySpec]:
        return [spec for spec in (BY_LISTENER, BY_SONG) if spec.name in self.kept]


class IncrementalViews:
    """Maintain signed aggregates of a store's slices in `tallies/` under `folder`, and derive results from them.

    `withdraw` retracts a slice before it is replaced, and `settle` aggregates its new content. Both read only
    that slice and append only its deltas. KPI deltas are then computed from the previous tallies of the
    affected listeners, and top-song deltas from those of the affected songs.
    """

    def __init__(self, store: ListenStore, folder: str, tables: Sequence[ResultTable]):
        self.spark = store.spark
        self._store = store
        self._folder = folder
        required_specs = [
            (BY_SONG, LEADERS) if table == TOP_SONGS else (BY_LISTENER,)
            for table in tables
        ]
        self._needed = sorted({spec.name for specs in required_specs for spec in specs})

    def backlog(self) -> ViewCheckpoint:
        state = storage.read_state(
            self.spark, storage.join(self._folder, "backlog.json")
        )
        return ViewCheckpoint(**state) if "kept" in state else ViewCheckpoint()

    def save(self, checkpoint: ViewCheckpoint) -> ViewCheckpoint:
        storage.write_state(
            self.spark, storage.join(self._folder, "backlog.json"), asdict(checkpoint)
        )
        return checkpoint

    def withdraw(self, file_names: Collection[str]) -> None:
        """Retract slices that are about to change. Repeating this before `settle` is a no-op."""
        checkpoint = self._recovered()
        files_to_retract = set(file_names).difference(checkpoint.files)
        if not (checkpoint.kept and files_to_retract):
            return
        listens = self._store.read(files_to_retract)
        if listens.inputFiles():
            self._retract(listens, checkpoint)
            checkpoint = replace(checkpoint, withdrawals=checkpoint.withdrawals + 1)
        self.save(
            replace(checkpoint, files=sorted(files_to_retract.union(checkpoint.files)))
        )

    @contextmanager
    def removing(self, listens: DataFrame, days: Collection[str]) -> Iterator[None]:
        """Retract only the `listens` that the block deletes from aggregated slices, and mark `days` as changed.

        The checkpoint is reset while the block runs, so a crash forces a full re-aggregation of the store.
        """
        checkpoint = self._recovered()
        self._retract(listens, checkpoint)
        self.save(ViewCheckpoint())
        yield
        self.save(
            replace(
                checkpoint,
                withdrawals=checkpoint.withdrawals + 1,
                days=sorted({*days, *checkpoint.days}),
            )
        )

    def settle(self) -> ViewCheckpoint:
        """Bring the tallies up to date with the store, and record the changed days in the checkpoint."""
        checkpoint = self._recovered()
        if not set(self._needed) <= set(checkpoint.kept):
            if checkpoint.kept:
                self.save(ViewCheckpoint())
            checkpoint, listens, days = (
                ViewCheckpoint(kept=self._needed),
                self._store.read(),
                set(),
            )
        elif checkpoint.files or checkpoint.withdrawals:
            listens = self._store.read(checkpoint.files)
            days = distinct_days(
                union_by_name(
                    [listens, self._withdrawn(checkpoint.tallies[0], checkpoint)]
                )
            )
        else:
            return checkpoint

        def append_deltas(spec: TallySpec) -> None:
            deltas = spec.net_for_storage(
                spec.of(listens), self._withdrawn(spec, checkpoint)
            )
            if spec == BY_LISTENER:
                self._add_listeners(deltas, checkpoint.batches, days)
            elif LEADERS.name in checkpoint.kept:
                self._add_songs(deltas, checkpoint.batches, days)
            else:
                self._log(spec).put(deltas, checkpoint.batches)

        parallel_map(self.spark, append_deltas, checkpoint.tallies)
        changed_days = sorted(days.union(checkpoint.days))
        return self.save(
            replace(
                checkpoint,
                batches=checkpoint.batches + 1,
                withdrawals=0,
                files=[],
                days=changed_days,
            )
        )

    def result(
        self,
        table: ResultTable,
        checkpoint: ViewCheckpoint,
        limits: LeaderboardLimits,
        days: Collection[str] | None,
    ) -> DataFrame:
        """Return a result table's rows for `days` (all days if None) without reading any listens.

        All songs are ranked only when the limit exceeds the number of ranks the leaders tally guarantees.
        """
        song_spec = LEADERS if limits.top_songs <= leaders.SURE_PLACES else BY_SONG
        spec = song_spec if table == TOP_SONGS else BY_GENRE
        totals = spec.net(self._log(spec).read_days(checkpoint.batches, days))
        if table == TOP_SONGS:
            return ranking.top_songs(totals, limits.top_songs)
        return (
            format_kpis(totals)
            if table == GENRE_KPIS
            else ranking.top_genres(totals, limits.top_genres)
        )

    def listeners(self, user_filter: Filter) -> DataFrame:
        """Return listens per slice, day and genre for matching users. Only unaggregated slices are read."""
        checkpoint = self._recovered()
        if BY_LISTENER not in checkpoint.tallies:
            return BY_LISTENER.net(user_filter(BY_LISTENER.of(self._store.read())))
        committed = [
            self._log(BY_LISTENER).read(checkpoint.batches),
            self._withdrawn(BY_LISTENER, checkpoint),
        ]
        return BY_LISTENER.net(
            user_filter(
                union_by_name(
                    [*committed, BY_LISTENER.of(self._store.read(checkpoint.files))]
                )
            )
        )

    def purge(self, erased_filter: Filter, retained_filter: Filter) -> None:
        """Physically delete all log rows of listeners whose committed tallies net to zero."""
        self._log(BY_LISTENER).purge(erased_filter, retained_filter)

    def _retract(self, listens: DataFrame, checkpoint: ViewCheckpoint) -> None:
        """Write the next retraction batch. It takes effect once a checkpoint that includes it is saved."""

        def write_retraction(spec: TallySpec) -> None:
            self._log(spec, _WITHDRAWN).put(
                spec.net_for_storage(spec.of(listens, -1)), checkpoint.withdrawals
            )

        parallel_map(self.spark, write_retraction, checkpoint.tallies)

    def _add_listeners(
        self, deltas: DataFrame, batch: int, days: Collection[str]
    ) -> None:
        """Append listener and genre deltas. If the changed ids fit a broadcast, filter out other users without a shuffle."""
        listener_log = self._log(BY_LISTENER)
        genre_log = self._log(BY_GENRE)
        previous = listener_log.read_days(batch, days)
        if batch == 0:
            listener_log.put(deltas, batch)
            genre_log.put(compute_genre_deltas(listener_log.read(1), previous), batch)
            return
        with Scratch(self.spark) as scratch:
            deltas, metrics = scratch.keep_measured(deltas, rows=count("*"))
            if ids_fit_broadcast(self.spark, metrics["rows"]):
                previous = previous.join(
                    broadcast(deltas.select("user_id")), "user_id", "left_semi"
                )
            writes = (listener_log, deltas), (
                genre_log,
                compute_genre_deltas(deltas, previous),
            )
            parallel_map(
                self.spark, lambda write: write[0].put(write[1], batch), writes
            )

    def _add_songs(self, deltas: DataFrame, batch: int, days: Collection[str]) -> None:
        song_log = self._log(BY_SONG)
        leader_log = self._log(LEADERS)
        if batch == 0:
            song_log.put(deltas, batch)
            with Scratch(self.spark) as scratch:
                leader_log.put(
                    compute_initial_leaders(song_log.read(1), scratch), batch
                )
            return
        previous = song_log.read_days(batch, days), leader_log.read_days(batch, days)
        with Scratch(self.spark) as scratch:
            # Keeping a track's daily rows adjacent improves compression, on disk and in a shuffle by track.
            deltas, metrics = scratch.keep_measured(
                deltas.sortWithinPartitions("track_id"), rows=count("*")
            )
            run_in_parallel(
                self.spark,
                lambda: song_log.put(deltas, batch),
                lambda: leader_log.put(
                    compute_leader_deltas(deltas, metrics["rows"], *previous, scratch),
                    batch,
                ),
            )

    def _recovered(self) -> ViewCheckpoint:
        self._store.recover()
        self._log(BY_LISTENER).recover()
        return self.backlog()

    def _withdrawn(self, spec: TallySpec, checkpoint: ViewCheckpoint) -> DataFrame:
        return self._log(spec, _WITHDRAWN).read(checkpoint.withdrawals)

    def _log(self, spec: TallySpec, series: str = "settled") -> MonthlyLog:
        path = storage.join(self._folder, "tallies", spec.name)
        return MonthlyLog(
            self.spark, path, spec.schema, ["listen_date"], spec.net, series
        )
