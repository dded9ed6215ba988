"""Signed tallies for exact incremental updates of the three result tables as listens are added and retracted.

Added slices count as positive and retracted slices as negative, so every change can be applied as a sum.
Distinct listener counts become additive too: +1 when a listener's tally rises from zero, -1 when it drops to zero.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from playtally.operators.frames import union_by_name
from playtally.operators.kpis import DAY_AND_GENRE, MEASURES
from playtally.operators.listens import to_tallies
from playtally.operators.skew import aggregate_balanced
from playtally.schemas import LISTENS, LONG, record


@dataclass(frozen=True)
class TallySpec:
    """The grouping `keys` and additive measures of a tally. A key's totals may be split across any number of rows.

    `wide_key` names the key column that dominates storage size, if any.
    """

    name: str
    keys: tuple[str, ...]
    sums: tuple[str, ...]
    wide_key: str | None = None

    @property
    def schema(self) -> StructType:
        return record(
            **{key: LISTENS[key].dataType for key in self.keys},
            **dict.fromkeys(self.sums, LONG)
        )

    def of(self, listens: DataFrame, sign: int = 1) -> DataFrame:
        """Return one signed, unaggregated tally row per listen."""
        return to_tallies(listens).select(
            *self.keys, *[(sign * col(name)).alias(name) for name in self.sums]
        )

    def net(self, *tallies: DataFrame) -> DataFrame:
        """Sum tallies by key, dropping keys whose measures all net to zero."""
        return self._uncancelled(
            union_by_name(tallies).groupBy(*self.keys).agg(*self._totals())
        )

    def net_for_storage(self, *tallies: DataFrame) -> DataFrame:
        """Aggregate scanned rows like `net`, clustering by `wide_key` for compact storage without another shuffle."""
        if not self.wide_key:
            return self.net(*tallies)
        return self._uncancelled(
            aggregate_balanced(
                union_by_name(tallies), self.keys, self.wide_key, *self._totals()
            )
        )

    def _totals(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in self.sums]

    def _uncancelled(self, totals: DataFrame) -> DataFrame:
        return totals.filter(
            reduce(Column.__or__, [col(name) != 0 for name in self.sums])
        )


# Also keyed by slice, so it doubles as an index of the slices that contain each listener.
BY_LISTENER = TallySpec(
    "listeners",
    (*DAY_AND_GENRE, "user_id", "source_file"),
    ("listen_count", "total_listening_time_ms"),
)
BY_SONG = TallySpec(
    "songs",
    (*DAY_AND_GENRE, "track_id", "track_name"),
    ("listen_count",),
    wide_key="track_id",
)
BY_GENRE = TallySpec("genres", DAY_AND_GENRE, MEASURES)


def compute_genre_deltas(changes: DataFrame, previous: DataFrame) -> DataFrame:
    """Compute the genre tally deltas that result from applying `changes` to the `previous` listener tallies.

    Only previous tallies that match a change on day, genre and listener affect the result.
    """
    listener_keys = [*DAY_AND_GENRE, "user_id"]
    combined = union_by_name(
        [changes, previous.select(*listener_keys, col("listen_count").alias("before"))]
    )
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in (*BY_LISTENER.sums, "before")
    ]
    was_active = col("before") > 0
    is_active = col("before") + col("listen_count") > 0
    listener_delta = is_active.cast("long") - was_active.cast("long")
    return BY_GENRE.net(
        combined.groupBy(listener_keys)
        .agg(*sums)
        .withColumn("unique_listeners", listener_delta)
    )
