"""Serving tables for looking up results by key, partitioned by date."""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, when
from pyspark.sql.types import BooleanType, StructType

from playtally.functions.decimals import floats_to_decimals
from playtally.schemas import SERVING_DECIMAL_PLACES, TEXT, ResultTable
from playtally.sources import storage
from playtally.sources.keyed_table import KeyedTable

_DATE_PREFIX_PATTERN = r"^[+-]?[0-9]{4,7}-[0-9]{2}-[0-9]{2}"
_FALLBACK_PARTITION = "other"


def derive_date_partition(key_column: str) -> Column:
    """Return the key's date prefix as its partition value, or the fallback partition if it has none."""
    date_prefix = regexp_extract(key_column, _DATE_PREFIX_PATTERN, 0)
    return when(date_prefix != "", date_prefix).otherwise(_FALLBACK_PARTITION)


class ServingTable:
    """A result table served from `folder`, with floats stored as decimals.

    Each date partition has only a few rows per genre, regardless of play volume.

    Two metadata columns are added to the result schema: `written_by`, the run or load that wrote the row,
    and `stale`, which is true once the row's date has been republished without its key.
    """

    def __init__(self, spark: SparkSession, folder: str, table: ResultTable):
        self.table = table
        schema = (
            StructType(list(table.served_schema))
            .add("written_by", TEXT)
            .add("stale", BooleanType())
        )
        path = storage.join(folder, table.name)
        self._rows = KeyedTable(
            spark, path, schema, table.keys, self._day_of_key, small_partitions=True
        )

    def upsert(self, df: DataFrame, days: Collection[str] | None = None) -> None:
        """Insert or replace whole rows by key, without deleting any. `df` must include `written_by`.

        If `df` is already materialized, pass all its `derive_date_partition` values as `days` to avoid a copy.
        """
        serving_df = floats_to_decimals(df, SERVING_DECIMAL_PLACES).withColumn(
            "stale", lit(False)
        )
        if days is None:
            self._rows.upsert(serving_df)
        else:
            self._rows.merge(serving_df, sorted(days))

    def publish(
        self,
        df: DataFrame,
        run_id: str,
        days: Collection[str] | None = None,
        prune: bool = False,
    ) -> None:
        """Publish `df` as the complete result for `days`, or for all days if None.

        Existing keys for those days that are missing from `df` are deleted if `prune` is set. Otherwise they
        are marked stale and still served, which requires reading `df` twice.
        """
        partitions = None if days is None else sorted(days)
        serving_df = floats_to_decimals(df, SERVING_DECIMAL_PLACES).withColumns(
            {"written_by": lit(run_id), "stale": lit(False)}
        )
        if prune:
            self._rows.replace(serving_df, partitions)
        else:
            self._rows.merge(serving_df, partitions, stale=lit(True))

    def read_stored(self) -> DataFrame:
        """Read all rows in the storage schema, including `written_by` and `stale`."""
        return self._rows.read()

    def read(self) -> DataFrame:
        """Read all rows, cast to the result schema."""
        return self._rows.read().to(self.table.schema)

    def read_current(self, month: str | None = None) -> DataFrame:
        """Read non-stale rows. If `month` (yyyy-MM) is given, only its partitions are listed and read."""
        days = None if month is None else [f"{month}-{day:02}" for day in range(1, 32)]
        return self._rows.read(days).filter(~col("stale")).to(self.table.schema)

    def lookup(self, key: str) -> DataFrame:
        """Return the rows whose first key column equals `key`, in rank order. Reads only the key's partition."""
        date_match = re.match(_DATE_PREFIX_PATTERN, key)
        df = self._rows.read_partition(
            date_match.group() if date_match else _FALLBACK_PARTITION
        ).filter(col(self.table.lookup_column) == key)
        # Each key has only a few rows, so sort them in a single task to avoid a shuffle.
        return (
            df.to(self.table.schema).coalesce(1).sortWithinPartitions(*self.table.keys)
        )

    def _day_of_key(self) -> Column:
        return derive_date_partition(self.table.lookup_column)
