"""A Parquet table with a primary key, updated by rewriting only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from playtally.schemas import TEXT
from playtally.sources import storage
from playtally.sources.journal import Journal
from playtally.workspace import Scratch

PARTITION_COLUMN = "key_group"


def hash_buckets(key_column: str, num_buckets: int) -> Callable[[], Column]:
    """Return a hash partitioning function for keys that have no natural partitioning."""
    return lambda: pmod(xxhash64(key_column), lit(num_buckets))


class KeyedTable:
    """A partitioned Parquet table that supports upserts by primary key.

    `partition_fn` derives a row's partition from its key, so a key never moves between partitions.
    Partition values must have low cardinality (e.g. dates or hash buckets), as they are collected to plan a write.
    `small_partitions` writes one file per partition; use it when partition size cannot grow with the input.
    An interrupted write is completed by the next one, so existing keys are never lost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition_fn: Callable[[], Column],
        small_partitions: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._partition_of = partition_fn
        self._small_partitions = small_partitions
        self._journal = Journal(
            spark,
            path,
            StructType(list(schema)).add(PARTITION_COLUMN, TEXT),
            self._write,
        )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        return (
            self._stored(partitions)
            .filter(col(self.keys[0]).isNotNull())
            .drop(PARTITION_COLUMN)
        )

    def read_partition(self, partition: str) -> DataFrame:
        """Read one partition without listing the others. The partition value must not require path escaping."""
        df = storage.read_table(
            self.spark,
            storage.join(self.path, f"{PARTITION_COLUMN}={partition}"),
            self.schema,
        )
        return df.filter(col(self.keys[0]).isNotNull())

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace whole rows by key. Keys in `df` must be unique; other existing rows are retained."""
        if not storage.exists(self.spark, self.path):
            self._write(self._partitioned(df))
            return
        with Scratch(self.spark) as scratch:
            incoming_df = scratch.keep(self._partitioned(df))
            self.merge(
                incoming_df,
                [
                    row[PARTITION_COLUMN]
                    for row in incoming_df.select(PARTITION_COLUMN).distinct().collect()
                ],
            )

    def merge(
        self,
        df: DataFrame,
        partitions: Sequence[str] | None,
        **unmatched_updates: Column,
    ) -> None:
        """Upsert `df` into `partitions`, which must cover all its rows, or into the whole table if None.

        `unmatched_updates` is applied to existing rows in those partitions whose key is not in `df`.
        """
        if not storage.exists(self.spark, self.path):
            self._write(self._partitioned(df))
            return
        self._journal.recover()
        unmatched_df = (
            self.read(partitions)
            .join(df, self.keys, "left_anti")
            .withColumns(unmatched_updates)
        )
        self._journal.commit(
            self._partitioned(df).unionByName(self._partitioned(unmatched_df))
        )

    def replace(self, df: DataFrame, partitions: Sequence[str] | None = None) -> None:
        """Overwrite the given partitions, or the whole table, with `df`.

        A partition that becomes empty is overwritten with a null-key marker row, which readers filter out.
        """
        self._journal.recover()
        markers_df = self._stored(partitions).select(PARTITION_COLUMN).distinct()
        self._write(
            self._partitioned(df).unionByName(markers_df, allowMissingColumns=True)
        )

    def recover(self) -> None:
        """Complete an interrupted write. Call this before reading data that the next write derives from."""
        self._journal.recover()

    def _stored(self, partitions: Sequence[str] | None) -> DataFrame:
        if partitions is None:
            return storage.read_table(self.spark, self.path, self._journal.schema)
        return storage.read_partitions(
            self.spark, self.path, self._journal.schema, PARTITION_COLUMN, partitions
        )

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema).withColumn(
            PARTITION_COLUMN, self._partition_of().cast("string")
        )

    def _write(self, df: DataFrame) -> None:
        # Rebalancing splits large partitions, but would coalesce small ones into one task that writes every file.
        num_tasks = self.spark.sparkContext.defaultParallelism
        output_df = (
            df.repartition(num_tasks, PARTITION_COLUMN)
            if self._small_partitions
            else df.hint("rebalance", PARTITION_COLUMN)
        )
        storage.replace_partitions(output_df, self.path, PARTITION_COLUMN, self.keys)
