"""Append-only Parquet tables with idempotent writes keyed by batch ID."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import StructType

from playtally.functions.dates import distinct_months, is_in_days, period_label
from playtally.schemas import TEXT
from playtally.sources import storage
from playtally.sources.journal import Journal

Filter = Callable[[DataFrame], DataFrame]

_PARTITION_COLUMNS = ["part", "month"]


@dataclass(frozen=True)
class BatchLog:
    """An append-only log of batches with consecutive IDs starting at 0.

    Used instead of a state store for state that never expires. The log can far exceed executor disk
    capacity, and each batch reads only the data it needs: rows are clustered by `cluster_by` to enable
    data skipping on Parquet statistics.

    Compaction is tiered. Every 8th batch is merged with the previous 7, every 64th with the previous
    63, and so on, with `compact` applied to the result. Both the number of rewrites per row and the
    number of parts are therefore logarithmic in the batch count. A batch never overwrites a live part
    holding earlier batches, so a crash cannot lose data.
    """

    spark: SparkSession
    path: str
    schema: StructType
    cluster_by: Sequence[str]
    compact: Callable[[DataFrame], DataFrame] = lambda df: df

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.put(df, batch_id)
        storage.write_state(
            self.spark,
            storage.join(self.path, "length.json"),
            {"batches": batch_id + 1},
        )

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch without updating the batch count, so the caller can commit several logs together."""
        previous_parts, (*unchanged_parts, target_part) = self._parts(
            batch_id
        ), self._parts(batch_id + 1)
        df = df.select(self.schema.names)
        if parts_to_compact := previous_parts[len(unchanged_parts) :]:
            df = self.compact(df.union(self._scan(parts_to_compact))).select(
                self.schema.names
            )
        self._overwrite(target_part, df)

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read all committed batches, or only those preceding `before_batch`."""
        return self._scan(
            self._parts(self.length() if before_batch is None else before_batch)
        )

    def length(self) -> int:
        return storage.read_state(
            self.spark, storage.join(self.path, "length.json")
        ).get("batches", 0)

    def _parts(self, num_batches: int) -> list[str]:
        """Return part paths, oldest first. Each octal digit of `num_batches` is the part count of one level."""
        digits = list(enumerate(reversed(f"{num_batches:o}")))
        return [
            self._part(level, index)
            for level, digit in reversed(digits)
            for index in range(int(digit))
        ]

    def _part(self, level: int, index: int) -> str:
        return storage.join(self.path, f"level-{level}-part-{index}")

    def _overwrite(self, part_path: str, df: DataFrame) -> None:
        clustered_df = df.hint("rebalance", *self.cluster_by).sortWithinPartitions(
            *self.cluster_by
        )
        clustered_df.write.mode("overwrite").parquet(part_path)

    def _scan(self, part_paths: Sequence[str]) -> DataFrame:
        if not part_paths:
            return storage.empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(storage.literal_path, part_paths), recursiveFileLookup=True
        )


@dataclass(frozen=True)
class MonthlyLog(BatchLog):
    """A batch log partitioned by month of `listen_date`, so reads by date list only the relevant months.

    Logs with different `series` can share a path. Together, their parts form one partitioned table.
    """

    series: str = "main"

    def read_days(self, num_batches: int, days: Collection[str] | None) -> DataFrame:
        """Read the first `num_batches` batches, filtered to `days` (yyyy-MM-dd) unless it is None."""
        if days is None:
            return self.read(num_batches)
        months = {f"month={month}" for month in distinct_months(days)}
        folders = [
            storage.join(part_path, month)
            for part_path in self._parts(num_batches)
            for month in sorted(months)
        ]
        return storage.read_folders(self.spark, folders, self.schema).filter(
            is_in_days("listen_date", days)
        )

    def purge(self, delete_filter: Filter, retain_filter: Filter) -> None:
        """Rewrite the partitions with rows matching `delete_filter`, keeping only rows matching `retain_filter`.

        Applies to every series, including superseded parts.
        """
        self.recover()
        stored_df = storage.read_table(
            self.spark, self.path, self._journal().schema
        ).dropna(subset="listen_date")
        partition_key = concat_ws("/", *_PARTITION_COLUMNS)
        if affected_partitions := [
            key
            for (key,) in delete_filter(stored_df)
            .select(partition_key)
            .distinct()
            .collect()
        ]:
            affected_df = stored_df.filter(partition_key.isin(affected_partitions))
            markers_df = affected_df.select(_PARTITION_COLUMNS).distinct()
            self._journal().commit(
                retain_filter(affected_df).unionByName(
                    markers_df, allowMissingColumns=True
                )
            )
            self._journal().blank()

    def recover(self) -> None:
        """Complete an interrupted purge. Call this before reading or writing."""
        self._journal().recover()

    def _journal(self) -> Journal:
        def overwrite_partitions(df: DataFrame) -> None:
            storage.replace_partitions(
                df, self.path, _PARTITION_COLUMNS, self.cluster_by
            )

        return Journal(
            self.spark,
            self.path,
            StructType(list(self.schema)).add("part", TEXT).add("month", TEXT),
            overwrite_partitions,
        )

    def _part(self, level: int, index: int) -> str:
        return storage.join(self.path, f"part={self.series}-{level}-{index}")

    def _overwrite(self, part_path: str, df: DataFrame) -> None:
        """Write directly from the aggregating tasks, without a shuffle, sorting each file by date."""
        with_month_df = df.withColumn(
            "month", period_label("month", col("listen_date"))
        )
        writer = with_month_df.sortWithinPartitions(
            "month", *self.cluster_by
        ).write.partitionBy("month")
        writer = writer.option("maxRecordsPerFile", storage.ROWS_PER_FILE)
        writer.mode("overwrite").options(
            partitionOverwriteMode="static", **storage.ZSTD_WRITE_OPTIONS
        ).parquet(part_path)

    def _scan(self, part_paths: Sequence[str]) -> DataFrame:
        """Read the given parts, excluding the null-date marker rows left by a purge."""
        return super()._scan(part_paths).filter(col("listen_date").isNotNull())
