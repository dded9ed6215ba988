"""The full listen history, stored as Parquet with one replaceable slice per source file."""

import math
import zlib
from collections.abc import Collection, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    substr,
    when,
)
from pyspark.sql.types import StructType

from playtally.schemas import LISTENS, TEXT
from playtally.sources import storage
from playtally.sources.journal import Journal
from playtally.workspace import Scratch

# Spark stores these partition values as null. Escape them with a leading slash, which no file name has.
_NULL_LIKE_NAMES = ("", storage.NULL_PARTITION)
_ESCAPE = "/"

# Folders are committed and listed sequentially, so an initial load with more slices than this uses bundles.
MAX_SLICE_FOLDERS = 4096
SLICES_PER_BUNDLE = 256
_BUNDLE_COLUMN = "bundle"


@dataclass(frozen=True)
class ListenStore:
    """Stores listens in slices, each holding the rows of one source file.

    Slices are sorted by date but not partitioned by it, so a corrected file leaves no stale date partitions.

    Each replaced slice also gets a null-date marker row, which `read` filters out. This ensures that
    the old slice is overwritten even if the file no longer has any listens.

    Set `journaled` if new slices derive from existing ones and so cannot be recomputed after a crash.

    By default, each slice is a partition folder. A store initialized for many slices instead hashes
    their names into buckets called bundles, sorted by source file. Replacing a slice then rewrites
    its whole bundle through the journal.
    """

    spark: SparkSession
    path: str
    schema: StructType = LISTENS
    journaled: bool = False

    def exists(self) -> bool:
        return storage.exists(self.spark, self._rows_path())

    def lay_out_for(self, num_slices: int) -> None:
        """Choose the layout for an initial load of `num_slices` slices. An existing store keeps its layout."""
        if num_slices > MAX_SLICE_FOLDERS and not self.exists():
            storage.write_state(
                self.spark,
                self._layout_path(),
                {"bundles": math.ceil(num_slices / SLICES_PER_BUNDLE)},
            )

    def replace(
        self, listens_df: DataFrame, replaced_files_df: DataFrame, regroup: bool = True
    ) -> None:
        """Overwrite the slices in `listens_df` and clear any other slices listed in `replaced_files_df`.

        `regroup` rebalances the data, coalescing small files into one task and splitting skewed files across
        many. Listens that still have the partitioning of their file scan do not need this shuffle.
        """
        df = self._with_markers(listens_df, replaced_files_df)
        if self._bundles() and self.exists():
            self._commit_in_bundles(df)
        elif self.journaled and self.exists():
            self._journal().commit(df)
        else:
            self._swap(df, regroup)

    def rewrite(
        self, listens_df: DataFrame, replaced_files_df: DataFrame, regroup: bool = True
    ) -> None:
        """Replace slices with listens derived from them. Always uses the journal and clears it afterwards."""
        df = self._with_markers(listens_df, replaced_files_df)
        if self._bundles():
            self._commit_in_bundles(df)
        else:
            self._journal(regroup).commit(df)
            self._journal().blank()

    def recover(self) -> None:
        """Complete an interrupted journaled write."""
        self._journal().recover()

    def slices(self, source_files: Collection[str | None]) -> DataFrame:
        """Read the slices for `source_files`, including marker rows, without listing other slices or bundles."""
        if num_bundles := self._bundles():
            file_names_df = self.spark.createDataFrame(
                pa.table({"name": pa.array(list(source_files), pa.string())})
            )
            stored_df = self._read_bundles(
                zlib.crc32((name or "").encode()) % num_bundles for name in source_files
            )
            return stored_df.join(
                broadcast(file_names_df), _source_file_matches_name(), "left_semi"
            )
        partition_values = [
            (
                _ESCAPE + name
                if name in _NULL_LIKE_NAMES or name and name[0] == _ESCAPE
                else name
            )
            for name in source_files
        ]
        return _decode_source_file(
            storage.read_partitions(
                self.spark, self.path, self.schema, "source_file", partition_values
            )
        )

    def read(self, source_files: Collection[str | None] | None = None) -> DataFrame:
        """Read all listens, or only those from `source_files`."""
        if source_files is not None:
            df = self.slices(source_files)
        else:
            df = storage.read_table(self.spark, self._rows_path(), self.schema)
            df = df if self._bundles() else _decode_source_file(df)
        return df.filter(col("listen_date").isNotNull())

    def _with_markers(
        self, listens_df: DataFrame, replaced_files_df: DataFrame
    ) -> DataFrame:
        """Add a marker row for each replaced source file.

        Markers are tiny, but each may need its own output file, so they are repartitioned across all cores.
        """
        num_tasks = self.spark.sparkContext.defaultParallelism
        markers_df = (
            replaced_files_df.select("source_file")
            .distinct()
            .repartition(num_tasks, "source_file")
        )
        return listens_df.select(self.schema.names).unionByName(
            markers_df, allowMissingColumns=True
        )

    def _journal(self, regroup: bool = True) -> Journal:
        return Journal(
            self.spark,
            self._rows_path(),
            self.schema,
            lambda df: self._swap(df, regroup),
        )

    def _layout_path(self) -> str:
        return storage.join(self.path, "_layout.json")

    def _bundles(self) -> int:
        """Return the number of bundles, or 0 if each slice has its own folder."""
        return storage.read_state(self.spark, self._layout_path()).get("bundles", 0)

    def _rows_path(self) -> str:
        return storage.join(self.path, "bundles") if self._bundles() else self.path

    def _with_bundle(self, df: DataFrame) -> DataFrame:
        name_bytes = coalesce("source_file", lit("")).cast("binary")
        return df.withColumn(_BUNDLE_COLUMN, crc32(name_bytes) % self._bundles())

    def _read_bundles(self, bundle_ids: Iterable[int]) -> DataFrame:
        schema = StructType(list(self.schema)).add(_BUNDLE_COLUMN, TEXT)
        values = map(str, set(bundle_ids))
        return storage.read_partitions(
            self.spark, self._rows_path(), schema, _BUNDLE_COLUMN, values
        ).drop(_BUNDLE_COLUMN)

    def _commit_in_bundles(self, df: DataFrame) -> None:
        """Overwrite the slices in `df`, preserving the other slices in the affected bundles."""
        self.recover()
        with Scratch(self.spark) as scratch:
            df = scratch.keep(df)
            affected_bundles = [
                bundle_id
                for (bundle_id,) in self._with_bundle(df)
                .select(_BUNDLE_COLUMN)
                .distinct()
                .collect()
            ]
            file_names_df = df.select(col("source_file").alias("name")).distinct()
            unchanged_df = self._read_bundles(affected_bundles).join(
                file_names_df, _source_file_matches_name(), "left_anti"
            )
            self._journal().commit(df.unionByName(unchanged_df))
        self._journal().blank()

    def _swap(self, df: DataFrame, regroup: bool = True) -> None:
        if self._bundles():
            bundled_df = self._with_bundle(df).hint("rebalance", _BUNDLE_COLUMN)
            storage.replace_partitions(
                bundled_df,
                self._rows_path(),
                _BUNDLE_COLUMN,
                ["source_file", "listen_date"],
            )
            return
        name = col("source_file")
        escaped_name = when(
            name.isin(*_NULL_LIKE_NAMES) | name.startswith(_ESCAPE),
            concat(lit(_ESCAPE), name),
        )
        encoded_df = df.withColumn("source_file", coalesce(escaped_name, name))
        output_df = (
            encoded_df.hint("rebalance", "source_file") if regroup else encoded_df
        )
        storage.replace_partitions(output_df, self.path, "source_file", ["listen_date"])


def _source_file_matches_name() -> Column:
    return col("source_file").eqNullSafe(col("name"))


def _decode_source_file(df: DataFrame) -> DataFrame:
    encoded_name = col("source_file")
    return df.withColumn(
        "source_file",
        when(encoded_name.startswith(_ESCAPE), substr(encoded_name, lit(2))).otherwise(
            encoded_name
        ),
    )
