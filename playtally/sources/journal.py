"""Write-ahead journal for crash-safe overwrites of partitions with data derived from those same partitions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.sources import storage


@dataclass(frozen=True)
class Journal:
    """A write-ahead journal for partition overwrites.

    Spark deletes a partition's folder before moving the new one into place, so a crash could lose the
    only copy. New rows are therefore staged first and stay marked as pending until `swap` has written them all.
    """

    spark: SparkSession
    table_path: str
    schema: StructType
    swap: Callable[[DataFrame], None]

    def commit(self, df: DataFrame) -> None:
        """Stage `df` and apply it to the table. Call `recover` before reading the data that `df` derives from."""
        df = df.select(self.schema.names)
        storage.write_table(
            df,
            self._folder,
            "rows",
            maxRecordsPerFile=storage.ROWS_PER_FILE,
            **storage.ZSTD_WRITE_OPTIONS
        )
        self._mark(pending=True)
        self.recover()

    def recover(self) -> None:
        """Apply the pending commit, if any, such as one left by a crashed writer."""
        if storage.read_state(self.spark, storage.join(self._folder, "state.json")).get(
            "pending"
        ):
            self.swap(
                storage.read_table(
                    self.spark, storage.join(self._folder, "rows"), self.schema
                )
            )
            self._mark(pending=False)

    def blank(self) -> None:
        """Clear the staged rows of a completed commit. Use this when no second copy may be retained."""
        storage.write_table(
            storage.empty_table(self.spark, self.schema), self._folder, "rows"
        )

    @property
    def _folder(self) -> str:
        """The journal folder. Its leading underscore hides it from readers of the table."""
        return storage.join(self.table_path, "_journal")

    def _mark(self, pending: bool) -> None:
        storage.write_state(
            self.spark, storage.join(self._folder, "state.json"), {"pending": pending}
        )
