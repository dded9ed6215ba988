"""Compact the listen store into a date-partitioned copy for reports that query by day rather than by file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playtally.schemas import LISTENS
from playtally.sources import storage
from playtally.sources.listen_store import ListenStore


def compact_by_day(store: ListenStore, path: str) -> DataFrame:
    """Write a date-partitioned copy to the new folder `path`, verify its daily row counts, and return it."""
    listens = store.read().select(LISTENS.names)
    (
        listens.hint("rebalance", "listen_date")
        .sortWithinPartitions("listen_date", "track_genre")
        .write.partitionBy("listen_date")
        .parquet(path)
    )
    compacted = storage.read_table(store.spark, path, LISTENS)
    signed_counts = listens.select("listen_date", lit(1).alias("rows")).union(
        compacted.select("listen_date", lit(-1))
    )
    mismatches = (
        signed_counts.groupBy("listen_date")
        .agg(F.sum("rows").alias("lost"))
        .filter(col("lost") != 0)
    )
    for day, count_diff in mismatches.select(
        col("listen_date").cast("string"), "lost"
    ).take(1):
        raise RuntimeError(
            f"the copy at {path} differs from the store by {count_diff} listens on {day}"
        )
    return compacted
