"""SCD Type 2 versioning of serving rows: a version is valid from its load until the next load that changes the row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lead, lit, max_by, struct
from pyspark.sql.types import DecimalType

from playtally.operators.loads import partition_key
from playtally.schemas import (
    INT,
    LONG,
    SERVING_DECIMAL_PLACES,
    TEXT,
    ResultTable,
    record,
)

ROW_KEY = ["target_table", "partition_key", "rank"]
FIELDS = record(
    listen_date=TEXT,
    track_genre=TEXT,
    track_id=TEXT,
    track_name=TEXT,
    listen_count=LONG,
    unique_listeners=LONG,
    total_listening_time_ms=LONG,
    avg_listening_time_per_user_ms=DecimalType(38, SERVING_DECIMAL_PLACES),
)
VERSIONS = record(
    target_table=TEXT,
    partition_key=TEXT,
    rank=INT,
    from_load_id=LONG,
    to_load_id=LONG,
    **{field.name: field.dataType for field in FIELDS},
)


def get_latest_records_per_load(records: DataFrame) -> DataFrame:
    """Return the latest record per key and load, with `load_id` as `from_load_id`. Unranked tables get rank 0."""
    return (
        records.groupBy(
            "target_table",
            partition_key().alias("partition_key"),
            coalesce("rank", lit(0)).alias("rank"),
            col("load_id").alias("from_load_id"),
        )
        .agg(
            max_by(struct(*FIELDS.names), struct("object_key", "position")).alias(
                "fields"
            )
        )
        .select(*ROW_KEY, "from_load_id", "fields.*")
    )


def merge_versions(current_versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge `updates` into `current_versions`, setting `to_load_id` on superseded versions.

    `current_versions` holds the versions valid before the loads in `updates`. An update creates no version
    if all its fields equal the previous ones (null-safe). The windows process one row per key and load,
    regardless of how often the key was written.
    """
    load_window = Window.partitionBy(*ROW_KEY).orderBy("from_load_id")
    fields = struct(*FIELDS.names)
    return (
        updates.unionByName(current_versions.drop("to_load_id"))
        .withColumn("repeats", fields.eqNullSafe(lag(fields).over(load_window)))
        .filter(~col("repeats"))
        .withColumn("to_load_id", lead("from_load_id").over(load_window))
        .select(VERSIONS.names)
    )


def is_current_as_of(load_id: int) -> Column:
    """Return a predicate matching the versions that were current after the given load completed."""
    to_load_id = col("to_load_id")
    return (col("from_load_id") <= load_id) & (
        to_load_id.isNull() | (to_load_id > load_id)
    )


def rows_after(versions: DataFrame, table: ResultTable, load_id: int) -> DataFrame:
    """Return a snapshot of a serving table as of the end of the given load."""
    snapshot = versions.filter(
        (col("target_table") == table.name) & is_current_as_of(load_id)
    )
    return snapshot.withColumn(table.lookup_column, col("partition_key")).select(
        table.schema.names
    )
