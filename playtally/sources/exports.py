"""Read and write result exports as JSON Lines, with one folder per table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substring_index,
    url_decode,
)

from playtally.operators.frames import union_by_name
from playtally.schemas import LONG, RESULT_TABLES, TEXT, ResultTable, record
from playtally.sources import storage
from playtally.sources.listing import list_files
from playtally.sources.ranges import is_beyond_spark, read_lines
from playtally.workspace import Scratch

_LINE_SCHEMA = record(
    object_key=TEXT, position=record(block_start=LONG, row=LONG), line=TEXT
)


def write_export(
    rows: DataFrame, folder: str, table: ResultTable, single_file: bool = False
) -> None:
    """Overwrite the table's entire export. Null fields are omitted.

    Use `single_file` for consumers that cannot read a folder; it writes the export in a single task.
    """
    rows = rows.select(table.schema.names)
    rows = rows.repartition(1) if single_file else rows.hint("rebalance")
    _overwrite_writer(rows).json(storage.join(folder, table.name))


def write_export_by_month(rows: DataFrame, folder: str, table: ResultTable) -> None:
    """Overwrite the table's entire export, partitioned by month so `write_month` can replace a single month."""
    rows = rows.select(
        *table.schema.names, substring_index("listen_date", "-", 2).alias("month")
    )
    _overwrite_writer(rows.hint("rebalance", "month")).partitionBy("month").json(
        storage.join(folder, table.name)
    )


def write_month(rows: DataFrame, folder: str, table: ResultTable, month: str) -> None:
    """Overwrite the export partition for `month` (yyyy-MM) with `rows`, which may be empty.

    The partition folder is overwritten directly, so a retry also clears partial output from a failed attempt.
    """
    rows = rows.select(table.schema.names).hint("rebalance")
    _overwrite_writer(rows).json(storage.join(folder, table.name, f"month={month}"))


def read_export(spark: SparkSession, folder: str, table: ResultTable) -> DataFrame:
    """Read the table's export, failing on malformed records. Return an empty DataFrame if there is no export."""
    files = list_files(spark, storage.join(folder, table.name), Scratch(spark), ".json")
    lines_df = _read_lines(files, _select_file_metadata(files).collect()).filter(
        col("line").rlike(r"\S")
    )
    return lines_df.select(
        inline(array(from_json("line", table.schema, {"mode": "FAILFAST"})))
    )


def read_export_lines(
    spark: SparkSession,
    folder: str,
    scratch: Scratch,
    tables: Sequence[ResultTable] = RESULT_TABLES,
) -> DataFrame:
    """Read raw export lines with their `target_table`, `object_key` and a `position` that preserves line order."""
    if not any(
        storage.exists(spark, storage.join(folder, table.name)) for table in tables
    ):
        raise FileNotFoundError(f"{folder} holds no exports")
    files = list_files(spark, folder, scratch, ".json")
    file_metadata = _select_file_metadata(files).collect()

    def read_table_lines(table: ResultTable) -> DataFrame:
        prefix = f"{table.name}/"
        table_file_metadata = [
            file for file in file_metadata if file.object_key.startswith(prefix)
        ]
        lines_df = _read_lines(
            files.filter(col("object_key").startswith(prefix)), table_file_metadata
        )
        return lines_df.withColumn("target_table", lit(table.name))

    return union_by_name(map(read_table_lines, tables))


def _overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("overwrite").options(
        ignoreNullFields="true", partitionOverwriteMode="static"
    )


def _select_file_metadata(files: DataFrame) -> DataFrame:
    return files.select(
        "path", "object_key", "size_bytes", is_beyond_spark("path").alias("by_range")
    )


def _read_lines(files: DataFrame, file_metadata: Sequence[Row]) -> DataFrame:
    """Read text lines, falling back to byte-range reads for file names that Spark's reader would skip."""
    spark = files.sparkSession

    def to_line_schema(
        lines_df: DataFrame,
        path: Column,
        block_start: Column,
        row_id: Column,
        line_column: str,
    ) -> DataFrame:
        position = struct(
            block_start.alias("block_start"), row_id.cast("long").alias("row")
        )
        return lines_df.select(path, position, line_column).toDF(*_LINE_SCHEMA.names)

    line_dfs = [storage.empty_table(spark, _LINE_SCHEMA)]
    if paths := [
        storage.literal_path(file.path) for file in file_metadata if not file.by_range
    ]:
        decoded_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        block_start = col("_metadata.file_block_start")
        row_id = monotonically_increasing_id()
        line_dfs.append(
            to_line_schema(
                spark.read.text(paths), decoded_path, block_start, row_id, "value"
            )
        )
    if sizes := [file.size_bytes for file in file_metadata if file.by_range]:
        fallback_files_df = files.filter(is_beyond_spark("path")).select(
            "path", "size_bytes", col("path").alias("file")
        )
        line_dfs.append(
            to_line_schema(
                read_lines(fallback_files_df, sum(sizes)),
                col("file"),
                col("block_start"),
                col("row"),
                "line",
            )
        )
    return union_by_name(line_dfs)
