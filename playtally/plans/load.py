"""Load job that upserts JSON Lines exports into the serving tables by key."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit

from playtally.operators import loads
from playtally.plans.parallel import parallel_map
from playtally.schemas import RESULT_TABLES, ResultTable
from playtally.sources import exports, storage
from playtally.sources.serving import ServingTable, derive_date_partition
from playtally.workspace import Scratch

log = logging.getLogger(__name__)


class BadExportError(ValueError):
    pass


def _upsert(records: DataFrame, serving_folder: str) -> dict[str, int]:
    spark = records.sparkSession

    def upsert_table(table: ResultTable) -> tuple[str, int]:
        """Upsert the latest record per key and return the table name and input record count.

        The rows are materialized because the merge reads them twice. The same write collects the record
        count and the affected date partitions.
        """
        latest_records = loads.last_per_key(records, table, count("*").alias("records"))
        date_partitions = collect_set(derive_date_partition(table.lookup_column))
        updates, metrics = scratch.keep_measured(
            latest_records, records=F.sum("records"), days=date_partitions
        )
        ServingTable(spark, serving_folder, table).upsert(
            updates.drop("records"), metrics["days"]
        )
        return table.name, metrics["records"] or 0

    with Scratch(spark) as scratch:
        loaded_counts = dict(parallel_map(spark, upsert_table, RESULT_TABLES))
    log.info("records loaded per table: %s", loaded_counts)
    return loaded_counts


def load_exports(
    spark: SparkSession, export_folder: str, serving_folder: str, load_id: str
) -> dict[str, int]:
    """Load one export folder and return the record count per table. Any invalid line aborts the entire load."""
    with Scratch(spark) as scratch:
        lines = exports.read_export_lines(spark, export_folder, scratch).withColumn(
            "load_id", lit(load_id)
        )
        records, metrics = scratch.keep_measured(
            loads.parse_records(lines), bad_lines=count_if(~col("usable"))
        )
        if metrics["bad_lines"]:
            failure = loads.failed_loads(records).first()
            raise BadExportError(
                f"{failure.bad_lines} unusable lines, the first in {failure.first_bad_key}"
            )
        return _upsert(records, serving_folder)


def apply_loads(
    export_files: DataFrame, serving_folder: str, report_folder: str
) -> dict[str, int]:
    """Apply a load history, stored as a table of objects, in one pass; return the record count per table.

    A load with an invalid line is skipped and reported in `failed_loads/` under `report_folder`.
    The result is the same as applying the remaining loads sequentially in load id order.
    """
    spark = export_files.sparkSession
    with Scratch(spark) as scratch:
        records = scratch.keep(loads.records_in(export_files))
        failed_loads = storage.write_table(
            loads.failed_loads(records), report_folder, "failed_loads"
        )
        loaded_counts = _upsert(
            loads.of_passing_loads(records, failed_loads), serving_folder
        )
    storage.write_json(
        spark, storage.join(report_folder, "loaded_records.json"), loaded_counts
    )
    return loaded_counts
