"""Row-level version history of the serving tables, used to restore them as of any load."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playtally.operators import loads, versions
from playtally.operators.versions import ROW_KEY, VERSIONS
from playtally.plans.lock import run_lock
from playtally.plans.parallel import parallel_map, run_in_parallel
from playtally.schemas import LONG, RESULT_TABLES, TEXT, record
from playtally.sources import storage
from playtally.sources.keyed_table import KeyedTable, hash_buckets
from playtally.sources.serving import ServingTable, derive_date_partition
from playtally.workspace import Scratch

log = logging.getLogger(__name__)

FAILED_LOADS = record(load_id=LONG, bad_lines=LONG, first_bad_key=TEXT)


class ServingHistory:
    """History stored under `folder`: date-partitioned `versions/`, `failed_loads/`, and the last processed load id.

    That id is committed last, so interrupted loads can simply be resubmitted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        keys = [*ROW_KEY, "from_load_id"]
        self._versions = KeyedTable(
            spark,
            self._path("versions"),
            VERSIONS,
            keys,
            lambda: derive_date_partition("partition_key"),
        )
        failed_path = self._path("failed_loads")
        self.failed_loads = KeyedTable(
            spark, failed_path, FAILED_LOADS, ["load_id"], hash_buckets("load_id", 1)
        )

    def last_load_id(self) -> int | None:
        return storage.read_state(self.spark, self._path("progress.json")).get(
            "last_load_id"
        )

    def read(self) -> DataFrame:
        """Return one row per version with its `from_load_id` and `to_load_id` (null for current versions)."""
        return self._versions.read()

    def extend(self, export_files: DataFrame) -> int:
        """Record the loads in `export_files` newer than the last processed load; return the number that failed.

        Only the affected date partitions are read and rewritten. A load with an invalid line creates no
        versions and is recorded in `failed_loads`; resubmit the corrected load under a new id.
        """
        with run_lock(self.spark, self._path("lock")), Scratch(self.spark) as scratch:
            last_load_id = self.last_load_id()
            new_files = (
                export_files
                if last_load_id is None
                else export_files.filter(col("load_id") > last_load_id)
            )
            max_load_id = new_files.agg(F.max("load_id")).first()[0]
            if max_load_id is None:
                return 0
            records = scratch.keep(loads.records_in(new_files))
            failures = scratch.keep(loads.failed_loads(records))
            updates = scratch.keep(
                versions.get_latest_records_per_load(
                    loads.of_passing_loads(records, failures)
                )
            )
            failure_count, *_ = run_in_parallel(
                self.spark,
                failures.count,
                lambda: self.failed_loads.upsert(failures),
                lambda: self._add(updates, last_load_id),
            )
            storage.write_state(
                self.spark, self._path("progress.json"), {"last_load_id": max_load_id}
            )
        log.log(
            logging.WARNING if failure_count else logging.INFO,
            "%s of the loads up to %s failed",
            failure_count,
            max_load_id,
        )
        return failure_count

    def restore(self, load_id: int, serving_folder: str) -> None:
        """Restore the three serving tables to their state after `load_id`, removing keys added by later loads."""
        with run_lock(self.spark, self._path("lock")):
            last_load_id = self.last_load_id()
            if last_load_id is None or load_id > last_load_id:
                raise LookupError(
                    f"the history in {self.folder} does not reach load {load_id}"
                )
            self._versions.recover()
            snapshots = {
                table: versions.rows_after(self.read(), table, load_id)
                for table in RESULT_TABLES
            }
            serving_tables = {
                table: ServingTable(self.spark, serving_folder, table)
                for table in RESULT_TABLES
            }
            parallel_map(
                self.spark,
                lambda table: serving_tables[table].publish(
                    snapshots[table], str(load_id), prune=True
                ),
                snapshots,
            )

    def _add(self, updates: DataFrame, last_load_id: int | None) -> None:
        self._versions.recover()
        date_partitions = [
            day
            for (day,) in updates.select(derive_date_partition("partition_key"))
            .distinct()
            .collect()
        ]
        current_versions = self._versions.read(date_partitions).filter(
            lit(False)
            if last_load_id is None
            else versions.is_current_as_of(last_load_id)
        )
        self._versions.merge(
            versions.merge_versions(current_versions, updates), date_partitions
        )

    def _path(self, name: str) -> str:
        return storage.join(self.folder, name)
