"""Reconcile every object in the landing folder with what a run validated, counted and archived."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    substr,
    when,
)

from playtally.functions.dates import format_day
from playtally.operators.files import source_file
from playtally.operators.frames import union_by_name
from playtally.plans.archive_check import filter_damaged, inspect_archive
from playtally.plans.etl import EtlConfig, EtlRun, RunManifest
from playtally.plans.load import load_exports
from playtally.schemas import GENRE_KPIS
from playtally.sources.ledger import COUNTED
from playtally.sources.serving import ServingTable
from playtally.workspace import Scratch, materialize

_MAX_REPORTED_DIFFERENCES = 10


class ReconciliationError(RuntimeError):
    pass


def run_reconciled(
    spark: SparkSession, config: EtlConfig, run_id: str, serving_folder: str
) -> DataFrame:
    """Run the ETL with `archive_all`, load its exports into `serving_folder`, and return the `reconcile` report."""
    run = EtlRun(spark, replace(config, archive_all=True), run_id)
    if run.run().play_files:
        load_exports(spark, run.warehouse.export_folder, serving_folder, run_id)
    return reconcile(spark, run.config, run_id, serving_folder)


def reconcile(
    spark: SparkSession,
    config: EtlConfig,
    run_id: str,
    serving_folder: str | None = None,
) -> DataFrame:
    """Return the `path`, `outcome`, `stored_listens` and `archived_as` of each object that a run archived.

    `outcome` is 'counted' if the file was read, 'checked' if only its header was read, and 'unread' otherwise.
    Raises `ReconciliationError` unless the manifest matches the ledger, no archived copy is damaged,
    no eligible file is pending, every slice in the store comes from a counted file, and daily listen counts
    match between the store and the serving tables (by default, the run's own).
    """
    run = EtlRun(spark, config, run_id)
    serving = (
        ServingTable(spark, serving_folder, GENRE_KPIS)
        if serving_folder
        else run.warehouse.serving[GENRE_KPIS]
    )
    with run.lock(), Scratch(spark) as scratch:
        entries = run.ledger.read()
        archived = scratch.keep(entries.filter(col("run_id") == run_id))
        stored_counts = scratch.keep(
            run.warehouse.store.read().groupBy("source_file", "listen_date").count()
        )
        slice_counts = stored_counts.groupBy("source_file").agg(
            F.sum("count").alias("stored_listens")
        )
        counted_files = entries.filter(
            col("outcome").eqNullSafe(COUNTED) | col("outcome").isNull()
        ).select(source_file())
        archive_findings = inspect_archive(
            run.ledger, config.archive_root, scratch, run_id, originals=False
        )
        relative_key = substr("archive_key", lit(len(run_id) + 2))

        differences = [
            _format_differences(run.waiting(scratch), "object_key", "is still pending"),
            _format_differences(
                filter_damaged(archive_findings), relative_key, "has no whole copy"
            ),
            _format_differences(
                slice_counts.join(counted_files, "source_file", "left_anti"),
                "source_file",
                "is stored but was never counted",
            ),
            _format_differences(
                _find_mismatched_days(stored_counts, serving.read_current()),
                "listen_date",
                "is served with other listens",
            ),
        ]
        errors = [
            message
            for (message,) in union_by_name(differences)
            .orderBy("difference")
            .take(_MAX_REPORTED_DIFFERENCES)
        ]
        if errors := _compare_with_manifest(archived, run.saved_manifest()) + errors:
            raise ReconciliationError(
                f"run {run_id} does not add up: {'; '.join(errors)}"
            )

        counted_source_file = when(col("outcome") == COUNTED, source_file())
        report = archived.withColumn("source_file", counted_source_file).join(
            slice_counts, "source_file", "left"
        )
        stored_listens = coalesce("stored_listens", lit(0)).alias("stored_listens")
        path = col("object_key").alias("path")
        archived_as = col("to_key").alias("archived_as")
        return materialize(report.select(path, "outcome", stored_listens, archived_as))


def _format_differences(
    df: DataFrame, key_column: Column | str, message: str
) -> DataFrame:
    return df.select(concat_ws(" ", key_column, lit(message)).alias("difference"))


def _find_mismatched_days(stored_counts: DataFrame, kpis: DataFrame) -> DataFrame:
    formatted_counts = stored_counts.select(
        format_day("listen_date").alias("listen_date"), "count"
    )
    signed_counts = formatted_counts.union(
        kpis.select("listen_date", -col("listen_count"))
    )
    return (
        signed_counts.groupBy("listen_date")
        .agg(F.sum("count").alias("net"))
        .filter(col("net") != 0)
    )


def _compare_with_manifest(
    archived: DataFrame, manifest: RunManifest | None
) -> list[str]:
    if manifest is None or manifest.status != "succeeded":
        return ["it has no manifest of a success"]
    num_archived, num_counted = archived.agg(
        count("*"), count_if(col("outcome") == COUNTED)
    ).first()
    counts = {
        "archived": (manifest.moved_count, num_archived),
        "counted": (manifest.play_files, num_counted),
    }
    return [
        f"its manifest has {manifest_count} files {metric} and the ledger {ledger_count}"
        for metric, (manifest_count, ledger_count) in counts.items()
        if manifest_count != ledger_count
    ]
