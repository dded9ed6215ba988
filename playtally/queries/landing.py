"""Queries over the recorded history of landed files: discovery, validation and processing for each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtally.operators import files, validation
from playtally.operators.files import RawLayout
from playtally.operators.validation import RequiredColumns
from playtally.plans import history
from playtally.plans.archive import ObjectArchive
from playtally.plans.warehouse import Warehouse
from playtally.queries.inputs import Inputs, resolve_output_folder
from playtally.schemas import GENRE_KPIS, REQUIRED_COLUMNS
from playtally.sources import storage
from playtally.sources.ledger import Ledger

LAYOUT = RawLayout()


def _check_file_headers(
    landing_files: DataFrame, required: RequiredColumns = REQUIRED_COLUMNS
) -> DataFrame:
    return validation.check_headers(files.with_headers(landing_files, LAYOUT), required)


def discover_play_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the play files found by each run, with their source file name, size and modification time."""
    return files.play_files(Inputs(spark, data_dir).landing_files, LAYOUT)


def check_required_columns(
    spark: SparkSession, data_dir: str, required: RequiredColumns = REQUIRED_COLUMNS
) -> DataFrame:
    """Return each input file's header names and missing required columns."""
    input_files = Inputs(spark, data_dir).landing_files.filter(
        LAYOUT.dataset().isNotNull()
    )
    return _check_file_headers(input_files, required).select(
        "run_id", "object_key", "dataset", "header_names", "missing_columns", "ok"
    )


def validate_inputs(
    spark: SparkSession, data_dir: str, required: RequiredColumns = REQUIRED_COLUMNS
) -> DataFrame:
    """Report whether each run passes header validation and, if not, its first failing file."""
    return history.validate_landed_runs(
        Inputs(spark, data_dir).landing_files, LAYOUT, required
    )


def play_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize schema drift: the header layouts of play files, with file counts and first and last seen times."""
    play_files = Inputs(spark, data_dir).landing_files.filter(LAYOUT.is_play_file())
    return validation.summarize_header_layouts(files.with_headers(play_files, LAYOUT))


def scan_play_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of all top-level play files with a valid header, regardless of column order."""
    valid_files = _check_file_headers(
        Inputs(spark, data_dir).landing_files.filter(LAYOUT.is_top_level_play_file())
    ).filter("ok")
    return files.records(
        valid_files, REQUIRED_COLUMNS["streams"], "run_id", files.source_file()
    )


def scan_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of each run's catalog file, if its header is valid."""
    catalog_files = Inputs(spark, data_dir).landing_files.filter(
        col("object_key") == LAYOUT.songs_key
    )
    return files.records(
        _check_file_headers(catalog_files).filter("ok"),
        REQUIRED_COLUMNS["songs"],
        "run_id",
    )


def etl_runs_from_raw_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the KPIs after all recorded runs from raw CSV text. Writes the store, the KPIs and `failed_runs/`."""
    folder = resolve_output_folder(spark, out_dir, "run-history")
    warehouse = Warehouse(spark, folder, [GENRE_KPIS])
    history.rebuild_store(
        Inputs(spark, data_dir).landing_files, warehouse, folder, LAYOUT
    )
    warehouse.publish("history", prune=True)
    return warehouse.serving[GENRE_KPIS].read()


def consume_files_once(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize each run's ingestion, using a ledger to consume only new or changed files. Writes the ledger."""
    ledger = Ledger(
        spark, storage.join(resolve_output_folder(spark, out_dir, "intake"), "ledger")
    )
    return history.consume_once(Inputs(spark, data_dir).landing_files, ledger, LAYOUT)


def archive_run_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all files in each run's landing folder under the run id, and return the manifests of moved files."""
    archive = ObjectArchive(spark, resolve_output_folder(spark, out_dir, "archive"))
    archive.archive(Inputs(spark, data_dir).landing_files, LAYOUT)
    return archive.manifests()
