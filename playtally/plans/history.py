"""Jobs that replay a run history, stored as a table of the objects listed by each run.

All runs are processed in one batch, with the same result as processing them sequentially in run id order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playtally.operators import files, validation
from playtally.operators.cleaning import valid_plays, get_valid_tracks
from playtally.operators.files import RawLayout
from playtally.operators.listens import enrich_plays
from playtally.operators.skew import join_lookup
from playtally.plans.warehouse import Warehouse
from playtally.schemas import REQUIRED_COLUMNS
from playtally.sources import storage
from playtally.sources.ledger import Ledger
from playtally.workspace import Scratch


def validate_landed_runs(
    landed: DataFrame,
    layout: RawLayout = RawLayout(),
    required: validation.RequiredColumns = REQUIRED_COLUMNS,
) -> DataFrame:
    expected_keys = {"songs": layout.songs_key, "users": layout.users_key}
    return validation.validate_runs(
        files.with_headers(landed, layout), expected_keys, required
    )


def validate_run(
    landed: DataFrame,
    run_id: int,
    layout: RawLayout = RawLayout(),
    required: validation.RequiredColumns = REQUIRED_COLUMNS,
) -> None:
    """Validate one run's headers and raise `MissingColumnsError` for the first failing file, if any."""
    validation.require_passed(
        validate_landed_runs(landed.filter(col("run_id") == run_id), layout, required)
    )


def rebuild_store(
    landed: DataFrame,
    warehouse: Warehouse,
    report_folder: str,
    layout: RawLayout = RawLayout(),
) -> None:
    """Rebuild the listen store from the run history and write failed runs to `failed_runs/` in `report_folder`.

    Each source file's slice comes from the latest passing run that lists it, so no other version is parsed.
    """
    with Scratch(landed.sparkSession) as scratch:
        validation_results = scratch.keep(validate_landed_runs(landed, layout))
        storage.write_table(
            validation_results.filter(~col("passed")).drop("play_files", "passed"),
            report_folder,
            "failed_runs",
        )

        play_files = landed.filter(layout.is_top_level_play_file()).withColumn(
            "source_file", files.source_file()
        )
        valid_files = join_lookup(
            play_files,
            validation_results.filter("passed").select("run_id"),
            ["run_id"],
            "left_semi",
        )
        latest_run_per_file = scratch.keep(
            valid_files.groupBy("source_file").agg(F.max("run_id").alias("run_id"))
        )

        latest_files = join_lookup(
            play_files, latest_run_per_file, ["source_file", "run_id"], "left_semi"
        )
        selected_runs = latest_run_per_file.select("run_id").distinct()
        catalogs = landed.filter(col("object_key") == layout.songs_key).join(
            selected_runs, "run_id", "left_semi"
        )
        latest_files, catalogs = files.with_headers(
            latest_files, layout
        ), files.with_headers(catalogs, layout)
        plays = files.records(
            latest_files, REQUIRED_COLUMNS["streams"], "run_id", "source_file"
        )
        songs = files.records(catalogs, REQUIRED_COLUMNS["songs"], "run_id")
        listens = enrich_plays(
            valid_plays(plays), get_valid_tracks(songs), on=["run_id", "track_id"]
        )
        warehouse.store.lay_out_for(latest_run_per_file.count())
        warehouse.replace_slices(listens, latest_run_per_file.select("source_file"))


def consume_once(
    landed: DataFrame, ledger: Ledger, layout: RawLayout = RawLayout()
) -> DataFrame:
    """Record each top-level play file version under the first run that listed it; return a per-run ingestion summary."""
    versions = files.get_first_listings(
        files.play_files(landed, layout).filter("top_level")
    )
    ledger.record(ledger.pending(versions))
    if not ledger.pending(versions).isEmpty():
        raise RuntimeError(
            f"files are still pending after they were entered in {ledger.path}"
        )
    return files.summarize_ingestion_by_run(
        landed, ledger.read().withColumn("run_id", col("run_id").cast("long")), layout
    )
