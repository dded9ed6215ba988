"""Rebuild the listen store and all results using only an archive and a catalog.

Catalogs are not archived, so every listen gets its track's current name, genre and duration.
The archive is never modified. Regular runs can resume on the rebuilt folder: without the old ledger they
reprocess the files still in the landing folder, which overwrites those slices without double counting.
The archive still contains plays from erased listeners, so repeat the erasure if the roster was also lost.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    substr,
    substring_index,
    when,
)

from playtally.operators import files, validation
from playtally.operators.files import RawLayout
from playtally.operators.frames import create_literal_df
from playtally.operators.ranking import LeaderboardLimits
from playtally.operators.skew import join_lookup
from playtally.plans.lock import run_lock
from playtally.plans.warehouse import Warehouse
from playtally.schemas import REQUIRED_COLUMNS
from playtally.sources import objects, storage
from playtally.sources.csv_files import read_by_header
from playtally.sources.listing import list_files
from playtally.workspace import Scratch

# Rebuild statuses for archived objects. An unusable object lacks required columns, so no run can have counted it.
USED = "used"
SUPERSEDED = "superseded"
NO_PLAY_FILE = "not_a_play_file"
UNUSABLE = "unusable"


def rebuild_from_folder(
    spark: SparkSession,
    archive_folder: str,
    songs_file: str,
    output_folder: str,
    limits: LeaderboardLimits = LeaderboardLimits(),
    quote_escape: str = "\\",
    recursive: bool = False,
) -> DataFrame:
    """Rebuild `output_folder` from the archived `<run id>/<file>` copies; return each copy's status in `fate`."""
    with run_lock(spark, storage.join(output_folder, "lock")), Scratch(
        spark
    ) as scratch:
        catalog = _load_validated_catalog(spark, songs_file, scratch)
        raw_songs = read_by_header(catalog, REQUIRED_COLUMNS["songs"], quote_escape)
        copies = list_files(spark, archive_folder, scratch).repartition(
            spark.sparkContext.defaultParallelism
        )
        classified_copies = scratch.keep(
            classify_copies(scratch.keep(objects.with_header_names(copies)), recursive)
        )
        raw_plays = read_by_header(
            _filter_used(classified_copies), REQUIRED_COLUMNS["streams"], quote_escape
        )
        return _rebuild(output_folder, classified_copies, raw_plays, raw_songs, limits)


def rebuild_from_table(
    archived: DataFrame,
    raw_songs: DataFrame,
    output_folder: str,
    limits: LeaderboardLimits = LeaderboardLimits(),
    layout: RawLayout = RawLayout(),
) -> DataFrame:
    """Rebuild like `rebuild_from_folder`, but from a table of `to_key` and `file_text`. Only used copies are parsed."""
    spark = archived.sparkSession
    key = substr("to_key", lit(len(layout.archive_prefix) + 1))
    copies = files.with_headers(
        archived.select(key.alias("object_key"), "file_text"), layout
    )
    with run_lock(spark, storage.join(output_folder, "lock")), Scratch(
        spark
    ) as scratch:
        classified_copies = scratch.keep(
            classify_copies(scratch.keep(copies.drop("file_text")))
        )
        used_copies = join_lookup(
            copies,
            _filter_used(classified_copies).select("object_key", "source_file"),
            ["object_key"],
        )
        raw_plays = files.records(
            used_copies, REQUIRED_COLUMNS["streams"], "source_file"
        )
        return _rebuild(output_folder, classified_copies, raw_plays, raw_songs, limits)


def classify_copies(copies: DataFrame, recursive: bool = False) -> DataFrame:
    """Add `source_file` and a rebuild status (`fate`) to archived objects with `object_key` and `header_names`.

    Play files end in '.csv' and are directly under a run's folder, or at any depth if `recursive` is set. For
    each file name, the latest run's usable copy is selected, even if it has no records. Integer run ids sort
    numerically; all others follow in lexicographic order, which is chronological for generated ids.
    """
    key = col("object_key")
    run_id = substring_index(key, "/", 1)
    run_number = when(run_id.rlike(r"\A-?[0-9]+\z"), run_id.try_cast("decimal(38,0)"))
    sort_key = struct(
        run_number.isNull().alias("is_text"),
        run_number.alias("number"),
        run_id.alias("run_id"),
        key,
    )
    is_play_file = key.rlike(
        r"(?s)\A[^/]+/.*\.csv\z" if recursive else r"\A[^/]+/[^/]*\.csv\z"
    )

    candidates = copies.withColumns(
        {"dataset": lit("streams"), "source_file": files.source_file()}
    )
    checked = validation.check_headers(candidates)
    latest_per_file = (
        checked.filter(is_play_file & col("ok"))
        .groupBy("source_file")
        .agg(F.max(sort_key).alias("latest"))
    )
    used_keys = latest_per_file.select("latest.object_key", lit(USED).alias("won"))
    rejection_reason = when(~is_play_file, NO_PLAY_FILE).when(~col("ok"), UNUSABLE)
    joined = join_lookup(checked, used_keys, ["object_key"], "left")
    return joined.select(
        *copies.columns,
        "source_file",
        coalesce(rejection_reason, "won", lit(SUPERSEDED)).alias("fate")
    )


def _filter_used(classified_copies: DataFrame) -> DataFrame:
    return classified_copies.filter(col("fate") == USED)


def _load_validated_catalog(
    spark: SparkSession, songs_file: str, scratch: Scratch
) -> DataFrame:
    catalog_listing = create_literal_df(
        spark, [{"dataset": "songs", "path": storage.qualify_path(spark, songs_file)}]
    )
    catalog = scratch.keep(
        validation.check_headers(objects.with_header_names(catalog_listing))
    )
    for failure in catalog.filter(~col("ok")).collect():
        raise validation.MissingColumnsError(failure.path, failure.missing_columns)
    return catalog


def _rebuild(
    folder: str,
    classified_copies: DataFrame,
    raw_plays: DataFrame,
    raw_songs: DataFrame,
    limits: LeaderboardLimits,
) -> DataFrame:
    warehouse = Warehouse(classified_copies.sparkSession, folder)
    warehouse.forget_publications()
    warehouse.store.lay_out_for(_filter_used(classified_copies).count())
    warehouse.ingest(
        raw_plays, raw_songs, _filter_used(classified_copies), scanned=True
    )
    warehouse.publish("rebuild", limits, prune=True)
    warehouse.export_published()
    report = classified_copies.select(col("object_key").alias("archive_key"), "fate")
    return storage.write_table(report, folder, "rebuild_report")
