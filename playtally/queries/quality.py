"""Data quality checks for the plays and the catalog."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import audience, catalog, deliveries, kpis, quality, timeliness
from playtally.operators.cleaning import get_valid_tracks
from playtally.queries.inputs import Inputs, resolve_output_folder
from playtally.sources import storage


def quarantine_rejected_plays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the plays that produce no listen to the `quarantine/` table, each with its rejection reason."""
    inputs = Inputs(spark, data_dir)
    rejected = quality.find_rejected_plays(inputs.plays, inputs.songs).hint("rebalance")
    return storage.write_table(
        rejected, resolve_output_folder(spark, out_dir, "rejects"), "quarantine"
    )


def file_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each play file: rows received, invalid, dropped by the catalog join, and listens stored."""
    inputs = Inputs(spark, data_dir)
    return quality.audit_files(inputs.plays, inputs.songs)


def profile_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and distinct values in the required columns of all three inputs."""
    inputs = Inputs(spark, data_dir)
    return quality.profile_columns(
        {"streams": inputs.plays, "songs": inputs.songs, "users": inputs.user_accounts}
    )


def unknown_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find played tracks with no valid catalog match, and count the dropped plays and listeners for each."""
    inputs = Inputs(spark, data_dir)
    return quality.find_unknown_tracks(inputs.valid_plays, inputs.songs)


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each day's plays arrive, which indicates when its metrics become stable."""
    return timeliness.compute_arrival_lateness(Inputs(spark, data_dir).valid_plays)


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listens and listeners per day and genre as of 0, 1, 3 and 7 days later, alongside the final values."""
    return timeliness.compute_kpis_as_of(Inputs(spark, data_dir).tallies)


def hourly_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly play counts with the same hour of the previous week to detect missing or duplicate files."""
    return timeliness.check_hourly_volume(Inputs(spark, data_dir).valid_plays)


def implausible_listening_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts credited with more than 24 hours of listening in one day."""
    inputs = Inputs(spark, data_dir)
    return audience.find_implausible_days(inputs.valid_plays, inputs.tracks)


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find track ids with multiple catalog rows, and report how much they inflate the listen counts."""
    inputs = Inputs(spark, data_dir)
    return catalog.find_catalog_conflicts(inputs.tracks, inputs.valid_plays)


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks that the next catalog version adds, removes or changes."""
    inputs = Inputs(spark, data_dir)
    return catalog.diff_catalogs(inputs.tracks, get_valid_tracks(inputs.songs_next))


def files_to_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the play files that would recover or lose plays if reprocessed with the next catalog version."""
    inputs = Inputs(spark, data_dir)
    return quality.find_files_to_backfill(
        inputs.valid_plays, inputs.songs, inputs.songs_next
    )


def catalog_switch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily genre metrics that a full backfill with the next catalog version would add, change or remove."""
    inputs = Inputs(spark, data_dir)
    return kpis.compute_catalog_switch_impact(
        inputs.valid_plays,
        inputs.tracks,
        get_valid_tracks(inputs.songs_next),
        inputs.plays,
    )


def recording_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group track ids that are re-releases of one recording in either catalog version, with their combined plays."""
    inputs = Inputs(spark, data_dir)
    return catalog.group_recordings(
        get_valid_tracks(inputs.songs.unionByName(inputs.songs_next)),
        inputs.valid_plays,
    )


def classify_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each resent delivery as a retry, a correction or a new file, and count the rows it changes."""
    inputs = Inputs(spark, data_dir)
    return deliveries.compare_deliveries(inputs.plays, inputs.resent_plays)
