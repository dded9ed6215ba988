"""Verify archive contents against the ledger and the original files, and restore damaged copies."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    every,
    lit,
    max_by,
    struct,
    when,
)

from playtally.operators.skew import join_lookup
from playtally.sources import storage
from playtally.sources.digests import with_digests
from playtally.sources.ledger import Ledger
from playtally.sources.listing import list_files
from playtally.workspace import Scratch

log = logging.getLogger(__name__)

# Archived copy statuses. A copy is unverified if its ledger entry has no digest and its original is gone.
UNLISTED = "unlisted"
MISSING = "missing"
WRONG_SIZE = "wrong_size"
CORRUPT = "corrupt"
INTACT = "intact"
UNVERIFIED = "unverified"
# Original file statuses: unchanged, content changed with the same size and mtime, or that version no longer exists.
SAME, ALTERED, GONE = "same", "altered", "gone"

_VERSION_COLUMNS = ("path", "size_bytes", "modified_at")


def inspect_archive(
    ledger: Ledger,
    archive_folder: str,
    scratch: Scratch,
    run_id: str | None = None,
    originals: bool = True,
) -> DataFrame:
    """Return one row per `archive_key` (`<run id>/<file>`) in the ledger or the archive, for one run or all runs.

    `status` is the first match among unlisted, missing, wrong_size, unverified, corrupt and intact. Copies of
    the expected size are read in full and compared with the original's digest at the time of archiving.
    If `originals` is set, the originals are also read, and `original` shows whether they can restore the copy.

    A run is `run_releasable` (its originals may be deleted) if all its copies are intact and no original
    has been altered. Unlisted objects report only `found_bytes`. This check is read-only.
    """
    spark = ledger.spark
    prefix = "" if run_id is None else f"{run_id}/"
    files = list_files(spark, storage.join(archive_folder, prefix), scratch)
    copies = files.select(
        concat(lit(prefix), "object_key").alias("archive_key"),
        struct(*_VERSION_COLUMNS).alias("copy"),
    )
    entries = ledger.read().filter(
        col("to_key").isNotNull() if run_id is None else col("run_id") == run_id
    )
    # If a run id was reused, its folder contains the most recent upload.
    latest_entry = max_by(
        struct("run_id", *_VERSION_COLUMNS, "digest"), "modified_at"
    ).alias("entry")
    latest_entries = entries.groupBy(
        concat_ws("/", "run_id", "object_key").alias("archive_key")
    ).agg(latest_entry)
    joined = scratch.keep(latest_entries.join(copies, "archive_key", "full"))

    expected_bytes = col("entry.size_bytes")
    found_bytes = col("copy.size_bytes")
    read_conditions = {
        "copy": expected_bytes == found_bytes,
        "entry": col("entry.path").isNotNull() & lit(originals),
    }
    copies_to_hash, originals_to_hash = (
        joined.filter(condition).select(
            "archive_key",
            lit(side).alias("side"),
            *[f"{side}.{name}" for name in _VERSION_COLUMNS],
        )
        for side, condition in read_conditions.items()
    )
    digest_aggs = [
        F.max(when(col("side") == side, col("digest"))).alias(f"{side}_digest")
        for side in read_conditions
    ]
    digests = (
        with_digests(copies_to_hash.union(originals_to_hash))
        .groupBy("archive_key")
        .agg(*digest_aggs)
    )

    expected_digest = coalesce("entry.digest", "entry_digest")
    original_digest = col("entry_digest")
    copy_status = (
        when(expected_bytes.isNull(), UNLISTED)
        .when(found_bytes.isNull(), MISSING)
        .when(found_bytes != expected_bytes, WRONG_SIZE)
        .when(expected_digest.isNull(), UNVERIFIED)
        .when(col("copy_digest") == expected_digest, INTACT)
        .otherwise(CORRUPT)
    )
    original_status = (
        when(original_digest == expected_digest, SAME)
        .when(original_digest.isNotNull(), ALTERED)
        .when(read_conditions["entry"], GONE)
    )
    findings = scratch.keep(
        joined.join(digests, "archive_key", "left").select(
            "archive_key",
            "entry.run_id",
            copy_status.alias("status"),
            expected_bytes.alias("expected_bytes"),
            found_bytes.alias("found_bytes"),
            expected_digest.alias("expected_digest"),
            original_status.alias("original"),
            "entry.path",
            "entry.modified_at",
        )
    )
    is_releasable = (col("status") == INTACT) & ~col("original").eqNullSafe(ALTERED)
    runs = findings.groupBy("run_id").agg(every(is_releasable).alias("run_releasable"))
    return join_lookup(findings, runs, ["run_id"], "left")


def verify_archive(
    ledger: Ledger, archive_folder: str, report_folder: str, check_id: str
) -> DataFrame:
    """Run `inspect_archive` for all runs and write the findings to the table `check_id` in `report_folder`."""
    with Scratch(ledger.spark) as scratch:
        return storage.write_table(
            inspect_archive(ledger, archive_folder, scratch), report_folder, check_id
        )


def filter_damaged(findings: DataFrame) -> DataFrame:
    return findings.filter(col("status").isin(MISSING, WRONG_SIZE, CORRUPT))


def repair_archive(findings: DataFrame, archive_folder: str) -> int:
    """Restore the copies selected by `filter_damaged` whose originals are unchanged; return the number restored.

    Originals, intact copies and unlisted objects are never modified.
    """
    archive_root = storage.join(
        storage.qualify_path(findings.sparkSession, archive_folder), ""
    )
    size = col("expected_bytes").alias("size_bytes")
    target = concat(lit(archive_root), "archive_key").alias("to_key")
    restorable = filter_damaged(findings).filter(col("original") == SAME)
    files_to_copy = restorable.select(
        "path", size, "modified_at", "expected_digest", target
    )
    restored_count = (
        with_digests(files_to_copy, copy_to="to_key")
        .filter(col("digest") == col("expected_digest"))
        .count()
    )
    log.info("%s copies in %s were restored", restored_count, archive_folder)
    return restored_count
