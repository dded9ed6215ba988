"""Identify input files among landed objects and parse their headers and records.

An object table has one row per `run_id` and `object_key`, with `modified_at` and `file_text` columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    substr,
    trim,
    when,
)

from playtally.functions import csv_text
from playtally.functions.parsing import empty_to_null, pushdown_barrier
from playtally.operators.skew import join_lookup


@dataclass(frozen=True)
class RawLayout:
    """Object keys and prefixes for the raw inputs and the archive of ingested files."""

    songs_key: str = "raw/reference/songs.csv"
    users_key: str = "raw/reference/users.csv"
    plays_prefix: str = "raw/streams/"
    archive_prefix: str = "archive/"

    def is_play_file(self) -> Column:
        return col("object_key").startswith(self.plays_prefix) & col(
            "object_key"
        ).endswith(".csv")

    def key_within_plays(self) -> Column:
        return substr("object_key", lit(len(self.plays_prefix) + 1))

    def is_top_level_play_file(self) -> Column:
        return self.is_play_file() & ~self.key_within_plays().contains("/")

    def dataset(self) -> Column:
        """Classify an object as 'songs', 'users' or 'streams', or null if it is not an input."""
        key = col("object_key")
        return (
            when(key == self.songs_key, "songs")
            .when(key == self.users_key, "users")
            .when(self.is_play_file(), "streams")
        )


def source_file() -> Column:
    """Return the name a play file's listens are stored under: its base name without the '.csv' extension."""
    return regexp_extract("object_key", r"([^/]*)\.csv\z", 1).alias("source_file")


def with_sizes(objects: DataFrame) -> DataFrame:
    return objects.withColumn("size_bytes", octet_length("file_text").cast("long"))


def with_headers(objects: DataFrame, layout: RawLayout) -> DataFrame:
    """Add each object's `dataset` and `header_names`."""
    header_names = csv_text.header_names(csv_text.leading_bytes(col("file_text")))
    return objects.select(
        "*",
        layout.dataset().alias("dataset"),
        pushdown_barrier(header_names=header_names),
    )


def play_files(objects: DataFrame, layout: RawLayout) -> DataFrame:
    """List the play files, including those in subfolders, with their `source_file` name and size."""
    return with_sizes(objects.filter(layout.is_play_file())).select(
        "run_id",
        "object_key",
        source_file(),
        layout.is_top_level_play_file().alias("top_level"),
        "size_bytes",
        "modified_at",
    )


def records(
    files: DataFrame, columns: Sequence[str], *passthrough_cols: Column | str
) -> DataFrame:
    """Parse each file into one row per record, resolving `columns` against that file's `header_names`.

    Values remain raw strings with enclosing quotes removed; empty and missing values become null.
    """
    positions = [
        array_position("header_names", name).cast("int").alias(f"_place_{name}")
        for name in columns
    ]
    passthrough_names = files.select(*passthrough_cols).columns
    lines = (
        files.select(*passthrough_cols, *positions, "file_text")
        .select(
            "*",
            posexplode(csv_text.split_lines(col("file_text"))).alias(
                "_number", "_line"
            ),
        )
        .filter((col("_number") > 0) & (trim("_line") != ""))
        .withColumn("_fields", csv_text.split_quoted_fields(col("_line")))
    )
    values = [
        csv_text.unquote(get("_fields", col(f"_place_{name}") - 1)) for name in columns
    ]
    return lines.select(
        *passthrough_names,
        *[empty_to_null(value).alias(name) for name, value in zip(columns, values)],
    )


def plan_archive_moves(objects: DataFrame, layout: RawLayout) -> DataFrame:
    """Return all objects in the landing folder except folder markers, with the archive destination in `to_key`."""
    key = col("object_key")
    landed_objects = objects.filter(
        key.startswith(layout.plays_prefix) & ~key.endswith("/")
    )
    run_prefix = concat(
        lit(layout.archive_prefix), col("run_id").cast("string"), lit("/")
    )
    return with_sizes(landed_objects).withColumn(
        "to_key", concat(run_prefix, layout.key_within_plays())
    )


def get_first_listings(files: DataFrame) -> DataFrame:
    """Return the first run that listed each file version, identified by key, size and modification time."""
    return files.groupBy("object_key", "size_bytes", "modified_at").agg(
        F.min("run_id").alias("run_id")
    )


def summarize_ingestion_by_run(
    objects: DataFrame, ingested_files: DataFrame, layout: RawLayout
) -> DataFrame:
    """Count the play files each run listed, ingested, ingested to replace an earlier version, and skipped."""
    first_runs = ingested_files.groupBy("object_key").agg(
        F.min("run_id").alias("first_run_id")
    )
    ingestion_stats = (
        join_lookup(ingested_files, first_runs, ["object_key"])
        .groupBy("run_id")
        .agg(
            count("*").alias("consumed_files"),
            F.sum("size_bytes").alias("consumed_bytes"),
            count_if(col("run_id") > col("first_run_id")).alias("replaced_files"),
        )
    )
    return (
        objects.groupBy("run_id")
        .agg(count_if(layout.is_top_level_play_file()).alias("listed_files"))
        .join(ingestion_stats, "run_id", "left")
        .fillna(0)
        .withColumn("skipped_files", col("listed_files") - col("consumed_files"))
    )
