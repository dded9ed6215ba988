"""Header validation. Names are case- and whitespace-sensitive; column order, extra columns and data rows are ignored."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from playtally.schemas import REQUIRED_COLUMNS

RequiredColumns = Mapping[str, Sequence[str]]


class MissingColumnsError(ValueError):
    def __init__(self, file: str, missing: Sequence[str]):
        super().__init__(f"{file} lacks the required columns {', '.join(missing)}")
        self.file = file
        self.missing = list(missing)


def _to_array_literal(names: Sequence[str]) -> Column:
    return lit(sorted(set(names))).cast("array<string>")


def check_headers(
    files: DataFrame, required: RequiredColumns = REQUIRED_COLUMNS
) -> DataFrame:
    """Add `missing_columns` (sorted ascending) and an `ok` flag based on each file's `dataset` and `header_names`."""
    required_columns = coalesce(
        *[
            when(col("dataset") == dataset, _to_array_literal(names))
            for dataset, names in required.items()
        ],
        _to_array_literal([]),
    )
    return files.withColumn(
        "missing_columns", array_except(required_columns, "header_names")
    ).withColumn("ok", size("missing_columns") == 0)


def validate_runs(
    files: DataFrame,
    expected_keys: Mapping[str, str],
    required: RequiredColumns = REQUIRED_COLUMNS,
) -> DataFrame:
    """Return one row per `run_id` with its validation result and first failure, if any.

    `expected_keys` maps each mandatory dataset to its object key. These are checked first, in mapping order,
    followed by the play files in key order. An absent dataset is treated as missing all its required columns.
    """
    dataset = col("dataset")
    per_run = (
        check_headers(files, required)
        .groupBy("run_id")
        .agg(
            count_if(dataset == "streams").alias("play_files"),
            F.min(
                when(
                    (dataset == "streams") & ~col("ok"),
                    struct("object_key", "missing_columns"),
                )
            ).alias("failed_play_file"),
            *[
                F.max(when(dataset == name, col("missing_columns"))).alias(
                    f"missing_{name}"
                )
                for name in expected_keys
            ],
        )
    )

    def build_failure_expr(name: str, key: str) -> Column:
        missing = coalesce(f"missing_{name}", _to_array_literal(required.get(name, ())))
        return when(
            size(missing) > 0,
            struct(lit(key).alias("object_key"), missing.alias("missing_columns")),
        )

    first_failure = coalesce(
        *[build_failure_expr(name, key) for name, key in expected_keys.items()],
        "failed_play_file",
    )
    return per_run.select(
        "run_id",
        "play_files",
        first_failure.isNull().alias("passed"),
        first_failure["object_key"].alias("failed_key"),
        coalesce(first_failure["missing_columns"], _to_array_literal([])).alias(
            "missing_columns"
        ),
    )


def require_passed(validation_result: DataFrame) -> int:
    """Return a single run's play file count, or raise `MissingColumnsError` if it failed validation."""
    row = validation_result.first()
    if row is None:
        raise LookupError("the run has no files at all")
    if not row.passed:
        raise MissingColumnsError(row.failed_key, row.missing_columns)
    return row.play_files


def summarize_header_layouts(
    play_files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS["streams"]
) -> DataFrame:
    """Return each distinct ordered list of header names with its file count and first and last seen times."""
    layouts = play_files.groupBy("header_names").agg(
        count_distinct("object_key", "modified_at").alias("files"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )
    return layouts.select(
        "header_names",
        (size(array_except(_to_array_literal(required), "header_names")) == 0).alias(
            "ok"
        ),
        sort_array(array_except("header_names", _to_array_literal(required))).alias(
            "extra_columns"
        ),
        "files",
        "first_seen",
        "last_seen",
    )
