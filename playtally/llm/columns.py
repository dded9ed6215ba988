"""Column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def is_held_out(num_folds: int) -> Column:
    """Check whether `doc_id` hashes to the first of `num_folds` folds, which is held out for evaluation."""
    return _fold_index(num_folds).eqNullSafe(0)


def is_training(num_folds: int) -> Column:
    """Check whether `doc_id` hashes to any fold except the held-out one. Rows with a null id are in no fold."""
    return coalesce(_fold_index(num_folds) != 0, lit(False))


def _fold_index(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not a substring of any column name in `df`."""
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name
