"""Parse CSV text stored in a column. Spark's reader needs one schema per scan, but each row has its own header."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    transform,
    when,
)

# A header is read from this many leading bytes, so that validating a file never requires a full read.
HEADER_BYTES = 8192

_LINE_END = r"\r\n|\r|\n"
_FIRST_LINE = "\\A\ufeff?([^\r\n]*)"
_FIELD_AND_COMMA = r'(?s)("(?:[^"\\]|\\.)*+"[^,]*+|[^,]*+),'


def split_lines(text: Column) -> Column:
    return split(text, _LINE_END)


def leading_bytes(text: Column) -> Column:
    """Return the first `HEADER_BYTES` bytes of a file's text, from which the header is parsed."""
    return substring(substring(text, 1, HEADER_BYTES).cast("binary"), 1, HEADER_BYTES)


def split_quoted_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. A quoted field may contain commas and \\"."""
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, r'\A"|"\z', "")
    return when(
        field.startswith('"'), regexp_replace(unquoted, r'\\(["\\])', "$1")
    ).otherwise(field)


def header_names(header_bytes: Column) -> Column:
    """Return the column names on the first line of `header_bytes`, in order, without quotes or a byte-order mark."""
    first_line = regexp_extract(
        make_valid_utf8(header_bytes.cast("string")), _FIRST_LINE, 1
    )
    empty_array = array().cast("array<string>")
    return when(
        first_line != "", transform(split_quoted_fields(first_line), unquote)
    ).otherwise(empty_array)
