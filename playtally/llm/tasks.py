"""Helpers for running NumPy and Arrow code on small chunks of text inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import playtally
from playtally.sources import storage
from playtally.workspace import generate_unique_path

# Small enough that a chunk's per-character arrays fit in the CPU cache.
CHUNK_BYTES = 2**18
BATCH_BYTES = 2**23

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_applications_with_library: set[str] = set()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this library to the executors, which may not have it installed, and limit the Arrow batch size.

    Several copies of each batch are held off-heap. A batch size already set on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(playtally.__file__).parent
    if sc.applicationId in _applications_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = generate_unique_path(spark, "library")
    storage.make_temporary_folder(spark, folder)
    path = storage.join(folder, f"{folder.rpartition('/')[2]}.zip")
    storage.write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(storage.qualify_path(spark, path))
    _applications_with_library.add(sc.applicationId)


def sanitise_text(text: Column | str) -> Column:
    """Make text safe to pass to Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `limit`. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def pieces(
    batch: pa.RecordBatch, column: str = "text", max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of consecutive rows, each with about `max_bytes` of data in `column`."""
    return (
        batch[row_slice]
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy() + 1, max_bytes
        )
    )


def range_pairs(
    starts: np.ndarray, counts: np.ndarray, limit: int = 2**18
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs (i, j) with j in range(starts[i], starts[i] + counts[i]), in chunks of about `limit` pairs."""
    for chunk in slice_by_size(counts, limit):
        sizes = counts[chunk]
        offsets = starts[chunk] - (np.cumsum(sizes) - sizes)
        yield np.repeat(np.arange(chunk.start, chunk.stop), sizes), np.repeat(
            offsets, sizes
        ) + np.arange(sizes.sum())


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Sequence],
    return_ddl: str,
    max_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `func`, which returns one value per text, or one sequence per struct field.

    Only the text column is sent to the Python workers, so the other columns can have any names and types.
    """
    prepare_executors(spark)
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def to_arrow_array(values: Sequence) -> pa.Array:
        if not pa.types.is_struct(arrow_type):
            return pa.array(values, arrow_type)
        fields = list(arrow_type)
        return pa.StructArray.from_arrays(
            [pa.array(v, f.type) for v, f in zip(values, fields)], fields=fields
        )

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = pieces(pa.record_batch({"text": texts}), max_bytes=max_bytes)
        return pa.concat_arrays(
            [to_arrow_array(func(chunk["text"])) for chunk in chunks]
        )

    udf = arrow_udf(apply_in_chunks, return_type)
    return lambda text: udf(sanitise_text(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    prepare_executors(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by `key` and apply `func` to each group. The caller must ensure each group fits in a task's memory."""
    prepare_executors(df.sparkSession)
    return df.groupBy(key).applyInArrow(func, schema)
