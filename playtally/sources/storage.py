"""Utilities for paths, small state files and Parquet tables on any file system that Spark supports."""

import json
import re
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import compress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# The folder name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark limits the files per task, so capping rows per file bounds a task's input regardless of compression ratio.
ROWS_PER_FILE = 100_000

# Writer options for large tables. Snappy only compresses repeated sequences, so it barely shrinks IDs and names.
ZSTD_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_BACKUP_SUFFIX = ".spare"
# Exceptions that a checksummed file system raises when reading a partially written file.
_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")
# Each existence check costs a round trip on remote storage, so the checks run concurrently.
_PATH_CHECKS_PER_THREAD = 16
_MAX_PATH_CHECK_THREADS = 32


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat a path like 'plays[1].csv' literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", str(path))


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in file listings."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    file_system, hadoop_path = resolve_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    write_bytes(spark, path, json.dumps(document, sort_keys=True).encode())


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON document at `path`. Return None if it is missing or partially written."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in _PARTIAL_WRITE_ERRORS:
            return None
        raise
    finally:
        stream.close()


def write_state(spark: SparkSession, path: str, document: dict) -> None:
    """Overwrite a small state document so that `read_state` returns the old or new version after a crash.

    A primary and a backup are kept, and the copy that readers currently use is written last. No rename is needed.
    """
    state_paths = [path, path + _BACKUP_SUFFIX]
    for state_path in (
        state_paths if read_json(spark, path) is None else reversed(state_paths)
    ):
        write_json(spark, state_path, document)


def read_state(spark: SparkSession, path: str) -> dict:
    """Return the latest document saved by `write_state`, or an empty dict if there is none."""
    documents = (
        read_json(spark, state_path) for state_path in (path, path + _BACKUP_SUFFIX)
    )
    return next((document for document in documents if document is not None), {})


def create_file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that also picks up old files that Spark's default `maxFileAge` would skip."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select().to(schema).limit(0)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at `path` in `schema` column order. Return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(literal_path(path)).select(schema.names)


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Recursively read the Parquet files in `folders`, skipping missing folders and listing no others."""
    existing_paths = _filter_existing_folders(spark, folders)
    if not existing_paths:
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(*existing_paths, recursiveFileLookup=True)


def read_top_level_files(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files directly under `folder` without listing its subfolders."""
    pattern = join(literal_path(folder), "*.parquet")
    file_system, hadoop_pattern = resolve_path(spark, pattern)
    if not file_system.globStatus(hadoop_pattern):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(pattern)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition: str,
    values: Iterable[str | None],
) -> DataFrame:
    """Read the given partitions of a table, skipping missing partitions and listing no others."""
    get_partition_path = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    )
    existing_paths = _filter_existing_folders(
        spark,
        sorted({join(path, get_partition_path(partition, value)) for value in values}),
    )
    if not existing_paths:
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", str(path))
        .parquet(*existing_paths)
        .select(schema.names)
    )


def write_table(
    rows: DataFrame, folder: str, name: str, **options: str | int
) -> DataFrame:
    """Overwrite the Parquet table `name` in `folder` and read it back. The rest of the folder is unchanged."""
    path = join(folder, name)
    rows.write.mode("overwrite").options(**options).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def replace_partitions(
    rows: DataFrame, path: str, partition: str | list[str], sort_by: Sequence[str] = ()
) -> None:
    """Replace only the partitions present in `rows`, using dynamic partition overwrite.

    Each task writes one file per table partition it holds, so repartition `rows` accordingly first. The old
    files stay in place until the job commits, so `rows` may be derived from the table itself.
    """
    partition_columns = [partition] if isinstance(partition, str) else partition
    (
        rows.sortWithinPartitions(*partition_columns, *sort_by)
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **ZSTD_WRITE_OPTIONS)
        .partitionBy(*partition_columns)
        .parquet(str(path))
    )


def _filter_existing_folders(spark: SparkSession, folders: Sequence[str]) -> list[str]:
    """Return the glob-escaped paths of the folders that exist. All must be on the same file system."""
    if not folders:
        return []
    (file_system, _), hadoop_path_cls = resolve_path(spark, folders[0]), getattr(
        spark._jvm, "org.apache.hadoop.fs.Path"
    )
    with ThreadPoolExecutor(
        min(len(folders) // _PATH_CHECKS_PER_THREAD + 1, _MAX_PATH_CHECK_THREADS)
    ) as pool:
        exists_mask = pool.map(
            lambda folder: file_system.exists(hadoop_path_cls(str(folder))), folders
        )
        return [literal_path(folder) for folder in compress(folders, exists_mask)]
