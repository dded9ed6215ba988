"""Working folders on shared storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playtally.sources import storage

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary folder in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="playtally-"))
    return context.getCheckpointDir()


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return storage.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


class Scratch:
    """Materializes intermediate tables that truncate lineage, survive executor loss and have a known size.

    When used as a context manager, the tables are deleted on exit. Otherwise they last until the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = generate_unique_path(spark, "scratch")
        storage.make_temporary_folder(spark, self._folder)

    def new_path(self) -> str:
        return storage.join(self._folder, uuid.uuid4().hex)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Eagerly write `rows` to Parquet and return a DataFrame that reads the result."""
        path = self.new_path()
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(storage.literal_path(path))

    def keep_measured(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like `keep`, but also return aggregate `metrics`, observed during the write to avoid an extra job."""
        observation = Observation()
        materialized = self.keep(
            rows.observe(
                observation, *[metric.alias(name) for name, metric in metrics.items()]
            )
        )
        return materialized, observation.get

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        file_system, path = storage.resolve_path(self._spark, self._folder)
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage so a lazy result can read them repeatedly without recomputation."""
    return Scratch(rows.sparkSession).keep(rows)
