"""Raw input tables, stored in one folder as `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.sources import storage


@dataclass(frozen=True)
class RawTables:
    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: StructType) -> DataFrame:
        path = storage.join(self.folder, f"{name}.parquet")
        return self.spark.read.schema(schema).parquet(storage.literal_path(path))

    @property
    def plays(self) -> DataFrame:
        """All records from the initial delivery of each play file."""
        return self._read("plays", schemas.RAW_PLAYS)

    @property
    def resent_plays(self) -> DataFrame:
        """Redelivered play files. Rows sharing a file name and arrival time fully replace that file's contents."""
        return self._read("resent_plays", schemas.RAW_PLAYS)

    @property
    def songs(self) -> DataFrame:
        return self._read("songs", schemas.RAW_SONGS)

    @property
    def songs_next(self) -> DataFrame:
        """The next full snapshot of the song catalog."""
        return self._read("songs_next", schemas.RAW_SONGS)

    @property
    def user_accounts(self) -> DataFrame:
        return self._read("user_accounts", schemas.RAW_USERS)

    @property
    def landing_files(self) -> DataFrame:
        """The files that each past run found in the raw folder, including their text content."""
        return self._read("landing_files", schemas.LANDING_FILES)

    @property
    def export_files(self) -> DataFrame:
        """The files that each past load found in the export folders, including their text content."""
        return self._read("export_files", schemas.EXPORT_FILES)

    @property
    def key_lookups(self) -> DataFrame:
        return self._read("key_lookups", schemas.KEY_LOOKUPS)
