"""Cleaned versions of the raw tables, used as inputs by most queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import cleaning, listens
from playtally.sources.tables import RawTables
from playtally.workspace import generate_unique_path


class Inputs(RawTables):
    @property
    def valid_plays(self) -> DataFrame:
        return cleaning.valid_plays(self.plays)

    @cached_property
    def tracks(self) -> DataFrame:
        """Valid catalog rows, memoized so that a query measures the catalog's size at most once."""
        return cleaning.get_valid_tracks(self.songs)

    @property
    def profiles(self) -> DataFrame:
        return cleaning.get_latest_user_profiles(self.user_accounts)

    @property
    def tallies(self) -> DataFrame:
        return listens.build_genre_tallies(self.valid_plays, self.tracks, self.plays)

    @property
    def song_counts(self) -> DataFrame:
        """Listen counts per day, genre and song."""
        return listens.song_counts(self.valid_plays, self.tracks, "listen_date")

    @property
    def genre_counts(self) -> DataFrame:
        """Listen counts per day and genre."""
        return listens.genre_counts(self.valid_plays, self.tracks, "listen_date")


def resolve_output_folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """Return a query's output folder: `out_dir` if given, otherwise a unique path under the shared folder."""
    return str(out_dir) if out_dir else generate_unique_path(spark, label)
