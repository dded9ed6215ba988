"""Allowlist of users whose plays may be stored. Unlike a denylist, it retains nothing about removed users."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.skew import join_dimension
from playtally.schemas import LONG, record
from playtally.sources import storage
from playtally.sources.journal import Journal

ALLOWLIST_SCHEMA = record(user_id=LONG)


@dataclass(frozen=True)
class UserAllowlist:
    """A table of distinct `user_id` values. All users are allowed until it is first written."""

    spark: SparkSession
    path: str

    def in_force(self) -> bool:
        self._journal().recover()
        return storage.exists(self.spark, self._members_path)

    def read(self) -> DataFrame:
        return storage.read_table(self.spark, self._members_path, ALLOWLIST_SCHEMA)

    def replace(self, users_df: DataFrame) -> None:
        self._journal().commit(users_df)

    def add(self, users_df: DataFrame) -> None:
        new_users_df = users_df.join(self.read(), "user_id", "left_anti")
        if not new_users_df.isEmpty():
            new_users_df.hint("rebalance").write.mode("append").parquet(
                self._members_path
            )

    def admitted(self, df: DataFrame) -> DataFrame:
        return (
            join_dimension(df, self.read(), ["user_id"], "left_semi")
            if self.in_force()
            else df
        )

    def barred(self, df: DataFrame) -> DataFrame:
        """Return the rows whose user is not on the allowlist. Assumes the allowlist is active."""
        return join_dimension(df, self.read(), ["user_id"], "left_anti")

    @property
    def _members_path(self) -> str:
        return storage.join(self.path, "members")

    def _journal(self) -> Journal:
        return Journal(
            self.spark,
            self.path,
            ALLOWLIST_SCHEMA,
            lambda df: storage.write_table(df, self.path, "members"),
        )
