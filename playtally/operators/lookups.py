"""Batch key lookups into a single join instead of one read per key."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from playtally.operators.frames import union_by_name
from playtally.operators.skew import join_lookup
from playtally.schemas import ResultTable


def answer_lookups(
    requests: DataFrame, results: Mapping[ResultTable, DataFrame]
) -> DataFrame:
    """Left join requests to result rows on an exact match of `target_table` and `lookup_key`.

    An unmatched request produces one row with `found` set to false. Rows from unranked tables have rank 0.
    """
    all_results = union_by_name(
        [
            df.withColumns(
                {
                    "target_table": lit(table.name),
                    "lookup_key": col(table.lookup_column),
                }
            )
            for table, df in results.items()
        ]
    )
    return join_lookup(
        requests, all_results, ["target_table", "lookup_key"], "left"
    ).select(
        "request_id",
        coalesce("rank", lit(0)).alias("rank"),
        col("listen_count").isNotNull().alias("found"),
        "track_genre",
        "track_id",
        "listen_count",
    )
