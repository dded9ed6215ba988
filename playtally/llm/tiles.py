"""Split the buckets of a hash join into tiles to spread skewed buckets across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from playtally.operators.skew import join_lookup
from playtally.workspace import materialize


def assign_tiles(
    entries: DataFrame, id_col: Column, max_rows_per_side: int
) -> DataFrame:
    """Add a `tile` key to `entries`, which have a `bucket` and a `probe` flag that is false for indexed rows.

    Each probe shares exactly one tile with each indexed row in its bucket, and a tile holds at most roughly
    `max_rows_per_side` of each. Larger buckets are salted into a grid: indexed rows are hashed to a grid row
    by `id_col` and replicated across the columns, while probes are hashed to a column and replicated across the rows.
    """
    is_probe = col("probe")

    def count_splits(side_filter: Column) -> Column:
        return greatest(ceil(count_if(side_filter) / max_rows_per_side), lit(1)).cast(
            "int"
        )

    grid_sizes = entries.groupBy("bucket").agg(
        count_splits(~is_probe).alias("height"), count_splits(is_probe).alias("width")
    )
    skewed_buckets = materialize(grid_sizes.filter(greatest("height", "width") > 1))
    entries_with_grid = join_lookup(entries, skewed_buckets, ["bucket"], "left").fillna(
        1, ["height", "width"]
    )

    salt = pmod(F.hash(id_col), when(is_probe, col("width")).otherwise(col("height")))
    replica_ids = sequence(
        lit(0), when(is_probe, col("height")).otherwise(col("width")) - 1
    )
    grid_row = when(is_probe, col("other")).otherwise(salt)
    grid_col = when(is_probe, salt).otherwise(col("other"))
    return entries_with_grid.withColumn("other", explode(replica_ids)).select(
        *entries.columns, xxhash64("bucket", grid_row, grid_col).alias("tile")
    )
