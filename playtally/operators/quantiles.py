"""Exact per-group integer quantiles, without shuffling a whole group into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, shiftright, struct, when

from playtally.functions.numbers import ceil_div
from playtally.operators.skew import join_lookup

_BITS_PER_RANGE = 12


def compute_exact_quantiles(
    histogram: DataFrame,
    groups: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the named `percentiles` per group: the value at ascending rank ceil(n * percent / 100).

    `histogram` holds the `count` of each value of `column` per group, and is scanned twice. Cumulative
    counts over coarse value buckets locate the bucket containing each target rank, so only that bucket
    needs sorting.
    """
    bucketed = histogram.withColumn("range", shiftright(column, _BITS_PER_RANGE))
    window = Window.partitionBy(*groups)
    requested_quantiles = inline(
        array(
            [
                struct(lit(name).alias("quantile"), lit(p).alias("percent"))
                for name, p in percentiles.items()
            ]
        )
    )
    target_buckets = (
        bucketed.groupBy(*groups, "range")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "reached": F.sum("size").over(window.orderBy("range")),
                "total": F.sum("size").over(window),
            }
        )
        .select("*", requested_quantiles)
        .withColumn(
            "position",
            ceil_div(col("total") * col("percent"), 100) - col("reached") + col("size"),
        )
        .filter(col("position").between(1, col("size")))
        .select(*groups, "range", "quantile", "position")
    )

    def get_quantile_value(name: str) -> Column:
        return F.min(
            when(
                (col("quantile") == name) & (col("reached") >= col("position")),
                col(column),
            )
        )

    return (
        join_lookup(bucketed, target_buckets, [*groups, "range"])
        .withColumn(
            "reached",
            F.sum("count").over(
                Window.partitionBy(*groups, "quantile").orderBy(column)
            ),
        )
        .groupBy(*groups)
        .agg(*[get_quantile_value(name).alias(name) for name in percentiles])
    )
