"""Track when play files were delivered and resolve their current contents after redeliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from playtally.functions.dates import utc_day
from playtally.functions.parsing import empty_to_null
from playtally.operators.skew import join_lookup
from playtally.schemas import REQUIRED_COLUMNS
from playtally.workspace import materialize


def get_file_names(raw_plays: DataFrame) -> DataFrame:
    return raw_plays.select("source_file").distinct()


def get_file_arrivals(raw_plays: DataFrame) -> DataFrame:
    """Return each file's `arrival_day`, based on the earliest `arrived_at` among its rows.

    The result is materialized so that Spark knows its actual size and can avoid shuffling the plays.
    """
    return materialize(
        raw_plays.groupBy("source_file").agg(
            utc_day(F.min("arrived_at")).alias("arrival_day")
        )
    )


def filter_by_files(raw_plays: DataFrame, files: DataFrame) -> DataFrame:
    return join_lookup(
        raw_plays, files.select("source_file"), ["source_file"], "left_semi"
    )


def get_latest_deliveries(resent_plays: DataFrame) -> DataFrame:
    """Return the rows of each file's latest delivery, which fully replaces its earlier contents."""
    latest_arrivals = materialize(
        resent_plays.groupBy("source_file").agg(F.max("arrived_at").alias("arrived_at"))
    )
    return join_lookup(
        resent_plays, latest_arrivals, ["source_file", "arrived_at"], "left_semi"
    )


def apply_resends(raw_plays: DataFrame, resent_plays: DataFrame) -> DataFrame:
    """Return the plays with each resent file's rows replaced by its latest delivery."""
    unchanged_plays = join_lookup(
        raw_plays,
        materialize(get_file_names(resent_plays)),
        ["source_file"],
        "left_anti",
    )
    return unchanged_plays.unionByName(get_latest_deliveries(resent_plays))


def compare_deliveries(raw_plays: DataFrame, resent_plays: DataFrame) -> DataFrame:
    """Return one row per redelivery, counting the raw rows added and removed since the file's previous version.

    `kind` is 'new' for an unseen file name, 'retry' if nothing changed, 'shortened' or 'extended' if rows
    were only removed or only added, and 'correction' otherwise. Row order is ignored; duplicates are counted.
    """
    delivery_number = row_number().over(
        Window.partitionBy("source_file").orderBy("arrived_at")
    )
    deliveries = materialize(
        resent_plays.select("source_file", "arrived_at")
        .distinct()
        .withColumn("delivery", delivery_number)
    )
    original_rows = filter_by_files(
        raw_plays, deliveries.filter(col("delivery") == 1)
    ).withColumn("delivery", lit(0))
    resent_rows = join_lookup(resent_plays, deliveries, ["source_file", "arrived_at"])

    # Emit each row twice: once for its own delivery and once as the baseline for the next delivery.
    delivery_tags = [
        struct(
            (col("delivery") + offset).alias("delivery"), lit(offset == 0).alias("own")
        )
        for offset in (0, 1)
    ]
    fields = [
        empty_to_null(col(name)).alias(name) for name in REQUIRED_COLUMNS["streams"]
    ]
    count_delta = col("now") - col("before")
    diff_counts = (
        original_rows.unionByName(resent_rows)
        .select(
            "source_file", struct(*fields).alias("row"), inline(array(delivery_tags))
        )
        .groupBy("source_file", "delivery", "row")
        .agg(count_if("own").alias("now"), count_if(~col("own")).alias("before"))
        .groupBy("source_file", "delivery")
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum(greatest(count_delta, lit(0))).alias("rows_added"),
            F.sum(greatest(-count_delta, lit(0))).alias("rows_removed"),
        )
    )
    has_additions = col("rows_added") > 0
    has_removals = col("rows_removed") > 0
    delivery_kind = (
        when(col("rows_before") == 0, "new")
        .when(has_additions & has_removals, "correction")
        .when(has_additions, "extended")
        .when(has_removals, "shortened")
        .otherwise("retry")
    )
    return deliveries.join(diff_counts, ["source_file", "delivery"]).select(
        "source_file",
        "arrived_at",
        delivery_kind.alias("kind"),
        "rows_before",
        "rows_added",
        "rows_removed",
    )
