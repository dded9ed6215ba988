"""Joins and row numbering that minimize shuffles and keep partitions balanced under key skew."""

import math
from collections.abc import Callable, Iterator, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from playtally.workspace import Scratch, materialize

# Maximum uncompressed size of a broadcast table, in bytes and as a fraction of the smallest heap.
MAX_BROADCAST_BYTES = 256 * 2**20
MAX_BROADCAST_HEAP_FRACTION = 1 / 32

_BYTES_PER_FIELD = 16
_SMALL_BYTES_PER_CORE = 4 * 2**20

# `join_skewed` samples this fraction of the facts. Hot keys are selected with the lowest frequency threshold
# whose dimension rows can be broadcast, and justify an extra scan if their combined share exceeds the last one.
_SAMPLE_FRACTION = 0.01
_HOT_KEY_THRESHOLDS = (1e-5, 1e-3, 0.1)
# Sample one in this many files first, and fall back to all files only if the sample is too small.
_FILES_PER_SAMPLED_FILE = 8
_MIN_SAMPLE_SIZE = 1000

# Target fact rows per task in `join_balanced`, and the size of a hot key's salt buckets as a fraction of that.
FACTS_PER_TASK = 400_000
_SPLIT_FRACTION = 1 / 8

# Aggregations get one task per this many bytes of source files.
SOURCE_BYTES_PER_TASK = 16 * 2**20
_MAX_TASKS = 2**15
_UNKNOWN_BYTES = 2**63 - 1

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table of strings and numbers is small enough to broadcast. False if auto-broadcast is off.

    Spark estimates sizes from compressed files and can be off by 1000x, so the table is scanned and
    measured unless the estimate already exceeds the limit. Measurements are cached per DataFrame.
    """
    limit = _broadcast_limit(table.sparkSession)
    return _estimated_bytes(table) <= limit and _measured_bytes(table) <= limit


def ids_fit_broadcast(spark: SparkSession, count: int) -> bool:
    """Return whether a single numeric column with `count` rows is small enough to broadcast."""
    return count * _BYTES_PER_FIELD <= _broadcast_limit(spark)


def fits_single_task(rows: DataFrame) -> bool:
    """Return whether a stored table is small enough for one task to read, so an extra job would not pay off."""
    return _estimated_bytes(rows) < _SMALL_BYTES_PER_CORE


def is_clustered(rows: DataFrame, key: str) -> bool:
    """Return whether rows are distributed across cores with few `key` values per partition, as after a shuffle.

    The check scans the key column. Small tables are not worth the scan and return False.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if _estimated_bytes(rows) < parallelism * _SMALL_BYTES_PER_CORE:
        return False
    pairs = rows.select(spark_partition_id().alias("task"), key).distinct()
    num_pairs, num_partitions, num_keys = pairs.agg(
        F.count("*"), count_distinct("task"), count_distinct(key)
    ).first()
    return 2 * num_partitions > parallelism and num_pairs <= 2 * (
        num_partitions + num_keys
    )


def _broadcast_limit(spark: SparkSession) -> float:
    enabled = _auto_broadcast_threshold(spark) >= 0
    return (
        min(MAX_BROADCAST_BYTES, MAX_BROADCAST_HEAP_FRACTION * _min_heap_bytes(spark))
        if enabled
        else -1
    )


def _auto_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _estimated_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _min_heap_bytes(spark: SparkSession) -> int:
    driver_heap = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    context = spark.sparkContext._jsc.sc()
    return (
        driver_heap
        if context.isLocal()
        else min(driver_heap, context.executorMemory() * 2**20)
    )


def _measured_bytes(table: DataFrame) -> int:
    if table not in _size_cache:
        lengths = [
            coalesce(octet_length(f.name), lit(0))
            for f in table.schema
            if f.dataType == StringType()
        ]
        row_bytes = sum(
            lengths, lit(_BYTES_PER_FIELD * len(table.columns)).cast("long")
        )
        # Coalesce tables small enough for one task, so the sum needs no shuffle.
        rows = (
            table.coalesce(1)
            if _estimated_bytes(table) < _SMALL_BYTES_PER_CORE
            else table
        )
        _size_cache[table] = rows.agg(F.sum(row_bytes)).collect()[0][0] or 0
    return _size_cache[table]


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension, broadcasting it if it fits and falling back to `join_lookup` otherwise.

    Use this for tables worth measuring to avoid shuffling the facts, such as the catalog. A dimension
    aggregated from `origin` is not measured itself if `origin` is small enough to broadcast.
    """
    if origin is not None and fits_broadcast(origin) or fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(keys), how)
    return _join_without_broadcast(facts, dimension, keys, how)


def join_balanced(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    origin: DataFrame | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Inner join like `join_dimension`, salting to about FACTS_PER_TASK facts per task if a shuffle is needed.

    This bounds the join's sort and any following aggregation, regardless of skew or shuffle partition settings.
    A sample sets the partition count and identifies hot keys, whose facts are salted by `salt_columns` and whose
    dimension rows are replicated per salt. Sampling affects only partitioning, never the result, so it can use
    `census`: a cheaper source with a similar key distribution, such as the facts before cleaning.
    """
    if origin is not None and fits_broadcast(origin) or fits_broadcast(dimension):
        return facts.join(broadcast(dimension), key)
    if facts.isStreaming or _broadcast_limit(facts.sparkSession) <= 0:
        return _join_without_broadcast(facts, dimension, [key])
    spark = facts.sparkSession
    samples_per_task = FACTS_PER_TASK * _SAMPLE_FRACTION
    sample = (
        (facts if census is None else census)
        .select(key)
        .sample(_SAMPLE_FRACTION, seed=0)
    )
    key_counts = materialize(sample.groupBy(key).count())
    sample_size = key_counts.agg(F.sum("count")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(sample_size / samples_per_task)
    )
    num_salts = ceil(col("count") / (samples_per_task * _SPLIT_FRACTION)).cast("int")
    hot_keys = broadcast(
        key_counts.filter(num_salts > 1).select(key, num_salts.alias("_pieces"))
    )

    def salt_and_repartition(rows: DataFrame, salt: Column) -> DataFrame:
        salted = (
            rows.join(hot_keys, key, "left")
            .fillna(1, "_pieces")
            .withColumn("_piece", salt)
        )
        return salted.drop("_pieces").repartition(num_partitions, key, "_piece")

    fact_salt = pmod(F.hash(*salt_columns), col("_pieces"))
    all_salts = explode(sequence(lit(0), col("_pieces") - 1))
    return (
        salt_and_repartition(facts, fact_salt)
        .join(salt_and_repartition(dimension, all_salts).hint("merge"), [key, "_piece"])
        .drop("_piece")
    )


def join_skewed(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    after_shuffle: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    scratch: Scratch | None = None,
    file_column: str | None = None,
) -> DataFrame:
    """Inner join like `join_dimension`, without shuffling hot-key facts regardless of dimension size.

    If the dimension is too large to broadcast, a sample of the facts identifies hot keys, and only their
    dimension rows are measured and broadcast. The remaining facts are shuffle-joined and passed to `after_shuffle`.
    Sampling affects only the join strategy, never the result. This costs two extra scans of the facts,
    though the sampling scan skips most files if `file_column` identifies each row's source file.
    The result reads the hot dimension rows from `scratch`, if provided.
    """
    keys = list(keys)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), keys)
    can_split = not facts.isStreaming and _broadcast_limit(facts.sparkSession) > 0
    hot_dfs = can_split and _materialize_hot_keys(
        facts, dimension, keys, scratch or Scratch(facts.sparkSession), file_column
    )
    if not hot_dfs:
        return after_shuffle(_join_without_broadcast(facts, dimension, keys))
    hot_keys, hot_dimension = map(broadcast, hot_dfs)
    shuffle_joined = _join_without_broadcast(
        facts.join(hot_keys, keys, "left_anti"), dimension, keys
    )
    return facts.join(hot_dimension, keys).unionByName(after_shuffle(shuffle_joined))


def _iter_key_samples(
    facts: DataFrame, keys: list[str], file_column: str | None
) -> Iterator[DataFrame]:
    """Yield join key samples covering about _SAMPLE_FRACTION of the facts, cheapest first."""
    if file_column:
        file_subset = facts.filter(xxhash64(file_column) % _FILES_PER_SAMPLED_FILE == 0)
        yield file_subset.select(keys).sample(
            _SAMPLE_FRACTION * _FILES_PER_SAMPLED_FILE, seed=0
        )
    yield facts.select(keys).sample(_SAMPLE_FRACTION, seed=0)


def _materialize_hot_keys(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    scratch: Scratch,
    file_column: str | None,
) -> tuple[DataFrame, ...]:
    """Return the hot keys and their dimension rows, both materialized and broadcastable, or an empty tuple."""
    total_count = coalesce(F.sum("count"), lit(0))
    for sample in _iter_key_samples(facts, keys, file_column):
        key_counts = scratch.keep(sample.groupBy(keys).count())
        if (sample_size := key_counts.agg(total_count).first()[0]) >= _MIN_SAMPLE_SIZE:
            break
    for threshold in _HOT_KEY_THRESHOLDS:
        hot_key_counts = key_counts.filter(
            col("count") >= max(2, threshold * sample_size)
        )
        hot_key_counts, metrics = scratch.keep_measured(
            hot_key_counts, facts=total_count
        )
        if metrics["facts"] <= _HOT_KEY_THRESHOLDS[-1] * sample_size:
            break
        if fits_broadcast(hot_keys := hot_key_counts.select(keys)):
            hot_dimension = scratch.keep(
                dimension.join(broadcast(hot_keys), keys, "left_semi")
            )
            if fits_broadcast(hot_dimension):
                return hot_keys, hot_dimension
    return ()


def _join_without_broadcast(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an oversized dimension, forcing a sort-merge join if Spark's size estimate would trigger a broadcast."""
    would_broadcast = _estimated_bytes(dimension) <= _auto_broadcast_threshold(
        dimension.sparkSession
    )
    return join_lookup(
        facts, dimension.hint("merge") if would_broadcast else dimension, keys, how
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join a large, skewed table to a lookup table of any size.

    Spark broadcasts the lookup when its size is under the session's threshold. Otherwise AQE splits
    the skewed partitions of the shuffle join, but only if no other operator shares either shuffle. That
    fails when the lookup was just grouped by the join key or the result is grouped by it next.
    A null-safe comparison avoids this by partitioning on a key expression that no adjacent operator uses.
    """
    for key in keys:
        lookup = lookup.filter(col(key).isNotNull())
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return facts.join(
        lookup.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def _estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate the partition count for aggregating `rows` from source sizes. Return 0 if one per core is enough."""
    if rows.isStreaming:
        return 0
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]
    num_partitions = math.ceil(
        sum(size for size in sizes if size < _UNKNOWN_BYTES) / SOURCE_BYTES_PER_TASK
    )
    return (
        min(num_partitions, _MAX_TASKS)
        if num_partitions > rows.sparkSession.sparkContext.defaultParallelism
        else 0
    )


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large input by `keys` before grouping on them, scaling the partition count with input size.

    The aggregation then needs no further shuffle, and no task holds all groups of a file split or a fixed
    fraction of all groups. There is no map-side partial aggregation, so `keys` should not be skewed.
    """
    num_partitions = _estimate_num_partitions(rows)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def repartition_by_count(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition like `repartition_by_size` using an approximate row `count`, if it exceeds FACTS_PER_TASK."""
    if count <= FACTS_PER_TASK:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(
            parallelism,
            _estimate_num_partitions(rows),
            min(count // FACTS_PER_TASK, _MAX_TASKS),
        ),
        *keys,
    )


def aggregate_balanced(
    rows: DataFrame, keys: Sequence[str], cluster_key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys` in evenly sized partitions, co-locating groups that share a `cluster_key` value.

    This lets an output file store each of its `cluster_key` values once. Only hot values found by sampling
    are salted across partitions. Sampling affects only partitioning, never the result.
    """
    if not (num_partitions := _estimate_num_partitions(rows)):
        return rows.groupBy(*keys).agg(*aggregates)
    key_counts = (
        rows.select(cluster_key)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(cluster_key)
        .agg(F.count("*").alias("_sampled"))
    )
    hot_keys = broadcast(
        key_counts.filter(
            col("_sampled") > FACTS_PER_TASK * _SAMPLE_FRACTION * _SPLIT_FRACTION
        )
    )
    salt = when(col("_sampled").isNull(), 0).otherwise(F.hash(*keys))
    salted = (
        rows.join(hot_keys, cluster_key, "left")
        .withColumn("_piece", salt)
        .repartition(num_partitions, cluster_key, "_piece")
    )
    return salted.groupBy(*keys, "_piece").agg(*aggregates).drop("_piece")


def number_rows(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Number each group's rows from 1, like `row_number`, without sorting a whole group in one task.

    A range-partitioned sort splits large groups across consecutive partitions. A row's number is its position
    in its group within the partition, plus the group's row count in earlier partitions. `order` must break
    all ties within a group.
    """
    sorted_rows = materialize(
        rows.orderBy(*groups, *order).withColumns(
            {"_piece": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    ).withColumn("_group", struct(*groups))
    partition_stats = sorted_rows.groupBy("_group", "_piece").agg(
        F.count("*").alias("_size"), F.min("_place").alias("_first")
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy("_group").orderBy("_piece")
    ) - col("_size")
    offsets = partition_stats.select(
        "_group", "_piece", (preceding_count - col("_first") + 1).alias("_shift")
    )
    return sorted_rows.join(offsets, ["_group", "_piece"]).select(
        *rows.columns, (col("_place") + col("_shift")).alias(name)
    )
