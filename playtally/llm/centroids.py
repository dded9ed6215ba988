"""K-means clustering of embeddings in integer arithmetic, so results do not depend on partitioning.

Quantised components have low cardinality, so the vectors are stored once, in blocks, with each dimension
dictionary-encoded. Each iteration of Lloyd's algorithm precomputes the squared difference between every
dictionary value and every centroid, which reduces a distance to a sum of table lookups.
Vectors are never shuffled: each task emits one partial sum per centroid and dimension, regardless of cluster size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    lit,
    sha2,
)

from playtally.llm.tasks import map_batches
from playtally.workspace import Scratch, materialize

# The centroids are serialised with every task, so clusters times dimensions is capped.
MAX_CENTROID_CELLS = 2**22

_BLOCK_CELLS = 2**19
_TABLE_CELLS = 2**21
_CODE_DTYPE = np.dtype("<u2")
_MAX_COMPONENT = 2.0**62
_MAX_LONG = 2**63 - 1
_BLOCKS_SCHEMA = "ids array<long>, levels binary, level_counts binary, codes binary"
_EXACT_DECIMAL_TYPE = "decimal(38,0)"


class Clustering(NamedTuple):
    """Clustering result. `members` holds each vector's `vec_id`, `cluster` and squared `distance`.

    `clusters` has one row per `cluster` with its `centroid`, `size` and `cluster_inertia` (the sum of
    its members' squared distances), plus the total `inertia` across all clusters.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    num_clusters: int = 8,
    max_iter: int = 10,
    scale: int = 1024,
    seed: int = 3,
) -> Clustering:
    """Cluster the `embedding` of each `vec_id`, quantising every component x to floor(scale * x).

    Centroids are initialised from the vectors with the smallest SHA-256 of `<seed>:<vec_id>`. There are fewer
    than `num_clusters` if there are too few vectors. Each iteration assigns every vector to its nearest centroid,
    breaking ties by lowest index, and updates the centroid of each non-empty cluster to the floor of its mean.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped. If
    none remain, or the input is empty, both results are empty. Duplicate rows are counted separately and may
    produce identical initial centroids. Rows with a null id are clustered, but rank last for initialisation.
    Scaled components saturate at 2**62, and a distance or inertia that overflows 64 bits is null. Other columns
    are ignored.
    """
    if (
        min(dimensions, num_clusters) < 1
        or dimensions * num_clusters > MAX_CENTROID_CELLS
    ):
        raise ValueError(
            f"clusters times dimensions must be between 1 and {MAX_CENTROID_CELLS}"
        )
    valid_df = vectors.filter(_is_valid_vector(col("embedding"), dimensions)).select(
        col("vec_id").cast("long"), "embedding"
    )
    centroids = _init_centroids(valid_df, num_clusters, scale, seed).reshape(
        -1, dimensions
    )
    with Scratch(vectors.sparkSession) as scratch:
        blocks = scratch.keep(_encode_blocks(valid_df, dimensions, scale))
        for _ in range(max_iter):
            prev_centroids, centroids = centroids, _update_centroids(blocks, centroids)
            if np.array_equal(prev_centroids, centroids):
                break
        members = materialize(_assign_clusters(blocks, centroids))
    return Clustering(members, _summarise_clusters(members, centroids))


def quantise(vectors: np.ndarray, scale: int) -> np.ndarray:
    bound = _MAX_COMPONENT / scale
    return np.floor(np.clip(vectors.astype(np.float64), -bound, bound) * scale).astype(
        np.int64
    )


class Block(NamedTuple):
    """A block of dictionary-encoded vectors.

    `levels` concatenates the distinct values of each dimension, `level_counts` holds each dimension's
    cardinality, and `codes` holds one dictionary index per dimension and row.
    """

    levels: np.ndarray
    level_counts: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Block":
        levels, codes = zip(
            *(np.unique(column, return_inverse=True) for column in vectors.T)
        )
        return cls(
            np.concatenate(levels),
            np.array(list(map(len, levels)), np.int64),
            np.array(codes, _CODE_DTYPE),
        )

    @classmethod
    def from_bytes(cls, levels: bytes, level_counts: bytes, codes: bytes) -> "Block":
        counts = np.frombuffer(level_counts, np.int64)
        return cls(
            np.frombuffer(levels, np.int64),
            counts,
            np.frombuffer(codes, _CODE_DTYPE).reshape(len(counts), -1),
        )

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest centroid and squared distance. Centroids are batched to bound memory use."""
        dtype = self._exact_type(centroids)
        rows = np.arange(self.codes.shape[1])
        batch_size = max(1, _TABLE_CELLS // len(rows))
        assignments = np.zeros_like(rows)
        min_distances = None
        for offset in range(0, len(centroids), batch_size):
            centroid_batch = centroids[offset : offset + batch_size].astype(dtype)
            distances = np.zeros((len(rows), len(centroid_batch)), dtype)
            for (levels, codes), components in zip(
                self._dimensions(dtype), centroid_batch.T
            ):
                distances += ((levels[:, None] - components) ** 2).take(codes, axis=0)
            batch_nearest = distances.argmin(axis=1)
            batch_min = distances[rows, batch_nearest]
            is_closer = (
                np.full(len(rows), True)
                if min_distances is None
                else batch_min < min_distances
            )
            assignments[is_closer] = offset + batch_nearest[is_closer]
            min_distances = (
                batch_min
                if min_distances is None
                else np.minimum(batch_min, min_distances)
            )
        return assignments, min_distances

    def sums(
        self, assignments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct cluster ids in `assignments`, with the row count and componentwise sum of each."""
        order = np.argsort(assignments)
        cluster_ids, starts, sizes = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        dimensions = self._dimensions(self._exact_type(self.levels))
        totals = [
            np.add.reduceat(levels[codes[order]], starts)
            for levels, codes in dimensions
        ]
        return cluster_ids, sizes, np.array(totals).T

    def _dimensions(self, dtype: type) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return zip(
            np.split(self.levels.astype(dtype), np.cumsum(self.level_counts)),
            self.codes,
        )

    def _exact_type(self, other_values: np.ndarray) -> type:
        """Return int64, or object (arbitrary-precision integers) if a distance to `other_values` could overflow."""
        max_diff = int(np.abs(self.levels).max()) + int(np.abs(other_values).max())
        return np.int64 if len(self.codes) * max_diff**2 <= _MAX_LONG else object


def _is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that a vector has the expected length and only finite, non-null components.

    `array_contains` returns null if the value is absent and the array has a null, so the NaN check also rejects nulls.
    """
    is_bounded = (array_min(vector) > -np.inf) & (array_max(vector) < np.inf)
    return (
        (F.size(vector) == dimensions)
        & ~array_contains(vector, lit(np.nan).cast("float"))
        & is_bounded
    )


def _init_centroids(
    vectors: DataFrame, num_clusters: int, scale: int, seed: int
) -> np.ndarray:
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sample = (
        vectors.withColumn("draw", id_hash)
        .orderBy(asc_nulls_last("draw"), "embedding")
        .take(num_clusters)
    )
    return quantise(np.array([row.embedding for row in sample]), scale)


def _encode_blocks(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    block_rows = min(max(1, _BLOCK_CELLS // dimensions), np.iinfo(_CODE_DTYPE).max)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[i : i + block_rows]
            for batch in batches
            for i in range(0, len(batch), block_rows)
        ):
            block = Block.of(
                quantise(rows["embedding"].flatten().to_numpy(), scale).reshape(
                    -1, dimensions
                )
            )
            ids = pa.ListArray.from_arrays([0, len(rows)], rows["vec_id"])
            yield pa.record_batch(
                {"ids": ids}
                | {name: [array.tobytes()] for name, array in block._asdict().items()}
            )

    return map_batches(vectors, encode, _BLOCKS_SCHEMA)


def _deserialize_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    return map(Block.from_bytes, *(batch[name].to_pylist() for name in Block._fields))


def _update_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm and return the updated centroids."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(centroids.shape, np.int64)
        totals = np.zeros(centroids.shape, object)
        for block in (
            block for batch in batches for block in _deserialize_blocks(batch)
        ):
            cluster_ids, block_sizes, block_totals = block.sums(
                block.nearest(centroids)[0]
            )
            sizes[cluster_ids] += block_sizes[:, None]
            totals[cluster_ids] += block_totals.astype(object)
        cells = np.flatnonzero(sizes)
        decimal_totals = pa.array(totals.flat[cells].tolist(), pa.decimal128(38, 0))
        yield pa.record_batch(
            {"cell": cells, "size": sizes.flat[cells], "total": decimal_totals}
        )

    partial_sums = map_batches(
        blocks.drop("ids"),
        aggregate_partition,
        f"cell long, size long, total {_EXACT_DECIMAL_TYPE}",
    )
    new_centroids = centroids.copy()
    for cell, size, total in (
        partial_sums.groupBy("cell").sum("size", "total").collect()
    ):
        new_centroids.flat[cell] = int(total) // size
    return new_centroids


def _assign_clusters(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in (
            pair
            for batch in batches
            for pair in zip(batch["ids"], _deserialize_blocks(batch))
        ):
            nearest, distances = block.nearest(centroids)
            long_distances = pa.array(
                np.minimum(distances, _MAX_LONG).astype(np.int64),
                mask=distances > _MAX_LONG,
            )
            yield pa.record_batch(
                {
                    "vec_id": ids.values,
                    "cluster": nearest.astype(np.int32),
                    "distance": long_distances,
                }
            )

    return map_batches(blocks, assign, "vec_id long, cluster int, distance long")


def _summarise_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    distance = coalesce(
        col("distance").cast(_EXACT_DECIMAL_TYPE),
        lit(str(_MAX_LONG + 1)).cast(_EXACT_DECIMAL_TYPE),
    )
    sizes = [0] * len(centroids)
    inertias = [0] * len(centroids)
    for cluster, size, inertia in (
        members.groupBy("cluster").agg(count("*"), F.sum(distance)).collect()
    ):
        sizes[cluster], inertias[cluster] = size, int(inertia)

    def to_nullable_longs(values: list[int]) -> pa.Array:
        return pa.array(
            [value if value <= _MAX_LONG else None for value in values], pa.int64()
        )

    columns = {
        "cluster": pa.array(range(len(centroids)), pa.int32()),
        "centroid": pa.array(centroids.tolist(), pa.list_(pa.int64())),
        "size": to_nullable_longs(sizes),
        "cluster_inertia": to_nullable_longs(inertias),
        "inertia": to_nullable_longs([sum(inertias)] * len(centroids)),
    }
    return members.sparkSession.createDataFrame(pa.table(columns))
