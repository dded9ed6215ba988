"""Approximate maximum inner product search (MIPS) using multi-probe LSH and exact reranking.

An extra coordinate maps all vectors onto a sphere, reducing MIPS to nearest neighbour search
(Neyshabur and Srebro, 2015). Each hash table is sharded by bucket, and a query is routed only to
the shards whose buckets it probes. Large groups of pairs that already collided in an earlier table
are skipped; other pairs are cheaper to rescore. No broadcast grows with the input size.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    dense_rank,
    desc,
    exists,
    forall,
    lit,
    size,
    sqrt,
    xxhash64,
)

from playtally.llm.stable_hashing import HashTables, TuningSample
from playtally.llm.tasks import map_batches, map_groups
from playtally.llm.tiles import assign_tiles
from playtally.workspace import Scratch, materialize

log = logging.getLogger(__name__)

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_BACKGROUND_ROWS = 2000
_QUERY_BATCH_SIZE = 256
_SCORE_BATCH_SIZE = 2**20
# Filtering the queries for a separate block costs about as much as scoring them against this many vectors.
_BLOCK_VECTORS = 256
# A query carries only its top probes from each earlier table to every shard. Groups of near-duplicates collide there.
_EARLIER_PROBES = 4
# Matrix product rounding varies between blocks, so those scores only select candidates, within this relative tolerance.
_ROUNDING_TOLERANCE = 1e-12


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    num_tables: int = 6,
    num_tuning_queries: int = 100,
    max_tile_values: int = 2**22,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top `k` vectors per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. The score is the double-precision inner product,
    with ties broken by the smaller id. A query never matches its own id. Every vector is indexed in up
    to `num_tables` hash tables, or more if needed to reach `recall`, measured against an exact search
    on `num_tuning_queries` queries. Queries with fewer than `k` candidates fall back to exact search.
    The fraction of all pairs scored and the number of fallback queries are logged.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or
    non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. The result is empty if either input is, and other columns are
    ignored. Each task holds about `max_tile_values` vector components from each input.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    spark = queries.sparkSession
    vectors = _clean_vectors(vectors)
    queries, query_metrics = Scratch(spark).keep_measured(
        _clean_vectors(queries), queries=F.count("*")
    )
    # Only the first k of a set of identical vectors can be returned. Keep one more in case the query is among them.
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    vectors = materialize(
        vectors.withColumn("place", row_number)
        .filter(col("place") <= k + 1)
        .drop("place")
    )

    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    num_vectors, radius, max_length = vectors.agg(
        F.count("*"), sqrt(F.max(squared_norm)), F.max(size("embedding"))
    ).first()
    dimensions = max(
        max_length or 1, queries.agg(F.max(size("embedding"))).first()[0] or 1
    )
    index = _LshIndex(
        vectors,
        num_vectors,
        _SphereTransform(dimensions, radius or 1.0),
        k,
        max(max_tile_values // dimensions, 1),
    )

    hash_tables = index.tuning_sample(queries, num_tuning_queries).cheapest_tables(
        num_tables, recall, seed
    )
    pair_counter = spark.sparkContext.accumulator(0)
    matches = materialize(index.search(queries, hash_tables, pair_counter))
    complete_ids = matches.filter(col("rank") == k).select(
        col("query_id").alias("vec_id")
    )
    fallback_queries, fallback_metrics = Scratch(spark).keep_measured(
        queries.join(complete_ids, "vec_id", "left_anti"), queries=F.count("*")
    )
    stats = (
        len(hash_tables.mixers),
        hash_tables.probe_count,
        pair_counter.value / max(query_metrics["queries"] * num_vectors, 1),
        fallback_metrics["queries"],
    )
    log.info(
        "%d tables with %d probes each scored %.4f of all pairs and left %d queries to an exact search",
        *stats,
    )
    if not fallback_metrics["queries"]:
        return matches
    complete_matches = matches.join(
        complete_ids.toDF("query_id"), "query_id", "left_semi"
    )
    return complete_matches.union(
        index.search(fallback_queries, HashTables.exhaustive(dimensions + 1))
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    valid_df = df.filter(
        col("vec_id").isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(embedding).alias("embedding")
    )


@dataclass(frozen=True)
class _SphereTransform:
    dimensions: int
    radius: float

    def matrix(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        lengths = pc.list_value_length(rows["embedding"]).to_numpy()
        matrix = np.zeros((len(rows), self.dimensions))
        matrix[np.arange(self.dimensions) < lengths[:, None]] = pc.list_flatten(
            rows["embedding"]
        ).to_numpy()
        return matrix

    def points(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        scaled = self.matrix(rows) / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def query_points(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        matrix = self.matrix(rows)
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        return np.pad(
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True), ((0, 0), (0, 1))
        )


@dataclass(frozen=True)
class _LshIndex:
    vectors: DataFrame
    total: int
    sphere: _SphereTransform
    k: int
    max_tile_side: int

    def tuning_sample(self, queries: DataFrame, sample_size: int) -> TuningSample:
        def sample_rows(df: DataFrame, count: int) -> DataFrame:
            return df.orderBy(xxhash64("vec_id"), "vec_id").limit(count)

        query_sample = materialize(sample_rows(queries, sample_size))
        ground_truth = materialize(
            self.search(query_sample, HashTables.exhaustive(self.sphere.dimensions + 1))
        )
        neighbours = self.vectors.join(broadcast(ground_truth), "vec_id").toArrow()
        query_sample = query_sample.toArrow().sort_by("vec_id")
        background = sample_rows(self.vectors, _BACKGROUND_ROWS).toArrow()
        query_idx = np.searchsorted(
            query_sample["vec_id"].to_numpy(), neighbours["query_id"].to_numpy()
        )
        points = self.sphere.points
        query_points = self.sphere.query_points
        return TuningSample(
            query_points(query_sample),
            points(neighbours),
            query_idx,
            points(background),
            self.total,
        )

    def search(
        self,
        queries: DataFrame,
        hash_tables: HashTables,
        pair_counter: Accumulator | None = None,
    ) -> DataFrame:
        sphere = self.sphere
        k = self.k
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            math.ceil(2 * self.total / self.max_tile_side),
            math.ceil(2 * parallelism / len(hash_tables.mixers)),
        )

        def build_entries(df: DataFrame, is_probe: bool) -> DataFrame:
            def hash_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    if not is_probe:
                        yield _route_to_shards(
                            batch,
                            hash_tables.buckets(sphere.points(batch))[..., None],
                            num_shards,
                        )
                        continue
                    for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                        chunk = batch.slice(start, _QUERY_BATCH_SIZE)
                        yield _route_to_shards(
                            chunk,
                            hash_tables.probes(sphere.query_points(chunk)),
                            num_shards,
                        )

            schema = f"{df.schema.toDDL()}, bucket long, keys array<long>, earlier array<long>"
            return map_batches(df, hash_batches, schema).withColumn(
                "probe", lit(is_probe)
            )

        entries = build_entries(self.vectors, False).union(build_entries(queries, True))
        tiled = assign_tiles(entries, col("vec_id"), self.max_tile_side)
        matches = map_groups(
            tiled,
            "tile",
            lambda tile: _Tile(tile, sphere, k).best(pair_counter),
            _MATCHES_SCHEMA,
        )
        # A pair found in multiple hash tables has the same score in each, so its duplicates share a rank.
        rank = dense_rank().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return (
            matches.select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(col("rank") <= k)
            .distinct()
        )


def _route_to_shards(
    batch: pa.RecordBatch, keys: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Replicate each row to every (table, shard) that owns any of its `keys`, attaching that shard's keys.

    `keys` has shape (rows, tables, probes). The `earlier` column holds the row's first few keys in each earlier table.
    """
    slots = np.arange(keys.shape[0] * keys.shape[1]).reshape(*keys.shape[:2], 1)
    routes = (slots * num_shards + ((keys >> 32) % num_shards).astype(np.int64)).ravel()
    order = np.argsort(routes)
    routes, offsets = np.unique(routes[order], return_index=True)
    row_idx, shard_ids = np.divmod(routes, keys.shape[1] * num_shards)
    key_lists = pa.ListArray.from_arrays(
        np.append(offsets, keys.size).astype(np.int32),
        keys.ravel()[order].view(np.int64),
    )
    top_keys = keys[..., :_EARLIER_PROBES].view(np.int64)
    earlier_keys = [
        top_keys[:, :table].reshape(len(keys), table * top_keys.shape[2])
        for table in range(keys.shape[1])
    ]
    earlier_lists = [
        pa.ListArray.from_arrays(np.arange(len(keys) + 1) * part.shape[1], part.ravel())
        for part in earlier_keys
    ]
    routed = (
        batch.take(row_idx)
        .append_column("bucket", pa.array(shard_ids))
        .append_column("keys", key_lists)
    )
    return routed.append_column(
        "earlier",
        pa.concat_arrays(earlier_lists).take(
            shard_ids // num_shards * len(keys) + row_idx
        ),
    )


class _Tile:
    """A subset of one shard's queries and vectors. Each query is scored against the vectors in the buckets it probes."""

    def __init__(self, entries: pa.Table, sphere: _SphereTransform, k: int):
        self.k = k
        self.probes = entries.filter(pc.field("probe"))
        self.rows = entries.filter(~pc.field("probe"))
        self.queries, self.vectors = sphere.matrix(self.probes), sphere.matrix(
            self.rows
        )
        self.query_ids, self.vec_ids = (
            self.probes["vec_id"].to_numpy(),
            self.rows["vec_id"].to_numpy(),
        )
        self.margins = (
            _ROUNDING_TOLERANCE * sphere.radius * np.linalg.norm(self.queries, axis=1)
        )
        self.bars = np.full(len(self.queries), -np.inf)
        self.highs = np.full((len(self.queries), k + 1), -np.inf)

    def best(self, pair_counter: Accumulator | None) -> pa.Table:
        top_k = (np.empty(0, int), np.empty(0, int), np.empty(0))
        candidates = []
        num_candidates = 0
        for block_query_idx, vector_idx in self._blocks():
            block_vectors, batch_size = self.vectors[vector_idx].T, max(
                _SCORE_BATCH_SIZE // len(vector_idx), 1
            )
            for query_idx in (
                block_query_idx[start : start + batch_size]
                for start in range(0, len(block_query_idx), batch_size)
            ):
                scores = self.queries[query_idx] @ block_vectors
                if pair_counter is not None:
                    pair_counter.add(scores.size)
                self._raise_bars(query_idx, scores)
                hits = np.flatnonzero(scores >= self._floors(query_idx)[:, None])
                candidates.append(
                    (
                        query_idx[hits // len(vector_idx)],
                        vector_idx[hits % len(vector_idx)],
                        scores.take(hits),
                    )
                )
                num_candidates += len(hits)
                if num_candidates > max(
                    4 * self.k * len(self.queries), _SCORE_BATCH_SIZE
                ):
                    top_k = self._rerank(top_k, candidates)
                    candidates = []
                    num_candidates = 0
        query_idx, vector_idx, scores = (
            self._rerank(top_k, candidates) if candidates else top_k
        )
        return pa.table(
            {
                "query_id": self.query_ids[query_idx],
                "vec_id": self.vec_ids[vector_idx],
                "score": scores,
            }
        )

    def _raise_bars(self, query_idx: np.ndarray, scores: np.ndarray) -> None:
        """Raise each query's pruning threshold to a score reached by `k` + 1 vectors, allowing for one self-match.

        Long rows are reduced to the maxima of a few strided groups, which give nearly as tight a threshold as all scores.
        """
        num_groups = 4 * (self.k + 1)
        if (group_size := scores.shape[1] // num_groups) > 1:
            scores = (
                scores[:, : group_size * num_groups]
                .reshape(len(query_idx), group_size, num_groups)
                .max(axis=1)
            )
        top_scores = np.partition(
            np.hstack([self.highs[query_idx], scores]), -self.k - 1
        )[:, -self.k - 1 :]
        self.highs[query_idx], self.bars[query_idx] = top_scores, np.maximum(
            self.bars[query_idx], top_scores[:, 0]
        )

    def _floors(self, query_idx: np.ndarray) -> np.ndarray:
        return self.bars[query_idx] - self.margins[query_idx]

    def _blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (query indices, vector indices) blocks to score in this tile.

        A large group of vectors with the same buckets in earlier tables gets its own block, which excludes queries
        known to have collided with it there. The rest of a bucket shares one block, since small matrix products are slow.
        """
        if not (len(self.rows) and len(self.probes)):
            return
        earlier_buckets = (
            pc.list_flatten(self.rows["earlier"]).to_numpy().reshape(len(self.rows), -1)
        )
        earlier_probes = pc.list_flatten(self.probes["earlier"]).to_numpy()
        earlier_probes = earlier_probes.reshape(
            len(self.probes), earlier_buckets.shape[1], -1 if earlier_probes.size else 0
        )
        for query_idx, vector_idx in self._buckets():
            signatures = earlier_buckets[vector_idx] @ (
                2 * np.arange(earlier_buckets.shape[1]) + 1
            )
            _, group_ids, group_sizes = np.unique(
                signatures, return_inverse=True, return_counts=True
            )
            is_large, probed_keys = (
                group_sizes >= min(_BLOCK_VECTORS, len(vector_idx) / 3),
                earlier_probes[query_idx],
            )
            for group in (
                vector_idx[group_ids == group_id]
                for group_id in np.flatnonzero(is_large)
            ):
                yield query_idx[
                    ~(probed_keys == earlier_buckets[group[0], :, None]).any(
                        axis=(1, 2)
                    )
                ], group
            if not is_large.all():
                yield query_idx, vector_idx[~is_large[group_ids]]

    def _buckets(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, vector indices) for each non-empty bucket that is probed."""
        query_keys, vector_keys = (
            pc.list_flatten(side["keys"]).to_numpy()
            for side in (self.probes, self.rows)
        )
        query_idx = pc.list_parent_indices(self.probes["keys"]).to_numpy()[
            np.argsort(query_keys)
        ]
        vector_idx = np.argsort(vector_keys)
        query_keys, vector_keys, common_keys = (
            np.sort(query_keys),
            vector_keys[vector_idx],
            np.intersect1d(query_keys, vector_keys),
        )
        bounds = [
            keys.searchsorted(common_keys, side).tolist()
            for keys in (query_keys, vector_keys)
            for side in ("left", "right")
        ]
        for query_start, query_stop, vector_start, vector_stop in zip(*bounds):
            yield query_idx[query_start:query_stop], vector_idx[
                vector_start:vector_stop
            ]

    def _rerank(
        self, top_k: tuple, candidates: list[tuple]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rescore the candidates, summing in dimension order, and merge them into each query's running top `k`."""
        query_idx, vector_idx, approx_scores = map(np.concatenate, zip(*candidates))
        is_eligible = (approx_scores >= self._floors(query_idx)) & (
            self.query_ids[query_idx] != self.vec_ids[vector_idx]
        )
        query_idx = query_idx[is_eligible]
        vector_idx = vector_idx[is_eligible]
        scores = np.zeros(len(query_idx))
        for left, right in zip(self.queries.T, self.vectors.T):
            scores += left.take(query_idx) * right.take(vector_idx)
        query_idx, vector_idx, scores = map(
            np.concatenate, zip(top_k, (query_idx, vector_idx, scores))
        )
        order = np.lexsort((self.vec_ids[vector_idx], -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_idx = order[ranks == self.k - 1]
        top_idx = order[ranks < self.k]
        self.bars[query_idx[kth_idx]] = np.maximum(
            self.bars[query_idx[kth_idx]], scores[kth_idx]
        )
        return query_idx[top_idx], vector_idx[top_idx], scores[top_idx]
