import logging
import math
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from playtally.llm.neighbours import (
    _route_to_shards,
    _SphereTransform,
    _Tile,
    nearest_neighbours,
)
from playtally.llm.stable_hashing import HashTables, TuningSample
from tests.llm import corpus
from tests.support import to_multiset, table

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def find_exact_neighbours(
    vectors: np.ndarray, query_ids: range, k: int
) -> set[tuple[int, int]]:
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    return {
        (query_id, int(vec_id))
        for query_id, row in zip(query_ids, scores)
        for vec_id in np.argsort(-row, kind="stable")[:k]
    }


def make_clustered_vectors(count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.standard_normal((count // 50, 24)).repeat(
        50, axis=0
    ) + 0.25 * rng.standard_normal((count, 24))


def test_probes_start_at_query_bucket_are_distinct_and_have_decreasing_hit_rates():
    tables = HashTables.draw(40, 6, 8, 2.0, seed=1)
    rng = np.random.default_rng(1)
    points = rng.standard_normal((300, 8))
    probes = tables.probes(points)
    assert (probes[..., 0] == tables.buckets(points)).all()
    assert len(set(probes[0, 0])) == probes.shape[-1]
    hit_rates = (
        probes
        == tables.buckets(points + 0.2 * rng.standard_normal(points.shape))[..., None]
    ).mean(axis=(0, 1))
    assert hit_rates[0] > hit_rates[1] > hit_rates[3] > hit_rates[10] > hit_rates[100]


def test_tuned_tables_scan_small_fraction_of_clustered_vectors():
    points = make_clustered_vectors(4000, 2)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    query_ids = range(0, 4000, 40)
    pair_query_ids, neighbour_ids = np.array(
        sorted(find_exact_neighbours(points, query_ids, 20))
    ).T
    tables = TuningSample(
        points[query_ids], points[neighbour_ids], pair_query_ids // 40, points, 4000
    ).cheapest_tables(6, 0.95, seed=0)
    is_candidate = np.isin(tables.buckets(points), tables.probes(points[:1])).any(
        axis=1
    )
    assert is_candidate.mean() < 0.15


@pytest.mark.parametrize("max_tile_values", [2**22, 24 * 150])
def test_recall_against_brute_force_with_varying_norms_and_skewed_bucket(
    spark, caplog, max_tile_values
):
    caplog.set_level(logging.INFO, "playtally.llm.neighbours")
    rng = np.random.default_rng(3)
    vectors = make_clustered_vectors(3000, 3) * rng.uniform(0.5, 1.5, (3000, 1))
    vectors[2000:] = vectors[0] + 1e-3 * rng.standard_normal((1000, 24))
    embeddings = table(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    neighbours = nearest_neighbours(
        embeddings.filter("vec_id % 10 = 0"),
        embeddings,
        max_tile_values=max_tile_values,
    ).collect()

    ground_truth = find_exact_neighbours(vectors, range(0, 3000, 10), 20)
    assert len(neighbours) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.9 * len(ground_truth)
    assert all(
        row.score == np.cumsum(vectors[row.query_id] * vectors[row.vec_id])[-1]
        for row in neighbours
    )
    sorted_neighbours = sorted(
        neighbours, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert [row.rank for row in sorted_neighbours] == [*range(1, 21)] * 300
    assert len({(row.query_id, row.vec_id) for row in neighbours}) == len(neighbours)
    n_tables, _, scored_fraction, _ = caplog.records[-1].args
    assert n_tables > 1 and 0 < scored_fraction < 0.7


def test_tuning_adds_tables_to_reach_target_recall():
    points = np.random.default_rng(5).standard_normal((100, 8))
    neighbours = np.vstack([points[:90] + 1e-3, -points[90:]])
    tables = TuningSample(
        points, neighbours, np.arange(100), points, 100
    ).cheapest_tables(2, 1.0, seed=0)
    assert tables.mixers.size > 0
    assert (
        (tables.probes(points) == tables.buckets(neighbours)[..., None])
        .any(axis=(1, 2))
        .all()
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    embeddings = table(spark, EMBEDDING_SCHEMA, [(i, [1.0, 0.5]) for i in range(100)])
    neighbours = nearest_neighbours(
        embeddings.filter("vec_id in (1, 99)"), embeddings, k=3
    ).drop("score")
    assert to_multiset(neighbours) == to_multiset(
        [(1, 1, 0), (1, 2, 2), (1, 3, 3), (99, 1, 0), (99, 2, 1), (99, 3, 2)]
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [-1.0, -1.0]),
        (3, [5.0, 5.0]),
    ]
    embeddings = table(
        spark,
        EMBEDDING_SCHEMA,
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)],
    )
    embeddings = corpus.with_conflicting_columns(embeddings)
    expected = [
        (1, 1, 2, 3.0),
        (1, 2, 3, -3.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, -3.0),
        (3, 1, 1, -3.0),
        (3, 2, 2, -3.0),
    ]
    assert to_multiset(nearest_neighbours(embeddings, embeddings)) == to_multiset(
        expected
    )


def test_scores_unclustered_vectors_with_few_matrix_products_per_bucket_and_keeps_top_k():
    vectors = np.random.default_rng(7).standard_normal((6000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    batch = pa.record_batch({"vec_id": range(6000), "embedding": vectors.tolist()})
    transform = _SphereTransform(16, 1.0)
    tables = HashTables.draw(2, 8, 17, 3.0, seed=0).first(2, 40)
    queries = batch[:50]
    buckets = tables.buckets(transform.points(batch))
    probes = tables.probes(transform.query_points(queries))
    routed_batches = {
        False: _route_to_shards(batch, buckets[..., None], 1),
        True: _route_to_shards(queries, probes, 1),
    }
    entries = pa.Table.from_batches(
        routed.append_column("probe", pa.repeat(is_probe, len(routed)))
        for is_probe, routed in routed_batches.items()
    )

    actual_pairs = set()
    for table_index in range(2):
        products = []
        tile = _Tile(entries.filter(pc.field("bucket") == table_index), transform, 5)
        actual_pairs |= set(
            to_multiset(
                tile.best(SimpleNamespace(add=products.append)).drop_columns("score")
            )
        )
        assert len(products) <= 4 * len(set(buckets[:, table_index]))
    for query_id, probed_buckets in enumerate(probes):
        candidates = np.flatnonzero(
            np.isin(buckets, probed_buckets).any(axis=1) & (np.arange(6000) != query_id)
        )
        assert {
            (query_id, vec_id)
            for vec_id in candidates[
                np.argsort(-vectors[candidates] @ vectors[query_id])[:5]
            ]
        } <= actual_pairs


def test_routing_does_not_replicate_probe_keys_across_shards():
    keys = np.random.default_rng(8).integers(2**64, size=(10, 6, 512), dtype=np.uint64)
    entries = _route_to_shards(pa.record_batch({"vec_id": range(10)}), keys, 20)
    assert len(pc.list_flatten(entries["keys"])) == keys.size
    assert entries.nbytes < 2 * keys.nbytes
