import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import hamming
from playtally.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from playtally.operators.graphs import connected_components
from playtally.workspace import materialize
from tests.llm import corpus
from tests.support import to_multiset, get_final_plan, table


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: list[int], max_distance: int
) -> list[int]:
    """Label each fingerprint with the smallest list index in its connected component."""
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1),
        labels,
    ):
        labels = next_labels
    return labels.tolist()


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("aAbÉé \t\n\x0b\x0c\r\x1c 😀", max_size=30))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


def test_bit_counters_do_not_overflow_on_long_text():
    text = "one two three " * 30_000
    assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = [
        np.pad(
            np.random.default_rng(seed).random((50, 4)).cumsum(axis=1), ((0, 0), (1, 0))
        )
        for seed in range(3)
    ]
    thresholds = hamming.allocate_thresholds(costs)
    candidates = [
        candidate
        for candidate in product(range(-1, 4), repeat=3)
        if sum(candidate) == 3 - 3 + 1
    ]
    for row, actual in enumerate(thresholds.T):
        expected = min(
            candidates,
            key=lambda candidate: sum(
                cost[row, t + 1] for cost, t in zip(costs, candidate)
            ),
        )
        assert tuple(actual) == expected
    assert (thresholds == -1).any()


def test_correlated_bits_share_a_partition():
    bit_groups = np.arange(64) % 4
    partitions = hamming.partition_bits(
        (bit_groups[:, None] == bit_groups) * 0.6 + 0.01, 4
    )
    assert sorted(map(sorted, partitions)) == [
        list(range(group, 64, 4)) for group in range(4)
    ]


@pytest.mark.parametrize("partitions, distance", [(4, 3), (2, 3), (1, 0), (3, 4)])
def test_spanning_edges_match_brute_force_components_with_tiled_buckets(
    spark, monkeypatch, partitions, distance
):
    monkeypatch.setattr(hamming, "_partition_count", lambda *_: partitions)
    rng, fingerprints = random.Random(1), [0]
    for _ in range(1200):
        base = (
            rng.choice(fingerprints)
            if rng.random() < 0.8
            else rng.getrandbits(32) << 16
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints = sorted({value - (value >> 63 << 64) for value in fingerprints})

    edges = hamming.find_spanning_edges(
        table(spark, "fingerprint long", zip(fingerprints)), distance, max_tile_side=16
    )
    components = corpus.values(connected_components(edges), "component", "node")
    assert [components.get(value, value) for value in fingerprints] == [
        fingerprints[i] for i in reference_connected_components(fingerprints, distance)
    ]


def test_probes_skip_hot_key_and_dense_cluster_yields_few_edges(spark):
    fingerprints = [i << 16 for i in range(2048)]
    df = table(spark, "fingerprint long", zip(fingerprints))
    plan = hamming.ProbePlan.estimate(
        df, [list(range(start, start + 16)) for start in range(0, 64, 16)], 10**7, 3
    )
    plan = hamming.ProbePlan(
        plan.partitions,
        {bits: 5000 * selectivity for bits, selectivity in plan.shares.items()},
        10**7,
        3,
    )
    costs = [
        plan.costs(np.array(fingerprints, np.uint64), partition)
        for partition in plan.partitions
    ]
    assert hamming.allocate_thresholds(costs)[:, 0].tolist() == [-1, 3, -1, -1]
    num_matching_pairs = 2048 * (11 + 55 + 165) // 2
    assert hamming.find_spanning_edges(df, 3).count() < num_matching_pairs // 4


def test_groups_exact_and_near_duplicates_and_keeps_lowest_id(spark):
    rng = random.Random(2)
    originals = [corpus.prose(rng, 600) for _ in range(10)]
    texts = (
        originals
        + [text.upper() for text in originals]
        + [f"{text} postscript" for text in originals]
    )
    expected = reference_connected_components(
        [reference_fingerprint(text) for text in texts], 3
    )
    assert 10 <= len(set(expected)) < 15

    docs = corpus.create_numbered_documents(spark, texts)
    assert corpus.values(near_duplicate_groups(docs), "component_id") == dict(
        enumerate(expected)
    )
    assert to_multiset(
        drop_near_duplicates(docs).select("doc_id", "text")
    ) == to_multiset((i, texts[i]) for i in set(expected))


def test_deduplication_shuffles_text_once(spark, configured):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(
        drop_near_duplicates(
            materialize(
                corpus.create_numbered_documents(spark, ["a b c", "a b c", "d e f"])
            )
        )
    )
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


def test_deduplication_avoids_text_shuffle_when_duplicate_keys_are_broadcast(spark):
    deduplicated = drop_near_duplicates(
        materialize(
            corpus.create_numbered_documents(spark, ["a b c", "a b c", "d e f"])
        )
    )
    assert "hashpartitioning" not in get_final_plan(deduplicated)
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset([(0,), (2,)])


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_deduplicates_identical_rows_with_or_without_broadcast(
    spark, configured, threshold
):
    configured({"spark.sql.autoBroadcastJoinThreshold": threshold})
    retained_rows = [(1, "a b c"), (None, "d e f"), (4, None)]
    duplicate_rows = [(2, "a b c"), (None, "a b c"), (5, "")]
    docs = table(
        spark,
        "doc_id long, text string",
        3 * retained_rows + 2 * duplicate_rows + [(3, "g h i")],
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        [*retained_rows, (3, "g h i")]
    )


def test_handles_edge_case_rows(spark):
    rows = corpus.make_edge_case_rows()
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    groups = near_duplicate_groups(docs).select("doc_id", "component_id")
    blank_text_group = [(1, 1), (2, 1), (3, 1), (None, 1)]
    assert to_multiset(groups) == to_multiset(
        [*blank_text_group, (4, 4), (5, 5), (5, 5), (5, 5), (None, None), (-7, -7)]
    )

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        rows[i][:2] for i in (0, 3, 4, 6, 7, 9)
    )
    corpus.assert_preserves_conflicting_columns(deduplicated)
