"""Link 64-bit fingerprints within a given Hamming distance, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of -1 or more. If the thresholds sum to
d - m + 1, two fingerprints within Hamming distance d are within the threshold in at least one partition
(Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Thresholds are chosen per fingerprint to
minimise the expected number of candidates, which avoids probing partitions in which its value is common.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from playtally.llm.tasks import map_batches, map_groups, range_pairs
from playtally.llm.tiles import assign_tiles

BITS = 64

# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 200
_HISTOGRAM_BITS = 16
_ROWS_PER_GROUP = 100_000


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_tile_side: int = 2048
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be materialized and have distinct `fingerprint` values. Each task returns a spanning
    forest of the pairs it verifies, so a dense cluster yields about as many edges as it has members.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    spark = fingerprints.sparkSession
    total, correlations = _bit_correlations(fingerprints)
    partitions = partition_bits(correlations, _partition_count(total, max_distance))
    broadcast_plan = spark.sparkContext.broadcast(
        ProbePlan.estimate(fingerprints, partitions, total, max_distance)
    )

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from broadcast_plan.value.entries(_fingerprints_to_numpy(batch))

    entries_df = map_batches(
        fingerprints,
        generate_entries,
        "partition int, key long, probe boolean, fingerprint long",
    )
    entries_df = entries_df.select(
        xxhash64("partition", "key").alias("bucket"), "probe", "fingerprint"
    )
    # Most tiles hold only a few rows, so verify them in groups.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_groups = max(
        8 * shuffle_partitions, 2 * len(partitions) * total // _ROWS_PER_GROUP
    )
    tiled_df = assign_tiles(entries_df, col("fingerprint"), max_tile_side).drop(
        "bucket"
    )
    tiled_df = tiled_df.withColumn("group", pmod("tile", lit(n_groups)))
    return map_groups(
        tiled_df,
        "group",
        lambda tiles: _verify_candidates(tiles, max_distance),
        "node long, other long",
    )


def partition_bits(correlations: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Greedily group the most correlated bits into `n_partitions` partitions of nearly equal width."""
    affinity = np.abs(correlations) - np.diag(np.abs(correlations.diagonal()))
    unassigned, partitions = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, n_partitions)):
        partition = []
        while len(partition) < width:
            scores = affinity[np.ix_(unassigned, partition or unassigned)].sum(axis=1)
            partition.append(unassigned.pop(int(scores.argmax())))
        partitions.append(partition)
    return partitions


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Find the minimum-cost valid threshold for each partition and fingerprint by dynamic programming.

    costs[p][i, t + 1] is the cost of threshold t in partition p for fingerprint i, for t from -1 to d.
    For each fingerprint, the values t + 1 must sum to d + 1 across partitions.
    """
    n_rows, n_levels = costs[0].shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[:, budget::-1] + cost[:, : budget + 1]
            for budget in range(n_levels)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    remaining = np.full(n_rows, n_levels - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(n_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and the statistics used to estimate probe costs.

    For each block of up to 16 bits, `shares` holds the fraction of fingerprints at each distance from each value.
    """

    partitions: list[list[int]]
    shares: dict[tuple[int, ...], np.ndarray]
    total: int
    max_distance: int

    @classmethod
    def estimate(
        cls,
        fingerprints: DataFrame,
        partitions: list[list[int]],
        total: int,
        distance: int,
    ) -> "ProbePlan":
        blocks = [block for partition in partitions for block in _blocks(partition)]

        def compute_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, block in enumerate(blocks):
                    values, counts = np.unique(
                        _gather_bits(_fingerprints_to_numpy(batch), block),
                        return_counts=True,
                    )
                    yield pa.record_batch(
                        {
                            "cell": values.view(np.int64)
                            + (block_id << _HISTOGRAM_BITS),
                            "n": counts,
                        }
                    )

        cells = (
            map_batches(fingerprints, compute_histograms, "cell long, n long")
            .groupBy("cell")
            .sum("n")
            .toArrow()
        )
        shares = np.zeros(len(blocks) << _HISTOGRAM_BITS, np.float32)
        shares[cells[0].to_numpy()] = cells[1].to_numpy() / max(total, 1)
        by_block = zip(blocks, shares.reshape(len(blocks), -1))
        distance_shares = {
            block: _counts_by_distance(share[: 2 ** len(block)], distance)
            for block, share in by_block
        }
        return cls(partitions, distance_shares, total, distance)

    def costs(self, values: np.ndarray, partition: list[int]) -> np.ndarray:
        """Return the expected candidate count plus probe cost per threshold, assuming independent blocks."""
        distances = range(self.max_distance + 1)
        pmf, *block_pmfs = [
            self.shares[block][_gather_bits(values, block)]
            for block in _blocks(partition)
        ]
        for block_pmf in block_pmfs:
            pmf = np.stack(
                [
                    (pmf[:, d::-1] * block_pmf[:, : d + 1]).sum(axis=1)
                    for d in distances
                ],
                axis=1,
            )
        probe_counts = np.array(
            [math.comb(len(partition), d) for d in distances], float
        )
        return np.pad(
            np.cumsum(self.total * pmf + _PROBE_COST * probe_counts, axis=1),
            ((0, 0), (1, 0)),
        )

    def entries(self, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield an index entry per fingerprint and partition, and a probe entry for every key to look up."""

        def make_batch(
            partition_id: int,
            keys: np.ndarray,
            is_probe: bool,
            fingerprints: np.ndarray,
        ) -> pa.RecordBatch:
            columns = {
                "partition": np.full(len(keys), partition_id, np.int32),
                "key": keys.view(np.int64),
            }
            return pa.record_batch(
                columns
                | {
                    "probe": np.full(len(keys), is_probe),
                    "fingerprint": fingerprints.view(np.int64),
                }
            )

        thresholds = allocate_thresholds(
            [self.costs(values, partition) for partition in self.partitions]
        )
        for partition_id, (partition, threshold) in enumerate(
            zip(self.partitions, thresholds)
        ):
            keys = _gather_bits(values, partition)
            yield make_batch(partition_id, keys, False, values)
            for distance in range(min(threshold.max(), len(partition)) + 1):
                masks = _flip_masks(len(partition), distance)
                for row_idx, mask_idx in range_pairs(
                    np.zeros_like(threshold), (threshold >= distance) * len(masks)
                ):
                    yield make_batch(
                        partition_id,
                        keys[row_idx] ^ masks[mask_idx],
                        True,
                        values[row_idx],
                    )


def _fingerprints_to_numpy(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _gather_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(((values >> bit) & 1) << position for position, bit in enumerate(bits))


def _blocks(partition: list[int]) -> list[tuple[int, ...]]:
    return [
        tuple(block.tolist())
        for block in np.array_split(
            partition, math.ceil(len(partition) / _HISTOGRAM_BITS)
        )
    ]


@cache
def _flip_masks(width: int, distance: int) -> np.ndarray:
    return np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in combinations(range(width), distance)
        ],
        np.uint64,
    )


def _counts_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """For each value, return the histogram mass at each Hamming distance from 0 to `max_distance`."""
    counts = np.pad(histogram[:, None], ((0, 0), (0, max_distance)))
    values = np.arange(len(histogram))
    for bit in range(len(histogram).bit_length() - 1):
        counts[:, 1:] += counts[values ^ (1 << bit), :-1]
    return counts


def _partition_count(total: int, max_distance: int) -> int:
    """Choose the number of bit partitions with the lowest estimated cost.

    Larger tables favour fewer, wider partitions, which need more probes but have smaller buckets.
    """

    def estimate_cost(n_partitions: int) -> float:
        levels = map(len, np.array_split(range(max_distance + 1), n_partitions))
        n_probes = sum(
            math.comb(BITS // n_partitions, distance)
            for level in levels
            for distance in range(level)
        )
        return (n_partitions + n_probes) * _PROBE_COST + total * n_probes / 2 ** (
            BITS / n_partitions
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def _bit_correlations(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of fingerprints and the correlation matrix of their bits."""

    def sum_bit_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = (
                _fingerprints_to_numpy(batch)[:, None]
                >> np.arange(BITS, dtype=np.uint64)
            ) & 1
            bits = np.pad(bits.astype(float), ((0, 0), (0, 1)), constant_values=1)
            sums += bits.T @ bits
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "n": sums.ravel()[cells]})

    cells = (
        map_batches(fingerprints, sum_bit_products, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    sums = np.bincount(
        cells[0].to_numpy(), cells[1].to_numpy(), (BITS + 1) ** 2
    ).reshape(BITS + 1, -1)
    total = int(sums[BITS, BITS])
    means = sums[BITS, :BITS] / max(total, 1)
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    return total, (
        sums[:BITS, :BITS] / max(total, 1) - np.outer(means, means)
    ) / np.outer(stddevs, stddevs)


def _verify_candidates(tiles: pa.Table, max_distance: int) -> pa.Table:
    """Compare probes with indexed rows in each tile and return a spanning forest of pairs within `max_distance`."""
    nodes, node_ids = np.unique(_fingerprints_to_numpy(tiles), return_inverse=True)
    tile_ids = tiles["tile"].to_numpy()
    is_probe = tiles["probe"].to_numpy()
    indexed_rows, probe_rows = np.flatnonzero(~is_probe), np.flatnonzero(is_probe)
    indexed_rows = indexed_rows[np.argsort(tile_ids[indexed_rows])]
    starts, stops = (
        np.searchsorted(tile_ids[indexed_rows], tile_ids[probe_rows], side)
        for side in ("left", "right")
    )

    roots = np.arange(len(nodes))
    for probe_idx, candidate_idx in range_pairs(starts, stops - starts):
        left = node_ids[probe_rows[probe_idx]]
        right = node_ids[indexed_rows[candidate_idx]]
        is_match = np.bitwise_count(nodes[left] ^ nodes[right]) <= max_distance
        roots = _union_pairs(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(nodes))
    return pa.table(
        {
            "node": nodes[has_parent].view(np.int64),
            "other": nodes[roots[has_parent]].view(np.int64),
        }
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge all pairs with vectorised union-find, attaching larger root ids to smaller ones and compressing paths."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
