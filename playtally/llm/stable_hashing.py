"""Locality-sensitive hashing with Gaussian projections (Datar et al., 2004) and multi-probe lookup (Lv et al., 2007)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import count, product
from typing import NamedTuple

import numpy as np

MAX_PROBES = 512

_MIN_TABLES = 2
_HASH_COUNTS = (2, 4, 6, 8, 11, 14, 18)
# Slot widths, as multiples of the typical distance to a neighbour.
_WIDTHS = (0.75, 1.5, 3.0)
# Shuffling and looking up one probe takes about as long as scoring this many candidates.
_PROBE_COST = 30


@dataclass(frozen=True)
class HashTables:
    """LSH tables. Each table quantises a point's projections into slots and combines them into one bucket key."""

    directions: np.ndarray
    offsets: np.ndarray
    mixers: np.ndarray
    probe_count: int = MAX_PROBES

    @classmethod
    def draw(
        cls, num_tables: int, hashes: int, dimensions: int, width: float, seed: int
    ) -> "HashTables":
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((num_tables, hashes, dimensions)) / width
        offsets = rng.random((num_tables, hashes))
        return cls(
            directions,
            offsets,
            rng.integers(2**64, size=(num_tables, hashes), dtype=np.uint64),
        )

    @classmethod
    def exhaustive(cls, dimensions: int) -> "HashTables":
        """Create one table with a single bucket, so every query is compared with every point."""
        return cls.draw(1, 0, dimensions, 1.0, 0)

    def first(self, num_tables: int, probe_count: int) -> "HashTables":
        return HashTables(
            self.directions[:num_tables],
            self.offsets[:num_tables],
            self.mixers[:num_tables],
            probe_count,
        )

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket key of each point in each table."""
        return self._mixed(self._positions(points))

    def probes(self, points: np.ndarray) -> np.ndarray:
        """Return each point's probe sequence per table: its own bucket, then the most promising adjacent buckets.

        The probability that a neighbour lies across a slot boundary decreases with the squared distance to
        that boundary, so perturbed buckets are ranked by the sum of those squared distances.
        """
        positions = self._positions(points)
        margins = np.concatenate([positions % 1, 1 - positions % 1], axis=-1)
        boundary_order = np.argsort(margins, axis=-1)
        key_deltas = np.broadcast_to(
            np.concatenate([-self.mixers, self.mixers], axis=-1), margins.shape
        )
        perturbations = _perturbations(self.mixers.shape[1]).T
        scores = np.take_along_axis(margins, boundary_order, -1) ** 2 @ perturbations
        key_offsets = np.take_along_axis(
            key_deltas, boundary_order, -1
        ) @ perturbations.astype(np.uint64)
        top_indices = np.argsort(scores, axis=-1)[..., : self.probe_count]
        return self._mixed(positions)[..., None] + np.take_along_axis(
            key_offsets, top_indices, -1
        )

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, (1, 2)) + self.offsets

    def _mixed(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64).view(np.uint64) * self.mixers).sum(
            axis=-1, dtype=np.uint64
        )


class _TuningTrial(NamedTuple):
    cost: float
    tables: HashTables


@dataclass(frozen=True)
class TuningSample:
    """Sample queries and their ground-truth neighbours, used to tune the LSH parameters.

    `owners` holds the query index of each neighbour, and `background` is a sample of all `total` points.
    """

    queries: np.ndarray
    neighbours: np.ndarray
    owners: np.ndarray
    background: np.ndarray
    total: int

    def cheapest_tables(self, num_tables: int, recall: float, seed: int) -> HashTables:
        """Return the lowest-cost configuration that reaches `recall` on this sample with up to `num_tables` tables.

        If no configuration reaches it, retry with more tables and wider slots until one does.
        """
        distances = np.linalg.norm(self.queries[self.owners] - self.neighbours, axis=1)
        typical_distance = (
            max(np.quantile(distances, 0.75), 1e-3) if len(distances) else 1.0
        )
        for attempt in count():
            param_grid = product(
                _HASH_COUNTS, np.multiply(_WIDTHS, typical_distance * 4**attempt)
            )
            configs = (
                HashTables.draw(
                    num_tables + 2 * attempt, n, self.queries.shape[1], w, seed
                )
                for n, w in param_grid
            )
            if trials := [
                trial for config in configs for trial in self._trials(config, recall)
            ]:
                return min(trials, key=lambda trial: trial.cost).tables

    def _trials(self, config: HashTables, recall: float) -> Iterator[_TuningTrial]:
        """Yield a trial for each table count that can reach `recall`, using the minimum number of probes."""
        probes = config.probes(self.queries)
        sorted_buckets = np.sort(config.buckets(self.background), axis=0)
        hits = probes[self.owners] == config.buckets(self.neighbours)[..., None]
        min_probes = np.minimum.accumulate(
            np.where(hits.any(axis=2), hits.argmax(axis=2) + 1, MAX_PROBES + 1), axis=1
        )
        for num_tables in range(min(_MIN_TABLES, probes.shape[1]), probes.shape[1] + 1):
            num_probes = (
                int(
                    np.quantile(
                        min_probes[:, num_tables - 1], recall, method="inverted_cdf"
                    )
                )
                if len(min_probes)
                else 1
            )
            if num_probes <= MAX_PROBES:
                lookups = [
                    (sorted_buckets[:, table], probes[:, table, :num_probes])
                    for table in range(num_tables)
                ]
                collisions = sum(
                    (
                        keys.searchsorted(probe_keys, "right")
                        - keys.searchsorted(probe_keys)
                    ).sum()
                    for keys, probe_keys in lookups
                )
                scale = self.total / max(len(self.background), 1)
                yield _TuningTrial(
                    _PROBE_COST * len(probes) * num_tables * num_probes
                    + collisions * scale,
                    config.first(num_tables, num_probes),
                )


@cache
def _perturbations(hashes: int) -> np.ndarray:
    """Return an indicator matrix of up to MAX_PROBES best perturbation sets, with boundaries indexed nearest first.

    The expected distance to boundary j of 2m is (j + 1) / (2m + 1) slot widths. Boundaries j and 2m - 1 - j
    are opposite sides of the same slot, so no valid set contains both.
    """
    num_boundaries = 2 * hashes
    selected = [()]
    heap = [(1, (0,))] if hashes else []
    while heap and len(selected) < MAX_PROBES:
        _, perturbation = heapq.heappop(heap)
        is_valid = num_boundaries - 1 - perturbation[-1] not in perturbation
        if is_valid:
            selected.append(perturbation)
        if (next_boundary := perturbation[-1] + 1) < num_boundaries:
            for prefix in [perturbation[:-1], perturbation][: 1 + is_valid]:
                heapq.heappush(
                    heap,
                    (
                        sum((j + 1) ** 2 for j in (*prefix, next_boundary)),
                        (*prefix, next_boundary),
                    ),
                )
    indicators = np.zeros((len(selected), num_boundaries))
    for row, perturbation in zip(indicators, selected):
        row[list(perturbation)] = 1
    return indicators
