"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts the n-grams of all texts, and one model is smoothed per label. Each order is stored as a
sorted array of hashes and a cost matrix with one row per hash and one column per label. `model_blocks`
implements the same models for counts that are too large for a single table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct, when

from playtally.llm.letters import Letters, normalise_texts
from playtally.llm.tasks import map_batches, pieces, sanitise_text
from playtally.workspace import materialize

# Four 16-bit symbols are packed into one 64-bit key, with the most recent in the lowest bits.
ORDER = 4
SYMBOL_BITS = 16
UNSEEN_COST = SYMBOL_BITS * np.log(2)

# Multiplicative hashing with an odd constant spreads keys evenly and is collision-free.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def last_symbols(keys, n_symbols: int):
    return keys & ((1 << SYMBOL_BITS * n_symbols) - 1)


def ngram_keys(letters: Letters) -> np.ndarray:
    """Return the key of the n-gram ending at each symbol, zero-padded at the start of each text."""
    keys = letters.symbols.astype(np.uint64)
    keys[1:] |= keys[:-1] << SYMBOL_BITS
    keys[2:] |= keys[:-2] << 2 * SYMBOL_BITS
    for prefix_length in range(1, ORDER):
        positions = letters.starts[:-1] + prefix_length - 1
        positions = positions[positions < len(keys)]
        keys[positions] = last_symbols(keys[positions], prefix_length)
    return keys


class SortedHashes:
    """Distinct 64-bit keys sorted by hash, with a directory mapping each hash prefix to its start offset."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys[np.argsort(keys * _HASH_MULTIPLIER)]
        self._hashes = np.append(self.keys * _HASH_MULTIPLIER, ~np.uint64(0))
        prefix_bits = len(keys).bit_length() + 2
        self._shift = 64 - prefix_bits
        prefixes = np.arange(2**prefix_bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(self._hashes, prefixes).astype(np.int32)

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or `len(self)` for a missing key."""
        hashes = keys * _HASH_MULTIPLIER
        positions = self._directory.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        misses = np.flatnonzero(self._hashes.take(positions) != hashes)
        insertion_points = np.searchsorted(self._hashes, hashes[misses])
        positions[misses] = np.where(
            self._hashes[insertion_points] == hashes[misses],
            insertion_points,
            len(self),
        )
        return positions


class _NgramLevel(NamedTuple):
    """The n-grams of one order and their contexts. Both cost tables end with a row of zeros for missing keys."""

    grams: SortedHashes
    costs: np.ndarray
    contexts: SortedHashes
    backoffs: np.ndarray


class NgramCounts(NamedTuple):
    """Counts per n-gram and label, over all texts and over the held-out texts.

    `table` has the columns `label`, `key`, `n` and `aside`. The count arrays have one column per label.
    """

    labels: list[str]
    table: DataFrame
    keys: np.ndarray | None = None
    counts: np.ndarray | None = None
    aside: np.ndarray | None = None


def count_ngrams(
    docs: DataFrame, label: Column, is_held_out: Column, max_cells: int
) -> NgramCounts:
    """Count the n-grams of `text` by `label`, over all of `docs`.

    No counts are pruned. If the arrays would exceed `max_cells` cells, the counts are only available in `table`.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in (
                pa.table(batch).group_by(["label", "aside"]).aggregate([]).to_pylist()
            ):
                in_group = pc.and_(
                    pc.equal(batch["label"], group["label"]),
                    pc.equal(batch["aside"], group["aside"]),
                )
                text_chunks = (
                    chunk["text"].to_pylist()
                    for chunk in pieces(batch.filter(in_group))
                )
                keys, counts = zip(
                    *(
                        np.unique(
                            ngram_keys(normalise_texts(texts)), return_counts=True
                        )
                        for texts in text_chunks
                    )
                )
                chunk_counts = pa.table(
                    {
                        "key": np.concatenate(keys).view(np.int64),
                        "n": np.concatenate(counts),
                    }
                )
                for sums in (
                    chunk_counts.group_by("key", use_threads=False)
                    .aggregate([("n", "sum")])
                    .to_batches()
                ):
                    group_cols = {
                        name: pa.repeat(value, len(sums))
                        for name, value in group.items()
                    }
                    yield pa.record_batch(
                        group_cols | {"key": sums["key"], "n": sums["n_sum"]}
                    )

    texts_df = docs.select(
        sanitise_text(label).alias("label"),
        is_held_out.alias("aside"),
        sanitise_text("text").alias("text"),
    )
    counts_df = map_batches(
        texts_df,
        compute_partial_counts,
        "label string, aside boolean, key long, n long",
    )
    held_out_count = F.sum(when(col("aside"), col("n")).otherwise(0))
    counts_df = materialize(
        counts_df.groupBy("label", "key").agg(
            F.sum("n").alias("n"), held_out_count.alias("aside")
        )
    )
    labels, n_keys = counts_df.agg(collect_set("label"), count_distinct("key")).first()
    labels = sorted(labels)
    if n_keys * len(labels) > max_cells:
        return NgramCounts(labels, counts_df)

    collected = counts_df.toArrow()
    label_idx = pc.index_in(
        collected["label"], pa.array(labels, pa.string())
    ).to_numpy()
    keys, key_idx = np.unique(
        collected["key"].to_numpy().view(np.uint64), return_inverse=True
    )
    count_matrices = np.zeros((2, len(keys), len(labels)))
    count_matrices[:, key_idx, label_idx] = (
        collected["n"].to_numpy(),
        collected["aside"].to_numpy(),
    )
    return NgramCounts(labels, counts_df, keys, *count_matrices)


@dataclass(frozen=True)
class CharacterModels:
    """One character model per label. Costs are negative natural log probabilities.

    Under each model, the probabilities of all symbols sum to 1.
    """

    levels: list[_NgramLevel]

    @classmethod
    def smooth(cls, keys: np.ndarray, counts: np.ndarray) -> "CharacterModels":
        """Build smoothed models from the `counts` of distinct n-grams, with one column per label."""
        tables = [_summed(keys, counts)]
        for order in range(ORDER - 1, 0, -1):
            higher_order_ngrams, higher_order_counts = tables[0]
            # Lower orders use continuation counts: the number of distinct symbols that precede each n-gram.
            tables.insert(
                0,
                _summed(
                    last_symbols(higher_order_ngrams.keys, order),
                    higher_order_counts > 0,
                ),
            )

        models = cls([])
        for order, (ngrams, counts) in enumerate(tables, 1):
            n_singletons = (counts == 1).sum(axis=0)
            n_doubletons = (counts == 2).sum(axis=0)
            discount = np.clip(
                (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 1.5), 0.1, 0.95
            )
            contexts, totals = _summed(ngrams.keys >> SYMBOL_BITS, counts)
            _, n_successors = _summed(ngrams.keys >> SYMBOL_BITS, counts > 0)
            backoff_weights = np.where(
                totals > 0, discount * n_successors / np.maximum(totals, 1), 1
            )
            context_idx = contexts.find(ngrams.keys >> SYMBOL_BITS)
            lower_order_probs = np.exp(
                -models.costs(last_symbols(ngrams.keys, order - 1)).astype(float)
            )
            probs = (
                np.maximum(counts - discount, 0) / np.maximum(totals[context_idx], 1)
                + backoff_weights[context_idx] * lower_order_probs
            )
            models = cls(
                [
                    *models.levels,
                    _NgramLevel(
                        ngrams,
                        _probabilities_to_costs(probs),
                        contexts,
                        _probabilities_to_costs(backoff_weights),
                    ),
                ]
            )
        return models

    def costs(self, keys: np.ndarray, order: int | None = None) -> np.ndarray:
        """Return the cost of each n-gram's last symbol given its context, for each label."""
        order = len(self.levels) if order is None else order
        if order == 0:
            return np.full((len(keys), 1), UNSEEN_COST, np.float32)
        level = self.levels[order - 1]
        positions = level.grams.find(keys)
        costs = level.costs.take(positions, axis=0)
        unseen = np.flatnonzero(positions == len(level.grams))
        if len(unseen):
            backoffs = level.backoffs[level.contexts.find(keys[unseen] >> SYMBOL_BITS)]
            costs[unseen] = backoffs + self.costs(
                last_symbols(keys[unseen], order - 1), order - 1
            )
        return costs

    def cross_entropies(self, letters: Letters) -> np.ndarray:
        """Return the mean cost per symbol for each text and label."""
        totals = np.add.reduceat(
            self.costs(ngram_keys(letters)), letters.starts[:-1], axis=0, dtype=float
        )
        return totals / np.diff(letters.starts)[:, None]


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[SortedHashes, np.ndarray]:
    table = SortedHashes(np.unique(keys))
    sums = np.zeros((len(table), values.shape[1]))
    np.add.at(sums, table.find(keys), values)
    return table, sums


def _probabilities_to_costs(probs: np.ndarray) -> np.ndarray:
    return np.pad(-np.log(probs), ((0, 1), (0, 0))).astype(np.float32)
