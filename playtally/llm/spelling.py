"""A Kneser-Ney character language model trained on the full corpus, with a size bound independent of the corpus.

This is a class-based model (Brown et al., 1992). The space and a-z, the characters used in obfuscated
words, each have a dedicated class. All other letters share the remaining classes and are weighted within
a class by their unigram counts. Every n-gram is counted, and no table exceeds NUM_CLASSES ** ORDER cells.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playtally.llm.kneser_ney import ORDER, SYMBOL_BITS, ngram_keys
from playtally.llm.letters import normalise_texts
from playtally.llm.tasks import map_batches, pieces, sanitise_text

CLASS_BITS = 6
NUM_CLASSES = 2**CLASS_BITS

_NUM_SYMBOLS = 2**SYMBOL_BITS
_NUM_CELLS = NUM_CLASSES**ORDER
_DEDICATED_CLASS_SYMBOLS = [
    ord(character) for character in f"\0 {string.ascii_lowercase}"
]
_SYMBOL_TO_CLASS = len(_DEDICATED_CLASS_SYMBOLS) + np.arange(
    _NUM_SYMBOLS, dtype=np.int32
) % (NUM_CLASSES - len(_DEDICATED_CLASS_SYMBOLS))
_SYMBOL_TO_CLASS[_DEDICATED_CLASS_SYMBOLS] = range(len(_DEDICATED_CLASS_SYMBOLS))


@dataclass(frozen=True)
class SpellingModel:
    """`rows` maps each class context to a row of `class_costs`. Unseen contexts back off to a shorter context."""

    rows: np.ndarray
    class_costs: np.ndarray
    symbol_costs: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame) -> "SpellingModel":
        """Train the model on the class n-gram counts and symbol counts of the `text` column."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(_NUM_CELLS + _NUM_SYMBOLS, np.int64)
            for chunk in (chunk for batch in batches for chunk in pieces(batch)):
                letters = normalise_texts(chunk["text"].to_pylist())
                np.add.at(counts, _cell_indices(ngram_keys(letters)), 1)
                counts[_NUM_CELLS:] += np.bincount(
                    letters.symbols, minlength=_NUM_SYMBOLS
                )
            cells = np.flatnonzero(counts != 0).astype(np.int32)
            yield from pa.table({"cell": cells, "n": counts[cells]}).to_batches(2**18)

        partial_counts = map_batches(
            docs.select(sanitise_text("text").alias("text")),
            count_partition,
            "cell int, n long",
        )
        cells, counts = (
            column.to_numpy()
            for column in partial_counts.groupBy("cell").sum("n").toArrow().columns
        )
        is_ngram = cells < _NUM_CELLS
        symbol_counts = np.bincount(
            cells[~is_ngram] - _NUM_CELLS, counts[~is_ngram], _NUM_SYMBOLS
        )
        return cls.smooth(cells[is_ngram], counts[is_ngram], symbol_counts)

    @classmethod
    def smooth(
        cls, cells: np.ndarray, counts: np.ndarray, symbol_counts: np.ndarray
    ) -> "SpellingModel":
        seen_contexts = np.flatnonzero(np.bincount(cells >> CLASS_BITS))
        num_backoff_rows = NUM_CLASSES ** (ORDER - 2)
        rows = (
            np.arange(NUM_CLASSES * num_backoff_rows, dtype=np.int32) % num_backoff_rows
        )
        rows[seen_contexts] = num_backoff_rows + np.arange(len(seen_contexts))
        top_order_counts = np.zeros((len(seen_contexts), NUM_CLASSES), np.float32)
        top_order_counts[
            rows[cells >> CLASS_BITS] - num_backoff_rows, cells % NUM_CLASSES
        ] = counts

        # Lower orders use continuation counts: the number of distinct classes that precede each n-gram.
        count_tables = []
        class_sizes = np.bincount(_SYMBOL_TO_CLASS)
        for order in range(ORDER - 1, 0, -1):
            count_tables.insert(
                0,
                np.bincount(
                    cells % NUM_CLASSES**order, minlength=NUM_CLASSES**order
                ).reshape(-1, NUM_CLASSES),
            )
            cells = np.flatnonzero(count_tables[0])
        probs = (class_sizes / _NUM_SYMBOLS)[None]
        for table in count_tables:
            probs = _interpolate_probabilities(
                table, probs[np.arange(len(table)) % len(probs)]
            ).astype(np.float32)
        probs = np.vstack(
            [
                probs,
                _interpolate_probabilities(
                    top_order_counts, probs[seen_contexts % num_backoff_rows]
                ),
            ]
        )

        weights = symbol_counts + 1 / class_sizes[_SYMBOL_TO_CLASS]
        emission_probs = (
            weights / np.bincount(_SYMBOL_TO_CLASS, weights)[_SYMBOL_TO_CLASS]
        )
        return cls(rows, -np.log(probs), -np.log(emission_probs).astype(np.float32))

    def costs(self, keys: np.ndarray) -> np.ndarray:
        """Return the negative log probability, in nats, of each n-gram's last symbol given its context."""
        cells = _cell_indices(keys)
        indices = self.rows.take(cells >> CLASS_BITS) << CLASS_BITS | cells & (
            NUM_CLASSES - 1
        )
        return self.class_costs.take(indices) + self.symbol_costs.take(
            keys.astype(np.uint16)
        )

    def cost(self, key: int) -> float:
        """Scalar version of `costs`, for searches that advance one symbol at a time."""
        context, symbol = 0, key % _NUM_SYMBOLS
        for position in range(ORDER - 1, 0, -1):
            context = context << CLASS_BITS | _SYMBOL_TO_CLASS.item(
                (key >> SYMBOL_BITS * position) % _NUM_SYMBOLS
            )
        return self.class_costs.item(
            self.rows.item(context), _SYMBOL_TO_CLASS.item(symbol)
        ) + self.symbol_costs.item(symbol)


def _cell_indices(keys: np.ndarray) -> np.ndarray:
    classes = _SYMBOL_TO_CLASS.take(
        np.ascontiguousarray(keys, "<u8").view("<u2")
    ).reshape(-1, ORDER)
    return sum(
        classes[:, position] << CLASS_BITS * position for position in range(ORDER)
    )


def _interpolate_probabilities(
    counts: np.ndarray, backoff_probs: np.ndarray
) -> np.ndarray:
    """Return each context's probabilities by interpolating its discounted counts with the lower-order distribution."""
    n1 = int((counts == 1).sum())
    n2 = int((counts == 2).sum())
    discount = min(max((n1 + 1) / (n1 + 2 * n2 + 1.5), 0.1), 0.95)
    totals = counts.sum(axis=1, keepdims=True)
    num_successors = (counts > 0).sum(axis=1, keepdims=True, dtype=np.float32)
    backoff_weights = np.where(
        totals > 0, discount * num_successors / np.maximum(totals, 1), 1
    )
    return (
        np.maximum(counts - discount, 0) / np.maximum(totals, 1)
        + backoff_weights * backoff_probs
    )
