"""A hidden Markov language model, trained by Baum-Welch over a whole corpus (Rabiner, 1989).

Latent states emit symbols. Each frequent word has its own symbol. Rarer words share a symbol per
suffix and are weighted within it by their smoothed counts. Tasks compute expected counts for their
documents, Spark aggregates them, and only the sums, one row per symbol and state, reach the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from playtally.llm.tasks import slice_by_size, map_batches, pieces, prepare_executors
from playtally.llm.vocabulary import PSEUDO_COUNT, Vocabulary

# Training stores forward and backward vectors only at the boundaries of windows this long, and recomputes the rest.
TRAINING_WINDOW = 256

_TOKENS_AT_ONCE = 2**18
# Average pseudo-count per symbol added to each state's emissions, distributed by corpus frequency.
_EMISSION_PRIOR = 0.5
# Fraction of the accumulated counts carried over to the next warm-up step.
_WARM_UP_MEMORY = 0.2


class _PackedSequences:
    """Sequences packed in time-major order, longest first, so that each recursion step is one matrix product."""

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        direction: int = 1,
    ):
        self.order = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self._bounds = np.append(0, np.cumsum(batch_sizes))
        self.rank = np.arange(self._bounds[-1]) - np.repeat(
            self._bounds[:-1], batch_sizes
        )
        self.symbols = symbols[
            starts[self.order][self.rank]
            + direction * np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        ]
        self.lasts = self._bounds[lengths[self.order] - 1] + np.arange(len(lengths))

    def steps(self) -> Iterator[slice]:
        """Return the slice of the packed symbols for each time step, in order."""
        return starmap(slice, pairwise(memoryview(self._bounds)))


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial, transition (current state x next state) and emission (symbol x state) probabilities."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, masses: np.ndarray) -> "HiddenMarkovModel":
        """Run the M-step. `counts` has one row for initial states, one per source state, and one per symbol."""
        states = counts.shape[1]
        state_probs = counts[: states + 1] + 1 / states
        state_probs /= state_probs.sum(axis=1, keepdims=True)
        emission_counts = (
            counts[states + 1 :]
            + (_EMISSION_PRIOR * len(masses) * masses / masses.sum())[:, None]
        )
        return cls(
            state_probs[0],
            state_probs[1:],
            emission_counts / emission_counts.sum(axis=0),
        )

    @classmethod
    def random(cls, states: int, masses: np.ndarray, seed: int) -> "HiddenMarkovModel":
        """Initialise with random emissions and strong self-transitions, since language and style tend to persist."""
        weights = masses[:, None] * np.random.default_rng(seed).gamma(
            2.0, size=(len(masses), states)
        )
        return cls(
            np.full(states, 1 / states),
            0.9 * np.eye(states) + 0.1 / states,
            weights / weights.sum(axis=0),
        )

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact base-10 log probability of each sequence, using the scaled forward algorithm."""
        packed = _PackedSequences(symbols, np.cumsum(lengths) - lengths, lengths)
        predicted = np.tile(self.initial, (len(lengths), 1))
        scales = np.empty(len(symbols))
        ones = np.ones(len(self.initial))
        for step in packed.steps():
            forward = predicted[: step.stop - step.start] * self.emissions.take(
                packed.symbols[step], axis=0
            )
            scales[step] = forward @ ones
            predicted = forward @ self.transitions / scales[step, None]
        return np.bincount(packed.order[packed.rank], np.log10(scales), len(lengths))

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run the E-step, using the forward-backward algorithm over whole sequences.

        Both vectors are first propagated to every window boundary, so windows can then be processed independently.
        """
        n_windows = -(-lengths // TRAINING_WINDOW)
        states = len(self.initial)
        offsets = (
            np.arange(n_windows.sum())
            - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        ) * TRAINING_WINDOW
        starts = np.repeat(np.cumsum(lengths) - lengths, n_windows) + offsets
        remaining = np.repeat(lengths, n_windows) - offsets
        sizes = np.minimum(remaining, TRAINING_WINDOW)
        is_first = offsets == 0
        is_last = remaining <= TRAINING_WINDOW
        emissions = self.emissions.astype(np.float32)
        transitions = self.transitions.astype(np.float32)

        forward_init, backward_init = np.ones((2, len(starts), states), np.float32)
        forward_init *= self.initial
        for vectors, direction, is_initial, is_terminal in (
            (forward_init, 1, is_first, is_last),
            (backward_init, -1, is_last, is_first),
        ):
            origins, step_matrix = (
                (starts, transitions)
                if direction > 0
                else (starts + sizes - 1, transitions.T.copy())
            )
            active = np.flatnonzero(is_initial)
            while len(active := active[~is_terminal[active]]):
                packed = _PackedSequences(
                    symbols, origins[active], sizes[active], direction
                )
                vectors[active + direction] = _propagate_vectors(
                    vectors[active], packed, emissions, step_matrix
                )
                active += direction

        counts = np.zeros((1 + states + len(emissions), states))
        boundary_vectors = np.empty((2, *forward_init.shape))
        for chunk in slice_by_size(sizes, _TOKENS_AT_ONCE):
            packed = _PackedSequences(symbols, starts[chunk], sizes[chunk])
            window_idx = chunk.start + packed.order
            window_counts, *boundary_vectors[:, window_idx] = _window_counts(
                packed,
                forward_init[window_idx],
                backward_init[window_idx],
                emissions,
                transitions,
            )
            counts[1:] += window_counts
        weighted_backward, last_forward = boundary_vectors
        initial_weights = (forward_init * weighted_backward)[is_first]
        counts[0] = (initial_weights / initial_weights.sum(axis=1, keepdims=True)).sum(
            axis=0
        )
        counts[1 : 1 + states] += (
            last_forward[~is_last].T @ weighted_backward[~is_first] * transitions
        )
        return counts


def _window_counts(
    packed: _PackedSequences,
    forward_init: np.ndarray,
    backward_init: np.ndarray,
    emissions: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute expected transition and emission counts within windows, given their boundary vectors.

    Also return each window's first backward vector weighted by its emission probabilities, and its last
    forward vector. These are needed to count transitions between windows.
    """
    steps = list(packed.steps())
    ones = np.ones(len(transitions), np.float32)
    emission_probs = emissions.take(packed.symbols, axis=0)
    predicted = forward_init
    occupancy = np.empty_like(emission_probs)
    for step in steps:
        forward = np.multiply(
            predicted[: step.stop - step.start],
            emission_probs[step],
            out=occupancy[step],
        )
        scale = 1 / (forward @ ones)[:, None]
        forward *= scale
        emission_probs[step] *= scale
        predicted = forward @ transitions

    # The backward pass turns the forward probabilities into posteriors given the whole sequence.
    last_forward = occupancy[packed.lasts]
    transition_sums = np.zeros(transitions.shape)
    backward = backward_init / ((last_forward * backward_init) @ ones)[:, None]
    occupancy[packed.lasts] *= backward
    for step, next_step in zip(steps[-2::-1], steps[::-1]):
        n_active = next_step.stop - next_step.start
        weighted_backward = backward[:n_active] * emission_probs[next_step]
        active_occupancy = occupancy[step][:n_active]
        transition_sums += active_occupancy.T @ weighted_backward
        backward[:n_active] = weighted_backward @ transitions.T
        active_occupancy *= backward[:n_active]

    emission_counts = [
        np.bincount(packed.symbols, weights, len(emissions)) for weights in occupancy.T
    ]
    return (
        np.vstack([transition_sums * transitions, np.transpose(emission_counts)]),
        backward * emission_probs[steps[0]],
        last_forward,
    )


def _propagate_vectors(
    vectors: np.ndarray,
    packed: _PackedSequences,
    emissions: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Apply the emission and transition for every symbol to each sequence's vector, normalising it to sum to 1."""
    vectors, ones = vectors[packed.order], np.ones((len(transitions), 1), vectors.dtype)
    for step in packed.steps():
        active = vectors[: step.stop - step.start]
        propagated = (active * emissions.take(packed.symbols[step], axis=0)).dot(
            transitions
        )
        np.divide(propagated, propagated.dot(ones), out=active)
    return vectors[np.argsort(packed.order)]


def score_documents(
    docs: DataFrame,
    is_training: Column,
    states: int = 16,
    warm_up_steps: int = 8,
    passes: int = 2,
    max_word_symbols: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows where `is_training` is true, and score the full `text` of every row.

    The result has `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and two
    base-10 log probabilities: `score` under the hidden Markov model, and `base_score` under the
    unigram model with PSEUDO_COUNT added to each count. Tokenization follows `vocabulary.tokenize`.

    The first pass over the corpus updates the model after each of `warm_up_steps` mini-batches, to move
    quickly away from the random initialisation; `passes` full Baum-Welch iterations follow. The
    `max_word_symbols` most frequent words get their own symbols, and all others map to suffix symbols.

    A null or empty text has only the end token. Duplicate rows are trained on and scored each time,
    null ids stay null, other columns are ignored, and without training rows all words are unknown.
    """
    docs = docs.select(
        "doc_id", coalesce(is_training, lit(False)).alias("training"), "text"
    )
    vocabulary = Vocabulary.count(docs.filter("training"), max_word_symbols)
    encoded_df = vocabulary.encode(docs)
    model = train(
        encoded_df.filter("training"),
        vocabulary.masses,
        states,
        warm_up_steps,
        passes,
        seed,
    )

    spark = docs.sparkSession
    prepare_executors(spark)
    broadcast_model = spark.sparkContext.broadcast((model, np.log10(vocabulary.masses)))

    @arrow_udf("double")
    def log_odds(sequences: pa.Array) -> pa.Array:
        """Return each sequence's log probability minus the log masses of its symbols.

        Adding the words' log counts gives the log probability of the words.
        """
        (model, log_masses), results = broadcast_model.value, []
        for chunk in pieces(
            pa.record_batch({"symbols": sequences}), "symbols", 16 * _TOKENS_AT_ONCE
        ):
            symbols, lengths = _unpack_sequences(chunk)
            log_mass_sums = np.add.reduceat(
                log_masses[symbols], np.cumsum(lengths) - lengths
            )
            results.append(model.log_likelihoods(symbols, lengths) - log_mass_sums)
        return pa.array(np.concatenate(results))

    n_tokens = (octet_length("symbols") / 2).cast("long").alias("n_tokens")
    scored_df = encoded_df.select(
        "row",
        "doc_id",
        n_tokens,
        "known",
        "log_counts",
        log_odds("symbols").alias("log_odds"),
    )
    log_total = math.log10(vocabulary.tokens + PSEUDO_COUNT * (vocabulary.types + 1))
    return vocabulary.with_rare_words(scored_df, encoded_df).select(
        "doc_id",
        "n_tokens",
        col("known").alias("n_known"),
        lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
        (col("log_counts") + col("log_odds")).alias("score"),
    )


def train(
    encoded_df: DataFrame,
    masses: np.ndarray,
    states: int,
    warm_up_steps: int,
    passes: int,
    seed: int,
) -> HiddenMarkovModel:
    """Train a model with Baum-Welch on the `symbols` of all rows."""
    model = HiddenMarkovModel.random(states, masses, seed)
    counts = 0.0
    for step in range(warm_up_steps):
        batch_df = encoded_df.filter(
            pmod(xxhash64("symbols"), lit(warm_up_steps)) == step
        )
        counts = _WARM_UP_MEMORY * counts + _sum_expected_counts(batch_df, model)
        if counts.any():
            model = HiddenMarkovModel.from_counts(counts, masses)
    for _ in range(passes):
        model = HiddenMarkovModel.from_counts(
            _sum_expected_counts(encoded_df, model), masses
        )
    return model


def _unpack_sequences(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    sequences = rows["symbols"].to_pylist()
    return np.frombuffer(b"".join(sequences), "<u2"), np.array(
        [len(sequence) // 2 for sequence in sequences]
    )


def _sum_expected_counts(encoded_df: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)
    state_cols = [f"state_{state}" for state in range(len(model.initial))]
    shape = 1 + len(state_cols) + len(model.emissions), len(state_cols)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for chunk in (
            chunk
            for batch in batches
            for chunk in pieces(batch, "symbols", 32 * _TOKENS_AT_ONCE)
        ):
            counts += broadcast_model.value.expected_counts(*_unpack_sequences(chunk))
        row_idx = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            {"line": row_idx}
            | dict(zip(state_cols, counts[row_idx].T.astype(np.float32)))
        )

    schema = ", ".join(["line long", *[f"{name} float" for name in state_cols]])
    partial_df = map_batches(
        encoded_df.select("symbols"), compute_partial_counts, schema
    )
    row_idx, *sums = (
        column.to_numpy()
        for column in partial_df.groupBy("line").sum(*state_cols).toArrow().columns
    )
    broadcast_model.destroy()
    counts = np.zeros(shape)
    counts[row_idx] = np.transpose(sums)
    return counts
