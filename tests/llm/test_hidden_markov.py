import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from playtally.llm import hidden_markov
from playtally.llm.hidden_markov import HiddenMarkovModel, score_documents
from playtally.llm.vocabulary import Vocabulary
from tests.llm import corpus
from tests.support import records

SEQUENCES = [[2], [0, 1, 3, 3, 2], [3, 0], [1, 1, 0, 2]]


@pytest.fixture(scope="module")
def small_model():
    dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkovModel(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T
    )


def enumerate_state_paths(
    model: HiddenMarkovModel, symbols: list[int]
) -> list[tuple[tuple, float]]:
    """Return every hidden state path and its joint probability with `symbols`."""

    def joint_probability(states: tuple) -> float:
        transition_prob = math.prod(
            model.transitions[pair] for pair in zip(states, states[1:])
        )
        return (
            model.initial[states[0]]
            * transition_prob
            * math.prod(model.emissions[pair] for pair in zip(symbols, states))
        )

    return [
        (states, joint_probability(states))
        for states in product(range(3), repeat=len(symbols))
    ]


def pack_sequences(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sequences), np.array(list(map(len, sequences)))


def tokens(text: str | None) -> list[str]:
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        "<end> ",
    ]


def reference_unigram_scores(
    texts: list[str | None], training_texts: list[str | None]
) -> list[tuple]:
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return sorted(
        (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
            np.log10((token_counts + 0.1) / smoothed_total).sum(),
        )
        for token_counts in (
            np.array([counts[token] for token in tokens(text)]) for text in texts
        )
    )


def assert_unigram_scores(scored, expected: list[tuple]) -> None:
    actual = sorted(
        map(
            tuple,
            scored.select(
                "n_tokens", "n_known", "train_tokens", "base_score"
            ).collect(),
        )
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-9, abs=1e-9)


def test_forward_algorithm_matches_sum_over_all_paths(small_model):
    expected = [
        math.log10(sum(prob for _, prob in enumerate_state_paths(small_model, symbols)))
        for symbols in SEQUENCES
    ]
    assert small_model.log_likelihoods(*pack_sequences(SEQUENCES)) == pytest.approx(
        expected
    )
    assert (
        -(10**5)
        < small_model.log_likelihoods(*pack_sequences([[0, 3] * 10_000]))[0]
        < -1000
    )


@pytest.mark.parametrize("window", [1, 2, 256])
def test_expected_counts_match_weighted_average_over_all_paths(
    small_model, monkeypatch, window
):
    monkeypatch.setattr(hidden_markov, "TRAINING_WINDOW", window)
    expected = np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        likelihood = sum(
            prob for _, prob in enumerate_state_paths(small_model, symbols)
        )
        for states, prob in enumerate_state_paths(small_model, symbols):
            row_indices = [
                0,
                *[1 + state for state in states[:-1]],
                *[4 + symbol for symbol in symbols],
            ]
            np.add.at(expected, (row_indices, states + states), prob / likelihood)
    assert small_model.expected_counts(*pack_sequences(SEQUENCES)) == pytest.approx(
        expected, abs=1e-5
    )


def test_training_windows_cover_every_token(small_model):
    counts = small_model.expected_counts(
        *pack_sequences([[0, 1, 2] * hidden_markov.TRAINING_WINDOW + [3], [3]])
    )
    assert counts[4:].sum(axis=1) == pytest.approx(
        [hidden_markov.TRAINING_WINDOW] * 3 + [2], rel=1e-4
    )
    assert counts[0].sum() == pytest.approx(2)


def test_windowed_counts_match_full_forward_backward_for_slow_mixing_chain(monkeypatch):
    rng = np.random.default_rng(2)
    emissions = rng.dirichlet([300] * 4, 3).T
    transitions = 0.997 * np.eye(3) + 0.001
    model = HiddenMarkovModel(np.array([0.9, 0.05, 0.05]), transitions, emissions)
    sequences = [rng.integers(4, size=size) for size in (1000, 1, 256, 257, 700)]
    expected = np.zeros((8, 3))
    for symbols in sequences:
        forward, backward = [model.initial * emissions[symbols[0]]], [np.ones(3)]
        for forward_symbol, backward_symbol in zip(symbols[1:], symbols[:0:-1]):
            forward.append(
                forward[-1]
                @ transitions
                * emissions[forward_symbol]
                / forward[-1].sum()
            )
            backward.insert(
                0,
                transitions
                @ (emissions[backward_symbol] * backward[0])
                / backward[0].sum(),
            )
        occupancy = np.multiply(forward, backward) / np.multiply(forward, backward).sum(
            axis=1, keepdims=True
        )
        transition_weights = [
            np.outer(a, emissions[s] * b) * transitions
            for a, s, b in zip(forward, symbols[1:], backward[1:])
        ]
        expected[0] += occupancy[0]
        expected[1:4] += sum(weights / weights.sum() for weights in transition_weights)
        np.add.at(expected, 4 + symbols, occupancy)
    monkeypatch.setattr(hidden_markov, "_TOKENS_AT_ONCE", 600)
    assert model.expected_counts(*pack_sequences(sequences)) == pytest.approx(
        expected, rel=1e-3
    )


def test_rare_word_join_returns_exact_counts(spark):
    rng = random.Random(2)
    texts = [corpus.prose(rng, 40) + " " + "long" * 30 for _ in range(30)]
    vocabulary = Vocabulary.count(
        corpus.create_numbered_documents(spark, texts[:20]),
        max_word_symbols=3,
        max_common_words=10,
    )
    encoded = vocabulary.encode(corpus.create_numbered_documents(spark, texts))
    counts = Counter(token for text in texts[:20] for token in tokens(text))
    for row in records(vocabulary.with_rare_words(encoded, encoded)):
        token_counts = [counts[token] for token in tokens(texts[row["doc_id"]])]
        assert row["known"] == np.count_nonzero(token_counts)
        assert row["log_counts"] == pytest.approx(
            np.log10(np.add(token_counts, 0.1)).sum()
        )


def test_hmm_outperforms_unigram_on_held_out_text_and_penalizes_mixed_language_text(
    spark,
):
    rng = random.Random(3)
    texts = [
        corpus.prose(rng, 150, language)
        for _ in range(150)
        for language in corpus.SYLLABLES
    ]
    mixed_text = " ".join(
        corpus.prose(rng, 1, rng.choice(list(corpus.SYLLABLES))) for _ in range(150)
    )
    scored = score_documents(
        corpus.create_numbered_documents(spark, [*texts, mixed_text]).repartition(4),
        col("doc_id") < 400,
        states=6,
    )
    gains = corpus.values(
        scored.withColumn("gain", expr("(score - base_score) / n_tokens")), "gain"
    )
    assert min(gains[i] for i in range(400, 450)) > 0.8 * math.log10(3)
    assert gains[450] < 0
    assert_unigram_scores(
        scored, reference_unigram_scores([*texts, mixed_text], texts[:400])
    )


@pytest.mark.parametrize("bound", [5, -100])
def test_handles_edge_case_rows_with_and_without_training_data(spark, bound):
    rows = corpus.make_edge_case_rows()
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows)).withColumn(
        "training", lit("old")
    )
    scored = score_documents(docs, col("doc_id") <= bound, warm_up_steps=2, passes=1)
    training_texts = [
        text for doc_id, text, *_ in rows if doc_id is not None and doc_id <= bound
    ]
    assert_unigram_scores(
        scored, reference_unigram_scores([row[1] for row in rows], training_texts)
    )
    assert all(-math.inf < row.score < 0 for row in scored.collect())
