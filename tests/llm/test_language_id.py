import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from playtally.llm.kneser_ney import (
    CharacterModels,
    SortedHashes,
    count_ngrams,
    ngram_keys,
)
from playtally.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from playtally.llm.letters import normalise_texts
from tests.llm import corpus
from tests.support import to_multiset, records


def make_labelled_documents(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(corpus.SYLLABLES), k=count)
    return [
        (i, corpus.prose(rng, rng.randint(4, 120), language), language)
        for i, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        corpus.documents(spark, make_labelled_documents(1, 900))
    )


def reference_kneser_ney_probability(counts: Counter, ngram: str) -> float:
    """Compute the interpolated Kneser-Ney probability using its recursive definition."""
    if not ngram:
        return 2.0**-16
    frequencies = Counter(counts.values())
    discount = min(
        max((frequencies[1] + 1) / (frequencies[1] + 2 * frequencies[2] + 1.5), 0.1),
        0.95,
    )
    lower_order_prob = reference_kneser_ney_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    next_char_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not next_char_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(next_char_counts) * lower_order_prob
    ) / sum(next_char_counts)


def grams(text: str) -> list[str]:
    padded = f"\0\0\0 {text} "
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def test_normalises_texts_to_lowercase_words():
    texts = ["  Hello,\tWORLD 42!", "", "İß—é", "..."]
    assert normalise_texts(texts).strings() == ["hello world", "", "iß é", ""]
    assert normalise_texts(texts, digits=True).strings()[0] == "hello world 42"


def test_sorted_hashes_lookup_handles_present_and_missing_keys():
    keys = np.random.default_rng(0).integers(2**64, size=4000, dtype=np.uint64)
    table = SortedHashes(keys[:3000])
    assert (table.keys[table.find(keys[:3000])] == keys[:3000]).all()
    assert (table.find(keys[3000:]) == 3000).all()


def test_kneser_ney_probabilities_match_reference_and_sum_to_one(spark):
    rows = make_labelled_documents(2, 12)
    ngram_counts = count_ngrams(
        corpus.documents(spark, rows).repartition(3), col("lang"), lit(False), 10**6
    )
    models = CharacterModels.smooth(ngram_counts.keys, ngram_counts.counts)

    text = "skator lamo xyz кона"
    keys = ngram_keys(normalise_texts([text]))
    for label, costs in zip(ngram_counts.labels, models.costs(keys).T):
        counts = Counter(
            ngram
            for _, doc_text, language in rows
            if language == label
            for ngram in grams(doc_text)
        )
        assert costs == pytest.approx(
            [
                -math.log(reference_kneser_ney_probability(counts, ngram))
                for ngram in grams(text)
            ],
            abs=1e-4,
        )
    for context in keys[[3, 9, 15]] >> 16 << 16:
        probabilities = np.exp(
            -models.costs(context + np.arange(2**16, dtype=np.uint64)).astype(float)
        )
        assert probabilities.sum(axis=0) == pytest.approx(1, abs=1e-4)


def test_identifies_and_accepts_unlabelled_held_out_texts(spark, model):
    rows = make_labelled_documents(3, 600)
    predictions = records(
        identify_languages(corpus.documents(spark, [row[:2] for row in rows]), model)
    )
    assert sum(row["lang_pred"] == rows[row["doc_id"]][2] for row in predictions) >= 597
    assert sum(row["accepted"] for row in predictions) >= 597
    assert all(1 / 3 <= row["score"] <= 1 for row in predictions)


def test_block_partitioned_model_respects_max_cells_and_matches_default_model(spark):
    # A synthetic language with a large alphabet, so every n-gram is rare.
    rng = random.Random(6)
    alphabet = [chr(0x4E00 + i) for i in range(200)]
    large_alphabet_rows = [
        (1000 + i, "".join(rng.choices(alphabet, k=20)), "wide") for i in range(5)
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, make_labelled_documents(1, 300) + large_alphabet_rows)
    )
    partitioned_model = train_language_model(docs, max_cells=900)
    default_model = train_language_model(docs)
    assert partitioned_model.languages == sorted([*corpus.SYLLABLES, "wide"])
    assert all(
        len(block.costs) <= 900 for block in partitioned_model.characters.blocks()
    )
    assert partitioned_model.usual == pytest.approx(
        default_model.usual, abs=1e-3, nan_ok=True
    )

    unseen_docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [(2000, None), (2001, "quick fox jumps " * 50)])
    )
    actual, expected = (
        identify_languages(docs.union(unseen_docs), model).toArrow()
        for model in (partitioned_model, default_model)
    )
    actual = actual.sort_by("doc_id").to_pydict()
    expected = expected.sort_by("doc_id").to_pydict()
    for column in ("score", "cross_entropy"):
        assert actual.pop(column) == pytest.approx(expected.pop(column), abs=1e-4)
    assert actual == expected and actual["lang_pred"].count("wide") >= 5


def test_rejects_unknown_languages_even_at_end_of_long_text(spark, model):
    rng = random.Random(4)
    known_text = corpus.prose(rng, 3000)
    unknown_text = "the quick brown fox jumps over a lazy dog " * 400
    docs = corpus.create_numbered_documents(
        spark,
        [
            known_text,
            unknown_text,
            "这是另一种语言的文本",
            f"{known_text} {unknown_text}",
            "1234 ---",
        ],
    )
    assert to_multiset(drop_unidentified(docs, model).select("doc_id")) == to_multiset(
        [(0,)]
    )


def test_rejection_threshold_is_independent_of_calibration_sample_size(spark, model):
    sampled_model = train_language_model(
        corpus.documents(spark, make_labelled_documents(1, 900)),
        max_calibration_texts=12,
    )
    assert sampled_model.usual == pytest.approx(
        model.usual
    ) and sampled_model.max_excess == pytest.approx(model.max_excess)
    docs = corpus.create_numbered_documents(
        spark,
        [
            corpus.prose(random.Random(4), 60),
            "the quick brown fox jumps over a dog " * 9,
        ],
    )
    assert to_multiset(
        drop_unidentified(docs, sampled_model).select("doc_id")
    ) == to_multiset([(0,)])


def test_rejects_unknown_text_when_closest_language_is_rare(spark):
    rng = random.Random(7)
    rows = [
        (i, corpus.prose(rng, 150, language), language)
        for i, language in enumerate(["north"] * 200 + ["east"] * 12)
    ]
    docs = corpus.create_numbered_documents(
        spark,
        [
            corpus.prose(rng, 80, "east"),
            "съешь же ещё этих мягких французских булок " * 9,
        ],
    )
    predictions = identify_languages(
        docs, train_language_model(corpus.documents(spark, rows))
    )
    assert to_multiset(
        predictions.select("doc_id", "lang_pred", "accepted")
    ) == to_multiset([(0, "east", True), (1, "east", False)])


def test_handles_edge_case_rows(spark, model):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    ).withColumn("score", lit("old"))
    predictions = identify_languages(docs, model)
    assert to_multiset(
        predictions.filter("lang_pred = 'und'").select("score", "accepted")
    ) == to_multiset([(0.0, False)] * 4)
    assert to_multiset(
        predictions.filter("doc_id = 5").select("lang_pred")
    ) == to_multiset([("north",), ("north",), ("south",)])
    corpus.assert_preserves_conflicting_columns(predictions)
    assert drop_unidentified(docs, train_language_model(docs)).count() == 6
    assert (
        drop_unidentified(
            docs, train_language_model(docs.filter("lang is null"))
        ).count()
        == 6
    )


def test_breaks_ties_by_language_order(spark):
    docs = corpus.documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    predictions = identify_languages(docs, train_language_model(docs))
    assert to_multiset(predictions.select("lang_pred", "score")) == to_multiset(
        [("a", 0.5)] * 2
    )
