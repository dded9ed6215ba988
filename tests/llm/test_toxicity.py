"""Tests for toxicity scoring and deobfuscation. All insults and their obfuscated variants are synthetic."""

import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from playtally.llm import deobfuscation
from playtally.llm.deobfuscation import deobfuscate_texts
from playtally.llm.kneser_ney import CharacterModels, count_ngrams, ngram_keys
from playtally.llm.letters import normalise_texts
from playtally.llm.spelling import NUM_CLASSES, SpellingModel
from playtally.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm import corpus
from tests.support import to_multiset, table

INSULTS = ["dolt", "nitwit", "goofball"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_labelled_examples(seed: int, count: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    insults = [rng.choice(INSULTS) if rng.random() < 0.2 else "" for _ in range(count)]
    texts = [
        f"{corpus.prose(rng, 20)} {word} {corpus.prose(rng, rng.randint(1, 200))}"
        for word in insults
    ]
    return [(text, int(bool(word))) for text, word in zip(texts, insults)]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*make_labelled_examples(1, 500))
    noisy_labels = [label or int(i % 50 == 0) for i, label in enumerate(labels)]
    return train_toxicity_model(
        corpus.create_numbered_documents(spark, texts),
        table(spark, LABEL_SCHEMA, enumerate(noisy_labels)),
    )


def test_deobfuscates_text_and_preserves_plain_words(spark, model):
    cases = {
        "ska N1TW1T vin": "ska nitwit vin",
        "d0l7!": "dolt",
        "g00fb@11 tor": "goofball tor",
        "ska n i t w i t vin": "ska nitwit vin",
        "d.0.l.t": "dolt",
        "gooooofballlll": "goofball",
        "Ska, vin$$$ 2024: tor!!": "ska vin tor",
        "": "",
    }
    restored = corpus.values(
        deobfuscate_texts(
            corpus.create_numbered_documents(spark, cases), model.decoder
        ),
        "restored",
    )
    assert restored == dict(enumerate(cases.values()))


def test_deobfuscates_repeated_characters_long_separators_and_split_words(model):
    cases = {
        "ska d00000lt vin": "ska dolt vin",
        "n1111twit": "nitwit",
        "900f8@11": "goofball",
        "ska d - o - l - t vin": "ska dolt vin",
        "ska nit wit vin": "ska nitwit vin",
        "n1t - w1t": "nitwit",
        "ska ddolt nittwit": "ska dolt nitwit",
        "d": "d",
        "o": "o",
        "l": "l",
    }
    assert model.decoder.restore(list(cases)).strings() == list(cases.values())
    plain_texts = [" ".join(text.split()) for text, _ in make_labelled_examples(4, 200)]
    assert model.decoder.restore(plain_texts).strings() == plain_texts


def test_windowed_decoding_finds_minimum_cost_candidate(model):
    def compute_language_model_cost(text: str) -> float:
        return model.decoder.characters.costs(ngram_keys(normalise_texts([text]))).sum()

    for text in ["n1tw1t", "sk4 v1n t0r 3ld", "h4v1d0l7 b3rg", "1ny 8erg"]:
        options = [
            deobfuscation._candidate_symbols(ord(char), ord(char) * char.isdigit())
            for char in text
        ]
        candidates = [
            ("".join(chr(s) for s, _ in path), sum(cost for _, cost in path))
            for path in product(*options)
        ]
        best, _ = min(
            candidates,
            key=lambda candidate: candidate[1]
            + compute_language_model_cost(candidate[0]),
        )
        assert model.decoder.restore(["x", text, "y"]).strings()[1] == " ".join(
            best.split()
        )


@pytest.mark.parametrize(
    "text, marks",
    [
        ("ska d o l t vin", "   ? _ _ _ ?   "),
        ("n i t w i t", " _ _ _ _ _ "),
        ("goooofballl tor", "  +++    ++?   "),
        ("ul dddolttt", "  ? ++   ++"),
        ("nit wit ddolt", "   ?   ? ?   "),
        ("vin tor eld hav", "   ?   ?   ?   "),
    ],
)
def test_decoding_finds_minimum_cost_candidate_for_spacing_repetition_and_typos(
    model, text, marks
):
    def compute_path_cost(path: tuple) -> float:
        return (
            sum(cost for _, cost in path)
            + model.decoder.characters.costs(
                ngram_keys(normalise_texts([decode_path(path)]))
            ).sum()
        )

    def decode_path(path: tuple) -> str:
        return "".join(chr(symbol) for symbol, _ in path if symbol)

    ambiguity_codes = {
        " ": 0,
        "_": deobfuscation._SPACING,
        "+": deobfuscation._REPETITION,
        "?": deobfuscation._SLIP,
    }
    options = [
        deobfuscation._candidate_symbols(ord(char), ambiguity_codes[mark])
        for char, mark in zip(text, marks, strict=True)
    ]
    assert model.decoder.restore([text]).strings() == [
        decode_path(min(product(*options), key=compute_path_cost))
    ]


def test_spelling_model_matches_unbounded_model_on_ascii_letters(spark):
    docs = corpus.create_numbered_documents(
        spark, [text for text, _ in make_labelled_examples(5, 30)]
    ).repartition(3)
    ngrams = count_ngrams(docs, lit(""), lit(False), 10**6)
    keys = ngram_keys(normalise_texts(["skator dolt xyzzy", "ny"]))
    spelling_model = SpellingModel.train(docs)
    expected = CharacterModels.smooth(ngrams.keys, ngrams.counts).costs(keys)
    assert spelling_model.costs(keys) == pytest.approx(expected[:, 0], abs=1e-3)
    assert [spelling_model.cost(int(key)) for key in keys] == pytest.approx(
        expected[:, 0], abs=1e-3
    )


def test_spelling_model_size_is_bounded_and_probabilities_sum_to_one_on_large_alphabet(
    spark,
):
    code_points = np.random.default_rng(1).integers(
        0x4E00, 0x6000, (400, 4000), np.uint32
    )
    docs = corpus.create_numbered_documents(
        spark, [row.tobytes().decode("utf-32-le") for row in code_points]
    )
    half_model = SpellingModel.train(docs.filter("doc_id < 200"))
    full_model = SpellingModel.train(docs)
    assert (
        full_model.class_costs.size
        <= 1.01 * half_model.class_costs.size
        < NUM_CLASSES**4
    )
    for context in ngram_keys(normalise_texts(["中文 text"])) >> 16 << 16:
        assert np.exp(
            -full_model.costs(context + np.arange(2**16, dtype=np.uint64))
        ).sum() == pytest.approx(1, abs=1e-3)


def test_predictive_feature_count_is_not_capped(spark):
    insults = [
        "".join(letters) + "q" for letters in product("bcdfghjklmnprs", repeat=3)
    ]
    toxic_texts = [
        " ".join(insults[start : start + 100]) for start in range(0, len(insults), 100)
    ] * 5
    texts = toxic_texts + ["ska vin"] * 1000
    labels = table(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
    )
    assert (
        len(
            train_toxicity_model(
                corpus.create_numbered_documents(spark, texts), labels
            ).features
        )
        > 2700
    )


def test_classifies_held_out_texts_accurately(spark, model):
    texts, labels = zip(*make_labelled_examples(2, 400))
    scores = corpus.values(
        score_toxicity(corpus.create_numbered_documents(spark, texts), model), "score"
    )
    assert (
        np.mean([(scores[i] >= 0.5) == label for i, label in enumerate(labels)]) >= 0.99
    )


def test_detects_single_obfuscated_insult_at_end_of_long_text(spark, model):
    clean_text = corpus.prose(random.Random(3), 300) + " ska" * 100_000
    docs = corpus.create_numbered_documents(
        spark, [clean_text, f"{clean_text} n 1 t w i t", f"{clean_text} g00fballs"]
    )
    scores = corpus.values(score_toxicity(docs, model), "score")
    assert scores[0] < 0.2 and scores[1] > 0.9


def test_handles_edge_case_rows_and_labels(spark, model):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )
    scored = score_toxicity(docs, model)
    assert all(
        math.isclose(row.score, model.leak)
        for row in scored.filter("doc_id in (1, 2, 3)").collect()
    )
    corpus.assert_preserves_conflicting_columns(scored)

    labels = table(
        spark,
        LABEL_SCHEMA,
        [(1, 1), (2, 0), (4, None), (5, 0), (5, 1), (None, 1), (99, 1)],
    )
    scores = [
        row.score
        for row in score_toxicity(docs, train_toxicity_model(docs, labels)).collect()
    ]
    assert len(scores) == docs.count() and all(0 < score < 1 for score in scores)
    scored_without_labels = score_toxicity(
        docs, train_toxicity_model(docs, labels.limit(0))
    )
    assert to_multiset(scored_without_labels.select("score").distinct()) == to_multiset(
        [(0.0,)]
    )
