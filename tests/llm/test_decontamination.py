import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.decontamination import (
    ItemIndex,
    drop_contaminated,
    find_leaks,
    myers_distances,
)
from tests.llm import corpus
from tests.support import to_multiset, table

BENCHMARK_SCHEMA = "item_id long, text string"


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text`, using dynamic programming."""
    code_points = np.array([ord(char) for char in text], int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for prefix_length, char in enumerate(pattern, 1):
        row = np.append(
            prefix_length,
            np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char))),
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Simulate typos with random character deletions, substitutions and insertions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_myers_distance_matches_dynamic_programming(pattern, text):
    masks = [
        sum(
            1 << pos for pos, pattern_char in enumerate(pattern) if pattern_char == char
        )
        for char in text
    ]
    distances = myers_distances(masks, len(pattern), 2 ** len(pattern) - 1)
    assert min(distances, default=len(pattern)) == substring_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("rate", [0.0, 0.02, 0.1, 0.25])
def test_search_returns_exactly_the_items_within_edit_threshold(rate):
    rng = random.Random(3)
    items = [
        corpus.prose(rng, num_words, language)
        for num_words in (4, 9, 20, 45)
        for language in ("north", "east")
    ]
    texts = []
    for item in items * 12:
        edited = apply_random_edits(
            rng, item, rng.randint(0, int(1.6 * rate * len(item)) + 1)
        )
        texts.append(
            " ".join(
                f"{corpus.prose(rng, rng.randint(0, 9))} {edited} {corpus.prose(rng, 3)}".split()
            )
        )

    expected = [
        [
            (i, dist, len(item))
            for i, item in enumerate(items)
            if (dist := substring_edit_distance(item, text)) <= rate * len(item)
        ]
        for text in texts
    ]
    assert 20 < sum(map(bool, expected)) < len(texts)
    assert ItemIndex(list(enumerate(items)), rate).search(texts) == expected


def test_does_not_match_across_document_boundaries():
    item = corpus.prose(random.Random(4), 20)
    assert ItemIndex([(1, item)], 0.1).search([item[:50], item[50:]]) == [[], []]


@pytest.mark.parametrize("block_chars", [10**6, 150])
def test_finds_leaks_despite_case_punctuation_and_typos_at_any_block_size(
    spark, block_chars
):
    rng = random.Random(5)
    first, second, third = (corpus.prose(rng, 20, "south") for _ in range(3))
    items = [
        (1, first),
        (2, second),
        (None, third),
        (4, None),
        (5, ""),
        (6, "la"),
        (1, first),
    ]
    texts = [
        f"{corpus.prose(rng, 30_000)} {re.sub(' ', ',\n', first).upper()}!",
        f"{second[:40]}x{second[41:]} and {third}",
        corpus.prose(rng, 300, "south"),
        first[:60],
    ]
    docs = corpus.create_numbered_documents(spark, texts)
    benchmark = table(spark, BENCHMARK_SCHEMA, items)
    leaks = find_leaks(docs, benchmark, block_chars=block_chars).drop("item_chars")
    short_item_leaks = [
        (doc_id, 6, 0)
        for doc_id, text in enumerate(texts)
        if re.search(r"(?i)\bla\b", text)
    ]
    assert short_item_leaks and to_multiset(leaks) == to_multiset(
        [(0, 1, 0), (0, 1, 0), (1, 2, 1), (1, None, 0), *short_item_leaks]
    )
    clean_docs = drop_contaminated(
        docs, benchmark, block_chars=block_chars, harmless_chars=2
    )
    assert to_multiset(clean_docs.select("doc_id")) == to_multiset([(2,), (3,)])


def test_short_items_require_exact_match_at_word_boundaries(spark):
    question = "世界上海拔最高的山峰位于哪个国家呢"
    texts = [
        f"老师问{question}大家都不知道",
        "Who won?",
        "so, WHO  won",
        "who wan",
        "anywho won",
        "who wonders who won",
    ]
    docs = corpus.create_numbered_documents(spark, texts)
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, f"{question}？"), (2, "Who won")])
    assert to_multiset(find_leaks(docs, benchmark)) == to_multiset(
        [(0, 1, 0, 17), (1, 2, 0, 7), (2, 2, 0, 7), (5, 2, 0, 7)]
    )
    assert to_multiset(
        drop_contaminated(docs, benchmark).select("doc_id")
    ) == to_multiset([(3,), (4,)])


def test_broadcasts_one_bounded_benchmark_block_at_a_time(spark, monkeypatch):
    rng = random.Random(6)
    blocks = []
    original_broadcast = spark.sparkContext.broadcast
    items = [corpus.prose(rng, 12) for _ in range(6)]

    def broadcast_spy(index: ItemIndex):
        assert sum(map(len, index.texts)) <= 200 and not any(
            block._jbroadcast.isValid() for block in blocks
        )
        blocks.append(original_broadcast(index))
        return blocks[-1]

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    leaks = find_leaks(
        corpus.create_numbered_documents(spark, items),
        table(spark, BENCHMARK_SCHEMA, enumerate(items)),
        block_chars=200,
    )
    assert (
        to_multiset(leaks.select("doc_id", "item_id"))
        == to_multiset([(i, i) for i in range(6)])
        and len(blocks) > 1
    )


def test_handles_edge_case_rows_and_empty_benchmark(spark):
    rows = corpus.make_edge_case_rows()
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, rows[4][1]), (2, rows[7][1])])
    assert to_multiset(
        find_leaks(docs, benchmark).select("doc_id", "item_id")
    ) == to_multiset([(5, 1), (5, 1), (None, 2)])
    assert drop_contaminated(docs, benchmark).count() == len(rows) - 3
    corpus.assert_preserves_conflicting_columns(drop_contaminated(docs, benchmark))
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
