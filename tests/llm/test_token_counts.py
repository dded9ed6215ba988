import os
import random
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playtally.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    prefix_token_counts,
    truncate_to_tokens,
)
from tests.llm import corpus
from tests.support import records

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    " ",
    "\x1c",
    "\x85",
    "'",
    "'s",
    "'ll",
    "'re",
    "l",
    "e",
    "the",
    "aaaa",
    "ing",
    "unbelievable",
    "É",
    "0",
    "2024",
    "²",
    "...",
    "!",
    "=",
    "<|",
    "<|endoftext|>",
    "😀",
    "漢字",
    "́",
    "࢏",
]
texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    return PrefixCounter(tokenizer_file)


@pytest.fixture(scope="module")
def library_count(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=1000, deadline=None, database=None)
@given(texts)
@example("a \nb we'll  <|endoftext|><|endoftext|>'s " + "a" * 70 + "=" * 130)
def test_prefix_counts_match_reference_tokenizer(counter, library_count, text):
    assert counter.prefix_counts(text) == [
        library_count(text[:end]) for end in range(1, len(text) + 1)
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(texts, min_size=1, max_size=4), st.integers(0, 12))
def test_measure_returns_totals_and_longest_prefixes_within_limit(
    counter, library_count, batch, max_tokens
):
    def get_max_prefix_length(text: str) -> int:
        valid_lengths = [
            end
            for end in range(len(text) + 1)
            if library_count(text[:end]) <= max_tokens
        ]
        return valid_lengths[-1]

    totals, lengths = counter.measure(batch, max_tokens)
    assert totals.tolist() == list(map(library_count, batch))
    assert lengths == list(map(get_max_prefix_length, batch))


def test_counts_tokens_in_very_long_word(counter, library_count):
    word = "".join(random.Random(1).choices("aeinrst", k=100_000))
    assert counter.measure([word], 10)[0][0] == library_count(word)


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(tokenizer_file.with_name("word_bpe_49k.json"))


def test_handles_edge_case_rows(spark, tokenizer_file, library_count):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )
    token_counts = count_tokens(docs, tokenizer_file, 20)
    assert [row["n_tokens"] for row in records(token_counts)] == [
        library_count(row[1]) for row in corpus.make_edge_case_rows()
    ]
    corpus.assert_preserves_conflicting_columns(token_counts)
    for row in records(truncate_to_tokens(docs, tokenizer_file, 20)):
        assert library_count(row["text"]) == min(row["n_tokens"], 20)
    prefix_counts = corpus.values(
        prefix_token_counts(docs.filter("doc_id < 3"), tokenizer_file), "prefix_tokens"
    )
    assert (prefix_counts[1], prefix_counts[2], prefix_counts[-7][-1]) == (
        [],
        [],
        library_count(corpus.make_edge_case_rows()[-1][1]),
    )
