import hashlib
import math
import random
import re
import zlib
from collections import Counter
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import importance, queries
from playtally.llm.importance import (
    HashedNgramFeatures,
    sample_documents,
    fit_importance,
    resample_documents,
    add_importance_weights,
)
from tests.llm import corpus
from tests.support import to_multiset, table

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def hash_ngrams(text, max_words=2, num_buckets=10_000):
    words = tokenize_words(text)
    ngrams = (
        words[i : i + length]
        for length in range(1, max_words + 1)
        for i in range(len(words) - length + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]


def gumbel_noise(doc_id):
    digest = hashlib.sha256(
        f"7:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def reference_importance_sample(rows, target, percent=25):
    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        n: math.floor(
            1000
            * math.log(
                (target_counts[n] + 1)
                * source_total
                / ((source_counts[n] + 1) * target_total)
            )
        )
        for n in source_counts
    }
    results, eligible = [], []
    for doc_id, text in rows:
        features = hash_ngrams(text)
        weight = sum(map(log_ratios.get, features)) // len(features) if features else 0
        results.append(
            [doc_id, len(features), weight, weight + gumbel_noise(doc_id), None]
        )
        if len(tokenize_words(text)) >= 20:
            eligible.append(results[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[-1] = rank
    return to_multiset(results)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text() | st.text("aZ9_ é\n\x1c\x85@[`{/:"),
    st.integers(1, 4),
    st.sampled_from([1, 5, 1000]),
)
def test_incremental_checksums_match_ngram_hashes_across_chunks(
    text, max_words, chunk_bytes
):
    with mock.patch.object(importance, "_STRETCH_BYTES", chunk_bytes):
        word_counts, feature_chunks = zip(
            *HashedNgramFeatures(max_words, 997).of(text.encode())
        )
    assert sum(word_counts) == len(tokenize_words(text))
    assert sorted(bucket for chunk in feature_chunks for bucket in chunk) == sorted(
        hash_ngrams(text, max_words, 997)
    )


@pytest.mark.parametrize("percent", [0, 60, 100])
def test_edge_case_rows_match_brute_force(spark, percent):
    target = [None, "", corpus.prose(random.Random(1), 300, "south")] * 2
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )
    docs = docs.selectExpr(
        "*",
        *[
            f"'x' AS {name}"
            for name in ("rank", "score", "weight", "eligible", "_piece")
        ],
    )
    sampled = sample_documents(
        add_importance_weights(
            docs, fit_importance(docs, corpus.create_numbered_documents(spark, target))
        ),
        percent,
    )
    assert to_multiset(sampled.select(*COLUMNS)) == reference_importance_sample(
        [row[:2] for row in corpus.make_edge_case_rows()], target, percent
    )
    corpus.assert_preserves_conflicting_columns(sampled)


def test_ties_at_cutoff_prefer_smaller_ids_regardless_of_partitioning(
    spark, configured
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (doc_id, 20, -gumbel_noise(doc_id)) for doc_id in [None, *range(399, 0, -1)]
    ] + [(0, 19, 10**6), (-1, None, 10**6)]
    sampled = sample_documents(
        table(spark, "doc_id long, n_words long, weight long", rows).repartition(5)
    )
    assert corpus.values(sampled, "rank") == {
        row[0]: row[0] if row[0] in range(1, 101) else None for row in rows
    }


def test_resampling_favors_target_distribution_and_preserves_documents(spark):
    rng = random.Random(3)
    languages = enumerate(["north", "south"] * 200)
    docs = corpus.documents(
        spark, [(n, corpus.prose(rng, 60, lang), lang) for n, lang in languages]
    )
    target = corpus.create_numbered_documents(
        spark, [corpus.prose(rng, 30_000, "south")]
    )
    sampled = resample_documents(docs, target, HashedNgramFeatures(1, 4096), percent=10)
    assert sorted(corpus.values(sampled, "rank").values()) == list(range(1, 41))
    assert sampled.filter("lang = 'south'").count() >= 36
    assert not to_multiset(sampled.select(docs.columns)) - to_multiset(docs)


def test_handles_empty_tables(spark):
    rows = [(n, corpus.prose(random.Random(n), 30)) for n in range(8)]
    empty = corpus.documents(spark, [])
    docs = corpus.documents(spark, rows)
    assert (
        resample_documents(empty, docs).collect()
        == resample_documents(empty, empty).collect()
        == []
    )
    sampled = sample_documents(
        add_importance_weights(docs, fit_importance(docs, empty))
    )
    assert to_multiset(sampled.select(*COLUMNS)) == reference_importance_sample(
        rows, []
    )


def test_query_matches_brute_force(spark, test_data):
    folder = str(test_data / "sf0.01")
    texts = corpus.values(queries.read_table(spark, folder, "documents"), "text")
    target = corpus.values(
        queries.read_table(spark, folder, "benchmark"), "text", "item_id"
    )
    result = queries.importance_sample(spark, folder)
    assert result.dtypes == [(name, "bigint") for name in COLUMNS]
    assert to_multiset(result) == reference_importance_sample(
        list(texts.items()), target.values()
    )
