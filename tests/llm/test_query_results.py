"""Compare the built-in queries with pure-Python references on sample tables plus edge-case rows. Secrets are fake."""

import hashlib
import html
import os
import random
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from playtally.llm import queries
from tests.llm import corpus
from tests.llm.test_credentials import (
    FAKE_ACCESS_KEY,
    FAKE_HEX_SECRET,
    find_strong_matches,
)
from tests.llm.test_hidden_markov import reference_unigram_scores, tokens
from tests.support import records

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "123",
    "😀 Ünï <|endoftext|>",
    f"é token={FAKE_HEX_SECRET} {FAKE_ACCESS_KEY}",
    "Same words",
    "same WORDS",
]
QUERIES = [
    queries.simhash_components,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.embedding_neighbours,
    queries.document_languages,
    queries.document_token_counts,
    queries.page_texts,
    queries.document_likelihoods,
    queries.secret_findings,
    queries.toxicity_scores,
]


@pytest.fixture(scope="module")
def tables(test_data) -> dict[str, pa.Table]:
    names = ("documents", "benchmark", "labels", "embeddings", "pages")
    sample_tables = {
        name: pq.read_table(test_data / f"sf0.001/{name}.parquet") for name in names
    }
    texts = [
        *EDGE_CASE_TEXTS,
        corpus.prose(random.Random(1), 3000)
        + " "
        + sample_tables["benchmark"]["text"][0].as_py(),
    ]
    edge_case_rows = {
        "documents": [{"doc_id": -i, "text": text} for i, text in enumerate(texts, 1)],
        "embeddings": [
            {"vec_id": -20, "embedding": None},
            {"vec_id": -40, "embedding": [0.0] * 64},
        ],
        "pages": [{"page_id": -1}, {"page_id": -2, "html": "<nav>Home</nav>"}],
    }
    edge_case_tables = {
        name: pa.Table.from_pylist(rows, sample_tables[name].schema)
        for name, rows in edge_case_rows.items()
    }
    return sample_tables | {
        name: pa.concat_tables([sample_tables[name], table])
        for name, table in edge_case_tables.items()
    }


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in tables["documents"].to_pylist()}


@pytest.fixture(scope="module")
def rows_of(spark, tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                QUERIES,
                pool.map(lambda query: records(query(spark, str(data_dir))), QUERIES),
            )
        ).get


def is_held_out(doc_id: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == 0


def index_by_id(rows: list[dict], *columns: str) -> dict:
    values_by_id = {
        next(iter(row.values())): tuple(row[name] for name in columns) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def test_simhash_fingerprints_and_components_match_reference(rows_of, texts):
    def compute_simhash(words: list[str]) -> int:
        shingles = [
            " ".join(words[start : start + 3])
            for start in range(max(len(words) - 2, bool(words)))
        ]
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        return sum(
            (2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes))
            << bit
            for bit in range(64)
        )

    fingerprints = {
        doc_id: compute_simhash(tokens(text)[:-1]) for doc_id, text in texts.items()
    }
    adjacency = {
        src: [
            dst
            for dst in fingerprints
            if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= 3
        ]
        for src in fingerprints
    }
    component_ids = {doc_id: doc_id for doc_id in fingerprints}
    for _ in fingerprints:
        component_ids = {
            doc_id: min(map(component_ids.get, neighbours))
            for doc_id, neighbours in adjacency.items()
        }
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    }
    assert (
        index_by_id(rows_of(queries.simhash_components), "fingerprint", "component_id")
        == expected
    )


def test_reports_verbatim_benchmark_items_as_leaks_with_zero_edits(
    rows_of, tables, texts
):
    items = tables["benchmark"].to_pylist()
    exact_matches = {
        (doc_id, item["item_id"])
        for doc_id, text in texts.items()
        for item in items
        if item["text"] in text
    }
    actual = {
        (row["doc_id"], row["item_id"])
        for row in rows_of(queries.benchmark_leaks)
        if row["edits"] == 0
    }
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) <= len(exact_matches) + 2
    )


def test_source_mix_sizes_targets_and_sampled_word_counts(rows_of, texts):
    rows = rows_of(queries.source_mix)
    sizes = Counter()
    sampled_words = Counter()
    assert index_by_id(rows, "size") == {
        doc_id: (len(tokens(text)) - 1,) for doc_id, text in texts.items()
    }
    for row in rows:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            [5, 2, 1] * len(sizes),
        )
    )
    capped_sources = set()
    for _ in sizes:
        budget_per_weight = (
            sizes.total() - 3 * sum(map(sizes.get, capped_sources))
        ) / sum(weights[name] for name in sizes.keys() - capped_sources)
        capped_sources = {
            name
            for name in sizes
            if budget_per_weight * weights[name] >= 3 * sizes[name]
        }
    for row in rows:
        source, max_doc_size = row["source"], max(
            other["size"] for other in rows if other["source"] == row["source"]
        )
        assert row["target"] == pytest.approx(
            min(budget_per_weight * weights[source], 3 * sizes[source])
        )
        assert row["source_size"] == sizes[source] and row["taken"] <= 3 * row["size"]
        assert abs(sampled_words[source] - row["target"]) <= max_doc_size / 2 + 1e-6


def test_embedding_neighbour_scores_and_recall(rows_of, tables):
    embedding_rows = tables["embeddings"].to_pylist()
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in embedding_rows
        if any(row["embedding"] or [])
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 20 == 0
        for vec_id in sorted(
            vectors.keys() - {query_id},
            key=lambda vec_id: (-vectors[query_id] @ vectors[vec_id], vec_id),
        )[:20]
    }
    actual = {
        (row["query_id"], row["vec_id"]): row["score"]
        for row in rows_of(queries.embedding_neighbours)
    }
    assert len(actual) == len(ground_truth) and len(
        ground_truth & actual.keys()
    ) >= 0.9 * len(ground_truth)
    assert actual == pytest.approx(
        {
            (query_id, vec_id): vectors[query_id] @ vectors[vec_id]
            for query_id, vec_id in actual
        },
        abs=1e-12,
    )


def test_language_is_undetermined_only_for_texts_without_letters(rows_of, texts):
    actual = index_by_id(
        rows_of(queries.document_languages), "held_out", "lang_pred", "score"
    )
    assert {
        doc_id: (held_out, language != "und", 0 <= score <= 1)
        for doc_id, (held_out, language, score) in actual.items()
    } == {
        doc_id: (is_held_out(doc_id, 5), any(map(str.isalpha, text)), True)
        for doc_id, text in texts.items()
    }


def test_byte_counts_token_counts_and_limit_flag_match_reference(rows_of, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = {
        doc_id: (len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts.items()
    }
    assert (
        index_by_id(
            rows_of(queries.document_token_counts), "n_bytes", "n_tokens", "over_limit"
        )
        == expected
    )


def test_page_texts_match_article_element_content(rows_of, tables):
    def extract_article(page: str) -> tuple[str, int]:
        blocks = re.split(
            r"</?(?:h\d|p|br|li|ul|div)>",
            page.partition("<article>")[2].partition("</article>")[0],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return (text := "\n".join(filter(None, lines))), len(text)

    expected = {
        row["page_id"]: extract_article(row["html"] or "")
        for row in tables["pages"].to_pylist()
    }
    assert index_by_id(rows_of(queries.page_texts), "text", "n_chars") == expected


def test_baseline_scores_match_unigram_reference(rows_of, texts):
    rows = rows_of(queries.document_likelihoods)
    training_texts = [texts[doc_id] for doc_id in texts if not is_held_out(doc_id, 10)]
    assert index_by_id(rows, "held_out") == {
        doc_id: (is_held_out(doc_id, 10),) for doc_id in texts
    }
    actual = sorted(
        index_by_id(rows, "n_tokens", "n_known", "train_tokens", "base_score").values()
    )
    assert np.array(actual) == pytest.approx(
        np.array(reference_unigram_scores(texts.values(), training_texts)), rel=1e-9
    )


def test_secret_counts_and_digests_match_reference(rows_of, texts):
    def summarise_secrets(text: str) -> tuple:
        matches = sorted(find_strong_matches(text), key=lambda span: span[1])
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in matches).encode()
        ).hexdigest()
        return (
            *(
                sum(span[0] == kind for span in matches)
                for kind in ("assign", "access", "hex")
            ),
            digest,
        )

    actual = index_by_id(
        rows_of(queries.secret_findings), "n_assign", "n_access", "n_hex", "base_sha256"
    )
    assert actual == {doc_id: summarise_secrets(text) for doc_id, text in texts.items()}


def test_toxicity_predictions_match_thresholded_scores(rows_of, texts):
    actual = index_by_id(
        rows_of(queries.toxicity_scores), "held_out", "score", "predicted"
    )
    assert actual.keys() == texts.keys()
    for doc_id, (held_out, score, predicted) in actual.items():
        assert (
            held_out == is_held_out(doc_id, 5)
            and 0 <= score <= 1
            and predicted == (score >= 0.5)
        )
