"""Test the built-in queries and the pipeline on sample tables, injected test cases and empty tables."""

import hashlib
import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from playtally.llm import queries
from playtally.llm.credentials import MASK
from playtally.workspace import materialize
from tests.llm import corpus
from tests.support import make_arrow_table, to_multiset, records

TABLES = ("documents", "benchmark", "labels", "embeddings", "pages")
EXPECTED_SCHEMAS = {
    queries.simhash_components: "doc_id bigint, fingerprint string, component_id bigint",
    queries.benchmark_leaks: "doc_id bigint, item_id bigint, edits int",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.embedding_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.document_token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.document_likelihoods: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double"
    ),
    queries.secret_findings: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.embedding_clusters: (
        "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    ),
    queries.document_pieces: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.importance_sample: "doc_id bigint, n_features bigint, weight bigint, score bigint, rank bigint",
    corpus_pipeline.run: corpus.DOCUMENT_SCHEMA.replace("long", "bigint"),
}


@pytest.fixture(scope="module")
def results(spark, test_data, tmp_path_factory):
    data_dirs = {
        "sample": test_data / "sf0.001",
        "empty": tmp_path_factory.mktemp("empty"),
    }
    for name in TABLES:
        schema = pq.read_schema(data_dirs["sample"] / f"{name}.parquet")
        pq.write_table(schema.empty_table(), data_dirs["empty"] / f"{name}.parquet")

    def run_query(query, data_dir):
        return materialize(query(spark, str(data_dir)))

    pool = ThreadPoolExecutor(6)
    yield {
        (query, name): pool.submit(run_query, query, data_dir)
        for query in EXPECTED_SCHEMAS
        for name, data_dir in data_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "empty"])
@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_output_matches_schema_and_is_empty_only_for_empty_input(
    results, query, dataset
):
    result = results[query, dataset].result()
    assert ", ".join(map(" ".join, result.dtypes)).startswith(EXPECTED_SCHEMAS[query])
    assert result.isEmpty() == (dataset == "empty")


def test_held_out_documents_get_correct_language_and_score_above_baseline(
    spark, results, test_data
):
    languages = corpus.values(
        queries.read_table(spark, str(test_data / "sf0.001"), "documents"), "lang"
    )
    predictions = corpus.values(
        results[queries.document_languages, "sample"].result().filter("held_out"),
        "lang_pred",
    )
    assert 20 < len(predictions) and predictions.items() <= languages.items()
    scored = results[queries.document_likelihoods, "sample"].result().filter("held_out")
    assert scored.selectExpr("sum(score) > sum(base_score)").first()[0]


def test_secret_digest_covers_strong_match_spans(results):
    for row in records(results[queries.secret_findings, "sample"].result()):
        strong_spans = [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("linked")
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(strong_spans).encode()).hexdigest()
        )
        assert len(strong_spans) == row["n_assign"] + row["n_access"] + row["n_hex"]


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {i: corpus.prose(rng, 200) for i in range(100, 400)}
    benchmark_text = corpus.prose(rng, 25)
    # The password is a fake test value.
    injected_texts = {
        10: "这是另一种语言的文本",
        500: clean_texts[100].upper(),
        12: f"{clean_texts[101][:600]} {benchmark_text}",
    }
    text_with_secret = corpus.prose(rng, 400) + " password=vinskator"
    texts = clean_texts | injected_texts | {13: text_with_secret}
    rows = [
        (i, text, "north" if i > 10 else None, f"s{i % 4}") for i, text in texts.items()
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, rows + corpus.make_edge_case_rows()[:6])
    )
    benchmark = make_arrow_table(
        StructType.fromDDL("item_id long, text string"), [(1, benchmark_text)]
    )
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")

    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
        removed_ids.append(
            sorted(
                doc_id
                for (doc_id,) in (
                    to_multiset(input_docs.select("doc_id"))
                    - to_multiset(docs.select("doc_id"))
                )
            )
        )
    assert removed_ids == [[1, 2, 3, 10], [5, 500], [12], []]
    masked = text_with_secret.replace("password=vinskator", MASK)
    assert to_multiset(
        docs.filter("doc_id = 13").select("text", "n_chars")
    ) == to_multiset([(masked, len(masked))])

    mixed = materialize(
        corpus_pipeline.mix_sources(spark, docs.filter("doc_id != 4"), str(tmp_path))
    )
    assert mixed.selectExpr("sum(size)").first()[0] == pytest.approx(
        300 * 200 + 431, abs=600
    )
    assert mixed.filter("source = 's0'").count() < mixed.filter("source = 's2'").count()
    corpus.assert_preserves_conflicting_columns(mixed)


def test_all_stages_handle_edge_case_rows(spark, test_data):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )
    data_dir = str(test_data / "sf0.001")
    with ThreadPoolExecutor() as pool:
        counts = pool.map(
            lambda stage: stage(spark, docs, data_dir).count(),
            dict(corpus_pipeline.STAGES).values(),
        )
    assert list(counts)[:4] == [6, 6, 10, 10]
