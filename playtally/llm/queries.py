"""Queries that run the operators with production settings, given a SparkSession and a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text),
`labels` (doc_id, toxic), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from playtally.llm import (
    credentials,
    hidden_markov,
    importance,
    language_id,
    mixing,
    toxicity,
)
from playtally.llm.centroids import cluster_vectors
from playtally.llm.columns import is_held_out, is_training
from playtally.llm.decontamination import find_leaks
from playtally.llm.main_text import extract_main_text
from playtally.llm.neighbours import nearest_neighbours
from playtally.llm.sentence_pieces import PACKED_ID_DTYPE, round_trip_texts
from playtally.llm.simhash import near_duplicate_groups
from playtally.llm.token_counts import count_tokens
from playtally.sources import storage

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SOURCE_WEIGHTS = (5, 2, 1)
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
EMBEDDING_DIMENSIONS = 64
NUM_CLUSTERS = 8
CLUSTER_ITERATIONS = 10
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SAMPLE_PERCENT = 25
MIN_SAMPLE_WORDS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        storage.literal_path(storage.join(data_dir, f"{name}.parquet"))
    )


def mix_by_source_order(docs: DataFrame) -> DataFrame:
    """Resample the corpus to the same word count, cycling source weights 5, 2, 1 and preferring higher-quality prose."""
    return mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        mixing.prose_quality("text"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and edit distance."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repeats."""
    mixed = mix_by_source_order(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_STRIDE == 0), embeddings, NUM_NEIGHBOURS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train_language_model(docs.filter(is_training(CLASSIFIER_FOLDS)))
    held_out = is_held_out(CLASSIFIER_FOLDS).alias("held_out")
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "accepted"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte count, token count and truncation point for a 1,024-token context window."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path, CONTEXT_TOKENS
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return token_counts.select(
        "doc_id", n_bytes, "n_tokens", over_limit, "fitting_chars"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-likelihood under hidden Markov and unigram models trained on 90% of the documents."""
    scored = hidden_markov.score_documents(
        read_table(spark, data_dir, "documents"), is_training(LANGUAGE_MODEL_FOLDS)
    )
    return scored.select(
        "doc_id",
        is_held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
        *scored.columns[1:],
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of strong-rule matches, plus all spans as kind:start:end."""
    strong_kinds = [rule.name for rule in credentials.STRONG_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return credentials.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.train_toxicity_model(
        docs, labels.filter(is_training(CLASSIFIER_FOLDS))
    )
    held_out = is_held_out(CLASSIFIER_FOLDS).alias("held_out")
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out, "score", predicted
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of eight clusters, with its squared distance, the inertias and a centroid digest."""
    embeddings = read_table(spark, data_dir, "embeddings")
    assignments, clusters = cluster_vectors(
        embeddings, EMBEDDING_DIMENSIONS, NUM_CLUSTERS, CLUSTER_ITERATIONS
    )
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
        "centroid_sha256"
    )
    summaries = clusters.select("cluster", "cluster_inertia", "inertia", digest)
    return assignments.join(broadcast(summaries), "cluster").select(
        *assignments.columns, *summaries.columns[1:]
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text."""
    model_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    return round_trip_texts(
        read_table(spark, data_dir, "documents"), model_file
    ).select(
        "doc_id",
        (octet_length("piece_ids") / PACKED_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        sha2("piece_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark, and its rank if it is in the 25% sample."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = importance.fit_importance(docs, read_table(spark, data_dir, "benchmark"))
    weighted_docs = importance.add_importance_weights(docs, model).drop("text")
    return importance.sample_documents(
        weighted_docs, SAMPLE_PERCENT, MIN_SAMPLE_WORDS
    ).drop("n_words")
