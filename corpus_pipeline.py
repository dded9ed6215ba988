"""Build a training mix from raw documents in five stages, each reading the previous stage's Parquet output.

Every stage takes a session, the current documents and the input table directory. See each stage's operator
in `playtally.llm` for how it handles null, empty, long and duplicate texts, empty tables and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from playtally.llm import credentials, decontamination, language_id, mixing, simhash
from playtally.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    mix_by_source_order,
    read_table,
)
from playtally.workspace import Scratch, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the documents' labels, and drop texts with no letters or no matching language."""
    return language_id.drop_unidentified(docs, language_id.train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the smallest id in each group. Texts without words form a single group."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every text and recompute `n_chars`. No rows are dropped, and nulls are preserved."""
    return credentials.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source, emitting zero to three copies of each document, numbered by `epoch`."""
    return mixing.explode_copies(mix_by_source_order(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from `documents` in `sf_dir`. Only the final output is kept in the shared folder."""
    docs, (*intermediate_stages, (_, final_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with Scratch(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
