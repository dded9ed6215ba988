"""Sample documents that resemble a target corpus, using importance resampling (Xie et al., 2023).

Both corpora are modelled as bags of hashed word n-grams. A document's weight is the mean target-to-source
log-likelihood ratio of its n-grams. Taking the top weights after adding Gumbel noise gives a sample without
replacement. Log ratios are fixed-point integers (thousandths), so sums do not depend on summation order.

Texts are read twice and never shuffled; each task emits at most one count per bucket.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat
from math import floor, log
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    when,
)

from playtally.llm.tasks import map_batches, pieces, sanitise_text, make_text_udf
from playtally.operators.skew import number_rows
from playtally.workspace import materialize

FIXED_POINT_SCALE = 1000
# Capped because the gains of all buckets are held on the driver and broadcast.
MAX_BUCKETS = 2**22

# Lowercases A-Z, keeps digits, letters and non-ASCII bytes, and maps everything else to a space.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_STRETCH_BYTES = 2**18
_COUNT_BATCH_BYTES = 2**21
_WEIGHTS_SCHEMA = "n_words long, n_features long, weight long"


class HashedNgramFeatures(NamedTuple):
    """Space-joined n-grams of 1 to `max_words` words, hashed by CRC-32 modulo `buckets`."""

    max_words: int = 2
    buckets: int = 10_000

    def of(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """For each chunk of `text`, yield its word count and the bucket ids of the n-grams that end in it."""
        normalised = text.translate(_WORD_BYTES) + b" "
        start = 0
        context = []
        while start < len(normalised):
            end = normalised.index(b" ", min(start + _STRETCH_BYTES, len(text))) + 1
            words = context + normalised[start:end].split()
            checksums = list(map(crc32, words))
            ngram_hashes = checksums[len(context) :]
            for offset in range(1, self.max_words):
                checksums = list(
                    map(crc32, words[offset:], map(crc32, repeat(b" "), checksums))
                )
                ngram_hashes += checksums[max(len(context) - offset, 0) :]
            yield len(words) - len(context), np.array(
                ngram_hashes, np.uint32
            ) % self.buckets
            start = end
            context = words[max(len(words) - self.max_words + 1, 0) :]

    def counts(self, texts: Iterable[bytes]) -> Counter:
        counts = np.bincount(
            np.concatenate(
                [bucket_ids for text in texts for _, bucket_ids in self.of(text)]
            )
        )
        return Counter(
            dict(zip(np.flatnonzero(counts).tolist(), counts[counts > 0].tolist()))
        )


class ImportanceModel(NamedTuple):
    """Hashed features and their `gains`: the target-to-source log ratio of each bucket, in thousandths."""

    features: HashedNgramFeatures
    gains: np.ndarray


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> ImportanceModel:
    """Fit per-bucket log ratios from the `text` columns of both tables, with add-one smoothing.

    Null and empty texts have no features, long texts are not truncated, and duplicate rows count each time.
    An empty table gives a uniform distribution over the buckets. Other columns are ignored.
    """
    if features.max_words < 1 or not 1 <= features.buckets <= MAX_BUCKETS:
        raise ValueError(
            f"features need at least one word, and 1 to {MAX_BUCKETS} buckets"
        )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for chunk in (
            chunk
            for batch in batches
            for chunk in pieces(batch, max_bytes=_COUNT_BATCH_BYTES)
        ):
            counts.update(features.counts(_as_bytes(chunk["text"])))
        yield pa.record_batch(
            {
                "bucket": pa.array(counts.keys(), "int32"),
                "n": pa.array(counts.values(), "int64"),
            }
        )

    def count_features(df: DataFrame, side: int) -> DataFrame:
        texts_df = df.select(sanitise_text("text").alias("text"))
        return map_batches(
            texts_df, compute_partial_counts, "bucket int, n long"
        ).withColumn("side", lit(side))

    counts_df = count_features(docs, 0).union(count_features(target, 1))
    sides, buckets, totals = (
        counts_df.groupBy("side", "bucket").sum("n").toArrow().columns
    )
    counts = np.ones((2, features.buckets), np.int64)
    counts[sides.to_numpy(), buckets.to_numpy()] += totals.to_numpy()
    source_total, target_total = counts.sum(axis=1).astype(float)
    ratios = counts[1] * source_total / (counts[0] * target_total)
    return ImportanceModel(
        features,
        np.array([floor(FIXED_POINT_SCALE * log(ratio)) for ratio in ratios.tolist()]),
    )


def add_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add `n_words`, `n_features` and `weight` (the mean feature gain, rounded down) for each `text`.

    Null and empty texts have no features and a weight of 0, and long texts are not truncated. Duplicate rows
    are kept and an empty table stays empty. Existing columns with these names are replaced; all others are kept.
    """
    features = model.features
    broadcast_gains = docs.sparkSession.sparkContext.broadcast(model.gains)

    def compute_weight(text: bytes) -> tuple[int, int, int]:
        chunk_stats = [
            (
                word_count,
                len(bucket_ids),
                int(broadcast_gains.value.take(bucket_ids).sum()),
            )
            for word_count, bucket_ids in features.of(text)
        ]
        n_words, n_features, total_gain = map(sum, zip(*chunk_stats))
        return n_words, n_features, total_gain // max(n_features, 1)

    weights = make_text_udf(
        docs.sparkSession,
        lambda texts: list(zip(*map(compute_weight, _as_bytes(texts)))),
        _WEIGHTS_SCHEMA,
    )("text")
    return docs.withColumns(
        {name: weights[name] for name in ("n_words", "n_features", "weight")}
    )


def sample_documents(
    weighted_df: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7
) -> DataFrame:
    """Add a `score` to every weighted document, and a 1-based `rank` to those that are sampled.

    The score is the weight plus Gumbel noise derived from the SHA-256 of `<seed>:<doc_id>`. Of the rows with
    at least `min_words` words, the top `percent` by score (rounded down) are sampled, with ties broken by
    ascending id. A null id is hashed as an empty string and sorts last in ties. Duplicate rows get consecutive
    ranks, and an empty table stays empty. Existing `score` and `rank` columns are replaced; all others are
    kept, and are therefore materialized with the intermediate result.

    The cutoff comes from a histogram of scores, whose range does not depend on the row count. Only rows at or
    above the cutoff are sorted, using range partitioning so that tied rows do not all land in one task.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be between 0 and 100")
    scored_df = weighted_df.drop("rank").withColumn(
        "score", col("weight") + _gumbel_noise(seed)
    )
    is_eligible = (col("n_words") >= min_words).eqNullSafe(True).alias("eligible")
    row_id = monotonically_increasing_id().alias("serial")
    staged_df = materialize(
        scored_df.select(struct("*").alias("row"), "score", is_eligible, row_id)
    )

    score_counts = sorted(
        staged_df.filter("eligible").groupBy("score").count().collect(), reverse=True
    )
    cumulative_counts = np.cumsum([count for _, count in score_counts], dtype=np.int64)
    sample_size = int(cumulative_counts[-1]) * percent // 100 if score_counts else 0
    cutoff_score = (
        score_counts[np.searchsorted(cumulative_counts, sample_size)].score
        if score_counts
        else 0
    )
    is_candidate = col("eligible") & (col("score") >= cutoff_score)

    order_by = [
        desc("score"),
        asc_nulls_last("row.doc_id"),
        asc("row.n_words"),
        asc("serial"),
    ]
    ranked_df = number_rows(
        staged_df.filter(is_candidate), ["eligible"], order_by, "place"
    )
    combined_df = ranked_df.unionByName(
        staged_df.filter(~is_candidate), allowMissingColumns=True
    )
    return combined_df.select(
        "row.*", when(col("place") <= sample_size, col("place")).alias("rank")
    )


def resample_documents(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    **sample_kwargs: int,
) -> DataFrame:
    """Return the rows of `docs` that `sample_documents` selects for similarity to `target`, with weights and ranks."""
    weighted_df = add_importance_weights(docs, fit_importance(docs, target, features))
    return sample_documents(weighted_df, **sample_kwargs).filter(
        col("rank").isNotNull()
    )


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        2**32
    )
    return F.floor(-FIXED_POINT_SCALE * ln(-ln(uniform)))
