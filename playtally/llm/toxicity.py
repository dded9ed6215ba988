"""Toxicity scoring on deobfuscated text.

The classifier is a noisy-OR model: each word or stem independently makes a text toxic with a learned
probability, and a small leak term covers all other causes. An insult therefore has the same weight
regardless of text length, and harmless words that merely co-occur with insults are explained away.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    log,
    try_divide,
    when,
    xxhash64,
)

from playtally.llm.deobfuscation import Decoder, deobfuscate_texts
from playtally.llm.kneser_ney import SortedHashes
from playtally.llm.letters import SPACE, Letters, normalise_texts
from playtally.llm.tasks import map_batches, pieces, make_text_udf
from playtally.workspace import materialize

STEM_LENGTHS = (4, 6)

_HASH_BASE = 0x100000001B3
# G-test critical value for association between a feature and the label at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
# Smoothing prior: a pseudo-count of non-toxic texts added for every feature.
_PRIOR_TEXTS = 1.0
_FITTING_STEPS = 200


@dataclass(frozen=True)
class ToxicityModel:
    decoder: Decoder
    features: SortedHashes
    chances: np.ndarray
    leak: float

    def present(self, letters: Letters) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, feature index) pairs for the model features found in each text."""
        text_idx, hashes = _word_features(letters)
        feature_idx = self.features.find(hashes)
        stride = len(self.features) + 1
        is_known = feature_idx < len(self.features)
        return np.divmod(
            np.unique(text_idx[is_known] * stride + feature_idx[is_known]), stride
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.combine(
            *self.present(self.decoder.restore(texts.to_pylist())), len(texts)
        )

    def combine(
        self, text_idx: np.ndarray, feature_idx: np.ndarray, num_texts: int
    ) -> np.ndarray:
        return 1 - (1 - self.leak) * np.exp(
            np.bincount(text_idx, np.log1p(-self.chances[feature_idx]), num_texts)
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train the spelling model on all `docs` and the classifier on those with `labels` (`doc_id`, `toxic`).

    The classifier is fitted on at most `max_examples` labelled texts, sampled by id hash, and keeps every
    word and stem significantly associated with toxicity. Null labels are ignored, conflicting labels resolve
    to toxic, and an id with several texts counts as one example. With no examples, every text scores 0.
    """
    decoder = Decoder.train(docs)
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("int") > 0).alias("toxic"))
    sampled_labels = broadcast(
        materialize(
            doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
    )
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "toxic")
    )
    examples = deobfuscate_texts(examples.agg(F.max("text").alias("text")), decoder)
    examples = materialize(examples.select("toxic", col("restored").alias("text")))

    num_examples, num_toxic = examples.agg(count("*"), count_if("toxic")).first()
    selected_features = _select_toxic_features(examples, num_examples, num_toxic)
    hashes = selected_features["feature"].to_numpy().view(np.uint64)
    features = SortedHashes(hashes)
    doc_freqs = np.zeros(len(hashes))
    doc_freqs[features.find(hashes)] = selected_features["texts"].to_numpy()
    model = ToxicityModel(
        decoder,
        features,
        np.full(len(features), 0.1),
        num_toxic / (num_examples + 1) / 2,
    )

    # Expectation maximisation: split responsibility for each toxic text among its causes by their current probabilities.
    text_idx, feature_idx = _example_feature_pairs(examples.filter("toxic"), model)
    for _ in range(_FITTING_STEPS):
        inverse_scores = 1 / model.combine(text_idx, feature_idx, num_toxic)
        probs = (
            model.chances
            * np.bincount(feature_idx, inverse_scores[text_idx], len(features))
            / (doc_freqs + _PRIOR_TEXTS)
        )
        model = replace(
            model,
            chances=probs,
            leak=max(model.leak * inverse_scores.sum(), min(num_toxic, 0.5))
            / (num_examples + 1),
        )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability, from 0 to 1, that the text would be labelled toxic.

    Only `text` is read, without truncation. Texts with no model features, including null and empty ones, get the leak
    probability. Duplicate rows are preserved. An existing `score` column is overwritten, and all others are kept.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession, lambda texts: model_bc.value.score(texts), "double"
    )
    return docs.withColumn("score", score_udf("text"))


def _word_features(letters: Letters) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and polynomial hash of each word (with its trailing space) and each stem of longer words."""
    spaces = np.flatnonzero(letters.symbols == SPACE)
    is_word = np.diff(spaces) > 1
    start = spaces[:-1][is_word] + 1
    end = spaces[1:][is_word] + 1
    offsets = np.arange(len(letters.symbols)) - np.repeat(
        spaces + 1, np.diff(spaces, append=len(letters.symbols))
    )
    offsets[end - 1] = end - 1 - start
    powers = np.cumprod(np.full(offsets.max(initial=0) + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.cumsum(letters.symbols * powers.take(offsets, mode="clip"))

    text_idx = np.repeat(
        np.arange(len(letters.starts) - 1),
        np.diff(np.searchsorted(start, letters.starts)),
    )
    index_arrays = [text_idx]
    hash_arrays = [prefix_sums[end - 1] - prefix_sums[start - 1]]
    for length in STEM_LENGTHS:
        long_words = np.flatnonzero(end - start > length)
        index_arrays.append(text_idx[long_words])
        hash_arrays.append(
            prefix_sums[start[long_words] + length - 1]
            - prefix_sums[start[long_words] - 1]
        )
    return np.concatenate(index_arrays), np.concatenate(hash_arrays)


def _select_toxic_features(
    examples: DataFrame, num_examples: int, num_toxic: int
) -> pa.Table:
    """Return the features significantly more frequent in toxic examples, with their document frequency in `texts`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in pieces(batch, max_bytes=2**21)
        ):
            text_idx, hashes = _word_features(
                normalise_texts(chunk["text"].to_pylist())
            )
            features, feature_idx = np.unique(hashes, return_inverse=True)
            feature_idx, text_idx = np.divmod(
                np.unique(feature_idx * len(chunk) + text_idx), len(chunk)
            )
            toxic_freq = np.bincount(
                feature_idx[chunk["toxic"].to_numpy(zero_copy_only=False)[text_idx]],
                minlength=len(features),
            )
            yield pa.record_batch(
                {
                    "feature": features.view(np.int64),
                    "texts": np.bincount(feature_idx),
                    "toxic": toxic_freq,
                }
            )

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0,
            2 * observed * log(try_divide(observed, doc_freq * expected_rate)),
        ).otherwise(0)

    doc_freq = col("texts")
    toxic_freq = col("toxic")
    base_rate = num_toxic / max(num_examples, 1)
    counts = map_batches(
        examples, count_partition, "feature long, texts long, toxic long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum(doc_freq).alias("texts"), F.sum(toxic_freq).alias("toxic")
    )
    g_statistic = g_test_term(toxic_freq, base_rate) + g_test_term(
        doc_freq - toxic_freq, 1 - base_rate
    )
    return counts.filter(
        (toxic_freq > doc_freq * base_rate) & (g_statistic >= _SIGNIFICANCE_THRESHOLD)
    ).toArrow()


def _example_feature_pairs(
    examples: DataFrame, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the (example index, feature index) pairs for the model features found in each example."""
    model_bc = examples.sparkSession.sparkContext.broadcast(model)

    def extract_features(texts: pa.Array) -> list[np.ndarray]:
        text_idx, feature_idx = model_bc.value.present(
            normalise_texts(texts.to_pylist())
        )
        return np.split(
            feature_idx.astype(np.int32),
            np.searchsorted(text_idx, np.arange(1, len(texts))),
        )

    feature_lists = examples.select(
        make_text_udf(examples.sparkSession, extract_features, "array<int>")("text")
    ).toArrow()[0]
    return (
        pc.list_parent_indices(feature_lists).to_numpy(),
        pc.list_flatten(feature_lists).to_numpy(),
    )
