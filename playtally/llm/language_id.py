"""Language identification: predict the language whose character model gives a text the lowest cross-entropy.

A text in an unknown language still has a best match, so its cross-entropy is also compared with that of
held-out texts in the predicted language. The comparison accounts for the higher variance of short texts.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    get,
    isnan,
    lit,
    percentile,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from playtally.llm.columns import unique_column_name
from playtally.llm.kneser_ney import CharacterModels, NgramCounts, count_ngrams
from playtally.llm.letters import normalise_texts
from playtally.llm.model_blocks import ENTROPIES_SCHEMA, ModelBlocks
from playtally.llm.tasks import sanitise_text, make_text_udf
from playtally.workspace import Scratch

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 10
# Beyond about this many symbols, topic and style dominate and cross-entropy variance stops decreasing.
_SATURATION_LENGTH = 1000
_MIN_DEVIATIONS = 6
_MAD_TO_STDDEV = 1.4826
# An exact quantile stores a count per distinct value, so rounding bounds its memory for any number of texts.
_QUANTILE_DECIMALS = 4
_TEMPERATURES = 2.0 ** np.arange(0, 8, 0.5)
_PREDICTION_SCHEMA = "language string, chance double, entropy double, accepted boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language character models and baseline cross-entropies, with a rejection threshold on excess entropy."""

    languages: list[str]
    characters: CharacterModels | ModelBlocks
    usual: np.ndarray
    max_excess: float = np.inf
    temperature: float = 1.0

    def predict(self, texts: pa.Array) -> tuple:
        """Return each text's language, probability, cross-entropy in bits per symbol and acceptance flag."""
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
                np.ones(len(texts), bool),
            )
        letters = normalise_texts(texts.to_pylist())
        return self.decide(
            self.characters.cross_entropies(letters), np.diff(letters.starts)
        )

    def decide(self, entropies: np.ndarray, lengths: np.ndarray) -> tuple:
        """Return the same result as `predict` from precomputed cross-entropies and lengths."""
        best_indices = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        accepted = ~(
            _excess_entropy(min_entropies, self.usual[best_indices], lengths)
            > self.max_excess
        )
        probabilities = _posteriors(entropies, lengths, self.temperature).max(axis=1)
        return (
            [self.languages[index] for index in best_indices],
            probabilities,
            min_entropies / np.log(2),
            accepted,
        )


def train_language_model(
    labelled: DataFrame,
    false_rejection_rate: float = 0.001,
    max_calibration_texts: int = 10_000,
    max_cells: int = 2**21,
) -> LanguageModel:
    """Train on all rows with a non-null `lang` and at least one letter in `text`.

    Counts are never pruned. A model larger than `max_cells` cells is applied in blocks of that size, with
    one pass over the texts per block.

    A tenth of the texts is held out and scored by models trained on the rest. All held-out texts calibrate
    the rejection threshold, which rejects at most `false_rejection_rate` of them and none within six robust
    standard deviations. Languages with fewer than ten held-out texts use a pooled baseline that is no lower
    than that of any calibrated language; if every language is that rare, nothing is rejected. Up to
    `max_calibration_texts` texts calibrate the probabilities.
    """
    labelled = labelled.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    ngram_counts = count_ngrams(labelled, col("lang"), is_holdout, max_cells)
    languages, (full_models, calibration_models) = (
        ngram_counts.labels,
        _build_smoothed_models(ngram_counts, max_cells),
    )
    if not languages:
        return LanguageModel(languages, full_models, np.zeros(0))

    with Scratch(labelled.sparkSession) as scratch:
        scored = scratch.keep(
            _score_calibration_texts(
                labelled.filter(is_holdout), languages, calibration_models
            )
        )
        baselines, max_excess = _fit_rejection_threshold(
            scored, len(languages), false_rejection_rate
        )
        if np.isnan(baselines).all():
            return LanguageModel(languages, full_models, baselines)
        sample = scored.orderBy("draw", "truth").limit(max_calibration_texts).toArrow()
    labels = sample["truth"].to_numpy()
    lengths = sample["length"].to_numpy()
    entropies = (
        pc.list_flatten(sample["entropies"])
        .to_numpy()
        .reshape(len(sample), len(languages))
    )

    def log_loss(temperature: float) -> float:
        return -np.log(
            _posteriors(entropies, lengths, temperature)[np.arange(len(labels)), labels]
            + 1e-6
        ).sum()

    return LanguageModel(
        languages, full_models, baselines, max_excess, min(_TEMPERATURES, key=log_loss)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its probability `score`, its `cross_entropy` and an `accepted` flag to `docs`.

    Only `text` is read, without truncation. A text that is null or has no letters is labelled `und` with
    score 0 and is rejected. Ties go to the first language in code point order. A model with no languages
    labels everything `und` and accepts all texts that contain a letter. Duplicate rows are preserved.
    Existing columns with any of the four output names are overwritten, and all others are kept.
    """
    temp_col = unique_column_name(docs, "measured")
    has_letter = _has_letter()
    docs, prediction = _build_prediction(docs, model, temp_col)
    return docs.withColumns(
        {
            "lang_pred": when(has_letter, prediction["language"]).otherwise(
                UNDETERMINED
            ),
            "score": when(has_letter, prediction["chance"]).otherwise(0.0),
            "cross_entropy": when(has_letter, prediction["entropy"]),
            "accepted": has_letter & prediction["accepted"],
        }
    ).drop(temp_col)


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter `docs` to the rows that `identify_languages` accepts, leaving them unchanged."""
    temp_col = unique_column_name(docs, "measured")
    docs, prediction = _build_prediction(docs, model, temp_col)
    return docs.filter(_has_letter() & prediction["accepted"]).drop(temp_col)


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _build_smoothed_models(
    ngrams: NgramCounts, max_cells: int
) -> list[CharacterModels | ModelBlocks]:
    """Build two sets of models: one from all texts and one that excludes the held-out texts."""
    if ngrams.keys is not None:
        return [
            CharacterModels.smooth(ngrams.keys, n)
            for n in (ngrams.counts, ngrams.counts - ngrams.aside)
        ]
    train_counts = ngrams.table.withColumn("n", col("n") - col("aside"))
    return [
        ModelBlocks.smooth(counts, ngrams.labels, max_cells)
        for counts in (ngrams.table, train_counts)
    ]


def _build_prediction(
    docs: DataFrame, model: LanguageModel, temp_col: str
) -> tuple[DataFrame, Column]:
    """Return `docs`, with `temp_col` added if the model needs it, and the prediction column expression."""
    if isinstance(model.characters, CharacterModels):
        bc_model = docs.sparkSession.sparkContext.broadcast(model)
        return docs, make_text_udf(
            docs.sparkSession,
            lambda texts: bc_model.value.predict(texts),
            _PREDICTION_SCHEMA,
        )("text")
    calibration = replace(model, characters=CharacterModels([]))

    @arrow_udf(_PREDICTION_SCHEMA)
    def classify(entropies: pa.Array, lengths: pa.Array) -> pa.Array:
        entropy_matrix = (
            pc.list_flatten(entropies)
            .to_numpy()
            .reshape(len(lengths), len(calibration.languages))
        )
        fields = calibration.decide(entropy_matrix, lengths.to_numpy())
        return pa.StructArray.from_arrays(
            fields, ["language", "chance", "entropy", "accepted"]
        )

    return model.characters.measure(docs, temp_col), classify(
        col(temp_col)["entropies"], col(temp_col)["length"]
    )


def _add_entropies(docs: DataFrame, models: CharacterModels | ModelBlocks) -> DataFrame:
    """Add a `measured` struct with the `entropies` of `text` under each language's model and its `length`."""
    if isinstance(models, ModelBlocks):
        return models.measure(docs, "measured")
    bc_models = docs.sparkSession.sparkContext.broadcast(models)

    def score_texts(texts: pa.Array) -> tuple:
        letters = normalise_texts(texts.to_pylist())
        return bc_models.value.cross_entropies(letters).tolist(), np.diff(
            letters.starts
        )

    return docs.withColumn(
        "measured",
        make_text_udf(docs.sparkSession, score_texts, ENTROPIES_SCHEMA)("text"),
    )


def _score_calibration_texts(
    labelled: DataFrame, languages: list[str], models: CharacterModels | ModelBlocks
) -> DataFrame:
    """Return each distinct text's sampling hash (`draw`), language index (`truth`), `entropies` and `length`."""
    label = array_position(lit(languages), sanitise_text("lang")).cast("int") - 1
    scored = _add_entropies(labelled, models).select(
        xxhash64("text").alias("draw"), label.alias("truth"), "measured.*"
    )
    return scored.dropDuplicates(["draw", "truth"])


def _fit_rejection_threshold(
    scored: DataFrame, num_languages: int, false_rejection_rate: float
) -> tuple[np.ndarray, float]:
    """Estimate each language's baseline cross-entropy and the maximum accepted excess from all `scored` texts."""

    def quantile(value: Column, q: float) -> Column:
        return percentile(F.round(value, _QUANTILE_DECIMALS), q)

    label, (baselines, rare_medians) = col("truth"), np.full((2, num_languages), np.nan)
    label_entropy = get("entropies", label)
    for language, median, count in (
        scored.groupBy(label).agg(quantile(label_entropy, 0.5), F.count("*")).collect()
    ):
        (baselines if count >= _MIN_CALIBRATION_TEXTS else rare_medians)[language] = (
            max(median, 10.0**-_QUANTILE_DECIMALS)
        )
    if np.isnan(baselines).all():
        return baselines, np.inf
    excess = (label_entropy / get(lit(baselines.tolist()), label) - 1) / sqrt(
        1 / col("length") + 1 / _SATURATION_LENGTH
    )
    calibrated = scored.filter(~isnan(excess))
    cutoff, mad = calibrated.agg(
        quantile(excess, 1 - false_rejection_rate), quantile(F.abs(excess), 0.5)
    ).first()
    pooled = (
        np.nanmax(baselines)
        if np.isnan(rare_medians).all()
        else max(np.nanmax(baselines), np.nanmedian(rare_medians))
    )
    baselines = np.where(np.isnan(baselines), np.fmax(rare_medians, pooled), baselines)
    return baselines, max(cutoff, _MIN_DEVIATIONS * _MAD_TO_STDDEV * mad)


def _excess_entropy(
    entropies: np.ndarray, baselines: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (entropies / baselines - 1) / np.sqrt(1 / lengths + 1 / _SATURATION_LENGTH)


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    odds = np.exp(
        (entropies.min(axis=1, keepdims=True) - entropies)
        * lengths[:, None]
        / temperature
    )
    return odds / odds.sum(axis=1, keepdims=True)
