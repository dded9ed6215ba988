"""Predict churn: which recent listeners will have no plays in the coming week.

The model is trained on the latest week with known outcomes. Features are computed as of one week
before the cutoff, and the label is whether the listener had no plays during that week.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from playtally.workspace import Scratch, materialize

RECENT_DAYS = 14
HORIZON_DAYS = 7
HISTORY_DAYS = 28

_FEATURES = (
    "days_silent",
    "days_last_week",
    "days_recent",
    "days_in_history",
    "plays_recent",
)


def _build_feature_snapshot(active_days: DataFrame, cutoff: date) -> DataFrame:
    """Build features and the `lapsed` label for recent listeners. Features use only data before `cutoff`."""
    days_ago = datediff(lit(cutoff), "listen_date")

    def is_within_last(days: int) -> Column:
        return days_ago.between(1, days)

    return (
        active_days.groupBy("user_id")
        .agg(
            F.min(when(is_within_last(RECENT_DAYS), days_ago)).alias("days_silent"),
            log1p(count_if(is_within_last(HORIZON_DAYS))).alias("days_last_week"),
            log1p(count_if(is_within_last(RECENT_DAYS))).alias("days_recent"),
            log1p(count_if(is_within_last(HISTORY_DAYS))).alias("days_in_history"),
            log1p(F.sum(when(is_within_last(RECENT_DAYS), col("plays")))).alias(
                "plays_recent"
            ),
            (count_if(days_ago.between(1 - HORIZON_DAYS, 0)) == 0).alias("lapsed"),
        )
        .filter(col("days_silent").isNotNull())
    )


def predict_lapses(plays: DataFrame, cutoff: date) -> DataFrame:
    """Return each recent listener's `lapse_probability` and actual outcome for the week starting at `cutoff`."""
    training_cutoff = cutoff - timedelta(HORIZON_DAYS)
    start_date = training_cutoff - timedelta(HISTORY_DAYS)
    end_date = cutoff + timedelta(HORIZON_DAYS - 1)
    plays_in_range = plays.filter(col("listen_date").between(start_date, end_date))
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    with Scratch(plays.sparkSession) as scratch:
        active_days = scratch.keep(
            plays_in_range.groupBy("user_id", "listen_date").agg(
                count("*").alias("plays")
            )
        )
        training_set = scratch.keep(
            _build_feature_snapshot(active_days, training_cutoff)
        )
        scoring_set = _build_feature_snapshot(active_days, cutoff)
        total_count, lapsed_count = training_set.agg(
            count("*"), count_if("lapsed")
        ).first()
        if 0 < lapsed_count < total_count:
            examples = assembler.transform(training_set).withColumn(
                "label", col("lapsed").cast("double")
            )
            model = LogisticRegression(regParam=0.01, tol=1e-4).fit(examples)
            # Avoid `model.transform`: it serializes the session, which fails in Spark 4.1 once it has observed metrics.
            terms = [
                col(name) * weight
                for name, weight in zip(
                    _FEATURES, model.coefficients.toArray().tolist()
                )
            ]
            probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
        else:
            # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
            probability = lit((lapsed_count + 1) / (total_count + 2))
        return materialize(
            scoring_set.select(
                "user_id", "lapsed", probability.alias("lapse_probability")
            )
        )


def evaluate_lapses(predictions: DataFrame) -> dict:
    """Return the predicted and actual lapse rates and the ROC AUC (None unless both classes are present)."""
    scored = predictions.withColumn("label", col("lapsed").cast("double"))
    metrics = scored.agg(
        count("*").alias("listeners"),
        avg("label").alias("lapsed_share"),
        avg("lapse_probability").alias("mean_probability"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="lapse_probability")
    has_both_classes = metrics.listeners > 0 and 0 < metrics.lapsed_share < 1
    return {
        **metrics.asDict(),
        "area_under_roc": evaluator.evaluate(scored) if has_both_classes else None,
    }
