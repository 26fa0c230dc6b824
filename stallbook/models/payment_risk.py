"""Predict payment failure probability from features available at payment time."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    when,
)

from stallbook.functions.status import is_failed
from stallbook.operators.activities import get_latest_operations, payment_attempts
from stallbook.operators.calendar import last_date
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.scratch import materialize

_FEATURES = ["method", "part_of_day", "has_amount", "log_amount"]
_HASH_SLOTS = 4096
# Predicted probabilities are clipped to [epsilon, 1 - epsilon].
_PROBABILITY_EPSILON = 1e-6


def predict_failure_probabilities(
    training: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Add ``failure_probability`` to `attempts` using logistic regression on the ``failed`` column of `training`.

    The features are coarsely binned, so one pass aggregates the training data into a few thousand weighted rows.
    The cost per iteration is therefore independent of the input size.
    """
    label = col("failed").cast("double").alias("label")
    binned = materialize(_with_features(training).groupBy(*_FEATURES, label).count())
    counts = dict(binned.groupBy("label").sum("count").collect())
    if len(counts) < 2:
        return attempts.withColumn(
            "failure_probability",
            lit((counts.get(1.0, 0) + 1) / (sum(counts.values()) + 2)),
        )

    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_HASH_SLOTS
    )
    model = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=30, tol=1e-4
    ).fit(hasher.transform(binned))
    probability = vector_to_array(col("probability"))[1]
    clipped = least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    scored = model.transform(hasher.transform(_with_features(attempts)))
    return scored.select(*attempts.columns, clipped.alias("failure_probability"))


def score_held_out_attempts(
    activities: DataFrame, held_out_days: int = 28, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score attempts from `held_out_days` before the latest export onwards, training on the earlier attempts."""
    cutoff = date_sub(last_date(activities, "file_date"), held_out_days)
    attempts = materialize(
        payment_attempts(get_latest_operations(activities)).select(
            "operation_id",
            "payment_type",
            "transaction_amount",
            "created_at",
            is_failed(settings).alias("failed"),
            (col("created_at").cast("date") >= cutoff).alias("held_out"),
        )
    )
    scored = predict_failure_probabilities(
        attempts.where(~col("held_out")), attempts.where("held_out")
    )
    return scored.select("operation_id", "failed", "failure_probability")


def _with_features(attempts: DataFrame) -> DataFrame:
    log_amount = when(
        col("transaction_amount") > 0, floor(log("transaction_amount") * 10) / 10
    )
    return attempts.withColumns(
        {
            "method": coalesce("payment_type", lit("")),
            "part_of_day": floor(hour("created_at") / 3).cast("string"),
            "has_amount": log_amount.isNotNull(),
            "log_amount": coalesce(log_amount, lit(0.0)),
        }
    )
