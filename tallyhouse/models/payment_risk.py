"""Predict the probability that a payment attempt fails.

Uses logistic regression on the amount, the attempt number within the order, and the historical
failure rates of the buyer and region. Outcomes at or after the cutoff are not used in any feature.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.predicates import has_text, is_payment_successful
from tallyhouse.operators.payments import number_attempts, get_order_headers
from tallyhouse.operators.skew import SkewProfile, measure_skew, skew_join
from tallyhouse.workspace import materialize

_FOLDS = 5
# Smoothing strength: at this many attempts, a key's failure rate and the base rate weigh equally.
_PRIOR_ATTEMPTS = 8


def _build_attempt_features(
    orders: DataFrame, payments: DataFrame, skew: SkewProfile
) -> DataFrame:
    without_order_id = payments.filter(~has_text("order_id").eqNullSafe(True))
    numbered = number_attempts(payments, skew)
    joined = skew_join(
        numbered, get_order_headers(orders), ["order_id"], ["event_id"], "left", skew
    )
    return joined.unionByName(without_order_id, allowMissingColumns=True).select(
        "event_id",
        "event_time",
        "amount",
        "user_id",
        "region",
        F.coalesce("attempt_no", F.lit(1)).alias("attempt_no"),
        F.pmod(F.xxhash64("order_id"), F.lit(_FOLDS)).cast("int").alias("fold"),
        (~is_payment_successful()).alias("failed"),
    )


def _with_target_encoding(
    attempts: DataFrame, history: DataFrame, key: str, base_rate: float
) -> DataFrame:
    """Add ``<key>_risk``, the smoothed log-odds of failure among the key's training attempts.

    Training rows are encoded out-of-fold. Otherwise a row's own label, and those of its order's
    retries, would leak into its features.
    """
    count_conditions = {"failures": F.col("failed"), "tries": F.lit(True)}
    out_of_fold_counts = [
        F.array(
            *[
                F.count_if(condition & (F.col("fold") != fold))
                for fold in range(_FOLDS + 1)
            ]
        ).alias(name)
        for name, condition in count_conditions.items()
    ]
    key_stats = (
        history.filter(F.col("is_known") & has_text(key))
        .groupBy(key)
        .agg(*out_of_fold_counts)
    )
    held_out_fold = F.when(F.col("is_known"), F.col("fold")).otherwise(_FOLDS)
    num_failures, num_attempts = (
        F.coalesce(F.get(name, held_out_fold), F.lit(0)) for name in count_conditions
    )
    rate = (num_failures + _PRIOR_ATTEMPTS * base_rate) / (
        num_attempts + _PRIOR_ATTEMPTS
    )
    joined = skew_join(
        attempts, key_stats, [key], ["event_id"], "left", measure_skew(history, [key])
    )
    return joined.withColumn(f"{key}_risk", F.log(rate / (1 - rate))).drop(
        *count_conditions
    )


def _select_predictions(attempts: DataFrame, probability: Column) -> DataFrame:
    holdout = attempts.filter(~F.col("is_known"))
    return holdout.select(
        "event_id", "failed", probability.alias("failure_probability")
    )


def score_payments(
    orders: DataFrame,
    payments: DataFrame,
    cutoff: datetime,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Train on payments before ``cutoff`` and predict ``failure_probability`` for the rest.

    ``skew`` is the skew profile of ``payments`` on ``order_id``.
    """
    attempt_features = _build_attempt_features(
        orders, payments, skew or measure_skew(payments, ["order_id"])
    )
    attempts = materialize(
        attempt_features.withColumn("is_known", F.col("event_time") < F.lit(cutoff)),
        "attempts",
    )
    num_failures, num_attempts = (
        attempts.filter("is_known").agg(F.count_if("failed"), F.count("*")).first()
    )
    base_rate = (num_failures + 1) / (num_attempts + 2)
    if num_failures in (0, num_attempts):
        return _select_predictions(attempts, F.lit(base_rate))

    enriched = attempts
    for key in ("user_id", "region"):
        enriched = _with_target_encoding(enriched, attempts, key, base_rate)
    retry_flags = [
        (F.col("attempt_no") > threshold).cast("double") for threshold in (1, 2)
    ]
    features = F.array(F.log1p("amount"), "user_id_risk", "region_risk", *retry_flags)
    examples = materialize(
        enriched.select("event_id", "failed", "is_known", features.alias("features")),
        "examples",
    )
    training = examples.filter("is_known").select(
        array_to_vector("features").alias("features"),
        F.col("failed").cast("int").alias("label"),
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(training)

    terms = [
        F.col("features")[i] * float(w)
        for i, w in enumerate(model.coefficients.toArray())
    ]
    log_odds = sum(terms, F.lit(model.intercept))
    return _select_predictions(examples, 1 / (1 + F.exp(-log_odds)))
