"""The risk that a flight arrives late or is cancelled, by logistic regression on its schedule and the weather.

`flights` is always the result of `analytics.weather.with_weather_at_both_ends`. Flights dated before the cutoff are
learnt from, and those from the cutoff on are scored. No feature comes from a flight's status, delays or actual times.
"""

import json
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aviation import is_cancelled, is_delayed, severity_rank
from skyledger.functions.columns import alias_columns, zero_if_null
from skyledger.plans.staging import FLIGHT_KEY
from skyledger.runtime.checkpoints import materialize, materialize_with_stats

# Hashing needs no vocabulary, so an airline or airport that was never seen simply has no effect.
_NUM_FEATURES = 2**14

# The precision of a normal prior on each coefficient. It holds back airports with few flights, and fades with data.
_PRIOR_PRECISION = 40.0

# A fit runs until its loss has settled to this tolerance, which takes about a hundred passes over the examples. The
# limit only ends a fit that never settles, and reaching it is an error.
TOLERANCE = 1e-4
ITERATION_LIMIT = 5000

# Severity is stretched, which loosens the prior on it: it is the strongest signal and should show with few flights.
_SEVERITY_SCALE = 6.0
_UNKNOWN_SEVERITY = 1.5
_TYPICAL_WIND_KNOTS = 8


def predict_late_arrival_risk(flights: DataFrame, cutoff: date) -> DataFrame:
    """`late_probability` for each scored flight, beside `is_late`, which is known once it has landed."""
    label = F.when(F.col("flight_status") == "landed", is_delayed())
    return _fit_and_score(flights, label, cutoff).toDF(
        *FLIGHT_KEY, "is_late", "late_probability"
    )


def predict_cancellation_risk(flights: DataFrame, cutoff: date) -> DataFrame:
    """`cancel_probability` for each scored flight, beside `is_cancelled`, known once it left or was called off."""
    label = F.when(
        F.col("flight_status").isin("cancelled", "landed", "active"), is_cancelled()
    )
    return _fit_and_score(flights, label, cutoff).toDF(
        *FLIGHT_KEY, "is_cancelled", "cancel_probability"
    )


def _build_features() -> dict[str, Column]:
    """Text features are categories; the others are numbers centred on ordinary conditions."""

    def severity(end: str) -> Column:
        return _SEVERITY_SCALE * zero_if_null(
            severity_rank(f"{end}_flight_category") - _UNKNOWN_SEVERITY
        )

    return {
        "airline": F.col("airline_iata"),
        "origin": F.col("dep_iata"),
        "destination": F.col("arr_iata"),
        "local_time_of_day": F.floor(F.hour("dep_scheduled") / 3).cast("string"),
        "origin_category": F.col("dep_flight_category"),
        "destination_category": F.col("arr_flight_category"),
        "origin_severity": severity("dep"),
        "destination_severity": severity("arr"),
        "wind": F.tanh(
            zero_if_null(
                (F.col("arr_wind_speed_knots").cast("double") - _TYPICAL_WIND_KNOTS)
                / 20
            )
        )
        * 2,
        "freezing": zero_if_null((F.col("arr_temp_c") <= 0).cast("double")),
    }


def _fit_and_score(flights: DataFrame, label: Column, cutoff: date) -> DataFrame:
    features = _build_features()
    is_example = (F.col("flight_date") < cutoff) & F.col("outcome").isNotNull()
    described = materialize_with_stats(
        flights.select(
            *FLIGHT_KEY, "flight_date", label.alias("outcome"), *alias_columns(features)
        ),
        examples=F.count_if(is_example),
        positives=F.count_if(is_example & F.col("outcome")),
    )
    examples = described.metrics["examples"]
    positives = described.metrics["positives"]
    scored = described.rows.filter(F.col("flight_date") >= cutoff)
    if positives in (0, examples):
        # With one outcome or none there is nothing to tell apart; every flight gets the smoothed base rate.
        return scored.select(
            *FLIGHT_KEY, "outcome", F.lit((positives + 1) / (examples + 2))
        )

    # Flights that look alike become one weighted example, so the optimizer iterates over far fewer rows.
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_FEATURES
    )
    alike = (
        described.rows.filter(is_example)
        .groupBy(F.col("outcome").cast("double").alias("label"), *features)
        .count()
    )
    penalty = _PRIOR_PRECISION / examples
    learner = LogisticRegression(
        weightCol="count",
        regParam=penalty,
        standardization=False,
        maxIter=ITERATION_LIMIT,
        tol=TOLERANCE,
    )
    model = learner.fit(
        materialize(hasher.transform(alike).select("label", "count", "features"))
    )
    if model.summary.totalIterations >= ITERATION_LIMIT:
        raise RuntimeError(f"the model didn't settle in {ITERATION_LIMIT} iterations")
    return hasher.transform(scored).select(
        *FLIGHT_KEY, "outcome", _probability(model, "features")
    )


def _probability(model: LogisticRegressionModel, features: str) -> Column:
    """The model's probability for a sparse vector column.

    `model.transform` would ship the training summary and with it the session, which can't be serialized once it has
    observed a metric.
    """
    coefficients = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    vector = F.unwrap_udt(features)
    terms = F.zip_with(
        vector["indices"],
        vector["values"],
        lambda slot, value: coefficients[slot] * value,
    )
    log_odds = F.aggregate(
        terms, F.lit(model.intercept), lambda total, term: total + term
    )
    return 1 / (1 + F.exp(-log_odds))
