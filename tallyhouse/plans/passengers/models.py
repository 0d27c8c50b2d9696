"""Explanatory and predictive logistic regression models of passenger survival."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import finite_or_null
from tallyhouse.operators.logistic import LogisticFit, fit_logistic, log_loss, log_odds
from tallyhouse.operators.skew import join_summary
from tallyhouse.plans.passengers.register import CHILD_AGE, has_outcome, with_labels
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.journal import Journal, publish
from tallyhouse.sources.tables import PASSENGERS

COHORT_KEY = ("pclass", "person")
HOLD_OUT_EVERY = 5
# Regularization strong enough that uninformative terms barely change the cohort rates on a small dataset.
ADJUSTMENT_PENALTY = 10.0
MAX_LOG_ODDS = 30.0


def _explanatory_terms() -> dict[str, Column]:
    return {
        "child": F.col("age") < CHILD_AGE,
        "woman": F.col("person") == "female",
        "class_2": F.col("pclass") == 2,
        "class_3": F.col("pclass") == 3,
        "with_family": F.col("relatives") > 0,
        "port_c": F.col("embarked") == "C",
        "port_q": F.col("embarked") == "Q",
    }


def _adjustment_terms() -> dict[str, Column]:
    """Return features that may distinguish passengers within the same class and person type."""
    age, fare = F.col("age"), finite_or_null("fare")
    return {
        "with_family": F.col("relatives") > 0,
        "large_family": F.col("relatives") > 3,
        "port_c": F.col("embarked") == "C",
        "port_q": F.col("embarked") == "Q",
        "has_cabin": F.col("cabin").isNotNull(),
        "age_unknown": age.isNull(),
        "over_30": age > 30,
        "over_45": age > 45,
        "over_60": age > 60,
        "high_fare": fare > 50,
    }


def _build_coefficient_table(spark: SparkSession, fit: LogisticFit | None) -> DataFrame:
    n, coefficients = fit or (0, {})
    table = pa.table(
        {
            "term": [*coefficients],
            "n": [n] * len(coefficients),
            "coefficient": [*coefficients.values()],
        }
    )
    return spark.createDataFrame(table, "term string, n bigint, coefficient double")


def survival_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate adjusted odds ratios of survival for person type, class, family status and port."""
    known_outcomes = with_labels(PASSENGERS.read(spark, data_dir)).filter(has_outcome())
    fit = fit_logistic(known_outcomes, "survived", _explanatory_terms())
    return _build_coefficient_table(spark, fit).withColumn(
        "odds_ratio", F.exp("coefficient")
    )


def with_fold(passengers: DataFrame) -> DataFrame:
    """Add `fold`: `unlabelled` if the outcome is unknown, else `test` for every fifth ID and `train` for the rest."""
    split = F.when(F.col("row_id") % HOLD_OUT_EVERY == 0, "test").otherwise("train")
    return passengers.withColumn(
        "fold", F.when(has_outcome(), split).otherwise("unlabelled")
    )


def _with_baseline(labelled: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the cohort survival rate as `baseline` and `baseline_log_odds`. Unseen cohorts default to a rate of 0.5."""
    joined = join_summary(labelled, rates, COHORT_KEY, "left").fillna({"baseline": 0.5})
    return joined.withColumn(
        "baseline_log_odds", F.log("baseline") - F.log1p(-F.col("baseline"))
    )


def train_survival_model(passengers: DataFrame, root: str) -> None:
    """Train on the passengers with known outcomes and save the model under `root`.

    The model consists of two tables: smoothed `cohort_rates` per class and person type, and logistic `adjustments`
    to those rates for family, port, cabin, age and fare.
    """
    training = with_labels(passengers).filter(has_outcome())
    smoothed_rate = (F.sum("survived") + 1) / (F.count("*") + 2)
    with Journal(passengers.sparkSession, root).increment() as increment:
        rates = increment.replace(
            "cohort_rates",
            training.groupBy(*COHORT_KEY).agg(smoothed_rate.alias("baseline")),
        )
        fit = fit_logistic(
            _with_baseline(training, rates),
            "survived",
            _adjustment_terms(),
            ADJUSTMENT_PENALTY,
            offset=F.col("baseline_log_odds"),
        )
        increment.replace(
            "adjustments", _build_coefficient_table(passengers.sparkSession, fit)
        )


def score_survival(passengers: DataFrame, root: str) -> DataFrame:
    """Add the cohort `baseline`, the `probability` of survival and the `predicted` outcome from a saved model."""
    model = Journal(passengers.sparkSession, root)
    adjustments = dict(
        model.read("adjustments").select("term", "coefficient").collect()
    )
    logit = F.col("baseline_log_odds") + log_odds(adjustments, _adjustment_terms())
    probability = 1 / (
        1
        + F.exp(-F.least(F.greatest(logit, F.lit(-MAX_LOG_ODDS)), F.lit(MAX_LOG_ODDS)))
    )
    return (
        _with_baseline(with_labels(passengers), model.read("cohort_rates"))
        .select(*passengers.columns, "baseline", probability.alias("probability"))
        .withColumn("predicted", (F.col("probability") >= 0.5).cast("int"))
    )


def predict_survival(passengers: DataFrame, root: str) -> DataFrame:
    """Train and save a model, score all passengers, and write the `predictions` and the held-out `test_loss`."""
    passengers = with_fold(passengers)
    train_survival_model(passengers.filter("fold = 'train'"), root)
    scored = score_survival(passengers, root).select(
        "row_id", "fold", "survived", "baseline", "probability", "predicted"
    )
    predictions = publish(scored, root, "predictions")
    losses = predictions.filter("fold = 'test'").agg(
        F.count("*").alias("n"),
        F.avg(log_loss("survived", "probability")).alias("model_loss"),
        F.avg(log_loss("survived", "baseline")).alias("baseline_loss"),
    )
    publish(losses, root, "test_loss")
    return predictions.drop("survived", "baseline")


def survival_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each passenger's survival probability with a model fitted on the training fold only."""
    return predict_survival(
        PASSENGERS.read(spark, data_dir), new_scratch_path(spark, "survival-model")
    )
