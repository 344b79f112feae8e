"""Predict a machine's breakdown probability on a production day from its failure history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.analytics.maintenance import (
    days_since,
    preceding_days_window,
    daily_machine_events,
)
from shiftledger.functions.columns import alias_columns, null_to_zero
from shiftledger.operators.frames import create_constant_df, union
from shiftledger.operators.staging import materialize, scratch_scope
from shiftledger.sources.namespace import Namespace
from shiftledger.star import Star

_NON_FEATURE_COLUMNS = ("machine_id", "full_date", "broke_down")
_GRID_STEP = 0.1
_RISK_BINS = 10_000


def build_risk_features(star: Star) -> DataFrame:
    """Return each machine-day with its label and the features available at the start of that day."""
    history = daily_machine_events(star).withColumns(
        {
            "past_days": F.count("*").over(preceding_days_window()),
            "past_facts": null_to_zero(F.sum("facts").over(preceding_days_window())),
            "past_breakdowns": F.count_if("broke_down").over(preceding_days_window()),
            "past_services": F.count_if("was_serviced").over(preceding_days_window()),
            "since_breakdown": days_since("broke_down"),
            "since_service": days_since("was_serviced"),
        }
    )
    past_days = F.col("past_days")

    def log_odds(event_count: Column) -> Column:
        # A prior of one event in five days gives machines without history a typical value.
        return F.log((event_count + 1) / (past_days - event_count + 4))

    days_since_repair = F.coalesce(
        F.least("since_breakdown", "since_service"), F.lit(1)
    )
    features = {
        "breakdown_odds": log_odds(F.col("past_breakdowns")),
        "service_odds": log_odds(F.col("past_services")),
        "workload": F.log((F.col("past_facts") + 3) / (past_days + 1)),
        "breakdown_age": null_to_zero(F.log("since_breakdown")),
        "service_age": null_to_zero(F.log("since_service")),
        "repair_age": F.log(days_since_repair),
        "freshness": 1 / days_since_repair,
        "on_saturday": (F.weekday("full_date") == 5).cast("double"),
        "on_sunday": (F.weekday("full_date") == 6).cast("double"),
    }
    return history.select(*_NON_FEATURE_COLUMNS, *alias_columns(features))


def fit_risk_model(features: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression.

    Features are quantized and identical rows are aggregated into weighted examples, so the training
    set stays bounded as the plant grows. A prior of one pseudo-observation per class keeps the fit
    well defined for any history.
    """
    prior = create_constant_df(
        features.sparkSession, "broke_down BOOLEAN", [(False,), (True,)]
    )
    feature_cols = _get_feature_columns(features)
    quantized_cols = (
        (F.rint(null_to_zero(name) / _GRID_STEP) * _GRID_STEP).alias(name)
        for name in feature_cols
    )
    bin_counts = materialize(
        union([features, prior]).groupBy("broke_down", *quantized_cols).count()
    )
    examples = bin_counts.select(
        array_to_vector(F.array(feature_cols)).alias("features"),
        F.col("broke_down").cast("double").alias("label"),
        "count",
    )
    return LogisticRegression(regParam=1e-3, tol=1e-4, weightCol="count").fit(examples)


def score_risk(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Score each machine-day, replacing its feature columns with the predicted ``risk``."""
    vectors = features.withColumn(
        "features", array_to_vector(F.array(_get_feature_columns(features)))
    )
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(vectors).select(*_NON_FEATURE_COLUMNS, risk.alias("risk"))


def evaluate_risk_model(scores: DataFrame, training: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error for the model and a constant baseline.

    The baseline always predicts the training breakdown rate. AUC is computed from a fixed number of
    risk bins to avoid sorting the scores.
    """
    label = F.col("broke_down").cast("double")
    bins = (
        scores.withColumn("training_rate", training.select(F.avg(label)).scalar())
        .groupBy(F.floor(F.col("risk") * _RISK_BINS).alias("bin"))
        .agg(
            F.count("*").alias("days"),
            F.sum(label).alias("broken"),
            F.sum(1 - label).alias("sound"),
            F.sum((F.col("risk") - label) ** 2).alias("error"),
            F.sum((F.col("training_rate") - label) ** 2).alias("baseline_error"),
        )
    )
    negatives_below = F.sum("sound").over(Window.orderBy("bin")) - F.col("sound") / 2
    return bins.withColumn("right_pairs", F.col("broken") * negatives_below).select(
        F.sum("days").alias("machine_days"),
        F.try_divide(F.sum("right_pairs"), F.sum("broken") * F.sum("sound")).alias(
            "roc_auc"
        ),
        F.lit(0.5).alias("baseline_roc_auc"),
        (F.sum("error") / F.sum("days")).alias("mean_squared_error"),
        (F.sum("baseline_error") / F.sum("days")).alias("baseline_mean_squared_error"),
    )


@scratch_scope()
def backtest_risk_model(
    star: Star, namespace: Namespace, test_days: int = 60
) -> DataFrame:
    """Hold out the last ``test_days``, train and save a model, then reload it to score the holdout.

    Scores and metrics are published as ``breakdown_risk`` and ``breakdown_risk_quality``.
    """
    features = materialize(build_risk_features(star))
    (last_date,) = features.select(F.max("full_date")).first()
    is_test = F.col("full_date") > F.date_sub(F.lit(last_date), test_days)
    training = features.filter(~is_test)

    model_path = namespace.new_model_path("breakdown_risk")
    fit_risk_model(training).save(model_path)
    scores = score_risk(
        LogisticRegressionModel.load(model_path), features.filter(is_test)
    )
    scores = namespace.publish("breakdown_risk", scores)
    namespace.publish("breakdown_risk_quality", evaluate_risk_model(scores, training))
    return scores


def _get_feature_columns(features: DataFrame) -> list[str]:
    return [column for column in features.columns if column not in _NON_FEATURE_COLUMNS]
