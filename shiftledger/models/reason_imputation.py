"""Imputation of missing or unknown downtime reasons.

Each record is represented as a bag of tokens: the words in its remarks, its bucketed numeric values
and its shift. Tokens are hashed into a fixed-size feature space, so the naive Bayes model has the
same size for any input and is trained in one pass.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.measures import percent
from shiftledger.operators.frames import create_constant_df, few_rows, union
from shiftledger.operators.staging import materialize, scratch_scope
from shiftledger.sources.namespace import Namespace

HOLDOUT_EVERY = 5

_NUM_HASH_FEATURES = 2**13
_WORD_PATTERN = r"[\p{L}\p{N}]+"


@scratch_scope()
def impute_reasons(
    records: DataFrame, reasons: DataFrame, namespace: Namespace
) -> DataFrame:
    """Predict a reason for each unlabelled record and for a 20% holdout of the labelled records.

    The model is saved and then reloaded for scoring. The predictions are published as
    ``reason_predictions`` and the holdout accuracy per reason as ``reason_prediction_accuracy``.
    """
    reason_names = [
        name for _, name in sorted(few_rows(reasons.select("reason_sk", "reason_name")))
    ]
    if not reason_names:
        raise ValueError("there are no downtime reasons to choose from")
    reason = F.col("downtime_reason")
    known_reason = F.when(reason.isin(reason_names), reason)
    row_kind = (
        F.when(known_reason.isNull(), "unlabelled")
        .when(F.col("record_id") % HOLDOUT_EVERY == 0, "holdout")
        .otherwise("training")
    )
    examples_df = records.select(
        "record_id",
        row_kind.alias("row_kind"),
        known_reason.alias("known_reason"),
        (F.array_position(F.lit(reason_names), reason) - 1).alias("label"),
        _feature_tokens().alias("clues"),
    )
    is_training = F.col("row_kind") == "training"
    model_path = namespace.new_model_path("downtime_reason")
    _fit_naive_bayes(examples_df.filter(is_training), len(reason_names)).save(
        model_path
    )

    scored_df = NaiveBayesModel.load(model_path).transform(
        _hash_features(examples_df.filter(~is_training))
    )
    predictions_df = scored_df.select(
        "record_id",
        "row_kind",
        "known_reason",
        F.get(F.lit(reason_names), F.col("prediction").cast("int")).alias(
            "predicted_reason"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
    predictions_df = namespace.publish("reason_predictions", predictions_df)
    namespace.publish(
        "reason_prediction_accuracy", compute_holdout_accuracy(predictions_df)
    )
    return predictions_df


def compute_holdout_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Compute prediction accuracy on the holdout set for each known reason."""
    num_correct = F.count_if(F.col("predicted_reason") == F.col("known_reason"))
    return (
        predictions_df.filter(F.col("row_kind") == "holdout")
        .groupBy("known_reason")
        .agg(
            F.count("*").alias("records"),
            percent(num_correct, F.count("*")).alias("accuracy_pct"),
        )
    )


def _feature_tokens() -> Column:
    lost_time = F.col("planned_time_min").cast("bigint") - F.col("run_time_min")
    minutes = F.coalesce("downtime_min", lost_time)

    def duration_bucket(buckets_per_doubling: int) -> Column:
        return F.when(minutes <= 0, -1).otherwise(
            F.floor(buckets_per_doubling * F.log2(minutes))
        )

    categorical_features = {
        "#minutes": duration_bucket(3),
        "#minutes_coarse": duration_bucket(1),
        "#defects": F.floor(percent("defective_units", "actual_output_units") / 3),
        "#shift": F.col("shift_name"),
    }
    words = F.regexp_extract_all(
        F.lower(F.coalesce("remarks", F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    tags = (
        F.concat_ws("=", F.lit(name), value)
        for name, value in categorical_features.items()
    )
    return F.concat(F.array_distinct(words), F.array(*tags))


def _fit_naive_bayes(training_df: DataFrame, num_classes: int) -> NaiveBayesModel:
    # The model only indexes classes seen in training, so add one example with no tokens per class.
    placeholders_df = create_constant_df(
        training_df.sparkSession,
        "label BIGINT, clues ARRAY<STRING>",
        [(label, []) for label in range(num_classes)],
    )
    # Most records have no remarks, so examples repeat. Aggregate them into counts before hashing.
    weighted_df = materialize(
        union([training_df, placeholders_df]).groupBy("label", "clues").count()
    )
    return NaiveBayes(smoothing=0.1, weightCol="count").fit(_hash_features(weighted_df))


def _hash_features(examples_df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hashing_tf.transform(examples_df)
