"""Predict the cause of a delay from operational features, to impute missing codes and flag suspect ones."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.models.features import (
    TRAINING_CUTOFF,
    fit_and_save_pipeline,
    is_scheduled_before,
    log_bucket,
    slack_bucket,
)
from offblock.operators.legs import read_legs
from offblock.operators.rotations import rotations
from offblock.plans.causes import read_cause_groups, with_primary_cause_group
from offblock.sources.workspace import checkpoint_to_shared_dir, resolve_output_dir


def _features() -> dict[str, Column]:
    """Return features that carry complementary signals about the cause. None is derived from a delay slot."""
    return {
        "slack": slack_bucket(),
        "delay": log_bucket("dly_real", steps_per_doubling=1),
        "airport": F.col("station"),
        "traffic": F.col("transport_d"),
    }


def build_cause_examples(legs_df: DataFrame, cause_groups_df: DataFrame) -> DataFrame:
    """Return delayed departures with their features and the ``recorded_group`` of their first delay code."""
    delayed_df = rotations(legs_df, how="left").filter("dly_real > 0")
    features_df = with_primary_cause_group(
        delayed_df, cause_groups_df, how="left"
    ).withColumns(_features())
    return features_df.select(
        "id", "std", F.col("cause_group").alias("recorded_group"), *_features()
    )


def fit_cause_model(examples_df: DataFrame, path: str) -> bool:
    """Fit a naive Bayes classifier in one pass and save it. Return False if no example has a recorded group."""
    labeled_df = examples_df.filter(F.col("recorded_group").isNotNull())
    # Safe to collect: the result is bounded by the number of delay code groups.
    labels = sorted(
        row.recorded_group
        for row in labeled_df.select("recorded_group").distinct().collect()
    )
    if labels:
        label_index = F.array_position(F.lit(labels), F.col("recorded_group")) - 1
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="suggested_group", labels=labels
        )
        fit_and_save_pipeline(
            labeled_df.withColumn("label", label_index),
            list(_features()),
            [NaiveBayes(smoothing=0.1), label_decoder],
            path,
        )
    return bool(labels)


def suggest_causes(examples_df: DataFrame, path: str) -> DataFrame:
    """Use the saved model to predict a ``suggested_group`` for each row from `build_cause_examples`."""
    return (
        PipelineModel.load(path)
        .transform(examples_df)
        .select("id", "recorded_group", "suggested_group")
    )


def delay_cause_suggestion(
    spark: SparkSession,
    data_dir: str,
    *,
    before: date = TRAINING_CUTOFF,
    out: str | None = None,
) -> DataFrame:
    """Train on labeled departures scheduled before the cutoff, and suggest a cause for every later delay."""
    examples_df = checkpoint_to_shared_dir(
        build_cause_examples(
            read_legs(spark, data_dir), read_cause_groups(spark, data_dir)
        )
    )
    scoring_df = examples_df.filter(~is_scheduled_before(before))
    model_path = f"{resolve_output_dir(spark, out, 'models')}/delay_cause"
    if fit_cause_model(examples_df.filter(is_scheduled_before(before)), model_path):
        return suggest_causes(scoring_df, model_path)
    return scoring_df.selectExpr(
        "id", "recorded_group", "CAST(NULL AS STRING) AS suggested_group"
    )
