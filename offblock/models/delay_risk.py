"""Predict, at arrival time, the probability that the departure has at least an hour of net delay."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.columns import null_to_zero
from offblock.functions.text import cleaned
from offblock.models.features import (
    TRAINING_CUTOFF,
    fit_and_save_pipeline,
    is_scheduled_before,
    log_bucket,
    slack_bucket,
)
from offblock.operators.current import read_rotations
from offblock.sources.workspace import checkpoint_to_shared_dir, resolve_output_dir

LONG_DELAY_MINUTES = 60
_PASSTHROUGH_COLUMNS = ("id", "carrier", "std", "label")


def _features() -> dict[str, Column]:
    """Return the feature expressions, using only data available on arrival to avoid target leakage."""
    return {
        "slack": slack_bucket(),
        "inbound_delay": log_bucket(null_to_zero("dly_in") / 15),
        "airline": F.col("carrier"),
        "airport": F.col("station"),
        "aircraft_model": cleaned("model"),
        "service": F.col("flt_type_d"),
        "hour": F.hour("std"),
        "weekday": F.weekday("std"),
    }


def build_risk_examples(rotations_df: DataFrame) -> DataFrame:
    """Return each rotation's features and a ``label`` indicating whether a long delay occurred."""
    label = F.col("dly_wo_hndlg") >= LONG_DELAY_MINUTES
    return rotations_df.withColumns({"label": label, **_features()}).select(
        *_PASSTHROUGH_COLUMNS, *_features()
    )


def fit_risk_model(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression on the output of `build_risk_examples` and save it to `path`."""
    classifier = LogisticRegression(
        labelCol="outcome", regParam=0.02, maxIter=20, tol=1e-4
    )
    fit_and_save_pipeline(
        examples.withColumn("outcome", F.col("label").cast("double")),
        list(_features()),
        [classifier],
        path,
    )


def score_risk(examples: DataFrame, path: str) -> DataFrame:
    """Predict ``risk`` for the output of `build_risk_examples` using the model saved at `path`."""
    scored_df = PipelineModel.load(path).transform(examples)
    return scored_df.select(
        *_PASSTHROUGH_COLUMNS, vector_to_array("probability")[1].alias("risk")
    )


def long_delay_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    before: date = TRAINING_CUTOFF,
    out: str | None = None,
) -> DataFrame:
    """Train and save a long-delay risk model on rotations before the cutoff, then score the rest."""
    rotations_df = read_rotations(spark, data_dir).dropna(
        subset=["sta", "ata", "std", "atd"]
    )
    examples = checkpoint_to_shared_dir(build_risk_examples(rotations_df))
    train_df = examples.filter(is_scheduled_before(before))
    test_df = examples.filter(~is_scheduled_before(before))

    train_count, delayed_count = train_df.agg(F.count("*"), F.count_if("label")).first()
    if delayed_count in (0, train_count):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return test_df.select(
            *_PASSTHROUGH_COLUMNS,
            F.lit((delayed_count + 1) / (train_count + 2)).alias("risk"),
        )
    path = f"{resolve_output_dir(spark, out, 'models')}/long_delay_risk"
    fit_risk_model(train_df, path)
    return score_risk(test_df, path)
