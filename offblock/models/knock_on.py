"""Estimate how much inbound delay propagates to the departure and how much scheduled ground time absorbs."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.columns import null_to_zero
from offblock.functions.times import MINUTES_PER_DAY, SECONDS_PER_DAY, seconds_between
from offblock.operators.current import read_rotations

# A determinant below this relative tolerance is rounding error and is treated as zero.
_SINGULARITY_TOLERANCE = 1e-15


def fit_per_carrier(rotations_df: DataFrame, min_rotations: int = 30) -> DataFrame:
    """Fit a least-squares regression of departure delay on inbound delay and scheduled ground time per carrier.

    All fits come from one aggregation. Its sums are exact integers, with ground time in seconds, so
    the result does not depend on row order and singular systems are detected reliably.
    """
    # y: departure delay, a: arrival delay, g: ground time.
    variables = {
        "y": null_to_zero("dly_real"),
        "a": null_to_zero("dly_in"),
        "g": seconds_between("sta", "std"),
    }
    variable_pairs = list(combinations_with_replacement("agy", 2))
    sums_df = (
        rotations_df.dropna(subset=["carrier", "sta", "ata", "std", "atd"])
        .withColumns(variables)
        .filter(
            (F.greatest("y", "a") <= MINUTES_PER_DAY)
            & F.col("g").between(0, SECONDS_PER_DAY)
        )
        .groupBy("carrier")
        .agg(
            F.count("*").alias("rotations"),
            *[F.sum(name).alias(name) for name in variables],
            *[
                F.expr(f"sum(CAST({u} * {v} AS DECIMAL(14)))").alias(u + v)
                for u, v in variable_pairs
            ],
        )
    )
    centred_sums = {
        u
        + v: F.expr(
            f"CAST({u}{v} * CAST(rotations AS DECIMAL(13)) - CAST({u} AS DECIMAL(18)) * {v} AS DOUBLE)"
        )
        for u, v in variable_pairs
    }
    determinant = F.expr("aa * gg - ag * ag")
    is_solvable = (F.col("rotations") >= min_rotations) & (
        determinant > _SINGULARITY_TOLERANCE * F.expr("aa * gg")
    )
    return (
        sums_df.withColumns(centred_sums)
        .withColumn("determinant", F.when(is_solvable, determinant))
        .selectExpr(
            "*",
            "(ay * gg - gy * ag) / determinant AS per_a",
            "(gy * aa - ay * ag) / determinant AS per_g",
        )
        .selectExpr(
            "carrier",
            "rotations",
            "(y - per_a * a - per_g * g) / rotations AS intercept",
            "per_a AS inbound_slope",
            "per_g * 60 AS ground_slope",
            "sqrt(abs(yy - per_a * ay - per_g * gy)) / rotations AS rmse",
        )
    )


def knock_on_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of arrival delay and ground time on departure delay for each carrier."""
    return fit_per_carrier(read_rotations(spark, data_dir))
