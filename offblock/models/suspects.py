"""Histogram-based anomaly scoring for data entry errors that fixed validation rules miss.

Each measurement gets a histogram per peer group of comparable rotations: ground time and weight per
aircraft model, taxi time per station, and so on. A measurement's surprisal is how much rarer its
bucket is than the most frequent one, in bits. A wrong date, a weight in kilograms or a mistyped
digit falls into a rare bucket regardless of the typical values.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offblock.functions import times
from offblock.functions.columns import null_to_zero
from offblock.functions.text import cleaned, number
from offblock.models.features import log_bucket
from offblock.operators.current import read_rotations
from offblock.operators.skew import Lookup
from offblock.sources.workspace import checkpoint_to_shared_dir

# A bucket over a hundred times rarer than the most frequent one warrants manual review.
ANOMALY_THRESHOLD_BITS = 7.0
_PASSTHROUGH_COLUMNS = ("id", "carrier", "station", "std")


def _measurements() -> dict[str, tuple[Column, Column]]:
    """Map each measurement name to its value expression and peer group key."""
    carrier = F.col("carrier")
    station = F.col("station")
    model = cleaned("model")
    return {
        "scheduled_ground_minutes": (times.minutes_between("sta", "std"), model),
        "actual_ground_minutes": (times.minutes_between("ata", "atd"), model),
        "arrival_offset_minutes": (times.minutes_between("sta", "ata"), carrier),
        "departure_offset_minutes": (times.minutes_between("std", "atd"), carrier),
        "taxi_minutes": (times.taxi_minutes("atd", "atot"), station),
        "mtow": (number("mtow"), model),
        "seats": (number("seats"), model),
    }


def score_rotations(rotations_df: DataFrame) -> DataFrame:
    """Return each rotation's total surprisal as ``score``, its most anomalous measurement and a ``suspect`` flag."""
    value_cols = {
        name: value.cast("double") for name, (value, _) in _measurements().items()
    }
    measurements_df = checkpoint_to_shared_dir(
        rotations_df.withColumns(value_cols).select(
            *_PASSTHROUGH_COLUMNS, "model", *value_cols
        )
    )
    measurement_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col(name).alias("value"),
            F.coalesce(peer_key, F.lit("")).alias("peers"),
        )
        for name, (_, peer_key) in _measurements().items()
    ]
    observations = measurements_df.select(
        *_PASSTHROUGH_COLUMNS, F.inline(F.array(*measurement_structs))
    ).withColumn("class", log_bucket(F.col("value") / 10))

    bucket_keys = ["measure", "peers", "class"]
    max_count = F.max("count").over(Window.partitionBy("measure", "peers"))
    histograms = observations.dropna(subset="class").groupBy(*bucket_keys).count()
    surprisal_lookup = Lookup(
        histograms.select(
            *bucket_keys, F.log2(max_count / F.col("count")).alias("bits")
        ),
        on=bucket_keys,
    )
    top_anomaly = F.max(F.when(F.col("bits") > 0, F.struct("bits", "measure", "value")))
    return (
        surprisal_lookup.join(observations, spread_by="id", how="left")
        .groupBy(*_PASSTHROUGH_COLUMNS)
        .agg(
            null_to_zero(F.sum("bits")).alias("score"),
            (null_to_zero(F.max("bits")) >= ANOMALY_THRESHOLD_BITS).alias("suspect"),
            top_anomaly["measure"].alias("oddest_measure"),
            top_anomaly["value"].alias("oddest_value"),
        )
    )


def suspect_record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each rotation against its peer groups for likely data entry errors."""
    return score_rotations(read_rotations(spark, data_dir))
