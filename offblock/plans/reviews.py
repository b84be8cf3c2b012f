"""Carrier reports over the full history instead of a single month, for contract reviews.

These jobs skip building a master table, so undated departures are included and legs with null ids pair with each other.
"""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators.legs import read_legs
from offblock.operators.master import MASTER_COLUMNS
from offblock.plans import reports


def delta_surcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daytime surcharge for all complete DL rotations."""
    return reports.daytime_report().build(read_legs(spark, data_dir))


def etihad_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all EY departures against the one-hour delay threshold."""
    return reports.gross_delay_report().build(
        read_legs(spark, data_dir).select(*MASTER_COLUMNS, "src_order")
    )


def united_turn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the turn rates for all complete UA rotations."""
    return reports.turn_rate_report().build(read_legs(spark, data_dir))


def arkia_surcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tiered surcharge for all IZ departures."""
    return reports.tiered_report().build(read_legs(spark, data_dir))
