"""Readers for the current legs.

By default each job parses the ``movements`` table and deduplicates to the latest legs itself. If the session setting
``spark.offblock.currentLegs`` points to a table written by the ``current_leg_table`` job, jobs read that instead.
This avoids the parsing and the shuffle, and lets filters on month or carrier skip files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from offblock.operators.legs import (
    current_departures,
    current_legs,
    is_departure,
    read_legs,
)
from offblock.operators.rotations import rotations

CURRENT_LEGS_SETTING = "spark.offblock.currentLegs"

Transform = Callable[[DataFrame], DataFrame]


def _read(
    spark: SparkSession,
    data_dir: str,
    legs_transform: Transform,
    stored_transform: Transform,
) -> DataFrame:
    stored_path = spark.conf.get(CURRENT_LEGS_SETTING, None)
    return (
        stored_transform(spark.read.parquet(stored_path))
        if stored_path
        else legs_transform(read_legs(spark, data_dir))
    )


def read_current_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest arrival and the latest departure for each id."""
    return _read(spark, data_dir, current_legs, lambda df: df)


def read_current_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest departure for each id."""
    return _read(
        spark, data_dir, current_departures, lambda df: df.filter(is_departure())
    )


def read_flown_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current departures that have both a scheduled and an actual time."""
    return read_current_departures(spark, data_dir).dropna(subset=["std", "atd"])


def read_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current departure and arrival for each id that has both."""
    return _read(spark, data_dir, rotations, rotations)
