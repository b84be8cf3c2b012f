"""What-if analysis of contract terms: effective-dated tiers, alternative thresholds and no handling deduction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.columns import null_to_zero
from offblock.functions.tariffs import IZ_SURCHARGES, UA_TURN_RATES
from offblock.functions.times import date_of
from offblock.operators.current import read_current_legs, read_flown_departures
from offblock.operators.legs import (
    current_legs,
    is_arrival,
    is_departure,
    read_legs,
    with_carrier,
)
from offblock.operators.skew import Lookup
from offblock.sources.tables import read_table

# Tiered rates of the carriers whose contracts charge by net delay.
_NET_DELAY_TIERS = {"UA": UA_TURN_RATES, "IZ": IZ_SURCHARGES}


def _chargeable_metrics() -> dict[str, Column]:
    """Return the chargeable metrics, in minutes. Each applies to one leg direction and is null for the other."""
    return {
        "gross": F.when(is_departure(), F.col("dly_real")),
        "net": F.when(is_departure(), F.col("dly_wo_hndlg")),
        "early": F.when(is_arrival(), F.col("adv_in")),
    }


def apply_contract_tiers(legs: DataFrame, tiers: DataFrame) -> DataFrame:
    """Select the applicable tier per current leg and metric, by latest ``valid_from``, then highest threshold exceeded."""
    leg_metrics = (
        current_legs(legs)
        .withColumns(_chargeable_metrics())
        .unpivot(
            ["id", "ad", "carrier", "std"],
            list(_chargeable_metrics()),
            "metric",
            "minutes",
        )
    )
    day = date_of("std")
    is_effective = (day >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (day < F.col("valid_to"))
    )
    return (
        Lookup(with_carrier(tiers), on=["carrier", "metric"])
        .join(leg_metrics, spread_by="id")
        .filter(is_effective & (F.col("minutes") > F.col("above_minutes")))
        .groupBy("id", "metric", "carrier", "std", "minutes")
        .agg(
            F.max(F.struct("valid_from", "above_minutes", "tier_id", "pct")).alias(
                "tier"
            )
        )
        .select("id", "metric", "carrier", "std", "minutes", "tier.tier_id", "tier.pct")
    )


def contract_tier_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every leg against the effective-dated ``contract_tiers`` table, so new terms need no code change."""
    return apply_contract_tiers(
        read_legs(spark, data_dir), read_table(spark, data_dir, "contract_tiers")
    )


def compute_forfeited_points(flown_departures: DataFrame) -> DataFrame:
    """Sum surcharge points before and after deducting handling minutes, per carrier, station and month."""

    def get_carrier_rate(minutes_column: str) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("carrier") == carrier, tiers.percent(minutes_column))
                for carrier, tiers in _NET_DELAY_TIERS.items()
            ]
        )

    gross, net = F.col("gross"), F.col("net")
    return (
        flown_departures.filter(F.col("carrier").isin(*_NET_DELAY_TIERS))
        .withColumns(
            {
                "gross": get_carrier_rate("dly_real"),
                "net": get_carrier_rate("dly_wo_hndlg"),
            }
        )
        .groupBy("carrier", "station", "month_start")
        .agg(
            F.count("*").alias("departures"),
            F.sum(gross).alias("gross_points"),
            F.sum(net).alias("net_points"),
            F.count_if(net < gross).alias("lowered"),
            F.count_if((net < gross) & (net == 0)).alias("waived"),
        )
    )


def surcharges_lost_to_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many surcharge points each station forfeited because handling caused part of the delay."""
    return compute_forfeited_points(read_flown_departures(spark, data_dir))


def count_legs_by_threshold(
    legs: DataFrame, step_minutes: int = 15, num_steps: int = 16
) -> DataFrame:
    """Count the legs at or above each multiple of `step_minutes`, per carrier and metric.

    Legs are pre-aggregated into buckets, so only the bucket counts are exploded per threshold.
    """
    buckets = {
        name: F.least(null_to_zero(F.floor(minutes / step_minutes)), F.lit(num_steps))
        for name, minutes in _chargeable_metrics().items()
    }
    bucket_counts = (
        legs.filter(F.col("carrier").isNotNull())
        .withColumns(buckets)
        .groupBy("carrier", "ad", *buckets)
        .count()
    )

    def count_legs_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        bucket_counts.withColumn(
            "threshold",
            F.explode(
                F.sequence(
                    F.lit(step_minutes),
                    F.lit(step_minutes * num_steps),
                    F.lit(step_minutes),
                )
            ),
        )
        .groupBy("carrier", "threshold")
        .agg(
            count_legs_where(is_departure()).alias("departures"),
            count_legs_where(is_arrival()).alias("arrivals"),
            *[
                count_legs_where(
                    F.col(name) * step_minutes >= F.col("threshold")
                ).alias(f"{name}_flagged")
                for name in buckets
            ],
        )
    )


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's legs that would be flagged at thresholds of 15 to 240 minutes, for contract negotiations."""
    return count_legs_by_threshold(read_current_legs(spark, data_dir))
