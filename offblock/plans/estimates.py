"""Approximate analytics over large histories: sketches, heavy-hitter routes and audit sampling.

Except for the audit sample, these jobs skip the shuffle that deduplicates legs, so their results include duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.delays import is_late
from offblock.functions.text import cleaned
from offblock.operators.current import read_flown_departures
from offblock.operators.legs import is_departure, read_legs, filter_without_pushdown
from offblock.operators.ranking import top_n_per_key
from offblock.operators.skew import Lookup
from offblock.sources.sinks import store
from offblock.sources.workspace import resolve_output_dir

# Quantile sketches have a relative rank error of at most 1/2000.
_QUANTILE_ACCURACY = 2000
# HyperLogLog (HLL) sketches have 2^13 registers: at most 8 KB, with about 1% standard error.
_SKETCH_BITS = 13


def estimate_delay_quantiles(legs: DataFrame) -> DataFrame:
    """Estimate delay quantiles per carrier and month, plus a rollup row per carrier with a null month."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "dly_real", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_without_pushdown(
            legs.filter(is_departure() & F.col("carrier").isNotNull()),
            F.col("dly_real").isNotNull(),
        )
        .groupingSets(
            [["carrier", "month_start"], ["carrier"]], "carrier", "month_start"
        )
        .agg(F.count("*").alias("delayed"), estimates.alias("estimates"))
        .select(
            "carrier",
            "month_start",
            "delayed",
            *[
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            ],
        )
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's median and tail delay, by month and overall, in one pass."""
    return estimate_delay_quantiles(read_legs(spark, data_dir))


def traffic_summaries(legs: DataFrame) -> DataFrame:
    """Count legs and build HLL sketches of distinct ids and aircraft, per station and month."""

    def build_hll_sketch(value: Column) -> Column:
        # Add a prefix so the sketch does not skip empty strings.
        return F.hll_sketch_agg(F.concat(F.lit(":"), value), _SKETCH_BITS)

    valid_legs = filter_without_pushdown(
        legs, F.col("station").isNotNull() & F.col("std").isNotNull()
    )
    return valid_legs.groupBy("station", "month_start").agg(
        F.count("*").alias("legs"),
        build_hll_sketch(F.col("id")).alias("rotations"),
        build_hll_sketch(cleaned("reg")).alias("aircraft"),
    )


def merge_traffic_sketches(
    summaries: DataFrame, *period_cols: Column | str
) -> DataFrame:
    """Sum legs and merge sketches to estimate distinct rotations and aircraft, per station and `period_cols`."""
    distinct_counts = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("rotations", "aircraft")
    ]
    return summaries.groupBy("station", *period_cols).agg(
        F.sum("legs").alias("legs"), *distinct_counts
    )


def approx_distinct_traffic(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write monthly HLL sketches and use them to estimate each station's distinct rotations and aircraft."""
    path = f"{resolve_output_dir(spark, out, 'estimates')}/traffic_summaries"
    summaries = store(traffic_summaries(read_legs(spark, data_dir)), path)
    return merge_traffic_sketches(summaries, "month_start").unionByName(
        merge_traffic_sketches(summaries), allowMissingColumns=True
    )


def find_frequent_late_routes(
    legs: DataFrame, support_denominator: int = 500
) -> DataFrame:
    """Return carrier routes that account for at least 1 / `support_denominator` of all late departures.

    Route cardinality is low enough for map-side aggregation, so the counts are exact.
    """
    route_key = ["carrier", "origin", "dest"]
    late_departures = filter_without_pushdown(
        legs.filter(is_departure()).dropna(subset=route_key), is_late()
    )
    late_counts = late_departures.groupBy(*route_key).agg(
        F.count("*").alias("late_estimate")
    )
    lookup = Lookup(late_counts, on=route_key, total=F.sum("late_estimate"))
    total = F.lit(lookup.measured["total"]).cast("long")
    return lookup.table.filter(
        F.col("late_estimate") * support_denominator >= total
    ).withColumn("total_late", total)


def approx_frequent_late_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the carrier routes that account for a notable share of all late departures."""
    return find_frequent_late_routes(read_legs(spark, data_dir))


def draw_stratified_sample(
    flown_departures: DataFrame,
    sample_size: int = 5,
    min_minutes: int = 60,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `sample_size` long delays per carrier and month, each with its sampling weight.

    Rows are selected by a seeded hash of the id, so the sample is unbiased and independent of row order.
    """
    strata_cols = ["carrier", "month_start"]
    population = flown_departures.filter(
        F.col("carrier").isNotNull() & (F.col("dly_wo_hndlg") >= min_minutes)
    )
    population = population.select("id", *strata_cols, "std", "dly_wo_hndlg")
    sample = top_n_per_key(
        population, strata_cols, [F.xxhash64(F.lit(seed), "id"), "id"], sample_size
    )
    weight = F.col("population") / F.least("population", F.lit(sample_size))
    strata_sizes = population.groupBy(*strata_cols).agg(
        F.count("*").alias("population")
    )
    return sample.join(strata_sizes, strata_cols).select(
        *population.columns, "population", weight.alias("weight")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of long delays, stratified by carrier and month, to audit their delay codes."""
    return draw_stratified_sample(read_flown_departures(spark, data_dir))
