"""Ground operations metrics: turnaround times, stand occupancy, peak load and taxi times."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offblock.functions import times
from offblock.functions.delays import is_late
from offblock.functions.text import cleaned
from offblock.functions.times import SECONDS_PER_DAY
from offblock.operators.current import read_flown_departures, read_rotations
from offblock.operators.overlaps import count_overlaps
from offblock.operators.quantiles import compute_quantiles, value_counts
from offblock.operators.rotations import MAX_GROUND_TIME_SECONDS
from offblock.operators.skew import Lookup
from offblock.sources.workspace import checkpoint_to_shared_dir


def _is_valid_ground_time(start_col: str, end_col: str) -> Column:
    return times.seconds_between(start_col, end_col).between(1, MAX_GROUND_TIME_SECONDS)


def stays(rotations: DataFrame) -> DataFrame:
    """Return rotations with a known station and a valid half-open ground interval ``[ata, atd)``."""
    return rotations.filter(
        F.col("station").isNotNull() & _is_valid_ground_time("ata", "atd")
    )


def summarize_turnaround_times(rotations: DataFrame) -> DataFrame:
    """Aggregate mean scheduled and actual ground minutes, overruns and recoveries by carrier and model."""
    scheduled_seconds = times.seconds_between("sta", "std")
    actual_seconds = times.seconds_between("ata", "atd")
    return (
        rotations.filter(
            _is_valid_ground_time("sta", "std") & _is_valid_ground_time("ata", "atd")
        )
        .groupBy("carrier", cleaned("model").alias("model"))
        .agg(
            F.count("*").alias("rotations"),
            (F.avg(scheduled_seconds) / 60).alias("mean_scheduled"),
            (F.avg(actual_seconds) / 60).alias("mean_actual"),
            F.count_if(actual_seconds > scheduled_seconds).alias("overruns"),
            F.count_if(is_late("dly_in")).alias("late_in"),
            F.count_if(is_late("dly_in") & ~is_late("dly_real")).alias("recovered"),
        )
    )


def ground_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled and actual turnaround times, and count recoveries from late arrivals."""
    return summarize_turnaround_times(read_rotations(spark, data_dir))


def find_stand_overlaps(rotations: DataFrame) -> DataFrame:
    """Return ground stays that overlap on a stand, with the overlap count and how many were also scheduled."""
    stand_stays = (
        stays(rotations)
        .dropna(subset="stand")
        .select("id", "station", "stand", "ata", "atd", "sta", "std")
    )
    overlap_counts = count_overlaps(
        stand_stays,
        "id",
        ["station", "stand"],
        actual=("ata", "atd"),
        planned=("sta", "std"),
    )
    return (
        overlap_counts.filter(F.col("overlaps") > 0)
        .drop("sta", "std")
        .withColumnsRenamed(
            {"overlaps": "overlap_count", "planned_overlaps": "planned_clashes"}
        )
    )


def stand_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rotations that are recorded on the same parking stand at the same time."""
    return find_stand_overlaps(read_rotations(spark, data_dir))


def compute_daily_ground_load(rotations: DataFrame) -> DataFrame:
    """Compute the stay count, peak load, first peak time and total ground seconds per station and day.

    Stays are split at midnight, so each day is independent and has at most one load change per second.
    """
    midnight = F.col("ground_date").cast("timestamp_ntz")
    start_second = F.greatest(times.seconds_between(midnight, "ata"), F.lit(0))
    end_second = F.least(times.seconds_between(midnight, "atd"), F.lit(SECONDS_PER_DAY))
    events = [
        F.struct(second.alias("second"), F.lit(delta).alias("step"))
        for second, delta in ((start_second, 1), (end_second, -1))
    ]
    first_day, last_day = (
        F.unix_date(times.date_of(timestamp))
        for timestamp in ("ata", times.add_seconds("atd", -1))
    )
    load_changes = (
        stays(rotations)
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .withColumn("ground_date", F.date_from_unix_date("day"))
        .select("station", "ground_date", F.inline(F.array(*events)))
        .groupBy("station", "ground_date", "second")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") > 0).alias("comings"),
        )
    )
    running_load = F.sum("change").over(
        Window.partitionBy("station", "ground_date").orderBy("second")
    )
    first_peak_second = F.min_by("second", F.struct(-F.col("load"), "second"))
    return (
        load_changes.withColumn("load", running_load)
        .groupBy("station", "ground_date")
        .agg(
            F.sum("comings").alias("stays"),
            F.max("load").alias("peak"),
            times.add_seconds("ground_date", first_peak_second).alias("peak_at"),
            F.sum(-F.col("change") * F.col("second")).alias("ground_seconds"),
        )
    )


def peak_ground_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximum number of aircraft on the ground at the same time, per station and day."""
    return compute_daily_ground_load(read_rotations(spark, data_dir))


def find_taxi_outliers(
    flown_departures: DataFrame, mad_threshold: float = 5
) -> DataFrame:
    """Return departures with taxi times over `mad_threshold` median absolute deviations above the station median."""
    taxi_minutes = times.taxi_minutes("atd", "atot").alias("taxi_minutes")
    taxi_times = checkpoint_to_shared_dir(
        flown_departures.select("id", "carrier", "station", "atd", taxi_minutes)
    )
    taxi_times = taxi_times.dropna(subset=["station", "taxi_minutes"])

    counts = value_counts(taxi_times, ["station"], F.col("taxi_minutes"))
    medians = compute_quantiles(counts, ["station"], {"station_median": 0.5}).drop(
        "count"
    )
    abs_deviations = counts.join(medians, "station").withColumn(
        "value", F.abs(F.col("value") - F.col("station_median"))
    )
    station_stats = compute_quantiles(
        abs_deviations, ["station", "station_median"], {"station_mad": 0.5}
    )

    excess_minutes = F.col("taxi_minutes") - F.col("station_median")
    return (
        Lookup(station_stats, on=["station"])
        .join(taxi_times, spread_by="id")
        .filter(excess_minutes > mad_threshold * F.greatest("station_mad", F.lit(1.0)))
        .select(*taxi_times.columns, "station_median", "station_mad")
    )


def taxi_out_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find departures with an unusually long taxi-out time for their station."""
    return find_taxi_outliers(read_flown_departures(spark, data_dir))
