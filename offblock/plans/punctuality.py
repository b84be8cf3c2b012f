"""Punctuality statistics. A departure is late if its delay is above 15 minutes.

Window functions run over counts pre-aggregated by day, month or distinct value rather than individual
flights, which avoids skewing a high-volume carrier or station into a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offblock.functions.columns import null_to_zero
from offblock.functions.delays import ON_TIME_MINUTES, is_late
from offblock.functions.times import date_of, month_index
from offblock.operators.current import read_current_legs, read_flown_departures
from offblock.operators.legs import (
    get_flown_departures,
    is_arrival,
    is_departure,
    read_legs,
)
from offblock.operators.quantiles import compute_quantiles, value_counts
from offblock.operators.ranking import top_n_per_key
from offblock.operators.sequences import Sequences
from offblock.operators.skew import find_hot_keys

_HOURS_PER_WEEK = 168


def _departure_counts() -> list[Column]:
    return [F.count("*").alias("departures"), F.count_if(is_late()).alias("late")]


def _sum_net_minutes() -> Column:
    return F.sum(F.col("dly_wo_hndlg").cast("double")).alias("net_minutes")


def rollup_punctuality(flown: DataFrame) -> DataFrame:
    """Roll up punctuality from the grand total (``depth`` 0) through carrier, station and month (``depth`` 3)."""
    rollup_cols = ["carrier", "station", "month_start"]
    per_aircraft = flown.groupBy(*rollup_cols, "reg").agg(
        *_departure_counts(),
        F.sum(null_to_zero("dly_real")).alias("delay_minutes"),
        _sum_net_minutes(),
    )
    departures = F.sum("departures")
    late = F.sum("late")
    totals = per_aircraft.rollup(*rollup_cols).agg(
        (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
        departures.alias("departures"),
        late.alias("late"),
        ((departures - late) / departures).alias("on_time_share"),
        (F.sum("delay_minutes") / departures).alias("mean_delay"),
        (F.sum("net_minutes") / departures).alias("mean_net"),
        F.count_distinct("reg").alias("aircraft"),
    )
    return totals.select("depth", *totals.drop("depth").columns)


def punctuality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure punctuality with subtotals per carrier, station and month."""
    return rollup_punctuality(read_flown_departures(spark, data_dir))


def compute_weekly_profile(current_legs: DataFrame) -> DataFrame:
    """Count scheduled, actual and off-schedule legs per station for each of the 168 hours of the week."""

    def hour_of_week(timestamp_col: str) -> Column:
        return F.weekday(timestamp_col) * 24 + F.hour(timestamp_col)

    is_scheduled = F.col("basis") == 0
    conditions = {
        "scheduled_legs": is_scheduled,
        "actual_legs": ~is_scheduled,
        "late_departures": is_scheduled & is_departure() & is_late(),
        "early_arrivals": is_scheduled
        & is_arrival()
        & (F.col("adv_in") > ON_TIME_MINUTES),
    }
    station_counts = (
        current_legs.dropna(subset=["std", "atd", "station"])
        .select(
            "*",
            F.posexplode(F.array(hour_of_week("std"), hour_of_week("atd"))).alias(
                "basis", "hour"
            ),
        )
        .groupBy("station", "hour")
        .agg(
            F.struct(
                *[
                    F.count_if(condition).alias(name)
                    for name, condition in conditions.items()
                ]
            ).alias("counts")
        )
        .groupBy("station")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "counts"))).alias("week")
        )
    )
    hour = F.col("hour")
    off_schedule = F.col("late_departures") + F.col("early_arrivals")
    return (
        station_counts.withColumn(
            "hour", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1)))
        )
        .select(
            "station",
            (F.floor(hour / 24) + 1).cast("int").alias("weekday_no"),
            (hour % 24).alias("hour_no"),
            *[
                null_to_zero(F.try_element_at("week", hour)[name]).alias(name)
                for name in conditions
            ],
        )
        .withColumn("off_schedule_share", F.try_divide(off_schedule, "scheduled_legs"))
    )


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each station's off-schedule flights by hour of the week, for shift planning."""
    return compute_weekly_profile(read_current_legs(spark, data_dir))


def get_top_net_delays(flown: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` departures by net delay for each carrier and month."""
    delayed = flown.filter("carrier IS NOT NULL AND dly_wo_hndlg > 0")
    top_delays = top_n_per_key(
        delayed, ["carrier", "month_start"], [F.desc("dly_wo_hndlg"), "std", "id"], n
    )
    return top_delays.select(
        "carrier",
        "month_start",
        "place",
        "id",
        "flt_n",
        "station",
        "std",
        "dly_real",
        "dly_wo_hndlg",
    )


def worst_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each carrier's ten worst departures of every month by delay net of handling."""
    return get_top_net_delays(read_flown_departures(spark, data_dir))


def compute_route_percentiles(flown: DataFrame) -> DataFrame:
    """Compute exact delay percentiles per origin, destination and traffic class; on-time departures count as 0."""
    route_keys = ["origin", "dest", "transport"]
    counts = value_counts(
        flown.dropna(subset=["origin", "dest"]), route_keys, null_to_zero("dly_real")
    )
    percentiles = compute_quantiles(
        counts, route_keys, {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p100": 1}
    )
    return percentiles.selectExpr(
        *route_keys,
        "count AS departures",
        "p50",
        "p90",
        "p99",
        "CAST(p100 AS BIGINT) AS max_delay",
    )


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail departure delays for every route."""
    return compute_route_percentiles(read_flown_departures(spark, data_dir))


def compute_rolling_punctuality(flown: DataFrame, days: int = 28) -> DataFrame:
    """Compute daily departure counts per carrier and station, with rolling metrics over `days` calendar days."""
    daily = (
        flown.dropna(subset=["carrier", "station"])
        .groupBy("carrier", "station", date_of("std").alias("flight_date"))
        .agg(*_departure_counts(), _sum_net_minutes())
    )
    rolling_window = (
        Window.partitionBy("carrier", "station")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(1 - days, 0)
    )
    departures, late, net_minutes = (
        F.sum(name).over(rolling_window)
        for name in ("departures", "late", "net_minutes")
    )
    return daily.withColumns(
        {
            f"departures_{days}": departures,
            f"late_{days}": late,
            f"late_share_{days}": late / departures,
            f"mean_net_{days}": net_minutes / departures,
        }
    ).drop("net_minutes")


def rolling_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each carrier's punctuality at each station over a rolling four-week window."""
    return compute_rolling_punctuality(read_flown_departures(spark, data_dir))


def rank_carriers_by_month(flown: DataFrame) -> DataFrame:
    """Rank carriers by monthly share of late departures, adding the prior month's rank and the prior year's share."""

    def lag_by_months(column: str, months: int) -> Column:
        lag_window = (
            Window.partitionBy("carrier")
            .orderBy(month_index("month_start"))
            .rangeBetween(-months, -months)
        )
        return F.max(column).over(lag_window)

    return (
        flown.filter(F.col("carrier").isNotNull())
        .groupBy("carrier", "month_start")
        .agg(*_departure_counts())
        .selectExpr(
            "carrier", "month_start", "departures", "late / departures AS late_share"
        )
        .withColumn(
            "place",
            F.rank().over(Window.partitionBy("month_start").orderBy("late_share")),
        )
        .withColumns(
            {
                "place_last_month": lag_by_months("place", 1),
                "late_share_last_year": lag_by_months("late_share", 12),
            }
        )
    )


def carrier_month_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by monthly punctuality, with month-over-month and year-over-year comparisons."""
    return rank_carriers_by_month(read_flown_departures(spark, data_dir))


def find_late_streaks(legs: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of at least `min_length` consecutive late departures per carrier and flight number."""
    flight_keys = ["carrier", "flt_n"]
    flown = (
        get_flown_departures(legs)
        .dropna(subset=flight_keys)
        .select(*flight_keys, "std", "id", "dly_real")
    )
    sequences = Sequences.of(
        flown, flight_keys, ["std", "id"], split=bool(find_hot_keys(legs, flight_keys))
    )
    # Gaps and islands: late departures in the same streak share a running count of on-time departures.
    return (
        sequences.running_count("punctual", ~is_late())
        .rows.filter(is_late())
        .groupBy(*flight_keys, "punctual")
        .agg(
            F.min_by("id", F.struct("std", "id")).alias("first_id"),
            F.min("std").alias("first_std"),
            F.max("std").alias("last_std"),
            F.count("*").alias("departures"),
            F.sum("dly_real").alias("delay_minutes"),
        )
        .filter(F.col("departures") >= min_length)
        .select(
            "first_id",
            *flight_keys,
            "first_std",
            "last_std",
            "departures",
            "delay_minutes",
        )
    )


def late_flight_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the flight numbers that departed late three or more times in a row."""
    return find_late_streaks(read_legs(spark, data_dir))
