"""Forecast each station's daily departures for staff planning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offblock.functions.columns import null_to_zero
from offblock.functions.times import date_of
from offblock.operators.current import read_current_departures
from offblock.sources.workspace import checkpoint_to_shared_dir

FORECAST_FROM = date(2024, 4, 1)
# Exponential decay factor applied per week of history.
_DECAY = 0.96
# Timetables persist for several weeks, so the most recent week is blended in with this extra weight.
_LAST_WEEK_SHARE = 0.3
# Number of departures at which a station's weekday distribution has the same weight as the network prior.
_WEEKDAY_PRIOR_WEIGHT = 500
# Weeks below this share of a station's typical volume contain only outliers, such as mistyped years.
_MIN_BUSY_WEEK_SHARE = 0.1


def _weeks_in_service(weekly_counts: DataFrame) -> DataFrame:
    """Compute each station's ``age``: the number of weeks since its sustained traffic began.

    It begins at the earliest busy week since which at least half of all weeks were busy, or else the first busy week.
    """
    station_window = Window.partitionBy("station")
    week_count = F.col("count").cast("double")
    weeks_elapsed = F.col("weeks_back") + 1
    typical_count = F.sum(week_count * week_count).over(station_window) / F.sum(
        week_count
    ).over(station_window)
    busy_weeks = weekly_counts.withColumn("usual", typical_count).filter(
        week_count >= _MIN_BUSY_WEEK_SHARE * F.col("usual")
    )
    flagged_weeks = busy_weeks.withColumn(
        "sustained",
        2 * F.row_number().over(station_window.orderBy("weeks_back")) >= weeks_elapsed,
    )
    age = F.coalesce(
        F.max(F.when(F.col("sustained"), weeks_elapsed)), F.max(weeks_elapsed)
    )
    return flagged_weeks.groupBy("station").agg(age.alias("age"))


def forecast_departures(
    departures: DataFrame, start: date = FORECAST_FROM, horizon_days: int = 28
) -> DataFrame:
    """Compute the ``forecast`` for each station and day from `start`, using only earlier days.

    A station's exponentially smoothed weekly volume is split by its weekday distribution, which is shrunk
    toward the network's for low-volume stations. The result is then blended with the last week's counts.
    ``actual`` and the last week's ``baseline`` are included for evaluation.
    """
    day = F.col("day")
    weekday = F.pmod("day", F.lit(7)).alias("weekday")
    daily_counts = checkpoint_to_shared_dir(
        departures.dropna(subset=["station", "std"])
        .groupBy("station", F.datediff(date_of("std"), F.lit(start)).alias("day"))
        .count()
    )
    weeks_back = F.floor((-day - 1) / 7)
    history = (
        daily_counts.filter(day < 0)
        .groupBy("station", weekday)
        .agg(
            F.sum(F.col("count") * F.pow(_DECAY, weeks_back)).alias("volume"),
            F.sum(F.when(day >= -7, F.col("count"))).alias("baseline"),
        )
    )
    network_share = F.try_divide(
        F.sum("volume"), F.lit(history.agg(F.sum("volume")).first()[0]).cast("double")
    )
    network_prior = history.groupBy("weekday").agg(network_share.alias("network_share"))
    weekly_counts = (
        daily_counts.filter(day < 0)
        .groupBy("station", weeks_back.alias("weeks_back"))
        .agg(F.sum("count").alias("count"))
    )
    stations = (
        history.groupBy("station")
        .agg(F.sum("volume").alias("total"))
        .join(_weeks_in_service(weekly_counts), "station")
    )

    # Weeks without flights have no row, so the total weight is computed as a geometric series.
    weekly_volume = F.col("total") * (1 - _DECAY) / (1 - F.pow(_DECAY, "age"))
    weekday_share = (
        null_to_zero("volume") + _WEEKDAY_PRIOR_WEIGHT * null_to_zero("network_share")
    ) / (F.col("total") + _WEEKDAY_PRIOR_WEIGHT)
    return (
        stations.withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
        )
        .select("*", weekday)
        .join(history, ["station", "weekday"], "left")
        .join(network_prior, "weekday", "left")
        .join(daily_counts, ["station", "day"], "left")
        .select(
            "station",
            F.date_add(F.lit(start), day).alias("flight_date"),
            null_to_zero("count").alias("actual"),
            null_to_zero("baseline").alias("baseline"),
            (
                (1 - _LAST_WEEK_SHARE) * weekly_volume * weekday_share
                + _LAST_WEEK_SHARE * null_to_zero("baseline")
            ).alias("forecast"),
        )
    )


def station_workload_forecast(
    spark: SparkSession, data_dir: str, *, start: date = FORECAST_FROM
) -> DataFrame:
    """Forecast each station's daily departures four weeks ahead."""
    return forecast_departures(read_current_departures(spark, data_dir), start)
