"""Single-rule traces: each job lists the inputs and output of one transformation for every leg.

Use them to trace the lineage of a figure that a carrier disputes, or to assess the impact of a
rule change. They use the same expressions and operators as the reports.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions import delays, flags, tariffs, times
from offblock.functions.text import cleaned
from offblock.functions.vocabulary import VOCABULARIES, normalize_term
from offblock.operators import layout
from offblock.operators.current import read_rotations
from offblock.operators.legs import (
    SLOTS,
    has_direction,
    is_arrival,
    is_departure,
    get_latest_legs,
    read_legs,
    nullify_missing_tokens,
)
from offblock.operators.master import (
    DEFAULT_MONTH,
    filter_departures_by_month,
    get_departure_months_by_id,
)
from offblock.operators.rotations import (
    select_arrival_columns,
    select_departure_columns,
)
from offblock.plans.monthly import read_master
from offblock.plans.reports import DELAY_LAYOUT, REQUIRED_COLUMNS, DEFAULT_SUITE
from offblock.sources.tables import read_movements

# Parsing raw fields


def _raw_trace(
    spark: SparkSession,
    data_dir: str,
    input_columns: list[str],
    **derived_columns: Column,
) -> DataFrame:
    movements = nullify_missing_tokens(read_movements(spark, data_dir))
    return movements.select("src_order", *input_columns).withColumns(derived_columns)


def _translation_trace(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    return _raw_trace(
        spark, data_dir, [field], term=normalize_term(field, VOCABULARIES[field])
    )


def clean_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each raw carrier code and its cleaned value."""
    return _raw_trace(spark, data_dir, ["iata"], carrier=cleaned("iata"))


def normalize_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each raw direction and its normalized value."""
    return _translation_trace(spark, data_dir, "ad")


def normalize_transport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each raw traffic class and its normalized value."""
    return _translation_trace(spark, data_dir, "transport")


def normalize_flight_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each raw flight type and its normalized value."""
    return _translation_trace(spark, data_dir, "flt_type")


def schedule_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the scheduled timestamp parsed from each pair of date and time fields."""
    return _raw_trace(
        spark, data_dir, ["std_1", "std_2"], std=times.scheduled_time("std_1", "std_2")
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each raw actual time and its parsed timestamp."""
    return layout.parse_time_columns(
        _raw_trace(spark, data_dir, ["atd"], atd_text=F.col("atd")), ["atd"]
    )


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the raw and parsed codes and minutes of both delay slots."""
    columns = [
        template.format(slot)
        for slot in SLOTS
        for template in ("dly_{}", "code_{}", "dly_{}_t", "minutes_{}")
    ]
    return read_legs(spark, data_dir).select("src_order", *columns)


# Filtering, projecting and sorting legs

_LEG_COLUMNS = ("src_order", "id", "ad", "std")


def month_departures(
    spark: SparkSession, data_dir: str, *, month: int = DEFAULT_MONTH
) -> DataFrame:
    """List the departures scheduled in the given month of any year."""
    return filter_departures_by_month(read_movements(spark, data_dir), [month]).select(
        *_LEG_COLUMNS
    )


def distinct_rotation_ids(
    spark: SparkSession, data_dir: str, *, month: int = DEFAULT_MONTH
) -> DataFrame:
    """List the distinct rotation ids of a month's departures."""
    return get_departure_months_by_id(
        filter_departures_by_month(read_movements(spark, data_dir), [month])
    ).select("id")


def linked_arrivals(
    spark: SparkSession, data_dir: str, *, month: int = DEFAULT_MONTH
) -> DataFrame:
    """List the arrivals linked to a month's departures, regardless of arrival date."""
    return month_scope(spark, data_dir, month=month).filter(is_arrival())


def month_scope(
    spark: SparkSession, data_dir: str, *, month: int = DEFAULT_MONTH
) -> DataFrame:
    """List all input legs of a month's reports."""
    return read_master(spark, data_dir, month).select(*_LEG_COLUMNS)


def require_columns(
    spark: SparkSession, data_dir: str, *, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Validate that a month's master has the columns required by the reports, and select only those."""
    return layout.require_columns(
        read_master(spark, data_dir, month), REQUIRED_COLUMNS
    ).select(*REQUIRED_COLUMNS)


def carrier_direction_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the arrivals and departures of the carriers that get a monthly report."""
    is_report_carrier = F.col("carrier").isin(
        [carrier for report in DEFAULT_SUITE for carrier in report.carriers]
    )
    return (
        read_legs(spark, data_dir)
        .filter(is_report_carrier & has_direction())
        .select(*_LEG_COLUMNS, "carrier")
    )


def latest_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the latest record per id and direction, treating null ids as a single key."""
    return get_latest_legs(
        read_legs(spark, data_dir).filter(has_direction()), ["id", "ad"]
    ).select(*_LEG_COLUMNS)


def leg_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each arrival to the columns it contributes to a rotation, using the rotation's column names."""
    return select_arrival_columns(
        read_legs(spark, data_dir).filter(is_arrival()), ["id"]
    )


def report_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each departure to the delay report schema, with nulls in the columns that pairing would populate."""
    departures = select_departure_columns(
        read_legs(spark, data_dir).filter(is_departure())
    )
    return layout.conform_to_schema(
        departures, DELAY_LAYOUT, sta="timestamp_ntz", ata="timestamp_ntz"
    ).drop("flagged")


def report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all legs in report sort order: by scheduled time, nulls last."""
    return (
        read_legs(spark, data_dir)
        .select(*_LEG_COLUMNS)
        .orderBy(*DEFAULT_SUITE[0].order(), "src_order")
    )


# Delay metrics and pricing


def real_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each leg's delay with its scheduled and actual times."""
    return read_legs(spark, data_dir).select("src_order", "std", "atd", "dly_real")


def early_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each arrival's minutes ahead of schedule with its scheduled and actual times."""
    return (
        read_legs(spark, data_dir)
        .filter(is_arrival())
        .selectExpr("src_order", "std AS sta", "atd AS ata", "adv_in")
    )


def handling_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the minutes attributed to handling in each delay slot."""
    handling_columns = [
        delays.minutes_for_codes(f"code_{slot}", f"minutes_{slot}").alias(
            f"handling_{slot}"
        )
        for slot in SLOTS
    ]
    return read_legs(spark, data_dir).select(
        "src_order", "dly_1", "dly_1_t", "dly_2", "dly_2_t", *handling_columns
    )


def net_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each leg's delay before and after deducting handling minutes."""
    slot_columns = ("code_1", "minutes_1", "code_2", "minutes_2")
    return read_legs(spark, data_dir).select(
        "src_order", "dly_real", *slot_columns, "dly_wo_hndlg"
    )


def _rotation_trace(
    spark: SparkSession,
    data_dir: str,
    input_columns: list[str],
    **derived_columns: Column,
) -> DataFrame:
    return (
        read_rotations(spark, data_dir)
        .select("id", "carrier", *input_columns)
        .withColumns(derived_columns)
    )


def turn_rate_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each rotation's inbound and outbound turn rates under UA's terms, regardless of carrier."""
    input_columns = ["adv_in", "dly_wo_hndlg"]
    inbound_rate, outbound_rate = (
        tariffs.format_rate(tariffs.UA_TURN_RATES.percent(column))
        for column in input_columns
    )
    return _rotation_trace(
        spark,
        data_dir,
        input_columns,
        turn_rate_in=inbound_rate,
        turn_rate_out=outbound_rate,
    )


def surcharge_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each departure's surcharge under IZ's terms, regardless of carrier."""
    surcharge = tariffs.format_surcharge(
        tariffs.IZ_SURCHARGES.percent("dly_wo_hndlg")
    ).alias("surcharge")
    return (
        read_legs(spark, data_dir)
        .filter(is_departure())
        .select("src_order", "carrier", "dly_wo_hndlg", surcharge)
    )


def daytime_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether each actual departure time falls within DL's surcharge hours."""
    is_daytime = tariffs.DL_DAYTIME.in_hours("atd").alias("daytime")
    return (
        read_legs(spark, data_dir)
        .filter(is_departure())
        .select("src_order", "atd", is_daytime)
    )


def ferry_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether each rotation has a ferry leg."""
    return _rotation_trace(
        spark, data_dir, ["flt_type_a", "flt_type_d"], ferry=tariffs.has_ferry_leg()
    )


def daytime_surcharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each rotation's surcharge under DL's terms, regardless of carrier."""
    surcharge = tariffs.format_surcharge(
        tariffs.DL_DAYTIME.percent("dly_real", "atd", tariffs.has_ferry_leg())
    )
    return _rotation_trace(
        spark,
        data_dir,
        ["dly_real", "atd", "flt_type_a", "flt_type_d"],
        surcharge=surcharge,
    )


# Flagging


def flag_threshold(
    spark: SparkSession, data_dir: str, *, min_minutes: int = 60
) -> DataFrame:
    """Show which legs meet a threshold by computed delay, and which by manually entered delay minutes."""
    flag_conditions = {
        "flag_delay": flags.reaches("dly_real", min_minutes),
        "flag_typed": flags.meets_threshold("dly_1_t", min_minutes),
    }
    return flags.with_flags(
        read_legs(spark, data_dir).select("src_order", "dly_real", "dly_1_t"),
        flag_conditions,
    )


def flag_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which delay code fields are non-blank."""
    flag_conditions = {
        f"flag_dly_{slot}": flags.is_non_blank(f"dly_{slot}") for slot in SLOTS
    }
    return _raw_trace(spark, data_dir, ["dly_1", "dly_2"], **flag_conditions)


def flag_turn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which of each rotation's turn rates would be flagged for being above zero."""
    flag_conditions = {
        f"flag_rate_{direction}": F.col(f"turn_rate_{direction}") != "0%"
        for direction in ("in", "out")
    }
    return flags.with_flags(
        turn_rate_tier(spark, data_dir).select("id", "turn_rate_in", "turn_rate_out"),
        flag_conditions,
    )


def flag_handling_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which delay code fields loosely match a handling code."""
    flag_conditions = {
        f"flag_dly_{slot}": flags.looks_like_handling(f"dly_{slot}") for slot in SLOTS
    }
    return _raw_trace(spark, data_dir, ["dly_1", "dly_2"], **flag_conditions)
