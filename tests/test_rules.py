"""Boundary tests for delay metrics, tariffs and flags, using hand-calculated expected values."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offblock.functions import delays, flags, tariffs
from offblock.operators.legs import to_legs
from tests.builders import NOON, departure, evaluate_columns, make_df, movements


def test_delay_and_earliness_round_half_to_even(spark):
    cases = {
        None: (None, None),
        -3690: (None, 62),
        -3630: (None, 60),
        0: (None, 0),
        30: (0, 0),
        31: (1, 0),
        90: (2, 0),
        150: (2, 0),
        3630: (60, 0),
        3690: (62, 0),
    }
    rows = [
        (NOON, None if seconds_late is None else NOON + timedelta(seconds=seconds_late))
        for seconds_late in cases
    ]
    metrics = delays.delay("std", "atd"), delays.minutes_early("std", "atd")
    assert evaluate_columns(
        spark, rows, "std timestamp_ntz, atd timestamp_ntz", *metrics
    ) == list(cases.values())


def test_delay_uses_wall_clock_time_across_dst_transition(spark):
    rows = [(datetime(2024, 3, 31, 2, 30), datetime(2024, 3, 31, 3, 30))]
    assert evaluate_columns(
        spark, rows, "std timestamp_ntz, atd timestamp_ntz", delays.delay("std", "atd")
    ) == [60]


def test_delay_slots_determine_net_delay_reconciliation_and_handling_flag(spark):
    cases = {
        (100, "31", "30", "93", "70"): (70, "", True),
        (100, "12", "30", "52", "20"): (50, "YES", True),
        (100, "93", "100", None, None): (100, "", False),
        (20, "31", "45", None, None): (0, "YES", True),
        (None, "31", "10", None, None): (0, None, True),
        (0.5, None, None, None, None): (0, "", False),
        (100, "031", "30", "32.0", "10"): (60, "YES", True),
        (100, "31D", "30", None, "70"): (100, "", True),
        (100, "31", "0:20", "32", "7,5"): (100, "YES", True),
        (100, "31", "7.5", None, None): (92, "YES", True),
        (100, "31", "-5", None, None): (105, "YES", True),
    }
    fields = ("late", "dly_1", "dly_1_t", "dly_2", "dly_2_t")
    legs_df = to_legs(
        movements(spark, *[departure(**dict(zip(fields, case))) for case in cases])
    )
    info_required = delays.info_required("dly_real", delays.coded_minutes())
    actual = legs_df.select(
        "dly_wo_hndlg", info_required, flags.looks_like_handling("dly_1")
    ).collect()
    assert [tuple(row) for row in actual] == list(cases.values())


def test_handling_codes_are_configurable(spark):
    raw_df = movements(
        spark, departure(late=100, dly_1="31", dly_1_t="30", dly_2="93", dly_2_t="60")
    )
    assert [to_legs(raw_df, codes).first().dly_wo_hndlg for codes in ({93}, ())] == [
        40,
        100,
    ]


def test_tier_lower_bounds_are_exclusive_and_thresholds_are_inclusive(spark):
    cases = {
        None: ("0%", "", False),
        59: ("0%", "", False),
        60: ("0%", "", True),
        61: ("15%", "", True),
        90: ("15%", "", True),
        91: ("15%", "20%", True),
        120: ("15%", "20%", True),
        121: ("25%", "30%", True),
        180: ("25%", "30%", True),
        181: ("50%", "45%", True),
        240: ("50%", "45%", True),
        241: ("100%", "45%", True),
    }
    columns = (
        tariffs.format_rate(tariffs.UA_TURN_RATES.percent("minutes")),
        tariffs.format_surcharge(tariffs.IZ_SURCHARGES.percent("minutes")),
        flags.reaches("minutes", 60),
    )
    assert evaluate_columns(
        spark, [(case,) for case in cases], "minutes bigint", *columns
    ) == list(cases.values())


@settings(max_examples=10, deadline=None, database=None)
@given(st.dictionaries(st.integers(-5, 50), st.integers(0, 100), max_size=6))
def test_tiered_rate_uses_highest_tier_exceeded(spark, tiers):
    delay_values = range(-6, 52)
    expected = [
        tiers.get(max((bound for bound in tiers if bound < delay), default=None), 0)
        for delay in delay_values
    ]
    percent = tariffs.Ladder(tuple(tiers.items())).percent("minutes")
    assert (
        evaluate_columns(
            spark, [(delay,) for delay in delay_values], "minutes bigint", percent
        )
        == expected
    )


def test_daytime_surcharge(spark):
    cases = {
        (180, "12:00", "SCHEDULE", "SCHEDULE"): 0,
        (181, "06:59:59", "SCHEDULE", "SCHEDULE"): 0,
        (181, "07:00", "SCHEDULE", "SCHEDULE"): 30,
        (181, "21:59:59", "SCHEDULE", "SCHEDULE"): 30,
        (181, "22:00", "FERRY", "SCHEDULE"): 0,
        (181, "12:00", "FERRY", "SCHEDULE"): 15,
        (181, "12:00", "SCHEDULE", "ferry"): 15,
        (181, "12:00", None, "SCHEDULE"): 30,
        (None, None, "SCHEDULE", "SCHEDULE"): 0,
    }
    rows = [
        (delay, time and datetime.fromisoformat(f"2024-03-01 {time}"), *types)
        for delay, time, *types in cases
    ]
    schema = "late bigint, atd timestamp_ntz, flt_type_a string, flt_type_d string"
    percent = tariffs.DL_DAYTIME.percent("late", "atd", tariffs.has_ferry_leg())
    assert evaluate_columns(spark, rows, schema, percent) == list(cases.values())


def test_flags_on_string_columns_are_never_null(spark):
    cases = {"30,5": (True, True), "30.4": (False, True), "99 t": (False, True)}
    cases |= {"\xa0": (False, False), None: (False, False)}
    predicates = flags.meets_threshold("value", 30.5), flags.is_non_blank("value")
    assert evaluate_columns(
        spark, [(case,) for case in cases], "value string", *predicates
    ) == list(cases.values())


def test_custom_flags_preserve_existing_rows_and_values(spark):
    report_df = make_df(spark, [(1,), (None,)], "seats int")
    flagged_df = flags.with_flags(
        report_df, {"few": F.col("seats") < 5, "many": "seats > 5"}
    )
    assert [tuple(row) for row in flagged_df.collect()] == [
        (1, True, False),
        (None, False, False),
    ]
    with pytest.raises(ValueError, match="Seats"):
        flags.with_flags(report_df, {"Seats": "true"})
