"""Tests for monthly leg selection and each report's arrival/departure pairing."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from offblock.functions.tariffs import Ladder
from offblock.operators.legs import to_legs
from offblock.operators.master import build_monthly_masters
from offblock.plans import reports
from offblock.plans.monthly import read_master
from offblock.plans.reports import EARLY_ARRIVALS, LATE_DEPARTURES, DEFAULT_SUITE
from tests.builders import NOON, arrival, departure, minutes, movements, values


def march(spark, *legs):
    return build_monthly_masters(movements(spark, *legs), [3])


def test_master_selects_departures_by_month_across_years_with_matching_arrivals(spark):
    master_df = march(
        spark,
        arrival("february", at=datetime(2024, 2, 29)),
        departure("february"),
        departure("february"),
        arrival("april"),
        departure("april", at=datetime(2024, 4, 1)),
        departure("last year", at=datetime(2023, 3, 1)),
        arrival("last year", std_1=None),
        departure("last year", at=datetime(2023, 5, 1)),
        departure("undated", std_1="31/02/2024"),
        departure("february") | {"ad": "X"},
        arrival("lonely"),
        arrival("february "),
        arrival("NA"),
        departure("NA"),
    )
    assert values(master_df, "id", "ad") == [
        ("february", "A"),
        ("february", "D"),
        ("february", "D"),
        ("last year", "A"),
        ("last year", "D"),
        (None, "D"),
    ]


@pytest.mark.parametrize("month", [0, 13, 3.0, "3", True])
def test_master_rejects_invalid_month(spark, month):
    with pytest.raises(ValueError, match="1 to 12"):
        build_monthly_masters(movements(spark), [month])


def test_computes_delays_and_rates_for_rotation_across_month_boundary(spark):
    master_df = march(
        spark,
        arrival(at=datetime(2024, 2, 29, 22, 30), late=-70),
        departure(
            iata="dl",
            at=datetime(2024, 3, 1, 9),
            late=190,
            dly_1="31",
            dly_1_t="20",
            dly_2="93",
            dly_2_t="170",
        ),
    )
    assert values(
        reports.daytime_report().build(master_df), "iata", "dly_real", "surcharge"
    ) == [("DL", 190, "30%")]
    rates_df = reports.turn_rate_report(carrier="dl").build(master_df)
    assert values(
        rates_df, "adv_in", "dly_wo_hndlg", "turn_rate_in", "turn_rate_out"
    ) == [(70, 170, "15%", "25%")]
    custom_report = reports.tiered_report(
        carrier="DL", ladder=Ladder(((10, 7), (100, 9)))
    )
    assert values(
        custom_report.build(master_df, handling_codes=[93]), "dly_wo_hndlg", "surcharge"
    ) == [(20, "7%")]


def test_only_threshold_reports_allow_missing_or_other_carrier_arrival(spark):
    master_df = march(
        spark,
        departure("alone"),
        departure("foreign"),
        arrival("foreign", iata="AZ", flt_n="9"),
    )
    assert reports.daytime_report().build(master_df).isEmpty()
    report_df = LATE_DEPARTURES.report(" dl", 60).build(master_df)
    assert values(report_df, "id", "flt_n_in") == [("alone", None), ("foreign", "9")]


def test_latest_leg_prefers_null_schedule_then_latest_schedule_then_source_order(spark):
    master_df = march(
        spark,
        arrival(flt_n="undated", std_2=None),
        arrival(flt_n="dated"),
        departure(flt_n="tied"),
        departure(flt_n="winner"),
        departure(flt_n="earlier", at=NOON - minutes(60)),
        departure(flt_n="other carrier", iata="AZ", at=NOON + minutes(60)),
    )
    assert values(
        reports.daytime_report().build(master_df), "flt_n_in", "flt_n_out"
    ) == [("undated", "winner")]
    assert values(
        EARLY_ARRIVALS.report("DL", 0).build(master_df), "flt_n_out", "flagged"
    ) == [("other carrier", False)]
    assert reports.gross_delay_report(carriers=["DL"]).build(master_df).count() == 3


def test_null_ids_form_one_group_and_pair_only_outside_master(spark):
    legs = arrival(None), departure(None), departure("N/A")
    assert values(
        LATE_DEPARTURES.report("DL", 60).build(march(spark, *legs)), "id", "sta"
    ) == [(None, None)]
    assert values(
        reports.daytime_report().build(to_legs(movements(spark, *legs))), "id"
    ) == [None]


def test_unmatched_arrival_has_null_registration_and_origin(spark):
    report_df = EARLY_ARRIVALS.report("DL", 60).build(
        to_legs(movements(spark, arrival(late=-60)))
    )
    assert values(report_df, "iata", "adv_in", "flagged", "reg", "origin") == [
        ("DL", 60, True, None, None)
    ]


def test_reports_allow_missing_optional_columns_and_list_missing_required_columns(
    spark,
):
    master_df = march(spark).drop("seats", "atot", "dly_real", "src_order")
    assert all(
        report.build(master_df).columns == list(report.layout)
        for report in DEFAULT_SUITE
    )
    with pytest.raises(KeyError, match="'reg', 'dly_2'"):
        reports.tiered_report().build(master_df.drop("reg", "dly_2"))


def test_external_master_supports_string_timestamps_and_precomputed_delay(spark):
    master_df = march(spark, departure(iata="ETIHAD", late=5)).drop(
        "src_order", "month_no"
    )
    report = reports.gross_delay_report()
    assert values(
        report.build(master_df.withColumn("dly_real", F.lit(60))), "dly_real", "flagged"
    ) == [(60, True)]
    string_df = master_df.withColumns(
        {name: F.col(name).cast("string") for name in ("std", "atd", "dly_real")}
    )
    assert values(
        report.build(string_df.withColumn("ad", F.lit(" d"))), "std", "dly_real"
    ) == [(NOON, 5)]


@pytest.mark.parametrize(
    "kind", [LATE_DEPARTURES, EARLY_ARRIVALS], ids=lambda kind: kind.prefix
)
def test_threshold_changes_flags_without_filtering_rows(spark, awkward_dir, kind):
    master_df = read_master(spark, awkward_dir)
    strict, lenient = (
        dict(values(kind.report("DL", limit).build(master_df), "id", "flagged"))
        for limit in (1, 200)
    )
    assert strict.keys() == lenient.keys()
    assert {id for id in lenient if lenient[id]} < {id for id in strict if strict[id]}


def test_reports_sort_null_timestamps_last(spark):
    legs = [
        arrival("a", std_1=None),
        arrival("b", at=NOON),
        arrival("c"),
        *map(departure, "abc"),
    ]
    report = EARLY_ARRIVALS.report("DL", 60)
    assert report.name == "Early_DL_60"
    assert [row.id for row in report.build(march(spark, *legs)).collect()] == [
        "c",
        "b",
        "a",
    ]


def test_only_ey_report_preserves_extra_columns(spark):
    master_df = march(spark, departure(iata="EY")).selectExpr(
        "*", "'mine' AS station", "7 AS `gate.no`"
    )
    report_df = reports.gross_delay_report().build(master_df)
    assert dict(list(report_df.first().asDict().items())[-3:]) == {
        "station": "mine",
        "gate.no": 7,
        "flagged": False,
    }
    assert LATE_DEPARTURES.report("EY", 60).build(master_df).columns == list(
        reports.DELAY_LAYOUT
    )
