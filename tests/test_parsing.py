"""Tests for parsing raw text. The malformed values are synthetic."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.functions import text, times
from offblock.functions.vocabulary import VOCABULARIES, normalize_term
from offblock.operators.legs import to_legs
from offblock.sources.tables import FIELDS
from tests.builders import evaluate_columns, movements


def read(spark, parser, cases):
    return dict(
        zip(
            cases,
            evaluate_columns(
                spark, [(case,) for case in cases], "value string", parser("value")
            ),
        )
    )


def test_only_exact_missing_value_tokens_become_null(spark):
    cases = {token: None for token in text.MISSING_TOKENS} | {
        " NA": " NA",
        "na": "na",
        " ": " ",
        "0": "0",
        None: None,
    }
    assert read(spark, text.present, cases) == cases


def test_cleaning_trims_unicode_whitespace_and_preserves_inner_whitespace(spark):
    cases = {
        " dl\t": "DL",
        "\xa0a b ": "A B",
        "sanità": "SANITÀ",
        " \n": "",
        "x\ny": "X\nY",
        None: None,
    }
    assert read(spark, text.cleaned, cases) == cases


def test_number_parses_only_finite_ascii_decimals(spark):
    cases = {
        "031": 31.0,
        "32.0": 32.0,
        "-5": -5.0,
        "5e0": 5.0,
        "\xa0+7.5 ": 7.5,
        ".5": 0.5,
        "5.": 5.0,
    }
    cases |= dict.fromkeys(
        [
            "31D",
            "31F",
            "7,5",
            "0:20",
            "inf",
            "NAN",
            "1e999",
            "1_0",
            "٣",
            "0x10",
            "1 2",
            ".",
            None,
        ]
    )
    assert read(spark, text.number, cases) == cases


def test_whole_number_parses_only_64_bit_integers(spark):
    cases = {"031": 31, " 32.0": 32, "3.3e1": 33, "-4": -4, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys(["31.5", "31D", str(2**63), "1e30", "1e999", "", None])
    assert read(spark, text.whole_number, cases) == cases


def test_first_integer_is_extracted_without_truncation(spark):
    cases = {
        "RC031/93": 31,
        "0" * 40 + "31": 31,
        "x" * 9000 + "12": 12,
        "31" * 20: None,
        "none": None,
    }
    assert read(spark, text.first_integer, cases) == cases


def test_timestamp_parsing_is_day_first_and_strict(spark):
    cases = {
        "03/04/2024 07:05": datetime(2024, 4, 3, 7, 5),
        "3-4-2024 7:05:30": datetime(2024, 4, 3, 7, 5, 30),
        "03.04.2024": datetime(2024, 4, 3),
        "\xa003/04/24 07:05\t": datetime(2024, 4, 3, 7, 5),
        "2024-4-3 07:05": datetime(2024, 4, 3, 7, 5),
        "03/04/1999 07:05": datetime(1999, 4, 3, 7, 5),
        "31/03/2024 02:30": datetime(2024, 3, 31, 2, 30),
    }
    invalid = [
        "31/02/2024 10:00",
        "03/04/2024 24:00",
        "03/04/2024 07:60",
        "03/04/2024 07:05:60",
        "03/04/2024  07:05",
        "03/04/2024 7:5",
        "03/04/202",
        "01/01/0000",
        "2024/04/03",
        "2024-04-03T07:05",
        "07:05",
        "0705",
        "",
        None,
    ]
    cases |= dict.fromkeys(invalid)
    assert read(spark, times.parse_time, cases) == cases


def test_scheduled_time_requires_date_and_time_fields(spark):
    rows = [
        ("1/3/24 ", "\t9:05"),
        ("01/03/2024", None),
        ("01/03/2024", ""),
        (None, "09:05"),
        ("01/03/2024", " "),
    ]
    actual = evaluate_columns(
        spark, rows, "day string, clock string", times.scheduled_time("day", "clock")
    )
    assert actual == [
        datetime(2024, 3, 1, 9, 5),
        None,
        None,
        None,
        datetime(2024, 3, 1),
    ]


def test_taxi_time_handles_midnight_rollover(spark):
    rows = [
        (datetime(2024, 3, 1, 23, 55, 59), atot)
        for atot in ("0:10 ", "23:55", "23:54", "24:00", "0010", None)
    ]
    actual = evaluate_columns(
        spark, rows, "atd timestamp_ntz, atot string", times.taxi_minutes("atd", "atot")
    )
    assert actual == [15, 0, 1439, None, None, None]


def test_normalize_term_maps_known_terms_and_passes_through_others(spark):
    cases_by_field = {
        "ad": {" p ": "D", "a": "A", "x": "X", "NA": None},
        "transport": {
            "scalo tecnico": "PASSENGERS",
            "POSTALE": "FREIGHTER",
            " ": "",
            None: None,
        },
        "flt_type": {
            "Linea": "SCHEDULE",
            "FERRY / POSIZIONAMENTO": "FERRY",
            "ferry  /posiz.": "FERRY  /POSIZ.",
        },
    }
    for field, cases in cases_by_field.items():
        assert (
            read(spark, lambda value: normalize_term(value, VOCABULARIES[field]), cases)
            == cases
        )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(datetime(2000, 1, 1), datetime(2099, 12, 31)),
        min_size=20,
        max_size=40,
    )
)
def test_timestamps_round_trip_in_each_format(spark, timestamps):
    formats = ["%d/%m/%Y %H:%M:%S", "%d.%m.%y %H:%M:%S", "%Y-%m-%d %H:%M:%S"]
    cases = {
        ts.strftime(fmt): ts.replace(microsecond=0)
        for ts in timestamps
        for fmt in formats
    }
    assert read(spark, times.parse_time, cases) == cases


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text() | st.text("0123456789eE+-.,/: "), min_size=40, max_size=80))
def test_to_legs_handles_arbitrary_text(spark, raw_values):
    edge_cases = [
        "-1e308",
        "1e308",
        "0e99999999999",
        "1e-999999999",
        "9" * 100_000 + "x",
        " " * 100_000,
    ]
    rows = [
        dict.fromkeys(FIELDS, value) | {"dly_1": "31"}
        for value in raw_values + edge_cases
    ]
    legs = to_legs(movements(spark, *rows)).collect()
    assert len(legs) == len(rows)
    assert all(leg.dly_wo_hndlg >= 0 for leg in legs)
