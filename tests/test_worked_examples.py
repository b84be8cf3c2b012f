"""Test the billing, terms, causes, ground and sectors jobs against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from offblock.plans import billing, causes, ground, sectors, terms
from tests.builders import (
    NOON,
    arrival,
    departure,
    minutes,
    make_movement_rows,
    values,
    write_tables,
)

MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)
MAY = date(2024, 5, 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, legs, invoices=(), **tables):
        invoice_rows = [
            (i, *invoice[:3], *to_decimals(*invoice[3:]))
            for i, invoice in enumerate(invoices)
        ]
        return job(
            spark,
            write_tables(
                tmp_path,
                movements=make_movement_rows(legs),
                handling_invoices=invoice_rows,
                **tables,
            ),
        )

    return run_job


def to_decimals(*amounts):
    return tuple(amount and Decimal(amount) for amount in amounts)


def test_invoice_validation_rounds_half_cents_away_from_zero_and_nets_credit_notes(run):
    legs = [
        departure(leg_id, iata="IZ", late=121) for leg_id in ("half", "credit", "twice")
    ]
    invoices = [
        ("half", " iz", APRIL, "100.05", "30.01"),
        ("credit", "IZ", APRIL, "100.00", "30.00"),
        ("credit", "IZ", APRIL, "-100.15", "-30.05"),
        *[("twice", "IZ", APRIL, "50.00", "30.00")] * 2,
        (None, "IZ", APRIL, None, "1.00"),
    ]
    assert values(
        run(billing.invoice_validation, legs, invoices),
        "id",
        "status",
        "due",
        "difference",
    ) == [
        ("credit", "ok", *to_decimals("-0.05", "0.00")),
        ("half", "under", *to_decimals("30.02", "-0.01")),
        ("twice", "over", *to_decimals("30.00", "30.00")),
        (None, "unknown", None, None),
    ]


def test_unbilled_surcharges_change_age_band_after_30_and_90_days(run):
    legs = [
        departure(str(age), iata="IZ", at=NOON - timedelta(days=age), late=91)
        for age in (30, 31, 90, 91, 5)
    ]
    invoices = [
        ("5", "IZ", NOON.date(), "10.00", "2.00"),
        ("30", "IZ", MARCH, "10.00", "0.00"),
    ]
    assert values(
        run(billing.unbilled_surcharge_ageing, legs, invoices),
        "age_days",
        "age_band",
        "invoiced",
    ) == [
        (30, "fresh", True),
        (31, "overdue", False),
        (90, "overdue", False),
        (91, "stale", False),
    ]


def test_forfeited_revenue_is_difference_between_gross_and_net_surcharge(run):
    handling_delay = {"late": 185, "dly_1": "32", "dly_1_t": "70"}
    legs = [
        departure(leg_id, iata="IZ", **handling_delay)
        for leg_id in ("priced", "unpriced")
    ]
    legs += [
        departure("untouched", iata="IZ", late=185),
        departure("no arrival", iata="UA", **handling_delay),
    ]
    invoices = [
        (leg_id, "IZ", APRIL, "100.10", None) for leg_id in ("priced", "untouched")
    ]
    result_df = run(billing.forfeited_revenue, legs, invoices)
    assert values(
        result_df,
        "carrier",
        "departures",
        "lowered",
        "unpriced",
        "fees_affected",
        "forfeited",
    ) == [
        ("IZ", 3, 2, 1, *to_decimals("100.10", "25.03")),
        ("UA", 1, 0, 0, *to_decimals("0.00", "0.00")),
    ]


def test_unbilled_balance_carries_forward_to_next_month_with_activity(run):
    legs = [
        departure(leg_id, iata="IZ", late=121) for leg_id in ("billed", "forgotten")
    ]
    invoices = [
        ("billed", "IZ", MAY, "100.00", "20.00"),
        (None, "IZ", MAY, "1.00", "7.00"),
        ("x", "CZ", MAY, "1", "1"),
    ]
    result_df = run(billing.surcharge_month_close, legs, invoices)
    assert values(result_df, *result_df.columns) == [
        ("IZ", MARCH, *to_decimals("0", "30", "0", "30", "0"), 1),
        ("IZ", MAY, *to_decimals("30", "0", "20", "10", "7"), 0),
    ]


def test_tier_rating_selects_latest_then_highest_tier_with_exclusive_end_date(run):
    tiers = [
        (1, "DL", "gross", 90, 50, date(2024, 1, 1), None),
        (2, "DL", "gross", 30, 10, MARCH, APRIL),
        (3, "DL", "gross", 60, 20, MARCH, APRIL),
        (4, "dl", "gross", 60, 25, MARCH, APRIL),
    ]
    legs = [departure("at the step", late=60), departure("below", late=30)]
    legs += [
        departure(f"{ts:%B}", at=ts, late=100)
        for ts in (datetime(2024, 3, 31, 23, 59), datetime(2024, 4, 1))
    ]
    result_df = run(terms.contract_tier_rating, legs, contract_tiers=tiers)
    assert values(result_df, "id", "tier_id") == [
        ("April", 1),
        ("March", 4),
        ("at the step", 2),
    ]


def test_ground_stay_ending_at_midnight_is_excluded_from_next_day(run):
    midnight = datetime(2024, 3, 11)
    stay_offsets = {
        "until": (-60, 0),
        "across": (-30, 30),
        "from": (0, 10),
        "after": (30, 40),
    }
    legs = [
        arrival(leg_id, at=midnight + minutes(start))
        for leg_id, (start, _) in stay_offsets.items()
    ]
    legs += [
        departure(leg_id, at=midnight + minutes(end))
        for leg_id, (_, end) in stay_offsets.items()
    ]
    assert values(
        run(ground.peak_ground_load, legs),
        "ground_date",
        "stays",
        "peak",
        "peak_at",
        "ground_seconds",
    ) == [
        (date(2024, 3, 10), 2, 2, midnight - minutes(30), 90 * 60),
        (date(2024, 3, 11), 3, 2, midnight, 50 * 60),
    ]


def test_pareto_preserves_rank_and_share_when_minutes_overflow_long(run):
    delays = [(41, "1e30"), (42, "1e20"), (43, "5"), (44, "3e30")]
    legs = [
        departure(
            str(code), dly_1=str(code), dly_1_t=mins, dly_2=str(code), dly_2_t=mins
        )
        for code, mins in delays
    ]
    result_df = run(causes.delay_cause_pareto, legs)
    assert values(result_df, "place", "code", "minutes") == [
        *zip((1, 2, 3), (44, 41, 42), [2**63 - 1] * 3),
        (4, 43, 10),
    ]
    assert values(result_df, "cumulative_share") == pytest.approx([0.75, 1, 1, 1])


def test_flight_sectors_match_next_arrival_with_different_id_within_24_hours(run):
    def make_destination_arrival(leg_id, offset_minutes, **fields):
        return arrival(
            leg_id,
            at=NOON + minutes(offset_minutes),
            origin="XXX",
            dest="QQQ",
            **fields,
        )

    legs = [
        departure("own"),
        make_destination_arrival("own", 30),
        make_destination_arrival("same second", 0),
        make_destination_arrival("tied", 60),
        make_destination_arrival("later", 60),
    ]
    legs += [departure("shares", reg=" qa-aaaa"), departure("outside", dest="ZZZ")]
    legs += [
        departure("limit", reg="B"),
        make_destination_arrival("in time", 1440, reg="B"),
    ]
    legs += [
        departure("missing", reg="C"),
        make_destination_arrival("too late", 1441, reg="C"),
    ]
    assert values(run(sectors.flight_sectors, legs), "id", "arrival_id", "status") == [
        ("limit", "in time", "landed"),
        ("missing", None, "missing"),
        ("outside", None, "outside"),
        ("own", "later", "landed"),
        ("shares", "own", "landed"),
    ]
