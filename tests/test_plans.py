"""Tests for physical plan properties that affect performance at scale but not results."""

import re
from datetime import datetime

import pytest

from offblock.catalog import jobs
from offblock.operators.legs import read_legs
from offblock.operators.master import build_monthly_masters
from offblock.operators.overlaps import count_overlaps
from offblock.operators.rotations import rotations
from offblock.plans.history import current_leg_table
from offblock.plans.monthly import all_months_backfill, run_month
from offblock.plans.quality import movement_quarantine
from offblock.plans.reports import DEFAULT_SUITE
from offblock.sources.tables import read_movements
from offblock.sources.versioned import KeyedTable
from tests.builders import (
    arrival,
    departure,
    export_line,
    header,
    published,
    make_movement_rows,
    read_parquet_rows,
    write_export,
    write_tables,
)
from tests.event_log import stages_run


@pytest.fixture
def unbroadcast(spark):
    """Return a session with broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.offblock.broadcastBytes", -1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "contract_tier_rating",
        "hour_weekday_profile",
        "net_delay_custom_codes",
        "peak_ground_load",
        "threshold_sensitivity",
        "unbilled_surcharge_ageing",
        "delay_cause_associations",
        "pair_by_registration",
    ],
)
def test_jobs_avoid_cross_joins_forced_broadcasts_and_python_udfs(
    large_scale, awkward_dir, plan_of, name
):
    plan = plan_of(jobs()[name](large_scale, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|BroadcastExchange|EvalPython", plan)


def test_pairing_applies_partial_group_limit_and_shuffles_each_side_once(
    large_scale, awkward_dir, plan_of
):
    plan = plan_of(rotations(read_legs(large_scale, awkward_dir)))
    assert plan.count("Exchange") == 2
    assert len(re.findall("WindowGroupLimit .* Partial", plan)) == 2


def test_job_prunes_unused_columns(spark, awkward_dir, plan_of):
    plan = plan_of(jobs()["carrier_month_ranking"](spark, awkward_dir), "formatted")
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == [
        "src_order",
        "id",
        "ad",
        "iata",
        "std_1",
        "std_2",
        "atd",
    ]


@pytest.fixture(scope="module")
def from_stored_legs(spark, awkward_dir, tmp_path_factory):
    """Return a session configured to read the materialized current legs table."""
    out = tmp_path_factory.mktemp("history")
    session = spark.newSession()
    current_leg_table(spark, awkward_dir, out=str(out))
    session.conf.set("spark.offblock.currentLegs", str(out / "current_leg_table"))
    return session


def test_materialized_legs_enable_filter_pushdown_and_skip_parsing(
    from_stored_legs, plan_of
):
    shares_df = jobs()["handling_share_by_station"](from_stored_legs, "unread")
    plan = plan_of(
        shares_df.filter("month_start = '2024-03-01' AND carrier = 'DL'"), "formatted"
    )
    assert (
        re.search(r"PartitionFilters: .*2024-03-01", plan)
        and "EqualTo(carrier,DL)" in plan
    )
    assert "regexp" not in plan and "Window" not in plan


@pytest.mark.parametrize(
    "name", ["handling_share_by_station", "peak_ground_load", "threshold_sensitivity"]
)
def test_jobs_return_same_rows_from_materialized_legs(
    spark, from_stored_legs, awkward_dir, name
):
    assert set(jobs()[name](from_stored_legs, "unread").collect()) == set(
        jobs()[name](spark, awkward_dir).collect()
    )


def test_master_scans_twice_and_filters_before_shuffle(unbroadcast, tmp_path):
    legs = [
        leg(f"R{n}", at=datetime(2024, n % 12 + 1, 5))
        for n in range(6000)
        for leg in (arrival, departure)
    ]
    history_df = read_movements(
        unbroadcast, write_tables(tmp_path, movements=make_movement_rows(legs))
    )
    with stages_run(unbroadcast) as stages:
        assert len(build_monthly_masters(history_df, [3]).collect()) == 1000
    scans = [stage for stage in stages if stage.rows_read >= len(legs)]
    assert len(scans) == 2
    assert 500 <= sum(stage.rows_shuffled for stage in scans) < 600


def test_monthly_run_scans_exports_once(unbroadcast, tmp_path, out):
    export_path = write_export(
        tmp_path / "1.tsv", header(), export_line(arrival()), export_line(departure())
    )
    with stages_run(unbroadcast) as stages:
        run_month(unbroadcast, export_path, 3, out, DEFAULT_SUITE[:1])
    assert (
        sum(stage.rows_read for stage in stages if "Scan text" in stage.operators) == 3
    )


def test_overlap_shuffle_scales_linearly_for_skewed_key(unbroadcast):
    def count_shuffled_rows(num_intervals):
        def timestamp_expr(salt, offset, jitter):
            seconds = (
                f"{offset} + pmod(hash(id), 70000) + pmod(hash(id, {salt}), {jitter})"
            )
            return f"TIMESTAMP_NTZ '2024-03-01 00:00:00' + INTERVAL '1' SECOND * ({seconds})"

        bounds = [
            f"{timestamp_expr(salt, 3000 * (salt % 2), 2000)} AS {name}"
            for salt, name in enumerate("abcd")
        ]
        intervals_df = unbroadcast.range(num_intervals).selectExpr(
            "id", "'APRON' AS place", *bounds
        )
        with stages_run(unbroadcast) as stages:
            count_overlaps(
                intervals_df, "id", ["place"], ("a", "b"), ("c", "d")
            ).toArrow()
        return sum(stage.rows_shuffled for stage in stages)

    unbroadcast.conf.set("spark.offblock.hotKeyRows", 2000)
    assert count_shuffled_rows(16_000) < 9 * count_shuffled_rows(2000)


def test_codegen_methods_stay_below_jit_size_limit(spark, awkward_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    plan = plan_of(rotations(read_legs(session, awkward_dir)), "codegen")
    assert 0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8000


def test_keyed_table_sorts_only_after_shuffle(unbroadcast, out):
    table = KeyedTable(unbroadcast, out, "key bigint, value int", ["key"])
    with stages_run(unbroadcast) as stages:
        table.replace(unbroadcast.range(100).selectExpr("id AS key", "0 AS value"))
        table.merge(unbroadcast.range(90, 110).selectExpr("id AS key", "1 AS value"))
    assert [
        stage.memory_bytes for stage in stages if "WriteFiles" in stage.operators
    ] == [0, 0]
    with stages_run(unbroadcast) as stages:
        assert sorted(table.read().collect()) == [
            (key, int(key >= 90)) for key in range(110)
        ]
    assert [stage.memory_bytes for stage in stages if stage.rows_read] == [0]


def test_quarantine_writes_both_tables_in_one_pass_without_buffering(
    unbroadcast, tmp_path, out
):
    data_dir = write_tables(
        tmp_path, movements=make_movement_rows([departure(), departure(None)] * 50)
    )
    with stages_run(unbroadcast) as stages:
        invalid_df = movement_quarantine(unbroadcast, data_dir, out=out)
    assert [(stage.rows_read, stage.memory_bytes) for stage in stages] == [(100, 0)]
    assert invalid_df.count() == 50
    assert unbroadcast.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_deduplication_shuffles_only_legs_with_duplicate_keys(spark, tmp_path, out):
    legs = [leg(f"R{n}") for n in range(3000) for leg in (arrival, departure)] + [
        departure(f"R{n}") for n in range(50)
    ]
    with stages_run(spark) as stages:
        stored_df = current_leg_table(
            spark, write_tables(tmp_path, movements=make_movement_rows(legs)), out=out
        )
    # Expect one shuffled count per id, plus one row per current leg to repartition by month.
    assert sum(stage.rows_shuffled for stage in stages) < 3000 + 6000 + 400
    superseded = range(2, 101, 2)
    assert sorted(row.src_order for row in stored_df.collect()) == [
        n for n in range(1, 6051) if n not in superseded
    ]


def test_reports_filter_unrelated_legs_before_shuffle(spark, tmp_path, out):
    legs = [
        leg(f"R{n}", iata="ZZ") for n in range(3000) for leg in (arrival, departure)
    ]
    legs += [
        departure("R1", iata="CZ"),
        arrival("R2", iata="AR"),
        departure(None, iata="CZ"),
        arrival(None, iata="ZZ"),
    ]
    with stages_run(spark) as stages:
        all_months_backfill(
            spark, write_tables(tmp_path, movements=make_movement_rows(legs)), out=out
        )
    assert (
        sum(
            stage.rows_shuffled
            for stage in stages
            if "WindowGroupLimit" in stage.operators
        )
        < 200
    )
    reports = {name: read_parquet_rows(path) for name, path in published(out).items()}
    report_rows = (
        reports["Delays_CHINA_SOUTHERN"] + reports["Advance_AEROLINAS_ARGENTINAS"]
    )
    pairing_status = [
        (row["id"], bool(row["sta"] and row["std"])) for row in report_rows
    ]
    assert pairing_status == [("R1", True), (None, False), ("R2", True)]
