"""Tests that streaming jobs match batch results regardless of micro-batching, and recover from stops and crashes."""

import os
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from offblock.plans.presets import read_presets
from offblock.sources.tables import SCHEMAS, stream_table
from offblock.streaming import results_sql
from offblock.streaming.alerts import OverdueDepartures, SurchargeAlerts
from offblock.streaming.exports import ExportIngest, stream_exports
from offblock.streaming.feed import FeedIntake, LiveLegs, RotationPairs
from offblock.streaming.monitoring import (
    DisruptionSessions,
    PresetBreaches,
    SlidingDelays,
)
from tests.builders import (
    NOON,
    arrival,
    make_arrow_table,
    departure,
    export_line,
    header,
    message,
    minutes,
    make_movement_rows,
    values,
    write_export,
)
from tests.compare import assert_matches_sql

STREAMS = {
    FeedIntake: ("movement_feed", results_sql.STREAM_FEED_INTAKE),
    LiveLegs: ("movement_feed", results_sql.STREAM_LIVE_LEGS),
    RotationPairs: ("movement_feed", results_sql.STREAM_ROTATION_PAIRS),
    SurchargeAlerts: ("movement_feed", results_sql.STREAM_SURCHARGE_ALERTS),
    OverdueDepartures: ("movement_feed", results_sql.STREAM_OVERDUE_DEPARTURES),
    PresetBreaches: ("movements", results_sql.STREAM_PRESET_BREACHES),
    SlidingDelays: ("movements", results_sql.STREAM_SLIDING_DELAYS),
    DisruptionSessions: ("movements", results_sql.STREAM_DISRUPTION_SESSIONS),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a source table and returns the table as a streaming DataFrame."""
    file_ids = count()

    def append_rows(table, rows, **options):
        table_dir = tmp_path / "data" / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[table]),
            table_dir / f"{next(file_ids)}.parquet",
        )
        return stream_table(spark, str(table_dir.parent), table, **options)

    return append_rows


def inject_crash_after_write(job):
    original_store = job.store

    def store_and_crash(batch, version):
        original_store(batch, version)
        raise RuntimeError("made-up crash")

    job.store = store_and_crash
    return job


@pytest.mark.parametrize("kind", STREAMS, ids=lambda kind: kind.name)
def test_incremental_results_match_batch_after_crash_recovery(
    spark, awkward_dir, deliver, out, kind
):
    def make_job():
        return (
            kind(spark, read_presets(spark, awkward_dir), out)
            if kind is PresetBreaches
            else kind(spark, out)
        )

    table, sql = STREAMS[kind]
    rows = pq.read_table(Path(awkward_dir, f"{table}.parquet")).to_pylist()
    make_job().catch_up(deliver(table, rows[0::3]))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        inject_crash_after_write(make_job()).catch_up(deliver(table, rows[1::3]))
    assert_matches_sql(
        make_job().catch_up(deliver(table, rows[2::3])), sql, awkward_dir
    )


@pytest.mark.parametrize("every", [None, "1 second"])
def test_backlog_is_processed_in_multiple_batches(spark, deliver, out, every):
    for delay in (10, 20, 30):
        backlog_df = deliver(
            "movements",
            make_movement_rows([departure(), departure(late=delay)]),
            bytes_per_batch=1,
        )
    job = SlidingDelays(spark, out)
    query = job.start(backlog_df, every)
    query.processAllAvailable()
    query.stop()
    assert max(progress.batchId for progress in query.recentProgress) >= 2
    assert values(job.read(), "departures", "late", "delay_minutes") == [(4, 2, 60)] * 3


def test_deduplicates_messages_across_files_in_one_batch(spark, deliver, out):
    for _ in range(4):
        feed_df = deliver(
            "movement_feed",
            [message(1, NOON, departure())] * 50 + [message(2, None, departure())],
        )
    job = FeedIntake(spark, out)
    assert values(job.catch_up(feed_df), "msg_id", "status") == [
        (1, "accepted"),
        (2, "rejected"),
    ]
    assert values(job.quarantine.read(), "message.ad") == ["P"]


def test_surcharge_alert_is_raised_updated_and_retracted(spark, deliver, out):
    def process_batch(*messages):
        return values(
            SurchargeAlerts(spark, out).catch_up(deliver("movement_feed", messages)),
            "pct_out",
        )

    assert process_batch(
        message(1, NOON, departure(late=200)), message(2, NOON, arrival())
    ) == [30]
    assert process_batch(message(3, NOON, arrival(flt_type="FERRY"))) == [15]
    assert process_batch(message(5, NOON, arrival(), "CANCEL")) == []
    assert process_batch(message(4, NOON, arrival())) == []


def test_overdue_alert_fires_as_event_time_advances_and_clears_on_late_message(
    spark, deliver, out
):
    def process_batch(*messages):
        return values(
            OverdueDepartures(spark, out).catch_up(deliver("movement_feed", messages)),
            "id",
        )

    schedule_message = message(1, NOON - minutes(600), departure("silent", late=None))
    assert (
        process_batch(
            schedule_message, message(2, NOON + minutes(60), departure("other"))
        )
        == []
    )
    assert process_batch(message(3, NOON + minutes(61), departure("other"))) == [
        "silent"
    ]
    assert (
        process_batch(message(4, NOON + minutes(60), departure("silent", late=50)))
        == []
    )


def test_late_row_merges_two_session_windows(spark, deliver, out):
    def process_batch(*delays):
        legs = make_movement_rows(departure(late=delay) for delay in delays)
        return values(
            DisruptionSessions(spark, out).catch_up(deliver("movements", legs)),
            "first_atd",
            "departures",
        )

    assert process_batch(60, 150) == [(NOON + minutes(60), 1), (NOON + minutes(150), 1)]
    assert process_batch(149, 150) == [(NOON + minutes(60), 3)]


def test_ingests_exports_exactly_once_and_records_files_with_too_few_columns(
    spark, tmp_path, out
):
    input_dir = tmp_path / "inbox"
    line = export_line(departure("twice", iata='"\tdl"', late=5))
    write_export(input_dir / "1.tsv", "\xa0", header(66), line, "", line)
    write_export(input_dir / "2.tsv", header(63), line)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        inject_crash_after_write(ExportIngest(spark, out)).catch_up(
            stream_exports(spark, str(input_dir))
        )

    backdated_file = write_export(
        input_dir / "3.tsv", header(), export_line(departure("short"), 27)
    )
    write_export(
        input_dir / "5.tsv", header(), export_line(departure("wide"), 21_000), "\x1a"
    )
    os.utime(backdated_file, (10**9, 10**9))
    write_export(input_dir / "4.tsv", header(5))
    job = ExportIngest(spark, out)
    legs_df = job.catch_up(stream_exports(spark, str(input_dir)))
    actual = values(legs_df, "export_id", "id", "carrier", "dly_real")
    assert actual == [(1, "twice", "DL", 5)] * 2 + [
        (3, "short", "DL", None),
        (5, "wide", "DL", None),
        (5, None, None, None),
    ]
    assert values(job.refused.read(), "export_id", "header_fields") == [(2, 63), (4, 5)]


@pytest.mark.parametrize(
    ("kind", "table"), [(SlidingDelays, "windows"), (DisruptionSessions, "episodes")]
)
def test_small_batch_reads_and_writes_only_affected_month_partition(
    spark, deliver, out, kind, table
):
    history = [
        departure(at=datetime(2023, month, 10), late=70) for month in range(1, 13)
    ]
    job = kind(spark, out)
    job.catch_up(
        deliver("movements", make_movement_rows([*history, departure(late=70)]))
    )
    *other_partitions, march_partition = sorted(
        Path(job.folder, table).glob("layer=*/split=*")
    )
    # Corrupt the other partitions so that the batch fails if it reads any of them.
    for file in (
        file for partition in other_partitions for file in partition.glob("part-*")
    ):
        file.write_bytes(b"unreadable")
    job.catch_up(deliver("movements", make_movement_rows([departure(late=80)])))
    assert [
        path.name for path in Path(job.folder, table).glob("layer=[1-9]/split=*")
    ] == [march_partition.name]


def test_session_window_extends_across_month_boundary(spark, deliver, out):
    for delay in (60, 200, 130, 280):
        legs = make_movement_rows([departure(at=datetime(2024, 3, 31, 22), late=delay)])
        sessions_df = DisruptionSessions(spark, out).catch_up(
            deliver("movements", legs)
        )
    assert values(sessions_df, "first_atd", "departures") == [
        (datetime(2024, 3, 31, 23), 4)
    ]


@pytest.mark.parametrize("kind", [FeedIntake, RotationPairs])
def test_deduplication_stores_one_state_row_per_unique_message(
    spark, deliver, out, kind
):
    query = kind(spark, out).start(
        deliver("movement_feed", [message(n % 5, NOON, departure()) for n in range(50)])
    )
    query.awaitTermination()
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [5]
