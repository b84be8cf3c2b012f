"""Tests for table versioning, merges, partition overwrites and temporary directories."""

from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from offblock.operators.legs import current_departures, to_legs
from offblock.operators.messages import parse_valid_messages
from offblock.plans.corrections import LegTable, monthly_totals, refresh_totals
from offblock.plans.history import chronological_movements
from offblock.plans.quality import movement_quarantine
from offblock.sources.sinks import store_delimited, store_partitioned
from offblock.sources.tables import SCHEMAS, read_movements
from offblock.sources.versioned import AppendTable, KeyedTable
from offblock.sources.workspace import resolve_output_dir, get_shared_dir
from tests.builders import (
    NOON,
    departure,
    make_df,
    message,
    minutes,
    movements,
    read_parquet_rows,
    values,
)

KEY_VALUE_SCHEMA = "key string, value int"


def messages(spark, *rows):
    return parse_valid_messages(make_df(spark, rows, SCHEMAS["movement_feed"]))


def test_append_is_idempotent_per_version(spark, out):
    table = AppendTable(spark, out, KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    for version in (0, 0, 1):
        table.append(make_df(spark, [("a", version)], KEY_VALUE_SCHEMA), version)
    assert values(table.read(), "value") == [0, 1]


@pytest.mark.parametrize("compact_after", [2, 24])
def test_merges_insert_update_and_delete(spark, out, compact_after):
    table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"], compact_after)
    table.replace(make_df(spark, [("a", 1), ("b", 1), ("c", 1)], KEY_VALUE_SCHEMA))
    for changes in (
        [("a", 2), ("b", 0), ("d", None)],
        [("b", 3), ("e", 0)],
        [("a", 0)],
    ):
        table.merge(
            make_df(spark, changes, KEY_VALUE_SCHEMA), delete_when=F.col("value") == 0
        )
    assert values(table.read(), "key", "value") == [("b", 3), ("c", 1), ("d", None)]
    assert values(table.read(before=2), "key", "value") == [
        ("a", 2),
        ("c", 1),
        ("d", None),
    ]


def test_failed_merge_leaves_table_readable_and_can_be_retried(spark, out):
    table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"])
    table.replace(make_df(spark, [("0", 1)], KEY_VALUE_SCHEMA))
    keys_df = spark.range(0, 4, 1, 4).selectExpr("CAST(id AS STRING) AS key")
    with pytest.raises(Exception, match="made-up failure"):
        table.merge(
            keys_df.selectExpr(
                "key", "IF(key < '3', 2, raise_error('made-up failure')) AS value"
            )
        )
    assert values(table.read(), "value") == [1]
    table.merge(keys_df.selectExpr("key", "3 AS value"))
    assert values(table.read(), "value") == [3] * 4


def test_leg_merge_ignores_duplicate_and_stale_messages(spark, out):
    table = LegTable(spark, out)
    table.load(
        to_legs(
            movements(spark, departure("kept"), departure("changed"), departure("gone"))
        )
    )
    feed_df = messages(
        spark,
        message(1, NOON, departure("changed", late=5)),
        message(2, NOON, departure("gone"), "CANCEL"),
        message(3, NOON, departure("new")),
    )
    for batch_df in (
        feed_df,
        feed_df,
        messages(spark, message(4, NOON - minutes(1), departure("gone"))),
    ):
        table.merge(batch_df)
        assert values(table.read(), "id", "outcome") == [
            ("changed", "updated"),
            ("kept", "kept"),
            ("new", "inserted"),
        ]


@pytest.mark.parametrize("day", ["10/03/2024", "10/03/0024"])
def test_refresh_overwrites_only_affected_partitions_and_clears_empty_months(
    spark, out, day
):
    df = to_legs(
        movements(
            spark,
            departure("stays", at=datetime(2024, 1, 5)),
            departure("moves", std_1=day),
        )
    )
    store_partitioned(monthly_totals(current_departures(df)), out, "month_start")
    january_files = sorted(Path(out, "month_start=2024-01-01").iterdir())
    feed_df = messages(
        spark, message(1, NOON, departure("moves", at=datetime(2024, 4, 1), late=9))
    )
    for _ in range(2):
        totals_df = refresh_totals(out, current_departures(df), feed_df).withColumn(
            "month", F.month("month_start")
        )
        actual = values(totals_df, "month", "departures", "delay_minutes", "rewritten")
        assert actual == [(1, 1, 0, False), (4, 1, 9, True)]
    assert sorted(Path(out, "month_start=2024-01-01").iterdir()) == january_files


def test_chronological_movements_are_written_in_order(large_scale, awkward_dir, out):
    count = chronological_movements(large_scale, awkward_dir, out=out).count()
    assert [
        row["seq_no"] for row in read_parquet_rows(Path(out, "chronological_movements"))
    ] == list(range(1, count + 1))


def test_every_movement_is_accepted_or_quarantined_unmodified(spark, awkward_dir, out):
    movement_quarantine(spark, awkward_dir, out=out)
    base_dir = Path(out, "screened_movements")
    valid = read_parquet_rows(base_dir / "table=accepted")
    invalid = read_parquet_rows(base_dir / "table=quarantine")
    assert not any(row.pop("reasons") for row in valid) and all(
        row.pop("reasons") for row in invalid
    )
    source_rows = read_movements(spark, awkward_dir).toArrow().to_pylist()
    assert sorted(valid + invalid, key=lambda row: row["src_order"]) == source_rows


def test_delimited_text_round_trips(spark, out):
    texts = [" padded\t", "a,b", 'say "x"', '"', "\\", '\\"', "two\nlines", "cr\r\nlf"]
    texts += [
        "#1",
        "007",
        "è" * 50_000,
        "value",
        *map("".join, product('", \n\r\0\\', repeat=3)),
        '""',
    ]
    stored_df = store_delimited(
        make_df(spark, enumerate([*texts, "", None]), "n int, value string"), out
    )
    assert [
        row.value for row in sorted(stored_df.collect(), key=lambda row: int(row.n))
    ] == [*texts, None, None]


def test_temp_dirs_are_unique_and_under_shared_dir(spark):
    assert resolve_output_dir(spark, None, "job").startswith(get_shared_dir(spark))
    assert resolve_output_dir(spark, None, "job") != resolve_output_dir(
        spark, None, "job"
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_persistent_outputs_use_fixed_path_under_output_root(spark):
    session = spark.newSession()
    session.conf.set("spark.offblock.outputDir", "/results/")
    assert resolve_output_dir(session, None, "reports") == "/results/reports"


def test_compaction_skips_other_partitions_and_large_base_layer(spark, out):
    table = KeyedTable(
        spark,
        out,
        "key bigint, value int",
        ["key"],
        compact_after=3,
        split_by=F.col("key") % 2,
    )
    table.replace(spark.range(100).selectExpr("id AS key", "0 AS value"))
    for value in (1, 2):
        table.merge(make_df(spark, [(4, value)], "key bigint, value int"))
    (compacted_dir,) = Path(out, "layer=5").glob("split=*")
    assert [row["value"] for row in read_parquet_rows(compacted_dir)] == [2]
    assert values(table.read(splits=[0]), "value") == [0] * 49 + [2]
