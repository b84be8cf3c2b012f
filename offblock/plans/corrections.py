"""Apply corrections and cancellations from the message feed to previously stored and reported data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.columns import null_to_zero
from offblock.functions.delays import clamp_to_long
from offblock.operators.current import read_current_departures
from offblock.operators.legs import (
    current_legs,
    is_departure,
    get_latest_legs,
    read_legs,
    to_legs,
)
from offblock.operators.master import MASTER_COLUMNS
from offblock.operators.messages import (
    LEG_KEY,
    is_set_message,
    message_sort_key,
    get_latest_messages,
    read_messages,
)
from offblock.operators.ranking import first_per_key
from offblock.operators.rotations import ARRIVAL_COLUMN_MAP
from offblock.operators.sequences import Sequences
from offblock.operators.skew import Lookup, find_hot_keys
from offblock.plans.billing import (
    LEDGER_KEY,
    filter_billable_legs,
    build_ledger,
    with_total_due,
)
from offblock.sources.sinks import replace_partitions_by_value, store, store_partitioned
from offblock.sources.tables import read_movements
from offblock.sources.versioned import KeyedTable
from offblock.sources.workspace import checkpoint_to_shared_dir, resolve_output_dir

_LEG_STATE_COLUMNS = (*MASTER_COLUMNS, "carrier", "dly_wo_hndlg")
_CANCELLED = "cancelled"
# Input columns for pairing and pricing legs, and for the monthly totals.
_PRICING_COLUMNS = (*LEG_KEY, *ARRIVAL_COLUMN_MAP, "dly_wo_hndlg")
_TOTALS_INPUT_COLUMNS = ("id", "month_start", "carrier", "dly_real", "dly_wo_hndlg")


class LegTable:
    """Table of current legs that records the ``outcome`` and source message of each leg's last change.

    Cancelled legs are kept as tombstones, so an out-of-order message in a later merge cannot reinsert them.
    """

    _TYPES = {
        "std": "timestamp_ntz",
        "atd": "timestamp_ntz",
        "sent_at": "timestamp_ntz",
        "dly_real": "bigint",
        "dly_wo_hndlg": "bigint",
        "msg_id": "bigint",
    }

    def __init__(self, spark: SparkSession, path: str):
        columns = (*_LEG_STATE_COLUMNS, "outcome", "sent_at", "msg_id")
        schema = ", ".join(
            f"{name} {self._TYPES.get(name, 'string')}" for name in columns
        )
        self._table = KeyedTable(spark, path, schema, LEG_KEY)

    def load(self, legs: DataFrame) -> None:
        """Overwrite the table with the current legs from the given history."""
        null_message_cols = {
            name: F.lit(None).cast(self._TYPES[name]) for name in ("sent_at", "msg_id")
        }
        self._table.replace(
            current_legs(legs).withColumns(
                {"outcome": F.lit("kept"), **null_message_cols}
            )
        )

    def merge(self, messages: DataFrame) -> None:
        """Upsert each leg from its latest valid message, unless that message or a newer one was already applied."""
        stored = self._table.read().select(
            *LEG_KEY,
            message_sort_key().alias("applied"),
            (F.col("outcome") != _CANCELLED).alias("exists"),
        )
        outcome = (
            F.when(~is_set_message(), _CANCELLED)
            .when(F.col("exists"), "updated")
            .otherwise("inserted")
        )
        self._table.merge(
            get_latest_messages(messages)
            .join(stored, LEG_KEY, "left")
            .filter(F.col("applied").isNull() | (message_sort_key() > F.col("applied")))
            .withColumn("outcome", outcome)
        )

    def read(self) -> DataFrame:
        """Return the non-cancelled legs as of the last successful merge."""
        return self._table.read().filter(F.col("outcome") != _CANCELLED)


def leg_upsert(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write the current legs, then merge in the feed's corrections, new legs and cancellations."""
    table = LegTable(
        spark, f"{resolve_output_dir(spark, out, 'corrections')}/current_legs"
    )
    table.load(read_legs(spark, data_dir))
    table.merge(read_messages(spark, data_dir))
    return table.read().select(
        *LEG_KEY,
        "carrier",
        "flt_n",
        "std",
        "atd",
        "dly_real",
        "dly_wo_hndlg",
        "outcome",
        "msg_id",
    )


def leg_versions(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per SET message, valid from ``sent_at`` until the leg's next message."""
    state_cols = ["std", "atd", "dly_1", "dly_1_t", "dly_wo_hndlg"]
    deduplicated = first_per_key(
        messages.select("msg_id", "msg_type", "sent_at", *LEG_KEY, *state_cols),
        ["msg_id"],
        ["sent_at"],
    )
    timeline = (
        Sequences.of(
            deduplicated,
            LEG_KEY,
            ["sent_at", "msg_id"],
            split=bool(find_hot_keys(messages, LEG_KEY)),
        )
        .following("next", "sent_at", "msg_type")
        .running_count("version", is_set_message())
    )
    validity_exprs = [
        "sent_at AS valid_from",
        "next.sent_at AS valid_to",
        "next.msg_type AS ended_by",
    ]
    return timeline.rows.filter(is_set_message()).selectExpr(
        "msg_id", *LEG_KEY, "version", *validity_exprs, *state_cols
    )


def leg_version_history(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write every version of each leg with its validity period, for point-in-time queries."""
    path = f"{resolve_output_dir(spark, out, 'corrections')}/leg_versions"
    return store(leg_versions(read_messages(spark, data_dir)), path)


def restate_surcharges(movements: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare surcharges before and after corrections, for ledger entries whose id has a correction."""
    latest_messages = get_latest_messages(messages).withColumnRenamed(
        "msg_id", "src_order"
    )
    corrections = Lookup(
        latest_messages.select(*_PRICING_COLUMNS, "msg_type"), on=["id"]
    )
    affected = corrections.join(movements, spread_by="src_order", how="left_semi")
    legs_before = checkpoint_to_shared_dir(
        get_latest_legs(
            filter_billable_legs(to_legs(affected)), ["carrier", *LEG_KEY]
        ).select(*_PRICING_COLUMNS)
    )
    legs_after = legs_before.join(corrections.hinted, LEG_KEY, "left_anti").unionByName(
        corrections.table.filter(is_set_message()).select(*_PRICING_COLUMNS)
    )

    old_pct = F.col("pct_before")
    new_pct = F.col("pct_after")
    return (
        with_total_due(build_ledger(legs_before))
        .withColumnRenamed("pct_due", "pct_before")
        .join(with_total_due(build_ledger(legs_after)).drop("std"), LEDGER_KEY, "left")
        .select(
            *LEDGER_KEY, "std", "pct_before", null_to_zero("pct_due").alias("pct_after")
        )
        .withColumn(
            "verdict",
            F.when(new_pct > old_pct, "raised")
            .when(new_pct < old_pct, "lowered")
            .otherwise("same"),
        )
    )


def surcharge_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how later corrections and cancellations change previously reported surcharges."""
    return restate_surcharges(
        read_movements(spark, data_dir), read_messages(spark, data_dir)
    )


def monthly_totals(departures: DataFrame) -> DataFrame:
    """Aggregate departure counts and gross and net delay minutes per month and carrier."""
    return (
        departures.filter(F.col("month_start").isNotNull())
        .groupBy("month_start", "carrier")
        .agg(
            F.count("*").alias("departures"),
            null_to_zero(F.sum("dly_real")).alias("delay_minutes"),
            clamp_to_long(F.sum(F.col("dly_wo_hndlg").cast("decimal(38,0)"))).alias(
                "net_minutes"
            ),
        )
    )


def refresh_totals(path: str, departures: DataFrame, messages: DataFrame) -> DataFrame:
    """Overwrite the month partitions affected by `messages` and return the full totals table.

    `departures` must be the source rows of the stored totals, including earlier corrections. Affected
    months are recomputed from them rather than adjusted by deltas, so the refresh is idempotent.
    """
    departures = departures.select(*_TOTALS_INPUT_COLUMNS)
    changes = checkpoint_to_shared_dir(
        get_latest_messages(messages.filter(is_departure())).select(
            *_TOTALS_INPUT_COLUMNS, "msg_type"
        )
    )
    upserts = changes.filter(is_set_message()).select(*_TOTALS_INPUT_COLUMNS)
    affected_rows = departures.join(changes, "id", "left_semi").unionByName(upserts)
    # Safe to collect: at most one row per calendar month.
    months = [
        row.month_start
        for row in affected_rows.select("month_start").dropna().distinct().collect()
    ]

    # Compare as strings, because PySpark cannot convert a date with a mistyped year such as 0024 to a literal.
    is_affected_month = (
        F.col("month_start")
        .cast("string")
        .isin([month.isoformat() for month in months])
    )
    corrected = departures.join(changes, "id", "left_anti").unionByName(upserts)
    refreshed = replace_partitions_by_value(
        monthly_totals(corrected.filter(is_affected_month)), path, "month_start", months
    )
    return refreshed.withColumn("rewritten", is_affected_month)


def monthly_totals_refresh(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write monthly delay totals, then refresh them incrementally by overwriting only the corrected months."""
    path = f"{resolve_output_dir(spark, out, 'corrections')}/monthly_totals"
    departures = checkpoint_to_shared_dir(
        read_current_departures(spark, data_dir).select(*_TOTALS_INPUT_COLUMNS)
    )
    store_partitioned(monthly_totals(departures), path, "month_start")
    return refresh_totals(path, departures, read_messages(spark, data_dir))
