"""Surcharge billing jobs: ledger, monthly statement, invoice reconciliation, month-end close and dispute records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offblock.functions.columns import null_to_zero
from offblock.functions.tariffs import SURCHARGED_CARRIERS, surcharge_percentages
from offblock.functions.text import present
from offblock.functions.times import date_of, month_start
from offblock.operators.legs import (
    PLACEHOLDER_ID,
    is_arrival,
    read_legs,
    to_legs,
    filter_without_pushdown,
    with_carrier,
)
from offblock.operators.rotations import has_arrival, rotations
from offblock.operators.skew import Lookup
from offblock.sources.sinks import store_partitioned
from offblock.sources.tables import read_movements, read_table
from offblock.sources.workspace import checkpoint_to_shared_dir, resolve_output_dir

LEDGER_KEY = ["carrier", "id"]
MONEY_TYPE = "decimal(20,2)"
# Inclusive upper bounds, in days, of the age bands for unbilled surcharges; anything older is stale.
FRESH_DAYS = 30
OVERDUE_DAYS = 90


def filter_billable_legs(legs: DataFrame) -> DataFrame:
    """Keep legs of surcharged carriers that have an id. Departures also need a non-null ``std``."""
    contracted_legs = legs.filter(
        F.col("carrier").isin(*SURCHARGED_CARRIERS) & F.col("id").isNotNull()
    )
    return filter_without_pushdown(
        contracted_legs, is_arrival() | F.col("std").isNotNull()
    )


def _build_billable_rotations(legs: DataFrame) -> DataFrame:
    return rotations(filter_billable_legs(legs), how="left", scope=["carrier"])


def build_ledger(legs: DataFrame) -> DataFrame:
    """Compute the surcharge percentages ``pct_in`` and ``pct_out`` per contracted carrier and departure id."""
    priced = _build_billable_rotations(legs).withColumns(
        surcharge_percentages(has_arrival())
    )
    return priced.select(*LEDGER_KEY, "std", "pct_in", "pct_out")


def with_total_due(entries: DataFrame) -> DataFrame:
    """Return the ledger entries with ``pct_in`` and ``pct_out`` summed into ``pct_due``."""
    return entries.selectExpr(*LEDGER_KEY, "std", "pct_in + pct_out AS pct_due")


def surcharge_ledger(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Apply the DL, UA and IZ contracts to the full history and write the ledger partitioned by month."""
    entries = build_ledger(read_legs(spark, data_dir)).withColumn(
        "month_start", month_start("std")
    )
    path = f"{resolve_output_dir(spark, out, 'billing')}/surcharge_ledger"
    return store_partitioned(entries, path, "month_start").drop("month_start")


def count_entries_by_tier(entries: DataFrame) -> DataFrame:
    """Count ledger entries per carrier, month, side and surcharge tier. Only UA has an ``in`` side."""
    unpivoted = entries.selectExpr(
        "carrier", "std", "stack(2, 'out', pct_out, 'in', pct_in) AS (side, pct)"
    )
    counts = (
        unpivoted.filter("side = 'out' OR carrier = 'UA'")
        .groupBy("carrier", month_start("std").alias("month_start"), "side", "pct")
        .agg(F.count("*").alias("rotations"))
    )
    total = F.sum("rotations").over(
        Window.partitionBy("carrier", "month_start", "side")
    )
    return counts.withColumn("share", F.col("rotations") / total)


def surcharge_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of rotations across surcharge tiers per carrier and month."""
    return count_entries_by_tier(build_ledger(read_legs(spark, data_dir)))


def _aggregate_invoices(invoices: DataFrame) -> DataFrame:
    """Sum invoice lines per carrier and id, so credit notes are netted and duplicate charges accumulate."""
    return (
        with_carrier(invoices)
        .groupBy(present("id").alias("id"), "carrier")
        .agg(
            F.count("*").alias("invoice_lines"),
            _total("base_fee").alias("base_fee"),
            _total("surcharge_fee").alias("billed"),
        )
    )


def _percent_of_base_fee(pct_col: str) -> Column:
    """Apply the percentage in `pct_col` to ``base_fee``, rounding half away from zero to cents."""
    return F.round(F.expr(f"base_fee * {pct_col} * 0.01BD"), 2).cast(MONEY_TYPE)


def _total(amount_col: Column | str) -> Column:
    return null_to_zero(F.sum(amount_col)).cast(MONEY_TYPE)


def reconcile_invoices(invoices: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare the billed and due amounts for each invoiced rotation, using exact decimal arithmetic."""
    difference = F.col("difference")
    status = (
        F.when(difference == 0, "ok")
        .when(difference > 0, "over")
        .when(difference < 0, "under")
    )
    return (
        _aggregate_invoices(invoices)
        .join(with_total_due(entries).drop("std"), LEDGER_KEY, "left")
        .withColumn("due", _percent_of_base_fee("pct_due"))
        .withColumn("difference", (F.col("billed") - F.col("due")).cast(MONEY_TYPE))
        .withColumn("status", status.otherwise("unknown"))
    )


def invoice_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate invoiced surcharges against the amounts due under the contracts."""
    return reconcile_invoices(
        read_table(spark, data_dir, "handling_invoices"),
        build_ledger(read_legs(spark, data_dir)),
    )


def forfeited(legs: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compute the surcharge revenue lost by deducting handling minutes, per carrier, station and month.

    Only UA and IZ are charged on net delay. An entry's loss is its gross-delay percentage minus its net-delay
    percentage, applied to its invoiced base fees. Reduced entries with no invoice line count as ``unpriced``.
    """
    pct_out = surcharge_percentages(has_arrival())["pct_out"]
    entries = (
        _build_billable_rotations(legs.filter(F.col("carrier").isin("UA", "IZ")))
        .withColumns({"pct_net": pct_out, "dly_wo_hndlg": null_to_zero("dly_real")})
        .withColumn("lost_points", pct_out - F.col("pct_net"))
    )
    is_reduced = F.col("lost_points") > 0
    return (
        entries.join(_aggregate_invoices(invoices), LEDGER_KEY, "left")
        .groupBy("carrier", "station", "month_start")
        .agg(
            F.count("*").alias("departures"),
            F.count_if(is_reduced).alias("lowered"),
            F.count_if(is_reduced & F.col("invoice_lines").isNull()).alias("unpriced"),
            _total(F.when(is_reduced, F.col("base_fee"))).alias("fees_affected"),
            _total(F.when(is_reduced, _percent_of_base_fee("lost_points"))).alias(
                "forfeited"
            ),
        )
    )


def forfeited_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the surcharge revenue each station lost to ground handling delays."""
    return forfeited(
        read_legs(spark, data_dir), read_table(spark, data_dir, "handling_invoices")
    )


def compute_monthly_balances(entries: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compute earned and billed surcharges with opening and closing balances, per carrier and month.

    Surcharges accrue in the departure month and are billed in the invoice month. Invoice lines with no ledger entry
    are ``unmatched`` and excluded from the balance. Surcharges with no invoice line count as ``unpriced``.
    """
    invoice_lines = with_carrier(invoices).filter(
        F.col("carrier").isin(*SURCHARGED_CARRIERS)
    )
    billing_month = F.trunc("billed_on", "month").alias("month_start")
    monthly_fees = invoice_lines.groupBy(
        present("id").alias("id"), "carrier", billing_month
    ).agg(_total("base_fee").alias("base_fee"), _total("surcharge_fee").alias("fee"))
    # Pre-aggregation bounds the list to one element per month, however many invoice lines a rotation has.
    billings = F.collect_list(F.struct("month_start", "fee")).alias("billings")
    invoiced = monthly_fees.groupBy("id", "carrier").agg(
        _total("base_fee").alias("base_fee"), billings
    )
    joined = checkpoint_to_shared_dir(
        with_total_due(entries).join(invoiced, LEDGER_KEY, "full")
    )

    in_ledger = F.col("pct_due").isNotNull()
    accruals = joined.filter(in_ledger).select(
        "carrier",
        month_start("std").alias("month_start"),
        _percent_of_base_fee("pct_due").alias("due"),
        ((F.col("pct_due") > 0) & F.col("billings").isNull()).alias("unpriced"),
    )
    postings = joined.select("carrier", "pct_due", F.inline("billings"))
    monthly_totals = (
        postings.unionByName(accruals, allowMissingColumns=True)
        .groupBy("carrier", "month_start")
        .agg(
            _total("due").alias("earned"),
            _total(F.when(in_ledger, F.col("fee"))).alias("billed"),
            _total(F.when(~in_ledger, F.col("fee"))).alias("unmatched"),
            F.count_if("unpriced").alias("unpriced"),
        )
    )
    change = F.col("earned") - F.col("billed")
    closing = F.sum(change).over(Window.partitionBy("carrier").orderBy("month_start"))
    balances = monthly_totals.withColumns(
        {
            "opening": (closing - change).cast(MONEY_TYPE),
            "closing": closing.cast(MONEY_TYPE),
        }
    )
    return balances.select(
        "carrier",
        "month_start",
        "opening",
        "earned",
        "billed",
        "closing",
        "unmatched",
        "unpriced",
    )


def surcharge_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the month-end surcharge close for each carrier, carrying the unbilled balance forward."""
    return compute_monthly_balances(
        build_ledger(read_legs(spark, data_dir)),
        read_table(spark, data_dir, "handling_invoices"),
    )


def find_unbilled_entries(entries: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return entries with a surcharge due but not billed, aged as of the latest invoice date overall."""
    age = F.col("age_days")
    age_band = (
        F.when(age <= FRESH_DAYS, "fresh")
        .when(age <= OVERDUE_DAYS, "overdue")
        .when(age.isNotNull(), "stale")
    )
    latest_invoice_date = invoices.agg(F.max("billed_on")).scalar()
    return (
        with_total_due(entries)
        .filter("pct_due > 0")
        .join(_aggregate_invoices(invoices), LEDGER_KEY, "left")
        .filter(null_to_zero("billed") <= 0)
        .select(
            *LEDGER_KEY,
            "std",
            "pct_due",
            F.col("invoice_lines").isNotNull().alias("invoiced"),
            F.datediff(latest_invoice_date, date_of("std")).alias("age_days"),
        )
        .withColumn("age_band", age_band)
    )


def unbilled_surcharge_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ageing report of surcharges that are due but unbilled, for revenue recovery."""
    return find_unbilled_entries(
        build_ledger(read_legs(spark, data_dir)),
        read_table(spark, data_dir, "handling_invoices"),
    )


def find_borderline_entries(legs: DataFrame, margin: int = 5) -> DataFrame:
    """Return ledger entries whose surcharge changes when delay and earliness shift by +/- `margin` minutes."""
    percentages = surcharge_percentages(has_arrival())
    shifted_cols = {
        name: F.col(name) + F.col("shift")
        for name in ("dly_real", "dly_wo_hndlg", "adv_in")
    }
    shifts = {"pct_due": 0, "pct_if_less": -margin, "pct_if_more": margin}
    return (
        _build_billable_rotations(legs)
        .withColumn("shift", F.explode(F.lit(list(shifts.values()))))
        .withColumns(shifted_cols)
        .withColumn("pct", percentages["pct_in"] + percentages["pct_out"])
        .groupBy(*LEDGER_KEY, "std")
        .agg(
            *[
                F.max(F.when(F.col("shift") == shift, F.col("pct"))).alias(name)
                for name, shift in shifts.items()
            ]
        )
        .filter("pct_if_less <> pct_if_more")
    )


def borderline_surcharges(
    spark: SparkSession, data_dir: str, *, margin: int = 5
) -> DataFrame:
    """List rotations near a surcharge tier threshold, so their times can be verified before billing."""
    return find_borderline_entries(read_legs(spark, data_dir), margin)


def build_dispute_dossiers(movements: DataFrame) -> DataFrame:
    """Return each surcharged rotation with all rows for its id collected into ``evidence``, oldest first.

    The placeholder id is excluded because it is shared by many unrelated rotations.
    """
    movements = movements.filter(F.col("id") != PLACEHOLDER_ID)
    entries = with_total_due(build_ledger(to_legs(movements))).filter("pct_due > 0")
    entry_lookup = Lookup(entries.select("id", F.struct("*").alias("entry")), on=["id"])
    evidence_struct = F.struct(
        "src_order", "ad", "std", "atd", "dly_1", "dly_1_t", "dly_2", "dly_2_t"
    )
    return (
        to_legs(entry_lookup.join(movements, spread_by="src_order"))
        .groupBy("entry")
        .agg(F.sort_array(F.collect_list(evidence_struct)).alias("evidence"))
        .select("entry.*", "evidence")
    )


def dispute_dossiers(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write an audit record for each surcharged rotation, partitioned by carrier."""
    path = f"{resolve_output_dir(spark, out, 'billing')}/dispute_dossiers"
    return store_partitioned(
        build_dispute_dossiers(read_movements(spark, data_dir)), path, "carrier"
    )
