"""Delay cause analysis: attribute delay minutes to causes and detect coding discrepancies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offblock.functions import delays
from offblock.functions.columns import null_to_zero
from offblock.functions.delays import HANDLING_CODES, CodeSet, is_in_codes
from offblock.functions.flags import looks_like_handling
from offblock.functions.text import cleaned, first_integer, number
from offblock.operators.current import read_current_departures, read_flown_departures
from offblock.operators.legs import SLOTS, is_departure, explode_delay_slots, read_legs
from offblock.operators.skew import Lookup
from offblock.sources.tables import read_table
from offblock.sources.workspace import checkpoint_to_shared_dir

CAUSE_GROUPS = (
    "PASSENGER",
    "CARGO",
    "RAMP",
    "TECHNICAL",
    "EQUIPMENT",
    "CREW",
    "WEATHER",
    "AIRSPACE",
    "KNOCK_ON",
)
_CONDITION_FIELDS = ("carrier", "station", "model", "transport")


def read_cause_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mapping from delay ``code`` to ``cause_group``."""
    return read_table(spark, data_dir, "delay_codes").select("code", "cause_group")


def with_primary_cause_group(
    departures: DataFrame, cause_groups: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``cause_group`` of the primary delay code. A ``left`` join keeps unmatched departures."""
    return Lookup(cause_groups.withColumnRenamed("code", "code_1"), on=["code_1"]).join(
        departures, "id", how
    )


def compute_custom_net_delay(legs: DataFrame, codes: CodeSet) -> DataFrame:
    """Compute each departure's net delay with `codes` as the handling codes, alongside the standard net delay."""
    if isinstance(codes, DataFrame):
        codes = Lookup(codes, on=codes.columns).hinted
    slot_1_minutes, slot_2_minutes = (
        delays.minutes_for_codes(f"code_{slot}", f"minutes_{slot}", codes)
        for slot in SLOTS
    )
    return (
        legs.filter(is_departure())
        .select(
            "src_order",
            "id",
            "carrier",
            "dly_real",
            F.col("dly_wo_hndlg").alias("net_standard"),
            (slot_1_minutes + slot_2_minutes).alias("custom_minutes"),
        )
        .withColumn("net_custom", delays.net_delay("dly_real", "custom_minutes"))
    )


def net_delay_custom_codes(
    spark: SparkSession, data_dir: str, *, codes: CodeSet | None = None
) -> DataFrame:
    """Recompute net delay with custom handling codes, defaulting to all ramp and cargo codes."""
    if codes is None:
        codes = (
            read_cause_groups(spark, data_dir)
            .filter(F.col("cause_group").isin("RAMP", "CARGO"))
            .select("code")
        )
    return compute_custom_net_delay(read_legs(spark, data_dir), codes)


def find_unexplained_delays(departures: DataFrame) -> DataFrame:
    """Return delayed departures whose coded minutes differ from the measured delay."""
    is_uncoded = F.col("dly_1").isNull() & F.col("dly_2").isNull()
    finding = (
        F.when(is_uncoded, "uncoded")
        .when(F.col("unexplained") > 0, "under")
        .otherwise("over")
    )
    return (
        departures.withColumn("coded_minutes", delays.coded_minutes())
        .withColumn("unexplained", F.col("dly_real") - F.col("coded_minutes"))
        .filter("unexplained <> 0")
        .select(
            "id",
            "carrier",
            "station",
            "std",
            "dly_real",
            "coded_minutes",
            "unexplained",
            finding.alias("finding"),
        )
    )


def delay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List departures whose coded minutes don't match the measured delay, for stations to correct."""
    return find_unexplained_delays(read_current_departures(spark, data_dir))


def find_undeducted_slots(departures: DataFrame) -> DataFrame:
    """Return delay slots flagged as handling but not deducted because their code or minutes are invalid."""
    invalid_field = F.when(~is_in_codes("code", HANDLING_CODES), "code").when(
        number("minutes_text").isNull(), "minutes"
    )
    return (
        explode_delay_slots(departures)
        .filter(looks_like_handling("code_text"))
        .withColumns(
            {
                "apparent_code": first_integer("code_text").try_cast("int"),
                "fault": invalid_field,
            }
        )
        .filter(F.col("fault").isNotNull())
        .select(
            "id",
            "slot",
            "carrier",
            "code_text",
            "minutes_text",
            "apparent_code",
            "fault",
            "dly_wo_hndlg",
        )
    )


def undeducted_handling_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List delay slots that reports flag as handling but do not deduct, a likely cause of disputes."""
    return find_undeducted_slots(read_current_departures(spark, data_dir))


def compute_handling_shares(flown_departures: DataFrame) -> DataFrame:
    """Compute total delay minutes and the share caused by handling, per station, carrier and month."""
    handling_minutes = F.greatest(
        null_to_zero("dly_real") - F.col("dly_wo_hndlg"), F.lit(0)
    )
    return (
        flown_departures.groupBy("station", "carrier", "month_start")
        .agg(
            F.count("*").alias("departures"),
            F.sum(null_to_zero("dly_real")).alias("delay_minutes"),
            F.sum(handling_minutes).alias("handling_minutes"),
            F.count_if(handling_minutes > 0).alias("handling_departures"),
        )
        .withColumn("handling_share", F.try_divide("handling_minutes", "delay_minutes"))
    )


def handling_share_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute departure delay to ground handling as a basis for cost allocation."""
    return compute_handling_shares(read_flown_departures(spark, data_dir))


def rank_delay_codes(departures: DataFrame, cause_groups: DataFrame) -> DataFrame:
    """Rank each carrier's delay codes by total minutes, descending, and compute their cumulative share.

    Totals are exact up to 38 digits and approximate beyond that. Only the ``minutes`` column is clamped to 64 bits,
    so a mistyped ``1e30`` still ranks first and counts fully towards the share.
    """
    # Scaling by a power of two is lossless and prevents overflow when summing very large doubles.
    rounded, scale = F.rint("minutes"), 2.0**-64
    decimal_minutes = rounded.try_cast("decimal(38,0)")
    exact_total = F.when(
        F.count(decimal_minutes) == F.count("*"), F.try_sum(decimal_minutes)
    )
    scaled_total = F.coalesce(
        exact_total.cast("double") * scale, F.sum(rounded * scale)
    )
    totals = (
        explode_delay_slots(departures)
        .filter("code IS NOT NULL AND minutes > 0")
        .groupBy("carrier", "code")
        .agg(
            F.count("*").alias("slots"),
            exact_total.alias("exact"),
            scaled_total.alias("weight"),
        )
    )
    carrier_window = Window.partitionBy("carrier")
    rank_window = carrier_window.orderBy(F.desc("weight"), F.desc("exact"), "code")
    return totals.join(cause_groups, "code", "left").select(
        "carrier",
        "code",
        "cause_group",
        is_in_codes("code", HANDLING_CODES).alias("handling"),
        "slots",
        delays.clamp_to_long(F.col("exact")).alias("minutes"),
        F.row_number().over(rank_window).alias("place"),
        F.try_divide(
            F.sum("weight").over(rank_window), F.sum("weight").over(carrier_window)
        ).alias("cumulative_share"),
    )


def delay_cause_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Pareto analysis of each carrier's delay codes by total minutes."""
    return rank_delay_codes(
        read_current_departures(spark, data_dir), read_cause_groups(spark, data_dir)
    )


def pivot_minutes_by_cause_group(
    flown_departures: DataFrame, cause_groups: DataFrame
) -> DataFrame:
    """Pivot coded minutes by cause group, per station and month. Minutes with no known group go in ``unlisted``."""
    minutes_by_code = (
        explode_delay_slots(flown_departures)
        .groupBy("station", "month_start", "code")
        .agg(F.sum(F.greatest("minutes", F.lit(0.0))).alias("minutes"))
    )
    pivot_key = F.when(
        F.col("cause_group").isin(*CAUSE_GROUPS), F.lower("cause_group")
    ).otherwise("unlisted")
    agg_exprs = [
        F.sum(F.when(F.col("column") == name, F.col("minutes")).otherwise(0.0)).alias(
            name
        )
        for name in (*map(str.lower, CAUSE_GROUPS), "unlisted")
    ]
    categorised = minutes_by_code.join(cause_groups, "code", "left").withColumn(
        "column", pivot_key
    )
    return categorised.groupBy("station", "month_start").agg(*agg_exprs)


def delay_group_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's coded delay minutes by month and cause group."""
    return pivot_minutes_by_cause_group(
        read_flown_departures(spark, data_dir), read_cause_groups(spark, data_dir)
    )


def mine_association_rules(
    flown_departures: DataFrame,
    cause_groups: DataFrame,
    min_hits: int = 5,
    support_denominator: int = 1000,
    min_lift: int = 2,
) -> DataFrame:
    """Mine association rules linking carrier, station, model and traffic class to a delay cause group.

    A rule needs at least `min_hits` occurrences, a support of 1 / `support_denominator` and a lift of `min_lift`.
    Rows are pre-aggregated per distinct combination, so only the counts are exploded into more general conditions.
    """
    case_counts = (
        with_primary_cause_group(flown_departures.filter("dly_real > 0"), cause_groups)
        .withColumn("model", cleaned("model"))
        .groupBy(*_CONDITION_FIELDS, "cause_group")
        .count()
    )
    for field in _CONDITION_FIELDS:
        case_counts = case_counts.withColumn(
            field, F.explode(F.array_distinct(F.array(field, F.lit(None))))
        )
    rule_counts = checkpoint_to_shared_dir(
        case_counts.groupBy(*_CONDITION_FIELDS, "cause_group").agg(
            F.sum("count").alias("hits")
        )
    )
    rule_counts = rule_counts.withColumn(
        "cases", F.sum("hits").over(Window.partitionBy(*_CONDITION_FIELDS))
    )

    is_unconditional = F.coalesce(*_CONDITION_FIELDS).isNull()
    baseline = rule_counts.filter(is_unconditional).selectExpr(
        "cause_group", "hits AS all_hits", "cases AS all_cases"
    )

    def multiply_as_decimal(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")

    observed = multiply_as_decimal("hits", "all_cases")
    expected = multiply_as_decimal("cases", "all_hits")
    hits = F.col("hits")
    return (
        rule_counts.filter(~is_unconditional & (hits >= min_hits))
        .join(baseline, "cause_group")
        .filter(
            (hits * support_denominator >= F.col("all_cases"))
            & (observed >= expected * min_lift)
        )
        .select(
            *_CONDITION_FIELDS,
            "cause_group",
            "cases",
            "hits",
            (hits / F.col("cases")).alias("confidence"),
            (observed.cast("double") / expected.cast("double")).alias("lift"),
        )
    )


def delay_cause_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conditions under which a delay cause occurs at least twice as often as its baseline rate."""
    return mine_association_rules(
        read_flown_departures(spark, data_dir), read_cause_groups(spark, data_dir)
    )
