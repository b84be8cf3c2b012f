"""Data quality checks on the source data: export files, individual rows, fields and vocabularies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.columns import (
    matching_condition_names,
    null_to_false,
    null_to_zero,
)
from offblock.functions.text import cleaned, is_blank, is_missing_token, number, present
from offblock.functions.vocabulary import VOCABULARIES
from offblock.operators.legs import parse_leg_field, read_legs
from offblock.operators.skew import Lookup
from offblock.sources.exports import REQUIRED_FIELDS, count_fields
from offblock.sources.sinks import store_with_concurrent_writers
from offblock.sources.tables import FIELDS, read_movements, read_table
from offblock.sources.workspace import resolve_output_dir

_AIRCRAFT_FIELDS = ("model", "mtow", "seats")


def _weighted_count_if(condition: Column) -> Column:
    """Sum ``count`` over the pre-aggregated rows that match `condition`."""
    return null_to_zero(F.sum(F.when(condition, F.col("count"))))


def _weighted_mode(value: Column) -> Column:
    """Return the non-null value with the highest ``count``, breaking ties by ascending code-point order."""
    return F.min(
        F.when(value.isNotNull(), F.struct(-F.col("count"), value.alias("value")))
    )["value"]


def audit_exports(lines: DataFrame) -> DataFrame:
    """Count each export file's header fields and its data, blank, ragged and resent lines."""
    lines = lines.withColumn(
        "fields", F.when(~is_blank("raw_line"), count_fields("raw_line"))
    )
    field_count = F.col("fields")
    headers = lines.groupBy("export_id").agg(
        F.min(F.when(field_count.isNotNull(), F.col("line_no"))).alias("header_no"),
        null_to_zero(
            F.min_by(field_count, F.when(field_count.isNotNull(), F.col("line_no")))
        ).alias("header_fields"),
    )
    lines = Lookup(headers, on=["export_id"]).join(lines, spread_by="line_no")
    is_data = ~is_blank("raw_line") & (F.col("line_no") > F.col("header_no"))

    file_stats = lines.groupBy("export_id", "header_fields").agg(
        (F.col("header_fields") >= REQUIRED_FIELDS).alias("accepted"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(field_count.isNull()).alias("blank_lines"),
        F.count_if(field_count < F.col("header_fields")).alias("short_lines"),
        F.count_if(field_count > F.col("header_fields")).alias("long_lines"),
    )
    # A line counts as new in the first file that contains it. Only its digest is shuffled, not its text.
    digest_counts = (
        lines.filter(is_data)
        .groupBy(F.unhex(F.sha2("raw_line", 256)).alias("digest"), "export_id")
        .count()
    )
    new_line_counts = (
        digest_counts.groupBy("digest")
        .agg(
            F.min("export_id").alias("export_id"),
            F.min_by("count", "export_id").alias("count"),
        )
        .groupBy("export_id")
        .agg(F.sum("count").alias("new_lines"))
    )
    resent_count = F.col("data_lines") - null_to_zero("new_lines")
    return (
        file_stats.join(new_line_counts, "export_id", "left")
        .withColumn("resent_lines", resent_count)
        .drop("new_lines")
    )


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export file for a valid header, ragged lines and lines duplicated from an earlier file."""
    return audit_exports(read_table(spark, data_dir, "export_lines"))


def with_quarantine_reasons(movements: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing why the monthly job would drop or misread each row; raw fields are unchanged."""

    def has_invalid_minutes(field: str) -> Column:
        return present(field).isNotNull() & ~null_to_false(number(field) >= 0)

    failure_conditions = {
        "no_id": present("id").isNull(),
        "bad_direction": ~null_to_false(
            parse_leg_field("ad").isin(*VOCABULARIES["ad"])
        ),
        "no_carrier": present("iata").isNull() | is_blank("iata"),
        "bad_std": parse_leg_field("std").isNull(),
        "bad_atd": present("atd").isNotNull() & parse_leg_field("atd").isNull(),
        "bad_minutes": has_invalid_minutes("dly_1_t") | has_invalid_minutes("dly_2_t"),
    }
    return movements.withColumn("reasons", matching_condition_names(failure_conditions))


def movement_quarantine(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Split movements into accepted and quarantine tables and return the quarantined rows.

    ``table=accepted`` and ``table=quarantine`` are written in one pass, so each row is in exactly one partition.
    """
    validated = with_quarantine_reasons(read_movements(spark, data_dir))
    validated = validated.withColumn(
        "table", F.when(F.size("reasons") > 0, "quarantine").otherwise("accepted")
    )
    path = f"{resolve_output_dir(spark, out, 'quality')}/screened_movements"
    stored = store_with_concurrent_writers(validated, path, "table", folders=2)
    return stored.filter(F.col("table") == "quarantine").select(
        "src_order", present("id").alias("id"), "reasons"
    )


def profile_fields(movements: DataFrame) -> DataFrame:
    """Compute missing-value counts, exact distinct count, maximum length and mode for each raw field."""
    counts = (
        movements.unpivot([], list(FIELDS), "field", "value")
        .groupBy("field", "value")
        .count()
    )
    # Add a zero-count row per field so that every field appears even when the input is empty.
    zero_counts = movements.sparkSession.range(1).select(
        F.explode(F.lit(list(FIELDS))), F.lit(None), F.lit(0)
    )
    present_value = F.col("real")
    return (
        counts.union(zero_counts)
        .withColumn("real", present("value"))
        .groupBy("field")
        .agg(
            _weighted_count_if(F.col("value").isNull()).alias("null_rows"),
            _weighted_count_if(is_missing_token("value")).alias("token_rows"),
            F.count(present_value).alias("distinct_values"),
            F.max(F.length(present_value)).alias("max_length"),
            _weighted_mode(present_value).alias("top_value"),
            null_to_zero(
                F.max(F.when(present_value.isNotNull(), F.col("count")))
            ).alias("top_rows"),
        )
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export field: missing values, cardinality, maximum length and most frequent value."""
    return profile_fields(read_movements(spark, data_dir))


def find_unmapped_terms(legs: DataFrame) -> DataFrame:
    """Return cleaned terms with no vocabulary mapping, with their leg and carrier counts and time range."""
    unmapped = {
        name: F.when(~F.col(name).isin(*terms), F.col(name))
        for name, terms in VOCABULARIES.items()
    }
    entries = [
        F.struct(F.lit(name).alias("field"), term.alias("term"))
        for name, term in unmapped.items()
    ]
    return (
        legs.filter(F.coalesce(*unmapped.values()).isNotNull())
        .select("carrier", "std", F.inline(F.array(*entries)))
        .filter(F.col("term").isNotNull())
        .groupBy("field", "term")
        .agg(
            F.count("*").alias("legs"),
            F.count_distinct("carrier").alias("carriers"),
            F.min("std").alias("first_std"),
            F.max("std").alias("last_std"),
        )
    )


def unmapped_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the directions, traffic classes and flight types that are missing from the vocabularies."""
    return find_unmapped_terms(read_legs(spark, data_dir))


def find_aircraft_data_conflicts(legs: DataFrame) -> DataFrame:
    """Return one row per leg and field whose value differs from the mode for that aircraft."""
    aircraft = F.replace(cleaned("reg"), F.lit("-")).alias("aircraft")
    entries = [
        F.struct(F.lit(name).alias("field"), cleaned(name).alias("found"))
        for name in _AIRCRAFT_FIELDS
    ]
    values = legs.select("src_order", aircraft, F.inline(F.array(*entries)))
    values = values.filter("aircraft <> '' AND found IS NOT NULL")
    key_cols = ["aircraft", "field"]
    modes = (
        values.groupBy(*key_cols, "found")
        .count()
        .groupBy(*key_cols)
        .agg(
            _weighted_mode(F.col("found")).alias("usual"),
            F.max("count").alias("usual_rows"),
            F.sum("count").alias("known_rows"),
        )
    )
    return (
        Lookup(modes.filter("usual_rows < known_rows"), on=key_cols)
        .join(values, spread_by="src_order")
        .filter("found <> usual")
        .select(
            "src_order",
            "field",
            "aircraft",
            "found",
            "usual",
            "usual_rows",
            "known_rows",
        )
    )


def aircraft_data_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legs whose model, weight or seat count differs from the aircraft's most frequent value."""
    return find_aircraft_data_conflicts(read_legs(spark, data_dir))
