"""Monthly jobs: the master table, the carrier reports and the end-to-end pipeline that builds them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offblock.functions import flags
from offblock.functions.tariffs import DL_DAYTIME
from offblock.operators.layout import require_columns
from offblock.operators.master import (
    ALL_MONTHS,
    DEFAULT_MONTH,
    MASTER_COLUMNS,
    validate_months,
    master_sort_order,
    build_monthly_masters,
)
from offblock.plans import reports
from offblock.plans.publishing import (
    MASTER_NAME,
    validate_report_names,
    inventory,
    build_master_outputs,
    publish,
    build_report_outputs,
    get_csv_folder,
)
from offblock.plans.reports import DEFAULT_SUITE, Report
from offblock.sources import files
from offblock.sources.exports import POSITIONS, RejectedFile, read_exports
from offblock.sources.report_store import (
    MONTH_COLUMN,
    OUTPUT_COLUMN,
    ReportStore,
    generate_run_id,
)
from offblock.sources.sinks import store_delimited
from offblock.sources.tables import FIELDS, read_movements, table_path
from offblock.sources.workspace import checkpoint_to_shared_dir, resolve_output_dir

# Common columns used to compare rows across reports.
_FINDINGS_SCHEMA = (
    "id string, sta timestamp_ntz, std timestamp_ntz, adv_in bigint, dly_real bigint, dly_wo_hndlg bigint, "
    "surcharge string, turn_rate_in string, turn_rate_out string, info_required string"
)


@dataclass(frozen=True)
class RunResult:
    """A run's output summary (name, row count, flagged row count and path per output) and rejected files."""

    outputs: DataFrame
    refused: list[RejectedFile]


@dataclass(frozen=True)
class StoredReports:
    """The written report rows, the directories of non-empty reports, and any rejected export files."""

    rows: DataFrame
    paths: list[str]
    refused: Sequence[RejectedFile] = ()


def run_month(
    spark: SparkSession,
    exports_path: str,
    month: int,
    out: str,
    suite: Sequence[Report] = DEFAULT_SUITE,
    encoding: str = "UTF-8",
) -> RunResult:
    """Run the monthly pipeline: read an export file or directory and write the master table and reports.

    Legs are paired across files. Rerunning the same call resumes a failed run, or overwrites the
    month's outputs after a successful one.
    """
    validate_months([month])
    input_fingerprint = files.fingerprint(spark, exports_path)
    parsed = read_exports(spark, exports_path, encoding=encoding)
    store = ReportStore(spark, out, [month])
    publish(parsed.rows, store, suite, f"{input_fingerprint}:{encoding}")
    return RunResult(inventory(store, suite).drop(MONTH_COLUMN), parsed.refused)


def publish_history(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[int],
    out: str,
    suite: Sequence[Report] = DEFAULT_SUITE,
) -> ReportStore:
    """Like `run_month`, but from the ``movements`` table and for any number of months in one job."""
    store = ReportStore(spark, out, months)
    input_fingerprint = files.fingerprint(spark, table_path(data_dir, "movements"))
    publish(read_movements(spark, data_dir), store, suite, input_fingerprint)
    return store


def read_master(
    spark: SparkSession, data_dir: str, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Build a month's master table from the ``movements`` table without writing it."""
    return build_monthly_masters(read_movements(spark, data_dir), [month])


def monthly_movements(
    spark: SparkSession,
    data_dir: str,
    *,
    month: int = DEFAULT_MONTH,
    out: str | None = None,
) -> DataFrame:
    """Write a month's master table: normalised departures and their matching arrivals, with delays."""
    return _store_masters(spark, data_dir, [month], out).select(*MASTER_COLUMNS)


def master_sink(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write the master tables for all twelve months in a single operation, without reports."""
    return _store_masters(spark, data_dir, ALL_MONTHS, out).select(
        MONTH_COLUMN, *MASTER_COLUMNS
    )


def _store_masters(
    spark: SparkSession, data_dir: str, months: Sequence[int], out: str | None
) -> DataFrame:
    outputs = build_master_outputs(read_movements(spark, data_dir), months)
    return ReportStore(
        spark, resolve_output_dir(spark, out, "reports"), months, MASTER_NAME
    ).replace(outputs)


def publish_reports(
    movements: DataFrame, report_group: Sequence[Report], month: int, out: str
) -> StoredReports:
    """Write one or more reports of the same type without writing the master table.

    Identical reports are deduplicated, and distinct reports must have unique names. The group is written as a
    separate series, so a rerun overwrites it without affecting the month's report suite.
    """
    report_group = list(
        {(report.name, report.terms()): report for report in report_group}.values()
    )
    validate_report_names(report_group)
    legs = reports.prepare_report_legs(
        require_columns(
            build_monthly_masters(movements, [month]), report_group[0].required
        )
    )
    outputs = build_report_outputs(
        checkpoint_to_shared_dir(reports.pair_report_legs(legs, report_group)),
        report_group,
    )
    store = ReportStore(
        movements.sparkSession, out, [month], series="+".join(sorted(outputs.names))
    )
    return StoredReports(
        store.replace(outputs).drop(MONTH_COLUMN, OUTPUT_COLUMN),
        list(store.folders(outputs.names).values()),
    )


def report_from_exports(
    spark: SparkSession,
    exports_path: str,
    month: int,
    report: Report,
    out: str,
    extra_fields: Mapping[str, int] | None = None,
    encoding: str = "UTF-8",
) -> StoredReports:
    """Publish one report directly from export files. The EY report also includes `extra_fields`, given by position."""
    validate_months([month])
    extra_positions = dict(extra_fields or {})
    parsed = read_exports(
        spark,
        exports_path,
        [*POSITIONS, *extra_positions.values()],
        [*FIELDS, *extra_positions],
        encoding,
    )
    stored_reports = publish_reports(
        reports.with_extras(parsed.rows, list(extra_positions)), [report], month, out
    )
    return replace(stored_reports, refused=parsed.refused)


def store_reports(
    spark: SparkSession,
    data_dir: str,
    report_group: Sequence[Report],
    month: int,
    out: str | None = None,
) -> DataFrame:
    """Run `publish_reports` on the ``movements`` table and return the written rows."""
    return publish_reports(
        read_movements(spark, data_dir),
        report_group,
        month,
        resolve_output_dir(spark, out, "reports"),
    ).rows


def dl_surcharges(
    spark: SparkSession,
    data_dir: str,
    *,
    month: int = DEFAULT_MONTH,
    out: str | None = None,
) -> DataFrame:
    """Report which complete DL rotations incur the surcharge for daytime departures over three hours late."""
    return store_reports(spark, data_dir, [reports.daytime_report()], month, out)


def ey_delays(
    spark: SparkSession,
    data_dir: str,
    *,
    month: int = DEFAULT_MONTH,
    out: str | None = None,
) -> DataFrame:
    """Report all departures for EY and its aliases, flagging delays of an hour or more."""
    return store_reports(spark, data_dir, [reports.gross_delay_report()], month, out)


def ua_turn_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    month: int = DEFAULT_MONTH,
    out: str | None = None,
) -> DataFrame:
    """Report early-arrival and net-delay turn rates for complete UA rotations, flagging unreconciled delays."""
    return store_reports(spark, data_dir, [reports.turn_rate_report()], month, out)


def iz_surcharges(
    spark: SparkSession,
    data_dir: str,
    *,
    month: int = DEFAULT_MONTH,
    out: str | None = None,
) -> DataFrame:
    """Report tiered surcharges for IZ departures, based on delay net of handling."""
    return store_reports(spark, data_dir, [reports.tiered_report()], month, out)


def carrier_delays(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[tuple] = reports.DELAY_THRESHOLDS,
    month: int = DEFAULT_MONTH,
    out: str | None = None,
) -> DataFrame:
    """Report departures for each ``(carrier, minutes, report name)``, flagging net delays of at least ``minutes``."""
    return store_reports(
        spark,
        data_dir,
        [reports.LATE_DEPARTURES.report(*report_args) for report_args in thresholds],
        month,
        out,
    )


def carrier_early_arrivals(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[tuple] = reports.EARLY_THRESHOLDS,
    month: int = DEFAULT_MONTH,
    out: str | None = None,
) -> DataFrame:
    """Report arrivals for each ``(carrier, minutes, report name)``, flagging those at least ``minutes`` early."""
    return store_reports(
        spark,
        data_dir,
        [reports.EARLY_ARRIVALS.report(*report_args) for report_args in thresholds],
        month,
        out,
    )


def findings(store: ReportStore, suite: Sequence[Report] = DEFAULT_SUITE) -> DataFrame:
    """Read all stored reports into one DataFrame; columns missing from a report are null."""
    common_schema = StructType.fromDDL(_FINDINGS_SCHEMA)
    flag_names = sorted({flag for report in suite for flag in report.flags})
    read_schema = StructType.fromDDL(
        ", ".join([_FINDINGS_SCHEMA, *[f"{name} boolean" for name in flag_names]])
    )
    any_flag = F.array_contains(F.array(*flag_names), True).eqNullSafe(True)
    report_rows = store.read([report.name for report in suite], read_schema)
    return report_rows.select(
        F.col(OUTPUT_COLUMN).alias("report"),
        *common_schema.names,
        any_flag.alias("flagged"),
    )


def monthly_suite(
    spark: SparkSession,
    data_dir: str,
    *,
    month: int = DEFAULT_MONTH,
    out: str | None = None,
) -> DataFrame:
    """Write a month's master table and all nine carrier reports, and return the combined findings."""
    return findings(
        publish_history(
            spark, data_dir, [month], resolve_output_dir(spark, out, "reports")
        )
    )


def all_months_backfill(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Backfill the master tables and reports for all twelve months, using the same number of scans as one month."""
    store = publish_history(
        spark, data_dir, ALL_MONTHS, resolve_output_dir(spark, out, "reports")
    )
    return (
        inventory(store)
        .filter("written")
        .select(MONTH_COLUMN, OUTPUT_COLUMN, "row_count", "flagged_rows")
    )


def skip_empty_report(
    spark: SparkSession,
    data_dir: str,
    *,
    extra_thresholds: Sequence[tuple] = (("NEW", 60),),
    month: int = DEFAULT_MONTH,
    out: str | None = None,
) -> DataFrame:
    """Publish a month with extra reports for carriers that may have no flights, and flag those skipped as empty.

    Each entry in `extra_thresholds` is a carrier and its net delay threshold in minutes.
    """
    suite = [
        *DEFAULT_SUITE,
        *[
            reports.LATE_DEPARTURES.report(*report_args)
            for report_args in extra_thresholds
        ],
    ]
    output_summary = inventory(
        publish_history(
            spark, data_dir, [month], resolve_output_dir(spark, out, "reports"), suite
        ),
        suite,
    )
    return output_summary.filter(F.col(OUTPUT_COLUMN) != MASTER_NAME).select(
        OUTPUT_COLUMN, "row_count", (~F.col("written")).alias("skipped")
    )


def _export_csv(df: DataFrame, name: str, month: int, out: str | None) -> DataFrame:
    path = get_csv_folder(
        resolve_output_dir(df.sparkSession, out, "text"), generate_run_id(), month, name
    )
    return store_delimited(df, path)


def report_text_export(
    spark: SparkSession,
    data_dir: str,
    *,
    month: int = DEFAULT_MONTH,
    out: str | None = None,
) -> DataFrame:
    """Export a month's master table as CSV with day-first timestamps, for spreadsheet users."""
    master = (
        checkpoint_to_shared_dir(read_master(spark, data_dir, month))
        .orderBy(*master_sort_order())
        .select(*MASTER_COLUMNS)
    )
    return _export_csv(master, MASTER_NAME, month, out)


def report_sink(
    spark: SparkSession,
    data_dir: str,
    *,
    report: Report = DEFAULT_SUITE[0],
    month: int = DEFAULT_MONTH,
    out: str | None = None,
) -> DataFrame:
    """Export a carrier report (DL by default) as CSV. Empty reports are not written."""
    return _export_csv(
        report.build(checkpoint_to_shared_dir(read_master(spark, data_dir, month))),
        report.name,
        month,
        out,
    )


def station_flags() -> dict[str, Column]:
    """Return flag conditions for the operational exceptions that station managers check first."""
    return {
        "flag_heavy": flags.meets_threshold("mtow", 250),
        "flag_long_cause": flags.meets_threshold("dly_1_t", 30.5),
        "flag_second_code": flags.is_non_blank("dly_2"),
        "flag_night": F.col("atd").isNotNull() & ~DL_DAYTIME.in_hours("atd"),
    }


def custom_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    month: int = DEFAULT_MONTH,
    conditions: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add a flag column to a month's legs for each named condition, defaulting to `station_flags`."""
    conditions = station_flags() if conditions is None else conditions
    flagged_legs = flags.with_flags(read_master(spark, data_dir, month), conditions)
    return flagged_legs.select(
        "src_order", "id", "mtow", "dly_1_t", "dly_2", "atd", *conditions
    )
