"""Publish the master and reports for one or more months, with support for resuming a failed run."""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from itertools import groupby
from operator import attrgetter
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.legs import to_legs
from offblock.operators.master import (
    EXTRAS_COLUMN,
    MASTER_COLUMNS,
    validate_months,
    master_sort_order,
    build_monthly_masters,
)
from offblock.plans.reports import (
    DEFAULT_SUITE,
    Pairing,
    Report,
    pair_report_legs,
    prefilter_legs_for_pairing,
    prepare_report_legs,
)
from offblock.sources import files
from offblock.sources.report_store import (
    MONTH_COLUMN,
    OUTPUT_COLUMN,
    OutputGroup,
    ReportStore,
    folder_name,
)
from offblock.sources.sinks import store_delimited
from offblock.sources.workspace import checkpoint_to_shared_dir

MASTER_NAME = "output"
_STORED_MASTER_COLUMNS = (*MASTER_COLUMNS, "src_order")
_MAX_CONCURRENT_PAIRINGS = 8


def validate_report_names(reports: Sequence[Report]) -> None:
    """Raise `ValueError` if two outputs would share a folder."""
    names = [MASTER_NAME, *[report.name for report in reports]]
    if len(set(names)) < len(names):
        raise ValueError(f"each output needs a name of its own, got {names}")


def build_master_outputs(movements: DataFrame, months: Sequence[int]) -> OutputGroup:
    """Build the output group containing each month's master."""
    # Checkpoint first: sorting samples its input, which would trigger an extra scan of the full history.
    master = checkpoint_to_shared_dir(
        build_monthly_masters(movements, months)
    ).withColumn(OUTPUT_COLUMN, F.lit(MASTER_NAME))
    return OutputGroup(
        master, [MASTER_NAME], _STORED_MASTER_COLUMNS, master_sort_order()
    )


def build_report_outputs(paired: DataFrame, reports: Sequence[Report]) -> OutputGroup:
    """Union reports that share a pairing, layout and sort order into one output group for a single write."""
    first = reports[0]
    required_cols = dict.fromkeys(
        [
            *first.layout,
            *first.sort_by,
            *({MONTH_COLUMN, EXTRAS_COLUMN} & set(paired.columns)),
        ]
    )
    report_dfs = [
        report.assess(paired).select(
            *required_cols, F.lit(report.name).alias(OUTPUT_COLUMN)
        )
        for report in reports
    ]
    names = [report.name for report in reports]
    return OutputGroup(
        reduce(DataFrame.union, report_dfs), names, first.columns(paired), first.order()
    )


@contextmanager
def _prepare_report_outputs(
    legs: DataFrame, reports: Sequence[Report]
) -> Iterator[Iterator[OutputGroup]]:
    """Run distinct pairings concurrently and yield output groups in order; errors surface when their group is reached."""
    group_key = attrgetter("pairing", "layout", "sort_by", "keeps_extras")
    groups = [list(group) for _, group in groupby(reports, key=group_key)]
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_PAIRINGS)

    def compute_pairing(pairing: Pairing) -> DataFrame:
        matching_reports = [report for report in reports if report.pairing is pairing]
        return checkpoint_to_shared_dir(
            pair_report_legs(
                prefilter_legs_for_pairing(legs, matching_reports), matching_reports
            )
        )

    try:
        # Each thread gets its own copy of the caller's job group and other local properties.
        futures = {
            pairing: pool.submit(
                inheritable_thread_target(legs.sparkSession)(compute_pairing), pairing
            )
            for pairing in dict.fromkeys(report.pairing for report in reports)
        }
        yield (
            build_report_outputs(futures[group[0].pairing].result(), group)
            for group in groups
        )
    finally:
        pool.shutdown(cancel_futures=True)


def inventory(
    store: ReportStore, reports: Sequence[Report] = DEFAULT_SUITE
) -> DataFrame:
    """Return the row count, flagged row count and path of the stored master and each report, per month."""
    flags = sorted(
        {flag for report in (*DEFAULT_SUITE, *reports) for flag in report.flags}
    )
    return store.inventory([MASTER_NAME, *[report.name for report in reports]], flags)


def get_csv_folder(base_dir: str, run_id: str, month: int, name: str) -> str:
    """Return the CSV export folder for the given run, month and output name."""
    return f"{base_dir}/{run_id}/{quote(folder_name(name), safe='')}_{month:02}"


def export_outputs_as_csv(
    store: ReportStore, base_dir: str, reports: Sequence[Report] = DEFAULT_SUITE
) -> list[str]:
    """Export a run's outputs as CSV for spreadsheets to a per-run folder under `base_dir` and return the paths."""
    reports_by_name = {report.name: report for report in reports}
    paths = []
    for (month, name), source_path in store.folders(
        [MASTER_NAME, *reports_by_name]
    ).items():
        df = store.spark.read.parquet(files.escape_glob(source_path))
        if name == MASTER_NAME:
            df = df.orderBy(*master_sort_order()).select(*MASTER_COLUMNS)
        else:
            # A report's tie-breaker column may not be part of its output schema.
            df = df.orderBy(
                *[
                    F.asc_nulls_last(key)
                    for key in reports_by_name[name].sort_by
                    if key in df.columns
                ]
            )
        paths.append(get_csv_folder(base_dir, store.runs[month], month, name))
        store_delimited(df, paths[-1])
    return paths


def publish(
    movements: DataFrame,
    store: ReportStore,
    reports: Sequence[Report] = DEFAULT_SUITE,
    input_key: str | None = None,
) -> None:
    """Write the master and then the reports, in order, for all of the store's months at once.

    Errors abort the run and propagate. Completed outputs are kept, and the last finished run remains current.
    `input_key` identifies the input movements. The latest run is resumed if it has the same key, did not finish,
    and the configuration of its written outputs is unchanged. Otherwise, all outputs are rebuilt.
    """
    validate_months(store.months)
    validate_report_names(reports)
    reports_by_name = {report.name: report for report in reports}

    def get_config_signature(name: str) -> str | None:
        return (
            reports_by_name[name].terms()
            if name in reports_by_name
            else {MASTER_NAME: str(store.months)}.get(name)
        )

    completed = store.begin(input_key, get_config_signature)
    if MASTER_NAME not in completed:
        store.write(build_master_outputs(movements, store.months), get_config_signature)
    schema = to_legs(movements).select(*_STORED_MASTER_COLUMNS).schema
    master = prepare_report_legs(store.read([MASTER_NAME], schema).drop(OUTPUT_COLUMN))

    with _prepare_report_outputs(
        master, [report for report in reports if report.name not in completed]
    ) as pending:
        for output_group in pending:
            store.write(output_group, get_config_signature)
    store.finish()
