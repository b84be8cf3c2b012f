"""Command-line interface for the monthly run, individual reports, export loading and running jobs by name."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from offblock.catalog import jobs
from offblock.operators.master import ALL_MONTHS
from offblock.plans import reports
from offblock.plans.loading import load_movements, load_sorted
from offblock.plans.monthly import (
    publish_history,
    publish_reports,
    report_from_exports,
    run_month,
)
from offblock.plans.presets import REPORT_KINDS
from offblock.plans.publishing import export_outputs_as_csv, inventory
from offblock.session import get_or_create_session
from offblock.sources import files
from offblock.sources.exports import RejectedFile
from offblock.sources.report_store import ReportStore
from offblock.sources.sinks import store
from offblock.sources.tables import FIELD_POSITIONS, read_movements
from offblock.streaming.exports import ExportIngest, stream_exports

# Large enough to list the master table and all reports for twelve months.
_MAX_LISTED_OUTPUTS = 200
_CONTRACT_REPORTS = {
    "DL": reports.daytime_report,
    "EY": reports.gross_delay_report,
    "UA": reports.turn_rate_report,
    "IZ": reports.tiered_report,
}


def _parse_field_position(text: str) -> tuple[str, int]:
    name, position = text.rsplit("=", 1)
    return name, int(position)


def _print_rejected_files(rejected_files: Sequence[RejectedFile]) -> None:
    for file in rejected_files:
        print(f"refused: {file}")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    result = run_month(
        spark, args.exports, args.month, args.out, encoding=args.encoding
    )
    result.outputs.orderBy("output_name").show(_MAX_LISTED_OUTPUTS, truncate=False)
    _print_rejected_files(result.refused)
    if args.csv:
        print(
            "\n".join(
                export_outputs_as_csv(
                    ReportStore(spark, args.out, [args.month]), args.csv
                )
            )
        )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    outputs_df = inventory(publish_history(spark, args.data_dir, args.months, args.out))
    outputs_df.orderBy("month_no", "output_name").show(
        _MAX_LISTED_OUTPUTS, truncate=False
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.contract:
        report = _CONTRACT_REPORTS[args.contract](*filter(None, [args.name]))
    elif args.minutes is None:
        raise SystemExit("--carrier needs --minutes")
    else:
        report = REPORT_KINDS[args.kind].report(args.carrier, args.minutes, args.name)
    if files.glob_relative_paths(spark, args.source, "movements.parquet"):
        if args.field:
            raise SystemExit("--field needs export files")
        result = publish_reports(
            read_movements(spark, args.source), [report], args.month, args.out
        )
    else:
        result = report_from_exports(
            spark,
            args.source,
            args.month,
            report,
            args.out,
            dict(args.field),
            args.encoding,
        )
    _print_rejected_files(result.refused)
    print(
        f"{report.name}: {result.rows.count()} rows",
        *[f"in {path}" for path in result.paths],
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    result = load_movements(spark, args.exports, args.out, args.encoding)
    _print_rejected_files(result.refused)
    print(f"the table movements in {args.out} now has {result.rows.count()} rows")


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    fields = dict(args.field) or FIELD_POSITIONS
    result = load_sorted(
        spark,
        args.exports,
        args.out,
        list(fields.values()),
        list(fields),
        args.encoding,
    )
    _print_rejected_files(result.refused)
    print(f"{result.rows.count()} rows are in {args.out}/sorted_exports")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    job = ExportIngest(spark, args.out)
    job.start(
        stream_exports(spark, args.exports, encoding=args.encoding), args.every
    ).awaitTermination()
    print(
        f"{job.read().count()} legs stored, {job.refused.read().count()} files refused"
    )


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = jobs()[args.name]
    job_params = inspect.signature(job).parameters
    if args.month and "month" not in job_params:
        raise SystemExit(f"{args.name} covers the whole history and takes no month")
    options = {
        name: value
        for name in ("month", "out")
        if name in job_params and (value := getattr(args, name))
    }
    path = f"{args.out}/results/{args.name}"
    store(job(spark, args.data_dir, **options), path).show()
    print(f"the whole result is in {path}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="offblock", description="Airport delay and surcharge reporting on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    input_help = {
        "exports": "an export file or a folder of them",
        "data_dir": "the folder of the input tables",
        "source": "the folder of the input tables, or else export files",
    }

    def add_command(
        name: str, handler, input_arg: str, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler)
        subparser.add_argument(input_arg, help=input_help[input_arg])
        subparser.add_argument("--out", required=True, help="the folder to write to")
        if input_arg != "data_dir":
            subparser.add_argument(
                "--encoding",
                default="UTF-8",
                help="UTF-8, or a one-byte encoding such as cp1252",
            )
        return subparser

    def add_field_option(subparser: argparse.ArgumentParser, help_text: str) -> None:
        subparser.add_argument(
            "--field",
            type=_parse_field_position,
            action="append",
            default=[],
            metavar="NAME=POSITION",
            help=help_text,
        )

    run_parser = add_command(
        "run",
        _run,
        "exports",
        "make a month's master and nine reports from export files",
    )
    run_parser.add_argument("--month", type=int, choices=ALL_MONTHS, required=True)
    run_parser.add_argument(
        "--csv",
        metavar="FOLDER",
        help="also write each output there as CSV, for spreadsheets",
    )

    publish_parser = add_command(
        "publish",
        _publish,
        "data_dir",
        "make the masters and reports of several months",
    )
    publish_parser.add_argument(
        "--months", type=int, choices=ALL_MONTHS, nargs="+", default=ALL_MONTHS
    )

    report_parser = add_command(
        "report",
        _report,
        "source",
        "make one report: a contract's, or a threshold for any carrier",
    )
    report_parser.add_argument("--month", type=int, choices=ALL_MONTHS, required=True)
    target_group = report_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--contract", type=str.upper, choices=_CONTRACT_REPORTS)
    target_group.add_argument("--carrier")
    report_parser.add_argument("--kind", choices=REPORT_KINDS, default="delay")
    report_parser.add_argument("--minutes", type=int)
    report_parser.add_argument(
        "--name", help="by default the contract's usual one, or like Delays_CZ_120"
    )
    add_field_option(report_parser, "a further export field to show in the EY report")

    add_command(
        "load",
        _load,
        "exports",
        "add the new export files to the table movements in a data folder",
    )
    extract_parser = add_command(
        "extract", _extract, "exports", "store fields of export files in schedule order"
    )
    add_field_option(extract_parser, "a field to pick; by default those of a movement")

    ingest_parser = add_command(
        "ingest",
        _ingest,
        "exports",
        "take in the export files that are new in a folder",
    )
    ingest_parser.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )

    job_parser = add_command(
        "job", _job, "data_dir", "run one of the jobs that the command 'jobs' lists"
    )
    job_parser.add_argument("name", choices=jobs(), metavar="name")
    job_parser.add_argument("--month", type=int, choices=ALL_MONTHS)

    subparsers.add_parser("jobs", help="list the jobs and what each is for")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("offblock").setLevel(logging.INFO)
    args.action(get_or_create_session(args.master), args)
