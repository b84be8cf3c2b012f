"""Tests for the monthly run's output files, including reruns and failure recovery."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from offblock.functions.tariffs import DL_DAYTIME
from offblock.plans.monthly import (
    carrier_delays,
    carrier_early_arrivals,
    dl_surcharges,
    monthly_movements,
    monthly_suite,
    report_sink,
    report_text_export,
    run_month,
)
from offblock.plans.presets import preset_report_folders
from offblock.plans.publishing import inventory, publish
from offblock.plans.reports import LATE_DEPARTURES, DEFAULT_SUITE, daytime_report
from offblock.sources.report_store import OutputGroup, ReportStore
from tests.builders import (
    arrival,
    departure,
    export_line,
    header,
    movements,
    published,
    make_movement_rows,
    read_parquet_rows,
    values,
    write_export,
    write_tables,
)

LEGS = [
    leg(carrier, iata=carrier, late=200)
    for carrier in ("DL", "EY", "IZ", "CZ")
    for leg in (arrival, departure)
]


def write_legs_export(directory, *legs):
    return write_export(
        directory / "exports" / "1.tsv", header(), *map(export_line, legs)
    )


def list_data_files(directory):
    return sorted(Path(directory).rglob("part-*"))


def make_failing_suite(name):
    def failing_findings():
        return {
            "surcharge": F.lit(""),
            "flagged": F.raise_error("made-up failure").cast("boolean"),
        }

    return [
        replace(report, findings=failing_findings) if report.name == name else report
        for report in DEFAULT_SUITE
    ]


def test_run_pairs_legs_across_files_and_skips_empty_outputs(spark, tmp_path, out):
    write_export(
        tmp_path / "exports" / "9.tsv",
        header(),
        export_line(arrival()),
        export_line(departure()),
    )
    write_export(
        tmp_path / "exports" / "10.tsv", header(), export_line(departure(late=200))
    )
    write_export(
        tmp_path / "exports" / "11.tsv", header(63), export_line(departure(iata="EY"))
    )
    result = run_month(spark, str(tmp_path / "exports"), 3, out)

    written_df = result.outputs.filter("written")
    assert result.outputs.count() == 10
    assert values(written_df, "output_name", "row_count", "flagged_rows") == [
        ("Delays_DELTA", 1, 1),
        ("output", 3, 0),
    ]
    assert [len(read_parquet_rows(path)) for path in values(written_df, "path")] == [
        1,
        3,
    ]
    assert list(published(out)) == ["Delays_DELTA", "output"]
    assert [file.header_fields for file in result.refused] == [63]


def test_empty_month_writes_no_data_files(spark, tmp_path, out):
    assert not any(
        values(
            run_month(spark, write_legs_export(tmp_path, *LEGS), 7, out).outputs,
            "written",
        )
    )
    assert not list_data_files(out)


def test_rerun_removes_stale_rows_and_preserves_other_months(spark, out):
    publish(
        movements(spark, *LEGS, departure(iata="EY", at=datetime(2024, 4, 1))),
        ReportStore(spark, out, [3, 4]),
    )
    april_files = list_data_files(Path(out, "month_no=4"))

    store = ReportStore(spark, out, [3])
    publish(movements(spark, *LEGS[:2]), store)
    assert values(inventory(store).filter("written"), "output_name", "row_count") == [
        ("Delays_DELTA", 1),
        ("output", 2),
    ]
    assert list(published(out)) == ["Delays_DELTA", "output"]
    assert april_files and list_data_files(Path(out, "month_no=4")) == april_files


def test_restart_resumes_failed_run_without_rewriting_completed_outputs(
    spark, tmp_path, out
):
    export_path = write_legs_export(tmp_path, *LEGS)
    with pytest.raises(PySparkException, match="made-up failure"):
        run_month(spark, export_path, 3, out, make_failing_suite("Delays_ARKIA"))
    store = ReportStore(spark, out, [3])
    names = ["output", *[report.name for report in DEFAULT_SUITE]]
    assert not store.folders(names)
    assert [name for _, name in store.newest().folders(names)] == [
        "Delays_DELTA",
        "Delays_ETHIAD",
        "output",
    ]
    assert list(store.notes[3].completed) == names[:4]
    files_before_restart = list_data_files(out)

    restarted_df = run_month(spark, export_path, 3, out).outputs.drop("path")
    expected_df = run_month(
        spark, export_path, 3, str(tmp_path / "other")
    ).outputs.drop("path")
    assert sorted(restarted_df.collect()) == sorted(expected_df.collect())
    assert set(files_before_restart) < set(
        list_data_files(published(out)["output"].parent)
    )


def test_restart_recomputes_outputs_when_input_changes(spark, tmp_path, out):
    with pytest.raises(PySparkException):
        run_month(
            spark,
            write_legs_export(tmp_path, *LEGS),
            3,
            out,
            make_failing_suite("Delays_ETHIAD")[:2],
        )
    outputs_df = run_month(
        spark, write_legs_export(tmp_path, departure()), 3, out, DEFAULT_SUITE[:2]
    ).outputs
    assert values(outputs_df.filter("written"), "output_name", "row_count") == [
        ("output", 1)
    ]


def test_partial_write_failure_preserves_previous_output(spark, out):
    def make_output_group(value_expr):
        df = spark.range(0, 100, 1, 4).selectExpr(
            f"{value_expr} AS n", "3 AS month_no", "'numbers' AS output_name"
        )
        return OutputGroup(df, ["numbers"], ["n"], [F.asc("n")])

    store = ReportStore(spark, out, [3])
    schema = store.replace(make_output_group("id")).select("n").schema
    with pytest.raises(Exception, match="made-up failure"):
        store.replace(
            make_output_group("IF(id < 99, -id, raise_error('made-up failure'))")
        )
    assert sorted(
        values(ReportStore(spark, out, [3]).read(["numbers"], schema), "n")
    ) == list(range(100))


def test_master_is_sorted_across_files(large_scale, awkward_dir, out):
    monthly_movements(large_scale, awkward_dir, out=out)
    master_dir = published(out)["output"]
    keys = [
        (row["ad"] == "A", row["std"] or datetime.max, row["src_order"])
        for row in read_parquet_rows(master_dir)
    ]
    assert len(list_data_files(master_dir)) > 1
    assert keys == sorted(keys)


@pytest.mark.parametrize("job", [dl_surcharges, carrier_early_arrivals, monthly_suite])
def test_each_report_is_sorted_across_files(large_scale, awkward_dir, out, job):
    job(large_scale, awkward_dir, out=out)
    report_names = [name for name in published(out) if name != "output"]
    assert report_names
    for name in report_names:
        sort_column = "sta" if name.startswith("Advance") else "std"
        keys = [
            row[sort_column] or datetime.max
            for row in read_parquet_rows(published(out)[name])
        ]
        assert len(keys) > 10 and keys == sorted(keys)


def test_text_export_writes_headers_and_preserves_sort_order(
    large_scale, awkward_dir, out
):
    df = report_text_export(large_scale, awkward_dir, out=out)
    assert all(
        file.read_text().startswith("id,ad,transport,") for file in list_data_files(out)
    )
    indexed_df = df.select(
        "ad",
        "std",
        "_metadata.file_name",
        F.monotonically_increasing_id().alias("line"),
    )
    keys = [
        (
            row.ad == "A",
            datetime.strptime(row.std, "%d-%m-%Y %H:%M") if row.std else datetime.max,
        )
        for row in sorted(
            indexed_df.collect(), key=lambda row: (row.file_name, row.line)
        )
    ]
    assert keys == sorted(keys)


def test_presets_write_one_directory_per_nonempty_report(spark, awkward_dir, out):
    outputs = preset_report_folders(spark, awkward_dir, out=out, paths=True).collect()
    assert {row.report_name for row in outputs if not row.written} >= {"Early_0Z_5"}
    assert len(published(out)) == sum(row.written for row in outputs)
    assert all(
        len(read_parquet_rows(row.path)) == row.row_count
        for row in outputs
        if row.written
    )


def test_preset_rerun_publishes_only_current_nonempty_reports(spark, tmp_path, out):
    long_code = "É" * 150
    legs = [departure(code, iata=code) for code in ("CZ", "MU", long_code)]
    presets = [(1, "CZ", "delay", 120), (2, long_code, "delay", 5)]
    for name, input_legs, threshold in (("before", legs, 120), ("after", legs[1:], 90)):
        tables = {
            "movements": make_movement_rows(input_legs),
            "report_presets": [*presets, (3, "MU", "delay", threshold)],
        }
        outputs_df = preset_report_folders(
            spark, write_tables(tmp_path / name, **tables), out=out
        )
    assert values(outputs_df, "report_name", "row_count", "written") == [
        ("Delays_CZ_120", 0, False),
        ("Delays_MU_90", 1, True),
        (f"Delays_{long_code}_5", 1, True),
    ]
    assert len(published(out)) == 2 and "Delays_MU_90" in published(out)


def test_restart_recomputes_report_when_tariff_changes(spark, tmp_path, out):
    export_path = write_legs_export(tmp_path, *LEGS)
    with pytest.raises(PySparkException):
        run_month(spark, export_path, 3, out, make_failing_suite("Delays_ETHIAD")[:2])
    run_month(
        spark,
        export_path,
        3,
        out,
        [daytime_report(tariff=replace(DL_DAYTIME, full_percent=40))],
    )
    assert [
        row["surcharge"] for row in read_parquet_rows(published(out)["Delays_DELTA"])
    ] == ["40%"]


def test_equal_thresholds_are_deduplicated_and_distinct_ones_require_unique_names(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, movements=make_movement_rows(LEGS))
    assert (
        carrier_delays(spark, data_dir, thresholds=[("CZ", 120), (" cz", 120)]).count()
        == 1
    )
    with pytest.raises(ValueError, match="name of its own"):
        carrier_delays(
            spark, data_dir, thresholds=[("CZ", 120, "same"), ("CZ", 60, "same")]
        )


def test_report_sink_writes_nothing_for_missing_carrier(spark, awkward_dir, out):
    assert report_sink(
        spark, awkward_dir, report=LATE_DEPARTURES.report("NEW", 60), out=out
    ).isEmpty()
    assert not Path(out).exists()
