"""Tests for the command-line interface."""

import csv
from pathlib import Path

import pytest

from offblock.cli import main
from tests.builders import (
    NOON,
    arrival,
    departure,
    export_line,
    header,
    minutes,
    published,
    read_parquet_rows,
    write_export,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def exports(tmp_path):
    """Write an export with three rotations per reported carrier, latest first, and another with too few columns."""
    legs = [
        make_leg(
            f"{carrier}{day}", iata=carrier, at=NOON - minutes(1440 * day), late=200
        )
        for carrier in ("DL", "EY", "UA", "IZ", "3U", "CZ", "MU", "AR", "CI")
        for day in range(3)
        for make_leg in (arrival, departure)
    ]
    write_export(
        tmp_path / "in" / "1.txt", header(), *(f"XXX{export_line(leg)}" for leg in legs)
    )
    write_export(tmp_path / "in" / "2.txt", header(3))
    return str(tmp_path / "in")


def test_run_writes_all_ten_outputs_as_sorted_csv_and_lists_rejected_files(
    exports, tmp_path, out, capsys
):
    main(
        ["run", exports, "--month", "3", "--out", out, "--csv", str(tmp_path / "text")]
    )
    stdout = capsys.readouterr().out
    outputs = published(out)
    assert "2.txt has 3 header fields" in stdout
    assert len(outputs) == len(list(tmp_path.glob("text/*/*"))) == 10
    for name, output_dir in outputs.items():
        part_files = sorted(tmp_path.glob(f"text/*/{name}_03/*.csv"))
        rows = [
            row
            for part_file in part_files
            for row in csv.DictReader(part_file.read_text().splitlines())
        ]
        sort_keys = [(row.get("ad") == "A", row["std"]) for row in rows]
        assert str(output_dir) in stdout and len(rows) == len(
            read_parquet_rows(output_dir)
        )
        assert sort_keys == sorted(sort_keys) and sort_keys[-1][1] == "10-03-2024 12:00"


def test_reports_and_jobs_read_loaded_tables(exports, tmp_path, out):
    tables_dir = str(tmp_path / "tables")
    main(["load", exports, "--out", tables_dir])
    main(
        [
            "report",
            tables_dir,
            "--month",
            "3",
            "--carrier",
            "CZ",
            "--minutes",
            "120",
            "--out",
            out,
        ]
    )
    main(["job", tables_dir, "surcharge_ledger", "--out", out])
    assert [
        row["flagged"] for row in read_parquet_rows(published(out)["Delays_CZ_120"])
    ] == [True] * 3
    surcharges = {
        (row["carrier"], row["pct_out"])
        for row in read_parquet_rows(Path(out, "results", "surcharge_ledger"))
    }
    assert surcharges == {("DL", 30), ("UA", 50), ("IZ", 45)}


def test_report_from_raw_exports_preserves_extra_fields(exports, out):
    main(
        [
            "report",
            exports,
            "--month",
            "3",
            "--contract",
            "ey",
            "--field",
            "station=0",
            "--out",
            out,
        ]
    )
    (output_dir,) = published(out).values()
    assert [list(row.items())[-2:] for row in read_parquet_rows(output_dir)] == [
        [("station", "XXX"), ("flagged", True)]
    ] * 3


def test_report_uses_the_default_name(awkward_dir, out):
    main(
        [
            "report",
            awkward_dir,
            "--month",
            "3",
            "--kind",
            "early",
            "--carrier",
            "ua",
            "--minutes",
            "45",
            "--out",
            out,
        ]
    )
    assert read_parquet_rows(published(out)["Early_UA_45"])


def test_listed_job_can_be_run_by_name(awkward_dir, out, capsys):
    main(["jobs"])
    assert "field_profile" in capsys.readouterr().out
    main(["job", awkward_dir, "field_profile", "--out", out])
    assert len(read_parquet_rows(Path(out, "results", "field_profile"))) == 21


@pytest.mark.parametrize(
    "arguments",
    [["run", "in", "--month", "13"], ["job", "in", "field_profile", "--month", "3"]],
)
def test_rejects_invalid_or_unsupported_month_argument(arguments, out):
    with pytest.raises(SystemExit):
        main([*arguments, "--out", out])
