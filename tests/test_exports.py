"""Tests for loading export files. The ragged and incorrectly quoted lines are synthetic."""

import random
from pathlib import Path

import pytest

from offblock.plans.loading import load_exports, load_movements, load_sorted
from offblock.sources.exports import POSITIONS, count_fields, read_exports
from offblock.sources.tables import FIELDS, read_movements
from tests.builders import (
    departure,
    evaluate_columns,
    export_line,
    make_df,
    header,
    read_parquet_rows,
    values,
    write_export,
)


def collect_in_file_order(exports, *columns):
    return [
        tuple(row)
        for row in exports.rows.orderBy("src_order").select(*columns).collect()
    ]


def test_selects_fields_by_position_and_preserves_raw_values(spark, tmp_path, out):
    leg = departure(iata=" dl", flt_n="0007", stand='12"b\\', seats="N/A")
    path = write_export(
        tmp_path / "march 2024" / "export_7.txt",
        "\t".join(["same"] * 66),
        export_line(leg),
    )
    (row,) = load_exports(spark, path, out).rows.collect()
    assert {name: row[name] for name in FIELDS} == leg | {"seats": None}
    assert row.export_id == 7


def test_preserves_ragged_duplicate_and_quoted_lines(spark, tmp_path):
    lines = [
        "a",
        "a\tb\tc\td",
        "a\tb\tc",
        "a\tb\tc",
        '"a\tb"\t"say ""c"""\t"NA"',
        '""',
        "#a\tb",
        header(3),
    ]
    exports = read_exports(
        spark,
        write_export(tmp_path / "x.tsv", header(3), *lines),
        [2, 0, 1],
        ["z", "x", "y"],
    )
    assert collect_in_file_order(exports, "x", "y", "z") == [
        ("a", None, None),
        *[("a", "b", "c")] * 3,
        ("a\tb", 'say "c"', None),
        (None, None, None),
        ("#a", "b", None),
        ("c0", "c1", "c2"),
    ]


def test_correctly_quoted_text_round_trips(spark, tmp_path):
    rng = random.Random(3)

    def generate_text():
        return "".join(
            rng.choices(
                '""\t\t \\\\,#\'a1è\0\xa0\u2028', k=rng.choice([0, 1, 1, 2, 3, 6])
            )
        )

    def serialize_field(value):
        must_quote = "\t" in value or value.startswith('"')
        return (
            '"' + value.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.3
            else value
        )

    rows = [
        [generate_text() for _ in range(5)]
        + ["ink"]
        + [generate_text() for _ in range(58)]
        for _ in range(500)
    ]
    lines = ["\t".join(map(serialize_field, row)) for row in rows]
    expected = [tuple(row[position] or None for position in POSITIONS) for row in rows]

    exports = read_exports(spark, write_export(tmp_path / "x.tsv", header(), *lines))
    assert collect_in_file_order(exports, *FIELDS) == expected
    lines_df = make_df(spark, [(line,) for line in lines], "line string")
    assert set(
        values(lines_df.select(count_fields("line").alias("fields")), "fields")
    ) == {64}


def test_unclosed_quote_does_not_consume_next_line(spark, tmp_path):
    path = write_export(tmp_path / "x.tsv", header(2), 'a\t"open', "b\tshut")
    assert collect_in_file_order(read_exports(spark, path, [0], ["x"]), "x") == [
        ("a",),
        ("b",),
    ]


@pytest.mark.parametrize("blank", ["", " \t ", "\xa0", "\t\t\t "])
def test_skips_blank_lines_before_and_after_header(spark, tmp_path, blank):
    path = write_export(
        tmp_path / "x.tsv", blank, header(4), blank, "a\tb", "\xa0\t\tc", blank
    )
    assert collect_in_file_order(
        read_exports(spark, path, [0, 1], ["x", "y"]), "x", "y"
    ) == [("a", "b"), ("\xa0", None)]


def test_rejects_and_reports_files_with_too_few_columns(spark, tmp_path):
    write_export(tmp_path / "1.tsv", header(), export_line(departure("kept")))
    write_export(tmp_path / "2.tsv", header(63), export_line(departure("refused")))
    write_export(tmp_path / "3.tsv", header())
    write_export(tmp_path / "4.tsv")
    exports = read_exports(spark, str(tmp_path))
    assert values(exports.rows, "id") == ["kept"]
    assert [(file.path[-5:], file.missing_positions) for file in exports.refused] == [
        ("2.tsv", (63,))
    ]
    assert values(read_exports(spark, str(tmp_path), [26], ["id"]).rows, "id") == [
        "kept",
        "refused",
    ]
    with pytest.raises(IndexError, match=r"2\.tsv.*\[63\]"):
        read_exports(spark, str(tmp_path), strict=True)


def test_rejects_invalid_field_selection_before_reading(spark):
    with pytest.raises(IndexError, match="-1"):
        read_exports(spark, "nowhere", [0, -1], ["a", "b"])
    with pytest.raises(ValueError, match="1 names"):
        read_exports(spark, "nowhere", [0, 1], ["a"])


def test_reads_latin_1_with_crlf_line_endings(spark, tmp_path):
    path = write_export(tmp_path / "x.tsv", "c0\r", "città\r", encoding="latin-1")
    assert values(
        read_exports(spark, path, [0], ["x"], encoding="ISO-8859-1").rows, "x"
    ) == ["città"]


def test_preserves_row_order_across_files_and_splits(large_scale, tmp_path):
    session = large_scale.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    for export_id, start in ((9, 0), (10, 1000)):
        write_export(
            tmp_path / f"export_id={export_id}" / "part-0.txt",
            "n",
            *map(str, range(start, start + 1000)),
        )
    exports = read_exports(session, str(tmp_path), [0], ["n"])
    assert collect_in_file_order(exports, "n") == [
        (str(number),) for number in range(2000)
    ]


def test_field_count_respects_quotes(spark):
    cases = {
        "a": 1,
        "a\t\t": 3,
        '"a\tb"\tc': 2,
        'a"\tb"\tc': 3,
        '"a""\t""b"\tc': 2,
        '"' + 'x""' * 9000 + '"\t': 2,
    }
    assert evaluate_columns(
        spark, [(case,) for case in cases], "line string", count_fields("line")
    ) == list(cases.values())


def test_very_wide_and_control_character_lines_parse_as_one_row_each(spark, tmp_path):
    lines = ["wide" + "\tx" * 21_000, '"quoted\twide"' + '\t"x"' * 21_000, "\x1a"]
    exports = read_exports(
        spark, write_export(tmp_path / "x.tsv", header(2), *lines), [0, 1], ["x", "y"]
    )
    assert collect_in_file_order(exports, "x", "y") == [
        ("wide", "x"),
        ("quoted\twide", "x"),
        ("\x1a", None),
    ]


def test_rejects_declared_and_undeclared_utf_16(spark, tmp_path):
    path = write_export(
        tmp_path / "x.tsv", header(), export_line(departure()), encoding="utf-16"
    )
    with pytest.raises(ValueError, match="UTF-16"):
        read_exports(spark, path, encoding="UTF-16")
    exports = read_exports(spark, path)
    assert exports.rows.isEmpty() and "UTF-16" in str(*exports.refused)


@pytest.mark.parametrize(
    ("names", "order"),
    [
        (["std_1", "std_2"], "cbad"),
        (["std", "clock"], "bcad"),
        (["std_1", "clock"], "abcd"),
    ],
)
def test_load_sorted_orders_by_selected_schedule_fields(
    spark, tmp_path, out, names, order
):
    lines = [
        "a\t1/4/24\t06:00",
        "b\t31.03.2024\t23:00",
        "c\t2024-3-31\t9:00",
        "d\tnever",
    ]
    load_sorted(
        spark,
        write_export(tmp_path / "x.tsv", header(3), *lines),
        out,
        [0, 1, 2],
        ["id", *names],
    )
    stored_rows = read_parquet_rows(Path(out, "sorted_exports"))
    assert [(row["seq_no"], row["id"]) for row in stored_rows] == list(
        enumerate(order, start=1)
    )
    assert isinstance(stored_rows[0].get("std"), str) == ("std" in names)


def test_load_movements_is_idempotent_and_preserves_existing_rows(spark, tmp_path, out):
    input_dir = tmp_path / "inbox"
    line = export_line(departure())
    write_export(input_dir / "9.tsv", header(), line, "", line)
    initial_rows = sorted(load_movements(spark, str(input_dir), out).rows.collect())

    write_export(input_dir / "10.tsv", header(), line)
    # Deliberately corrupt input: the file has a .gz extension but is not gzip-compressed.
    write_export(tmp_path / "broken" / "11.tsv.gz", header(), line)
    with pytest.raises(Exception, match="11.tsv.gz"):
        load_movements(spark, str(tmp_path / "broken"), out)
    for _ in range(2):
        rows = sorted(load_movements(spark, str(input_dir), out).rows.collect())
        assert rows[:2] == initial_rows and [
            (row.export_id, row.row_no) for row in rows
        ] == [(9, 1), (9, 2), (10, 1)]
    assert read_movements(spark, out).columns == ["src_order", *FIELDS]
    assert len(set(values(read_movements(spark, out), "src_order"))) == 3
