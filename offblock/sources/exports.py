"""Reader for tab-separated export files that selects fields by position.

The first non-blank line of a file is its header. Header names are ignored, but a header with too few
fields indicates a different layout, so the whole file is rejected. Short lines are padded with nulls
and any extra fields are ignored, so no data line is dropped or shifted.

Batch and streaming jobs share this reader. It scans the text once; all downstream steps read Parquet.
"""

import codecs
import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offblock.functions.columns import ColumnOrName, as_column
from offblock.functions.text import is_blank, present
from offblock.operators.skew import Lookup
from offblock.sources.sinks import store
from offblock.sources.tables import FIELD_POSITIONS, FIELDS
from offblock.sources.workspace import new_scratch_dir

logger = logging.getLogger(__name__)

POSITIONS = tuple(FIELD_POSITIONS.values())
REQUIRED_FIELDS = max(POSITIONS) + 1
# Columns that identify the source of each row; see `ParsedExports`.
LINEAGE_COLUMNS = ("src_order", "export_id", "export_file", "row_no")
_FIELD_BY_POSITION = dict(zip(POSITIONS, FIELDS))

# A quoted field extends to its closing quote, may contain tabs, and escapes a literal quote as "".
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
# The export ID comes from a directory such as `export_id=7`, falling back to the last number in the file name.
_FOLDER_EXPORT_ID_PATTERN = r".*/export_id=(-?\d+)/"
_FILENAME_EXPORT_ID_PATTERN = r"(\d+)[^/\d]*$"
_UTF16_BOMS = (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)


@dataclass(frozen=True)
class RejectedFile:
    """A file whose header is missing some requested positions. UTF-16 files are treated as having no fields."""

    path: str
    export_id: int | None
    header_fields: int
    missing_positions: tuple[int, ...]

    def __str__(self) -> str:
        if not self.header_fields:
            return f"{self.path} is in UTF-16; convert it to UTF-8"
        return f"{self.path} has {self.header_fields} header fields, so none at {list(self.missing_positions)}"


@dataclass(frozen=True)
class ParsedExports:
    """Parsed rows from the accepted files, along with the list of rejected files.

    In `rows`, lineage columns precede the requested fields: ``src_order``, which increases by export and then
    line; the file's ``export_id`` and its key ``export_file``; and ``row_no``, the data row number in the file.
    """

    rows: DataFrame
    refused: list[RejectedFile]


def count_fields(line: ColumnOrName) -> Column:
    """Count the fields in a line. Tabs inside quoted fields are not treated as delimiters."""
    line = as_column(line)
    unquoted = F.when(
        line.contains('"'),
        F.regexp_replace(line, rf"(?<![^\t]){_QUOTED_FIELD_PATTERN}", ""),
    ).otherwise(line)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit("\t"))) + 1
    )


def split_fields(line: Column, num_fields: int) -> Column:
    """Split a line into an array that starts with its first `num_fields` fields, unquoted."""

    def unquote_field(field: Column) -> Column:
        content = F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
        return F.when(
            field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit("\t"), line),
        F.lit(rf"\t((?:{_QUOTED_FIELD_PATTERN})?[^\t]*+)"),
        1,
    )
    unquoted_fields = F.transform(F.slice(raw_fields, 1, num_fields), unquote_field)
    return F.when(line.contains('"'), unquoted_fields).otherwise(
        F.split(line, "\t", num_fields + 1)
    )


def _decode_line(raw_line: Column, encoding: str) -> Column:
    """Decode a line. Lines are split on single bytes, so only UTF-8 and single-byte ASCII supersets are supported."""
    if codecs.lookup(encoding).name in ("utf-8", "utf-8-sig"):
        return F.make_valid_utf8(raw_line)
    latin1_chars, codec_chars = (
        bytes(range(256)).decode(codec, errors="replace")
        for codec in ("latin-1", encoding)
    )
    if len(codec_chars) != len(latin1_chars) or codec_chars[:128] != latin1_chars[:128]:
        raise ValueError(f"exports in {encoding} cannot be read; convert them to UTF-8")
    return F.translate(
        F.decode(raw_line.cast("binary"), "ISO-8859-1"),
        latin1_chars[128:],
        codec_chars[128:],
    )


def _extract_export_id(path: str) -> Column:
    sanitized_path = F.regexp_replace(path, r"%[0-9A-F]{2}", "_")
    matches = (
        F.regexp_extract(sanitized_path, pattern, 1)
        for pattern in (_FOLDER_EXPORT_ID_PATTERN, _FILENAME_EXPORT_ID_PATTERN)
    )
    return F.coalesce(*[digits.try_cast("long") for digits in matches])


def _export_file_key(path: str) -> Column:
    """Build a location-independent key from the export ID and file name, or use the full path if there is no ID."""
    return F.coalesce(
        F.concat(
            _extract_export_id(path).cast("string"),
            F.lit("/"),
            F.substring_index(path, "/", -1),
        ),
        path,
    )


def export_lines(text_df: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Return the non-blank lines of a text source with their file ``path`` and ``block`` start offset."""
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.substring(F.col("value").cast("binary"), 1, 2)
        .isin(*_UTF16_BOMS)
        .alias("utf16"),
        _decode_line(F.col("value"), encoding).alias("line"),
    )
    return lines_df.filter(~is_blank("line"))


def _compute_block_offsets(parsed_df: DataFrame) -> DataFrame:
    """For each block, compute its file's header field count and the offsets that convert ``serial`` to row numbers.

    There is one row per input split, so the window input is no larger than the listing Spark uses to plan a scan.
    """
    blocks_df = parsed_df.groupBy("path", "block").agg(
        F.count("*").alias("lines"),
        F.min("serial").alias("first"),
        F.min_by("width", "serial").alias("width"),
    )
    file_window = Window.partitionBy("path").orderBy("block")
    global_window = Window.orderBy("export_id", "path", "block")
    end_serial = F.col("lines") + F.col("first")
    return blocks_df.withColumn("export_id", _extract_export_id("path")).select(
        *["path", "block", "export_id"],
        _export_file_key("path").alias("export_file"),
        F.first("width").over(file_window).alias("header_fields"),
        (F.sum("lines").over(file_window) - end_serial).alias("row_no"),
        (F.sum("lines").over(global_window) - end_serial).alias("src_order"),
    )


def parse_lines(
    lines_df: DataFrame,
    positions: Sequence[int] = POSITIONS,
    names: Sequence[str] = FIELDS,
) -> ParsedExports:
    """Parse the `export_lines` output for complete files in one pass, validate headers, and number the data rows."""
    num_fields = max(positions, default=0) + 1
    # A nondeterministic column in this projection stops Spark from re-evaluating the split for each field.
    split_df = lines_df.select(
        *["path", "block"],
        F.monotonically_increasing_id().alias("serial"),
        F.when(F.col("utf16"), 0).otherwise(count_fields("line")).alias("width"),
        split_fields(F.col("line"), num_fields).alias("fields"),
    )
    selected_df = split_df.withColumns(
        {f"c{position}": F.get("fields", position) for position in positions}
    ).drop("fields")
    parsed_df = store(
        selected_df, new_scratch_dir(lines_df.sparkSession, "parsed-exports")
    )
    block_lookup = Lookup(
        _compute_block_offsets(parsed_df),
        on=["path", "block"],
        narrowest=F.min("header_fields"),
    )

    rejected_files = []
    min_header_fields = block_lookup.measured["narrowest"]
    if min_header_fields is not None and min_header_fields < num_fields:
        rejected_df = block_lookup.table.filter(
            F.col("header_fields") < num_fields
        ).select("path", "export_id", "header_fields")
        for row in sorted(rejected_df.distinct().collect()):
            rejected_files.append(
                RejectedFile(
                    *row, tuple(pos for pos in positions if pos >= row.header_fields)
                )
            )
            logger.warning("refused: %s", rejected_files[-1])

    row_number_cols = {
        name: F.col(name) + F.col("serial") for name in ("row_no", "src_order")
    }
    numbered_df = block_lookup.join(parsed_df, spread_by="serial").withColumns(
        row_number_cols
    )
    data_df = numbered_df.filter(
        (F.col("header_fields") >= num_fields) & (F.col("row_no") > 0)
    )
    field_cols = [
        present(f"c{position}").alias(name) for position, name in zip(positions, names)
    ]
    return ParsedExports(data_df.select(*LINEAGE_COLUMNS, *field_cols), rejected_files)


def _validate_selection(positions: Sequence[int], names: Sequence[str]) -> None:
    if negative_positions := [position for position in positions if position < 0]:
        raise IndexError(f"positions count from 0, got {negative_positions}")
    if len(names) != len(positions):
        raise ValueError(
            f"{len(names)} names were given for {len(positions)} positions"
        )
    if len({name.lower() for name in (*LINEAGE_COLUMNS, *names)}) < len(
        LINEAGE_COLUMNS
    ) + len(names):
        raise ValueError(
            f"the names must differ from each other and from {LINEAGE_COLUMNS}, got {list(names)}"
        )


def read_exports(
    spark: SparkSession,
    path: str,
    positions: Sequence[int] = POSITIONS,
    names: Sequence[str] | None = None,
    encoding: str = "UTF-8",
    strict: bool = False,
    skip: Collection[str] = (),
) -> ParsedExports:
    """Read the fields at `positions` from an export file or directory, using `names` as the column names.

    By default, movement fields get their standard names and other fields are named by position, e.g. ``c45``.
    Values remain raw strings, except that missing-value tokens become null. Files whose header lacks a
    position are logged and skipped, or raise `IndexError` if `strict` is set. Files whose ``export_file`` is in
    `skip` are not opened. Large files are split across tasks.
    """
    if names is None:
        names = [
            _FIELD_BY_POSITION.get(position, f"c{position}") for position in positions
        ]
    _validate_selection(positions, names)
    lines_df = export_lines(spark.read.text(path, recursiveFileLookup=True), encoding)
    exports = parse_lines(
        lines_df.filter(~_export_file_key("path").isin(list(skip))), positions, names
    )
    if exports.refused and strict:
        raise IndexError("; ".join(map(str, exports.refused)))
    return exports
