"""Ingest export files into an ad hoc extract of selected fields or the ``movements`` table that all jobs read."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from offblock.functions.times import parse_time, scheduled_time
from offblock.operators.sequences import with_global_row_number
from offblock.sources import files
from offblock.sources.exports import (
    LINEAGE_COLUMNS,
    POSITIONS,
    ParsedExports,
    read_exports,
)
from offblock.sources.sinks import store, write_partitions
from offblock.sources.tables import FIELDS, SCHEMAS, table_path

_LOAD_NO_COLUMN = "load_no"
_LOADED_MOVEMENTS_SCHEMA = f"{SCHEMAS['movements']}, export_id bigint, export_file string, row_no bigint, {_LOAD_NO_COLUMN} int"


def load_exports(
    spark: SparkSession, exports_path: str, out: str, **read_options
) -> ParsedExports:
    """Load export files into the table ``<out>/loaded_exports`` and report any rejected files.

    `read_options` is passed to `read_exports`; by default the movement fields are loaded.
    """
    parsed = read_exports(spark, exports_path, **read_options)
    return ParsedExports(store(parsed.rows, f"{out}/loaded_exports"), parsed.refused)


def load_sorted(
    spark: SparkSession,
    exports_path: str,
    out: str,
    positions: Sequence[int] = POSITIONS,
    column_names: Sequence[str] | None = None,
    encoding: str = "UTF-8",
) -> ParsedExports:
    """Write the selected fields to ``<out>/sorted_exports``, ordered by ``seq_no`` across files.

    Rows are sorted by scheduled time, nulls last, then by source order. If ``std`` is selected, it supplies the
    scheduled time and remains a string. Otherwise ``std`` is derived from ``std_1`` and ``std_2`` if both are
    selected. Without a scheduled time, rows are written in source order.
    """
    parsed = read_exports(spark, exports_path, positions, column_names, encoding)
    df, sort_keys = parsed.rows, []
    if "std" in df.columns:
        sort_keys = [parse_time("std").asc_nulls_last()]
    elif {"std_1", "std_2"} <= set(df.columns):
        df = df.withColumn("std", scheduled_time("std_1", "std_2"))
        sort_keys = [F.asc_nulls_last("std")]
    sorted_df = with_global_row_number(df, [*sort_keys, F.asc("src_order")], "seq_no")
    return ParsedExports(store(sorted_df, f"{out}/sorted_exports"), parsed.refused)


def load_movements(
    spark: SparkSession, exports_path: str, data_dir: str, encoding: str = "UTF-8"
) -> ParsedExports:
    """Incrementally load new export files into the ``movements`` table in `data_dir` and return the full table.

    The table is append-only, and new rows get a higher ``src_order`` than all existing rows. Each load is a
    separate partition that becomes visible only when complete, so a failed load leaves the table unchanged.
    """
    path = table_path(data_dir, "movements")
    files.ensure_directory(spark, path)
    reader = spark.read.schema(_LOADED_MOVEMENTS_SCHEMA)
    # Safe to collect: one row per export file, no larger than the file listing Spark uses to plan the export scan.
    ingested_files = (
        reader.parquet(path)
        .groupBy("export_file")
        .agg(
            F.max("src_order").alias("last"),
            F.max(_LOAD_NO_COLUMN).alias(_LOAD_NO_COLUMN),
        )
    )
    ingested_files = ingested_files.toArrow().to_pydict()
    if None in ingested_files[_LOAD_NO_COLUMN]:
        raise ValueError(f"{path} holds rows that were not loaded from exports")

    parsed = read_exports(
        spark, exports_path, encoding=encoding, skip=ingested_files["export_file"]
    )
    max_src_order, max_load_no = (
        max(ingested_files[name], default=0) for name in ("last", _LOAD_NO_COLUMN)
    )
    sequence_columns = {
        "src_order": F.col("src_order") + max_src_order,
        _LOAD_NO_COLUMN: F.lit(max_load_no + 1),
    }
    write_partitions(parsed.rows.withColumns(sequence_columns), path, [_LOAD_NO_COLUMN])
    return ParsedExports(
        reader.parquet(path).select(*LINEAGE_COLUMNS, *FIELDS), parsed.refused
    )
