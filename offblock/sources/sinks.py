"""Table writers that overwrite existing data and return a DataFrame over the stored result."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from offblock.sources import files

# Timestamp and date display formats for reports opened in a spreadsheet.
TIME_FORMAT = "dd-MM-yyyy HH:mm"
DATE_FORMAT = "dd-MM-yyyy"

# Escape quotes by doubling them, as spreadsheets expect, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def _stored(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def store(df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Write a Parquet table without repartitioning, optionally partitioned on disk by `split_by`."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=split_by
    )
    return _stored(df, path)


def store_with_concurrent_writers(
    df: DataFrame, path: str, split_by: str, folders: int
) -> DataFrame:
    """Like `store`, for a small partition count (`folders`). Tasks keep one file open per partition to avoid a sort."""
    conf = df.sparkSession.conf
    previous_limit = conf.get(_MAX_CONCURRENT_WRITERS_KEY)
    # Spark falls back to sorting as soon as the limit is reached.
    conf.set(_MAX_CONCURRENT_WRITERS_KEY, max(int(previous_limit), folders + 1))
    try:
        return store(df, path, split_by)
    finally:
        conf.set(_MAX_CONCURRENT_WRITERS_KEY, previous_limit)


def store_partitioned(df: DataFrame, path: str, split_by: str) -> DataFrame:
    """Write a partitioned table, rebalanced for file size: small partitions are coalesced and large ones are split."""
    return store(df.hint("rebalance", split_by), path, split_by)


def write_partitions(df: DataFrame, path: str, split_by: Sequence[str]) -> None:
    """Write using dynamic partition overwrite. Partitions are committed only after all tasks have succeeded."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=list(split_by)
    )


def overwrite_partitions(
    df: DataFrame, path: str, split_by: Sequence[str], folders: Iterable[str]
) -> None:
    """Overwrite the partition directories in `folders` with `df`, leaving other partitions unchanged.

    Dynamic overwrite skips partitions that receive no rows, so any with stale data are then rewritten as empty tables.
    """

    def list_data_files(partition_dir: str) -> list[str]:
        return files.glob_relative_paths(df.sparkSession, partition_dir, "part-*")

    files_by_partition = {
        partition_dir: list_data_files(partition_dir) for partition_dir in folders
    }
    write_partitions(df, path, split_by)
    for partition_dir, previous_files in files_by_partition.items():
        if previous_files and list_data_files(partition_dir) == previous_files:
            df.drop(*split_by).limit(0).write.parquet(partition_dir, mode="overwrite")


def replace_partitions_by_value(
    df: DataFrame, path: str, split_by: str, values: Iterable[date | int]
) -> DataFrame:
    """Overwrite the partitions for `values` in a table written by `store_partitioned`, and return the full table."""
    partition_dirs = [f"{path}/{split_by}={value}" for value in values]
    overwrite_partitions(
        df.hint("rebalance", split_by), path, [split_by], partition_dirs
    )
    return _stored(df, path)


def store_delimited(
    df: DataFrame,
    path: str,
    separator: str = ",",
    time_format: str = TIME_FORMAT,
    date_format: str = DATE_FORMAT,
) -> DataFrame:
    """Write delimited UTF-8 files with headers, and read them back with all columns as strings.

    Any sort order is preserved when the files are read in name order. Nothing is written if `df` is empty.
    """
    if df.isEmpty():
        return df.select(*[df[name].cast("string") for name in df.columns]).limit(0)
    options = _CSV_OPTIONS | {"sep": separator}
    writer = df.write.options(
        **options, emptyValue="", timestampNTZFormat=time_format, dateFormat=date_format
    )
    writer.csv(path, mode="overwrite")
    string_schema = StructType([StructField(name, StringType()) for name in df.columns])
    return (
        df.sparkSession.read.schema(string_schema)
        .options(**options, multiLine=True)
        .csv(path)
    )
