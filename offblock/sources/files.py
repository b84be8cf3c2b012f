"""Helpers to list and read directories and to read and write small text files on any Spark-supported file system."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_relative_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """List paths matching a glob pattern, relative to `base_dir`. A missing directory returns an empty list."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(base_dir)}/{pattern}")
    depth = pattern.count("/") + 1
    matched_paths = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matched_paths)


def read_partitions(
    spark: SparkSession,
    base_path: str,
    partition_dirs: Iterable[str],
    schema: StructType,
) -> DataFrame:
    """Read the given ``column=value`` partitions of a Parquet table, or return an empty DataFrame if none are given."""
    patterns = [escape_glob(partition_dir) for partition_dir in partition_dirs]
    if not patterns:
        return (
            spark.range(0)
            .select(
                *[
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in schema
                ]
            )
            .limit(0)
        )
    return spark.read.schema(schema).option("basePath", base_path).parquet(*patterns)


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Compute a fingerprint that changes when a file under the path is added, removed or modified.

    Only file paths, sizes and modification times are hashed; contents are not read.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count}:{digest}"
