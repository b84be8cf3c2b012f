"""Input table schemas and readers. Each table is a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Zero-based position of each movement field in an export file line.
FIELD_POSITIONS = {
    "id": 26,
    "ad": 10,
    "transport": 14,
    "flt_type": 12,
    "reg": 27,
    "model": 16,
    "mtow": 62,
    "seats": 7,
    "stand": 8,
    "iata": 2,
    "flt_n": 3,
    "origin": 1,
    "dest": 28,
    "std_1": 41,
    "std_2": 30,
    "dly_1": 19,
    "dly_1_t": 23,
    "dly_2": 20,
    "dly_2_t": 24,
    "atd": 63,
    "atot": 42,
}
FIELDS = tuple(FIELD_POSITIONS)

_TEXT_FIELDS = ", ".join(f"{name} string" for name in FIELDS)

SCHEMAS = {
    "movements": f"src_order bigint, {_TEXT_FIELDS}",
    "movement_feed": (
        f"msg_id bigint, msg_type string, sent_at timestamp_ntz, received_at timestamp_ntz, {_TEXT_FIELDS}"
    ),
    "export_lines": "export_id bigint, line_no bigint, raw_line string",
    "handling_invoices": (
        "invoice_line_id bigint, id string, iata string, billed_on date, "
        "base_fee decimal(12,2), surcharge_fee decimal(12,2)"
    ),
    "report_presets": "preset_id bigint, iata string, report_kind string, min_minutes int",
    "contract_tiers": (
        "tier_id bigint, iata string, metric string, above_minutes int, pct int, "
        "valid_from date, valid_to date"
    ),
    "delay_codes": "code bigint, cause_group string, caption string",
}

# Approximate input bytes per micro-batch when a stream processes a backlog.
BYTES_PER_BATCH = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(*schema.names)
    )


def read_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded arrivals and departures as raw strings."""
    return read_table(spark, data_dir, "movements")


def create_file_stream_reader(
    spark: SparkSession, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamReader:
    """Create a file stream reader, overriding Spark's default of skipping files over a week older than the latest."""
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a table using its declared schema, reading existing files first and then new files as they arrive."""
    # The file source accepts a directory or glob, but not a single file. This glob matches a file or a directory.
    pattern = re.sub(r"parquet$", "{parquet}", table_path(data_dir, name))
    return (
        create_file_stream_reader(spark, bytes_per_batch)
        .schema(SCHEMAS[name])
        .parquet(pattern, recursiveFileLookup=True)
    )
