"""Streaming ingestion of export files from a landing directory.

The stream contains unparsed lines, so each micro-batch can validate its file headers while splitting the
data lines into tab-separated string fields.
"""

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from offblock.operators.legs import to_legs
from offblock.sources.exports import export_lines, parse_lines
from offblock.sources.tables import BYTES_PER_BATCH, create_file_stream_reader
from offblock.sources.versioned import AppendTable
from offblock.streaming.job import StreamJob


def stream_exports(
    spark: SparkSession,
    landing_dir: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Stream lines from files arriving under `landing_dir`. Files must be fully written before they appear there."""
    reader = create_file_stream_reader(spark, bytes_per_batch).schema("value string")
    return export_lines(reader.text(landing_dir, recursiveFileLookup=True), encoding)


class ExportIngest(StreamJob):
    """Appends the legs from each new export file to a table, and records rejected files."""

    name = "export_ingest"

    def __init__(self, spark: SparkSession, out: str | None = None):
        super().__init__(spark, out)
        self.legs = AppendTable(
            spark,
            f"{self.folder}/legs",
            "export_id bigint, id string, ad string, carrier string, flt_n string, "
            "std timestamp_ntz, atd timestamp_ntz, dly_real bigint",
        )
        self.refused = AppendTable(
            spark,
            f"{self.folder}/refused",
            "export_id bigint, path string, header_fields int",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def store(self, batch_df: DataFrame, version: int) -> None:
        # A file is never split across micro-batches, so its header is always in the same batch as its data lines.
        exports = parse_lines(batch_df)
        rejected_files = pa.Table.from_pylist(
            list(map(asdict, exports.refused)), to_arrow_schema(self.refused.schema)
        )
        self.refused.append(self.spark.createDataFrame(rejected_files), version)
        self.legs.append(to_legs(exports.rows), version)

    def read(self) -> DataFrame:
        return self.legs.read()
