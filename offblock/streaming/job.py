"""Shared streaming job logic: query startup, checkpoint recovery and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offblock.sources.workspace import checkpoint_to_shared_dir, resolve_output_dir


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires ``update`` output mode.

    Partial aggregation removes duplicates within each task before the single shuffle and state store, so a heavily
    duplicated row does not cause skew. A row is new if its minimum and maximum batch timestamps are equal.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


class StreamJob(ABC):
    """Base class for a streaming query and the tables it maintains under ``<out>/<name>``.

    A job created with the same `out` resumes from the previous checkpoint. Spark replays the
    in-flight micro-batch, and writes are idempotent because tables skip batches already committed.
    """

    name: str
    # Stateful jobs use "update".
    output_mode = "append"

    def __init__(self, spark: SparkSession, out: str | None = None):
        self.spark = spark
        self.folder = f"{resolve_output_dir(spark, out, 'streams')}/{self.name}"

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch: DataFrame, version: int) -> None:
        """Write one transformed micro-batch as the given version of the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as ``"1 minute"``, or with ``availableNow`` if none is given."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return writer.foreachBatch(self._on_batch).start(
            checkpointLocation=f"{self.folder}/_checkpoint"
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process the input that has arrived since the last run, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def _on_batch(self, batch: DataFrame, version: int) -> None:
        # Fully evaluating a batch commits its state. Checkpoint it so this happens once, however often it is read.
        self.store(
            checkpoint_to_shared_dir(batch) if self.output_mode == "update" else batch,
            version,
        )
