"""Collect input and shuffle metrics from the Spark event log, including checkpoint and write stages."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Stage(NamedTuple):
    operators: str
    rows_read: int
    rows_shuffled: int
    memory_bytes: int


def _parse_stage(info: dict) -> Stage:
    metrics = {
        entry["Name"].removeprefix("internal.metrics."): entry["Value"]
        for entry in info["Accumulables"]
    }
    operators = " ".join(rdd.get("Scope", "") for rdd in info["RDD Info"])
    metric_names = (
        "input.recordsRead",
        "shuffle.write.recordsWritten",
        "peakExecutionMemory",
    )
    return Stage(operators, *[metrics.get(name, 0) for name in metric_names])


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[Stage]]:
    """Yield a list that is populated on exit with the stages completed inside the block."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    stages = []
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(0, 2)
        yield stages
        listener_bus.waitUntilEmpty()
        completed = (
            line
            for line in log_file
            if line.startswith(b'{"Event":"SparkListenerStageCompleted"')
        )
        stages += [_parse_stage(json.loads(line)["Stage Info"]) for line in completed]
