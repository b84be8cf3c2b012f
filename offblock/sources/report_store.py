"""Storage layout for published monthly outputs.

Each run writes to a new directory, ``<root>/month_no=<month>/run=<run>``, with one Parquet table
``output_name=<name>`` per non-empty output, so a run never contains an empty or stale report. The manifest
``<root>/_runs/<series>-<month>.json`` points to the last completed run, which is the published one.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from functools import reduce
from operator import or_
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from offblock.functions.columns import null_to_zero
from offblock.sources import files
from offblock.sources.sinks import write_partitions

logger = logging.getLogger(__name__)

MONTH_COLUMN = "month_no"
OUTPUT_COLUMN = "output_name"
_RUN_COLUMN = "run"

_EXPECTED_OUTPUTS_SCHEMA = pa.schema(
    [(MONTH_COLUMN, pa.int32()), (OUTPUT_COLUMN, pa.string()), ("path", pa.string())]
)
# File systems limit names to 255 bytes.
_MAX_NAME_LENGTH = 160


def folder_name(name: str) -> str:
    """Return the name unchanged if it fits in a directory name; otherwise truncate it and append a hash."""
    if len(quote(name, safe="")) <= _MAX_NAME_LENGTH:
        return name
    return f"{name[:10]}-{hashlib.sha256(name.encode()).hexdigest()[:32]}"


def generate_run_id() -> str:
    """Generate a unique run ID that sorts by start time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class OutputGroup:
    """Rows for a group of outputs that share a schema. ``month_no`` and ``output_name`` determine each row's partition."""

    rows: DataFrame
    names: Sequence[str]
    columns: Sequence[Column | str]
    order: Sequence[Column]


@dataclass(frozen=True)
class RunManifest:
    """A month's published run and the progress of its latest run, recorded as a signature per completed output."""

    published: str | None = None
    newest: str | None = None
    input_key: str | None = None
    completed: dict[str, str] = field(default_factory=dict)


class ReportStore:
    """Reads and writes outputs for the given months in one `series` of runs. Other months and series are unaffected.

    Reads use the last completed run until `begin` switches to a new one. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        months: Sequence[int],
        series: str = "suite",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.months = sorted(set(months))
        self._prefix = f"{self.root}/_runs/{quote(folder_name(series), safe='')}"
        self.notes = {month: self._read_note(month) for month in self.months}
        self.runs = {
            month: manifest.published
            for month, manifest in self.notes.items()
            if manifest.published
        }

    def _read_note(self, month: int) -> RunManifest:
        try:
            return RunManifest(
                **json.loads(
                    files.read_text_file(self.spark, f"{self._prefix}-{month:02}.json")
                    or "{}"
                )
            )
        except json.JSONDecodeError:
            logger.warning(
                "the note of month %s under %s is torn, and counts as no run",
                month,
                self.root,
            )
            return RunManifest()

    def _note(self, **changes) -> None:
        for month, manifest in self.notes.items():
            self.notes[month] = replace(manifest, **changes)
            files.write_text_file(
                self.spark,
                f"{self._prefix}-{month:02}.json",
                json.dumps(asdict(self.notes[month])),
            )

    def newest(self) -> "ReportStore":
        """Switch to the latest run, even if it is incomplete."""
        self.runs = {
            month: manifest.newest
            for month, manifest in self.notes.items()
            if manifest.newest
        }
        return self

    def begin(
        self,
        input_key: str | None = None,
        get_signature: Callable[[str], str | None] | None = None,
    ) -> set[str]:
        """Start a run, or resume an incomplete one with the same `input_key`, and return its completed output names.

        A run is resumed only if every stored output's recorded signature still matches `get_signature`.
        """
        manifest, *other_manifests = self.newest().notes.values()
        is_same_run = all(other.newest == manifest.newest for other in other_manifests)
        if (
            input_key
            and is_same_run
            and manifest.input_key == input_key
            and manifest.newest != manifest.published
        ):
            valid_outputs = {
                name: signature
                for name, signature in manifest.completed.items()
                if get_signature(name) == signature
            }
            if {name for _, name in self._stored()} <= set(
                map(folder_name, valid_outputs)
            ):
                self._note(completed=valid_outputs)
                return set(valid_outputs)
        self._note(newest=generate_run_id(), input_key=input_key, completed={})
        self.newest()
        return set()

    def write(
        self, group: OutputGroup, get_signature: Callable[[str], str] | None = None
    ) -> DataFrame:
        """Write sorted outputs to the current run and read them back. A failed write adds no data."""
        manifest = self.notes[self.months[0]]
        partition_cols = [MONTH_COLUMN, _RUN_COLUMN, OUTPUT_COLUMN]
        df = group.rows.replace(_get_shortened_names(group.names), subset=OUTPUT_COLUMN)
        df = df.repartitionByRange(MONTH_COLUMN, OUTPUT_COLUMN, *group.order)
        # Spark would prune a plain literal from the sort order, then re-sort by the partition columns alone.
        df = df.withColumn(
            _RUN_COLUMN, F.explode(F.lit([manifest.newest]))
        ).sortWithinPartitions(*partition_cols, *group.order)
        write_partitions(
            df.select(*group.columns, *partition_cols), self.root, partition_cols
        )
        if get_signature:
            self._note(
                completed=manifest.completed
                | {name: get_signature(name) for name in group.names}
            )
        for output_dir in self.folders(group.names).values():
            logger.info("wrote %s", output_dir)
        return self.read(group.names, df.select(*group.columns).schema)

    def finish(self) -> None:
        """Publish the current run, superseding the previous one."""
        self._note(published=self.notes[self.months[0]].newest)

    def replace(self, *groups: OutputGroup) -> DataFrame:
        """Write and publish the output groups as a new run, and return the stored rows of the last group."""
        self.begin()
        stored_dfs = [self.write(group) for group in groups]
        self.finish()
        return stored_dfs[-1]

    def _stored(self) -> dict[tuple[int, str], str]:
        run_dirs = {
            month: f"{self.root}/{MONTH_COLUMN}={month}/{_RUN_COLUMN}={run_id}"
            for month, run_id in self.runs.items()
        }
        return {
            (month, unquote(output_dir.partition("=")[2])): f"{run_dir}/{output_dir}"
            for month, run_dir in run_dirs.items()
            for output_dir in files.glob_relative_paths(
                self.spark, run_dir, f"{OUTPUT_COLUMN}=*"
            )
        }

    def folders(self, names: Sequence[str]) -> dict[tuple[int, str], str]:
        """Return the existing directories of the named outputs, keyed by month and output name."""
        names_by_dir = {folder_name(name): name for name in names}
        return {
            (month, names_by_dir[name]): path
            for (month, name), path in self._stored().items()
            if name in names_by_dir
        }

    def read(self, names: Sequence[str], schema: StructType) -> DataFrame:
        """Read the named outputs. Columns in `schema` that are missing from an output are null."""
        schema = (
            StructType(list(schema))
            .add(MONTH_COLUMN, "integer")
            .add(_RUN_COLUMN, "string")
            .add(OUTPUT_COLUMN, "string")
        )
        df = files.read_partitions(
            self.spark, self.root, self.folders(names).values(), schema
        ).drop(_RUN_COLUMN)
        return df.replace(
            {
                short_name: name
                for name, short_name in _get_shortened_names(names).items()
            },
            subset=OUTPUT_COLUMN,
        )

    def inventory(self, names: Sequence[str], flag_cols: Sequence[str]) -> DataFrame:
        """Summarize each month and output: row count, count of rows with any of `flag_cols` true, and path if written."""
        is_flagged = reduce(or_, map(F.col, flag_cols))
        counts_df = (
            self.read(
                names,
                StructType([StructField(flag, BooleanType()) for flag in flag_cols]),
            )
            .groupBy(MONTH_COLUMN, OUTPUT_COLUMN)
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(is_flagged).alias("flagged_rows"),
            )
        )
        output_dirs = self.folders(names)
        expected_outputs = [
            {
                MONTH_COLUMN: month,
                OUTPUT_COLUMN: name,
                "path": output_dirs.get((month, name)),
            }
            for month in self.months
            for name in names
        ]
        return (
            self.spark.createDataFrame(
                pa.Table.from_pylist(expected_outputs, _EXPECTED_OUTPUTS_SCHEMA)
            )
            .join(counts_df, [MONTH_COLUMN, OUTPUT_COLUMN], "left")
            .select(
                MONTH_COLUMN,
                OUTPUT_COLUMN,
                null_to_zero("row_count").alias("row_count"),
                null_to_zero("flagged_rows").alias("flagged_rows"),
                F.col("path").isNotNull().alias("written"),
                "path",
            )
        )


def _get_shortened_names(names: Sequence[str]) -> dict[str, str]:
    return {name: folder_name(name) for name in names if folder_name(name) != name}
