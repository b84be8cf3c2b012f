"""Versioned Parquet tables for merges and streaming sinks.

A version is visible only once committed, so a failed write leaves the table unchanged. Rewriting a committed
version is a no-op, which makes micro-batch replays idempotent. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offblock.operators.ranking import first_per_key
from offblock.operators.skew import get_shuffle_partitions
from offblock.sources import files

_DELETED = "_deleted"
_LAYER = "layer"
_SPLIT = "split"
_ROWS_PER_TASK = 1_000_000

# Maps each partition to its layers as (layer ID, row count) pairs, oldest first.
LayersByPartition = dict[int, list[tuple[int, int]]]


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema


class AppendTable(_VersionedTable):
    """An append-only table. Each version is a directory, committed by Spark's ``_SUCCESS`` marker."""

    def append(self, rows: DataFrame, version: int) -> None:
        """Append the rows unless this version is already committed."""
        version_dir = f"{self.path}/version={version}"
        if not files.glob_relative_paths(self.spark, version_dir, "_SUCCESS"):
            writer = rows.select(*self.schema.names).write
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(version_dir, mode="overwrite")

    def read(self) -> DataFrame:
        """Read the rows from all committed versions."""
        markers = files.glob_relative_paths(self.spark, self.path, "version=*/_SUCCESS")
        version_dirs = [
            f"{self.path}/{marker.removesuffix('/_SUCCESS')}" for marker in markers
        ]
        return files.read_partitions(
            self.spark, self.path, version_dirs, self.schema
        ).select(*self.schema.names)


class KeyedTable(_VersionedTable):
    """A table with one row per non-null key, optionally partitioned by `split_by`, an integer derived from the key.

    A merge adds a layer of changed rows to the affected partitions only. When a partition reaches
    `compact_after` layers, its newest layers are compacted into one. An older layer is included only once the
    newer ones total at least half its size, so each row is rewritten a logarithmic number of times. Versions are
    consecutive from 0, and each has a manifest in ``_log`` listing its layers. Old files are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 24,
        split_by: Column | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.compact_after = compact_after
        self.split_by = split_by

    def _note(self, version: int) -> LayersByPartition | None:
        try:
            return dict(
                json.loads(
                    files.read_text_file(self.spark, f"{self.path}/_log/{version}.json")
                    or ""
                )
            )
        except json.JSONDecodeError:
            return None

    def _stacks(self, before: int) -> LayersByPartition:
        manifest = self._note(before - 1) if before else {}
        if manifest is None:
            raise ValueError(f"{self.path} has no version {before - 1}")
        return manifest

    def next_version(self) -> int:
        """Return the version number for the next write, or 0 if the table has never been written."""
        upper_bound = next(
            2**power for power in count() if self._note(2**power) is None
        )
        return bisect_left(
            range(upper_bound), True, key=lambda version: self._note(version) is None
        )

    def _write(self, rows: DataFrame, layer_id: int) -> dict[int, int]:
        """Write a layer and return the row count of each of its partitions."""
        layer_dir = f"{self.path}/{_LAYER}={layer_id}"
        if self.split_by is None:
            # Write directly to the single partition directory to avoid the per-task sort that partitionBy triggers.
            rows.write.parquet(f"{layer_dir}/{_SPLIT}=0", mode="overwrite")
            rows = rows.withColumn(_SPLIT, F.lit(0))
        else:
            rows = rows.withColumn(_SPLIT, self.split_by).hint("rebalance", _SPLIT)
            rows.write.option("partitionOverwriteMode", "static").parquet(
                layer_dir, mode="overwrite", partitionBy=_SPLIT
            )
        return dict(
            self.spark.read.schema(rows.schema)
            .parquet(layer_dir)
            .groupBy(_SPLIT)
            .count()
            .collect()
        )

    def _newest(self, manifest: LayersByPartition) -> DataFrame:
        """Return the latest row or tombstone for each key in the given layers."""
        schema = (
            StructType(list(self.schema))
            .add(_DELETED, "boolean")
            .add(_LAYER, "long")
            .add(_SPLIT, "long")
        )
        paths = [
            f"{self.path}/{_LAYER}={layer_id}/{_SPLIT}={partition}"
            for partition in manifest
            for layer_id, _ in manifest[partition]
        ]
        df = files.read_partitions(self.spark, self.path, paths, schema)
        if len(paths) > len(manifest):
            # Keys are unique within a layer, so sorting whole files to deduplicate before the shuffle would drop few rows.
            num_tasks = (
                sum(
                    row_count for layers in manifest.values() for _, row_count in layers
                )
                // _ROWS_PER_TASK
                + 1
            )
            repartition_args = (
                [num_tasks, *self.keys]
                if num_tasks > get_shuffle_partitions(df)
                else self.keys
            )
            df = first_per_key(
                df.repartition(*repartition_args), self.keys, [F.desc(_LAYER)]
            )
        return df.drop(_LAYER, _SPLIT)

    def _commit(
        self, rows: DataFrame, is_deleted: Column, version: int | None, afresh: bool
    ) -> None:
        version = self.next_version() if version is None else version
        if self._note(version) is not None:
            return
        manifest = {} if afresh else self._stacks(version)
        compaction_plan = {}
        for partition, row_count in self._write(
            rows.select(*self.schema.names, is_deleted.alias(_DELETED)), 2 * version
        ).items():
            layers = manifest[partition] = [
                *manifest.get(partition, []),
                (2 * version, row_count),
            ]
            if len(layers) >= max(self.compact_after, 2):
                layers_to_compact = compaction_plan[partition] = [
                    layers.pop(),
                    layers.pop(),
                ]
                while layers and layers[-1][1] <= 2 * sum(
                    layer_size for _, layer_size in layers_to_compact
                ):
                    layers_to_compact.append(layers.pop())
        if compaction_plan:
            for partition, row_count in self._write(
                self._newest(compaction_plan), 2 * version + 1
            ).items():
                manifest[partition].append((2 * version + 1, row_count))
        files.write_text_file(
            self.spark,
            f"{self.path}/_log/{version}.json",
            json.dumps(list(manifest.items())),
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the entire table with `rows`."""
        self._commit(rows, F.lit(False), version, afresh=True)

    def merge(
        self,
        changes_df: DataFrame,
        version: int | None = None,
        delete_when: Column | None = None,
    ) -> None:
        """Upsert one row per key, or delete the key where `delete_when` is true."""
        is_deleted = (
            F.lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        )
        self._commit(changes_df, is_deleted, version, afresh=False)

    def splits_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values for `rows`."""
        return {
            partition
            for (partition,) in rows.select(self.split_by).distinct().collect()
        }

    def read(
        self, before: int | None = None, splits: Collection[int] | None = None
    ) -> DataFrame:
        """Read the latest snapshot or the one preceding version `before`, optionally only the partitions in `splits`."""
        manifest = self._stacks(self.next_version() if before is None else before)
        pruned_manifest = {
            partition: layers
            for partition, layers in manifest.items()
            if splits is None or partition in splits
        }
        return (
            self._newest(pruned_manifest)
            .filter(~F.col(_DELETED))
            .select(*self.schema.names)
        )
