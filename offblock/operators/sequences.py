"""Running totals, lag/lead and row numbers over ordered groups of any size.

A window function processes each group in a single task. When a group is too large for that, the rows
are range-partitioned into equal-sized slices, the window runs within each slice, and the values a slice
needs from other slices are carried over. Only a group that crosses a slice boundary needs a carry value,
so the carry table has at most one row per slice and is safe to broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offblock.functions.columns import null_to_zero
from offblock.operators.skew import get_shuffle_partitions
from offblock.sources.workspace import checkpoint_to_shared_dir

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], name: str
) -> DataFrame:
    """Sort globally and add consecutive row numbers starting at 1. The order is preserved on write."""
    position_columns = {
        _SLICE_COLUMN: F.spark_partition_id(),
        name: F.monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so checkpoint to ensure both reads below see the same slices.
    sliced = checkpoint_to_shared_dir(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(position_columns)
    )
    # Safe to collect: one row per slice, bounded by the number of shuffle partitions.
    slice_stats = (
        sliced.groupBy(_SLICE_COLUMN)
        .agg(F.count("*").alias("size"), F.min(name).alias("first"))
        .toArrow()
        .sort_by(_SLICE_COLUMN)
    )
    sizes = slice_stats["size"].to_numpy()
    first_ids = slice_stats["first"].to_numpy()
    offsets = sizes.cumsum() - sizes + 1 - first_ids
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({_SLICE_COLUMN: slice_stats[_SLICE_COLUMN], _CARRY_COLUMN: offsets})
    )
    numbered = sliced.join(F.broadcast(offsets_df), _SLICE_COLUMN).withColumn(
        name, F.col(name) + F.col(_CARRY_COLUMN)
    )
    return numbered.drop(_SLICE_COLUMN, _CARRY_COLUMN)


@dataclass(frozen=True)
class Sequences:
    """Window operations over rows grouped by non-null `keys` and totally ordered by `order`. Each adds one column."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str], split: bool
    ) -> "Sequences":
        """Wrap `df`. Set `split` if a group may be too large for one task; it changes the plan, not the result."""
        if split:
            partitioned = df.repartitionByRange(
                get_shuffle_partitions(df), *keys, *order_by
            )
            df = checkpoint_to_shared_dir(
                partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
            )
        return cls(df, keys, order_by)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self._rows.drop(_SLICE_COLUMN)

    def running_count(self, name: str, condition: Column) -> "Sequences":
        """Add a running count of the group's rows that meet the condition, including the current row."""
        return self._add(
            name,
            inside=F.count_if(condition).over(self._so_far()),
            summary=F.count_if(condition),
            across=lambda slice_window: F.sum(_CARRY_COLUMN).over(
                slice_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            combined=F.col(name) + null_to_zero(_CARRY_COLUMN),
        )

    def last_known(self, name: str, value: Column) -> "Sequences":
        """Forward-fill `value`: add the group's last non-null value up to and including the current row."""
        return self._add(
            name,
            inside=F.last(value, ignorenulls=True).over(self._so_far()),
            summary=F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order))),
            across=lambda slice_window: F.last(_CARRY_COLUMN, ignorenulls=True).over(
                slice_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            combined=F.coalesce(name, _CARRY_COLUMN),
        )

    def previous(self, name: str, *columns: str) -> "Sequences":
        """Add a struct of the given columns from the previous row (lag); null on a group's first row."""
        return self._neighbour(name, F.struct(*columns), F.lag, F.max_by)

    def following(self, name: str, *columns: str) -> "Sequences":
        """Add a struct of the given columns from the next row (lead); null on a group's last row."""
        return self._neighbour(name, F.struct(*columns), F.lead, F.min_by)

    def _neighbour(
        self, name: str, value: Column, offset_func: Callable, boundary_agg: Callable
    ) -> "Sequences":
        return self._add(
            name,
            inside=offset_func(value).over(self._window()),
            summary=boundary_agg(value, F.struct(*self.order)),
            across=lambda slice_window: offset_func(_CARRY_COLUMN).over(slice_window),
            combined=F.coalesce(name, _CARRY_COLUMN),
        )

    def _is_split(self) -> bool:
        return _SLICE_COLUMN in self._rows.columns

    def _group(self) -> list[str]:
        return [*self.keys, _SLICE_COLUMN] if self._is_split() else list(self.keys)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._group()).orderBy(*self.order)

    def _so_far(self) -> WindowSpec:
        return self._window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _add(
        self,
        name: str,
        inside: Column,
        summary: Column,
        across: Callable[[WindowSpec], Column],
        combined: Column,
    ) -> "Sequences":
        """Compute `inside` per slice, propagate each slice's `summary` with `across`, and merge with `combined`."""
        df = self._rows.withColumn(name, inside)
        if self._is_split():
            carry_df = (
                self._rows.groupBy(*self._group())
                .agg(summary.alias(_CARRY_COLUMN))
                .withColumn(
                    _CARRY_COLUMN,
                    across(Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)),
                )
                .filter(F.col(_CARRY_COLUMN).isNotNull())
            )
            df = (
                df.join(F.broadcast(carry_df), self._group(), "left")
                .withColumn(name, combined)
                .drop(_CARRY_COLUMN)
            )
        return replace(self, _rows=df)
