"""Exact quantiles of whole-minute values, computed from value counts.

Pre-aggregating reduces each group to one row per distinct value, regardless of its original size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the row ``count`` for each key and ``value``."""
    return df.groupBy(*keys, value.alias("value")).count()


def compute_quantiles(
    counts: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute the total ``count`` and one quantile column per named fraction for each key of a `value_counts` result.

    A quantile lies at position ``(count - 1) * fraction`` of the sorted values, and is linearly
    interpolated between the two adjacent values.
    """
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_counts = counts.withColumns(
        {
            "through": F.sum("count").over(running_window),
            "total": F.sum("count").over(group_window),
        }
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("through") > position, F.col("value")))

    def interpolate_quantile(fraction: float) -> Column:
        position = (F.col("total") - 1) * float(fraction)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    quantile_columns = [
        interpolate_quantile(fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return (
        cumulative_counts.groupBy(*keys, "total")
        .agg(*quantile_columns)
        .withColumnRenamed("total", "count")
    )
