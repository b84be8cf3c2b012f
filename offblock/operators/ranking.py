"""Top-N rows per group.

Spark applies a small limit on ``row_number`` both before and after the shuffle, so each task
shuffles only its local top rows for a group, regardless of the group's size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.columns import ColumnOrName


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `n` rows for each key, numbered from 1 in `rank_column`."""
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_column) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")
