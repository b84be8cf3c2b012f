"""Checking and shaping the columns of a table that a caller hands in. Nothing here runs a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from offblock.functions.times import parse_time, scheduled_time


def require_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """The table itself, or a `KeyError` that names every column it lacks."""
    available = set(table.columns)
    if absent := [name for name in names if name not in available]:
        raise KeyError(f"the table lacks the columns {absent}")
    return table


def conform_to_schema(
    table: DataFrame, names: Sequence[str], **types: str
) -> DataFrame:
    """Exactly the named columns in that order. Absent ones are null, and text unless `types` says otherwise."""
    available = set(table.columns)
    absent = {
        name: F.lit(None).cast(types.get(name, "string"))
        for name in names
        if name not in available
    }
    return table.withColumns(absent).select(*names)


def parse_time_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Make the named columns wall-clock times: text is parsed, and absent columns are skipped."""
    fields = [field for field in table.schema if field.name in names]
    return table.withColumns(
        {
            field.name: (
                parse_time(field.name)
                if isinstance(field.dataType, StringType)
                else F.col(field.name).cast("timestamp_ntz")
            )
            for field in fields
        }
    )


def with_scheduled_time(table: DataFrame) -> DataFrame:
    """Give the table a typed ``std``: from its own ``std``, else from ``std_1`` and ``std_2``, else null."""
    if "std" in table.columns:
        return parse_time_columns(table, ["std"])
    if {"std_1", "std_2"} <= set(table.columns):
        return table.withColumn("std", scheduled_time("std_1", "std_2"))
    return table.withColumn("std", F.lit(None).cast("timestamp_ntz"))
