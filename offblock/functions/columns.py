"""Shared helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating `value` only once even if `body` references it repeatedly.

    The parsers also rely on a codegen side effect: Spark compiles a projection containing a lambda into one
    small method per column. Fused into a single method, the code that parses a leg exceeds the JVM's
    8,000-byte JIT compilation limit and takes more than twice as long to run.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def null_to_false(condition: ColumnOrName) -> Column:
    """Replace null with false."""
    return F.coalesce(condition, F.lit(False))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
