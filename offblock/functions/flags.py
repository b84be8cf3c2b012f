"""Exception flags: boolean columns that mark rows for review.

Flags are never null and never filter out rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.columns import ColumnOrName, as_column, null_to_false
from offblock.functions.delays import HANDLING_CODES, CodeSet, is_in_codes
from offblock.functions.text import first_integer, is_blank, number


def reaches(value: ColumnOrName, threshold: Column | float) -> Column:
    """Return whether a numeric value is greater than or equal to the threshold."""
    return null_to_false(as_column(value) >= threshold)


def meets_threshold(text: ColumnOrName, threshold: Column | float) -> Column:
    """Return whether the text parses to a number at or above the threshold. Decimal commas are accepted."""
    return reaches(
        number(F.replace(as_column(text), F.lit(","), F.lit("."))), threshold
    )


def is_non_blank(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return null_to_false(~is_blank(text))


def looks_like_handling(
    code_text: ColumnOrName, codes: CodeSet = HANDLING_CODES
) -> Column:
    """Return whether the first digit sequence in the text is a handling code.

    This is intentionally more lenient than the rule for deducting minutes: ``31D`` is flagged for
    review but does not affect billing.
    """
    return is_in_codes(first_integer(code_text), codes)


def with_flags(
    report_df: DataFrame, conditions: Mapping[str, Column | str]
) -> DataFrame:
    """Add a flag column for each named condition, given as a Column or a SQL expression."""
    existing_columns = {name.lower() for name in report_df.columns}
    if conflicts := [name for name in conditions if name.lower() in existing_columns]:
        raise ValueError(f"flags would overwrite columns of the report: {conflicts}")
    return report_df.withColumns(
        {
            name: null_to_false(F.expr(cond) if isinstance(cond, str) else cond)
            for name, cond in conditions.items()
        }
    )
