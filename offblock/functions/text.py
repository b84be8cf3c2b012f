"""Cleaning and parsing of manually entered text: missing values, whitespace, codes and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offblock.functions.columns import ColumnOrName, as_column, let

# Tokens that represent a missing value in exports and spreadsheets.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's trim() does not strip tabs or non-breaking spaces, so match whitespace by Unicode property.
SPACE = r"\p{IsWhite_Space}"
_NON_SPACE = r"\P{IsWhite_Space}"

_DECIMAL = r"^[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER = r"^[+-]?\d++\z"
# Fast path for the common case, which needs no trimming or range check.
_DIGITS = r"^\d{1,18}\z"


def is_missing_token(text: ColumnOrName) -> Column:
    """Return whether the text exactly matches a missing-value token."""
    return as_column(text).isin(*MISSING_TOKENS)


def present(text: ColumnOrName) -> Column:
    """Replace missing-value tokens with null, leaving other text unchanged."""
    return F.when(~is_missing_token(text), as_column(text))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return ~as_column(text).rlike(_NON_SPACE)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_extract(text, rf"(?s){_NON_SPACE}(?:.*{_NON_SPACE})?", 0)


def cleaned(text: ColumnOrName) -> Column:
    """Trim and uppercase the text to normalize codes for comparison."""
    return F.upper(trim_whitespace(text))


def number(text: ColumnOrName) -> Column:
    """Parse the text as a finite double, or return null.

    A plain cast would parse the delay code ``31D`` as 31 and ``NAN`` as NaN, which exceeds every threshold.
    """

    def parse_finite_double(trimmed: Column) -> Column:
        value = trimmed.try_cast("double")
        return F.when(trimmed.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)

    text = as_column(text)
    return F.when(text.rlike(_DIGITS), text.try_cast("double")).when(
        text.isNotNull(), let(trim_whitespace(text), parse_finite_double)
    )


def whole_number(text: ColumnOrName) -> Column:
    """Parse the text as a long if it is a whole number (``031``, ``32.0``), or return null."""

    def parse_long(trimmed: Column) -> Column:
        value = trimmed.try_cast("double")
        integer_case = F.when(trimmed.rlike(_INTEGER), trimmed.try_cast("long"))
        return integer_case.when(
            trimmed.rlike(_DECIMAL) & (value % 1 == 0), value.try_cast("long")
        )

    text = as_column(text)
    return F.when(text.rlike(_DIGITS), text.try_cast("long")).when(
        text.isNotNull(), let(trim_whitespace(text), parse_long)
    )


def first_integer(text: ColumnOrName) -> Column:
    """Extract the first digit sequence as a long (31 for ``RC031/93``); null if there is none or it overflows."""
    return F.regexp_substr(as_column(text), F.lit(r"\d+")).try_cast("long")
