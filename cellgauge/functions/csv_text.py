"""Text rules of export files: line cleanup, field splitting and strict typing.

Exports are comma-separated with a header line, ``null`` as the NULL token and
optional double quotes around a field.  An integer field is an optional sign
and digits within 32 bits; a double field is a decimal number, ``NaN``,
``Inf`` or ``-Inf``.  Anything else types to NULL, so padded numbers, decimals
in integer columns and overflowing cell ids lose their value but not the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgauge.schema import DOUBLE_COLUMNS, INTEGER_COLUMNS, RAW_COLUMNS

NULL_TOKEN = "null"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Special double tokens and their values.
DOUBLE_TOKENS = {"NaN": float("nan"), "Inf": float("inf"), "-Inf": float("-inf")}
# A comma with an even number of double quotes after it lies outside quotes.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def without_cr(line: Column) -> Column:
    """The line without one final carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(line: Column) -> Column:
    """True for an empty line (after dropping a final carriage return)."""
    return without_cr(line) == F.lit("")


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counting."""
    outside = F.regexp_replace(without_cr(line), '"[^"]*"', "")
    return F.length(outside) - F.length(F.regexp_replace(outside, ",", "")) + 1


def split_fields(line: Column) -> Column:
    """Array of the raw fields of a line, split at commas outside quotes."""
    return F.split(without_cr(line), FIELD_SEPARATOR, -1)


def field_value(raw: Column) -> Column:
    """A field's text value: NULL for ``null`` or an unquoted empty field,
    quotes removed otherwise (a quoted empty field is '')."""
    quoted = raw.rlike('^".*"$')
    return (
        F.when(raw.isNull() | (raw == F.lit("")) | (raw == F.lit(NULL_TOKEN)), F.lit(None).cast("string"))
        .when(quoted, F.regexp_extract(raw, '^"(.*)"$', 1))
        .otherwise(raw)
    )


def to_int(text: Column) -> Column:
    """Strict integer typing: sign and digits within 32 bits, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def to_double(text: Column) -> Column:
    """Strict double typing: a decimal number, NaN, Inf or -Inf, else NULL."""
    expr = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    for token, value in DOUBLE_TOKENS.items():
        expr = expr.when(text == F.lit(token), F.lit(value))
    return expr


def is_integer_text(text: Column) -> Column:
    """True when an integer field's text types without losing its value."""
    return text.isNull() | to_int(text).isNotNull()


def is_double_text(text: Column) -> Column:
    """True when a double field's text types without losing its value."""
    return text.isNull() | to_double(text).isNotNull()


def typed_raw(text_rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type the fourteen text columns of an export by the strict rules.

    ``keep`` names extra columns carried through unchanged, in front.
    """
    cols = [F.col(c) for c in (keep or [])]
    for name in RAW_COLUMNS:
        c = F.col(name)
        if name in INTEGER_COLUMNS:
            cols.append(to_int(c).alias(name))
        elif name in DOUBLE_COLUMNS:
            cols.append(to_double(c).alias(name))
        else:
            cols.append(c.alias(name))
    return text_rows.select(*cols)
