"""Cleaning and casting of a feed's string cells.

A cell is a value trimmed of leading and trailing control characters and spaces, or null if blank.
Spark's casts accept formats that are invalid in a feed (``NaN``, ``1e3``, ``5.``), so numbers are validated
against a regex first. Validation allows padding, so columns that are only parsed need no trimming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnotnull,
    lit,
    nullif,
    raise_error,
    regexp_like,
    substring,
    trim,
    when,
)

from nimbostar.functions import ColumnOrName, as_column

TRIM_CHARS = "".join(map(chr, range(0x21)))

# Valid numeric formats.
DECIMAL_PATTERN = r"[-+]?(?:[0-9]*\.)?[0-9]+"
INTEGER_PATTERN = r"[-+]?[0-9]+"
EPOCH_PATTERN = r"[0-9]{1,10}"


def trimmed(value: ColumnOrName) -> Column:
    """Trim U+0000 to U+0020 from both ends, preserving non-breaking spaces."""
    return trim(value, lit(TRIM_CHARS))


def blank_to_null(value: ColumnOrName) -> Column:
    """Trim the value and return null if the result is empty.

    Most values are already clean, and checking the first and last byte is much faster than trimming.
    """
    value = as_column(value)
    min_char = chr(len(TRIM_CHARS))
    is_clean = (value >= min_char) & (
        substring(value.cast("binary"), -1, 1) >= min_char.encode()
    )
    return when(is_clean, value).otherwise(nullif(trimmed(value), lit("")))


def is_non_blank(value: ColumnOrName) -> Column:
    """Check whether the value is non-empty after trimming. Returns null for null input."""
    return regexp_like(value, lit(r"[^\x00-\x20]"))


def coalesce_existing_columns(df: DataFrame, *names: str) -> Column:
    """Coalesce the named columns, ignoring any that are missing from ``df``."""
    return coalesce(
        *(name for name in names if name in df.columns), lit(None).cast("string")
    )


def matches(value: ColumnOrName, pattern: str) -> Column:
    """Check whether the value fully matches the pattern, ignoring padding. Returns null for null input."""
    return regexp_like(value, lit(rf"\A[\x00-\x20]*+(?:{pattern})[\x00-\x20]*+\z"))


def text_matching(value: ColumnOrName, pattern: str) -> Column:
    """Return the value if it matches the pattern, otherwise null."""
    return when(matches(value, pattern), as_column(value))


def parse_or_default(value: ColumnOrName, pattern: str, missing: str) -> Column:
    """Default a null value to ``missing``, then return it if it matches the pattern, otherwise null."""
    return text_matching(coalesce(value, lit(missing)), pattern)


def guarded_decimal(value: ColumnOrName) -> Column:
    """Cast a plain decimal string to double, returning null for any other format."""
    return text_matching(value, DECIMAL_PATTERN).cast("double")


def guarded_integer(
    value: ColumnOrName, data_type: str = "int", pattern: str = INTEGER_PATTERN
) -> Column:
    """Cast an integer string to ``data_type``, returning null if it is malformed or overflows."""
    return text_matching(value, pattern).try_cast(data_type)


def strict_cast(col_name: str, data_type: str) -> Column:
    """Cast a numeric string to ``data_type``, failing the job on malformed input or overflow. Nulls pass through."""
    parsed = (
        guarded_decimal(col_name)
        if data_type == "double"
        else guarded_integer(col_name, data_type)
    )
    error_message = concat(lit(f"{col_name} is not a valid {data_type}: "), col_name)
    return when(isnotnull(col_name), coalesce(parsed, raise_error(error_message)))


def flag_to_boolean(value: ColumnOrName) -> Column:
    """Map ``'1'`` to true, ``'0'`` to false and anything else to null."""
    value = as_column(value)
    return when(value.isin("0", "1"), value == "1")
