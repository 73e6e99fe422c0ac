"""Number formatting and CSV line serialization and parsing for feeds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    regexp_extract_all,
    replace,
    struct,
    substring_index,
    to_csv,
    transform,
    when,
)

from nimbostar.functions import ColumnOrName, as_column
from nimbostar.functions.cells import trimmed

# Standard CSV: quotes are escaped by doubling, whitespace is preserved, and empty and null serialize identically.
CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches a comma, an optional opening quote, the field's content and, if quoted, the closing quote.
_CSV_FIELD_PATTERN = r',("?)((?<=")(?:[^"]++|"")*+|[^,]*+)\1'
# Matches possible leading or trailing whitespace in a field.
_EDGE_WHITESPACE_PATTERN = r'[\x00-\x20](?:(?![^,"])|(?<![^,"][\x00-\x20]))'


def format_fixed(number: ColumnOrName, scale: int) -> Column:
    """Format a double or numeric string with exactly ``scale`` decimal places, rounding half away from zero.

    Rounding uses the decimal representation, not the nearest binary value: 2.675 gives 2.68 in every locale.
    """
    number = as_column(number)
    overflow_fallback = when(
        number.isNotNull(), format_string(f"%.{scale}f", number.cast("double"))
    )
    return coalesce(
        number.try_cast(f"decimal(38,{scale})").cast("string"), overflow_fallback
    )


def without_fraction(number_text: ColumnOrName) -> Column:
    """Truncate a numeric string toward zero. Plain decimals are truncated as strings to avoid precision loss."""
    text = as_column(number_text)
    int_part = substring_index(text, ".", 1)
    from_exponent = format_string("%.0f", text.cast("double") - text.cast("double") % 1)
    return (
        when(text.contains("E"), from_exponent)
        .when(int_part.isin("", "+", "-"), "0")
        .otherwise(int_part)
    )


def csv_line(*values: ColumnOrName) -> Column:
    return to_csv(struct(*values), CSV_OPTIONS)


def split_csv_line(line: ColumnOrName, trim: bool = True) -> Column:
    """Split a CSV line into any number of unquoted fields. With ``trim``, trim each one so blanks become empty."""
    line = as_column(line)
    fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 2)
    clean = trimmed if trim else as_column
    cleaned = transform(
        fields, lambda value: clean(replace(value, lit('""'), lit('"')))
    )
    # Most lines need no cleaning, and checking the line once is much faster than checking each field.
    return when(
        line.contains('""') | line.rlike(_EDGE_WHITESPACE_PATTERN), cleaned
    ).otherwise(fields)
