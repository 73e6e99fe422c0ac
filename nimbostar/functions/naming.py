"""Column expressions for URLs, date-stamped names and execution ids."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    nullif,
    regexp_extract,
    replace,
    struct,
    substring_index,
    translate,
    when,
)

from nimbostar.functions import ColumnOrName, as_column
from nimbostar.functions.times import format_date_key

# Captures the run day and run number at the end of an execution id. Legacy ids use hyphens.
_RUN_SUFFIX = r"[-_]([0-9]{8})[-_]([0-9]{1,9})\z"


def absolute_url(url: ColumnOrName) -> Column:
    """Prefix a protocol-relative URL (``//...``) with ``https:``."""
    url = as_column(url)
    return when(url.startswith("//"), concat(lit("https:"), url)).otherwise(url)


def request_url(base_url: ColumnOrName, place: ColumnOrName) -> Column:
    """Build the request URL for a location. The transport adds the API key, so it is never stored in a table."""
    query = replace(place, lit(" "), lit("%20"))
    return concat(substring_index(base_url, "?", 1), lit("?q="), query, lit("&aqi=yes"))


def dated_config_name(
    prefix: str, site: ColumnOrName, day: ColumnOrName | date
) -> Column:
    """Build a site's config name for one stage and day: ``<prefix>_<site>_<yyyyMMdd>``."""
    return concat(lit(f"{prefix}_"), site, lit("_"), format_date_key(day))


def dated_file(path: ColumnOrName, day: ColumnOrName | date) -> Column:
    """Build the day's feed file path in the directory of ``path``, which may use backslash separators."""
    directory = regexp_extract(translate(path, "\\", "/"), r"(?s)\A.*/", 0)
    return concat(directory, lit("feed_"), format_date_key(day), lit(".csv"))


def run_id(config_name: ColumnOrName, attempt: ColumnOrName) -> Column:
    """Build a config's execution id. The attempt number is zero-padded to three digits and never truncated."""
    return format_string("%s_%03d", config_name, attempt)


def run_day(execution_id: ColumnOrName) -> Column:
    """Extract the eight-digit run day from an execution id, or null if the format does not match."""
    return nullif(regexp_extract(execution_id, _RUN_SUFFIX, 1), lit(""))


def run_number(execution_id: ColumnOrName) -> Column:
    """Extract the trailing attempt number from an execution id, or null if the format does not match."""
    return nullif(regexp_extract(execution_id, _RUN_SUFFIX, 2), lit("")).cast("bigint")


def recency(execution_id: ColumnOrName, arrival_order: ColumnOrName) -> Column:
    """Build a struct sort key that orders feed rows from oldest to newest. Rows without a run day sort first."""
    return struct(
        run_day(execution_id).alias("run_day"),
        run_number(execution_id).alias("run_number"),
        as_column(arrival_order).alias("arrival"),
    )
