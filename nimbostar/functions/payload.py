"""JSON payloads that preserve a full source row, including columns missing from the raw table schemas."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get_json_object,
    json_object_keys,
    lit,
    map_from_entries,
    named_struct,
    size,
    to_json,
    zip_with,
)

from nimbostar.functions import ColumnOrName, as_column

LOAD_ID_FIELD = "load_execution_id"


def _map_entry(key: Column, value: Column) -> Column:
    return named_struct(lit("key"), key, lit("value"), value)


def row_payload(
    names: ColumnOrName, values: ColumnOrName, load_id: ColumnOrName
) -> Column:
    """Build a flat JSON object of a row's non-empty values, keyed by header name, plus the load ID.

    ``names`` and ``values`` are arrays and may differ in length; unmatched elements are dropped.
    """
    entries = F.filter(
        zip_with(names, values, _map_entry),
        lambda entry: (entry["key"] != LOAD_ID_FIELD) & (entry["value"] != ""),
    )
    load_id_entry = array(_map_entry(lit(LOAD_ID_FIELD), as_column(load_id)))
    return to_json(map_from_entries(concat(entries, load_id_entry)))


def payload_field(payload: ColumnOrName, name: str) -> Column:
    """Extract a payload field as a string, or null if it is missing."""
    return get_json_object(payload, f"$['{name}']")


def payload_size(payload: ColumnOrName) -> Column:
    """Return the number of fields in a payload."""
    return size(json_object_keys(payload))
