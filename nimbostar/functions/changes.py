"""Row ids, change hashes and comparisons between two versions of a row."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, concat_ws, get, lit, md5, when

from nimbostar.functions import ColumnOrName


def change_hash(*cols: ColumnOrName, separator: str = "") -> Column:
    """Return the MD5 hex digest of the concatenated string columns, skipping nulls.

    Stored hashes have no separator, so ``("ab", "c")`` and ``("a", "bc")`` collide. Hash feed strings
    rather than doubles, whose string representation differs between systems.
    """
    return md5(concat_ws(separator, *cols))


def hash_id(*key_cols: ColumnOrName) -> Column:
    """Hash the key columns into a row id. The id is only a label; joins use the key columns themselves."""
    return change_hash(*key_cols)


def field_change_flags(
    old: Column, new: Column, fields: Iterable[str]
) -> dict[str, Column]:
    """Return a change flag for each given field of two structs, using null-safe comparison."""
    return {name: ~old[name].eqNullSafe(new[name]) for name in fields}


def any_changed(old: Column, new: Column, fields: Iterable[str]) -> Column:
    """Check whether two structs differ in any of the given fields."""
    return reduce(
        operator.or_, field_change_flags(old, new, fields).values(), lit(False)
    )


def concat_flagged_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names whose condition is true, or null if there are none."""
    names = (when(conditions[name], name) for name in sorted(conditions))
    # Avoid nullif: it would duplicate every condition wherever the result is used inside another condition.
    return get(array_remove(array(concat_ws(",", *names)), ""), 0)
