"""Column expressions. All use built-in Spark functions and accept a column or a column name."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, monotonically_increasing_id

ColumnOrName = Column | str

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
ROWS_PER_PARTITION = 1 << 33


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(names: Iterable[str]) -> list[str]:
    """Quote column names for SQL. A wide projection in SQL takes one JVM call instead of several per column."""
    return ["`{}`".format(name.replace("`", "``")) for name in names]


def struct_sql(names: Iterable[str]) -> str:
    return f"struct({', '.join(quoted(names))})"


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a generator to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference,
    which would parse a document once per field. Filters on a generator's output are not pushed down.
    """
    return explode(array(value))


def row_index_in_partition() -> Column:
    """Return the row's zero-based index within its partition."""
    return monotonically_increasing_id().bitwiseAND(ROWS_PER_PARTITION - 1)
