"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nimbostar.functions import quoted, struct_sql


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key. Null keys form one group.

    Nulls sort as oldest. Ties are broken by the remaining columns, so the result never depends on
    partitioning. Partial aggregation reduces even a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in {*keys, *order_cols}]
    latest = df.groupBy(*keys).agg(
        expr(f"max({struct_sql([*order_cols, *value_cols])}) as _latest")
    )
    return latest.selectExpr(
        *(
            name if name in quoted(keys) else f"_latest.{name}"
            for name in quoted(df.columns)
        )
    )
