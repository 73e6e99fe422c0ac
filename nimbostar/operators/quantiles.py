"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, log2, signum, when

from nimbostar.operators.lookup import join_aggregate
from nimbostar.operators.numbering import running_total

_CHUNKS_PER_DOUBLING = 64


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per key that has non-null values, with a column for each named percentile.

    Uses the nearest-rank method: the p-th percentile of n sorted non-null values is at rank ceil(p * n / 100).
    Spark's built-in exact percentile holds all distinct values of a group in one task's memory, so this
    counts and ranks them in narrow value buckets instead.
    """
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_count"))
    )
    bucket = floor(
        signum(value_col) * log2(F.abs(value_col) + 1) * _CHUNKS_PER_DOUBLING
    )
    ranked = running_total(counts, keys, value_col, bucket, "_count", "_position")
    with_group_size = join_aggregate(
        ranked, counts.groupBy(*keys).agg(F.sum("_count").alias("_size")), keys
    )
    return with_group_size.groupBy(*keys).agg(
        *(
            F.min(
                when(col("_position") * 100 >= col("_size") * percent, col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        )
    )
