"""Many-to-one lookup joins from a large table to a smaller one.

None of these forces a broadcast. Spark broadcasts a side that it knows to be small; otherwise it
shuffles both sides and splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct


def lookup_required(
    df: DataFrame, dimension: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Add ``columns`` from the dimension, dropping unmatched rows."""
    return df.join(dimension.select(key, *columns), key, "inner")


def lookup_optional(
    df: DataFrame, dimension: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Add ``columns`` from the dimension, with nulls for unmatched rows."""
    return df.join(dimension.select(key, *columns), key, "left")


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate that has one row per key. The join is null-safe.

    Spark optimizes a skewed join only if both sides come directly from a shuffle, which an aggregate grouped
    by the join keys does not. Joining on a struct of the keys forces a shuffle after the aggregation.
    """
    keyed = agg_df.withColumn("_summary_key", struct(*keys)).drop(*keys)
    return df.join(keyed, struct(*keys) == col("_summary_key"), how).drop(
        "_summary_key"
    )
