"""Helpers for identifying corpus rows and joining small result tables back to the full texts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    crc32,
    desc,
    row_number,
    struct,
    xxhash64,
)

from nimbostar.sources.scratch import materialize

# With a few fixed-width keys per row, this limits a broadcast to tens of megabytes.
BROADCAST_ROWS = 500_000


def row_join_key(id_column: Column, text: Column) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different texts."""
    return struct(id_column.alias("id"), xxhash64(text).alias("text_hash"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width rows if its row count is small enough.

    Broadcasting avoids shuffling the texts. Larger tables fall back to a shuffle join.
    """
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def deduplicate_by_key(
    documents: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one row for each ``key`` in ``selected_keys``, whose only column lists a key once per matching row.

    Among duplicates, the row that sorts first when cast to a string is kept, so task retries are deterministic.
    Rows are selected with joins so that Spark can split skewed partitions. Only duplicates are sorted, and each
    task reduces them to one row per key before the shuffle.
    """
    key_column = unique_column_name(documents, "identity")
    order_column = unique_column_name(documents, "copy")
    counts = materialize(
        selected_keys.toDF(key_column).groupBy(key_column).count(), "kept-rows"
    )
    keyed = documents.withColumn(key_column, key)
    duplicate_keys = counts.filter("count > 1")
    result = keyed.join(counts.filter("count = 1"), key_column, "left_semi")
    if not duplicate_keys.isEmpty():
        # A window on the bare join key would reuse the join's partitioning and prevent skew splitting.
        window = Window.partitionBy(struct(key_column)).orderBy(order_column)
        deduplicated = (
            keyed.join(duplicate_keys, key_column, "left_semi")
            .withColumn(order_column, struct("*").cast("string"))
            .withColumn(order_column, row_number().over(window))
            .filter(col(order_column) == 1)
        )
        result = result.unionByName(deduplicated.drop(order_column))
    return result.drop(key_column)


def exclude_known_ids(df: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``id`` is not in the single-column ``known_ids``, using a null-safe anti join."""
    incoming_type = df.schema["id"].dataType.simpleString()
    stored_type = known_ids.dtypes[0][1]
    if incoming_type != stored_type:
        raise ValueError(
            f"the index has ids of type {stored_type}, not {incoming_type}"
        )
    return df.join(
        known_ids.toDF("known_id").distinct(),
        col("id").eqNullSafe(col("known_id")),
        "left_anti",
    )


def top_k_per_query(hits: DataFrame, query_columns: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``score`` for each query, with a 1-based ``rank``.

    Ties are broken by ascending ``id``, nulls last. Each task keeps only its local top k before the shuffle.
    """
    window = Window.partitionBy(*query_columns).orderBy(
        desc("score"), asc_nulls_last("id")
    )
    return hits.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Return whether a row belongs to ``fold``, based on the CRC-32 of its id as a string. Null ids match no fold."""
    return (crc32(col(id_column).cast("string")) % folds).eqNullSafe(fold)
