"""Sequential numbering and running totals that avoid moving a whole table or hot key to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    when,
)

from nimbostar.functions import row_index_in_partition
from nimbostar.operators.lookup import join_aggregate
from nimbostar.operators.merge import find_missing_rows
from nimbostar.session import run_in_parallel
from nimbostar.sources.scratch import new_scratch_path, save_with_metrics


def assign_surrogate_keys(
    members: DataFrame, dimension: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Return the members missing from the dimension, numbered in natural key order after its highest surrogate key.

    ``members`` must be unique on ``natural_key``. The assignment depends only on the two sets of keys, so a
    retry produces the same surrogate keys.
    """
    sorted_df = (
        find_missing_rows(dimension, members, [natural_key])
        .repartitionByRange(natural_key)
        .sortWithinPartitions(natural_key)
    )
    (new_members, _), max_sk = run_in_parallel(
        members.sparkSession,
        lambda: _assign_row_numbers(sorted_df, lit(True)),
        lambda: dimension.agg(F.max(surrogate_key)).first()[0],
    )
    return new_members.withColumn(surrogate_key, col("_number") + (max_sk or 0)).drop(
        "_number"
    )


def build_key_table(
    members: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Materialize one row per natural key, with its lowest surrogate key and an ``is_new`` flag.

    Missing surrogate keys are generated as in ``assign_surrogate_keys``. A row with a null natural key only
    reserves its surrogate key.
    """
    min_sk = F.min(surrogate_key).alias(surrogate_key)
    max_sk = F.max(surrogate_key).alias("_highest")
    grouped = (
        members.repartitionByRange(natural_key)
        .groupBy(natural_key)
        .agg(min_sk, max_sk)
        .withColumn("is_new", isnull(surrogate_key))
    )
    numbered, metrics = _assign_row_numbers(
        grouped.sortWithinPartitions(desc("is_new"), natural_key),
        col("is_new"),
        top=F.max("_highest"),
    )
    assigned_sk = coalesce(surrogate_key, col("_number") + (metrics["top"] or 0)).alias(
        surrogate_key
    )
    return numbered.filter(isnotnull(natural_key)).select(
        natural_key, assigned_sk, "is_new"
    )


def _assign_row_numbers(
    sorted_df: DataFrame, condition: Column, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Assign a sequential ``_number``, starting at 1, to the rows matching ``condition``.

    Those rows must come first in each sorted range partition. The data is materialized to fix the partition
    boundaries, then each partition's row indexes are offset by the counts of the preceding partitions.
    """
    ranked = sorted_df.withColumns(
        {"_range": spark_partition_id(), "_rank": row_index_in_partition()}
    )
    path = new_scratch_path(sorted_df.sparkSession, "numbered")
    last_partition = F.max(when(condition, col("_range")))
    saved_df, metrics = save_with_metrics(
        ranked, path, last_range=last_partition, **metric_exprs
    )
    preceding_ids = range(metrics["last_range"] or 0)
    sizes = (
        dict(saved_df.filter(condition).groupBy("_range").count().collect())
        if preceding_ids
        else {}
    )
    offsets_sql = ", ".join(
        f"{offset}L"
        for offset in accumulate(
            (sizes.get(index, 0) for index in preceding_ids), initial=1
        )
    )
    return (
        saved_df.withColumn(
            "_number", expr(f"get(array({offsets_sql}), _range) + _rank")
        ).drop("_range", "_rank"),
        metrics,
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    chunk: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value_col`` per key up to and including each ``order_col`` value.

    ``chunk`` must be non-decreasing in ``order_col``. Chunks are summed independently, and only their totals
    are combined per key.
    """
    df = df.withColumn("_chunk", chunk)
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*keys, "_chunk")
        .agg(F.sum(value_col).alias("_total"))
        .select(
            *keys,
            "_chunk",
            coalesce(F.sum("_total").over(preceding_chunks), lit(0)).alias("_offset"),
        )
    )
    partial_sums = df.withColumn(
        output_col,
        F.sum(value_col).over(Window.partitionBy(*keys, "_chunk").orderBy(order_col)),
    )
    joined = join_aggregate(partial_sums, offsets, [*keys, "_chunk"])
    return joined.withColumn(output_col, col(output_col) + col("_offset")).drop(
        "_chunk", "_offset"
    )
