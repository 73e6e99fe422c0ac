"""Find maximal runs of consecutive rows with equal values (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    struct,
)

from nimbostar.operators.lookup import join_aggregate
from nimbostar.sources.scratch import materialize


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    chunk: Column,
    carry: Sequence[str] = (),
    min_length: int = 1,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with equal ``values`` within a key.

    Besides the keys and values, each run has its 1-based ``stretch_no`` within the key, its ``length``,
    and three structs of the ``order`` and ``carry`` columns: its ``first`` row, its ``last`` row and
    the row ``following`` it, if any. Runs shorter than ``min_length`` are numbered but not returned.

    ``order`` must be unique within a key, and ``chunk`` must be non-decreasing in ``order``. Chunks are
    scanned independently and then merged using one summary row each, so a hot key is spread over as
    many tasks as it has chunks.
    """
    chunked = df.select(
        *keys,
        chunk.alias("_chunk"),
        struct(*order, *carry).alias("_row"),
        struct(*values).alias("_value"),
    )
    # Only partial runs at a chunk boundary can grow when chunks are merged.
    meets_min_length = col("length") >= min_length
    at_boundary = (col("_piece") == 1) | isnull("following")
    partial_runs = materialize(
        _pieces(chunked, keys, order).filter(meets_min_length | at_boundary),
        "stretch-pieces",
    )
    with_offsets = join_aggregate(
        partial_runs, _compute_chunk_offsets(partial_runs, keys), [*keys, "_chunk"]
    )
    following = coalesce("following", "_next_chunk_first")
    return (
        with_offsets.groupBy(
            *keys, (col("_offset") + col("_piece")).alias("stretch_no"), "_value"
        )
        .agg(
            F.sum("length").alias("length"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            max_by(following, "last").alias("following"),
        )
        .filter(meets_min_length)
        .select(*keys, "stretch_no", "_value.*", "length", "first", "last", "following")
    )


def _pieces(chunked: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the partial runs within each chunk, numbered from 1."""
    chunk_window = Window.partitionBy(*keys, "_chunk")
    row_window = chunk_window.orderBy(*(f"_row.{name}" for name in order))
    is_run_start = ~col("_value").eqNullSafe(lag("_value").over(row_window))
    return (
        chunked.withColumn("_starts", is_run_start)
        .withColumn(
            "_piece",
            count_if("_starts").over(
                row_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_chunk", "_piece")
        .agg(
            F.min("_value").alias("_value"),
            count("*").alias("length"),
            F.min("_row").alias("first"),
            F.max("_row").alias("last"),
        )
        .withColumn("following", lead("first").over(chunk_window.orderBy("_piece")))
    )


def _compute_chunk_offsets(partial_runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each chunk's run number offset and the first row of the next chunk."""
    chunks = partial_runs.groupBy(*keys, "_chunk").agg(
        F.max("_piece").alias("_pieces"),
        F.min("first").alias("first"),
        min_by("_value", "_piece").alias("_opens_with"),
        max_by("_value", "_piece").alias("_closes_with"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_chunk")
    continues_run = col("_opens_with").eqNullSafe(lag("_closes_with").over(key_window))
    return chunks.withColumn(
        "_begun", col("_pieces") - continues_run.cast("int")
    ).select(
        *keys,
        "_chunk",
        (F.sum("_begun").over(key_window) - col("_pieces")).alias("_offset"),
        lead("first").over(key_window).alias("_next_chunk_first"),
    )
