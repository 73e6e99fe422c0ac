"""As-of joins and trailing windows. Both partition by time block to spread hot keys over many tasks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    last,
    lit,
    pmod,
    struct,
    try_divide,
    when,
)

from nimbostar.functions import ColumnOrName
from nimbostar.functions.times import timestamp_ntz_to_micros

# Longer blocks replicate fewer rows across block boundaries; shorter ones split hot keys more finely.
_TOLERANCES_PER_BLOCK = 4


def _micros(duration: timedelta) -> int:
    if duration <= timedelta(0):
        raise ValueError(f"the time span must be positive, not {duration}")
    return duration // timedelta(microseconds=1)


def _block_start(micros: Column, block_size: int) -> Column:
    return micros - pmod(micros, lit(block_size))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: ColumnOrName,
    right_time: ColumnOrName,
    tolerance: timedelta,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time, within ``tolerance``.

    The result has the left columns, the non-key right columns and the match's ``age_micros``; the last two
    are null without a match. Right rows with equal timestamps are resolved by the greatest ``tie_break``.
    Both sides are unioned and sorted per key and block, so no candidate row pairs are generated.
    """
    tolerance_micros = _micros(tolerance)
    block_size = tolerance_micros * _TOLERANCES_PER_BLOCK
    event_time = col("_at")
    right_cols = [name for name in right.columns if name not in keys]

    left_events = left.withColumn(
        "_at", timestamp_ntz_to_micros(left_time)
    ).withColumns({"_block": _block_start(event_time, block_size), "_asks": lit(True)})
    candidate_blocks = array_distinct(
        array(
            _block_start(event_time, block_size),
            _block_start(event_time + tolerance_micros, block_size),
        )
    )
    right_events = (
        right.select(
            *keys,
            timestamp_ntz_to_micros(right_time).alias("_at"),
            struct(*right_cols).alias("_offer"),
        )
        .dropna(subset=[*keys, "_at"])
        .select(
            "*", explode(candidate_blocks).alias("_block"), lit(False).alias("_asks")
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_at", "_asks", *(f"_offer.{name}" for name in tie_break))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = last(when(~col("_asks"), struct("_at", "_offer")), ignorenulls=True).over(
        running_window
    )
    age = event_time - col("_latest._at")
    return (
        left_events.unionByName(right_events, allowMissingColumns=True)
        .withColumn("_latest", latest)
        .filter("_asks")
        .withColumns(
            {
                "_match": when(age <= tolerance_micros, col("_latest._offer")),
                "age_micros": when(age <= tolerance_micros, age),
            }
        )
        .select(*left.columns, "_match.*", "age_micros")
    )


def trailing_statistics(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    duration: timedelta,
) -> DataFrame:
    """Compute each row's rolling ``count``, ``mean`` and ``max`` per key over (time - duration, time].

    Spark recomputes a sliding frame for every row, which is quadratic for a hot key. With time split into
    blocks of one ``duration``, a window is a suffix of the previous block plus a prefix of the current one,
    and both are running aggregates. Each row is therefore replicated into its own block and the next one.
    """
    block_size = _micros(duration)
    micros = col("_micros")
    blocks = (
        df.select(
            *keys,
            time_col,
            value_col,
            timestamp_ntz_to_micros(time_col).alias("_micros"),
        )
        .withColumn("_carried", explode(lit([False, True])))
        .withColumns(
            {
                "_block": _block_start(micros, block_size)
                + when(col("_carried"), block_size).otherwise(0),
                "_offset": pmod(micros, lit(block_size)),
                "_own": when(~col("_carried"), col(value_col)),
                "_earlier": when(col("_carried"), col(value_col)),
            }
        )
    )
    block_window = Window.partitionBy(*keys, "_block")
    prefix_window = block_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = block_window.orderBy(desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def compute_partials(agg_func) -> tuple[Column, Column]:
        return agg_func("_own").over(prefix_window), agg_func("_earlier").over(
            suffix_window
        )

    stats = blocks.select(
        *keys,
        time_col,
        "_carried",
        sum(compute_partials(count)).alias("count"),
        sum(
            coalesce(partial_sum, lit(0)) for partial_sum in compute_partials(F.sum)
        ).alias("_sum"),
        greatest(*compute_partials(F.max)).alias("max"),
    )
    mean = try_divide("_sum", "count").alias("mean")
    return stats.filter(~col("_carried")).select(*keys, time_col, "count", mean, "max")
