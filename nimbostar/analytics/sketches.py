"""Approximate aggregations using fixed-size, mergeable sketches: a single pass with minimal shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from nimbostar.functions.naming import run_day
from nimbostar.operators.lookup import lookup_optional
from nimbostar.plans.raw import normalize_feed
from nimbostar.schema import POLLUTANTS

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2 ** 14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
_HLL_BITS = 14


def pollutant_quantiles(
    air: DataFrame, locations: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p95 and p99 of each pollutant per region."""
    probs = lit(list(QUANTILES.values()))
    summaries = (
        struct(
            count(name).alias("readings"),
            percentile_approx(name, probs, int(1 / rank_error)).alias("estimates"),
        ).alias(name)
        for name in POLLUTANTS
    )
    estimates = (
        col("summary.estimates")[index].alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return (
        lookup_optional(air, locations, "location_sk", "region")
        .groupBy("region")
        .agg(*summaries)
        .unpivot("region", list(POLLUTANTS), "pollutant", "summary")
        .select("region", "pollutant", "summary.readings", *estimates)
        .filter("readings > 0")
    )


def daily_sketches(feed: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of locations and readings for each run day."""
    df = (
        normalize_feed(feed)
        .select(
            run_day("execution_id").alias("run_day"), "location_name", "last_updated"
        )
        .dropna()
    )
    return df.groupBy("run_day").agg(
        count("*").alias("feed_rows"),
        hll_sketch_agg(xxhash64("location_name"), _HLL_BITS).alias("locations"),
        hll_sketch_agg(xxhash64("location_name", "last_updated"), _HLL_BITS).alias(
            "readings"
        ),
    )


def estimate_cardinalities(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts for each run day, plus an ``all`` row from the union of the sketches."""
    overall = sketches.agg(
        lit("all").alias("run_day"),
        coalesce(F.sum("feed_rows"), lit(0)).alias("feed_rows"),
        hll_union_agg("locations").alias("locations"),
        hll_union_agg("readings").alias("readings"),
    )
    return sketches.unionByName(overall).select(
        "run_day",
        "feed_rows",
        hll_sketch_estimate("locations").alias("approx_locations"),
        hll_sketch_estimate("readings").alias("approx_readings"),
    )


def heavy_hitter_locations(feed: DataFrame, support: float = 0.001) -> DataFrame:
    """Return every location name with a relative frequency of at least ``support``, and none below half of it.

    A frequent-items sketch tracking ``16 / support`` names has an error below ``support / 4``, so a threshold
    of ``0.75 * support`` separates the two groups.
    """
    top_k = call_function(
        "approx_top_k",
        col("location_name"),
        lit(int(2 / support)),
        lit(int(16 / support)),
    )
    return (
        normalize_feed(feed)
        .filter(isnotnull("location_name"))
        .agg(top_k.alias("top"), count("*").alias("total_rows"))
        .select(inline("top").alias("location_name", "approx_rows"), "total_rows")
        .filter(col("approx_rows") >= col("total_rows") * support * 0.75)
    )
