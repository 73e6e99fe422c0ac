"""Fact table quality checks: referential integrity, unit consistency, coverage and warehouse reconciliation."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from nimbostar.functions.changes import field_change_flags, concat_flagged_names
from nimbostar.functions.geo import is_valid_coordinate
from nimbostar.functions.times import date_key, seconds_between
from nimbostar.operators.lookup import lookup_optional, lookup_required
from nimbostar.operators.neighbors import nearest_neighbors
from nimbostar.operators.stretches import find_consecutive_runs
from nimbostar.schema import FACT_KEY, WEATHER_READINGS

KM_PER_MILE = 1.609344
MILLIBAR_PER_INCH = 33.8639
MM_PER_INCH = 25.4


class UnitPair(NamedTuple):
    """A unit conversion: imperial = metric * times / per + plus. ``limit`` is the tolerance for API rounding."""

    metric: str
    imperial: str
    limit: float
    times: float = 1.0
    per: float = 1.0
    plus: float = 0.0


UNIT_PAIRS = (
    UnitPair("temp_c", "temp_f", 0.25, times=1.8, plus=32.0),
    UnitPair("feelslike_c", "feelslike_f", 0.25, times=1.8, plus=32.0),
    UnitPair("wind_kph", "wind_mph", 0.25, per=KM_PER_MILE),
    UnitPair("gust_kph", "gust_mph", 0.25, per=KM_PER_MILE),
    UnitPair("vis_km", "vis_miles", 1.05, per=KM_PER_MILE),
    UnitPair("pressure_mb", "pressure_in", 0.025, per=MILLIBAR_PER_INCH),
    UnitPair("precip_mm", "precip_in", 0.025, per=MM_PER_INCH),
)

STUCK_SENSOR_COLUMNS = ("temp_c", "humidity_pct", "pressure_mb", "wind_kph")


def find_unit_mismatches(weather: DataFrame) -> DataFrame:
    """Return one row per fact and column pair whose metric and imperial values disagree beyond the tolerance."""
    comparisons = (
        struct(
            lit(pair.imperial).alias("imperial_column"),
            col(pair.metric).alias("metric_value"),
            col(pair.imperial).alias("imperial_value"),
            (col(pair.metric) * pair.times / pair.per + pair.plus).alias(
                "expected_value"
            ),
            lit(pair.limit).alias("allowed"),
        )
        for pair in UNIT_PAIRS
    )
    comparison_rows = weather.select(*FACT_KEY, inline(array(*comparisons)))
    return comparison_rows.filter(
        "abs(imperial_value - expected_value) > allowed"
    ).drop("allowed")


def audit_integrity(
    facts: DataFrame, locations: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Count facts per day with an orphaned foreign key, an inconsistent date or a missing batch ID."""
    fact_day = to_date("observation_time")
    has_date_mismatch = col("date_sk") != date_key(fact_day)
    if "observation_date" in facts.columns:
        has_date_mismatch |= col("observation_date") != fact_day
    is_missing_condition = lit(False)
    if "condition_sk" in facts.columns:
        facts = lookup_optional(facts, conditions, "condition_sk", "condition_id")
        is_missing_condition = isnull("condition_id")

    violations = {
        "without_condition": is_missing_condition,
        "wrong_date": has_date_mismatch,
        "without_batch": isnull("batch_id"),
    }
    location_counts = facts.groupBy(fact_day.alias("fact_day"), "location_sk").agg(
        count("*").alias("facts"),
        *(count_if(predicate).alias(name) for name, predicate in violations.items()),
    )
    is_orphan = isnull("location_id")
    return (
        lookup_optional(location_counts, locations, "location_sk", "location_id")
        .groupBy("fact_day")
        .agg(
            F.sum("facts").alias("facts"),
            F.sum(when(is_orphan, col("facts")).otherwise(0)).alias("orphan_facts"),
            count_if(is_orphan).alias("orphan_locations"),
            *(F.sum(name).alias(name) for name in violations),
        )
    )


def reconcile_facts(star: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return weather facts that are missing from the star schema or the warehouse, or that differ between them."""
    compared_columns = ("condition_sk", *WEATHER_READINGS)

    def select_for_comparison(facts: DataFrame, side: str) -> DataFrame:
        return facts.select(
            *FACT_KEY,
            struct(*compared_columns).alias(side),
            col("batch_id").alias(f"{side}_batch_id"),
        )

    star_row = col("star")
    warehouse_row = col("warehouse")
    finding = (
        when(warehouse_row.isNull(), "unpublished")
        .when(star_row.isNull(), "surplus")
        .otherwise("different")
    )
    changed_columns = when(
        finding == "different",
        concat_flagged_names(
            field_change_flags(star_row, warehouse_row, compared_columns)
        ),
    )
    return (
        select_for_comparison(star, "star")
        .join(
            select_for_comparison(warehouse, "warehouse"), list(FACT_KEY), "full_outer"
        )
        .filter(~star_row.eqNullSafe(warehouse_row))
        .withColumns({"finding": finding, "changed_columns": changed_columns})
        .select(
            *FACT_KEY,
            "finding",
            "changed_columns",
            "star_batch_id",
            "warehouse_batch_id",
        )
    )


def find_observation_gaps(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each location's date ranges with no readings, within the period covered by the facts."""
    bounds = weather.agg(F.min("observation_date"), F.max("observation_date")).first()
    period_start, period_end = (lit(bound).cast("date") for bound in bounds)
    observed_days = weather.select(
        "location_sk", col("observation_date").alias("day")
    ).distinct()
    location_days = lookup_required(
        observed_days, locations, "location_sk", "location_id"
    ).select("location_id", "day")
    # Add a sentinel row on the day after the period ends to close each location's trailing gap.
    location_days = location_days.unionByName(
        locations.select("location_id", date_add(period_end, 1).alias("day"))
    )

    # After deduplication, each window partition has one row per day regardless of the number of readings.
    day_after_previous = date_add(
        lag("day").over(Window.partitionBy("location_id").orderBy("day")), 1
    )
    gap_start = col("first_day")
    gap_end = col("last_day")
    gap_kind = (
        when((gap_start == period_start) & (gap_end == period_end), "never")
        .when(gap_start == period_start, "leading")
        .when(gap_end == period_end, "trailing")
        .otherwise("inner")
    )
    return (
        location_days.withColumns(
            {
                "first_day": coalesce(day_after_previous, period_start),
                "last_day": date_sub("day", 1),
            }
        )
        .filter(gap_start <= gap_end)
        .withColumns(
            {"missing_days": datediff(gap_end, gap_start) + 1, "gap_kind": gap_kind}
        )
        .drop("day")
    )


def find_stuck_sensor_runs(
    weather: DataFrame, min_readings: int = 4, min_span: timedelta = timedelta(days=1)
) -> DataFrame:
    """Find long runs of unchanged sensor readings per location, skipping facts with a null in any checked column."""
    runs = find_consecutive_runs(
        weather.dropna(subset=list(STUCK_SENSOR_COLUMNS)),
        keys=["location_sk"],
        order=["observation_time"],
        values=STUCK_SENSOR_COLUMNS,
        chunk=to_date("observation_time"),
        min_length=min_readings,
    )
    return runs.select(
        "location_sk",
        col("first.observation_time").alias("first_at"),
        col("last.observation_time").alias("last_at"),
        col("length").alias("readings"),
        "temp_c",
    ).filter(seconds_between("first_at", "last_at") >= min_span.total_seconds())


def compare_neighbor_temperatures(
    weather: DataFrame, locations: DataFrame, num_neighbors: int = 5
) -> DataFrame:
    """Compare each location's daily mean temperature with the mean across its nearest neighbors."""
    points = locations.filter(is_valid_coordinate("lat", "lon")).select(
        "location_sk", "lat", "lon"
    )
    daily_means = (
        weather.filter(isnotnull("temp_c"))
        .groupBy("location_sk", "observation_date")
        .agg(avg("temp_c").alias("mean_temp_c"))
    )
    neighbor_means = (
        nearest_neighbors(points, "location_sk", num_neighbors)
        .join(daily_means.withColumnRenamed("location_sk", "neighbor"), "neighbor")
        .groupBy("location_sk", "observation_date")
        .agg(
            count("*").cast("int").alias("neighbors"),
            avg("mean_temp_c").alias("neighbor_temp_c"),
        )
    )
    geolocated_means = daily_means.join(points, "location_sk", "left_semi")
    return geolocated_means.join(
        neighbor_means, ["location_sk", "observation_date"], "left"
    ).fillna(0, ["neighbors"])
