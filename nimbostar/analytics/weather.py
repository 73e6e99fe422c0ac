"""Weather reports that aggregate the fact table's individual readings by day and region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    grouping,
    isnull,
    mode,
    to_date,
    try_divide,
    when,
)

from nimbostar.operators.lookup import lookup_optional, lookup_required


def facts_per_day(dates: DataFrame, weather: DataFrame, air: DataFrame) -> DataFrame:
    """Return the date dimension with daily counts of weather and air facts."""
    sources = {
        "weather_facts": (weather, col("observation_date")),
        "air_facts": (air, to_date("observation_time")),
    }
    counts = dates
    for name, (facts, day) in sources.items():
        counts = counts.join(
            facts.groupBy(day.alias("full_date")).agg(count("*").alias(name)),
            "full_date",
            "left",
        )
    return counts.fillna(0, list(sources)).select(*dates.columns, *sources)


def daily_summary(
    weather: DataFrame, locations: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Compute weather metrics and the most frequent condition (lowest id on a tie) per location and day."""
    enriched = lookup_required(weather, locations, "location_sk", "location_id")
    daily = (
        lookup_optional(enriched, conditions, "condition_sk", "condition_id")
        .groupBy("location_id", "observation_date")
        .agg(
            count("*").alias("readings"),
            F.min("temp_c").alias("min_temp_c"),
            F.max("temp_c").alias("max_temp_c"),
            avg("temp_c").alias("mean_temp_c"),
            avg("humidity_pct").alias("mean_humidity_pct"),
            F.max("precip_mm").alias("max_precip_mm"),
            F.max("gust_kph").alias("max_gust_kph"),
            mode("condition_id", deterministic=True).alias("condition_id"),
        )
    )
    return (
        lookup_optional(daily, conditions, "condition_id", "condition_text")
        .select(*daily.columns, "condition_text")
        .withColumnsRenamed(
            {
                "condition_id": "main_condition_id",
                "condition_text": "main_condition_text",
            }
        )
    )


def region_rollup(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up daily weather by region, by country and overall; ``scope_name`` gives the grouping level.

    Facts are pre-aggregated per location. Each location belongs to one region, so counting those rows gives
    the distinct location count at every level.
    """
    per_location = weather.groupBy("observation_date", "location_sk").agg(
        count("*").alias("readings"),
        F.sum("temp_c").alias("temp_sum"),
        count("temp_c").alias("temps"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
        count_if(col("precip_mm") > 0).alias("wet_readings"),
    )
    group_cols = ["observation_date", "country", "region"]
    scope = (
        when(grouping("country") == 1, "all")
        .when(grouping("region") == 1, "country")
        .otherwise("region")
    )
    metrics = {
        "readings": F.sum("readings"),
        "locations": count("*"),
        "mean_temp_c": try_divide(F.sum("temp_sum"), F.sum("temps")),
        "min_temp_c": F.min("min_temp_c"),
        "max_temp_c": F.max("max_temp_c"),
        "wet_readings": F.sum("wet_readings"),
    }
    return (
        lookup_optional(per_location, locations, "location_sk", "country", "region")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            scope.alias("scope_name"),
            *(metric.alias(name) for name, metric in metrics.items())
        )
        .select("observation_date", "scope_name", "country", "region", *metrics)
    )


def condition_distribution(
    weather: DataFrame, locations: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Count readings per region and condition, with a day/night breakdown and the share of the region's total."""
    enriched = lookup_optional(weather, locations, "location_sk", "region")
    counts = (
        lookup_optional(
            enriched, conditions, "condition_sk", "condition_id", "condition_text"
        )
        .groupBy("region", "condition_id", "condition_text")
        .agg(
            count("*").alias("readings"),
            count_if("is_day").alias("day_readings"),
            count_if(~col("is_day")).alias("night_readings"),
            count_if(isnull("is_day")).alias("unknown_readings"),
        )
    )
    return counts.withColumn(
        "region_share",
        col("readings") / F.sum("readings").over(Window.partitionBy("region")),
    )
