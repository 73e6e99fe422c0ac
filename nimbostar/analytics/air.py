"""Air-quality reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    convert_timezone,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    min_by,
    row_number,
    split,
    struct,
    to_date,
)

from nimbostar.operators.lookup import lookup_optional, lookup_required
from nimbostar.operators.timeseries import asof_join, trailing_statistics
from nimbostar.schema import DEFAULT_ZONE, POLLUTANTS

# IANA time zones that Spark accepts but the JVM's list of available zone ids omits.
_UNLISTED_ZONES = ("EST", "HST", "MST", "GMT+0", "GMT-0")
# IANA time zones that the JVM only recognizes under a different name.
_ZONE_ALIASES = {"ROC": "Asia/Taipei"}


def _is_iana_timezone(spark: SparkSession, col_name: str) -> Column:
    """Check whether a column holds an exact IANA time zone name. Spark also accepts offsets and abbreviations."""
    jvm_zones = (
        spark._jvm.java.time.ZoneId.getAvailableZoneIds()
        .toString()
        .strip("[]")
        .split(", ")
    )
    zones = sorted(
        {
            *_UNLISTED_ZONES,
            *(zone for zone in jvm_zones if not zone.startswith("SystemV/")),
        }
    )
    return array_contains(split(lit(" ".join(zones)), " "), col(col_name))


def with_latest_weather(
    air: DataFrame,
    weather: DataFrame,
    locations: DataFrame,
    tolerance: timedelta = timedelta(hours=3),
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """As-of join each air reading to its location's latest weather, looking back at most ``tolerance``.

    Air timestamps are local to ``zone`` and weather timestamps to the station, so both are compared in UTC.
    Stations without a valid time zone default to ``zone``.
    """
    zones = locations.replace(_ZONE_ALIASES, subset="tz_id").filter(
        _is_iana_timezone(air.sparkSession, "tz_id")
    )
    measures = ["temp_c", "wind_kph", "precip_mm"]
    weather_utc = convert_timezone(
        coalesce("tz_id", lit(zone)), lit("UTC"), "observation_time"
    )
    matched = asof_join(
        air.select("location_sk", col("observation_time").alias("air_time"), "pm2_5"),
        lookup_optional(weather, zones, "location_sk", "tz_id").select(
            "location_sk",
            weather_utc.alias("weather_utc"),
            col("observation_time").alias("weather_time"),
            *measures,
        ),
        keys=["location_sk"],
        left_time=convert_timezone(lit(zone), lit("UTC"), "air_time"),
        right_time="weather_utc",
        tolerance=tolerance,
        tie_break=["weather_time"],
    )
    age = expr("age_micros div 1000000").alias("age_seconds")
    return matched.select(
        "location_sk", "air_time", "pm2_5", "weather_time", age, *measures
    )


def rolling_pm25(air: DataFrame) -> DataFrame:
    """Compute the location's trailing 24-hour PM2.5 count, mean and maximum for each air reading."""
    stats = trailing_statistics(
        air, ["location_sk"], "observation_time", "pm2_5", timedelta(hours=24)
    )
    return stats.withColumnsRenamed(
        {"count": "readings_24h", "mean": "mean_pm2_5_24h", "max": "max_pm2_5_24h"}
    )


def top_polluted_locations(
    air: DataFrame, locations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` locations by peak PM2.5 per region and day, breaking ties by ``location_id``."""
    peaks = (
        air.filter(isnotnull("pm2_5"))
        .groupBy("location_sk", to_date("observation_time").alias("fact_day"))
        .agg(
            F.max("pm2_5").alias("peak_pm2_5"),
            min_by("observation_time", struct(-col("pm2_5"), "observation_time")).alias(
                "peak_at"
            ),
        )
    )
    # Spark applies the window's top-N limit within each task before the shuffle.
    rank_window = Window.partitionBy("region", "fact_day").orderBy(
        desc("peak_pm2_5"), "location_id"
    )
    return (
        lookup_required(peaks, locations, "location_sk", "location_id", "region")
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select("region", "fact_day", "rank_no", "location_id", "peak_pm2_5", "peak_at")
    )


def daily_summary(air: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each pollutant's mean and the maximum of both air-quality indices per location and day."""
    daily = air.groupBy(
        "location_sk", to_date("observation_time").alias("fact_day")
    ).agg(
        count("*").alias("readings"),
        *(avg(name).alias(f"mean_{name}") for name in POLLUTANTS),
        *(
            F.max(name).alias(f"max_{name}")
            for name in ("us_epa_index", "gb_defra_index")
        ),
    )
    return lookup_required(daily, locations, "location_sk", "location_id").select(
        "location_id", *daily.columns[1:]
    )
