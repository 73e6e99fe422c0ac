"""Queries that run reports, approximate aggregations and ML models on a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nimbostar.analytics import air, models, sketches, weather
from nimbostar.queries.snapshot import Snapshot
from nimbostar.sources.scratch import save

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START_DATE = date(2025, 2, 27)

_WEATHER_STAR = ("fact_weather_daily", "dim_location", "dim_weather_condition")


def daily_weather_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize weather by location and day."""
    return weather.daily_summary(*Snapshot(spark, folder).tables(*_WEATHER_STAR))


def daily_air_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize air quality by location and day."""
    return air.daily_summary(
        *Snapshot(spark, folder).tables("fact_air_quality_daily", "dim_location")
    )


def region_weather_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up daily weather by region, by country and overall."""
    return weather.region_rollup(
        *Snapshot(spark, folder).tables("fact_weather_daily", "dim_location")
    )


def condition_mix_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of weather conditions in each region."""
    return weather.condition_distribution(
        *Snapshot(spark, folder).tables(*_WEATHER_STAR)
    )


def air_with_latest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each air quality reading to the latest weather observation for its location."""
    tables = Snapshot(spark, folder).tables(
        "fact_air_quality_daily", "fact_weather_daily", "dim_location"
    )
    return air.with_latest_weather(*tables)


def rolling_pm25_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trailing 24-hour PM2.5 mean and maximum per location at each air quality reading."""
    return air.rolling_pm25(Snapshot(spark, folder).table("fact_air_quality_daily"))


def most_polluted_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three locations by peak PM2.5 for each region and day."""
    return air.top_polluted_locations(
        *Snapshot(spark, folder).tables("fact_air_quality_daily", "dim_location")
    )


def approx_pollutant_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of each pollutant per region."""
    return sketches.pollutant_quantiles(
        *Snapshot(spark, folder).tables("fact_air_quality_daily", "dim_location")
    )


def approx_feed_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per run date and estimate distinct location and reading counts from the stored sketches."""
    snapshot = Snapshot(spark, folder)
    sketches_df = sketches.daily_sketches(snapshot.table("raw_feed"))
    return sketches.estimate_cardinalities(
        save(sketches_df, f"{snapshot.workspace().folders.raw}/daily_sketches")
    )


def approx_heavy_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: locations that are fetched far more often than others."""
    return sketches.heavy_hitter_locations(Snapshot(spark, folder).table("raw_feed"))


def climate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group locations into five clusters by climate."""
    return models.climate_clusters(Snapshot(spark, folder).table("fact_weather_daily"))


def forecast_next_day_pm25(
    spark: SparkSession, folder: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return one-day-ahead PM2.5 forecasts for each location alongside the actual values."""
    fact_dfs = Snapshot(spark, folder).tables(
        "fact_air_quality_daily", "fact_weather_daily"
    )
    return models.forecast_pm25(*fact_dfs, holdout_start)


def impute_missing_conditions(
    spark: SparkSession, folder: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the weather condition for facts where it is missing and for labeled holdout facts."""
    return models.impute_conditions(
        Snapshot(spark, folder).table("fact_weather_daily"), holdout_start
    )
