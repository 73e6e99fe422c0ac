"""Queries that replay a snapshot through the streaming jobs in several batches, restarting between batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from nimbostar.functions.cells import trimmed
from nimbostar.functions.naming import run_day
from nimbostar.functions.times import timestamp_ntz_to_micros
from nimbostar.queries.snapshot import STAR, WAREHOUSE, Snapshot, replay_as_stream
from nimbostar.schema import AIR_READINGS, FACT_KEY
from nimbostar.sources.feed import file_day, collect_file_days, write_lines
from nimbostar.streaming import run_available_now, loads, views

INGESTED_COLUMNS = (
    "file_path",
    "execution_id",
    "location_name",
    "region",
    "lat",
    "localtime_epoch",
    "temp_c",
    "gust_kph",
    "condition_text",
    "condition_icon",
    "pm2_5",
    "last_updated",
    "extract_time",
)
DELIVERY_COLUMNS = (
    "execution_id",
    "location_name",
    "last_updated",
    "localtime_epoch",
    "temp_c",
    "humidity",
    "pm2_5",
    "extract_time",
)


def stream_ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed files in two batches, split by file date, and return the ingested rows."""
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.workspace()
    days = collect_file_days(snapshot.lines())
    for batch in filter(None, (days[: len(days) // 2], days[len(days) // 2 :])):
        write_lines(
            snapshot.lines().filter(file_day("file_path").between(batch[0], batch[-1])),
            workspace.folders.inbox,
        )
        loads.ingest_files(workspace)
    return loads.ingested_rows_table(workspace).read().select(*INGESTED_COLUMNS)


def stream_upsert_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw feed into the star schema in run date order and return the weather facts."""
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.workspace(
        "dim_location", "dim_weather_condition", "fact_weather_daily"
    )
    sort_key = coalesce(run_day(trimmed("execution_id")).cast("int"), lit(-1))
    replay_as_stream(
        workspace,
        snapshot.table("raw_feed"),
        sort_key,
        lambda df: loads.upsert_star(workspace, df, ("weather",)),
    )
    facts_df = workspace.star.with_natural_keys(workspace.star.weather.read())
    return facts_df.select(
        "location_id",
        "observation_time",
        "condition_id",
        "temp_c",
        "pressure_mb",
        "wind_kph",
    )


def stream_feed_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed files through to the warehouse one day at a time and return its air quality facts."""
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.workspace(*STAR, *WAREHOUSE)
    for day in collect_file_days(snapshot.lines()):
        write_lines(snapshot.lines(day), workspace.folders.inbox)
        run_available_now(spark, loads.feed_to_warehouse(workspace))
    air_df = workspace.warehouse.with_natural_keys(workspace.warehouse.air.read())
    return air_df.select("location_id", "observation_time", *AIR_READINGS, "batch_id")


def _replay_into_view(
    view: views.MaterializedView, df: DataFrame, sort_key: Column
) -> DataFrame:
    replay_as_stream(view.space, df, sort_key, view.writer)
    return view.table.read()


def stream_current_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw feed and return the latest weather observation for each location."""
    snapshot = Snapshot(spark, folder)
    return _replay_into_view(
        views.CurrentConditions(snapshot.workspace()),
        snapshot.table("raw_feed"),
        col("row_id"),
    )


def stream_drop_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw feed and return the deduplicated rows."""
    snapshot = Snapshot(spark, folder)
    deduped_df = _replay_into_view(
        views.DeduplicatedFeed(snapshot.workspace()),
        snapshot.table("raw_feed"),
        col("row_id"),
    )
    return deduped_df.select(*DELIVERY_COLUMNS)


def stream_hourly_region_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw feed and return hourly weather aggregates per region."""
    snapshot = Snapshot(spark, folder)
    view = views.HourlyRegionWeather(
        snapshot.workspace(), snapshot.table("dim_location")
    )
    return _replay_into_view(view, snapshot.table("raw_feed"), col("row_id")).drop(
        "temp_rows", "last_batch"
    )


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the API responses in event-time order and return error metrics per sliding window."""
    snapshot = Snapshot(spark, folder)
    status_df = snapshot.table("api_responses").select("fetched_at", "http_status")
    return _replay_into_view(
        views.FetchHealth(snapshot.workspace()),
        status_df,
        timestamp_ntz_to_micros("fetched_at"),
    ).drop("last_batch")


def stream_pollution_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the air quality facts in event-time order and return unhealthy readings sessionized into episodes."""
    snapshot = Snapshot(spark, folder)
    readings_df = snapshot.table("fact_air_quality_daily").select(
        *FACT_KEY, "us_epa_index", "pm2_5"
    )
    return _replay_into_view(
        views.PollutionEpisodes(snapshot.workspace()),
        readings_df,
        timestamp_ntz_to_micros("observation_time"),
    )
