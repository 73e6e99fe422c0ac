"""Column names and table schemas for the feed, the star schema and the warehouse."""

from datetime import date

SOURCE_SYSTEM = "weather_service"

# Time zone for epoch conversions, load timestamps and the ledger, unless a job overrides it.
DEFAULT_ZONE = "+07:00"

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2029, 12, 31)

# The columns of a daily feed file, in file order.
FEED_COLUMNS = (
    "execution_id",
    "location_name",
    "location_code",
    "region",
    "country",
    "lat",
    "lon",
    "tz_id",
    "localtime_epoch",
    "local_time",
    "temp_c",
    "temp_f",
    "feels_like_c",
    "feels_like_f",
    "humidity",
    "wind_kph",
    "wind_mph",
    "wind_degree",
    "wind_dir",
    "gust_kph",
    "gust_mph",
    "pressure_mb",
    "pressure_in",
    "precip_mm",
    "precip_in",
    "cloud",
    "uv",
    "vis_km",
    "vis_miles",
    "is_day",
    "condition_text",
    "condition_icon",
    "condition_code",
    "aqi_us",
    "aqi_gb",
    "pm2_5",
    "pm10",
    "co",
    "no2",
    "o3",
    "so2",
    "last_updated",
    "extract_time",
)

# The same columns as named in the CSV header; LOCALTIME is a reserved word in many databases.
FEED_HEADER = tuple(
    "localtime" if name == "local_time" else name for name in FEED_COLUMNS
)

# Floating-point weather measures: feed column -> fact column.
MEASURES = {
    "temp_c": "temp_c",
    "temp_f": "temp_f",
    "feels_like_c": "feelslike_c",
    "feels_like_f": "feelslike_f",
    "pressure_mb": "pressure_mb",
    "pressure_in": "pressure_in",
    "precip_mm": "precip_mm",
    "precip_in": "precip_in",
    "uv": "uv_index",
    "vis_km": "vis_km",
    "vis_miles": "vis_miles",
    "wind_kph": "wind_kph",
    "wind_mph": "wind_mph",
    "gust_kph": "gust_kph",
    "gust_mph": "gust_mph",
}
POLLUTANTS = ("pm2_5", "pm10", "co", "no2", "o3", "so2")

# Measurement columns of the two fact tables.
NUMERIC_WEATHER_READINGS = (*MEASURES.values(), "humidity_pct", "cloud_pct", "wind_deg")
WEATHER_READINGS = ("is_day", *NUMERIC_WEATHER_READINGS, "wind_dir")
AIR_READINGS = (*POLLUTANTS, "us_epa_index", "gb_defra_index")

FACT_KEY = ("location_sk", "observation_time")

# Natural key -> surrogate key for each dimension.
SURROGATE_KEYS = {"location_id": "location_sk", "condition_id": "condition_sk"}


def ddl(columns, data_type: str) -> str:
    """Build a DDL schema string for columns that share a data type."""
    return ", ".join(f"`{name}` {data_type}" for name in columns)


DIM_LOCATION = (
    "location_sk bigint, location_id string, city string, region string, country string, "
    "lat double, lon double, tz_id string, local_time timestamp_ntz, localtime_epoch bigint, "
    "hash_key string, updated_at timestamp_ntz"
)
DIM_CONDITION = (
    "condition_sk bigint, condition_id string, condition_code int, condition_text string, "
    "condition_icon string, hash_key string, updated_at timestamp_ntz"
)

_LINEAGE_DDL = "batch_id string, source_system string, loaded_at timestamp_ntz"

FACT_WEATHER = (
    "location_sk bigint, condition_sk bigint, date_sk bigint, observation_date date, "
    f"observation_time timestamp_ntz, is_day boolean, {ddl(MEASURES.values(), 'double')}, "
    f"humidity_pct smallint, cloud_pct smallint, wind_deg int, wind_dir string, {_LINEAGE_DDL}"
)
FACT_AIR = (
    f"location_sk bigint, date_sk bigint, observation_time timestamp_ntz, {ddl(POLLUTANTS, 'double')}, "
    f"us_epa_index int, gb_defra_index int, {_LINEAGE_DDL}"
)
RUN_CONFIGS = (
    "config_id bigint, config_name string, site string, process_type string, "
    "source_path string, target_path string, is_active boolean"
)
