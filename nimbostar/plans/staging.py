"""Staging layer: the latest valid raw row per key, typed and hashed.

Rows are deduplicated while still strings, so only the retained rows are parsed. Hashes are computed from the
feed's string values. Building the wide projections takes longer than running a small load,
so each one is cached.
"""

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_date

from nimbostar.functions import with_pushdown_barrier
from nimbostar.functions.cells import (
    EPOCH_PATTERN,
    flag_to_boolean,
    guarded_decimal,
    guarded_integer,
    strict_cast,
)
from nimbostar.functions.changes import change_hash, hash_id
from nimbostar.functions.naming import recency
from nimbostar.functions.payload import LOAD_ID_FIELD, payload_field
from nimbostar.functions.times import (
    SENTINEL_TIME,
    epoch_to_timestamp,
    time_or_sentinel,
)
from nimbostar.operators.latest import get_latest_per_key
from nimbostar.schema import FEED_COLUMNS, FEED_HEADER, MEASURES, POLLUTANTS

# The input columns for each table's hash_key, in hash order.
LOCATION_HASH = ("location_name", "region", "country", "lat", "lon", "local_time")
CONDITION_HASH = ("condition_code", "condition_text", "condition_icon")
OBSERVATION_HASH = (
    "temp_c",
    "humidity",
    "precip_mm",
    "uv",
    "wind_kph",
    "pressure_mb",
    "vis_km",
    "is_day",
)
AIR_QUALITY_HASH = ("co", "no2", "pm2_5", "pm10", "aqi_us")

# Column names already used by raw and staged observations. Promoted measures must not collide with them.
RESERVED_NAMES = (
    *FEED_COLUMNS,
    *FEED_HEADER,
    LOAD_ID_FIELD,
    "site",
    "arrival",
    "raw_payload",
    "bad_columns",
    "recency",
    "observation_id",
    "location_id",
    "condition_id",
    "hash_key",
    "record_status",
    "merge_action",
    "day",
)


@cache
def _recency_order() -> Column:
    return recency("batch_id", struct("site", "arrival"))


def _get_latest_valid_rows(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    valid_df = raw.filter("bad_columns is null").withColumn("recency", _recency_order())
    return get_latest_per_key(
        valid_df.drop("site", "arrival", "raw_payload", "bad_columns"),
        keys,
        ["recency"],
    )


def _lineage_columns(hash_columns: Sequence[str]) -> list[Column | str]:
    status = lit("pending").alias("record_status")
    return [
        change_hash(*hash_columns).alias("hash_key"),
        "batch_id",
        status,
        "source_system",
    ]


def _parse_epoch() -> Column:
    return guarded_integer("localtime_epoch", "bigint", EPOCH_PATTERN)


@cache
def _location_columns(zone: str) -> list[Column | str]:
    return [
        col("location_name").alias("location_id"),
        col("location_name").alias("city"),
        "region",
        "country",
        strict_cast("lat", "double").alias("lat"),
        strict_cast("lon", "double").alias("lon"),
        "tz_id",
        epoch_to_timestamp(_parse_epoch(), zone).alias("local_time"),
        _parse_epoch().alias("localtime_epoch"),
        *_lineage_columns(LOCATION_HASH),
    ]


def conform_locations(raw: DataFrame, zone: str) -> DataFrame:
    """Return the latest valid row per location name. ``local_time`` is its epoch converted to time zone ``zone``."""
    return _get_latest_valid_rows(raw, ["location_name"]).select(
        _location_columns(zone)
    )


@cache
def _condition_columns() -> list[Column | str]:
    return [
        col("condition_code").alias("condition_id"),
        strict_cast("condition_code", "int").alias("condition_code"),
        "condition_text",
        "condition_icon",
        *_lineage_columns(CONDITION_HASH),
    ]


def conform_conditions(raw: DataFrame) -> DataFrame:
    """Return the latest valid row per condition code, compared as a string so ``213`` and ``0213`` remain distinct."""
    return _get_latest_valid_rows(
        raw.filter("condition_code is not null"), ["condition_code"]
    ).select(_condition_columns())


@cache
def _observation_columns(*promoted: str) -> list[Column | str]:
    return [
        hash_id("location_name", "last_updated").alias("observation_id"),
        col("location_name").alias("location_id"),
        "last_updated",
        col("condition_code").alias("condition_id"),
        to_date("observation_time").alias("observation_date"),
        "observation_time",
        flag_to_boolean("is_day").alias("is_day"),
        *(
            guarded_decimal(source_column).alias(name)
            for source_column, name in MEASURES.items()
        ),
        strict_cast("humidity", "smallint").alias("humidity_pct"),
        strict_cast("cloud", "smallint").alias("cloud_pct"),
        guarded_integer("wind_degree").alias("wind_deg"),
        "wind_dir",
        *(guarded_decimal(name).alias(name) for name in promoted),
        *_lineage_columns(OBSERVATION_HASH),
        "recency",
    ]


def conform_observations(raw: DataFrame, promoted: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by location and timestamp string. ``recency`` later resolves strings that parse to the same time.

    The ``promoted`` measures have no column in the raw table, so they are extracted from its payload.
    """
    raw = raw.withColumns(
        {name: payload_field("raw_payload", name) for name in promoted}
    )
    latest_df = _get_latest_valid_rows(raw, ["location_name", "last_updated"])
    timestamped_df = latest_df.withColumn(
        "observation_time", with_pushdown_barrier(time_or_sentinel("last_updated"))
    )
    return timestamped_df.select(_observation_columns(*promoted))


def air_time(zone: str) -> Column:
    """Return the timestamp of a raw air quality reading: its feed row's epoch converted to time zone ``zone``."""
    return epoch_to_timestamp(_parse_epoch(), zone, default=SENTINEL_TIME)


@cache
def _air_columns(zone: str) -> list[Column | str]:
    return [
        hash_id("location_name", "batch_id").alias("aq_id"),
        col("location_name").alias("location_id"),
        air_time(zone).alias("observation_time"),
        *(strict_cast(name, "double").alias(name) for name in POLLUTANTS),
        strict_cast("aqi_us", "int").alias("us_epa_index"),
        strict_cast("aqi_gb", "int").alias("gb_defra_index"),
        *_lineage_columns(AIR_QUALITY_HASH),
        "recency",
    ]


def conform_air_quality(raw: DataFrame, zone: str) -> DataFrame:
    """Return the latest valid row per location and batch."""
    return _get_latest_valid_rows(
        raw.filter("batch_id is not null"), ["location_name", "batch_id"]
    ).select(_air_columns(zone))


def build_staging_table(
    part: str, raw: DataFrame, zone: str, promoted: Sequence[str] = ()
) -> DataFrame:
    """Build the staging table for the given dimension or fact from its raw table."""
    transforms = {
        "locations": partial(conform_locations, zone=zone),
        "conditions": conform_conditions,
        "weather": partial(conform_observations, promoted=promoted),
        "air": partial(conform_air_quality, zone=zone),
    }
    return transforms[part](raw)
