"""Build the dimension and fact rows to merge from staging into the star schema."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from nimbostar.functions.times import timestamp_ntz_lit, parse_time
from nimbostar.operators.calendar import Calendar
from nimbostar.operators.latest import get_latest_per_key
from nimbostar.operators.lookup import lookup_optional, lookup_required
from nimbostar.operators.merge import MergeRule
from nimbostar.operators.numbering import build_key_table
from nimbostar.plans.raw import normalize_valid_rows
from nimbostar.schema import AIR_READINGS, FACT_KEY, SURROGATE_KEYS, WEATHER_READINGS

_STAGING_ONLY_COLUMNS = (
    "observation_id",
    "aq_id",
    "location_id",
    "condition_id",
    "last_updated",
    "hash_key",
    "record_status",
)


@dataclass(frozen=True)
class StarRules:
    """Merge rules per table: the columns used for change detection and the columns to update.

    By default, a location's country and time zone and an air fact's pm10 are never updated, and a weather
    correction that changes none of the four compared columns is ignored. Add columns to a rule to change this.
    """

    locations: MergeRule = MergeRule(
        keys=("location_id",),
        compare=("hash_key", "localtime_epoch"),
        update=(
            "city",
            "region",
            "lat",
            "lon",
            "local_time",
            "localtime_epoch",
            "hash_key",
            "updated_at",
        ),
    )
    conditions: MergeRule = MergeRule(
        keys=("condition_id",),
        compare=("hash_key",),
        update=("condition_text", "condition_icon", "hash_key", "updated_at"),
    )
    weather: MergeRule = MergeRule(
        keys=FACT_KEY,
        compare=("temp_c", "condition_sk", "pressure_mb", "wind_kph"),
        update=("condition_sk", *WEATHER_READINGS, "batch_id", "loaded_at"),
    )
    air: MergeRule = MergeRule(
        keys=FACT_KEY,
        compare=("pm2_5", "co"),
        update=(
            *(name for name in AIR_READINGS if name != "pm10"),
            "batch_id",
            "loaded_at",
        ),
    )

    def promoting(self, readings: Sequence[str]) -> "StarRules":
        """Return a copy of these rules with the promoted ``readings`` added to the weather update columns."""
        return replace(
            self,
            weather=replace(self.weather, update=(*self.weather.update, *readings)),
        )


def build_member_keys(
    members: DataFrame,
    dimension: DataFrame,
    natural_key: str,
    retired: DataFrame | None = None,
) -> DataFrame:
    """Return the natural key, surrogate key and ``is_new`` flag of every existing and new dimension member.

    Existing keys never change; a duplicated natural key maps to its lowest surrogate key. New members are assigned
    the next keys in natural key order, starting after any ``retired`` keys.
    """
    surrogate_key = SURROGATE_KEYS[natural_key]
    all_keys = dimension.select(natural_key, surrogate_key).union(
        members.selectExpr(natural_key, "bigint(null)")
    )
    if retired is not None:
        all_keys = all_keys.union(
            retired.selectExpr("string(null)", f"coalesce(max({surrogate_key}), 0)")
        )
    return build_key_table(all_keys, natural_key, surrogate_key)


def build_dimension_rows(
    staged: DataFrame, member_keys: DataFrame, now: datetime
) -> DataFrame:
    """Add the surrogate keys from ``build_member_keys`` and an ``updated_at`` timestamp to staged members."""
    natural_key, surrogate_key, *_ = member_keys.columns
    return lookup_optional(staged, member_keys, natural_key, surrogate_key).withColumn(
        "updated_at", timestamp_ntz_lit(now)
    )


def build_fact_rows(
    staged: DataFrame,
    calendar: Calendar,
    now: datetime,
    locations: DataFrame,
    conditions: DataFrame | None = None,
) -> DataFrame:
    """Add surrogate keys to staged readings and keep the latest record per location and observation time.

    Readings with an unknown location or a date outside the calendar are dropped; an unknown condition is allowed.
    Deduplicating after the lookups leaves the rows partitioned as the merge needs them.
    """
    keyed_df = lookup_required(
        staged.filter(calendar.holds("observation_time")),
        locations,
        "location_id",
        "location_sk",
    )
    if "condition_id" in staged.columns:
        keyed_df = lookup_optional(keyed_df, conditions, "condition_id", "condition_sk")
    latest_df = get_latest_per_key(
        keyed_df.drop(*_STAGING_ONLY_COLUMNS), FACT_KEY, ["recency"]
    ).drop("recency")
    return latest_df.withColumns(
        {
            "date_sk": calendar.key("observation_time"),
            "loaded_at": timestamp_ntz_lit(now),
        }
    )


def location_keys(feed: DataFrame, locations: DataFrame) -> DataFrame:
    """Return surrogate keys for all existing locations and for new location names in the feed's valid rows."""
    location_ids = (
        normalize_valid_rows(feed)
        .select(col("location_name").alias("location_id"))
        .distinct()
    )
    return build_member_keys(location_ids, locations, "location_id")


def resolve_keys(
    feed: DataFrame, locations: DataFrame, conditions: DataFrame, calendar: Calendar
) -> DataFrame:
    """Look up the existing surrogate keys of each valid feed row and report whether the lookups would keep it."""
    df = normalize_valid_rows(feed).select(
        "row_id",
        col("location_name").alias("location_id"),
        col("condition_code").alias("condition_id"),
        parse_time("last_updated").alias("time"),
    )
    df = lookup_optional(df, locations, "location_id", "location_sk")
    df = lookup_optional(df, conditions, "condition_id", "condition_sk").withColumn(
        "date_sk", calendar.key("time")
    )
    outcome = when(isnull("location_sk"), "unknown_location").when(
        isnull("date_sk"), "outside_calendar"
    )
    return df.select(
        "row_id",
        "location_sk",
        "condition_sk",
        "date_sk",
        outcome.otherwise("keyed").alias("outcome"),
    )
