"""Queries that run the transform stage and its individual steps on a snapshot's raw feed and star schema."""

from dataclasses import replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from nimbostar.analytics.weather import facts_per_day
from nimbostar.functions.cells import blank_to_null
from nimbostar.ledger import Stage
from nimbostar.ledger.store import RowCounts
from nimbostar.operators.calendar import Calendar
from nimbostar.operators.lookup import lookup_optional
from nimbostar.operators.merge import ACTION, with_merge_actions
from nimbostar.plans.aliases import merge_aliases
from nimbostar.plans.raw import RawTables, split_invalid_rows
from nimbostar.plans.star import location_keys, resolve_keys
from nimbostar.plans.strict import (
    get_batch_results,
    get_merge_log,
    retry_batches,
    transform_strictly,
)
from nimbostar.plans.transform import STAGING_TABLES, INVALID_ROWS, StarLoad, transform
from nimbostar.quality.locations import find_alias_groups
from nimbostar.queries.snapshot import STAR, Snapshot
from nimbostar.schema import CALENDAR_END, CALENDAR_START, FACT_KEY
from nimbostar.session import run_in_parallel
from nimbostar.sources.scratch import save
from nimbostar.workspace import CALENDAR, DIMENSIONS, FACTS, ROW_KEYS

LOAD_TIME = datetime(2025, 3, 26, 1)

# The column summed as a checksum for each star schema table and its staging table.
_CHECKSUM_COLUMNS = {
    "locations": "lat double",
    "conditions": "condition_code int",
    "weather": "temp_c double",
    "air": "pm2_5 double",
}


def _build_star_load(
    spark: SparkSession, folder: str, *table_names: str, load_time: datetime = LOAD_TIME
) -> StarLoad:
    """Build a load of the full raw feed into the given tables, materializing the feed first if there are several."""
    snapshot = Snapshot(spark, folder)
    build_raw_tables = (
        RawTables.of_feed if len(table_names) > 1 else RawTables.view_of_feed
    )
    workspace, raw_tables = run_in_parallel(
        spark,
        lambda: snapshot.workspace(*table_names, load_time=load_time),
        lambda: build_raw_tables(snapshot.table("raw_feed")),
    )
    return StarLoad(workspace, raw_tables, "snapshot")


def _merge_and_read_actions(
    spark: SparkSession, folder: str, load_time: datetime, *parts: str
) -> DataFrame:
    """Merge the feed into the given star schema tables and return the last one with each row's merge action."""
    table_names = dict(zip(DIMENSIONS + FACTS, STAR))
    load = _build_star_load(
        spark, folder, *map(table_names.get, parts), load_time=load_time
    )
    part = parts[-1]
    before_df = Snapshot(spark, folder).table(table_names[part])
    after_df = load.merge(parts).merges[part].table.read()
    rule = replace(getattr(load.rules, part), keys=ROW_KEYS[part])
    result_df = with_merge_actions(before_df, after_df, rule).select(
        *after_df.columns, ACTION
    )
    return load.space.star.with_natural_keys(result_df) if part in FACTS else result_df


def transform_to_star(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Transform the raw feed into the star schema and return row counts and a checksum for each output table."""
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.workspace(*STAR, load_time=load_time)
    result = transform(workspace, load_time.date(), feed=snapshot.table("raw_feed"))

    quarantined_df = spark.read.schema("batch_id string").parquet(
        f"{workspace.folders.quarantine}/{INVALID_ROWS}"
    )
    outputs = {"quarantine": quarantined_df.select(lit(None).cast("double"))}
    for part, schema in _CHECKSUM_COLUMNS.items():
        table = getattr(workspace.star, part)
        staging_table = STAGING_TABLES[part]
        outputs[staging_table] = spark.read.schema(schema).parquet(
            f"{workspace.folders.staging}/{staging_table}"
        )
        outputs[table.name] = table.read().select(*outputs[staging_table].columns)

    def summarize_table(counts: RowCounts) -> DataFrame:
        values_df = outputs[counts.table_name].toDF("value")
        return values_df.agg(
            lit(counts.table_name).alias("table_name"),
            lit(counts.inserted).cast("bigint").alias("inserted"),
            lit(counts.updated).cast("bigint").alias("updated"),
            (count("*") - (counts.inserted + counts.updated)).alias("kept"),
            count("*").alias("rows_after"),
            F.sum("value").cast("double").alias("value_sum"),
        )

    return reduce(
        DataFrame.unionByName,
        map(
            summarize_table, [RowCounts("quarantine", result.rejected), *result.tables]
        ),
    )


def transform_strict_batches(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Transform only the batches with no invalid rows and return each batch's status and row counts."""
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.workspace(*STAR, load_time=load_time)
    transform_strictly(workspace, load_time.date(), snapshot.table("raw_feed"))
    metric_columns = (
        "feed_rows",
        "unsound_rows",
        "first_bad_row_id",
        "weather_written",
        "air_written",
    )
    return get_batch_results(workspace).select("batch_id", "status", *metric_columns)


def retry_failed_batches(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Run a strict load, retry failed batches from the repaired feed, and return all facts with their retry action."""
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.workspace(*STAR, load_time=load_time)
    transform_strictly(workspace, load_time.date(), snapshot.table("raw_feed"))
    retry_batches(workspace, load_time.date(), snapshot.table("repaired_feed"))

    retry_execution_id = workspace.ledger.history(load_time.date()).last_success(
        Stage.TRANSFORM
    )
    log_df = (
        get_merge_log(workspace)
        .read()
        .filter(col("execution_id") == retry_execution_id)
    )
    log_df = log_df.selectExpr(
        "part as fact_kind",
        "sk as location_sk",
        "observation_time",
        "action as retry_action",
    )
    join_keys = ["fact_kind", "location_id", "observation_time"]
    facts_df = workspace.star.all_facts().select(
        *join_keys, coalesce("temp_c", "pm2_5").alias("reading"), "batch_id"
    )
    return facts_df.join(workspace.star.with_natural_keys(log_df), join_keys, "left")


def merge_alias_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the location aliases detected in the feed and return all facts with their original location key."""
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.workspace(
        "dim_location", "fact_weather_daily", "fact_air_quality_daily"
    )
    remaps = merge_aliases(workspace, find_alias_groups(snapshot.table("raw_feed")))

    def read_facts_with_lineage(part: str, reading_column: str) -> DataFrame:
        lineage_df = remaps[part].meetings.withColumnRenamed(
            "survivor_sk", "location_sk"
        )
        facts_df = (
            getattr(workspace.star, part)
            .read()
            .join(lineage_df, list(FACT_KEY), "left")
        )
        return lookup_optional(
            facts_df, workspace.star.locations.read(), "location_sk", "location_id"
        ).select(
            lit(part).alias("fact_kind"),
            *FACT_KEY,
            "location_id",
            coalesce("former_sk", "location_sk").alias("former_sk"),
            col(reading_column).alias("reading"),
            "batch_id",
            coalesce("source_facts", lit(1)).alias("source_facts"),
        )

    return read_facts_with_lineage("weather", "temp_c").unionByName(
        read_facts_with_lineage("air", "pm2_5")
    )


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and invalid feed rows separately and return the invalid rows with their failing columns."""
    snapshot = Snapshot(spark, folder)
    workspace, (valid_df, invalid_df) = snapshot.workspace(), split_invalid_rows(
        snapshot.table("raw_feed")
    )
    quarantined_df, _ = run_in_parallel(
        spark,
        lambda: save(invalid_df, workspace.quarantine(INVALID_ROWS, "snapshot")),
        lambda: save(valid_df, f"{workspace.folders.raw}/sound_rows"),
    )
    return quarantined_df.select(
        "row_id",
        blank_to_null("execution_id").alias("batch_id"),
        blank_to_null("location_name").alias("location_name"),
        "bad_columns",
    )


def stage_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location staging table: the latest row per name, with typed columns and a hash key."""
    return _build_star_load(spark, folder).stage("locations").rows


def stage_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the condition staging table: the latest text and icon per condition code."""
    return _build_star_load(spark, folder).stage("conditions").rows


def stage_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weather staging table: the latest row per location and ``last_updated`` string."""
    return _build_star_load(spark, folder).stage("weather").rows.drop("recency")


def stage_air_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the air quality staging table: one row per location and batch."""
    return _build_star_load(spark, folder).stage("air").rows.drop("recency")


def assign_location_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the surrogate keys of all known locations. New locations get the next keys in name order."""
    snapshot = Snapshot(spark, folder)
    keys_df = location_keys(*snapshot.tables("raw_feed", "dim_location"))
    return save(keys_df, f"{snapshot.workspace().folders.staging}/location_keys")


def build_calendar(
    spark: SparkSession,
    folder: str,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Write the date dimension and return it with fact counts per day."""
    snapshot = Snapshot(spark, folder)
    dates_df = save(
        Calendar(first_day, last_day).dimension(spark),
        f"{snapshot.workspace().folders.star}/dim_date",
    )
    return facts_per_day(
        dates_df, *snapshot.tables("fact_weather_daily", "fact_air_quality_daily")
    )


def lookup_star_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the existing surrogate keys for each valid feed row and whether the lookups would drop the row."""
    return resolve_keys(
        *Snapshot(spark, folder).tables(
            "raw_feed", "dim_location", "dim_weather_condition"
        ),
        CALENDAR,
    )


def upsert_dim_location(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the feed into the location dimension and return all rows with their merge action."""
    return _merge_and_read_actions(spark, folder, load_time, "locations")


def upsert_dim_condition(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the feed into the condition dimension and return all rows with their merge action."""
    return _merge_and_read_actions(spark, folder, load_time, "conditions")


def upsert_fact_weather(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the feed into the weather fact table and return all rows with their natural keys."""
    return _merge_and_read_actions(
        spark, folder, load_time, "locations", "conditions", "weather"
    )


def upsert_fact_air_quality(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the feed into the air quality fact table and return all rows with their natural keys."""
    return _merge_and_read_actions(spark, folder, load_time, "locations", "air")
