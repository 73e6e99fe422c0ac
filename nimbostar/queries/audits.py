"""Data quality checks on a snapshot's feed, star schema and warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nimbostar.quality import feed, locations, star
from nimbostar.queries.snapshot import LEDGER, Snapshot
from nimbostar.workspace import CALENDAR

# Maps each fact table to the location dimension it references.
AUDITED_FACTS = {
    "fact_weather_daily": "dim_location",
    "fact_air_quality_daily": "dim_location",
    "dw_fact_weather_daily": "dw_dim_location",
}


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every feed column per run day."""
    return feed.profile_columns(Snapshot(spark, folder).table("raw_feed"))


def conflicting_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings delivered in conflicting versions and identify the row that takes precedence."""
    return feed.find_conflicting_readings(Snapshot(spark, folder).table("raw_feed"))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the lag between observation and extraction."""
    return feed.profile_late_arrivals(
        Snapshot(spark, folder).table("raw_feed"), CALENDAR
    )


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find corrected weather values that the fact merge would ignore."""
    tables = Snapshot(spark, folder).tables(
        "raw_feed", "dim_location", "dim_weather_condition", "fact_weather_daily"
    )
    return feed.find_ignored_corrections(*tables)


def readings_outside_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged readings excluded from the facts for falling outside the calendar, by batch and cause."""
    return feed.count_readings_outside_calendar(
        Snapshot(spark, folder).table("raw_feed"), CALENDAR
    )


def reconcile_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each extract batch's row counts across the ledger, the feed and the fact tables."""
    table_names = (*LEDGER, "raw_feed", "fact_weather_daily", "fact_air_quality_daily")
    return feed.reconcile_batches(*map(Snapshot(spark, folder).table, table_names))


def misresolved_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed rows that the API resolved to a distant location with the same name."""
    return locations.find_misresolved_locations(
        Snapshot(spark, folder).table("raw_feed")
    )


def location_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the version history of each location's region, country and time zone."""
    return locations.build_change_history(Snapshot(spark, folder).table("raw_feed"))


def location_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group names that refer to the same location."""
    return locations.find_alias_groups(Snapshot(spark, folder).table("raw_feed"))


def unit_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored readings whose metric and imperial values disagree."""
    return star.find_unit_mismatches(
        Snapshot(spark, folder).table("fact_weather_daily")
    )


def star_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned foreign keys and inconsistent dates per fact table and day."""
    snapshot = Snapshot(spark, folder)

    def audit_table(table_name: str) -> DataFrame:
        findings = star.audit_integrity(
            *snapshot.tables(
                table_name, AUDITED_FACTS[table_name], "dim_weather_condition"
            )
        )
        return findings.select(lit(table_name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(audit_table, AUDITED_FACTS))


def reconcile_warehouse_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Find weather facts that differ between the star schema and the warehouse."""
    return star.reconcile_facts(
        *Snapshot(spark, folder).tables("fact_weather_daily", "dw_fact_weather_daily")
    )


def observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find date ranges in which a location has no weather readings."""
    return star.find_observation_gaps(
        *Snapshot(spark, folder).tables("fact_weather_daily", "dim_location")
    )


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods of a day or more in which a location's readings did not change."""
    return star.find_stuck_sensor_runs(
        Snapshot(spark, folder).table("fact_weather_daily")
    )


def neighbor_temperature_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each location's daily mean temperature with that of its five nearest neighbors."""
    return star.compare_neighbor_temperatures(
        *Snapshot(spark, folder).tables("fact_weather_daily", "dim_location")
    )
