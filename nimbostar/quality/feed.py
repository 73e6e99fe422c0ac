"""Data quality checks on the values in raw feed rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_distinct,
    datediff,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from nimbostar.functions import with_pushdown_barrier
from nimbostar.functions.cells import blank_to_null, guarded_decimal, trimmed
from nimbostar.functions.changes import any_changed
from nimbostar.functions.naming import recency, run_day
from nimbostar.functions.times import (
    SENTINEL_TIME,
    timestamp_ntz_lit,
    epoch_to_timestamp,
    parse_time,
)
from nimbostar.ledger import Stage
from nimbostar.ledger.runs import succeeded
from nimbostar.operators.calendar import Calendar
from nimbostar.operators.latest import get_latest_per_key
from nimbostar.operators.lookup import lookup_optional, lookup_required
from nimbostar.plans.raw import RawTables, normalize_feed, normalize_valid_rows
from nimbostar.plans.staging import (
    OBSERVATION_HASH,
    conform_air_quality,
    conform_observations,
)
from nimbostar.plans.star import StarRules
from nimbostar.schema import (
    DEFAULT_ZONE,
    FACT_KEY,
    FEED_COLUMNS,
    NUMERIC_WEATHER_READINGS,
)


def profile_columns(feed: DataFrame) -> DataFrame:
    """Profile each feed column per run day: missing, padded, non-numeric and distinct counts, and the numeric range.

    Rows are pre-aggregated by value, so each value is trimmed and parsed once regardless of how often it occurs.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    group_keys = ["run_day", "column_name"]
    value_counts = (
        feed.withColumn(
            "run_day", with_pushdown_barrier(run_day(trimmed("execution_id")))
        )
        .unpivot("run_day", list(FEED_COLUMNS), "column_name", "value")
        .groupBy(*group_keys, "value")
        .count()
        .withColumn("cell", blank_to_null("value"))
        .groupBy(*group_keys, "cell")
        .agg(
            count_rows_where(col("value") != col("cell")).alias("padded"),
            F.sum("count").alias("count"),
        )
        .withColumn("number", guarded_decimal("cell"))
    )
    return value_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("feed_rows"),
        count_rows_where(isnull("cell")).alias("missing"),
        F.sum("padded").alias("padded"),
        count_rows_where(isnotnull("cell") & isnull("number")).alias("not_decimal"),
        count("cell").alias("distinct_cells"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def find_conflicting_readings(feed: DataFrame) -> DataFrame:
    """Find readings received in multiple versions or timestamp formats, with the id of the latest row."""
    parsed_df = normalize_valid_rows(feed).withColumn(
        "observation_time", with_pushdown_barrier(parse_time("last_updated"))
    )
    # Length identifies the timestamp format, as there are only two: with and without seconds.
    timestamp_length = length("last_updated")
    return (
        parsed_df.filter(isnotnull("observation_time"))
        .groupBy("location_name", "observation_time")
        .agg(
            count("*").alias("deliveries"),
            count_distinct("execution_id").alias("batches"),
            when(F.min(timestamp_length) < F.max(timestamp_length), 2)
            .otherwise(1)
            .cast("bigint")
            .alias("spellings"),
            count_distinct(struct(*OBSERVATION_HASH)).alias("versions"),
            F.max(recency("execution_id", "row_id"))["arrival"].alias("newest_row_id"),
        )
        .filter("versions > 1 or spellings > 1")
    )


def profile_late_arrivals(feed: DataFrame, calendar: Calendar) -> DataFrame:
    """Count readings by extraction delay in days, with the share that a publish lookback of that length would cover."""
    timestamps = struct(
        parse_time("last_updated").alias("observed"),
        parse_time("extract_time").alias("extracted"),
    )
    delays = (
        normalize_valid_rows(feed)
        .withColumn("times", with_pushdown_barrier(timestamps))
        .filter(calendar.holds("times.observed") & calendar.holds("times.extracted"))
        .groupBy(datediff("times.extracted", "times.observed").alias("days_late"))
        .agg(
            count("*").alias("feed_rows"),
            count_distinct("location_name").alias("locations"),
        )
    )
    # The unpartitioned window stays small: one row per delay, at most twice the number of days in the calendar.
    running_window = Window.orderBy("days_late")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return delays.withColumn(
        "covered_share",
        F.sum("feed_rows").over(running_window) / F.sum("feed_rows").over(total_window),
    )


def find_ignored_corrections(
    feed: DataFrame,
    locations: DataFrame,
    conditions: DataFrame,
    facts: DataFrame,
    rules: StarRules = StarRules(),
) -> DataFrame:
    """Find numeric corrections that the weather merge would ignore because none of its compared columns changed."""
    compare_columns = [
        "condition_id" if name == "condition_sk" else name
        for name in rules.weather.compare
    ]
    ignored_columns = [
        name for name in NUMERIC_WEATHER_READINGS if name not in compare_columns
    ]
    readings = struct(
        *compare_columns, array(*ignored_columns).cast("array<double>").alias("others")
    )

    staged_df = conform_observations(RawTables.view_of_feed(feed).observation)
    keyed_df = lookup_required(staged_df, locations, "location_id", "location_sk")
    source_df = get_latest_per_key(
        keyed_df.select(
            *FACT_KEY, "recency", "location_id", "batch_id", readings.alias("offered")
        ),
        FACT_KEY,
        ["recency"],
    )
    target_df = lookup_optional(facts, conditions, "condition_sk", "condition_id")
    value_pairs = arrays_zip(
        lit(ignored_columns), "stored.others", "offered.others"
    ).cast(
        "array<struct<column_name: string, stored_value: double, feed_value: double>>"
    )
    return (
        source_df.join(
            target_df.select(*FACT_KEY, readings.alias("stored")), list(FACT_KEY)
        )
        .filter(~any_changed(col("stored"), col("offered"), compare_columns))
        .select("location_id", "observation_time", inline(value_pairs), "batch_id")
        .filter(~col("stored_value").eqNullSafe(col("feed_value")))
    )


def count_readings_outside_calendar(
    feed: DataFrame, calendar: Calendar, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count the staged readings dropped for a date outside the calendar, by fact type, batch and cause."""
    raw = RawTables.of_feed(feed)
    staged_tables = {
        "weather": conform_observations(raw.observation),
        "air": conform_air_quality(raw.air, zone),
    }
    weather, air = (
        df.select(lit(kind).alias("fact_kind"), "batch_id", "observation_time")
        for kind, df in staged_tables.items()
    )
    time_col = col("observation_time")
    is_epoch_missing = (col("fact_kind") == "air") & (
        time_col == epoch_to_timestamp(lit(0), zone)
    )
    cause = (
        when(time_col.isNull() | is_epoch_missing, "no_time")
        .when(time_col == timestamp_ntz_lit(SENTINEL_TIME), "unreadable_time")
        .otherwise("far_off_time")
    )
    dropped_df = weather.unionByName(air).filter(~calendar.holds("observation_time"))
    return dropped_df.groupBy("fact_kind", "batch_id", cause.alias("cause")).agg(
        count("*").alias("readings")
    )


def reconcile_batches(
    configs: DataFrame,
    run_log: DataFrame,
    feed: DataFrame,
    weather: DataFrame,
    air: DataFrame,
) -> DataFrame:
    """Reconcile each extract batch's row count between the run log and the feed, and report its fact counts."""
    extract_configs = configs.filter(col("process_type") == Stage.EXTRACT.process_type)
    logged_counts = (
        run_log.filter(succeeded())
        .join(extract_configs, "config_id", "left_semi")
        .select(
            col("execution_id").alias("batch_id"),
            col("records_inserted").cast("bigint").alias("logged_rows"),
            lit(True).alias("is_logged"),
        )
    )
    feed_counts = (
        normalize_feed(feed)
        .groupBy(col("execution_id").alias("batch_id"))
        .agg(
            count("*").alias("feed_rows"),
            count_distinct("location_name").alias("locations"),
        )
    )
    batches = logged_counts.join(
        feed_counts.filter(isnotnull("batch_id")), "batch_id", "full_outer"
    )
    for name, facts in {"weather_facts": weather, "air_facts": air}.items():
        batches = batches.join(
            facts.groupBy("batch_id").agg(count("*").alias(name)), "batch_id", "left"
        )

    feed_rows = col("feed_rows")
    logged_rows = col("logged_rows")
    status = (
        when(isnull("is_logged"), "unlogged")
        .when(feed_rows == 0, "not_in_feed")
        .when(logged_rows.isNull(), "uncounted")
        .when(feed_rows < logged_rows, "short")
        .when(feed_rows > logged_rows, "over")
        .otherwise("match")
    )
    batch_counts = batches.fillna(
        0, ["feed_rows", "locations", "weather_facts", "air_facts"]
    )
    return batch_counts.withColumn("verdict", status).drop("is_logged")
