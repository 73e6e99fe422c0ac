"""Queries that publish, copy and export a snapshot's star schema."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import date, timedelta
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from nimbostar.operators.merge import MergeRule, with_merge_actions
from nimbostar.plans import publish
from nimbostar.plans.export import export_weather, read_export
from nimbostar.queries.snapshot import STAR, WAREHOUSE, Snapshot
from nimbostar.session import run_in_parallel, is_local_mode, map_in_parallel
from nimbostar.sources.jdbc import Database
from nimbostar.sources.scratch import materialize
from nimbostar.sources.tables import Table

# Spark config key for the JDBC URL of a database reachable from the whole cluster.
DATABASE_SETTING = "spark.nimbostar.database.url"

DATABASE_COLUMNS = (
    "location_sk",
    "condition_sk",
    "observation_date",
    "observation_time",
    "is_day",
    "temp_c",
    "pressure_mb",
    "wind_kph",
    "humidity_pct",
    "wind_dir",
    "batch_id",
    "loaded_at",
)

# Differs from the star schema's air quality table in column order and types, and has one extra column.
_REORDERED_AIR_SCHEMA = (
    "observation_time timestamp_ntz, date_sk bigint, location_sk bigint, source_system string, batch_id string, "
    "co double, no2 double, o3 double, so2 double, pm10 double, pm2_5 double, gb_defra_index bigint, "
    "us_epa_index bigint, reviewed_by string, loaded_at timestamp_ntz"
)


def list_warehouse_rows(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return the key and one check value for each warehouse row, loading tables by name with ``read_table``."""
    dim_columns = ("hash_key", "updated_at as stamped_at")
    fact_columns = (
        "location_sk as sk",
        "observation_time",
        "batch_id",
        "loaded_at as stamped_at",
    )
    projections = [
        ("location_sk as sk", "location_id as member_id", *dim_columns),
        ("condition_sk as sk", "condition_id as member_id", *dim_columns),
        ("temp_c as reading", *fact_columns),
        ("pm2_5 as reading", *fact_columns),
    ]
    dfs = (
        read_table(name).selectExpr(*columns, f"'{name}' as table_name")
        for name, columns in zip(STAR, projections)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs).select(
        "table_name",
        "sk",
        "member_id",
        "hash_key",
        "observation_time",
        "batch_id",
        "reading",
        "stamped_at",
    )


def publish_warehouse(
    spark: SparkSession, folder: str, run_date: date = date(2025, 3, 5)
) -> DataFrame:
    """Publish one day and return the key and one check value for each warehouse row."""
    workspace = Snapshot(spark, folder).workspace(*STAR, *WAREHOUSE)
    publish.publish(workspace, run_date)
    return list_warehouse_rows(
        {table.name: table.read() for table in workspace.warehouse}.get
    )


def publish_to_database(
    spark: SparkSession, folder: str, run_date: date = date(2025, 3, 5)
) -> DataFrame:
    """Publish the previous day once and ``run_date`` twice to a JDBC warehouse, then list its rows."""
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.workspace(*STAR)
    seed_dfs = {table.name: table.empty() for table in workspace.star}
    seed_dfs |= {name.removeprefix("dw_"): snapshot.table(name) for name in WAREHOUSE}
    with session_database(spark) as shared_database, shared_database.temporary(
        *STAR
    ) as database:
        map_in_parallel(spark, lambda name: database.load(seed_dfs[name], name), STAR)
        publish.publish(workspace, run_date - timedelta(days=1), database=database)
        publish.publish(workspace, run_date, database=database)
        publish.publish(workspace, run_date, again=True, database=database)
        return materialize(
            list_warehouse_rows(
                lambda name: database.read(name, seed_dfs[name].columns[0])
            ),
            "database-tables",
        )


def publish_row_counts(
    spark: SparkSession, folder: str, run_date: date = date(2025, 3, 5)
) -> DataFrame:
    """Publish one day, refreshing changed dimension members, and return the ledger's row counts per table."""
    workspace = Snapshot(spark, folder).workspace(*STAR, *WAREHOUSE)
    publish.publish(workspace, run_date, refresh=True)
    return workspace.ledger.row_counts().drop("removed")


def replace_fact_days(
    spark: SparkSession,
    folder: str,
    reload_date: date = date(2025, 3, 4),
    delete_date: date = date(2025, 2, 20),
) -> DataFrame:
    """Reload one day of warehouse weather facts from the star schema, delete another, and return the table."""
    snapshot = Snapshot(spark, folder)
    target = snapshot.workspace("dw_fact_weather_daily").warehouse.weather
    source_df = snapshot.table("fact_weather_daily")
    target.replace_days(source_df, [reload_date])
    target.replace_days(target.empty(), [delete_date])
    return target.read()


def republish_changed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite warehouse days that differ from the star schema and return daily row counts before and after."""
    snapshot = Snapshot(spark, folder)
    target = snapshot.workspace("dw_fact_weather_daily").warehouse.weather
    diff_df = publish.republish_changed_days(
        snapshot.table("fact_weather_daily"), target
    )
    counts_after_df = (
        target.read().groupBy("observation_date").agg(count("*").alias("rows_after"))
    )
    diff_df = diff_df.withColumnsRenamed(
        {"day": "observation_date", "warehouse_rows": "rows_before"}
    )
    return diff_df.join(counts_after_df, "observation_date", "left").fillna(
        0, ["rows_after"]
    )


def refresh_warehouse_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the star schema's locations into the warehouse and return each row with its merge action."""
    snapshot = Snapshot(spark, folder)
    target = snapshot.workspace("dw_dim_location").warehouse.locations
    source_df = snapshot.table("dim_location")
    publish.refresh_members(
        target, source_df, "location_id", publish.LOCATION_ATTRIBUTES
    )
    rule = MergeRule(
        ("location_sk", "location_id"), publish.LOCATION_ATTRIBUTES, update=()
    )
    return with_merge_actions(snapshot.table("dw_dim_location"), target.read(), rule)


def copy_by_column_name(
    spark: SparkSession, folder: str, target_schema: str = _REORDERED_AIR_SCHEMA
) -> DataFrame:
    """Copy the air quality facts into an empty table with a different schema and return that table."""
    snapshot = Snapshot(spark, folder)
    target = Table(
        spark, f"{snapshot.workspace().folders.warehouse}/air_quality", target_schema
    )
    target.create()
    target.as_stored().append(
        spark.read.parquet(snapshot.path("fact_air_quality_daily"))
    )
    return target.read()


def export_daily_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the weather facts as daily CSV files and read them back."""
    snapshot = Snapshot(spark, folder)
    export_path = f"{snapshot.workspace().folders.warehouse}/weather_csv"
    export_weather(
        *snapshot.tables("fact_weather_daily", "dim_location", "dim_weather_condition"),
        export_path,
    )
    return read_export(spark, export_path)


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the session's configured database, falling back to a temporary in-memory Derby database in local mode."""
    if url := spark.conf.get(DATABASE_SETTING, None):
        yield Database(spark, url)
        return
    if not is_local_mode(spark):
        raise RuntimeError(
            f"executors cannot reach an in-process database; set {DATABASE_SETTING} to a shared one"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            connect(f"{url};drop=true")


def database_day_copy(
    spark: SparkSession, folder: str, day: date = date(2025, 3, 5)
) -> DataFrame:
    """Load star schema and warehouse facts into database tables, copy one day to the warehouse table, and return it."""
    snapshot = Snapshot(spark, folder)
    star_df = snapshot.table("fact_weather_daily").select(*DATABASE_COLUMNS)
    warehouse_df = snapshot.table("dw_fact_weather_daily").select(*DATABASE_COLUMNS)
    source = "star_weather"
    target = "warehouse_weather"
    with session_database(spark) as shared_database, shared_database.temporary(
        source, target
    ) as database:
        run_in_parallel(
            spark,
            partial(database.load, star_df, source),
            partial(database.load, warehouse_df, target),
        )
        database.replace_day(
            target,
            database.read(source, split_by="location_sk"),
            "observation_date",
            day,
        )
        return materialize(
            database.read(target, split_by="location_sk").to(warehouse_df.schema),
            "database-table",
        )
