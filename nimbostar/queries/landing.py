"""Queries that run the landing stage and its data quality checks on a snapshot's feed files."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nimbostar.functions.naming import dated_config_name, run_id
from nimbostar.functions.payload import (
    LOAD_ID_FIELD,
    payload_field,
    payload_size,
    row_payload,
)
from nimbostar.ledger import Stage
from nimbostar.plans.land import land, require_landed_tables
from nimbostar.plans.raw import ENTITY_COLUMNS
from nimbostar.quality import inbox
from nimbostar.queries.snapshot import LEDGER, Snapshot
from nimbostar.schema import FEED_COLUMNS, ddl
from nimbostar.sources import feed
from nimbostar.sources.scratch import save
from nimbostar.sources.tables import empty_dataframe


def land_daily_feed(
    spark: SparkSession, folder: str, run_date: date = date(2025, 3, 28)
) -> DataFrame:
    """Land one day's feed for sites still pending in the ledger and return the union of the four raw tables."""
    workspace = Snapshot(spark, folder).workspace("feed_lines", *LEDGER)
    entity_columns = [
        name
        for name in FEED_COLUMNS
        if any(name in cols for cols in ENTITY_COLUMNS.values())
    ]
    columns = ["raw_table", "site", "batch_id", *entity_columns]
    if not land(workspace, run_date, log_sites=True):
        return empty_dataframe(spark, ddl(columns, "string"))
    raw_dfs = [
        df.select(
            lit(name).alias("raw_table"), "site", "batch_id", *ENTITY_COLUMNS[name]
        )
        for name, df in require_landed_tables(workspace, run_date).by_name().items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), raw_dfs
    ).select(*columns)


def read_drifting_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read all inbox files into one DataFrame, aligning columns by each file's header."""
    workspace = Snapshot(spark, folder).workspace("feed_lines")
    records = feed.read_records(feed.list_files(spark, workspace.folders.inbox))
    return feed.align_by_name(records).select("file_path", *FEED_COLUMNS)


def feed_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report each header version in the inbox, with counts of lines that have too few or too many fields."""
    return inbox.detect_header_drift(Snapshot(spark, folder).table("feed_lines"))


def daily_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each site delivered each day's file with all expected locations."""
    snapshot = Snapshot(spark, folder)
    return inbox.check_daily_files(snapshot.table("feed_lines"), snapshot.catalog())


def recover_payload_fields(
    spark: SparkSession,
    folder: str,
    fields: tuple[str, ...] = ("condition_code", "dewpoint_c", "station_note"),
) -> DataFrame:
    """Store each data line as a raw payload with its file's first landing run ID, then extract ``fields`` from it."""
    snapshot = Snapshot(spark, folder)
    config_name = dated_config_name(
        Stage.LAND.prefix, feed.site_from_path("file_path"), feed.file_day("file_path")
    )
    records = feed.data_lines(snapshot.table("feed_lines"))
    payload = row_payload(
        records.field_names(), "values", run_id(config_name, lit(1))
    ).alias("raw_payload")
    payloads_df = records.rows.select("file_path", "line_no", payload)
    stored_df = save(payloads_df, f"{snapshot.workspace().folders.raw}/payloads")
    extracted_columns = {
        name: payload_field("raw_payload", name) for name in (LOAD_ID_FIELD, *fields)
    }
    return stored_df.withColumn("field_count", payload_size("raw_payload")).withColumns(
        extracted_columns
    )
