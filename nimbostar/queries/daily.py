"""End-to-end daily pipeline runs, starting from a snapshot's star schema and warehouse with an empty ledger."""

from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from nimbostar.ledger import Stage
from nimbostar.operators.lookup import lookup_required
from nimbostar.operators.merge import ACTION, INSERT, KEEP, UPDATE
from nimbostar.plans.daily import backfill, load_day, run_day
from nimbostar.plans.strict import get_quarantined_batches
from nimbostar.queries.snapshot import STAR, WAREHOUSE, Snapshot
from nimbostar.schema import AIR_READINGS, FACT_KEY
from nimbostar.sources.feed import collect_file_days
from nimbostar.sources.scratch import materialize

_FACT_KEY = ["fact_kind", "location_id", "observation_time"]
_OUTPUT_COLUMNS = (
    "condition_id",
    "temp_c",
    "humidity_pct",
    "pressure_in",
    "pm2_5",
    "us_epa_index",
    "batch_id",
)


class SimulatedFailure(Exception):
    """Raised to interrupt a load deliberately and test its recovery on restart."""


def daily_run_end_to_end(
    spark: SparkSession, folder: str, run_date: date = date(2025, 4, 1)
) -> DataFrame:
    """Run the pipeline from catalog to warehouse for one day and return that day's warehouse facts."""
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.workspace("location_catalog", *STAR, *WAREHOUSE)
    transport = snapshot.transport(run_date)
    run_day(workspace, run_date, transport, recorded_runs=transport.runs())
    return workspace.warehouse.all_facts([run_date]).select(
        *_FACT_KEY, *_OUTPUT_COLUMNS
    )


def late_site_reload(
    spark: SparkSession, folder: str, run_date: date = date(2025, 3, 31)
) -> DataFrame:
    """Process a day with only each site's first run, then twice with all runs, failing once before landing.

    Returns that day's warehouse facts, each with the merge action applied by the late-site reload.
    """
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.workspace(
        "location_catalog",
        *STAR,
        *WAREHOUSE,
        load_time=datetime.combine(run_date, time(20)),
    )
    reload_workspace = replace(
        workspace, load_time=datetime.combine(run_date, time(23))
    )
    transport = snapshot.transport(run_date)
    first_runs = (
        transport.runs()
        .groupBy("site")
        .agg(F.min(struct("attempt", "execution_id")).alias("first"))
    )
    run_day(
        workspace,
        run_date,
        transport,
        recorded_runs=first_runs.select("site", "first.*"),
    )
    initial_facts = materialize(
        workspace.warehouse.all_facts([run_date]).selectExpr(
            *_FACT_KEY, "loaded_at as early"
        ),
        "early",
    )

    def inject_failure(stage: Stage) -> None:
        raise SimulatedFailure(f"stopped after the stage {stage.process_type}")

    with suppress(SimulatedFailure):
        run_day(
            reload_workspace,
            run_date,
            transport,
            recorded_runs=transport.runs(),
            progress=inject_failure,
        )
    run_day(reload_workspace, run_date, transport, recorded_runs=transport.runs())

    action = (
        when(isnull("early"), INSERT)
        .when(col("early") != col("loaded_at"), UPDATE)
        .otherwise(KEEP)
    )
    facts = workspace.warehouse.all_facts([run_date]).join(
        initial_facts, _FACT_KEY, "left"
    )
    return facts.select(*_FACT_KEY, *_OUTPUT_COLUMNS, action.alias(ACTION))


def strict_daily_load(
    spark: SparkSession, folder: str, run_date: date = date(2025, 3, 29)
) -> DataFrame:
    """Load one day's files in strict mode and return that day's warehouse facts and the quarantined batches."""
    workspace = Snapshot(spark, folder).workspace("feed_lines", *STAR, *WAREHOUSE)
    load_day(workspace, run_date, strict=True)
    facts = workspace.warehouse.all_facts([run_date]).selectExpr(
        "fact_kind as row_kind",
        "batch_id",
        "location_id",
        "observation_time",
        "coalesce(temp_c, pm2_5) as reading",
    )
    quarantined_batches = get_quarantined_batches(workspace).selectExpr(
        "'failed_batch' as row_kind",
        "batch_id",
        "feed_rows as held_rows",
        "bad_columns",
    )
    return facts.unionByName(quarantined_batches, allowMissingColumns=True)


def backfill_feed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all pending days in order and return the star schema's weather facts with a ``published`` flag."""
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.workspace("feed_lines", *STAR, *WAREHOUSE)
    if days := collect_file_days(snapshot.lines()):
        backfill(workspace, days[0], days[-1])

    published_keys = (
        workspace.warehouse.weather.read()
        .select(*FACT_KEY)
        .distinct()
        .withColumn("published", lit(True))
    )
    facts = (
        workspace.star.weather.read()
        .join(published_keys, list(FACT_KEY), "left")
        .fillna(False, ["published"])
    )
    output_columns = (
        "condition_id",
        "temp_c",
        "pressure_mb",
        "wind_kph",
        "humidity_pct",
        "batch_id",
        "published",
    )
    return workspace.star.with_natural_keys(facts).select(
        "location_id", "observation_time", *output_columns
    )


def resume_stopped_run(
    spark: SparkSession, folder: str, run_date: date = date(2025, 3, 27)
) -> DataFrame:
    """Fail a load between the dimension and fact writes, rerun it twice, and return the warehouse's air quality facts.

    Each row also includes the number of attempts recorded in the ledger for each stage.
    """
    workspace = Snapshot(spark, folder).workspace("feed_lines", *STAR, *WAREHOUSE)

    def inject_failure(_) -> None:
        raise SimulatedFailure("stopped after the dimensions were written")

    with suppress(SimulatedFailure):
        load_day(workspace, run_date, before_facts=inject_failure)
    load_day(workspace, run_date)
    load_day(workspace, run_date)

    runs = lookup_required(
        workspace.ledger.runs(),
        workspace.ledger.configs.read(),
        "config_id",
        "process_type",
    )
    attempt_counts = dict(runs.groupBy("process_type").count().collect())
    attempt_columns = (
        lit(attempt_counts.get(stage.process_type, 0))
        .cast("bigint")
        .alias(f"{stage.name.lower()}_runs")
        for stage in (Stage.LAND, Stage.TRANSFORM, Stage.PUBLISH)
    )
    air_facts = workspace.warehouse.with_natural_keys(workspace.warehouse.air.read())
    return air_facts.select(
        "location_id", "observation_time", *AIR_READINGS, "batch_id", *attempt_columns
    )
