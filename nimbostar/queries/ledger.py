"""Queries that update and report on a snapshot's run ledger."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index, try_to_date
from pyspark.sql.types import StructType

from nimbostar.ledger import reports
from nimbostar.plans.land import build_landing_configs
from nimbostar.plans.responses import gate_on_requests, run_outcomes
from nimbostar.queries.snapshot import SCHEMAS, LEDGER, Snapshot

LEDGER_TIMESTAMP = datetime(2025, 4, 2, 6)


def register_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Get or create the landing config for each pending feed file."""
    snapshot = Snapshot(spark, folder)
    return snapshot.workspace("run_configs").ledger.register(
        build_landing_configs(snapshot.lines())
    )


def open_retry_runs(
    spark: SparkSession, folder: str, now: datetime = LEDGER_TIMESTAMP
) -> DataFrame:
    """Open the next run of every config that has never succeeded, and return the new runs."""
    ledger = Snapshot(spark, folder).workspace(*LEDGER, load_time=now).ledger
    config_date = try_to_date(substring_index("config_name", "_", -1), "yyyyMMdd")
    new_runs_df = ledger.open_next(
        ledger.configs.read(), coalesce(config_date, lit(now.date())), retries_only=True
    )
    return new_runs_df.select(
        "config_id", "run_number", "execution_id", "status", "start_time"
    )


def close_extract_runs(
    spark: SparkSession, folder: str, now: datetime = LEDGER_TIMESTAMP
) -> DataFrame:
    """Write the outcome of each recorded extract run to the run log and return the full log."""
    snapshot = Snapshot(spark, folder)
    ledger = snapshot.workspace("run_log", load_time=now).ledger
    ledger.close(run_outcomes(gate_on_requests(snapshot.table("api_responses"))))
    ledger.compact()
    log_df = ledger.log.read().withColumn("closed_now", col("revision") > 0)
    return log_df.to(StructType.fromDDL(f"{SCHEMAS['run_log']}, closed_now boolean"))


def expire_abandoned_runs(
    spark: SparkSession, folder: str, now: datetime = LEDGER_TIMESTAMP
) -> DataFrame:
    """Close runs that have been running for over a day and return their updated records."""
    ledger = Snapshot(spark, folder).workspace("run_log", load_time=now).ledger
    expired_df = ledger.expire(timedelta(days=1))
    closed_df = ledger.runs().join(expired_df, "execution_id", "left_semi")
    return closed_df.select(
        "execution_id", "config_id", "status", "start_time", "end_time", "error_message"
    )


def completed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates with a successful run for each site and load stage."""
    return reports.completed_days(*Snapshot(spark, folder).tables(*LEDGER))


def daily_extract_success(spark: SparkSession, folder: str) -> DataFrame:
    """Count extract runs and successes per day across all sites."""
    return reports.daily_extract_success(*Snapshot(spark, folder).tables(*LEDGER))


def pending_stage_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first incomplete stage for each site and day."""
    return reports.pending_stage_plan(*Snapshot(spark, folder).tables(*LEDGER))


def stage_run_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate run statuses, row counts and durations by stage and day."""
    return reports.stage_run_statistics(*Snapshot(spark, folder).tables(*LEDGER))


def failure_recovery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each streak of unsuccessful runs with its time to recovery."""
    return reports.failure_recovery_times(*Snapshot(spark, folder).tables(*LEDGER))


def out_of_order_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return runs that started before their upstream stage completed."""
    return reports.out_of_order_runs(*Snapshot(spark, folder).tables(*LEDGER))
