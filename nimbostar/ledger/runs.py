"""Transformations that request configs and open and close runs for multiple sites at once."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    lit,
    raise_error,
    when,
)

from nimbostar.functions import ColumnOrName, as_column
from nimbostar.functions.naming import dated_config_name, run_id, run_number
from nimbostar.functions.times import timestamp_ntz_lit
from nimbostar.ledger import FAILED, RUNNING, SUCCESS, Stage

OUTCOME_COLUMNS = ("status", "records_inserted", "records_failed", "error_message")


def succeeded() -> Column:
    return col("status") == SUCCESS


def config_requests(
    sites: DataFrame,
    stage: Stage,
    run_date: ColumnOrName | date,
    source_path: ColumnOrName,
    target_path: Column,
) -> DataFrame:
    """Build one config request per row of ``sites`` for the given stage and date."""
    return sites.select(
        dated_config_name(stage.prefix, "site", run_date).alias("config_name"),
        "site",
        lit(stage.process_type).alias("process_type"),
        as_column(source_path).cast("string").alias("source_path"),
        target_path.alias("target_path"),
        lit(True).alias("is_active"),
    )


def with_next_run(configs: DataFrame, log: DataFrame) -> DataFrame:
    """Add each config's next ``run_number`` and ``execution_id``, plus a ``has_succeeded`` flag.

    Run numbers are compared numerically in both ID formats, and gaps are not filled.
    """
    history = log.groupBy("config_id").agg(
        F.max(run_number("execution_id")).alias("_last"),
        bool_or(succeeded()).alias("has_succeeded"),
    )
    next_number = coalesce("_last", lit(0)) + 1
    return (
        configs.join(history, "config_id", "left")
        .withColumns(
            {
                "run_number": next_number,
                "execution_id": run_id("config_name", next_number),
            }
        )
        .fillna(False, ["has_succeeded"])
        .drop("_last")
    )


def mark_started(runs: DataFrame, now: datetime) -> DataFrame:
    return runs.withColumns(
        {"status": lit(RUNNING), "start_time": timestamp_ntz_lit(now)}
    )


def apply_run_outcomes(log: DataFrame, outcomes: DataFrame, now: datetime) -> DataFrame:
    """Apply outcomes to the matching log rows and return only those rows. Outcomes of unknown runs are ignored.

    ``outcomes`` must contain ``execution_id`` and the ``OUTCOME_COLUMNS``. An unknown status fails the job.
    """
    status_error = raise_error(concat_ws(" ", lit("unknown run status"), "status"))
    status = when(
        col("status").isin(RUNNING, SUCCESS, FAILED), col("status")
    ).otherwise(status_error)
    validated_outcomes = outcomes.select("execution_id", *OUTCOME_COLUMNS).withColumn(
        "status", status
    )
    closed_runs = log.drop(*OUTCOME_COLUMNS).join(validated_outcomes, "execution_id")
    return closed_runs.withColumn("end_time", timestamp_ntz_lit(now)).select(
        *log.columns
    )
