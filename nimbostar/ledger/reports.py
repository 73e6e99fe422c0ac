"""Operational reports on the run ledger. Runs are attributed to their start date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    sequence,
    size,
    startswith,
    to_date,
    when,
)

from nimbostar.functions.times import hour_start, seconds_between
from nimbostar.ledger import FAILED, RUNNING, Stage
from nimbostar.ledger.runs import succeeded
from nimbostar.operators.lookup import join_aggregate, lookup_optional, lookup_required
from nimbostar.operators.quantiles import exact_percentiles
from nimbostar.operators.stretches import find_consecutive_runs

# Config name prefixes that the three load stages use to identify their own runs.
LOAD_PREFIXES = ("LOD_STG", "TRF_STG_", "LOD_DW")

_PROCESS_TYPES = [stage.process_type for stage in Stage]


def _with_run_date(log: DataFrame) -> DataFrame:
    return log.withColumn("run_date", to_date("start_time"))


def _runs_with_stage(configs: DataFrame, log: DataFrame) -> DataFrame:
    """Return the runs of the four pipeline stages, with ``site``, ``process_type`` and a 1-based ``stage_no``."""
    stage_configs = configs.withColumn(
        "stage_no", array_position(lit(_PROCESS_TYPES), col("process_type"))
    )
    return lookup_required(
        _with_run_date(log),
        stage_configs.filter("stage_no > 0"),
        "config_id",
        "site",
        "process_type",
        "stage_no",
    )


def _sum_records_inserted() -> Column:
    return coalesce(F.sum(when(succeeded(), col("records_inserted"))), lit(0))


def completed_days(
    configs: DataFrame, log: DataFrame, prefixes: Sequence[str] = LOAD_PREFIXES
) -> DataFrame:
    """Return the start time of the first successful run for each config name prefix, site and day."""
    prefixed_configs = configs.withColumn("name_prefix", explode(lit(list(prefixes))))
    prefixed_configs = prefixed_configs.filter(startswith("config_name", "name_prefix"))
    successes = lookup_required(
        _with_run_date(log).filter(succeeded()),
        prefixed_configs,
        "config_id",
        "name_prefix",
        "site",
    )
    return successes.groupBy("name_prefix", "site", "run_date").agg(
        F.min("start_time").alias("first_start")
    )


def daily_extract_success(configs: DataFrame, log: DataFrame) -> DataFrame:
    """Summarize extract runs per day across all sites. A day is ``done`` if at least one run succeeded."""
    extract_configs = configs.filter(col("process_type") == Stage.EXTRACT.process_type)
    site_totals = (
        lookup_required(_with_run_date(log), extract_configs, "config_id", "site")
        .groupBy("run_date", "site")
        .agg(
            count("*").alias("runs"),
            count_if(succeeded()).alias("successes"),
            _sum_records_inserted().alias("records"),
        )
    )
    return site_totals.groupBy("run_date").agg(
        F.sum("runs").alias("runs"),
        F.sum("successes").alias("successes"),
        (F.sum("successes") > 0).alias("done"),
        count("*").alias("sites_tried"),
        count_if(col("successes") > 0).alias("sites_done"),
        F.sum("records").alias("records_extracted"),
    )


def pending_stage_plan(configs: DataFrame, log: DataFrame) -> DataFrame:
    """Return the first stage without a successful run for each site and day in the log's date range."""

    def aggregate_by_stage(agg_func) -> Column:
        return array(
            *(
                agg_func(col("stage_no") == stage_no)
                for stage_no in range(1, len(Stage) + 1)
            )
        )

    progress = (
        _runs_with_stage(configs, log)
        .groupBy("site", "run_date")
        .agg(
            aggregate_by_stage(lambda in_stage: bool_or(in_stage & succeeded())).alias(
                "done"
            ),
            aggregate_by_stage(count_if).alias("attempts"),
            aggregate_by_stage(
                lambda in_stage: bool_or(in_stage & (col("status") == RUNNING))
            ).alias("running"),
        )
    )
    date_range = (
        _with_run_date(log).agg(sequence(F.min("run_date"), F.max("run_date"))).scalar()
    )
    sites = configs.select("site").distinct().withColumn("days", date_range)
    site_days = sites.select("site", explode("days").alias("run_date"))
    next_index = col("next_index")
    remaining_done_flags = F.slice("done", next_index + 1, len(Stage))
    return (
        site_days.join(progress, ["site", "run_date"], "left")
        .withColumn("done", coalesce("done", lit([False] * len(Stage))))
        .withColumn("next_index", array_position("done", False).cast("int") - 1)
        .filter(next_index >= 0)
        .select(
            "site",
            "run_date",
            get(lit(_PROCESS_TYPES), next_index).alias("next_stage"),
            coalesce(get("attempts", next_index), lit(0)).alias("attempts"),
            coalesce(get("running", next_index), lit(False)).alias("still_running"),
            size(array_remove(remaining_done_flags, False)).alias("later_stages_done"),
        )
    )


def stage_run_statistics(configs: DataFrame, log: DataFrame) -> DataFrame:
    """Compute status counts, records inserted and exact duration percentiles of successful runs per stage and day."""
    keys = ["process_type", "run_date"]
    has_valid_duration = succeeded() & (col("end_time") >= col("start_time"))
    seconds = when(has_valid_duration, seconds_between("start_time", "end_time"))
    runs = lookup_optional(
        _with_run_date(log), configs, "config_id", "process_type"
    ).withColumn("seconds", seconds)
    totals = runs.groupBy(*keys).agg(
        count_if(succeeded()).alias("successes"),
        count_if(col("status") == FAILED).alias("failures"),
        count_if(col("status") == RUNNING).alias("still_running"),
        _sum_records_inserted().alias("records"),
    )
    durations = exact_percentiles(
        runs,
        keys,
        "seconds",
        {"median_seconds": 50, "p95_seconds": 95, "max_seconds": 100},
    )
    return join_aggregate(totals, durations, keys, "left")


def failure_recovery_times(configs: DataFrame, log: DataFrame) -> DataFrame:
    """Return each streak of consecutive unsuccessful runs per site and stage, with the time to the next success."""
    runs = lookup_required(
        log, configs, "config_id", "site", "process_type"
    ).withColumn("ok", succeeded())
    streaks = find_consecutive_runs(
        runs.withColumn("error_message", when(~col("ok"), col("error_message"))),
        keys=["site", "process_type"],
        order=["start_time", "execution_id"],
        values=["ok"],
        chunk=hour_start("start_time"),
        carry=["error_message"],
    )
    return streaks.filter(~col("ok")).select(
        "site",
        "process_type",
        col("first.execution_id").alias("first_execution_id"),
        col("first.start_time").alias("began_at"),
        col("first.error_message").alias("first_error"),
        col("length").alias("attempts"),
        col("following.start_time").alias("recovered_at"),
        seconds_between("first.start_time", "following.start_time").alias(
            "recovery_seconds"
        ),
    )


def out_of_order_runs(configs: DataFrame, log: DataFrame) -> DataFrame:
    """Return runs that started before the upstream stage had succeeded for the same site and day."""
    runs = _runs_with_stage(configs, log)
    upstream = (
        runs.filter(succeeded())
        .groupBy("site", "run_date", (col("stage_no") + 1).alias("stage_no"))
        .agg(F.min("end_time").alias("upstream_done_at"))
    )
    return (
        join_aggregate(
            runs.filter("stage_no > 1"),
            upstream,
            ["site", "run_date", "stage_no"],
            "left",
        )
        .filter("upstream_done_at is null or upstream_done_at > start_time")
        .select(
            "execution_id",
            "site",
            "process_type",
            "status",
            "start_time",
            "upstream_done_at",
        )
    )
