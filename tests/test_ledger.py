"""Tests for run tracking in the persisted ledger, and for report edge cases not covered by the snapshot."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from nimbostar.ledger import Stage, reports
from nimbostar.ledger.store import Ledger, Outcome, RowCounts
from nimbostar.queries.snapshot import SCHEMAS
from tests.samples import DAY
from tests.support import table, collect_sorted_tuples

OUTCOMES_SCHEMA = "execution_id string, status string, records_inserted int, records_failed int, error_message string"
NOON = datetime(2025, 3, 9, 12)

CONFIGS = [
    (1, "EXT_S1_20250309", "S1", "extract", None, "stored", False),
    (7, "EXT_S2_20250309", "S2", "extract", None, None, True),
    (8, "LOD_STG_S2_20250309", "S2", "load_staging", None, None, True),
]
LOG = [
    ("EXEC-S1-20250309-999", 1, "failed", NOON, NOON, 0, 1, "timeout"),
    ("EXT_S1_20250309_002", 1, "running", NOON, None, None, None, None),
    (
        "manual",
        7,
        "success",
        datetime(2025, 3, 9, 23, 59),
        datetime(2025, 3, 10, 0, 1),
        5,
        0,
        None,
    ),
    ("no config", 99, "success", NOON, datetime(2025, 3, 9, 11), None, 0, None),
]


@pytest.fixture
def captured(spark):
    return table(spark, SCHEMAS["run_configs"], CONFIGS), table(
        spark, SCHEMAS["run_log"], LOG
    )


@pytest.fixture
def ledger(space, captured) -> Ledger:
    space.ledger.configs.append(captured[0])
    space.ledger.adopt_runs(captured[1])
    return space.ledger


def test_register_is_idempotent_and_preserves_existing_configs(spark, ledger):
    config_rows = [
        {"config_name": name, "target_path": "wanted", "is_active": True}
        for name in ("EXT_S1_20250309", "NEW")
    ]
    requested_df = table(spark, SCHEMAS["run_configs"], config_rows).drop("config_id")
    for created in (True, False):
        registered = collect_sorted_tuples(
            ledger.register(requested_df),
            "config_id",
            "target_path",
            "is_active",
            "created",
        )
        assert registered == [(1, "stored", False, False), (9, "wanted", True, created)]
    assert ledger.configs.read().count() == len(CONFIGS) + 1


def test_retry_numbers_continue_past_999_across_id_formats(ledger):
    new_runs_df = ledger.open_next(ledger.configs.read(), DAY, retries_only=True)
    assert collect_sorted_tuples(new_runs_df, "execution_id") == [
        ("EXT_S1_20250309_1000",),
        ("LOD_STG_S2_20250309_001",),
    ]
    assert ledger.runs().filter("status = 'running' and end_time is null").count() == 3


def test_run_is_attributed_to_its_start_date(ledger):
    assert collect_sorted_tuples(ledger.finished_sites(Stage.EXTRACT, DAY)) == [("S2",)]
    assert ledger.finished_sites(Stage.EXTRACT, date(2025, 3, 10)).isEmpty()
    assert ledger.finished_sites(Stage.LAND, DAY).isEmpty()


def test_close_keeps_latest_outcome_and_ignores_unknown_ids(spark, ledger):
    ledger.close(
        table(
            spark,
            OUTCOMES_SCHEMA,
            [("manual", "success", 9, 0, "first"), ("unknown", "success", 1, 0, None)],
        )
    )
    ledger.close(table(spark, OUTCOMES_SCHEMA, [("manual", "failed", 0, 2, None)]))
    runs = collect_sorted_tuples(
        ledger.runs(), "execution_id", "status", "records_failed", "error_message"
    )
    assert len(runs) == len(LOG) and ("manual", "failed", 2, None) in runs
    ledger.compact()
    assert (
        collect_sorted_tuples(
            ledger.log.read(),
            "execution_id",
            "status",
            "records_failed",
            "error_message",
        )
        == runs
    )


@pytest.mark.parametrize("status", ["done", None])
def test_close_rejects_unknown_status(spark, ledger, status):
    with pytest.raises(PySparkException, match="unknown run status"):
        ledger.close(table(spark, OUTCOMES_SCHEMA, [("manual", status, 0, 0, None)]))
    assert ledger.log.read().count() == len(LOG)


def test_killed_attempt_keeps_running_status_and_is_retried(ledger):
    def simulate_kill(_):
        raise SystemExit

    with pytest.raises(SystemExit):
        ledger.run_once(Stage.PUBLISH, DAY, simulate_kill)
    outcome = Outcome(
        [RowCounts("facts", 3_000_000_000, 2), RowCounts("members", 1)], rejected=4
    )
    assert [
        ledger.run_once(Stage.PUBLISH, DAY, lambda _: outcome) for _ in range(2)
    ] == [outcome, None]
    assert collect_sorted_tuples(
        ledger.runs().filter("config_id = 9"),
        "execution_id",
        "status",
        "records_inserted",
    ) == [
        ("LOD_DW_ALL_20250309_001", "running", None),
        ("LOD_DW_ALL_20250309_002", "success", 3_000_000_003),
    ]
    assert (
        collect_sorted_tuples(
            ledger.row_counts(), "table_name", "inserted", "updated", "removed"
        )
        == outcome.tables
    )


def test_statistics_include_runs_without_config_or_duration(captured):
    stats_df = reports.stage_run_statistics(*captured)
    assert collect_sorted_tuples(
        stats_df, "process_type", "successes", "records", "median_seconds"
    ) == [
        (None, 1, 0, None),
        ("extract", 1, 5, 120.0),
    ]


def test_unresolved_failure_streak_has_null_recovery_time(captured):
    streaks_df = reports.failure_recovery_times(*captured)
    assert collect_sorted_tuples(
        streaks_df, "first_execution_id", "first_error", "attempts", "recovery_seconds"
    ) == [("EXEC-S1-20250309-999", "timeout", 2, None)]


def test_pending_stage_plan_is_empty_for_empty_log(captured):
    configs_df, log_df = captured
    assert collect_sorted_tuples(
        reports.pending_stage_plan(configs_df, log_df),
        "site",
        "next_stage",
        "attempts",
        "still_running",
    ) == [
        ("S1", "extract", 2, True),
        ("S2", "load_staging", 0, False),
    ]
    assert reports.pending_stage_plan(configs_df, log_df.limit(0)).isEmpty()
