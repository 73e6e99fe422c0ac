"""Tests that compaction rewrites only fragmented day partitions."""

from datetime import date

import pytest

from nimbostar.operators.merge import MergeRule
from nimbostar.plans.compact import (
    CompactionResult,
    compact_table,
    find_fragmented_days,
)
from nimbostar.sources.tables import Table
from tests.support import file_mtimes, table, collect_sorted_tuples

SCHEMA = "k int, on_day date"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
FRIDAY = date(2025, 3, 7)
LOADS = [
    [(1, MONDAY), (2, TUESDAY), (3, FRIDAY), (4, None)],
    [(5, TUESDAY), (6, FRIDAY)],
    [(7, TUESDAY)],
]
ROWS = [row for rows in LOADS for row in rows]


@pytest.fixture
def facts(space) -> Table:
    facts = Table(space.spark, f"{space.folders.star}/facts", SCHEMA, day="on_day")
    for rows in LOADS:
        facts.append(table(space.spark, SCHEMA, rows))
    return facts


def test_rewrites_only_fragmented_partitions_in_date_range(facts):
    other_mtimes = {
        path: mtime
        for path, mtime in file_mtimes(facts.path).items()
        if "day=" in path and str(TUESDAY) not in path
    }
    assert compact_table(facts, MONDAY, TUESDAY) == CompactionResult(
        "facts", folders=1, files_before=3, files_after=1
    )
    assert file_mtimes(facts.path).items() >= other_mtimes.items()

    assert compact_table(facts) == CompactionResult(
        "facts", folders=1, files_before=2, files_after=1
    )
    compacted_mtimes = file_mtimes(facts.path)
    assert compact_table(facts) == CompactionResult("facts")
    assert file_mtimes(facts.path) == compacted_mtimes
    assert collect_sorted_tuples(facts.read()) == ROWS


def test_large_partition_with_few_small_files_is_not_fragmented(spark, monkeypatch):
    sizes_by_day = {
        MONDAY: [1, 1, 50, 50],
        TUESDAY: [1, 1, 50],
        FRIDAY: [1],
        None: [9, 10],
    }
    sizes_df = table(
        spark,
        "day date, bytes bigint",
        [(day, size) for day in sizes_by_day for size in sizes_by_day[day]],
    )
    monkeypatch.setattr(Table, "file_sizes", lambda *_: sizes_df)
    assert find_fragmented_days(
        Table(spark, "unread", SCHEMA, "on_day"), sizes_by_day, small_bytes=10
    ) == {TUESDAY: 3}


def test_compacts_entire_unpartitioned_table_and_skips_missing_table(space):
    members = Table(space.spark, f"{space.folders.star}/members", SCHEMA)
    assert compact_table(members) == CompactionResult("members")
    assert not members.is_stored()
    for rows in LOADS:
        members.append(table(space.spark, SCHEMA, rows).coalesce(1))
    assert compact_table(members) == CompactionResult(
        "members", folders=1, files_before=3, files_after=1
    )
    assert collect_sorted_tuples(members.read()) == ROWS


def test_interrupted_compaction_recovers_on_next_run(facts, monkeypatch):
    def clear_partition_and_fail(self, *_, **__):
        self.empty().write.mode("overwrite").parquet(f"{self.path}/day={TUESDAY}")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_write", clear_partition_and_fail)
        compact_table(facts)
    assert collect_sorted_tuples(facts.read()) != ROWS

    assert compact_table(facts) == CompactionResult("facts")
    assert collect_sorted_tuples(facts.read()) == ROWS


def test_compaction_by_key_limits_merge_rewrites_to_files_of_updated_location(
    space, monkeypatch
):
    ddl = "location bigint, at bigint, v bigint, on_day date"
    facts = Table(space.spark, f"{space.folders.star}/facts", ddl, day="on_day")
    rule = MergeRule(keys=("location", "at"), compare=("v",), update=("v",))
    columns = [
        "if(id % 3 = 0, 0, id % 101) as location",
        "id as at",
        "xxhash64(id) as v",
        f"date'{MONDAY}' as on_day",
    ]
    readings_df = space.spark.range(12_000).selectExpr(*columns)
    readings_df.repartition(12, "at").write.parquet(f"{facts.path}/day={MONDAY}")
    updates_df = readings_df.filter("location = 50").selectExpr(
        "location", "at", "0L as v", "on_day"
    )
    assert len(facts.prepare_merge(updates_df, rule).rewritten_files) == 12

    def interrupt_write(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_write", interrupt_write)
        compact_table(facts, keys=rule.keys, full_bytes=15_000)
    facts.recover()

    assert collect_sorted_tuples(facts.read()) == collect_sorted_tuples(readings_df)
    assert len(facts.read().inputFiles()) >= 10
    assert len(facts.prepare_merge(updates_df, rule).rewritten_files) <= 2
    assert (
        len(
            set(
                collect_sorted_tuples(
                    facts.read(with_file=True).filter("location = 0"), "_file"
                )
            )
        )
        >= 3
    )


def test_small_partitions_are_sorted_by_separate_tasks_into_one_file_each(facts):
    assert compact_table(facts, keys=["k"]) == CompactionResult(
        "facts", folders=2, files_before=5, files_after=2
    )
    files = [
        file
        for file in facts.read().inputFiles()
        if str(TUESDAY) in file or str(FRIDAY) in file
    ]
    assert len({file.rpartition("/part-")[2][:5] for file in files}) == 2
    assert collect_sorted_tuples(facts.read()) == ROWS
