"""Test helpers for querying snapshots with DuckDB and comparing result sets."""

import math
import uuid
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nimbostar.queries.snapshot import SCHEMAS

Row = dict[str, object]


class StageMetrics(NamedTuple):
    shuffled: int
    written: int
    returned: int
    tasks: int


def sql_rows(folder: str, query: str) -> list[Row]:
    """Run a DuckDB query against the snapshot tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        result = connection.sql(query)
        return [dict(zip(result.columns, values)) for values in result.fetchall()]


def table(
    spark: SparkSession, schema_ddl: str, rows: Sequence[tuple | Row]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_rows(df: DataFrame) -> list[Row]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values()) for row in collect_rows(df.select(*columns or df.columns))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate(
    spark: SparkSession, expression: Column, inputs: Sequence, data_type: str = "string"
) -> dict:
    """Evaluate an expression over column ``x`` and map each input to its result."""
    result_df = table(
        spark, f"x {data_type}", [(value,) for value in inputs]
    ).withColumn("result", expression)
    return {row["x"]: row["result"] for row in collect_rows(result_df)}


def file_mtimes(folder: str | Path) -> dict[str, int]:
    """Return the modification time of every file under a folder, so tests can verify that nothing was written."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row: Row) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else ""
        for value in row.values()
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Sequence[Row], expected: Sequence[Row]) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a small floating-point tolerance."""
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} are not {list(expected_row)}"
        diffs = {
            col: (row[col], expected_row[col])
            for col in row
            if not _values_equal(row[col], expected_row[col])
        }
        assert (
            not diffs
        ), f"{diffs} in {row}; {len(actual)} rows against {len(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def collect_stage_metrics(
    spark: SparkSession, job: Callable[[], object]
) -> StageMetrics:
    """Run a job and return its metrics summed across all stages."""
    context = spark.sparkContext
    context.setJobGroup(group := uuid.uuid4().hex, "measured")
    try:
        job()
    finally:
        context._jsc.clearJobGroup()
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job_id in tracker.getJobIdsForGroup(group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
    metric_names = (
        "shuffleWriteBytes",
        "outputBytes",
        "resultSize",
        "numCompleteTasks",
    )
    return StageMetrics(
        *(sum(getattr(stage, metric)() for stage in stages) for metric in metric_names)
    )
