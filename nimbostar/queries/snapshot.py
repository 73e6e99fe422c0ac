"""Read a snapshot of a deployment's tables and rebuild workspaces from it."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from nimbostar import schema
from nimbostar.session import run_in_parallel, map_in_parallel
from nimbostar.sources.catalog import parse_entries, write_catalog
from nimbostar.sources.feed import write_lines
from nimbostar.sources.files import rename
from nimbostar.sources.scratch import new_scratch_path, save_with_metrics
from nimbostar.sources.transport import RecordedTransport
from nimbostar.streaming import run_available_now
from nimbostar.workspace import Folders, Workspace

SCHEMAS = {
    "location_catalog": "entry_id bigint, site string, entry_xml string",
    "api_responses": (
        "response_id bigint, site string, run_date date, execution_id string, api_name string, "
        "fetched_at timestamp_ntz, http_status int, body string, error_message string"
    ),
    "feed_lines": "file_path string, line_no bigint, line_text string",
    "raw_feed": f"row_id bigint, {schema.ddl(schema.FEED_COLUMNS, 'string')}",
    "repaired_feed": f"row_id bigint, {schema.ddl(schema.FEED_COLUMNS, 'string')}",
    "dim_location": schema.DIM_LOCATION,
    "dim_weather_condition": schema.DIM_CONDITION,
    "fact_weather_daily": schema.FACT_WEATHER,
    "fact_air_quality_daily": schema.FACT_AIR,
    "dw_dim_location": schema.DIM_LOCATION,
    "dw_fact_weather_daily": schema.FACT_WEATHER,
    "run_configs": schema.RUN_CONFIGS,
    "run_log": (
        "execution_id string, config_id bigint, status string, start_time timestamp_ntz, end_time timestamp_ntz, "
        "records_inserted int, records_failed int, error_message string"
    ),
}

STAR = (
    "dim_location",
    "dim_weather_condition",
    "fact_weather_daily",
    "fact_air_quality_daily",
)
WAREHOUSE = ("dw_dim_location", "dw_fact_weather_daily")
LEDGER = ("run_configs", "run_log")


@dataclass(frozen=True)
class Snapshot:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def catalog(self) -> DataFrame:
        return parse_entries(self.table("location_catalog"))

    def lines(self, file_date: date | None = None) -> DataFrame:
        """Return the feed file lines, optionally filtered to one file date."""
        lines_df = self.table("feed_lines")
        return (
            lines_df.filter(col("file_path").endswith(f"_{file_date:%Y%m%d}.csv"))
            if file_date
            else lines_df
        )

    def transport(self, run_date: date | None = None) -> RecordedTransport:
        """Return a transport that replays recorded API responses, optionally filtered to one run date."""
        responses_df = self.table("api_responses")
        return RecordedTransport(
            responses_df.filter(col("run_date") == run_date)
            if run_date
            else responses_df
        )

    def workspace(self, *names: str, load_time: datetime | None = None) -> Workspace:
        """Create a workspace in shared scratch storage, seeded with the named tables in the formats jobs expect.

        The catalog is written as XML files and all feed lines as CSV files.
        """
        workspace = Workspace(
            self.spark,
            Folders.under(new_scratch_path(self.spark, "workspace")),
            load_time=load_time,
        )
        writers = {
            "location_catalog": partial(
                write_catalog, folder=workspace.folders.catalog
            ),
            "feed_lines": partial(write_lines, inbox=workspace.folders.inbox),
            "run_configs": workspace.ledger.configs.append,
            "run_log": workspace.ledger.adopt_runs,
            **{table.name: table.replace for table in workspace.star},
            **{f"dw_{table.name}": table.replace for table in workspace.warehouse},
        }
        map_in_parallel(self.spark, lambda name: writers[name](self.table(name)), names)
        return workspace


def replay_as_stream(
    workspace: Workspace,
    df: DataFrame,
    order_by: Column,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Replay ``df`` through a streaming job in batches of ascending ``order_by``, a non-null numeric column.

    The job is stopped after each batch and resumes from its checkpoint for the next.
    """
    quantiles = lit([i / num_batches for i in range(1, num_batches)])
    boundaries = df.agg(percentile_approx(order_by, quantiles, 100)).first()[0] or []
    batch_index = sum(
        ((order_by > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    staging_dir = f"{workspace.folders.streams}/waiting"
    source_dir = f"{workspace.folders.streams}/arrived"

    # Write each batch separately: a single partitioned write would sort all of the wide rows by batch.
    def stage_batch(batch: int) -> int:
        return save_with_metrics(
            df.filter(batch_index == batch),
            f"{staging_dir}/batch={batch}",
            size=count("*"),
        )[1]["size"]

    row_counts = run_in_parallel(
        workspace.spark,
        *(partial(stage_batch, batch) for batch in range(len(boundaries) + 1)),
    )
    for batch in (batch for batch, row_count in enumerate(row_counts) if row_count):
        rename(
            workspace.spark,
            f"{staging_dir}/batch={batch}",
            f"{source_dir}/batch={batch}",
        )
        run_available_now(
            workspace.spark,
            job(
                workspace.spark.readStream.schema(df.schema).parquet(
                    source_dir, recursiveFileLookup=True
                )
            ),
        )
