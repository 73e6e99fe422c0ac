"""Streaming versions of the load stages. State lives in the stored tables, so late readings are never dropped."""

from datetime import date
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from nimbostar.ledger import Stage
from nimbostar.plans.archive import archive, index_files
from nimbostar.plans.land import land, store_records
from nimbostar.plans.publish import UnpublishedDays
from nimbostar.plans.raw import RawTables, store_feed
from nimbostar.plans.transform import StarLoad, transform
from nimbostar.schema import FEED_COLUMNS, ddl
from nimbostar.sources import feed
from nimbostar.sources.files import exists, names_only, read_marker, write_marker
from nimbostar.sources.scratch import materialize, new_scratch_path, save
from nimbostar.sources.tables import Table
from nimbostar.streaming import run_available_now, for_each_batch
from nimbostar.workspace import DIMENSIONS, FACTS, Workspace


def ingested_rows_table(space: Workspace) -> Table:
    """Return the table that ``ingest_files`` appends to."""
    return Table(
        space.spark,
        f"{space.folders.streams}/feed_rows",
        ddl(("file_path", *FEED_COLUMNS), "string"),
    )


def ingest_files(space: Workspace, files_per_batch: int = 100_000) -> int:
    """Append rows from new inbox files to ``ingested_rows_table`` and return the number of files archived.

    Spark's file source emits each path once, so a file redelivered under the same path stays in the inbox. Each batch
    writes its own directory in the table and is rerun until that is marked as stored, so every line is stored exactly
    once. Its files are archived only after that; if the job is interrupted in between, the batch replay archives them.

    The file source skips hidden directories, so each one recorded by an extract gets its own stream.
    """
    spark, archived_counts = space.spark, []

    def ingest_batch(suffix: str, batch: DataFrame, batch_id: int) -> None:
        files = materialize(batch, "files")
        load_id = f"STREAM_FILES_{batch_id}{suffix}"
        batch_dir = f"{ingested_rows_table(space).path}/load={batch_id}{suffix}"
        if not read_marker(spark, f"{batch_dir}/_stored"):
            records = feed.align_by_name(feed.read_records(files)).drop(
                "header", "values"
            )
            records, _ = store_records(
                space, records.withColumn("batch_id", col("execution_id")), load_id
            )
            save(records.select("file_path", *FEED_COLUMNS), batch_dir)
            index_files(space, files, load_id)
            write_marker(spark, f"{batch_dir}/_stored", "yes")
        archived_counts.append(archive(space, files))

    if exists(spark, space.folders.inbox):
        for hidden_dir in (None, *feed.hidden_folders(spark, space.folders.inbox)):
            suffix = (
                f"_{sha256(hidden_dir.encode()).hexdigest()[:16]}" if hidden_dir else ""
            )
            stream = feed.stream_files(
                spark, space.folders.inbox, files_per_batch, hidden_dir
            )
            with names_only(spark):
                run_available_now(
                    spark,
                    for_each_batch(
                        stream,
                        space.checkpoint(f"ingest_files{suffix}"),
                        partial(ingest_batch, suffix),
                    ),
                )
    return sum(archived_counts)


def upsert_star(
    space: Workspace, feed_stream: DataFrame, facts: tuple[str, ...] = FACTS
) -> DataStreamWriter:
    """Upsert each batch of raw feed rows into the star schema's dimensions and then into the given fact tables."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        # A stream has its own session with the settings from its first start. The load uses the workspace's session.
        store_feed(batch, path := new_scratch_path(space.spark, "raw"))
        StarLoad(
            space,
            RawTables.of_stored_feed(space.spark, path),
            f"STREAM_ROWS_{batch_id}",
        ).run(DIMENSIONS + facts)

    return for_each_batch(feed_stream, space.checkpoint("upsert_star"), upsert_batch)


def feed_to_warehouse(space: Workspace) -> DataStreamWriter:
    """Land, transform and publish inbox files as they arrive, one file day at a time, oldest first.

    This reuses the daily stages, which log their runs, archive the files and resume from stored state. Every day that
    a batch changes is published regardless of age, so late-arriving readings reach the warehouse.

    A corrected file arrives under its original name, which Spark's file source would skip. So the inbox itself is the
    queue: the stream only triggers batches, and each batch processes the files found by one distributed listing.
    """
    spark = space.spark
    unpublished = UnpublishedDays(space)
    progress_marker = f"{space.folders.streams}/day_in_progress"

    def load_pending_files(*_) -> None:
        pending_files = materialize(
            feed.list_files(spark, space.folders.inbox), "waiting"
        )
        days = set(feed.collect_file_days(pending_files, "path"))
        # A day interrupted after landing has no files left in the inbox, so recover it from the progress marker.
        interrupted_day = (
            marker_text := read_marker(spark, progress_marker)
        ) and date.fromisoformat(marker_text)
        resumed_days = (
            [interrupted_day]
            if interrupted_day
            and space.ledger.history(interrupted_day).last_success(Stage.LAND)
            else []
        )
        for day in [*resumed_days, *sorted(days - {*resumed_days})]:
            write_marker(spark, progress_marker, day.isoformat())
            land(
                space,
                day,
                skip_finished=False,
                waiting=pending_files.filter(feed.file_day("path") == day),
            )
            transform(space, day, before_facts=unpublished.add)
            space.ledger.run_once(
                Stage.PUBLISH,
                day,
                lambda _: unpublished.publish(),
                after=Stage.TRANSFORM,
            )
            write_marker(spark, progress_marker, "")

    trigger_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return for_each_batch(
        trigger_stream, space.checkpoint("feed_to_warehouse"), load_pending_files
    )
