"""Archive loaded feed files and index them, so a day's files can be found without listing the whole archive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from nimbostar.operators.merge import find_missing_rows
from nimbostar.sources import feed
from nimbostar.sources.files import FILE_LISTING_SCHEMA, find_files, move_files
from nimbostar.sources.tables import Table
from nimbostar.workspace import Workspace


def get_file_index(space: Workspace) -> Table:
    """Return the index of all ingested files and their ``load_id``, partitioned by file date."""
    return Table(
        space.spark,
        f"{space.folders.ledger}/feed_files",
        f"{FILE_LISTING_SCHEMA}, load_id string",
        feed.file_date_sql("path"),
    )


def index_files(space: Workspace, files: DataFrame, load_id: str) -> None:
    """Add files to the index. Call this before archiving them, so that every archived file is indexed."""
    get_file_index(space).append(files.withColumn("load_id", lit(load_id)))


def get_files_for_load(space: Workspace, day: date, load_id: str) -> DataFrame:
    return (
        get_file_index(space)
        .read_days([day])
        .filter(col("load_id") == load_id)
        .drop("load_id")
    )


def archive(space: Workspace, files: DataFrame) -> int:
    """Move files from the inbox to the archive, overwriting files with the same name.

    A file that has been replaced since it was listed stays in the inbox.
    """
    return move_files(files, space.folders.inbox, space.folders.archive)


def get_archived_files(space: Workspace, day: date | None = None) -> DataFrame:
    """Return the archived files for one day, or for all days, without listing any archive directory."""
    index = get_file_index(space)
    indexed_files = (
        index.read_days([day]).filter(index.falls_on([day])) if day else index.read()
    )
    return find_files(indexed_files.select("path").distinct(), space.folders.archive)


def index_archive(space: Workspace) -> int:
    """List the whole archive, index any files added outside the pipeline, and return their count."""
    unindexed_files = find_missing_rows(
        get_file_index(space).read(),
        feed.list_files(space.spark, space.folders.archive),
        ["path"],
    )
    if count := unindexed_files.count():
        index_files(space, unindexed_files, "found_in_archive")
    return count
