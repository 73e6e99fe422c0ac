"""Compaction: combine the small files that merges leave behind, rewriting only fragmented partitions.

Every merge writes its inserts to new files, so a day partition that keeps receiving late data becomes fragmented. These
partitions are found from a file listing alone. Only they are read, and the next job recovers an interrupted rewrite.

A load spreads a location's readings across all files in a partition, so correcting one location rewrites them all.
Compaction therefore sorts the facts by key, so that later corrections touch only the files of the affected locations.
"""

import math
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql.functions import col, count, count_if

from nimbostar.schema import FACT_KEY
from nimbostar.session import run_in_parallel
from nimbostar.sources.scratch import scratch_scope
from nimbostar.sources.tables import Clustering, Days, Table
from nimbostar.workspace import StarSchema

SMALL_FILE_BYTES = 4 << 20
FULL_FILE_BYTES = 64 << 20


class CompactionResult(NamedTuple):
    """The number of partition folders rewritten in a table, and their file counts before and after."""

    table_name: str
    folders: int = 0
    files_before: int = 0
    files_after: int = 0


def find_fragmented_days(
    table: Table, days: Days, small_bytes: int = SMALL_FILE_BYTES
) -> dict[date | None, int]:
    """Return the file count for each of ``days`` where there are multiple small files and they form the majority.

    This avoids rewriting a large partition for a few small files. An unpartitioned table is reported under day None.
    """
    small_count = count_if(col("bytes") < small_bytes)
    file_count = count("*")
    file_stats = (
        table.file_sizes(days)
        .groupBy("day")
        .agg(file_count.alias("files"), small_count.alias("small"))
    )
    return dict(
        file_stats.filter("small > 1 and small > files - small")
        .select("day", "files")
        .collect()
    )


def compact_table(
    table: Table,
    since: date = date.min,
    until: date = date.max,
    small_bytes: int = SMALL_FILE_BYTES,
    keys: Sequence[str] = (),
    full_bytes: int = FULL_FILE_BYTES,
) -> CompactionResult:
    """Rewrite the fragmented partitions in a date range. The null-day partition is included in every range.

    With ``keys``, rows are sorted by them into files of about ``full_bytes``. A skewed leading key spans several files.
    Each partition that fits in one file gets its own task, so even a small table is compacted on all cores.
    """
    table.recover()
    days = [None, *(day for day in table.days() if since <= day <= until)]
    if not (fragmented := find_fragmented_days(table, days, small_bytes)):
        return CompactionResult(table.name)
    with scratch_scope(table.spark):
        if table.day and keys:
            sizes = dict(
                table.file_sizes(fragmented).groupBy("day").sum("bytes").collect()
            )
            if small_days := [day for day in fragmented if sizes[day] <= full_bytes]:
                table.compact(
                    small_days, Clustering(keys, len(small_days), whole_days=True)
                )
            if large_days := [day for day in fragmented if sizes[day] > full_bytes]:
                table.compact(
                    large_days,
                    Clustering(
                        keys, math.ceil(sum(map(sizes.get, large_days)) / full_bytes)
                    ),
                )
        else:
            table.compact(fragmented)
    return CompactionResult(
        table.name,
        len(fragmented),
        sum(fragmented.values()),
        table.file_sizes(fragmented).count(),
    )


def compact_star(
    star: StarSchema,
    since: date = date.min,
    until: date = date.max,
    small_bytes: int = SMALL_FILE_BYTES,
) -> list[CompactionResult]:
    """Compact both dimension tables, and both fact tables within a date range. Row contents are unchanged."""
    steps = (
        partial(compact_table, table, since, until, small_bytes, FACT_KEY)
        for table in star
    )
    return run_in_parallel(star.locations.spark, *steps)
