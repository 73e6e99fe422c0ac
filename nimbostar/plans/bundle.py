"""Bundles: all sites' feed files for a day, combined into one CSV file with a single header for external consumers.

The archive holds one file per site and day, each with the header version its site used at the time. A bundle has the
current feed columns, followed by any extra columns from those headers. These are preceded by each record's source file
and line number and, for a record with an unclosed quote, its full text, since its parsed values are unreliable.

Reading, formatting and writing are distributed across all tasks, however large the day. So is reading a bundle back.
"""

import csv
import io
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, substring_index

from nimbostar.functions import ROWS_PER_PARTITION
from nimbostar.functions.formatting import csv_line
from nimbostar.plans.archive import get_archived_files
from nimbostar.schema import FEED_COLUMNS, FEED_HEADER
from nimbostar.sources import feed
from nimbostar.sources.assembly import write_files
from nimbostar.sources.scratch import materialize, scratch_scope
from nimbostar.workspace import Workspace

_ORIGIN_COLUMN_TYPES = {
    "source_file": "string",
    "source_line": "bigint",
    "source_text": "string",
}


def bundle_feeds(space: Workspace, folder: str, day: date | None = None) -> int:
    """Write ``feed_<yyyyMMdd>.csv`` to ``folder`` for one or all archived days, and return the number of bundles.

    Records are ordered by file path, then line number. Values are trimmed and, as in the land stage, fields beyond the
    header or under a duplicate column name are dropped. Days without records produce no bundle.
    """
    with scratch_scope(space.spark):
        files = materialize(get_archived_files(space, day), "files").orderBy("path")
        files = materialize(
            files.withColumn("file_number", monotonically_increasing_id()),
            "numbered-files",
        )
        records = feed.read_records(files)
        extra_columns = sorted(
            {name for names in records.headers for name in names} - {*FEED_HEADER}
        )

        file_numbers = files.select(
            feed.to_captured_path("path").alias("file_path"), "path", "file_number"
        )
        lines = (
            feed.align_by_name(records)
            .join(file_numbers, "file_path")
            .select(
                substring_index("path", "/", -1),
                col("file_number").cast("decimal(19,0)") * ROWS_PER_PARTITION
                + col("line_no"),
                csv_line(
                    "path",
                    "line_no",
                    "unclosed_text",
                    *FEED_COLUMNS,
                    *map(records.cell, extra_columns),
                ),
            )
        )
        csv.writer(header := io.StringIO(), lineterminator="\n").writerow(
            [*_ORIGIN_COLUMN_TYPES, *FEED_HEADER, *extra_columns]
        )
        return write_files(
            lines.toDF("path", "position", "text"), folder, opening=header.getvalue()
        )


def read_bundles(
    spark: SparkSession, folder: str, *extra_columns: str, day: date | None = None
) -> DataFrame:
    """Read each record's ``bundle``, ``line_no`` in that bundle, origin columns, feed columns and ``extra_columns``."""
    records = feed.read_records(feed.list_files(spark, folder, day))
    return feed.align_by_name(records).select(
        feed.inbox_relative_path("file_path").alias("bundle"),
        "line_no",
        *(
            records.cell(name).cast(data_type).alias(name)
            for name, data_type in _ORIGIN_COLUMN_TYPES.items()
        ),
        *FEED_COLUMNS,
        *(records.cell(name).alias(name) for name in extra_columns),
    )
