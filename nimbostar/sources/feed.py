"""Read and write daily CSV feeds: ``<inbox>/<site>/feed_<yyyyMMdd>.csv``, optionally in a subfolder of the site.

Headers drift between feed versions, so each file is parsed with its own header and columns are resolved by name.

A *lines* DataFrame holds captured files: ``file_path`` (starting with ``inbox/``), a ``line_no`` that
orders the lines within a file, and ``line_text``.
"""

import json
from collections import defaultdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    expr,
    from_json,
    lit,
    min_by,
    regexp_replace,
    substring_index,
    to_json,
    when,
)

from nimbostar.functions import ColumnOrName, with_pushdown_barrier
from nimbostar.functions.cells import coalesce_existing_columns, is_non_blank
from nimbostar.functions.formatting import csv_line, split_csv_line
from nimbostar.functions.naming import dated_file
from nimbostar.operators.merge import find_missing_rows
from nimbostar.schema import FEED_COLUMNS, FEED_HEADER
from nimbostar.sources.assembly import write_files
from nimbostar.sources.files import (
    FILE_LISTING_SCHEMA,
    exists,
    escape_glob,
    names_only,
    read_contents,
    scan_relative_path,
    walk_files,
)
from nimbostar.sources.records import Headers, Records, discover_headers, read_csv_files
from nimbostar.sources.scratch import (
    materialize,
    new_scratch_path,
    save_with_metrics,
    scratch_scope,
)
from nimbostar.sources.tables import Table, empty_dataframe

# Alias for condition_icon in some feed versions.
_ICON_ALIAS = "icon"
_CAPTURED_INBOX = "inbox/"
_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"
# By default, Spark's file source ignores files more than a week older than the newest one.
_ANY_AGE = "36500d"

# Spark plans a file scan path by path on the driver. Above this file count, only large files use a file scan.
_NAMED_FILES = 32
_SMALL_FILE_BYTES = 4 << 20
_BYTES_PER_TASK = 16 << 20


def feed_file_path(site: ColumnOrName, day: date) -> Column:
    """Return the inbox-relative path of a site's feed file."""
    return dated_file(concat(site, lit("/")), day)


def to_captured_path(path: ColumnOrName) -> Column:
    """Convert an inbox-relative path to a ``file_path``."""
    return concat(lit(_CAPTURED_INBOX), path)


def inbox_relative_path(file_path: ColumnOrName) -> Column:
    return regexp_replace(file_path, r"\A[^/]*/", "")


def site_from_path(file_path: ColumnOrName) -> Column:
    return substring_index(inbox_relative_path(file_path), "/", 1)


def file_date_sql(column: str) -> str:
    """Return a SQL expression that parses the date in a feed file name, yielding null if it is invalid."""
    return f"try_to_date(left(right({column}, 12), 8), 'yyyyMMdd')"


def file_day(column: str) -> Column:
    return expr(file_date_sql(column))


def collect_file_days(rows: DataFrame, column: str = "file_path") -> list[date]:
    """Return the distinct file dates, oldest first."""
    return sorted(
        day for (day,) in rows.select(file_day(column)).distinct().collect() if day
    )


def _name_pattern(day: date | None) -> str:
    date_glob = f"{day:%Y%m%d}" if day else "[0-9]" * 8
    return f"feed_{date_glob}.csv"


def _select_file_metadata(df: DataFrame, folder: str) -> DataFrame:
    return df.select(
        lit(folder).alias("folder"),
        scan_relative_path(df.sparkSession, folder).alias("path"),
        expr(
            "struct(length as bytes, unix_millis(modificationTime) as changed_millis)"
        ).alias("version"),
    )


def _hidden_folders_table(spark: SparkSession, inbox: str) -> Table:
    return Table(spark, f"{inbox}/_listing/hidden_folders", "folder string")


def register_hidden_folders(files: DataFrame, inbox: str) -> None:
    """Register hidden folders so that listings find every ``path`` in ``files``.

    Spark skips folders whose names start with a dot or an underscore. The parent folders of affected files are
    recorded in a table in the inbox and listed explicitly.
    """
    table = _hidden_folders_table(files.sparkSession, inbox)
    hidden = files.filter(col("path").rlike("(?:^|/)[._]")).select(
        regexp_replace("path", "/[^/]*$", "")
    )
    if not (
        new_folders := find_missing_rows(
            table.read(), hidden.toDF("folder").distinct(), ["folder"]
        )
    ).isEmpty():
        table.append(new_folders)


def hidden_folders(spark: SparkSession, inbox: str) -> list[str]:
    """Return the inbox folders recorded by ``register_hidden_folders``."""
    table = _hidden_folders_table(spark, inbox)
    return (
        sorted(folder for (folder,) in table.read().collect())
        if table.is_stored()
        else []
    )


def list_files(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    """List the current files in an inbox or archive, for one day or all days, as ``FILE_LISTING_SCHEMA`` rows.

    No feed file is opened. Executors write the listing to a scratch table, so no paths are collected to the driver.
    """
    if not exists(spark, folder):
        return empty_dataframe(spark, FILE_LISTING_SCHEMA)
    hidden = _hidden_folders_table(spark, folder).read().distinct()
    return materialize(
        walk_files(spark, folder, _name_pattern(day), hidden).dropDuplicates(["path"]),
        "listing",
    )


def stream_files(
    spark: SparkSession, inbox: str, files_per_batch: int, hidden: str | None = None
) -> DataFrame:
    """Stream a ``FILE_LISTING_SCHEMA`` row for each new file path in an inbox, without opening the files.

    Hidden folders are skipped by default. If ``hidden`` names one, only the files directly in it are streamed.
    """
    source_path = escape_glob(f"{inbox}/{hidden}") + "/*.csv" if hidden else inbox
    reader = spark.readStream.schema(_BINARY_FILE).options(
        maxFileAge=_ANY_AGE, maxFilesPerTrigger=files_per_batch
    )
    # Spark parallelizes recursive listing, whereas glob expansion is single-threaded.
    with names_only(spark):
        stream = reader.load(
            source_path,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter=_name_pattern(None),
        )
    return _select_file_metadata(stream, inbox)


def has_files(spark: SparkSession, inbox: str, day: date | None = None) -> bool:
    with scratch_scope(spark):
        return not list_files(spark, inbox, day).isEmpty()


def read_records(files: DataFrame, trim: bool = True) -> Records:
    """Read the CSV records of the files in a ``FILE_LISTING_SCHEMA`` DataFrame.

    When there are many files, small ones are distributed across tasks and read whole; large ones are scanned in splits.
    """
    spark, contents = files.sparkSession, None
    if (
        len(files_to_scan := files.select("folder", "path").take(_NAMED_FILES + 1))
        > _NAMED_FILES
    ):
        is_small = col("version.bytes") <= _SMALL_FILE_BYTES
        files, metrics = save_with_metrics(
            files,
            new_scratch_path(spark, "files"),
            folders=to_json(collect_set("folder")),
            large=count_if(~is_small),
            size=F.sum(when(is_small, col("version.bytes")).otherwise(0)),
        )
        files_to_scan = (
            files.filter(~is_small).select("folder", "path").collect()
            if metrics["large"]
            else []
        )
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            (metrics["size"] or 0) // _BYTES_PER_TASK,
        )
        contents = read_contents(
            files.filter(is_small).repartition(num_tasks, "path"),
            json.loads(metrics["folders"]),
        )
    paths_by_folder = defaultdict(list)
    for folder, path in files_to_scan:
        paths_by_folder[folder].append(path)
    return read_csv_files(spark, paths_by_folder, _CAPTURED_INBOX, trim, contents)


def write_lines(lines: DataFrame, inbox: str) -> int:
    """Write a lines DataFrame as feed files and return the file count."""
    output_lines = lines.select(
        inbox_relative_path("file_path"), "line_no", "line_text"
    ).toDF("path", "position", "text")
    return write_files(output_lines, inbox)


def extract_headers(lines: DataFrame) -> Headers:
    """Extract the headers from a lines DataFrame. Each file's row also has ``header_no``, its first line number."""
    header_aggs = F.min("line_no").alias("header_no"), min_by(
        "line_text", "line_no"
    ).alias("first_line")
    return discover_headers(lines.groupBy("file_path").agg(*header_aggs))


def data_lines(lines: DataFrame, known: Headers | None = None) -> Records:
    """Parse the records in a lines DataFrame. Pass ``known`` to reuse a result of ``extract_headers``."""
    files, headers = known or extract_headers(lines)
    rows = (
        lines.filter(is_non_blank("line_text"))
        .join(files, "file_path")
        .filter(col("line_no") != col("header_no"))
    )
    values = with_pushdown_barrier(split_csv_line("line_text")).alias("values")
    return Records(rows.select("file_path", "line_no", "header", values), headers)


def align_by_name(records: Records) -> DataFrame:
    """Add the feed columns, resolved by name. Each distinct header has its own projection, all in one scan."""
    header_names = dict(zip((*FEED_COLUMNS, _ICON_ALIAS), (*FEED_HEADER, _ICON_ALIAS)))
    aligned = records.rows.withColumns(
        {name: records.cell(header) for name, header in header_names.items()}
    )
    return aligned.withColumn(
        "condition_icon",
        coalesce_existing_columns(aligned, "condition_icon", _ICON_ALIAS),
    ).drop(_ICON_ALIAS)


def feed_rows(lines: DataFrame) -> DataFrame:
    """Return ``file_path`` and the feed columns for every data line."""
    return align_by_name(data_lines(lines)).select("file_path", *FEED_COLUMNS)


def parse_raw_payloads(rows: DataFrame) -> DataFrame:
    """Add the feed columns by parsing the JSON in ``raw_payload``."""
    fields = col("_fields")
    columns = {name: fields[header] for name, header in zip(FEED_COLUMNS, FEED_HEADER)}
    columns["condition_icon"] = coalesce(fields["condition_icon"], fields[_ICON_ALIAS])
    parsed = rows.withColumn("_fields", from_json("raw_payload", "map<string, string>"))
    return parsed.withColumns(columns).drop("_fields")


def write_daily_feeds(rows: DataFrame, inbox: str, day: date, order: str) -> int:
    """Overwrite the day's file for each ``site`` in ``rows``, using ``path`` if present, and return the file count."""
    path = "path" if "path" in rows.columns else feed_file_path("site", day)
    lines = rows.select(path, order, csv_line(*FEED_COLUMNS)).toDF(
        "path", "position", "text"
    )
    return write_files(lines, inbox, opening=",".join(FEED_HEADER) + "\n")


def read_daily_feeds(spark: SparkSession, inbox: str, day: date) -> DataFrame:
    """Read back the exact, untrimmed values written by ``write_daily_feeds``, in order and with their ``site``."""
    rows = align_by_name(read_records(list_files(spark, inbox, day), trim=False))
    return rows.orderBy("file_path", "line_no").select(
        site_from_path("file_path").alias("site"), *FEED_COLUMNS
    )
