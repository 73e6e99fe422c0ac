"""Read CSV files of any size and with differing headers using Spark's splittable text scan.

Spark's CSV reader applies one header to all files in a scan and cannot split a file whose quoted fields may contain
line breaks. Files are therefore scanned as lines and joined to small metadata tables with one row per split: its
file's header, its first line number, and (see ``quoting``) whether it starts inside quotes.

The scanned lines are materialized, because a second scan could read a file that has since been replaced, or run on
a resized cluster and produce different splits.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    from_json,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    rtrim,
    split,
    struct,
    substr,
    to_json,
    when,
)

from nimbostar.functions import with_pushdown_barrier
from nimbostar.functions.cells import is_non_blank
from nimbostar.functions.formatting import split_csv_line
from nimbostar.sources.files import (
    batched_listing,
    escape_glob,
    packed_files,
    scan_relative_path,
)
from nimbostar.sources.quoting import ends_in_quotes, join_quoted_lines
from nimbostar.sources.scratch import new_scratch_path, save_with_metrics
from nimbostar.sources.tables import empty_dataframe

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# File metadata up to this size is broadcast. Above it, the join shuffles the lines.
_BROADCAST_BYTES = 64 << 20
_BYTES_BESIDE_PATH = 64


class Headers(NamedTuple):
    """The ``distinct`` headers of a set of ``files``. The ``header`` column of ``files`` indexes into ``distinct``."""

    files: DataFrame
    distinct: list[list[str]]


@dataclass(frozen=True)
class Records:
    """The non-blank data records of a set of CSV files.

    ``rows`` has ``file_path``, ``line_no``, ``values``, and ``header``, an index into the distinct
    ``headers``. Column names are embedded in the plan as literals rather than stored in each row.
    """

    rows: DataFrame
    headers: list[list[str]]

    def names(self) -> Column:
        """Return the column names in each row's header."""
        return _headers_literal(self.headers)[col("header")]

    def field_names(self) -> Column:
        """Like ``names``, but replace duplicate names with null after their first occurrence."""
        deduped = [
            [None if name in names[:i] else name for i, name in enumerate(names)]
            for names in self.headers
        ]
        return _headers_literal(deduped)[col("header")]

    def cell(self, name: str) -> Column:
        """Return the named field, or null if it is empty, missing from the header or past the end of the record."""
        indices = ", ".join(
            str(names.index(name) if name in names else -1)
            for names in self.headers or [[]]
        )
        return expr(f"nullif(get(values, get(array({indices}), header)), '')")


def _headers_literal(headers: list[list[str | None]]) -> Column:
    return from_json(lit(json.dumps(headers)), "array<array<string>>")


def discover_headers(files: DataFrame) -> Headers:
    """Parse headers from rows of ``file_path`` and ``first_line``, and materialize them for joining to the lines."""
    names = split_csv_line(
        regexp_replace("first_line", rf"\A{_BYTE_ORDER_MARK}|[\r\n]+\z", "")
    )
    files, metrics = save_with_metrics(
        files.withColumn("names", names).drop("first_line"),
        new_scratch_path(files.sparkSession, "headers"),
        headers=to_json(collect_set("names")),
        size=F.sum(octet_length("file_path") + _BYTES_BESIDE_PATH),
    )
    distinct_headers = sorted(json.loads(metrics["headers"]))
    header_index = (
        array_position(_headers_literal(distinct_headers), col("names")).cast("int") - 1
    )
    files = files.withColumn("header", header_index).drop("names")
    return Headers(
        broadcast(files) if (metrics["size"] or 0) <= _BROADCAST_BYTES else files,
        distinct_headers,
    )


def _split_on_carriage_returns(line_column: str) -> Column:
    text = concat(line_column, lit("\n"))
    return explode(
        when(text.contains("\r"), split(text, r"(?<=\r)(?!\n)")).otherwise(array(text))
    )


def _contents_to_lines(contents: DataFrame, prefix: str) -> DataFrame:
    """Split file contents into lines as the text scan does: no BOM, and no empty line after a trailing newline."""
    text = col("content").cast("string")
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    texts = contents.select(
        "path", with_pushdown_barrier(without_bom).alias("text")
    ).filter(col("text") != "")
    line_arrays = texts.select("path", split("text", "\n").alias("pieces"))
    lines = line_arrays.selectExpr(
        "path",
        "explode(slice(pieces, 1, size(pieces) - int(element_at(pieces, -1) = '')))",
    )
    return lines.select(
        concat(lit(prefix), "path"),
        lit(0).cast("bigint"),
        _split_on_carriage_returns("col"),
    )


def scan_lines(
    spark: SparkSession,
    paths: Mapping[str, Sequence[str]],
    prefix: str = "",
    contents: DataFrame | None = None,
) -> DataFrame:
    """Read the lines of ``paths``, keyed by folder. Each ``file_path`` is ``prefix`` plus the folder-relative path.

    ``text`` keeps its line ending (LF, CRLF or CR), and ``id`` is consecutive within each ``split`` of a file.
    ``contents`` supplies additional files as rows of ``path`` and full ``content``.
    """

    def scan_folder(folder: str) -> DataFrame:
        with batched_listing(spark):
            lines = spark.read.text(
                [escape_glob(f"{folder}/{path}") for path in paths[folder]],
                lineSep="\n",
            )
        file_path = concat(lit(prefix), scan_relative_path(spark, folder))
        return lines.select(
            file_path, "_metadata.file_block_start", _split_on_carriage_returns("value")
        )

    lines = reduce(
        DataFrame.union,
        map(scan_folder, paths),
        empty_dataframe(spark, "file_path string, split bigint, text string"),
    )
    if contents is not None:
        lines = lines.union(_contents_to_lines(contents, prefix))
    return lines.withColumn("id", monotonically_increasing_id())


def _compute_split_metadata(lines: DataFrame) -> DataFrame:
    """Return one row per split with the offset from ids to line numbers (``shift``) and file-level metadata."""
    first_line = min_by(when(col("split") == 0, struct("text", "opens")), "id").alias(
        "top"
    )
    splits = lines.groupBy("file_path", "split").agg(
        F.min("id").alias("first_id"),
        count("*").alias("lines"),
        F.max("opens").alias("opens"),
        first_line,
    )
    file_window = Window.partitionBy("file_path")
    lines_before = F.sum("lines").over(file_window.orderBy("split")) - col("lines")
    return splits.select(
        "file_path",
        "split",
        (lines_before + 1 - col("first_id")).alias("shift"),
        F.max("opens").over(file_window).alias("may_span"),
        F.max("top.text").over(file_window).alias("first_line"),
        F.max("top.opens").over(file_window).alias("broken_header"),
    )


def read_csv_files(
    spark: SparkSession,
    paths: Mapping[str, Sequence[str]],
    prefix: str = "",
    trim: bool = True,
    contents: DataFrame | None = None,
) -> Records:
    """Read CSV records, using each file's first line as its header.

    Only files with a line that ends inside quotes have their text shuffled. A line with an unclosed quote becomes its
    own record, with the raw text in ``unclosed_text`` and best-effort values. All records in a file whose header ends
    inside quotes are flagged the same way. If ``trim`` is false, surrounding whitespace is preserved.
    """
    lines = scan_lines(spark, paths, prefix, contents).withColumn(
        "opens", ends_in_quotes("text")
    )
    with packed_files(spark):
        lines, metrics = save_with_metrics(
            lines, new_scratch_path(spark, "lines"), opening=count_if("opens")
        )
    splits, headers = discover_headers(_compute_split_metadata(lines))

    records = (
        lines.join(splits, ["file_path", "split"])
        .withColumn("line_no", expr("id + shift"))
        .drop("id", "shift")
    )
    if metrics["opening"]:
        records = records.filter("not may_span").unionByName(
            join_quoted_lines(records.filter("may_span"))
        )
    text = rtrim("text", lit("\r\n"))
    rows = records.filter((col("line_no") > 1) & is_non_blank("text")).select(
        "file_path",
        "line_no",
        "header",
        when(col("opens") | col("broken_header"), text).alias("unclosed_text"),
        with_pushdown_barrier(split_csv_line(text, trim)).alias("values"),
    )
    return Records(rows, headers)
