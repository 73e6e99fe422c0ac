"""Write and read deduplicated web archives (WARC), and resolve their revisit records.

A *capture* is a row of ``capture_id``, ``url``, ``captured_at`` (ISO 8601 string), ``http_head`` and ``payload``.
``resolve_revisits(read_archives(...))`` reconstructs the captures, so existing archives can be rewritten without
duplicate payloads. Selecting the originals shuffles only headers, keyed by payload digest, never the payloads.
"""

import io
import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    length,
    lit,
    md5,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nimbostar.llm.rows import broadcast_if_small
from nimbostar.llm.warc_format import RESPONSE, REVISIT, decode_records, encode_record
from nimbostar.operators.lookup import join_aggregate
from nimbostar.sources.files import arrow_uri, decode_path, exists, move_files
from nimbostar.sources.scratch import materialize, scratch_scope

RECORD_SCHEMA = (
    "record_type string, record_id string, capture_id bigint, url string, captured_at string, http_head binary, "
    "payload binary, payload_digest string, original_record_id string, original_url string, "
    "original_captured_at string, archive string"
)
_ARCHIVE_GLOB = "*.{warc,warc.gz}"
_HTML_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_BATCH_BYTES = 8 << 20


def pages_as_captures(
    pages: DataFrame,
    captured_at: datetime,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Convert pages to HTTP 200 captures with their UTF-8 HTML as the payload. Null HTML becomes an empty payload."""
    return pages.select(
        pages[id_column].cast("bigint").alias("capture_id"),
        coalesce(pages[url_column], lit("about:blank")).alias("url"),
        lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("captured_at"),
        lit(_HTML_HEAD).alias("http_head"),
        coalesce(pages[html_column], lit("")).cast("binary").alias("payload"),
    )


def deduplicate(captures: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return one record per capture with a new record id, replacing duplicate payloads with revisit records.

    The original is the capture with the smallest id (nulls last), then the earliest timestamp; the rest refer to it.
    Payloads smaller than ``min_bytes`` are always stored. Rows with the same id, URL, timestamp and payload are
    treated as the same capture and each produce the same record. A null payload, such as that of an unresolved
    revisit, raises an error.
    """
    payload = coalesce(
        "payload", raise_error(format_string("no payload for %s", "url"))
    )
    capture_hash = md5(
        to_json(struct("capture_id", "url", "captured_at", "payload_digest"))
    )
    record_id = regexp_replace(
        capture_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = (
        captures.select(
            "capture_id", "url", "captured_at", "http_head", payload.alias("payload")
        )
        .withColumn("payload_digest", sha2("payload", 256))
        .withColumn("record_id", record_id)
    )
    headers = materialize(
        records.where(length("payload") >= min_bytes).drop("payload"), "headers"
    )
    first_capture = F.min(
        struct(
            col("capture_id").isNull(), "capture_id", "captured_at", "url", "record_id"
        )
    )
    originals = headers.groupBy("payload_digest").agg(
        first_capture.alias("first"), count("*").alias("copies")
    )
    revisits = (
        join_aggregate(headers, originals.where("copies > 1"), ["payload_digest"])
        .where("record_id <> first.record_id")
        .withColumns(
            {
                f"original_{name}": col(f"first.{name}")
                for name in ("record_id", "url", "captured_at")
            }
        )
    )
    revisits = materialize(
        revisits.drop("first", "copies").withColumn("record_type", lit(REVISIT)),
        "revisits",
    )
    responses = records.join(
        broadcast_if_small(revisits.select("record_id")), "record_id", "left_anti"
    )
    return responses.withColumn("record_type", lit(RESPONSE)).unionByName(
        revisits, allowMissingColumns=True
    )


def _write(
    uri: str, archive_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = arrow_fs.FileSystem.from_uri(uri)
    gzip_members = (
        encode_record(record, level)
        for batch in batches
        for record in batch.to_pylist()
    )
    for first_member in gzip_members:
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        file_system.create_dir(folder)
        with file_system.open_output_stream(
            posixpath.join(folder, name), None, buffer_size=1 << 20
        ) as stream:
            for member in chain([first_member], gzip_members):
                if (size := size + stream.write(member)) >= archive_bytes:
                    break
        yield pa.record_batch({"path": [name]})


def write_archives(
    records: DataFrame, folder: str, archive_bytes: int = 1 << 30, level: int = 1
) -> int:
    """Append records to a folder as ``.warc.gz`` files of up to about ``archive_bytes``, and return the file count.

    Tasks stage their output under ``_pending``. Only files from committed task attempts are moved into the folder,
    so failed or repeated attempts cannot produce duplicate records. Empty input produces no files.
    """
    spark = records.sparkSession
    staging_dir = f"{folder}/_pending"
    written = records.mapInArrow(
        partial(_write, arrow_uri(spark, staging_dir), archive_bytes, level),
        "path string",
    )
    with scratch_scope(spark):
        committed = materialize(written, "archives")
        move_files(committed, staging_dir, folder)
        return committed.count()


def _read_archive_partition(
    uri: str, layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = arrow_fs.FileSystem.from_uri(uri)
    for name in (name for batch in batches for name in batch["archive"].to_pylist()):
        with file_system.open_input_stream(posixpath.join(folder, name)) as stream:
            records, size = [], 0
            for record in decode_records(io.BufferedReader(stream, 1 << 20)):
                records.append(record | {"archive": name})
                if (
                    size := size + len(record["payload"] or b"") + 1000
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, layout)
                    records, size = [], 0
            yield pa.RecordBatch.from_pylist(records, layout)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses and revisits from a folder's ``.warc`` and ``.warc.gz`` files. Revisits have a null payload.

    Each file is streamed by a single task, which fails on a truncated file or a payload digest mismatch.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    if not exists(spark, f"{folder}/{_ARCHIVE_GLOB}"):
        return spark.createDataFrame([], schema)
    files = spark.read.format("binaryFile").load(folder, pathGlobFilter=_ARCHIVE_GLOB)
    names = files.select(decode_path("_metadata.file_name").alias("archive"))
    return names.mapInArrow(
        partial(
            _read_archive_partition, arrow_uri(spark, folder), to_arrow_schema(schema)
        ),
        schema,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` (default: payload) from its response, adding its capture id as ``refers_to``.

    The response is matched by record id, falling back to the first with the same payload digest. Unmatched
    revisits are kept with nulls. ``records`` is scanned several times, so materialize it first.
    """
    columns = columns or ("payload",)
    responses, revisits = (
        records.where(col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    first_response = F.min(
        struct(col("capture_id").isNull(), "capture_id", "captured_at", "record_id")
    )
    by_record_id = responses.groupBy(col("record_id").alias("original_record_id")).agg(
        first_response.alias("named")
    )
    by_digest = responses.groupBy("payload_digest").agg(first_response.alias("alike"))
    revisits = join_aggregate(
        revisits, by_record_id.dropna(), ["original_record_id"], "left"
    )
    revisits = join_aggregate(revisits, by_digest, ["payload_digest"], "left")
    original = coalesce("named", "alike")
    revisits = revisits.withColumns(
        {"refers_to": original["capture_id"], "response": original["record_id"]}
    )

    contents = responses.select(col("record_id").alias("response"), *columns).dropna(
        subset="response"
    )
    contents = contents.dropDuplicates(["response"])
    revisits = join_aggregate(revisits.drop(*columns), contents, ["response"], "left")
    return responses.unionByName(
        revisits.select(*records.columns, "refers_to"), allowMissingColumns=True
    )
