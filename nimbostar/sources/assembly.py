"""Write text files with explicit names while handling skew in file sizes.

Each file's lines are grouped into blocks, which are assigned round-robin to partitions (*parts*), so all tasks share
the work of formatting, sorting and writing a large file. Spark's text writer writes one part file per partition.
Byte offsets are computed from the block sizes, and a final step copies those ranges, in order, into the target files.
"""

import posixpath
import uuid
from collections.abc import Iterator
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, octet_length, pmod

from nimbostar.sources.files import arrow_uri, safe_join_path, sum_file_counts
from nimbostar.sources.scratch import new_scratch_path, scratch_scope

_POSITIONS_PER_BLOCK = 4096


def _concatenate_ranges(
    parts_uri: str,
    target_uri: str,
    opening: str,
    closing: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts_fs, parts_root = arrow_fs.FileSystem.from_uri(parts_uri)
    target_fs, target_root = arrow_fs.FileSystem.from_uri(target_uri)

    @cache
    def find_part_file(part_id: int, expected_size: int) -> str:
        file_infos = parts_fs.get_file_info(
            arrow_fs.FileSelector(f"{parts_root}/part={part_id}")
        )
        (file_info,) = (info for info in file_infos if info.extension == "txt")
        if file_info.size != expected_size:
            raise RuntimeError("the lines changed while they were being written")
        return file_info.path

    files_written = 0
    for path, blocks in groupby(
        (block for batch in batches for block in batch.to_pylist()), itemgetter("path")
    ):
        target_path = safe_join_path(target_root, path)
        temp_path = posixpath.join(
            posixpath.dirname(target_path), f".{uuid.uuid4().hex}.part"
        )
        target_fs.create_dir(posixpath.dirname(target_path))
        with target_fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            stream.write(opening.encode())
            for block in blocks:
                with parts_fs.open_input_file(
                    find_part_file(block["part"], block["part_size"])
                ) as part_file:
                    stream.write(
                        part_file.read_at(block["size"], block["stop"] - block["size"])
                    )
            stream.write(closing.encode())
        target_fs.move(temp_path, target_path)
        files_written += 1
    yield pa.record_batch({"files": [files_written]})


def partition_lines(lines: DataFrame) -> DataFrame:
    """Add ``block`` and ``part`` columns and repartition into one sorted partition per part."""
    num_parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = floor(col("position") / _POSITIONS_PER_BLOCK)
    keyed = lines.withColumns(
        {
            "block": block,
            "part": pmod(F.hash("path") + block, lit(num_parts)).cast("int"),
        }
    )
    return keyed.repartitionById(num_parts, "part").sortWithinPartitions(
        "part", "path", "position"
    )


def write_files(
    lines: DataFrame, folder: str, opening: str = "", closing: str = ""
) -> int:
    """Write rows of ``path``, ``position`` and ``text`` as UTF-8 files under ``folder`` and return the file count.

    The integer ``position`` orders the lines within a file, and null text is written as an empty line. Each file is
    renamed into place once complete and overwrites any existing file, so task retries are idempotent.
    """
    spark = lines.sparkSession
    partitioned = partition_lines(lines.fillna({"text": ""})).persist()
    part_window = Window.partitionBy("part")
    blocks = (
        partitioned.groupBy("part", "path", "block")
        .agg(F.sum(octet_length("text") + 1).alias("size"))
        .withColumn("stop", F.sum("size").over(part_window.orderBy("path", "block")))
        .withColumn("part_size", F.sum("size").over(part_window))
        .repartition("path")
        .sortWithinPartitions("path", "block")
    )
    try:
        with scratch_scope(spark):
            writer = (
                partitioned.sortWithinPartitions("part", "path", "position")
                .select("part", "text")
                .write
            )
            writer = writer.partitionBy("part").option("maxRecordsPerFile", 0)
            writer.text(scratch := new_scratch_path(spark, "parts"), compression="none")
            concat = partial(
                _concatenate_ranges,
                arrow_uri(spark, scratch),
                arrow_uri(spark, folder),
                opening,
                closing,
            )
            return sum_file_counts(blocks.mapInArrow(concat, "files bigint"))
    finally:
        partitioned.unpersist()
