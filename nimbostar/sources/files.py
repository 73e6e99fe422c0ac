"""File system operations that Spark's readers and writers do not cover.

Individual paths and table files use the session's Hadoop file system, as Spark's commit protocol does. Feed files,
which can be far more numerous, are listed, read and moved on the executors using Arrow file systems.
"""

import posixpath
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from fnmatch import fnmatchcase
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nimbostar.functions import ColumnOrName
from nimbostar.session import default_setting

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MAX_CONCURRENT_MOVES = 8
_NAMES_PER_BATCH = 10_000
_CONTENT_BYTES_PER_BATCH = 4 << 20

# A file's base folder, its relative path, and a version that distinguishes files written to the same path.
FILE_LISTING_SCHEMA = (
    "folder string, path string, version struct<bytes: bigint, changed_millis: bigint>"
)


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path, or any match of a glob pattern, exists."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    matches = file_system.globStatus(jvm_path)
    return matches is not None and len(matches) > 0


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, in sorted order."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(jvm_path) or []
    ]


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basename of each glob match. Intended for small results, such as date partitions."""
    return list(map(posixpath.basename, glob_paths(spark, pattern)))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit parallel file listing to one task per core instead of one task per path."""
    return default_setting(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    )


def packed_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the file open cost (4 MB by default) so that each task scans more small files."""
    return default_setting(spark, "spark.sql.files.openCostInBytes", 256 << 10)


@contextmanager
def names_only(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune Spark for metadata-only scans: skip block location lookups and pack many files per task."""
    with (
        batched_listing(spark),
        default_setting(spark, "spark.sql.sources.ignoreDataLocality", "true"),
        default_setting(spark, "spark.sql.files.openCostInBytes", 4 << 10),
    ):
        yield


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the split size so that tasks can sort in memory, where Parquet rows expand about tenfold."""
    return default_setting(spark, "spark.sql.files.maxPartitionBytes", 16 << 20)


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the text of a small marker file, or an empty string if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return ""
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Create or overwrite a small file."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path, True)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder to an unused path, so that readers never see it partially written."""
    file_system, target = hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if not file_system.rename(hadoop_path(spark, path)[1], target):
        raise OSError(f"cannot rename {path} to {new_path}")


def move_over(spark: SparkSession, moves: Mapping[str, str]) -> None:
    """Move files within one file system, overwriting any existing targets."""
    if not moves:
        return
    hadoop, (file_system, _) = spark._jvm.org.apache.hadoop.fs, hadoop_path(
        spark, next(iter(moves))
    )
    path_class = hadoop.Path
    uri = file_system.getUri()
    conf = file_system.getConf()
    if uri.getScheme() == "file":
        # Hive's libraries register a local file system whose rename does not overwrite existing files.
        (file_system := hadoop.LocalFileSystem()).initialize(uri, conf)

    def move_file(path: str) -> None:
        source = path_class(path)
        target = path_class(moves[path])
        file_system.mkdirs(target.getParent())
        if not file_system.rename(source, target):
            overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
            overwrite[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(uri, conf).rename(
                source, target, overwrite
            )

    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(move_file, moves))


def replace_marker(spark: SparkSession, path: str, content: str) -> None:
    """Like ``write_marker``, but use a temporary file so that the old content remains until the write completes."""
    write_marker(spark, temp_path := f"{path}.{uuid.uuid4().hex}", content)
    move_over(spark, {temp_path: path})


def decode_path(path: ColumnOrName) -> Column:
    """Decode a percent-encoded path from a file scan's ``_metadata``."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def scan_relative_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's source file path relative to the scanned ``folder``."""
    file_system, jvm_path = hadoop_path(spark, folder)
    depth = file_system.makeQualified(jvm_path).depth()
    return decode_path(
        regexp_replace(
            "_metadata.file_path", rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/", ""
        )
    )


def find_files(paths: DataFrame, folder: str) -> DataFrame:
    """Return a ``FILE_LISTING_SCHEMA`` row for each ``path`` that is a file in ``folder``, without listing it."""
    uri = arrow_uri(paths.sparkSession, folder)
    arrow_schema = to_arrow_schema(StructType.fromDDL(FILE_LISTING_SCHEMA))

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = arrow_fs.FileSystem.from_uri(uri)
        for rel_paths in (batch["path"].to_pylist() for batch in batches):
            rows = [
                {
                    "folder": folder,
                    "path": path,
                    "version": (info.size, info.mtime_ns // 10**6),
                }
                for path, info in zip(
                    rel_paths,
                    file_system.get_file_info(
                        [safe_join_path(root, path) for path in rel_paths]
                    ),
                )
                if info.is_file
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return paths.select("path").mapInArrow(stat_files, FILE_LISTING_SCHEMA)


def walk_files(
    spark: SparkSession, folder: str, pattern: str, hidden_folders: DataFrame
) -> DataFrame:
    """Recursively list non-empty files whose names match a glob pattern, as ``FILE_LISTING_SCHEMA`` rows.

    One task lists the root folder, then its subfolders are distributed across all tasks. Like Spark's readers, this
    skips folders whose names start with a dot or an underscore, unless their paths are in ``hidden_folders``.
    """
    uri = arrow_uri(spark, folder)
    arrow_schema = to_arrow_schema(StructType.fromDDL(FILE_LISTING_SCHEMA))

    def expand_folders(
        recursive: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace each folder row (a row without a version) with its entries."""
        file_system, root = arrow_fs.FileSystem.from_uri(uri)

        def list_entries(row: dict) -> Iterator[dict]:
            if row.get("version"):
                yield row
                return
            folder_path = safe_join_path(root, row["path"]) if row["path"] else root
            for entry in file_system.get_file_info(
                arrow_fs.FileSelector(folder_path, allow_not_found=True)
            ):
                entry_row = {
                    "folder": folder,
                    "path": posixpath.join(row["path"], entry.base_name),
                }
                if (
                    entry.is_file
                    and entry.size
                    and fnmatchcase(entry.base_name, pattern)
                ):
                    yield entry_row | {
                        "version": {
                            "bytes": entry.size,
                            "changed_millis": entry.mtime_ns // 10**6,
                        }
                    }
                elif entry.type == arrow_fs.FileType.Directory and not _is_hidden(
                    entry.base_name
                ):
                    yield from list_entries(entry_row) if recursive else [entry_row]

        entries = (
            entry
            for batch in batches
            for row in batch.to_pylist()
            for entry in list_entries(row)
        )
        for rows in batched(entries, _NAMES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    def to_folder_rows(paths: DataFrame) -> DataFrame:
        return paths.toDF("path").to(StructType.fromDDL(FILE_LISTING_SCHEMA))

    top_level = to_folder_rows(
        spark.range(1, numPartitions=1).select(lit(""))
    ).mapInArrow(partial(expand_folders, False), FILE_LISTING_SCHEMA)
    partitioned = top_level.union(to_folder_rows(hidden_folders)).repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return partitioned.mapInArrow(partial(expand_folders, True), FILE_LISTING_SCHEMA)


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def read_contents(files: DataFrame, folders: Collection[str]) -> DataFrame:
    """Return the ``path`` and full ``content`` of each small file in a ``FILE_LISTING_SCHEMA`` DataFrame.

    Each file must be in one of ``folders`` and is read by the task that processes its row.
    """
    uris = {folder: arrow_uri(files.sparkSession, folder) for folder in folders}
    arrow_schema = pa.schema({"path": pa.string(), "content": pa.binary()})

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_by_folder = {
            folder: arrow_fs.FileSystem.from_uri(uri) for folder, uri in uris.items()
        }
        rows = []
        size = 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            file_system, root = fs_by_folder[file["folder"]]
            with file_system.open_input_file(
                safe_join_path(root, file["path"])
            ) as stream:
                rows.append({"path": file["path"], "content": stream.read()})
            if (size := size + len(rows[-1]["content"])) >= _CONTENT_BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.select("folder", "path").mapInArrow(
        read_partition, "path string, content binary"
    )


def move_files(paths: DataFrame, source: str, target: str) -> int:
    """Move each ``path`` from ``source`` to ``target``, overwriting existing files, and return the number moved.

    Files missing from ``source`` are skipped, so the move is idempotent. If the rows have a
    ``version``, files that no longer match it are also skipped.
    """
    source_uri, target_uri = (
        arrow_uri(paths.sparkSession, folder) for folder in (source, target)
    )

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, source_root = arrow_fs.FileSystem.from_uri(source_uri)
        _, target_root = arrow_fs.FileSystem.from_uri(target_uri)
        files_moved = 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            old_path = safe_join_path(source_root, file["path"])
            new_path = safe_join_path(target_root, file["path"])
            if (
                info := file_system.get_file_info(old_path)
            ).is_file and _matches_version(info, file.get("version")):
                file_system.create_dir(posixpath.dirname(new_path))
                file_system.move(old_path, new_path)
                files_moved += 1
        yield pa.record_batch({"files": [files_moved]})

    return sum_file_counts(
        paths.select(*{"path", "version"} & {*paths.columns}).mapInArrow(
            move, "files bigint"
        )
    )


def _matches_version(info: arrow_fs.FileInfo, version: dict | None) -> bool:
    """Return whether a file still matches ``version``, if one is given.

    Some stores report coarser timestamps to Arrow than to Hadoop, so only a later mtime counts as a change.
    """
    return not version or (
        info.size == version["bytes"]
        and info.mtime_ns // 10**6 <= version["changed_millis"]
    )


def sum_file_counts(counts: DataFrame) -> int:
    """Sum the per-task file counts."""
    return sum(count for (count,) in counts.collect())


def arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a Spark folder path to a fully qualified URI that Arrow can open in a Python worker."""
    file_system, jvm_path = hadoop_path(spark, folder)
    scheme, rest = (
        file_system.makeQualified(jvm_path).toUri().toASCIIString().split(":", 1)
    )
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def safe_join_path(root: str, path: str) -> str:
    """Join a relative path to ``root``, rejecting path traversal because paths are built from data."""
    if any(part in ("", ".", "..") for part in path.split("/")):
        raise ValueError(f"{path!r} is not a plain relative path")
    return posixpath.join(root, path)
