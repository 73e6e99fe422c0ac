"""Update a Parquet table by staging files and then moving them into its directory."""

import io
import posixpath
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from nimbostar.sources.files import move_over, glob_paths, rename, write_marker

# Column holding the URI-encoded path of a row's data file, relative to the table root.
FILE = "_file"


def to_parquet_bytes(rows: pa.Table) -> bytes:
    pq.write_table(rows, buffer := io.BytesIO())
    return buffer.getvalue()


def _write_partitioned_by_file(rows: DataFrame, folder: str) -> None:
    rows.write.partitionBy(FILE).option("maxRecordsPerFile", 0).parquet(folder)


@dataclass(frozen=True)
class StagedFiles:
    """Files staged in a dedicated ``folder``, partitioned by their target path in the table.

    A rewritten file takes the name of the file it replaces, so the table never holds both copies of a row.
    """

    spark: SparkSession
    folder: str

    def add(self, rows: DataFrame) -> None:
        """Stage new files. Each row's ``FILE`` is its target directory, with a trailing slash."""
        rows.write.partitionBy(FILE).parquet(self._new_set())

    def rewrite(
        self,
        files: Collection[str],
        rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Stage a replacement for each of ``files`` from the rows with that ``FILE``, or an empty file if none match.

        ``transform`` is applied after the rows are repartitioned by file.
        """
        num_partitions = min(
            len(files), int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        _write_partitioned_by_file(
            rows := transform(rows.repartition(num_partitions, FILE)),
            output_dir := self._new_set(),
        )
        self._empty_the_rest(files, rows, output_dir)

    def rewrite_as_read(self, files: Collection[str], rows: DataFrame) -> bool:
        """Like ``rewrite``, but without the shuffle, for rows that come directly from a scan of ``files``.

        Return False and stage nothing if a file was split across tasks, since its parts cannot share one file name.
        """
        _write_partitioned_by_file(rows, temp_dir := f"{self._new_set()}/trial")
        part_files = glob_paths(self.spark, f"{temp_dir}/{FILE}=*/*.parquet")
        if len(set(map(posixpath.dirname, part_files))) < len(part_files):
            return False
        rename(self.spark, temp_dir, output_dir := self._new_set())
        self._empty_the_rest(files, rows, output_dir)
        return True

    def move_into(self, table_path: str) -> None:
        """Move all staged files into the table. If interrupted, call it again to move the remaining files."""
        moves = {}
        for path, target in self._waiting():
            file_name = posixpath.basename(path) if target.endswith("/") else ""
            moves[path] = f"{table_path}/{unquote(target)}{file_name}"
        move_over(self.spark, moves)

    def _empty_the_rest(
        self, files: Collection[str], rows: DataFrame, output_dir: str
    ) -> None:
        for file in set(files) - {target for _, target in self._waiting()}:
            empty_parquet = to_parquet_bytes(
                to_arrow_schema(rows.drop(FILE).schema).empty_table()
            )
            write_marker(
                self.spark,
                f"{output_dir}/{FILE}={quote(file, safe='')}/emptied.parquet",
                empty_parquet,
            )

    def _new_set(self) -> str:
        return f"{self.folder}/{uuid.uuid4().hex}"

    def _waiting(self) -> list[tuple[str, str]]:
        paths = glob_paths(self.spark, f"{self.folder}/*/{FILE}=*/*.parquet")
        return [
            (path, unquote(path.split("/")[-2].removeprefix(f"{FILE}=")))
            for path in paths
        ]
