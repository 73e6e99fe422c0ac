"""Plain Parquet tables that support overwrites, merges and, for fact tables, updates to individual day partitions.

Parquet has no transactions, so a change derived from the table itself is first written to a redo directory, and a
marker file points to that directory while the change is applied. If the job is interrupted, ``recover`` completes it.
Each table must have one writer at a time.

Merges are copy-on-write at file level: inserts go to new files, and only files containing a changed row are rewritten.
The change set is materialized once in scratch storage, each file is written once, and the commit only moves files.
"""

from __future__ import annotations

import dataclasses
import json
import posixpath
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, partial
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    pmod,
    regexp_extract,
    unix_date,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nimbostar.operators.key_set import KeySet
from nimbostar.operators.merge import (
    ACTION,
    INSERT,
    KEEP,
    REMOVE,
    UPDATE,
    MergeRule,
    align_to_target_schema,
    corrected_rows,
    apply_changes,
    compute_upsert_changes,
    union_corrections,
)
from nimbostar.session import run_in_parallel
from nimbostar.sources.files import (
    batched_listing,
    exists,
    escape_glob,
    glob_names,
    read_marker,
    rename,
    small_splits,
    write_marker,
)
from nimbostar.sources.scratch import new_scratch_path, save, save_with_metrics
from nimbostar.sources.staged_files import FILE, StagedFiles, to_parquet_bytes

Days = Collection[date | None]

_PARTITION_COLUMN = "day"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum number of updates and deletes to broadcast. Above it, the changes and target rows are shuffled by file.
_BROADCAST_CORRECTIONS = 200_000


class Clustering(NamedTuple):
    """Sorts rows by day and ``keys`` into ``ranges`` equal-sized partitions, so each file holds a contiguous key range.

    With ``whole_days``, days are not split: they are assigned round-robin to that many tasks, one file per day.
    """

    keys: Sequence[str]
    ranges: int
    whole_days: bool = False


def empty_dataframe(spark: SparkSession, layout: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and prunes from any plan."""
    return spark.sql(
        f"select nothing.* from (select cast(null as struct<{layout}>) as nothing) where false"
    )


@cache
def _parse_schema(layout: str) -> StructType:
    return StructType.fromDDL(layout)


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files with the DDL schema ``layout``. It reads as empty until it is first written.

    If ``day``, a SQL expression for a row's date, is set, the table is partitioned by day. ``added`` lists columns
    added to the schema later; they read as null from older files that lack them.
    """

    spark: SparkSession
    path: str
    layout: str
    day: str | None = None
    added: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @property
    def schema(self) -> StructType:
        return _parse_schema(self.layout)

    def empty(self) -> DataFrame:
        return empty_dataframe(self.spark, self.layout)

    def is_stored(self) -> bool:
        return exists(self.spark, self.path)

    def read(self, with_file: bool = False) -> DataFrame:
        """Read all rows, optionally including the ``FILE`` column."""
        return self._scan([self.path] if self.is_stored() else [], with_file)

    def read_days(self, days: Days, with_file: bool = False) -> DataFrame:
        """Read the given day partitions and the null partition. No other partition is listed or opened."""
        partition_values = ",".join(map(_format_partition_value, {*days, None}))
        partition_dirs = glob_names(
            self.spark, f"{self.path}/{_PARTITION_COLUMN}={{{partition_values}}}"
        )
        return self._scan([f"{self.path}/{name}" for name in partition_dirs], with_file)

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the given files, including the ``FILE`` column."""
        return self._scan(
            [f"{self.path}/{escape_glob(unquote(file))}" for file in files],
            with_file=True,
        )

    def days(self) -> list[date]:
        """Return the days that have a partition directory, oldest first."""
        names = glob_names(self.spark, f"{self.path}/{_PARTITION_COLUMN}=[0-9]*")
        return sorted(date.fromisoformat(name.partition("=")[2]) for name in names)

    def file_sizes(self, days: Days = ()) -> DataFrame:
        """Return each file's ``day`` and ``bytes`` without opening it. If partitioned, list only the given days."""
        paths = map(self._folder, days) if self.day else [self.path]
        if not (existing_paths := [path for path in paths if exists(self.spark, path)]):
            return empty_dataframe(self.spark, "day date, bytes bigint")
        with batched_listing(self.spark):
            files = self.spark.read.load(
                existing_paths,
                "binaryFile",
                recursiveFileLookup=True,
                pathGlobFilter="*.parquet",
            )
        day = (
            regexp_extract("path", f"/{_PARTITION_COLUMN}=([^/]*)/[^/]*$", 1)
            if self.day
            else lit(None)
        )
        return files.select(day.try_cast("date"), "length").toDF("day", "bytes")

    def falls_on(self, days: Days) -> Column:
        """Return a predicate that matches rows in the given day partitions."""
        date_literals = ", ".join(f"date'{day}'" for day in days if day)
        predicates = [f"({self.day}) in ({date_literals})"] if date_literals else []
        if None in days:
            predicates.append(f"({self.day}) is null")
        return F.expr(" or ".join(predicates) or "false")

    def count_by_day(self, df: DataFrame) -> dict[date | None, int]:
        """Count the rows of ``df`` per day partition of this table."""
        return dict(df.groupBy(F.expr(self.day)).count().collect())

    def days_among(self, condition: Column) -> Column:
        """Return an aggregate of the distinct days of rows matching ``condition``, serialized for ``parse_days``."""
        return concat_ws(" ", collect_set(when(condition, F.expr(self._day_text()))))

    def as_stored(self) -> Table:
        """Return this table with its latest files' schema plus the ``added`` columns, or as is if it has no files."""
        latest_days = self.days()[-1:] if self.day else []
        path = self._folder(*latest_days) if latest_days else self.path
        if not exists(self.spark, f"{path}/*.parquet"):
            return self
        fields = [
            field
            for field in self.spark.read.parquet(path).schema
            if field.name not in self.added
        ]
        return dataclasses.replace(
            self,
            layout=StructType(
                fields + [self.schema[name] for name in self.added]
            ).toDDL(),
        )

    def create(self) -> None:
        """Write the table's schema without adding rows, so that readers can discover it."""
        self.append(self.empty())

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    def append_row(self, values: dict) -> None:
        """Append one row to an unpartitioned table. This runs no Spark job, so it works without live executors."""
        content = to_parquet_bytes(
            pa.Table.from_pylist([values], to_arrow_schema(self.schema))
        )
        name = f"part-{uuid.uuid4().hex}.parquet"
        write_marker(self.spark, f"{self.path}/_{name}", content)
        rename(self.spark, f"{self.path}/_{name}", f"{self.path}/{name}")

    def replace(self, df: DataFrame, in_days: bool = False) -> None:
        """Overwrite the whole table with ``df``, which must not be derived from it.

        Set ``in_days`` to skip the shuffle when ``df`` is read from another day-partitioned table.
        """
        self._write(df, "overwrite", in_days=in_days, partitionOverwriteMode="static")

    def replace_days(self, source: DataFrame, days: Days, in_days: bool = False) -> int:
        """Overwrite the given day partitions from ``source`` and return the number of rows written.

        Any of these partitions with no source rows is truncated. Other partitions are neither read nor written.
        """
        counts = self.count_by_day(source.where(self.falls_on(days)))
        self._overwrite_days(
            source,
            list(counts),
            [day for day in days if day not in counts],
            in_days=in_days,
        )
        return sum(counts.values())

    def rewrite(
        self, df: DataFrame, days: Days = (), clustering: Clustering | None = None
    ) -> None:
        """Overwrite the table via a redo copy, so ``df`` may be derived from the table itself.

        If partitioned, only the days in ``df`` are overwritten, and any of ``days`` missing from it are truncated.
        """
        redo_df = save(df, redo_path := self._new_folder())
        overwrite_days = list(self.count_by_day(redo_df)) if self.day else []
        truncate_days = [day for day in days if day not in overwrite_days]
        plan = {
            "copy": redo_path,
            "filled": _serialize_days(overwrite_days),
            "emptied": _serialize_days(truncate_days),
        }
        self._change(plan | {"clustering": clustering})

    def compact(self, days: Days = (), clustering: Clustering | None = None) -> None:
        """Compact the small files left by merges. If the table is partitioned, compact only the given days.

        Only partitioned tables can be clustered.
        """
        self.recover()
        if self.day:
            self.rewrite(
                self.read_days(days).where(self.falls_on(days)), days, clustering
            )
        else:
            self.rewrite(self.read().hint("rebalance"))

    def stage(self) -> StagedFiles:
        """Return an empty staging area for one change, which takes effect on ``commit``."""
        self.recover()
        return StagedFiles(self.spark, self._new_folder())

    def commit(self, staged: StagedFiles) -> None:
        self._change({"staged": staged.folder})

    def prepare_merge(
        self,
        source: DataFrame,
        rule: MergeRule,
        days: Days | None = None,
        removals: DataFrame | None = None,
        among: KeySet | None = None,
        with_kept: bool = False,
    ) -> StagedMerge:
        """Stage a conditional upsert, plus deletes for the keys in ``removals``, without modifying the table yet.

        One pass reads the key and comparison columns of the source's day partitions, materializes the changes, and
        records which files contain a changed row. Only those files are then read in full. An update must not change a
        row's day. Passing ``days`` saves a pass and is required if there are removals. If ``among`` is a small key set
        covering all source and deleted keys, target rows outside it are not shuffled.
        """
        staged = self.stage()
        source = source.to(self.schema)
        if self.day:
            target = self.read_days(
                self.count_by_day(source) if days is None else days, with_file=True
            )
        else:
            target = self.read(with_file=True)
        target = among.within(target) if among else target
        changes, metrics = self._store_changes(
            compute_upsert_changes(target, source, rule, removals, [FILE], with_kept)
        )
        files = metrics["files"].split()

        def rewrite_files() -> None:
            df = self.read_files(files)
            can_broadcast = metrics[UPDATE] + metrics[REMOVE] <= _BROADCAST_CORRECTIONS
            if not (
                can_broadcast
                and staged.rewrite_as_read(files, apply_changes(df, changes, rule))
            ):
                apply_corrections = partial(corrected_rows, rule=rule, place=FILE)
                staged.rewrite(
                    files, union_corrections(df, changes, rule, FILE), apply_corrections
                )

        run_in_parallel(
            self.spark,
            lambda: metrics[INSERT] and self._stage_inserts(changes, staged),
            lambda: files and rewrite_files(),
        )
        rewritten_days = " ".join(
            posixpath.dirname(file).removeprefix(f"{_PARTITION_COLUMN}=")
            for file in files
        )
        changed_days = parse_days(
            f"{metrics['new_days']} {rewritten_days}" if self.day else ""
        )
        counts = metrics[INSERT], metrics[UPDATE], metrics[REMOVE]
        return StagedMerge(
            self, staged, *counts, changed_days, rule.keys, changes, files
        )

    def merge(
        self,
        source: DataFrame,
        rule: MergeRule,
        days: Days | None = None,
        removals: DataFrame | None = None,
    ) -> StagedMerge:
        """Prepare a merge and apply it."""
        merge = self.prepare_merge(source, rule, days, removals)
        merge.apply()
        return merge

    def recover(self) -> None:
        """Complete any pending change left by an interrupted job."""
        if plan_json := read_marker(self.spark, self._marker):
            self._finish(json.loads(plan_json))

    def _store_changes(self, changes: DataFrame) -> tuple[DataFrame, dict]:
        """Materialize a merge's changes and collect metrics during the write.

        Metrics are observed after the last shuffle, where Spark counts each task once even if it is retried.
        """
        metric_exprs = {
            **{
                action: f"count_if({ACTION} = '{action}')"
                for action in (INSERT, UPDATE, REMOVE)
            },
            "files": f"concat_ws(' ', collect_set(if({ACTION} in ('{UPDATE}', '{REMOVE}'), {FILE}, null)))",
            "new_days": f"concat_ws(' ', collect_set(if({ACTION} = '{INSERT}', {self._day_text()}, null)))",
        }
        metrics = {name: F.expr(expr) for name, expr in metric_exprs.items()}
        return save_with_metrics(
            changes,
            new_scratch_path(self.spark, f"{self.name}-changes"),
            dense=True,
            **metrics,
        )

    def _stage_inserts(self, changes: DataFrame, staged: StagedFiles) -> None:
        target_dir = F.expr(
            f"'{_PARTITION_COLUMN}=' || {self._day_text()} || '/'"
            if self.day
            else "'./'"
        )
        inserts = (
            changes.where(col(ACTION) == INSERT)
            .drop(ACTION)
            .withColumn(FILE, target_dir)
        )
        staged.add(
            inserts.hint("rebalance", FILE) if self.day else inserts.hint("rebalance")
        )

    def _change(self, plan: dict) -> None:
        write_marker(self.spark, self._marker, json.dumps(plan))
        self._finish(plan)

    def _finish(self, plan: dict) -> None:
        if "staged" in plan:
            StagedFiles(self.spark, plan["staged"]).move_into(self.path)
        elif self.day:
            overwrite_days = parse_days(plan["filled"])
            truncate_days = parse_days(plan["emptied"])
            clustering = (
                Clustering(*plan["clustering"]) if plan.get("clustering") else None
            )
            self._overwrite_days(
                self._scan([plan["copy"]]), overwrite_days, truncate_days, clustering
            )
        else:
            self.replace(self._scan([plan["copy"]]))
        write_marker(self.spark, self._marker, "")

    @property
    def _redo_folder(self) -> str:
        return f"{posixpath.dirname(self.path)}/_redo"

    @property
    def _marker(self) -> str:
        return f"{self._redo_folder}/{self.name}.pending"

    def _new_folder(self) -> str:
        return new_scratch_path(self.spark, self.name, parent=self._redo_folder)

    def _folder(self, day: date | None) -> str:
        return f"{self.path}/{_PARTITION_COLUMN}={_format_partition_value(day)}"

    def _day_text(self) -> str:
        return f"coalesce(string({self.day or 'null'}), '{_NULL_PARTITION}')"

    def _scan(self, paths: list[str], with_file: bool = False) -> DataFrame:
        if not paths:
            return (
                empty_dataframe(self.spark, f"{self.layout}, {FILE} string")
                if with_file
                else self.empty()
            )
        with batched_listing(self.spark):
            df = self.spark.read.schema(self.layout).parquet(
                *paths, recursiveFileLookup=True
            )
        file_expr = f"substring_index(_metadata.file_path, '/', {-2 if self.day else -1}) as {FILE}"
        return df.selectExpr("*", file_expr) if with_file else df

    def _write(
        self,
        df: DataFrame,
        mode: str,
        clustering: Clustering | None = None,
        in_days: bool = False,
        **options: str,
    ) -> None:
        df = align_to_target_schema(df, self.schema)
        if not self.day:
            df.write.mode(mode).options(**options).parquet(self.path)
            return
        dated_df = df.withColumn(_PARTITION_COLUMN, F.expr(self.day))
        writer = (
            dated_df if in_days else self._by_day(dated_df, clustering)
        ).write.partitionBy(_PARTITION_COLUMN)
        with small_splits(self.spark):
            writer.mode(mode).options(**options).parquet(self.path)

    def _by_day(self, df: DataFrame, clustering: Clustering | None) -> DataFrame:
        if clustering:
            sort_columns = [_PARTITION_COLUMN, *clustering.keys]
            if clustering.whole_days:
                partition_id = pmod(
                    coalesce(unix_date(_PARTITION_COLUMN), lit(0)),
                    lit(clustering.ranges),
                )
                return df.repartitionById(
                    clustering.ranges, partition_id
                ).sortWithinPartitions(*sort_columns)
            return df.repartitionByRange(
                clustering.ranges, *sort_columns
            ).sortWithinPartitions(*sort_columns)
        # Rebalancing writes a small day partition as one file and splits a skewed one across many tasks.
        return df.hint("rebalance", _PARTITION_COLUMN)

    def _overwrite_days(
        self,
        df: DataFrame,
        overwrite_days: Days,
        truncate_days: Days,
        clustering: Clustering | None = None,
        in_days: bool = False,
    ) -> None:
        if overwrite_days:
            df = df.where(self.falls_on(overwrite_days))
            self._write(
                df, "overwrite", clustering, in_days, partitionOverwriteMode="dynamic"
            )
        # Dynamic partition overwrite skips partitions with no incoming rows, so truncate those explicitly.
        for day in truncate_days:
            if exists(self.spark, self._folder(day)):
                self.empty().write.mode("overwrite").parquet(self._folder(day))


@dataclass(frozen=True)
class StagedMerge:
    """An upsert whose files are staged but not yet committed to the table."""

    table: Table
    staged: StagedFiles
    inserted: int
    updated: int
    removed: int
    changed_days: frozenset[date | None]
    keys: tuple[str, ...]
    judged: DataFrame
    """A scratch table of the ``changes``, plus the remaining source rows if the merge was prepared ``with_kept``."""
    rewritten_files: list[str]

    @property
    def changes(self) -> DataFrame:
        """The inserts, updates and deletes to apply, with their ``merge_action``."""
        return self.judged.where(col(ACTION) != KEEP)

    def replaced_rows(self) -> DataFrame:
        """Return the target rows that will be updated or deleted. Read them before calling ``apply``."""
        keys = self.changes.where(col(ACTION) != INSERT).select(*self.keys)
        return KeySet(keys, self.updated + self.removed).within(
            self.table.read_files(self.rewritten_files).drop(FILE)
        )

    def apply(self) -> None:
        if self.inserted or self.rewritten_files:
            self.table.commit(self.staged)


def parse_days(serialized: str) -> frozenset[date | None]:
    return frozenset(
        None if day == _NULL_PARTITION else date.fromisoformat(day)
        for day in serialized.split()
    )


def _serialize_days(days: Days) -> str:
    return " ".join(map(_format_partition_value, days))


def _format_partition_value(day: date | None) -> str:
    return day.isoformat() if day else _NULL_PARTITION
