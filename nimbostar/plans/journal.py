"""Undo journal for reversible loads, so that some of a load's rows can be withdrawn later.

The journal stores the load's raw rows and a before-image of every star schema row changed since the load began.
Any other change to the star schema invalidates it, so only the most recent load can be rolled back.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nimbostar.operators.merge import ACTION, INSERT, find_missing_rows
from nimbostar.plans.raw import RawTables, store_feed
from nimbostar.session import map_in_parallel
from nimbostar.sources.files import read_marker, write_marker
from nimbostar.sources.tables import StagedMerge, Table
from nimbostar.workspace import ROW_KEYS, Workspace


def _last_load_marker_path(space: Workspace) -> str:
    return f"{space.folders.star}/_journal/last_load"


def clear_last_load_marker(space: Workspace) -> None:
    """Invalidate the last load's journal. Call this before any change to the star schema other than a withdrawal."""
    if read_marker(space.spark, _last_load_marker_path(space)):
        write_marker(space.spark, _last_load_marker_path(space), "")


@dataclass(frozen=True)
class LoadJournal:
    """The journal for one load, identified by ``load_id`` and shared across its retries."""

    space: Workspace
    load_id: str

    @classmethod
    def of_last_load(cls, space: Workspace) -> "LoadJournal":
        if not (load_id := read_marker(space.spark, _last_load_marker_path(space))):
            raise ValueError(
                "the star's last change was not a finished, reversible load"
            )
        return cls(space, load_id)

    def keep_feed(self, feed: DataFrame) -> RawTables:
        """Persist the feed rows once, for both the load itself and later withdrawals."""
        if (
            read_marker(self.space.spark, _last_load_marker_path(self.space))
            == self.load_id
        ):
            clear_last_load_marker(self.space)
        store_feed(feed, f"{self._folder}/feed")
        return RawTables.of_stored_feed(self.space.spark, f"{self._folder}/feed")

    def finish(self, landed_tables: RawTables | None) -> None:
        """Persist the landed rows, unless the load used ``keep_feed``, and enable withdrawals from this load."""
        if landed_tables:
            without_payloads = RawTables(
                *(df.drop("raw_payload") for df in landed_tables)
            )
            without_payloads._replace(observation=landed_tables.observation).write(
                f"{self._folder}/raw"
            )
        write_marker(
            self.space.spark,
            f"{self._folder}/_source",
            "raw" if landed_tables else "feed",
        )
        write_marker(self.space.spark, _last_load_marker_path(self.space), self.load_id)

    def raw(self) -> RawTables:
        """Return the load's raw tables. Every observation includes its payload."""
        if read_marker(self.space.spark, f"{self._folder}/_source") == "feed":
            return RawTables.of_stored_feed(
                self.space.spark, f"{self._folder}/feed", all_payloads=True
            )
        return RawTables.read(self.space.spark, f"{self._folder}/raw")

    def remember(self, merges: Mapping[str, StagedMerge]) -> None:
        """Record a before-image of each row that the staged merges will change, unless it already has one."""

        def record_before_images(part: str) -> None:
            merge = merges[part]
            undo_log = self._earlier_states(part)
            keys = ROW_KEYS[part]
            if merge.inserted or merge.rewritten_files:
                inserted = merge.changes.filter(col(ACTION) == INSERT).selectExpr(
                    *keys, "false as existed"
                )
                replaced = merge.replaced_rows().selectExpr("*", "true as existed")
                undo_log.append(
                    find_missing_rows(
                        undo_log.read(),
                        replaced.unionByName(inserted, allowMissingColumns=True),
                        keys,
                    )
                )

        map_in_parallel(self.space.spark, record_before_images, merges)

    def as_before(self, part: str, current_df: DataFrame) -> DataFrame:
        """Return the given rows of a star schema table in their pre-load state, excluding rows the load inserted."""
        before_images = self._earlier_states(part).read()
        keys = list(ROW_KEYS[part])
        restored_df = (
            before_images.filter("existed")
            .drop("existed")
            .join(current_df, keys, "left_semi")
        )
        return find_missing_rows(before_images, current_df, keys).unionByName(
            restored_df
        )

    @property
    def _folder(self) -> str:
        return f"{self.space.folders.star}/_journal/{self.load_id}"

    def _earlier_states(self, part: str) -> Table:
        schema_ddl = getattr(self.space.star, part).layout
        return Table(
            self.space.spark, f"{self._folder}/{part}", f"{schema_ddl}, existed boolean"
        )
