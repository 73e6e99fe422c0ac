"""Storage paths, tables and clock settings for a deployment."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import date, datetime, tzinfo
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nimbostar import schema
from nimbostar.ledger import Stage
from nimbostar.ledger.store import Ledger
from nimbostar.operators.calendar import Calendar
from nimbostar.operators.lookup import lookup_optional
from nimbostar.session import run_in_parallel
from nimbostar.sources.files import exists, read_marker, replace_marker
from nimbostar.sources.tables import Days, Table

CALENDAR = Calendar(schema.CALENDAR_START, schema.CALENDAR_END)

DIMENSIONS = ("locations", "conditions")
FACTS = ("weather", "air")

# The unique key of each table, and the column that assigns a fact row to a published day.
ROW_KEYS = {
    "locations": ("location_sk",),
    "conditions": ("condition_sk",),
    **dict.fromkeys(FACTS, schema.FACT_KEY),
}
DAY_COLUMNS = {"weather": "observation_date", "air": "observation_time"}

_ADDED_COLUMNS = "_added_columns"
_DAY_OF_TIME = "to_date(observation_time)"

# The star schema looks up weather facts by timestamp, the warehouse by date. If the two disagree for an
# imported fact, it goes to the null partition, which every day-filtered read also scans.
_DAY_IF_CONSISTENT = f"if(observation_date = {_DAY_OF_TIME}, observation_date, null)"


class StarSchema(NamedTuple):
    """Two dimension tables and two fact tables. The warehouse is a second copy of the same four tables."""

    locations: Table
    conditions: Table
    weather: Table
    air: Table

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str, weather_partition_expr: str
    ) -> StarSchema:
        has_added_columns = exists(spark, metadata_dir := f"{folder}/{_ADDED_COLUMNS}")

        def build_table(
            name: str, schema_ddl: str, partition_expr: str | None = None
        ) -> Table:
            added_columns = json.loads(
                has_added_columns
                and read_marker(spark, f"{metadata_dir}/{name}")
                or "{}"
            )
            column_ddls = (
                schema.ddl([column], data_type)
                for column, data_type in added_columns.items()
            )
            return Table(
                spark,
                f"{folder}/{name}",
                ", ".join([schema_ddl, *column_ddls]),
                partition_expr,
                tuple(added_columns),
            )

        return cls(
            build_table("dim_location", schema.DIM_LOCATION),
            build_table("dim_weather_condition", schema.DIM_CONDITION),
            build_table(
                "fact_weather_daily", schema.FACT_WEATHER, weather_partition_expr
            ),
            build_table("fact_air_quality_daily", schema.FACT_AIR, _DAY_OF_TIME),
        )

    @property
    def promoted(self) -> tuple[str, ...]:
        """The double columns added to the weather fact table. Loads fill each from the feed field of the same name."""
        return tuple(
            name
            for name in self.weather.added
            if self.weather.schema[name].dataType.typeName() == "double"
        )

    def add_columns(self, table_name: str, column_types: Mapping[str, str]) -> None:
        """Add any missing columns without rewriting data. Reload the table from the workspace to see the new schema."""
        table = getattr(self, table_name)
        if new_columns := {
            name: data_type
            for name, data_type in column_types.items()
            if name not in table.schema.names
        }:
            metadata_path = (
                f"{posixpath.dirname(table.path)}/{_ADDED_COLUMNS}/{table.name}"
            )
            replace_marker(
                table.spark,
                metadata_path,
                json.dumps(
                    json.loads(read_marker(table.spark, metadata_path) or "{}")
                    | new_columns
                ),
            )

    def as_stored(self) -> StarSchema:
        return StarSchema(
            *run_in_parallel(self.locations.spark, *(table.as_stored for table in self))
        )

    def with_natural_keys(self, facts_df: DataFrame) -> DataFrame:
        """Replace the location and condition surrogate keys with their natural keys."""
        joined_df = lookup_optional(
            facts_df, self.locations.read(), "location_sk", "location_id"
        )
        if "condition_sk" in facts_df.columns:
            joined_df = lookup_optional(
                joined_df, self.conditions.read(), "condition_sk", "condition_id"
            )
        natural_keys = {"location_sk": "location_id", "condition_sk": "condition_id"}
        return joined_df.select(
            *(natural_keys.get(name, name) for name in facts_df.columns)
        )

    def all_facts(self, days: Days | None = None) -> DataFrame:
        """Union both fact tables, with natural keys and a ``fact_kind`` column, optionally limited to ``days``."""
        weather_df, air_df = (
            (table.read() if days is None else table.read_days(days)).withColumn(
                "fact_kind", lit(kind)
            )
            for kind, table in zip(FACTS, (self.weather, self.air))
        )
        return self.with_natural_keys(
            weather_df.unionByName(air_df, allowMissingColumns=True)
        )

    def recover(self) -> None:
        """Complete any table write left unfinished by an interrupted job."""
        for table in self:
            table.recover()


@dataclass(frozen=True)
class Folders:
    """The folders of a deployment, on any Hadoop file system. Files move between inbox, archive and
    quarantine, so those three must be on the same file system."""

    catalog: str
    responses: str
    inbox: str
    archive: str
    raw: str
    staging: str
    quarantine: str
    star: str
    warehouse: str
    ledger: str
    streams: str

    @classmethod
    def under(cls, root: str) -> Folders:
        return cls(
            **{field.name: f"{root.rstrip('/')}/{field.name}" for field in fields(cls)}
        )


@dataclass(frozen=True)
class Workspace:
    """Shared job context: the Spark session, folders, time zone and star schema calendar.

    Setting ``load_time`` freezes the clock, which makes a load reproducible, including its audit columns.
    """

    spark: SparkSession
    folders: Folders
    zone: str = schema.DEFAULT_ZONE
    load_time: datetime | None = None
    calendar: Calendar = CALENDAR

    def now(self) -> datetime:
        return self.load_time or datetime.now(_parse_time_zone(self.zone)).replace(
            tzinfo=None
        )

    @property
    def star(self) -> StarSchema:
        return StarSchema.at(self.spark, self.folders.star, _DAY_IF_CONSISTENT)

    @property
    def warehouse(self) -> StarSchema:
        return StarSchema.at(self.spark, self.folders.warehouse, "observation_date")

    @property
    def ledger(self) -> Ledger:
        return Ledger(self.spark, self.folders.ledger, self.now)

    @staticmethod
    def new_load_id(stage: Stage, run_date: date) -> str:
        """Generate an ID for one invocation of a stage that logs a run per site and so has no single execution ID."""
        return f"{stage.prefix}_{run_date:%Y%m%d}_{uuid.uuid4().hex[:12]}"

    def quarantine(self, kind: str, load_id: str) -> str:
        """Return the partition path for a load's rejects of one kind. All loads of a kind form one table."""
        return f"{self.folders.quarantine}/{kind}/load_id={load_id}"

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.folders.streams}/checkpoints/{stream_name}"


def _parse_time_zone(zone: str) -> tzinfo:
    """Parse a UTC offset such as ``+07:00`` or an IANA time zone name."""
    return datetime.strptime(zone, "%z").tzinfo if zone[0] in "+-" else ZoneInfo(zone)
