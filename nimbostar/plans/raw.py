"""Raw layer: each feed row is split into four rows of strings, one per entity.

Raw rows are denormalized so the transform does not have to join them back together. They carry the location name,
the epoch for air readings, the condition code for weather readings, and the validation result for the whole feed
row. Within a run, rows are ordered by ``site`` and then by ``arrival``, their line number or row ID.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, length, lit, when

from nimbostar.functions import with_pushdown_barrier
from nimbostar.functions.cells import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    blank_to_null,
    guarded_integer,
    is_non_blank,
    matches,
    parse_or_default,
    text_matching,
    trimmed,
)
from nimbostar.functions.changes import concat_flagged_names
from nimbostar.functions.times import MIN_TIMESTAMP_LENGTH, parse_time
from nimbostar.operators.rejects import SplitResult, split_rejects
from nimbostar.schema import (
    FEED_COLUMNS,
    FEED_HEADER,
    MEASURES,
    POLLUTANTS,
    SOURCE_SYSTEM,
    ddl,
)
from nimbostar.session import map_in_parallel
from nimbostar.sources.scratch import new_scratch_path, save
from nimbostar.workspace import DIMENSIONS, FACTS

# The feed columns that belong to each raw table's entity.
ENTITY_COLUMNS = {
    "raw_weather_location": (
        "location_name",
        "region",
        "country",
        "lat",
        "lon",
        "tz_id",
        "local_time",
        "localtime_epoch",
    ),
    "raw_weather_condition": ("condition_code", "condition_text", "condition_icon"),
    "raw_weather_observation": (
        "location_name",
        "last_updated",
        "is_day",
        *MEASURES,
        "humidity",
        "cloud",
        "wind_degree",
        "wind_dir",
    ),
    "raw_air_quality": ("location_name", *POLLUTANTS, "aqi_us", "aqi_gb"),
}
_LINK_COLUMNS = {
    "raw_weather_observation": ("condition_code",),
    "raw_air_quality": ("localtime_epoch",),
}
_LINEAGE_COLUMNS = ("site", "batch_id", "source_system", "raw_payload", "bad_columns")


def _text_columns(table: str) -> tuple[str, ...]:
    return (*ENTITY_COLUMNS[table], *_LINK_COLUMNS.get(table, ()), *_LINEAGE_COLUMNS)


def build_validation_checks() -> dict[str, Column]:
    """Map each strictly typed column to a predicate for values that would abort the transform. Padding is allowed."""

    def is_invalid_integer(name: str, data_type: str) -> Column:
        return guarded_integer(name, data_type).isNull() & is_non_blank(name)

    return {
        "location_name": blank_to_null("location_name").isNull(),
        **{
            name: is_invalid_integer(name, "smallint") for name in ("humidity", "cloud")
        },
        **{
            name: is_invalid_integer(name, "int")
            for name in ("condition_code", "aqi_us", "aqi_gb")
        },
        "wind_degree": guarded_integer("wind_degree").isNull()
        & matches("wind_degree", INTEGER_PATTERN),
        **{name: ~matches(name, f"{DECIMAL_PATTERN}|") for name in POLLUTANTS},
        "last_updated": parse_time("last_updated").isNull()
        & (length(trimmed("last_updated")) >= MIN_TIMESTAMP_LENGTH),
    }


@cache
def bad_columns() -> Column:
    """Return an expression listing a feed row's invalid columns, or null if the row is valid."""
    return concat_flagged_names(build_validation_checks())


def with_bad_columns(feed: DataFrame) -> DataFrame:
    """Add the ``bad_columns`` validation result to each feed row."""
    return feed.withColumn("bad_columns", with_pushdown_barrier(bad_columns()))


def split_invalid_rows(feed: DataFrame) -> SplitResult:
    """Split the feed into valid rows and invalid rows tagged with ``bad_columns``. Values are unchanged."""
    return split_rejects(with_bad_columns(feed), "bad_columns")


@cache
def _normalized_columns() -> dict[str, Column]:
    return {name: blank_to_null(name) for name in FEED_COLUMNS}


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Trim all feed values and convert blanks to null. Column pruning skips this work for unused columns."""
    return feed.withColumns(_normalized_columns())


def normalize_valid_rows(feed: DataFrame) -> DataFrame:
    return normalize_feed(split_invalid_rows(feed).passed)


def to_raw_schema(df: DataFrame) -> DataFrame:
    """Derive all raw columns from the feed columns, ``site``, ``arrival``, ``raw_payload`` and ``bad_columns``."""
    return df.withColumns(
        {
            "batch_id": col("execution_id"),
            "source_system": lit(SOURCE_SYSTEM),
            "lat": text_matching("lat", DECIMAL_PATTERN),
            "lon": text_matching("lon", DECIMAL_PATTERN),
            "localtime_epoch": parse_or_default(
                "localtime_epoch", INTEGER_PATTERN, missing="0"
            ),
            "is_day": parse_or_default("is_day", INTEGER_PATTERN, missing="0"),
        }
    ).drop("execution_id", "location_code", "extract_time")


def _validate_feed(feed: DataFrame) -> DataFrame:
    """Return the unmodified feed values with each row's ``arrival`` and ``bad_columns``."""
    return with_bad_columns(feed.selectExpr("bigint(row_id) as arrival", *FEED_COLUMNS))


def store_feed(feed: DataFrame, path: str) -> None:
    """Validate and persist uncleaned feed rows with a ``row_id`` in one pass, for ``RawTables.of_stored_feed``."""
    save(_validate_feed(feed), path, dense=True)


def _with_lineage(validated_df: DataFrame, all_payloads: bool) -> DataFrame:
    """Add lineage columns. A payload is several times larger than the stored row, so it is only built where needed."""
    fields = ", ".join(
        f"'{header}', {name}" for name, header in zip(FEED_COLUMNS, FEED_HEADER)
    )
    payload = when(
        isnotnull("bad_columns") | all_payloads,
        expr(f"to_json(named_struct({fields}))"),
    )
    return validated_df.withColumns(
        {"site": lit(None).cast("string"), "raw_payload": payload}
    )


class RawTables(NamedTuple):
    location: DataFrame
    condition: DataFrame
    observation: DataFrame
    air: DataFrame

    @classmethod
    def split(cls, df: DataFrame) -> RawTables:
        """Split the output of ``to_raw_schema`` into the four raw tables."""
        return cls(
            *(
                df.selectExpr(*_text_columns(table), "arrival")
                for table in ENTITY_COLUMNS
            )
        )

    @classmethod
    def view_of_feed(cls, feed: DataFrame) -> RawTables:
        """Build lazy raw tables from uncleaned feed rows with a ``row_id``, for jobs that read one raw table once."""
        return cls.split(
            to_raw_schema(
                normalize_feed(_with_lineage(_validate_feed(feed), all_payloads=True))
            )
        )

    @classmethod
    def of_feed(cls, feed: DataFrame, all_payloads: bool = False) -> RawTables:
        """Like ``view_of_feed``, but validate once into a scratch table. By default only invalid rows get a payload.

        Each raw table trims its own columns on read, so columns that a load does not use are never trimmed.
        """
        store_feed(feed, path := new_scratch_path(feed.sparkSession, "raw"))
        return cls.of_stored_feed(feed.sparkSession, path, all_payloads)

    @classmethod
    def of_stored_feed(
        cls, spark: SparkSession, path: str, all_payloads: bool = False
    ) -> RawTables:
        """Build raw tables from the rows that ``store_feed`` wrote to ``path``."""
        validated_df = spark.read.schema(
            f"arrival bigint, {ddl((*FEED_COLUMNS, 'bad_columns'), 'string')}"
        ).parquet(path)
        return cls.split(
            to_raw_schema(normalize_feed(_with_lineage(validated_df, all_payloads)))
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> RawTables:
        schemas = {
            table: f"{ddl(_text_columns(table), 'string')}, arrival bigint"
            for table in ENTITY_COLUMNS
        }
        return cls(
            *(
                spark.read.schema(schema).parquet(f"{folder}/{table}")
                for table, schema in schemas.items()
            )
        )

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(ENTITY_COLUMNS, self))

    def of_part(self, part: str) -> DataFrame:
        """Return the raw table that feeds the given dimension or fact table."""
        return self[(*DIMENSIONS, *FACTS).index(part)]

    def write(self, folder: str) -> None:
        """Overwrite the four raw tables in ``folder``."""
        writers = {
            name: df.write.mode("overwrite") for name, df in self.by_name().items()
        }
        map_in_parallel(
            self.location.sparkSession,
            lambda name: writers[name].parquet(f"{folder}/{name}"),
            writers,
        )

    def unsound(self) -> DataFrame:
        """Return one row per invalid feed row, with its ``bad_columns`` and a payload containing all its values."""
        return self.observation.filter(isnotnull("bad_columns")).select(
            "arrival", "location_name", *_LINEAGE_COLUMNS
        )
