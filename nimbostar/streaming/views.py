"""Materialized views maintained from streams of feed rows, responses and air quality readings.

Each view merges micro-batches into its table. None uses streaming state or a watermark, so late data is never dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from http import HTTPStatus
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    least,
    lit,
    sha2,
    struct,
    to_date,
    to_json,
    try_divide,
    unhex,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from nimbostar.functions import with_pushdown_barrier
from nimbostar.functions.cells import guarded_decimal, strict_cast
from nimbostar.functions.naming import recency
from nimbostar.functions.times import hour_start, parse_time, seconds_between
from nimbostar.operators.lookup import lookup_optional
from nimbostar.operators.merge import find_missing_rows
from nimbostar.plans.raw import normalize_feed, normalize_valid_rows
from nimbostar.schema import FEED_COLUMNS, ddl
from nimbostar.sources.scratch import materialize
from nimbostar.sources.tables import Days, Table
from nimbostar.streaming import for_each_batch
from nimbostar.workspace import Workspace


@dataclass(frozen=True)
class MaterializedView(ABC):
    """Base class for a stored ``table`` and the streaming query that maintains it."""

    name: ClassVar[str]
    layout: ClassVar[str]
    day: ClassVar[str | None] = None

    space: Workspace

    @property
    def table(self) -> Table:
        return Table(
            self.space.spark,
            f"{self.space.folders.streams}/{self.name}",
            self.layout,
            self.day,
        )

    @property
    def checkpoint(self) -> str:
        return self.space.checkpoint(self.name)

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a configured writer for the input stream, ready to start."""


def _merge_batch_aggregates(
    table: Table,
    batch_df: DataFrame,
    batch_id: int,
    aggregate: Callable[[DataFrame], DataFrame],
) -> Days:
    """Merge a batch into the stored aggregates using ``aggregate`` and return the affected day partitions.

    Rows in those partitions record the batch ID in ``last_batch``, which makes replays idempotent.
    """
    table.recover()
    batch_agg_df = materialize(aggregate(batch_df), "batch")
    days = list(table.count_by_day(batch_agg_df))
    existing_df = table.read_days(days)
    if days and existing_df.filter(col("last_batch") >= batch_id).isEmpty():
        table.rewrite(
            aggregate(
                existing_df.drop("last_batch").unionByName(batch_agg_df)
            ).withColumn("last_batch", lit(batch_id))
        )
    return days


def _valid_readings_in_calendar(workspace: Workspace, feed: DataFrame) -> DataFrame:
    """Return the valid rows whose ``observation_time`` is within the calendar range."""
    parsed_df = normalize_valid_rows(feed).withColumn(
        "observation_time", with_pushdown_barrier(parse_time("last_updated"))
    )
    return parsed_df.filter(
        workspace.calendar.holds("observation_time")
    ).withColumnRenamed("location_name", "location_id")


@dataclass(frozen=True)
class CurrentConditions(MaterializedView):
    """The latest reading for each location. Late and duplicate rows never overwrite a newer reading.

    Partitioned by observation date. A batch rewrites only the old and new partitions of the locations it updates.
    """

    name = "current_conditions"
    layout = (
        "location_id string, observation_time timestamp_ntz, row_id bigint, temp_c double, wind_kph double, "
        "humidity_pct smallint, condition_text string, batch_id string"
    )
    day = "to_date(observation_time)"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        readings_df = _valid_readings_in_calendar(self.space, stream).withColumns(
            {
                "temp_c": guarded_decimal("temp_c"),
                "wind_kph": guarded_decimal("wind_kph"),
                "humidity_pct": strict_cast("humidity", "smallint"),
                "batch_id": col("execution_id"),
            }
        )
        return for_each_batch(
            readings_df.select(*self.table.schema.names), self.checkpoint, self._advance
        )

    def _advance(self, batch_df: DataFrame, _: int) -> None:
        table, key_columns = self.table, ["location_id"]
        table.recover()
        combined_df = (
            table.read()
            .withColumn("stored_day", expr(self.day))
            .unionByName(batch_df, allowMissingColumns=True)
        )
        # On an exact tie the stored row wins, because the incoming row has a null stored_day.
        sort_key = struct(
            "observation_time",
            recency("batch_id", "row_id"),
            struct(*combined_df.columns).alias("row"),
        )
        latest_df = combined_df.groupBy(*key_columns).agg(
            F.max(sort_key)["row"].alias("row"), F.max("stored_day").alias("left_day")
        )
        upserts_df = materialize(
            latest_df.filter("row.stored_day is null").select("row.*", "left_day"),
            "advanced",
        )
        affected_days_df = (
            upserts_df.select(explode(array("left_day", expr(self.day))))
            .dropna()
            .distinct()
        )
        if days := [day for (day,) in affected_days_df.collect()]:
            unchanged_df = find_missing_rows(
                upserts_df, table.read_days(days), key_columns
            )
            table.rewrite(
                unchanged_df.unionByName(upserts_df.select(*table.schema.names)), days
            )


@dataclass(frozen=True)
class DeduplicatedFeed(MaterializedView):
    """Deduplicated feed rows, regardless of how late the duplicates arrive.

    A batch appends only rows with a new digest, so replays are idempotent. Duplicates share an execution ID
    and the table is partitioned by the date in that ID, so a batch reads digests from its own partitions only.
    """

    name = "first_deliveries"
    layout = f"{ddl(FEED_COLUMNS, 'string')}, digest binary"
    day = "try_to_date(regexp_extract(execution_id, '20[0-9]{6}', 0), 'yyyyMMdd')"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        digest = unhex(sha2(to_json(array(*FEED_COLUMNS)), 256))
        hashed_df = normalize_feed(stream).select(
            *FEED_COLUMNS, with_pushdown_barrier(digest).alias("digest")
        )
        return for_each_batch(hashed_df, self.checkpoint, self._append_new)

    def _append_new(self, batch_df: DataFrame, _: int) -> None:
        table = self.table
        distinct_df = materialize(batch_df.distinct(), "batch")
        table.append(
            find_missing_rows(
                table.read_days(table.count_by_day(distinct_df)),
                distinct_df,
                ["digest"],
            )
        )


@dataclass(frozen=True)
class HourlyRegionWeather(MaterializedView):
    """Weather aggregates by region and hour. Late data is never dropped.

    A stateful query would have to join every row to its location first, with no way to split a skewed key.
    Instead, each batch is pre-aggregated by location before the join and then merged into the stored
    aggregates, which record the last batch applied.
    """

    name = "hourly_region_weather"
    layout = (
        "region string, hour_start timestamp_ntz, feed_rows bigint, min_temp_c double, max_temp_c double, "
        "mean_temp_c double, wet_rows bigint, temp_rows bigint, last_batch bigint"
    )
    day = "to_date(hour_start)"

    locations: DataFrame

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        readings_df = _valid_readings_in_calendar(self.space, stream).select(
            "location_id",
            hour_start("observation_time").alias("hour_start"),
            guarded_decimal("temp_c").alias("temp_c"),
            (guarded_decimal("precip_mm") > 0).alias("is_wet"),
        )
        return for_each_batch(readings_df, self.checkpoint, self._add)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        location_agg_df = batch_df.groupBy("location_id", "hour_start").agg(
            count("*").alias("feed_rows"),
            F.min("temp_c").alias("min_temp_c"),
            F.max("temp_c").alias("max_temp_c"),
            avg("temp_c").alias("mean_temp_c"),
            count_if("is_wet").alias("wet_rows"),
            count("temp_c").alias("temp_rows"),
        )
        with_region_df = lookup_optional(
            location_agg_df, self.locations, "location_id", "region"
        )
        _merge_batch_aggregates(self.table, with_region_df, batch_id, self._total)

    @staticmethod
    def _total(partial_agg_df: DataFrame) -> DataFrame:
        return partial_agg_df.groupBy("region", "hour_start").agg(
            F.sum("feed_rows").alias("feed_rows"),
            F.min("min_temp_c").alias("min_temp_c"),
            F.max("max_temp_c").alias("max_temp_c"),
            try_divide(
                F.sum(col("mean_temp_c") * col("temp_rows")), F.sum("temp_rows")
            ).alias("mean_temp_c"),
            F.sum("wet_rows").alias("wet_rows"),
            F.sum("temp_rows").alias("temp_rows"),
        )


@dataclass(frozen=True)
class FetchHealth(MaterializedView):
    """API error and throttling metrics over one-hour windows that slide every 15 minutes."""

    name = "fetch_health"
    layout = (
        "window_start timestamp_ntz, requests bigint, answered bigint, throttled bigint, http_errors bigint, "
        "transport_errors bigint, failure_share double, last_batch bigint"
    )
    day = "to_date(window_start)"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            stream.select("fetched_at", "http_status"), self.checkpoint, self._add
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        status = col("http_status")
        ok = HTTPStatus.OK.value
        throttled = HTTPStatus.TOO_MANY_REQUESTS.value
        counts_df = batch_df.groupBy(window("fetched_at", "1 hour", "15 minutes")).agg(
            count("*").alias("requests"),
            count_if(status == ok).alias("answered"),
            count_if(status == throttled).alias("throttled"),
            count_if(~status.isin(ok, throttled)).alias("http_errors"),
            count_if(status.isNull()).alias("transport_errors"),
        )
        _merge_batch_aggregates(
            self.table,
            counts_df.withColumn("window_start", col("window.start")),
            batch_id,
            self._total,
        )

    @staticmethod
    def _total(counts_df: DataFrame) -> DataFrame:
        count_columns = (
            "requests",
            "answered",
            "throttled",
            "http_errors",
            "transport_errors",
        )
        totals_df = counts_df.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
        return totals_df.withColumn(
            "failure_share", expr("(requests - answered) / requests")
        )


@dataclass(frozen=True)
class PollutionEpisodes(MaterializedView):
    """Episodes of unhealthy air quality readings for each location, including ongoing episodes.

    Same-day readings are always less than ``max_gap`` apart, so batches are merged into daily summaries per
    location. Sessionizing those summaries avoids sending a skewed location's readings to a single task and
    supports out-of-order data. Only episodes that a batch could have affected are recomputed.
    """

    name = "pollution_episodes"
    layout = (
        "location_sk bigint, first_at timestamp_ntz, last_at timestamp_ntz, readings bigint, peak_index int, "
        "peak_pm2_5 double"
    )
    day = "to_date(last_at)"

    unhealthy_index: int = 4
    max_gap: timedelta = timedelta(hours=30)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        if self.max_gap < timedelta(days=1):
            raise ValueError("the gap that ends an episode must be at least a day")
        unhealthy_df = stream.filter(
            col("us_epa_index") >= self.unhealthy_index
        ).selectExpr(
            "location_sk",
            "observation_time as first_at",
            "observation_time as last_at",
            "1L as readings",
            "us_epa_index as peak_index",
            "pm2_5 as peak_pm2_5",
            "to_date(observation_time) as reading_day",
        )
        return for_each_batch(unhealthy_df, self.checkpoint, self._extend)

    def _extend(self, batch_df: DataFrame, batch_id: int) -> None:
        episodes = self.table
        summary_schema = f"{self.layout}, reading_day date, last_batch bigint"
        summaries = Table(
            episodes.spark, f"{episodes.path}_by_day", summary_schema, "reading_day"
        )
        affected_days = _merge_batch_aggregates(
            summaries, batch_df, batch_id, lambda df: self._total(df, "reading_day")
        )
        if not affected_days:
            return
        episodes.recover()
        cutoff_day = min(affected_days) - timedelta(days=self.max_gap.days + 1)
        days_to_rewrite = [day for day in episodes.days() if day >= cutoff_day]
        earliest_day = (
            episodes.read_days(days_to_rewrite)
            .agg(least(F.min(to_date("first_at")), lit(cutoff_day)))
            .first()[0]
        )
        sessionized_df = self._chain(
            summaries.read_days(
                [day for day in summaries.days() if day >= earliest_day]
            )
        )
        episodes.rewrite(
            sessionized_df.filter(to_date("last_at") >= cutoff_day), days_to_rewrite
        )

    def _chain(self, summaries_df: DataFrame) -> DataFrame:
        location_window = Window.partitionBy("location_sk").orderBy("reading_day")
        gap_seconds = seconds_between(lag("last_at").over(location_window), "first_at")
        flagged_df = summaries_df.withColumn(
            "breaks", gap_seconds > self.max_gap.total_seconds()
        )
        return self._total(
            flagged_df.withColumn("episode", count_if("breaks").over(location_window)),
            "episode",
        ).drop("episode")

    @staticmethod
    def _total(intervals_df: DataFrame, group_column: str) -> DataFrame:
        return intervals_df.groupBy("location_sk", group_column).agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("readings").alias("readings"),
            F.max("peak_index").alias("peak_index"),
            F.max("peak_pm2_5").alias("peak_pm2_5"),
        )
