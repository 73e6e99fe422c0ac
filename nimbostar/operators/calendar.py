"""The date dimension and a helper for filtering tables by day."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_add, lit, to_date, when

from nimbostar.functions.times import date_key


@dataclass(frozen=True)
class Calendar:
    """A contiguous, inclusive date range. Surrogate keys are derived from the dates, so lookups need no join."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(f"{self.last_day} is before {self.first_day}")

    def __len__(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first_day + timedelta(days=offset) for offset in range(len(self)))

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.first_day <= day <= self.last_day

    @cache
    def holds(self, column: str) -> Column:
        """Return whether a date or timestamp column is within the calendar range (false for null)."""
        return coalesce(
            to_date(column).between(self.first_day, self.last_day), lit(False)
        )

    @cache
    def key(self, column: str) -> Column:
        """Return the ``date_sk`` for a date or timestamp column, or null outside the calendar range."""
        return when(self.holds(column), date_key(to_date(column)))

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension: one row per day with ``date_sk`` and ``full_date``."""
        day = date_add(lit(self.first_day), col("id").cast("int"))
        return spark.range(len(self), numPartitions=1).select(
            date_key(day).alias("date_sk"), day.alias("full_date")
        )


def filter_by_day(df: DataFrame, column: str, day: date) -> DataFrame:
    """Return rows whose date or timestamp falls on ``day``, using a range filter to allow predicate pushdown."""
    start, end = (
        lit(bound).cast(df.schema[column].dataType)
        for bound in (day, day + timedelta(days=1))
    )
    return df.filter((col(column) >= start) & (col(column) < end))
