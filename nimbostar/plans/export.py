"""Export the star schema's weather history as daily CSV files, using the feed's number and time formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nimbostar.functions.formatting import CSV_OPTIONS, format_fixed
from nimbostar.functions.times import format_time
from nimbostar.operators.lookup import lookup_optional
from nimbostar.schema import ddl

_DECIMAL_PLACES = {
    "temp_c": 1,
    "wind_kph": 1,
    "precip_mm": 1,
    "pressure_in": 2,
    "precip_in": 2,
}
_COLUMNS = (
    "location_name",
    "observed_at",
    "condition_text",
    *_DECIMAL_PLACES,
    "humidity",
    "is_day",
)
_OPTIONS = CSV_OPTIONS | {"header": "true", "lineSep": "\n"}


def export_weather(
    facts: DataFrame, locations: DataFrame, conditions: DataFrame, folder: str
) -> None:
    """Overwrite one ``file_day=<date>`` partition per day in ``facts``. Other days in ``folder`` are unchanged."""
    with_location_df = lookup_optional(facts, locations, "location_sk", "location_id")
    export_df = lookup_optional(
        with_location_df, conditions, "condition_sk", "condition_text"
    ).select(
        col("observation_date").alias("file_day"),
        col("location_id").alias("location_name"),
        format_time("observation_time").alias("observed_at"),
        "condition_text",
        *(
            format_fixed(name, places).alias(name)
            for name, places in _DECIMAL_PLACES.items()
        ),
        col("humidity_pct").alias("humidity"),
        col("is_day").cast("int"),
    )
    writer = (
        export_df.hint("rebalance", "file_day")
        .write.partitionBy("file_day")
        .options(**_OPTIONS)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").csv(folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported rows as strings, along with their ``file_day`` partition column."""
    reader = spark.read.schema(f"{ddl(_COLUMNS, 'string')}, file_day date").options(
        **_OPTIONS, multiLine="true"
    )
    return reader.csv(folder).select("file_day", *_COLUMNS)
