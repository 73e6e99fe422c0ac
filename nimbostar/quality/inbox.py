"""Data quality checks on the lines of incoming feed files, before they are landed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from nimbostar.schema import FEED_HEADER
from nimbostar.sources.feed import (
    data_lines,
    feed_rows,
    file_day,
    extract_headers,
    site_from_path,
)


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Report each header version's missing and unknown columns, date range and lines with the wrong field count."""
    day = file_day("file_path")
    field_count_diff = col("surplus")
    records = data_lines(lines, headers := extract_headers(lines))
    file_stats = headers.files.groupBy("header").agg(
        count("*").alias("files"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
    line_stats = (
        records.rows.select(
            "header", (size("values") - size(records.names())).alias("surplus")
        )
        .groupBy("header")
        .agg(
            count("*").alias("data_lines"),
            count_if(field_count_diff < 0).alias("short_lines"),
            count_if(field_count_diff > 0).alias("long_lines"),
        )
    )
    versions = (
        file_stats.join(line_stats, "header", "left")
        .fillna(0)
        .withColumn("names", records.names())
        .drop("header")
    )
    expected_columns = lit(list(FEED_HEADER))
    return versions.select(
        array_join("names", ",").alias("header"),
        size("names").alias("column_count"),
        array_join(sort_array(array_except(expected_columns, "names")), ",").alias(
            "missing_columns"
        ),
        array_join(sort_array(array_except("names", expected_columns)), ",").alias(
            "unknown_columns"
        ),
        *versions.drop("names").columns,
    )


def check_daily_files(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Check, for each site and file day, that the file arrived and contains all of the site's locations."""
    site_day = [
        site_from_path("file_path").alias("site"),
        file_day("file_path").alias("file_day"),
    ]
    files = (
        lines.select("file_path")
        .distinct()
        .select(*site_day, lit(True).alias("has_file"))
    )
    expected_locations = (
        catalog.filter(col("location_name") != "")
        .select("site", "location_name")
        .distinct()
    )

    received_counts = (
        feed_rows(lines)
        .groupBy(*site_day, "location_name")
        .count()
        .join(
            expected_locations.withColumn("is_expected", lit(True)),
            ["site", "location_name"],
            "left",
        )
        .groupBy("site", "file_day")
        .agg(
            F.sum("count").alias("data_lines"),
            count("is_expected").alias("matched_names"),
            (count("location_name") - count("is_expected")).alias("surplus_names"),
        )
    )
    sites = (
        catalog.select("site")
        .union(files.select("site"))
        .distinct()
        .join(
            expected_locations.groupBy("site").agg(count("*").alias("expected_names")),
            "site",
            "left",
        )
    )
    missing_count = col("expected_names") - col("matched_names")
    status = (
        when(isnull("has_file"), "missing")
        .when(col("data_lines") == 0, "empty")
        .when(missing_count > 0, "incomplete")
        .otherwise("complete")
    )
    return (
        sites.withColumn("days", files.agg(collect_set("file_day")).scalar())
        .select("site", "expected_names", explode("days").alias("file_day"))
        .join(files, ["site", "file_day"], "left")
        .join(received_counts, ["site", "file_day"], "left")
        .fillna(0)
        .withColumns({"absent_names": missing_count, "verdict": status})
        .select(
            "site",
            "file_day",
            "expected_names",
            "data_lines",
            "absent_names",
            "surplus_names",
            "verdict",
        )
    )
