"""DuckDB reference SQL for the landing queries."""

from nimbostar.queries.sql_parts import (
    CATALOG,
    FILE_ROWS,
    format_each,
    finished_sites,
    is_decimal,
    is_integer,
)
from nimbostar.schema import FEED_COLUMNS, FEED_HEADER, MEASURES, POLLUTANTS

_DECIMAL_OR_NULL = f"CASE WHEN {is_decimal('{0}')} THEN {{0}} END AS {{0}}"
_INTEGER_OR_ZERO = (
    f"CASE WHEN {{0}} IS NULL THEN '0' WHEN {is_integer('{0}')} THEN {{0}} END AS {{0}}"
)

LAND_DAILY_FEED = f"""
WITH {FILE_ROWS},
landed AS (
    SELECT * REPLACE ({format_each(("lat", "lon"), _DECIMAL_OR_NULL)},
                      {format_each(("localtime_epoch", "is_day"), _INTEGER_OR_ZERO)}), execution_id AS batch_id
    FROM file_rows
    WHERE file_day = DATE '2025-03-28' AND site NOT IN ({finished_sites("load_staging", "2025-03-28")})
)
SELECT raw_table, site, batch_id,
       {format_each(name for name in FEED_COLUMNS if name not in ("execution_id", "location_code", "extract_time"))}
FROM (
    SELECT 'raw_weather_location' AS raw_table, site, batch_id, location_name, region, country, lat, lon, tz_id,
           local_time, localtime_epoch FROM landed
    UNION ALL BY NAME
    SELECT 'raw_weather_condition' AS raw_table, site, batch_id, condition_text, condition_icon, condition_code
    FROM landed
    UNION ALL BY NAME
    SELECT 'raw_air_quality' AS raw_table, site, batch_id, location_name, aqi_us, aqi_gb, {format_each(POLLUTANTS)}
    FROM landed
    UNION ALL BY NAME
    SELECT 'raw_weather_observation' AS raw_table, site, batch_id, location_name, last_updated, {format_each(MEASURES)},
           humidity, cloud, wind_degree, wind_dir, is_day FROM landed
)
"""

READ_DRIFTING_FEED = (
    f"WITH {FILE_ROWS} SELECT file_path, {format_each(FEED_COLUMNS)} FROM file_rows"
)

_EXPECTED = str(list(FEED_HEADER))


def _missing_names_sql(names: str, other_names: str) -> str:
    missing_sql = f"list_sort(list_filter({names}, lambda name: NOT list_contains({other_names}, name)))"
    return f"coalesce(array_to_string({missing_sql}, ','), '')"


FEED_HEADER_DRIFT = f"""
WITH {FILE_ROWS}
SELECT array_to_string(names, ',') AS header, CAST(len(names) AS int) AS column_count,
       {_missing_names_sql(_EXPECTED, "names")} AS missing_columns, {_missing_names_sql("names", _EXPECTED)} AS unknown_columns,
       count(DISTINCT file_path) AS files, min(file_day) AS first_day, max(file_day) AS last_day,
       count(parts) AS data_lines, count(*) FILTER (len(parts) < len(names)) AS short_lines,
       count(*) FILTER (len(parts) > len(names)) AS long_lines
FROM files LEFT JOIN (SELECT file_path, parts FROM file_rows) USING (file_path)
GROUP BY names
"""

DAILY_FILE_CHECK = f"""
WITH {CATALOG}, {FILE_ROWS},
names AS (
    SELECT site, file_day, file_path,
           ARRAY(SELECT DISTINCT location_name FROM catalog c WHERE c.site = s.site AND location_name <> '') AS wanted,
           ARRAY(SELECT location_name FROM file_rows r WHERE r.file_path = files.file_path) AS delivered
    FROM (SELECT site FROM catalog UNION SELECT site FROM files) s
    JOIN (SELECT DISTINCT file_day FROM files) d ON true
    LEFT JOIN files USING (site, file_day)
)
SELECT site, file_day, len(wanted) AS expected_names, len(delivered) AS data_lines,
       len(wanted) - len(list_intersect(wanted, delivered)) AS absent_names,
       len(list_distinct(delivered)) - len(list_intersect(wanted, delivered)) AS surplus_names,
       CASE WHEN file_path IS NULL THEN 'missing' WHEN data_lines = 0 THEN 'empty'
            WHEN absent_names > 0 THEN 'incomplete' ELSE 'complete' END AS verdict
FROM names
"""

RECOVER_PAYLOAD_FIELDS = f"""
WITH {FILE_ROWS},
payloads AS (
    SELECT file_path, line_no, map_from_entries(list_append(
        list_filter(list_transform(names, lambda name, place: {{'key': name, 'value': parts[place]}}),
                    lambda entry: entry.value IS NOT NULL AND entry.key <> 'load_execution_id'),
        {{'key': 'load_execution_id', 'value': 'LOD_STG_' || site || strftime(file_day, '_%Y%m%d_001')}}
    )) AS fields
    FROM file_rows
)
SELECT file_path, line_no, CAST(to_json(fields) AS varchar) AS raw_payload,
       CAST(cardinality(fields) AS int) AS field_count,
       {format_each(("load_execution_id", "condition_code", "dewpoint_c", "station_note"), "fields['{0}'] AS {0}")}
FROM payloads
"""
