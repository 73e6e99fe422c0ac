"""DuckDB reference SQL for the daily pipeline queries."""

from nimbostar.queries.sql_parts import (
    FILE_ROWS,
    IN_VALID_BATCH,
    MERGED_AIR,
    MERGED_WEATHER,
    STAGED,
    format_each,
    extracted,
    build_feed_ctes,
)
from nimbostar.schema import AIR_READINGS

LINE_ORDER = "row_number() OVER (ORDER BY file_path, line_no)"

# Group pending files into one load per file day. The load number is that day formatted as yyyyMMdd.
LOADS_BY_FILE_DAY = f"""{FILE_ROWS},
{build_feed_ctes("file_rows", LINE_ORDER, load="CAST(strftime(file_day, '%Y%m%d') AS int)")}, {STAGED}"""

DAILY_RUN_END_TO_END = f"""
WITH {extracted("2025-04-01")}, {build_feed_ctes("extracted", "row_number() OVER (ORDER BY site, entry_id)")},
{STAGED}, {MERGED_WEATHER}, {MERGED_AIR}
SELECT fact_kind, location_id, observation_time, condition_id, temp_c, humidity_pct, pressure_in, pm2_5,
       us_epa_index, batch_id
FROM (SELECT 'weather' AS fact_kind, * FROM weather UNION ALL BY NAME SELECT 'air' AS fact_kind, * FROM air)
WHERE coalesce(observation_date, CAST(observation_time AS date)) = DATE '2025-04-01'
"""

BACKFILL_FEED_DAYS = f"""
WITH {LOADS_BY_FILE_DAY}, {MERGED_WEATHER},
arrivals AS (SELECT location_id, observation_time, min(load_no) AS first_load FROM weather_versions GROUP BY ALL),
already AS (
    SELECT DISTINCT location_id, observation_time, true AS was_published
    FROM dw_fact_weather_daily JOIN dim_location USING (location_sk)
    WHERE observation_date NOT IN (SELECT file_day FROM files)
)
SELECT location_id, observation_time, condition_id, temp_c, pressure_mb, wind_kph, humidity_pct, batch_id,
       was_published IS NOT NULL OR (observation_date IN (SELECT file_day FROM files)
           AND first_load <= CAST(strftime(observation_date, '%Y%m%d') AS int)) AS published
FROM weather JOIN arrivals USING (location_id, observation_time) LEFT JOIN already USING (location_id, observation_time)
"""

RESUME_STOPPED_RUN = f"""
WITH {FILE_ROWS}, {build_feed_ctes("file_rows WHERE file_day = DATE '2025-03-27'", LINE_ORDER)}, {STAGED}, {MERGED_AIR}
SELECT location_id, observation_time, {format_each(AIR_READINGS)}, batch_id, CAST(1 AS bigint) AS land_runs,
       CAST(2 AS bigint) AS transform_runs, CAST(1 AS bigint) AS publish_runs
FROM air WHERE CAST(observation_time AS date) = DATE '2025-03-27'
"""

_FIRST_RUNS = "SELECT arg_min(execution_id, first_response) FROM runs WHERE run_date = DATE '2025-03-31' GROUP BY site"
_ENTRY_ORDER = "row_number() OVER (ORDER BY site, entry_id)"


def _with_late_action(fact_kind: str) -> str:
    return f"""SELECT '{fact_kind}' AS fact_kind, * FROM {fact_kind} JOIN (
        SELECT location_id, observation_time,
               CASE 2 WHEN min(load_no) THEN 'insert' WHEN max(load_no) THEN 'update' ELSE 'keep' END AS late_action
        FROM {fact_kind}_changes GROUP BY ALL
    ) USING (location_id, observation_time)"""


LATE_SITE_RELOAD = f"""
WITH {extracted("2025-03-31")}, {build_feed_ctes("extracted", _ENTRY_ORDER, f"if(execution_id IN ({_FIRST_RUNS}), 1, 2)")},
{STAGED}, {MERGED_WEATHER}, {MERGED_AIR}
SELECT fact_kind, location_id, observation_time, condition_id, temp_c, humidity_pct, pressure_in, pm2_5,
       us_epa_index, batch_id, late_action AS merge_action
FROM ({_with_late_action("weather")} UNION ALL BY NAME {_with_late_action("air")})
WHERE coalesce(observation_date, CAST(observation_time AS date)) = DATE '2025-03-31'
"""

STRICT_DAILY_LOAD = f"""
WITH {FILE_ROWS}, {build_feed_ctes("file_rows WHERE file_day = DATE '2025-03-29'", LINE_ORDER, passes=IN_VALID_BATCH)},
{STAGED}, {MERGED_WEATHER}, {MERGED_AIR}
SELECT 'weather' AS row_kind, batch_id, location_id, observation_time, temp_c AS reading
FROM weather WHERE observation_date = DATE '2025-03-29'
UNION ALL
SELECT 'air', batch_id, location_id, observation_time, pm2_5
FROM air WHERE CAST(observation_time AS date) = DATE '2025-03-29'
UNION ALL BY NAME
SELECT 'failed_batch' AS row_kind, execution_id AS batch_id, count(*) AS held_rows,
       array_to_string(list_sort(list_distinct(string_split(string_agg(bad_columns, ','), ','))), ',') AS bad_columns
FROM cells GROUP BY execution_id HAVING count(cells.bad_columns) > 0
"""
