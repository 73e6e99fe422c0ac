"""DuckDB reference SQL for the maintenance queries."""

from nimbostar.queries.audits_sql import LOCATION_ALIAS_GROUPS, MISRESOLVED_LOCATIONS
from nimbostar.queries.daily_sql import LINE_ORDER, LOADS_BY_FILE_DAY
from nimbostar.queries.sql_parts import (
    FILE_ROWS,
    MERGED_AIR,
    MERGED_WEATHER,
    STAGED,
    decimal,
    format_each,
    build_feed_ctes,
)
from nimbostar.schema import AIR_READINGS, FEED_COLUMNS, WEATHER_READINGS


def _imported_facts_sql(table: str, reading_column: str, date_expr: str) -> str:
    return f"""SELECT '{table}', location_sk, NULL, NULL, observation_time, batch_id, {reading_column}, loaded_at FROM {table}
WHERE loaded_at < TIMESTAMP '2025-03-05' OR {date_expr} IN (DATE '2025-03-04', DATE '2025-03-05')"""


IMPORT_STAR_FROM_DATABASE = f"""
SELECT 'dim_location' AS table_name, location_sk AS sk, location_id AS member_id, hash_key, NULL AS observation_time,
       NULL AS batch_id, NULL AS reading, updated_at AS stamped_at
FROM dim_location
UNION ALL SELECT 'dim_weather_condition', condition_sk, condition_id, hash_key, NULL, NULL, NULL, updated_at
FROM dim_weather_condition
UNION ALL {_imported_facts_sql("fact_weather_daily", "temp_c", "observation_date")}
UNION ALL {_imported_facts_sql("fact_air_quality_daily", "pm2_5", "CAST(observation_time AS date)")}
"""


def _remapped_facts_sql(table: str) -> str:
    return f"""
    SELECT facts.* REPLACE (coalesce(survivor_sk, facts.location_sk) AS location_sk)
    FROM main.{table} facts LEFT JOIN removed ON former_sk = facts.location_sk
    QUALIFY row_number() OVER (PARTITION BY coalesce(survivor_sk, facts.location_sk), observation_time
                               ORDER BY loaded_at DESC, facts.location_sk) = 1"""


def _facts_after_next_load_sql(
    fact_kind: str, existing_table: str, reading_column: str, date_expr: str
) -> str:
    select_list = f"'{fact_kind}', location_id, NULL, observation_time, {reading_column}, batch_id"
    return f"""SELECT {select_list} FROM {existing_table} JOIN published USING (location_sk) WHERE {date_expr} <> DATE '2025-03-26'
UNION ALL SELECT {select_list} FROM {fact_kind} WHERE {date_expr} = DATE '2025-03-26'"""


# The remapped fact CTEs shadow the stored fact tables so that the next load merges into the remapped rows.
PUBLISH_MERGED_ALIASES = f"""
WITH removed AS (
    SELECT location_sk AS former_sk, location_id AS former_id, first_value(location_sk) OVER place AS survivor_sk,
           first_value(location_id) OVER place AS survivor_id
    FROM dim_location JOIN ({LOCATION_ALIAS_GROUPS}) ON location_name = location_id
    WINDOW place AS (PARTITION BY group_name ORDER BY location_sk) QUALIFY former_sk <> survivor_sk
),
fact_weather_daily AS ({_remapped_facts_sql("fact_weather_daily")}),
fact_air_quality_daily AS ({_remapped_facts_sql("fact_air_quality_daily")}),
published_weather AS ({_remapped_facts_sql("dw_fact_weather_daily")}),
staying AS (FROM dw_dim_location ANTI JOIN removed ON former_sk = location_sk),
published AS (
    FROM staying
    UNION ALL FROM dim_location ANTI JOIN removed ON former_sk = location_sk ANTI JOIN staying USING (location_id)
),
{FILE_ROWS},
renamed AS (
    SELECT file_rows.* REPLACE (coalesce(survivor_id, location_name) AS location_name)
    FROM file_rows LEFT JOIN (SELECT DISTINCT former_id, survivor_id FROM removed) ON former_id = location_name
    WHERE file_day = DATE '2025-03-26'
),
{build_feed_ctes("renamed", LINE_ORDER)}, {STAGED}, {MERGED_WEATHER}, {MERGED_AIR}
SELECT 'member' AS row_kind, location_id, hash_key, NULL AS observation_time, NULL AS reading, NULL AS batch_id
FROM (FROM published UNION ALL BY NAME FROM stg_location ANTI JOIN published USING (location_id))
UNION ALL {_facts_after_next_load_sql("weather", "published_weather", "temp_c", "observation_date")}
UNION ALL {_facts_after_next_load_sql("air", "fact_air_quality_daily", "pm2_5", "CAST(observation_time AS date)")}
"""

# Treat the promoted column as present in every load. Each load publishes the resulting fact versions for its own date.
PROMOTE_FEED_COLUMN = f"""
WITH {LOADS_BY_FILE_DAY}, {MERGED_WEATHER},
dewpoints AS (
    SELECT age, {decimal("cell")} AS dewpoint_c
    FROM (SELECT {LINE_ORDER} AS row_id, parts[list_position(names, 'dewpoint_c')] AS cell FROM file_rows)
    JOIN cells USING (row_id)
),
versions AS (FROM weather_changes LEFT JOIN dewpoints USING (age)),
published AS (FROM dw_dim_location UNION ALL FROM dim_location ANTI JOIN dw_dim_location USING (location_id))
SELECT 'star' AS layer, location_id, observation_time, temp_c, dewpoint_c, batch_id
FROM versions QUALIFY load_no = max(load_no) OVER (PARTITION BY location_id, observation_time)
UNION ALL
SELECT 'warehouse', location_id, observation_time, versions.temp_c, dewpoint_c, versions.batch_id
FROM versions JOIN weather USING (location_id, observation_time)
WHERE weather.observation_date IN (SELECT file_day FROM files)
  AND load_no <= CAST(strftime(weather.observation_date, '%Y%m%d') AS int)
QUALIFY load_no = max(load_no) OVER (PARTITION BY location_id, observation_time)
UNION ALL
SELECT 'warehouse', location_id, observation_time, temp_c, NULL, batch_id
FROM dw_fact_weather_daily JOIN published USING (location_sk) WHERE observation_date NOT IN (SELECT file_day FROM files)
"""

_FACT_VALUE_COLUMNS = ("batch_id", "condition_id", *WEATHER_READINGS, *AIR_READINGS)


def _loaded_facts_sql(row_filter: str) -> str:
    return f"""WITH {build_feed_ctes(passes=row_filter)}, {STAGED}, {MERGED_WEATHER}, {MERGED_AIR}
SELECT 'weather' AS fact_kind, * FROM weather UNION ALL BY NAME SELECT 'air' AS fact_kind, * FROM air"""


WITHDRAW_FEED_ROWS = f"""
WITH withdrawn AS ({MISRESOLVED_LOCATIONS})
SELECT fact_kind, location_id, observation_time, coalesce(later.temp_c, later.pm2_5) AS reading,
       coalesce(later.humidity_pct, later.pm10) AS second_reading, later.batch_id,
       CASE WHEN later.loaded_at IS NULL THEN 'removed' WHEN earlier.loaded_at IS NULL THEN 'added'
            WHEN {format_each(_FACT_VALUE_COLUMNS, "earlier.{0} IS DISTINCT FROM later.{0}", " OR ")} THEN 'changed'
            ELSE 'keep' END AS outcome
FROM ({_loaded_facts_sql("true")}) earlier
FULL JOIN ({_loaded_facts_sql("row_id NOT IN (SELECT row_id FROM withdrawn)")}) later
USING (fact_kind, location_id, observation_time)
"""

COMPACT_STAR_FILES = f"""
WITH {build_feed_ctes()}, {STAGED}, {MERGED_WEATHER}, {MERGED_AIR}
SELECT fact_kind, CAST(observation_time AS date) AS day, count(*) AS facts, count(DISTINCT location_id) AS locations,
       sum(reading) AS reading_sum
FROM (
    SELECT 'weather' AS fact_kind, location_id, observation_time, temp_c AS reading FROM weather
    UNION ALL SELECT 'air', location_id, observation_time, pm2_5 FROM air
)
GROUP BY ALL
"""

BUNDLE_ARCHIVED_FEEDS = f"""
WITH {FILE_ROWS}
SELECT parse_filename(file_path) AS bundle,
       1 + row_number() OVER (PARTITION BY bundle ORDER BY file_path, file_rows.line_no) AS line_no,
       regexp_replace(file_path, '^inbox/', '') AS source_file, {format_each(FEED_COLUMNS)}
FROM file_rows
"""
