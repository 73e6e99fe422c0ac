"""DuckDB reference SQL for the publishing queries."""

from nimbostar.queries.publishing import DATABASE_COLUMNS
from nimbostar.queries.sql_parts import format_each, format_fixed_point


def _replace_days_sql(*days: str) -> str:
    date_literals = format_each(days, "DATE '{0}'")
    return f"""SELECT * FROM dw_fact_weather_daily WHERE observation_date NOT IN ({date_literals})
    UNION ALL SELECT * FROM fact_weather_daily WHERE observation_date IN ({date_literals})"""


def _publish_sql(*days: str) -> str:
    return f"""
SELECT table_name, sk, member_id, hash_key, observation_time, batch_id, reading, stamped_at FROM (
    SELECT 'dim_location' AS table_name, location_sk AS sk, location_id AS member_id, hash_key, updated_at AS stamped_at
    FROM (FROM dw_dim_location UNION ALL FROM dim_location ANTI JOIN dw_dim_location USING (location_id))
    UNION ALL BY NAME
    SELECT 'dim_weather_condition' AS table_name, condition_sk AS sk, condition_id AS member_id, hash_key,
           updated_at AS stamped_at
    FROM dim_weather_condition
    UNION ALL BY NAME
    SELECT 'fact_weather_daily' AS table_name, location_sk AS sk, observation_time, batch_id, temp_c AS reading,
           loaded_at AS stamped_at
    FROM ({_replace_days_sql(*days)})
    UNION ALL BY NAME
    SELECT 'fact_air_quality_daily' AS table_name, location_sk AS sk, observation_time, batch_id, pm2_5 AS reading,
           loaded_at AS stamped_at
    FROM fact_air_quality_daily WHERE CAST(observation_time AS date) IN ({format_each(days, "DATE '{0}'")})
)
"""


PUBLISH_WAREHOUSE = _publish_sql("2025-03-05")

PUBLISH_TO_DATABASE = _publish_sql("2025-03-04", "2025-03-05")

REPLACE_FACT_DAYS = f"SELECT * FROM ({_replace_days_sql('2025-03-04')}) WHERE observation_date <> DATE '2025-02-20'"

REPUBLISH_CHANGED_DAYS = """
SELECT observation_date, count(*) FILTER (kind = 'star') AS star_rows,
       count(*) FILTER (kind = 'warehouse') AS rows_before, count(*) FILTER (kind = 'unpublished') AS star_only,
       count(*) FILTER (kind = 'surplus') AS warehouse_only, star_only + warehouse_only > 0 AS republished,
       star_rows AS rows_after
FROM (
    SELECT observation_date, 'star' AS kind FROM fact_weather_daily
    UNION ALL SELECT observation_date, 'warehouse' FROM dw_fact_weather_daily
    UNION ALL SELECT observation_date, 'unpublished' FROM (FROM fact_weather_daily EXCEPT FROM dw_fact_weather_daily)
    UNION ALL SELECT observation_date, 'surplus' FROM (FROM dw_fact_weather_daily EXCEPT FROM fact_weather_daily)
)
GROUP BY observation_date
"""

_ATTRIBUTES_DIFFER = format_each(
    ("city", "region", "country", "lat", "lon", "tz_id"),
    "s.{0} IS DISTINCT FROM w.{0}",
    " OR ",
)

REFRESH_WAREHOUSE_LOCATIONS = f"""
WITH updated AS (
    SELECT s.* REPLACE (w.location_sk AS location_sk)
    FROM dim_location s JOIN dw_dim_location w ON s.location_id = w.location_id WHERE {_ATTRIBUTES_DIFFER}
)
SELECT *, 'update' AS merge_action FROM updated
UNION ALL SELECT *, 'keep' FROM dw_dim_location ANTI JOIN updated USING (location_id)
UNION ALL SELECT *, 'insert' FROM dim_location ANTI JOIN dw_dim_location USING (location_id)
"""

PUBLISH_ROW_COUNTS = f"""
SELECT 'LOD_DW_ALL_20250305_001' AS execution_id, * FROM (
    SELECT 'dim_location' AS table_name, count(*) FILTER (merge_action = 'insert') AS inserted,
           count(*) FILTER (merge_action = 'update') AS updated
    FROM ({REFRESH_WAREHOUSE_LOCATIONS})
    UNION ALL SELECT 'dim_weather_condition', count(*), 0 FROM dim_weather_condition
    UNION ALL SELECT 'fact_weather_daily', count(*), 0 FROM fact_weather_daily
              WHERE observation_date = DATE '2025-03-05'
    UNION ALL SELECT 'fact_air_quality_daily', count(*), 0 FROM fact_air_quality_daily
              WHERE CAST(observation_time AS date) = DATE '2025-03-05'
)
"""

COPY_BY_COLUMN_NAME = """
SELECT observation_time, date_sk, location_sk, source_system, batch_id, co, no2, o3, so2, pm10, pm2_5,
       CAST(gb_defra_index AS bigint) AS gb_defra_index, CAST(us_epa_index AS bigint) AS us_epa_index,
       CAST(NULL AS varchar) AS reviewed_by, loaded_at
FROM fact_air_quality_daily
"""

EXPORT_DAILY_CSV = f"""
SELECT observation_date AS file_day, nullif(location_id, '') AS location_name,
       strftime(observation_time, '%Y-%m-%d %H:%M:%S') AS observed_at, nullif(condition_text, '') AS condition_text,
       {format_each(("temp_c", "wind_kph", "precip_mm"), format_fixed_point("CAST({0} AS varchar)", 1) + " AS {0}")},
       {format_each(("pressure_in", "precip_in"), format_fixed_point("CAST({0} AS varchar)", 2) + " AS {0}")},
       CAST(humidity_pct AS varchar) AS humidity, CAST(CAST(is_day AS int) AS varchar) AS is_day
FROM fact_weather_daily LEFT JOIN dim_location USING (location_sk) LEFT JOIN dim_weather_condition USING (condition_sk)
"""

DATABASE_DAY_COPY = (
    f"SELECT {format_each(DATABASE_COLUMNS)} FROM ({_replace_days_sql('2025-03-05')})"
)
