"""DuckDB reference SQL for the final results of the streaming queries, independent of batch boundaries."""

from nimbostar.queries.daily_sql import LOADS_BY_FILE_DAY
from nimbostar.queries.sql_parts import (
    FILE_ROWS,
    MERGED_AIR,
    MERGED_WEATHER,
    VALID_FEED,
    STAGED,
    decimal,
    format_each,
    in_calendar,
    integer,
    time,
)
from nimbostar.queries.streams import DELIVERY_COLUMNS, INGESTED_COLUMNS
from nimbostar.schema import AIR_READINGS, FEED_COLUMNS

STREAM_INGEST_FILES = (
    f"WITH {FILE_ROWS} SELECT {format_each(INGESTED_COLUMNS)} FROM file_rows"
)

STREAM_UPSERT_WEATHER = f"""
WITH {VALID_FEED}, {STAGED}, {MERGED_WEATHER}
SELECT location_id, observation_time, condition_id, temp_c, pressure_mb, wind_kph FROM weather
"""

STREAM_FEED_TO_WAREHOUSE = f"""
WITH {LOADS_BY_FILE_DAY}, {MERGED_AIR}
SELECT location_id, observation_time, {format_each(AIR_READINGS)}, batch_id FROM air
WHERE CAST(observation_time AS date) IN (SELECT CAST(observation_time AS date) FROM air_changes WHERE load_no > 0)
"""

STREAM_CURRENT_CONDITIONS = f"""
WITH {VALID_FEED}
SELECT location_name AS location_id, {time("last_updated")} AS observation_time, row_id,
       {decimal("temp_c")} AS temp_c, {decimal("wind_kph")} AS wind_kph,
       {integer("humidity", "smallint")} AS humidity_pct, condition_text, execution_id AS batch_id
FROM sound WHERE {in_calendar("observation_time")}
QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY observation_time DESC, age) = 1
"""

STREAM_DROP_REDELIVERIES = f"""
WITH {VALID_FEED} SELECT {format_each(DELIVERY_COLUMNS)} FROM (SELECT DISTINCT {format_each(FEED_COLUMNS)} FROM cells)
"""

STREAM_HOURLY_REGION_WEATHER = f"""
WITH {VALID_FEED}
SELECT dim_location.region, date_trunc('hour', {time("last_updated")}) AS hour_start, count(*) AS feed_rows,
       min({decimal("temp_c")}) AS min_temp_c, max({decimal("temp_c")}) AS max_temp_c,
       avg({decimal("temp_c")}) AS mean_temp_c, count(*) FILTER ({decimal("precip_mm")} > 0) AS wet_rows
FROM sound LEFT JOIN dim_location ON location_id = location_name
WHERE {in_calendar("hour_start")} GROUP BY ALL
"""

STREAM_FETCH_HEALTH = """
SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(earlier) AS window_start, count(*) AS requests,
       count(*) FILTER (http_status = 200) AS answered, count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status NOT IN (200, 429)) AS http_errors,
       count(*) - count(http_status) AS transport_errors, (requests - answered) / requests AS failure_share
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM api_responses) GROUP BY window_start
"""

STREAM_POLLUTION_EPISODES = """
WITH unhealthy AS (
    SELECT *, observation_time > lag(observation_time) OVER history + INTERVAL 30 HOUR AS breaks
    FROM fact_air_quality_daily WHERE us_epa_index >= 4
    WINDOW history AS (PARTITION BY location_sk ORDER BY observation_time)
)
SELECT location_sk, min(observation_time) AS first_at, max(observation_time) AS last_at, count(*) AS readings,
       max(us_epa_index) AS peak_index, max(pm2_5) AS peak_pm2_5
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY location_sk ORDER BY observation_time) AS episode
      FROM unhealthy)
GROUP BY location_sk, episode
"""
