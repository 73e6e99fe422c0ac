"""DuckDB reference SQL for the audit queries."""

from nimbostar.queries.sql_parts import (
    VALID_FEED,
    STAGED,
    STORED_WEATHER,
    cell,
    date_key,
    decimal,
    distance_km,
    format_each,
    in_calendar,
    is_decimal,
    names_where,
    execution_id_part,
    time,
)
from nimbostar.schema import FEED_COLUMNS, NUMERIC_WEATHER_READINGS, WEATHER_READINGS

_VALID_COORDINATES = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"

FEED_COLUMN_PROFILE = f"""
SELECT run_day, column_name, count(*) AS feed_rows, count(*) - count(cell) AS missing,
       count(*) FILTER (cell <> text) AS padded, count(*) FILTER (NOT {is_decimal("cell")}) AS not_decimal,
       count(DISTINCT cell) AS distinct_cells, min({decimal("cell")}) AS min_value, max({decimal("cell")}) AS max_value
FROM (
    SELECT *, {cell("text")} AS cell
    FROM (SELECT {execution_id_part(cell("execution_id"), 1)} AS run_day, unnest({list(FEED_COLUMNS)}) AS column_name,
                 unnest([{format_each(FEED_COLUMNS)}]) AS text FROM raw_feed)
)
GROUP BY run_day, column_name
"""

CONFLICTING_READINGS = f"""
WITH {VALID_FEED}
SELECT location_name, {time("last_updated")} AS observation_time, count(*) AS deliveries,
       count(DISTINCT execution_id) AS batches, count(DISTINCT last_updated) AS spellings,
       count(DISTINCT [temp_c, humidity, precip_mm, uv, wind_kph, pressure_mb, vis_km, is_day]) AS versions,
       arg_min(row_id, age) AS newest_row_id
FROM sound WHERE observation_time IS NOT NULL
GROUP BY ALL HAVING versions > 1 OR spellings > 1
"""

LATE_ARRIVAL_PROFILE = f"""
WITH {VALID_FEED}
SELECT CAST(CAST({time("extract_time")} AS date) - CAST({time("last_updated")} AS date) AS int) AS days_late,
       count(*) AS feed_rows, count(DISTINCT location_name) AS locations,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS covered_share
FROM sound WHERE {in_calendar(time("last_updated"))} AND {in_calendar(time("extract_time"))}
GROUP BY days_late
"""

_UNCOMPARED_COLUMNS = [
    name
    for name in NUMERIC_WEATHER_READINGS
    if name not in ("temp_c", "pressure_mb", "wind_kph")
]

IGNORED_CORRECTIONS = f"""
WITH {VALID_FEED}, {STAGED}
SELECT * FROM (
    SELECT location_id, observation_time, unnest({_UNCOMPARED_COLUMNS}) AS column_name,
           unnest([{format_each(_UNCOMPARED_COLUMNS, "f.{0}")}]) AS stored_value, unnest([{format_each(_UNCOMPARED_COLUMNS, "s.{0}")}]) AS feed_value,
           s.batch_id
    FROM (FROM stg_weather_observation QUALIFY age = min(age) OVER (PARTITION BY location_id, observation_time)) s
    JOIN ({STORED_WEATHER}) f USING (location_id, observation_time)
    WHERE {format_each(("temp_c", "pressure_mb", "wind_kph", "condition_id"), "s.{0} IS NOT DISTINCT FROM f.{0}", " AND ")}
)
WHERE stored_value IS DISTINCT FROM feed_value
"""

READINGS_OUTSIDE_CALENDAR = f"""
WITH {VALID_FEED}, {STAGED}
SELECT fact_kind, batch_id,
       CASE WHEN moment IS NULL THEN 'no_time' WHEN moment = TIMESTAMP '1900-01-01' THEN 'unreadable_time'
            ELSE 'far_off_time' END AS cause, count(*) AS readings
FROM (
    SELECT 'weather' AS fact_kind, batch_id, observation_time AS moment FROM stg_weather_observation
    UNION ALL SELECT 'air', batch_id, nullif(observation_time, TIMESTAMP '1970-01-01 07:00:00') FROM stg_air_quality
)
WHERE moment IS NULL OR NOT {in_calendar("moment")} GROUP BY ALL
"""

RECONCILE_BATCH_COUNTS = f"""
WITH {VALID_FEED},
logged AS (
    SELECT execution_id AS batch_id, CAST(records_inserted AS bigint) AS logged_rows, true AS is_logged
    FROM run_log JOIN run_configs USING (config_id) WHERE status = 'success' AND process_type = 'extract'
),
counted AS (
    SELECT batch_id, logged_rows, is_logged,
           (SELECT count(*) FROM cells WHERE execution_id = b.batch_id) AS feed_rows,
           (SELECT count(DISTINCT location_name) FROM cells WHERE execution_id = b.batch_id) AS locations,
           (SELECT count(*) FROM fact_weather_daily f WHERE f.batch_id = b.batch_id) AS weather_facts,
           (SELECT count(*) FROM fact_air_quality_daily f WHERE f.batch_id = b.batch_id) AS air_facts
    FROM (SELECT batch_id FROM logged UNION SELECT execution_id FROM cells WHERE execution_id IS NOT NULL) b
    LEFT JOIN logged USING (batch_id)
)
SELECT * EXCLUDE (is_logged),
       CASE WHEN is_logged IS NULL THEN 'unlogged' WHEN feed_rows = 0 THEN 'not_in_feed'
            WHEN logged_rows IS NULL THEN 'uncounted' WHEN feed_rows < logged_rows THEN 'short'
            WHEN feed_rows > logged_rows THEN 'over' ELSE 'match' END AS verdict
FROM counted
"""

MISRESOLVED_LOCATIONS = f"""
WITH {VALID_FEED},
placed AS (
    FROM (SELECT row_id, location_name, country, {decimal("lat")} AS lat, {decimal("lon")} AS lon FROM cells)
    WHERE location_name IS NOT NULL AND {_VALID_COORDINATES}
),
usual AS (
    SELECT location_name, lat AS usual_lat, lon AS usual_lon FROM placed GROUP BY location_name, lat, lon
    QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY count(*) DESC, lat, lon) = 1
)
SELECT placed.*, usual_lat, usual_lon, {distance_km("lat", "lon", "usual_lat", "usual_lon")} AS distance_km
FROM placed JOIN usual USING (location_name) WHERE distance_km > 100
"""

LOCATION_CHANGE_HISTORY = f"""
WITH {VALID_FEED},
marked AS (
    SELECT *, [region, country, tz_id] IS DISTINCT FROM
              lag([region, country, tz_id]) OVER (PARTITION BY location_name ORDER BY age DESC) AS starts
    FROM cells WHERE {format_each(("run_day", "location_name", "region", "country", "tz_id"), "{0} IS NOT NULL", " AND ")}
)
SELECT location_name AS location_id, version_no, region, country, tz_id, min(run_day) AS from_day,
       lead(min(run_day)) OVER (PARTITION BY location_name ORDER BY version_no) AS until_day,
       arg_max(row_id, age) AS first_row_id, count(*) AS feed_rows
FROM (SELECT *, CAST(count(*) FILTER (starts) OVER (PARTITION BY location_name ORDER BY age DESC) AS int) AS version_no
      FROM marked)
GROUP BY location_name, version_no, region, country, tz_id
"""

LOCATION_ALIAS_GROUPS = f"""
WITH RECURSIVE {VALID_FEED},
seen AS (
    SELECT DISTINCT location_name, location_code, {decimal("lat")} AS lat, {decimal("lon")} AS lon
    FROM cells WHERE location_name IS NOT NULL
),
links AS (
    SELECT a.location_name AS one, b.location_name AS other FROM seen a JOIN seen b USING (location_code)
    UNION SELECT a.location_name, b.location_name FROM seen a JOIN seen b USING (lat, lon)
),
reached AS (
    SELECT location_name, location_name AS one FROM seen
    UNION SELECT location_name, other FROM reached JOIN links USING (one)
)
SELECT location_name, min(one) AS group_name, count(*) AS group_size FROM reached GROUP BY location_name
"""

UNIT_CONSISTENCY_AUDIT = " UNION ALL ".join(
    f"""
SELECT location_sk, observation_time, '{imperial}' AS imperial_column, {metric} AS metric_value,
       {imperial} AS imperial_value, {metric} {conversion} AS expected_value
FROM fact_weather_daily WHERE abs({imperial} - expected_value) > {tolerance}"""
    for metric, imperial, conversion, tolerance in (
        ("temp_c", "temp_f", "* 1.8 + 32", 0.25),
        ("feelslike_c", "feelslike_f", "* 1.8 + 32", 0.25),
        ("wind_kph", "wind_mph", "/ 1.609344", 0.25),
        ("gust_kph", "gust_mph", "/ 1.609344", 0.25),
        ("vis_km", "vis_miles", "/ 1.609344", 1.05),
        ("pressure_mb", "pressure_in", "/ 33.8639", 0.025),
        ("precip_mm", "precip_in", "/ 25.4", 0.025),
    )
)

_NO_CONDITION = "condition_sk IS NULL OR condition_sk NOT IN (SELECT condition_sk FROM dim_weather_condition)"

STAR_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""
SELECT '{fact_table}' AS table_name, fact_day, count(*) AS facts, count(*) FILTER (orphan) AS orphan_facts,
       count(DISTINCT location_sk) FILTER (orphan) AS orphan_locations,
       count(*) FILTER (no_condition) AS without_condition,
       count(*) FILTER (date_sk <> {date_key("fact_day")} OR {date_column} <> fact_day) AS wrong_date,
       count(*) - count(batch_id) AS without_batch
FROM (SELECT *, CAST(observation_time AS date) AS fact_day, {is_missing_condition} AS no_condition,
             location_sk NOT IN (SELECT location_sk FROM {dimension_table}) AS orphan FROM {fact_table})
GROUP BY fact_day"""
    for fact_table, dimension_table, is_missing_condition, date_column in (
        ("fact_weather_daily", "dim_location", _NO_CONDITION, "observation_date"),
        ("fact_air_quality_daily", "dim_location", "false", "fact_day"),
        ("dw_fact_weather_daily", "dw_dim_location", _NO_CONDITION, "observation_date"),
    )
)

_CHANGED_COLUMNS = names_where(
    {
        name: f"s.{name} IS DISTINCT FROM w.{name}"
        for name in ("condition_sk", *WEATHER_READINGS)
    }
)

RECONCILE_WAREHOUSE_FACTS = f"""
SELECT location_sk, observation_time,
       CASE WHEN w.date_sk IS NULL THEN 'unpublished' WHEN s.date_sk IS NULL THEN 'surplus' ELSE 'different' END
           AS finding,
       CASE WHEN finding = 'different' THEN {_CHANGED_COLUMNS} END AS changed_columns,
       s.batch_id AS star_batch_id, w.batch_id AS warehouse_batch_id
FROM fact_weather_daily s FULL JOIN dw_fact_weather_daily w USING (location_sk, observation_time)
WHERE finding <> 'different' OR changed_columns IS NOT NULL
"""

OBSERVATION_GAPS = """
WITH period AS (SELECT min(observation_date) AS begins, max(observation_date) AS ends FROM fact_weather_daily),
days AS (SELECT *, CAST(unnest(generate_series(begins, ends, INTERVAL 1 DAY)) AS date) AS observation_date FROM period),
missing AS (
    SELECT *, observation_date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY observation_date) AS int)
              AS gap
    FROM dim_location JOIN days ON true ANTI JOIN fact_weather_daily USING (location_sk, observation_date)
)
SELECT location_id, min(observation_date) AS first_day, max(observation_date) AS last_day,
       CAST(count(*) AS int) AS missing_days,
       CASE WHEN first_day = begins AND last_day = ends THEN 'never' WHEN first_day = begins THEN 'leading'
            WHEN last_day = ends THEN 'trailing' ELSE 'inner' END AS gap_kind
FROM missing GROUP BY location_id, gap, begins, ends
"""

STUCK_SENSOR_RUNS = """
SELECT location_sk, min(observation_time) AS first_at, max(observation_time) AS last_at, count(*) AS readings, temp_c
FROM (
    SELECT *, row_number() OVER (PARTITION BY location_sk ORDER BY observation_time)
            - row_number() OVER (PARTITION BY location_sk, temp_c, humidity_pct, pressure_mb, wind_kph
                                 ORDER BY observation_time) AS run
    FROM fact_weather_daily WHERE temp_c + humidity_pct + pressure_mb + wind_kph IS NOT NULL
)
GROUP BY location_sk, temp_c, humidity_pct, pressure_mb, wind_kph, run
HAVING readings >= 4 AND last_at >= first_at + INTERVAL 24 HOUR
"""

NEIGHBOR_TEMPERATURE_CHECK = f"""
WITH points AS (SELECT location_sk, lat, lon FROM dim_location WHERE {_VALID_COORDINATES}),
nearest AS (
    SELECT a.location_sk, b.location_sk AS neighbor FROM points a JOIN points b ON a.location_sk <> b.location_sk
    QUALIFY row_number() OVER (PARTITION BY a.location_sk
                               ORDER BY {distance_km("a.lat", "a.lon", "b.lat", "b.lon")}, b.location_sk) <= 5
),
daily AS (
    SELECT location_sk, observation_date, avg(temp_c) AS mean_temp_c
    FROM fact_weather_daily SEMI JOIN points USING (location_sk) WHERE temp_c IS NOT NULL GROUP BY ALL
)
SELECT own.location_sk, own.observation_date, min(own.mean_temp_c) AS mean_temp_c,
       CAST(count(other.mean_temp_c) AS int) AS neighbors, avg(other.mean_temp_c) AS neighbor_temp_c
FROM daily own LEFT JOIN nearest USING (location_sk)
LEFT JOIN daily other ON other.location_sk = neighbor AND other.observation_date = own.observation_date
GROUP BY ALL
"""
