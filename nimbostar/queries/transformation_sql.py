"""DuckDB reference SQL for the transformation queries."""

from nimbostar.queries.audits_sql import LOCATION_ALIAS_GROUPS
from nimbostar.queries.sql_parts import (
    IN_VALID_BATCH,
    MERGED_AIR,
    MERGED_WEATHER,
    VALID_FEED,
    STAGED,
    date_key,
    format_each,
    build_feed_ctes,
    in_calendar,
    execution_id_part,
    time,
)
from nimbostar.schema import AIR_READINGS, WEATHER_READINGS


def _dimension_merge_sql(
    dimension: str,
    target_table: str,
    staging_table: str,
    columns: str,
    watched: str,
    kept: str,
) -> str:
    natural_key = f"{dimension}_id"
    surrogate_key = f"{dimension}_sk"
    merged_columns = ", ".join(
        (
            f"CASE WHEN merge_action = 'insert' THEN s.{name} ELSE d.{name} END AS {name}"
            if name in kept.split()
            else f"CASE WHEN merge_action = 'keep' THEN d.{name} ELSE s.{name} END AS {name}"
        )
        for name in columns.split()
    )
    has_changed = format_each(watched.split(), "s.{0} IS DISTINCT FROM d.{0}", " OR ")
    return f"""
{dimension}s AS (
    SELECT coalesce(d.{surrogate_key}, (SELECT coalesce(max({surrogate_key}), 0) FROM {target_table})
                    + row_number() OVER (PARTITION BY merge_action ORDER BY s.{natural_key})) AS {surrogate_key},
           coalesce(d.{natural_key}, s.{natural_key}) AS {natural_key}, {merged_columns},
           CASE WHEN merge_action = 'keep' THEN d.updated_at ELSE TIMESTAMP '2025-03-26 01:00:00' END AS updated_at,
           merge_action
    FROM (SELECT d, s, CASE WHEN d.{natural_key} IS NULL THEN 'insert' WHEN s.{natural_key} IS NOT NULL AND ({has_changed}) THEN 'update'
                            ELSE 'keep' END AS merge_action
          FROM {target_table} d FULL JOIN {staging_table} s ON d.{natural_key} = s.{natural_key})
)"""


_MERGED_LOCATIONS = _dimension_merge_sql(
    "location",
    "dim_location",
    "stg_location",
    columns="city region country lat lon tz_id local_time localtime_epoch hash_key",
    watched="hash_key localtime_epoch",
    kept="country tz_id",
)
_MERGED_CONDITIONS = _dimension_merge_sql(
    "condition",
    "dim_weather_condition",
    "stg_weather_condition",
    columns="condition_code condition_text condition_icon hash_key",
    watched="hash_key",
    kept="condition_code",
)

TRANSFORM_TO_STAR = f"""
WITH {VALID_FEED}, {STAGED}, {_MERGED_LOCATIONS}, {_MERGED_CONDITIONS}, {MERGED_WEATHER}, {MERGED_AIR}
""" + " UNION ALL ".join(
    f"""
SELECT '{table_name}' AS table_name, count(*) FILTER ({action} = 'insert') AS inserted,
       count(*) FILTER ({action} = 'update') AS updated, count(*) FILTER ({action} = 'keep') AS kept,
       count(*) AS rows_after, CAST(sum({checksum_column}) AS double) AS value_sum FROM {source}"""
    for table_name, source, action, checksum_column in (
        ("quarantine", "cells WHERE bad_columns IS NOT NULL", "'insert'", "NULL"),
        ("stg_location", "stg_location", "'insert'", "lat"),
        (
            "stg_weather_condition",
            "stg_weather_condition",
            "'insert'",
            "condition_code",
        ),
        ("stg_weather_observation", "stg_weather_observation", "'insert'", "temp_c"),
        ("stg_air_quality", "stg_air_quality", "'insert'", "pm2_5"),
        ("dim_location", "locations", "merge_action", "lat"),
        ("dim_weather_condition", "conditions", "merge_action", "condition_code"),
        ("fact_weather_daily", "weather", "merge_action", "temp_c"),
        ("fact_air_quality_daily", "air", "merge_action", "pm2_5"),
    )
)

_WRITTEN_COUNT_TEMPLATE = """(SELECT count(*) FROM {0} WHERE merge_action <> 'keep'
    AND {0}.batch_id IS NOT DISTINCT FROM execution_id) AS {0}_written"""

TRANSFORM_STRICT_BATCHES = f"""
WITH {build_feed_ctes(passes=IN_VALID_BATCH)}, {STAGED}, {MERGED_WEATHER}, {MERGED_AIR}
SELECT execution_id AS batch_id, CASE WHEN count(bad_columns) > 0 THEN 'failed' ELSE 'success' END AS status,
       count(*) AS feed_rows, count(bad_columns) AS unsound_rows,
       min(row_id) FILTER (bad_columns IS NOT NULL) AS first_bad_row_id, {format_each(("weather", "air"), _WRITTEN_COUNT_TEMPLATE)}
FROM cells GROUP BY execution_id
"""

QUARANTINE_BAD_ROWS = f"""
WITH {VALID_FEED}
SELECT row_id, execution_id AS batch_id, location_name, bad_columns FROM cells WHERE bad_columns IS NOT NULL
"""

STAGE_LOCATIONS = f"WITH {VALID_FEED}, {STAGED} SELECT * FROM stg_location"

STAGE_CONDITIONS = f"WITH {VALID_FEED}, {STAGED} SELECT * FROM stg_weather_condition"

STAGE_OBSERVATIONS = f"WITH {VALID_FEED}, {STAGED} SELECT * EXCLUDE (load_no, age) FROM stg_weather_observation"

STAGE_AIR_QUALITY = (
    f"WITH {VALID_FEED}, {STAGED} SELECT * EXCLUDE (load_no, age) FROM stg_air_quality"
)

ASSIGN_LOCATION_KEYS = f"""
WITH {VALID_FEED}, {STAGED}, {_MERGED_LOCATIONS}
SELECT location_id, location_sk, merge_action = 'insert' AS is_new FROM locations
"""

BUILD_CALENDAR = f"""
SELECT {date_key("full_date")} AS date_sk, full_date,
       (SELECT count(*) FROM fact_weather_daily WHERE observation_date = full_date) AS weather_facts,
       (SELECT count(*) FROM fact_air_quality_daily WHERE CAST(observation_time AS date) = full_date) AS air_facts
FROM (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2029-12-31', INTERVAL 1 DAY)) AS date) AS full_date)
"""

LOOKUP_STAR_KEYS = f"""
WITH {VALID_FEED}
SELECT row_id, location_sk, condition_sk,
       CASE WHEN {in_calendar(time("last_updated"))} THEN {date_key(time("last_updated"))} END AS date_sk,
       CASE WHEN location_sk IS NULL THEN 'unknown_location' WHEN date_sk IS NULL THEN 'outside_calendar'
            ELSE 'keyed' END AS outcome
FROM sound LEFT JOIN dim_location ON location_id = location_name
LEFT JOIN dim_weather_condition ON condition_id = sound.condition_code
"""

UPSERT_DIM_LOCATION = (
    f"WITH {VALID_FEED}, {STAGED}, {_MERGED_LOCATIONS} SELECT * FROM locations"
)

UPSERT_DIM_CONDITION = (
    f"WITH {VALID_FEED}, {STAGED}, {_MERGED_CONDITIONS} SELECT * FROM conditions"
)

UPSERT_FACT_WEATHER = f"""
WITH {VALID_FEED}, {STAGED}, {MERGED_WEATHER}
SELECT location_id, condition_id, date_sk, observation_date, observation_time, {format_each(WEATHER_READINGS)},
       batch_id, source_system, loaded_at, merge_action
FROM weather
"""

UPSERT_FACT_AIR_QUALITY = f"""
WITH {VALID_FEED}, {STAGED}, {MERGED_AIR}
SELECT location_id, date_sk, observation_time, {format_each(AIR_READINGS)}, batch_id, source_system, loaded_at, merge_action
FROM air
"""

_FEED_AND_REPAIRS = (
    "(SELECT *, 1 AS start FROM raw_feed UNION ALL SELECT *, 2 FROM repaired_feed)"
)
_PASSES_LOAD_ATTEMPT = f"""{IN_VALID_BATCH} AND (load_no = 1 OR EXISTS (
    FROM cells held WHERE held.load_no = 1 AND held.bad_columns IS NOT NULL
                      AND held.execution_id IS NOT DISTINCT FROM cells.execution_id))"""
_BATCH_RANK = f"""coalesce(CAST({execution_id_part("batch_id", 1)} AS bigint) * 1000000000
    + CAST({execution_id_part("batch_id", 2)} AS bigint), -1)"""


def _retried_facts_sql(fact_kind: str, reading_column: str) -> str:
    return f"""
SELECT '{fact_kind}' AS fact_kind, location_id, observation_time, {reading_column} AS reading, batch_id,
       CASE WHEN repair IS NULL THEN NULL WHEN rival IS NULL THEN 'insert' WHEN rival > repair THEN 'superseded'
            WHEN load_no = 2 THEN 'update' ELSE 'keep' END AS retry_action
FROM {fact_kind}_changes JOIN (
    SELECT location_id, observation_time, max({_BATCH_RANK}) FILTER (load_no < 2) AS rival,
           max({_BATCH_RANK}) FILTER (load_no = 2) AS repair
    FROM (SELECT location_id, observation_time, batch_id, load_no FROM {fact_kind}_versions WHERE load_no > 0
          UNION ALL
          SELECT location_id, observation_time, batch_id, load_no FROM {fact_kind}_changes WHERE load_no < 2
          QUALIFY load_no = max(load_no) OVER (PARTITION BY location_id, observation_time))
    GROUP BY ALL
) USING (location_id, observation_time)
WHERE load_no < 2 OR coalesce(rival <= repair, true)
QUALIFY load_no = max(load_no) OVER (PARTITION BY location_id, observation_time)"""


RETRY_FAILED_BATCHES = f"""
WITH {build_feed_ctes(_FEED_AND_REPAIRS, load="start", passes=_PASSES_LOAD_ATTEMPT)},
{STAGED}, {MERGED_WEATHER}, {MERGED_AIR}
{_retried_facts_sql("weather", "temp_c")} UNION ALL {_retried_facts_sql("air", "pm2_5")}
"""

MERGE_ALIAS_LOCATIONS = f"""
WITH survivors AS (
    SELECT location_sk AS former_sk, first_value(location_sk) OVER place AS survivor_sk,
           first_value(location_id) OVER place AS location_id
    FROM dim_location LEFT JOIN ({LOCATION_ALIAS_GROUPS}) ON location_name = location_id
    WINDOW place AS (PARTITION BY group_name, if(group_name IS NULL, location_sk, NULL) ORDER BY location_sk)
)
SELECT fact_kind, survivor_sk AS location_sk, observation_time, location_id, former_sk,
       coalesce(temp_c, pm2_5) AS reading, batch_id, count(*) OVER fact AS source_facts
FROM (SELECT 'weather' AS fact_kind, * FROM fact_weather_daily
      UNION ALL BY NAME SELECT 'air' AS fact_kind, * FROM fact_air_quality_daily)
JOIN survivors ON former_sk = location_sk
WINDOW fact AS (PARTITION BY fact_kind, survivor_sk, observation_time)
QUALIFY row_number() OVER (fact ORDER BY loaded_at DESC, former_sk) = 1
"""
