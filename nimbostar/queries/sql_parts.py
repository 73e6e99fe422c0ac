"""Building blocks for the DuckDB reference SQL that the Spark queries are tested against.

The SQL favors readability over scalability and shares only column lists with the
Spark code. Functions return SQL fragments; constants are common table expressions (CTEs).
"""

from collections.abc import Iterable

from nimbostar.plans.responses import LEAVES
from nimbostar.schema import (
    AIR_READINGS,
    FEED_COLUMNS,
    FEED_HEADER,
    MEASURES,
    POLLUTANTS,
    WEATHER_READINGS,
)


def format_each(
    names: Iterable[str], template: str = "{0}", separator: str = ", "
) -> str:
    return separator.join(template.replace("{0}", name) for name in names)


def trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def cell(expr: str) -> str:
    return f"nullif({trim(expr)}, '')"


def is_decimal(expr: str) -> str:
    return rf"regexp_full_match({expr}, '[-+]?[0-9]*\.?[0-9]+')"


def is_integer(expr: str) -> str:
    return f"regexp_full_match({expr}, '[-+]?[0-9]+')"


def decimal(expr: str) -> str:
    return f"CASE WHEN {is_decimal(expr)} THEN try_cast({expr} AS double) END"


def integer(expr: str, data_type: str = "int") -> str:
    return f"CASE WHEN {is_integer(expr)} THEN try_cast({expr} AS {data_type}) END"


def time(expr: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS timestamp) END"


def in_calendar(timestamp: str) -> str:
    return f"CAST({timestamp} AS date) BETWEEN DATE '2020-01-01' AND DATE '2029-12-31'"


def date_key(timestamp: str) -> str:
    return f"CAST(strftime({timestamp}, '%Y%m%d') AS bigint)"


def execution_id_part(execution_id: str, group: int) -> str:
    return f"nullif(regexp_extract({execution_id}, '[-_]([0-9]{{8}})[-_]([0-9]{{1,9}})$', {group}), '')"


def format_fixed_point(expr: str, scale: int) -> str:
    return f"CAST(CAST(CAST({expr} AS decimal(38, 18)) AS decimal(38, {scale})) AS varchar)"


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"2 * 6371.0 * asin(sqrt(least(1, pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"
    )


def names_where(conditions: dict[str, str]) -> str:
    cases = ", ".join(
        f"CASE WHEN {conditions[name]} THEN '{name}' END" for name in sorted(conditions)
    )
    return f"nullif(concat_ws(',', {cases}), '')"


def _xml_field(element: str) -> str:
    inner_xml = f"regexp_extract(xml, '(?s)<{element}(?:/>|>(.*?)</{element}>)', 1)"
    tokens = (
        rf"regexp_extract_all({inner_xml}, '(?s)<!\[CDATA\[.*?\]\]>|&[^;]+;|[^&<]+')"
    )
    decoded = """CASE
        WHEN piece LIKE '<![CDATA[%' THEN piece[10:-4]
        WHEN piece LIKE '&#x%' THEN chr(CAST('0x' || piece[4:-2] AS int))
        WHEN piece LIKE '&#%' THEN chr(CAST(piece[3:-2] AS int))
        ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': ''''}[piece], piece)
    END"""
    return trim(
        f"coalesce(array_to_string(list_transform({tokens}, lambda piece: {decoded}), ''), '')"
    )


CATALOG = f"""
catalog AS (
    SELECT entry_id, site, {_xml_field("name")} AS location_name, {_xml_field("apiName")} AS api_name,
           {_xml_field("code")} AS location_code, {_xml_field("region")} AS region
    FROM (SELECT *, regexp_replace(entry_xml, '(?s)<!--.*?-->', '', 'g') AS xml FROM location_catalog)
)"""


def _leaf_text(path: str, data_type: str) -> str:
    pointer = "/" + path.replace(".", "/")
    json_type = f"json_type(document, '{pointer}')"
    text = f"json_extract_string(document, '{pointer}')"
    if data_type == "string":
        return f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} END"
    is_numeric = f"{json_type} IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR {json_type} = 'VARCHAR' AND {is_decimal(text)}"
    return f"CASE WHEN {is_numeric} THEN {text} END"


# Each API response with its correctly typed JSON leaf fields as text, plus a ``usable`` flag.
VALIDATED_RESPONSES = f"""
documents AS (
    SELECT *, CASE WHEN json_valid(body) AND starts_with({trim("body")}, '{{') THEN body END AS document
    FROM api_responses
),
leaves AS (
    SELECT *, {", ".join(f"{_leaf_text(leaf.path, leaf.data_type)} AS {leaf.column}" for leaf in LEAVES)}
    FROM documents
),
judged AS (
    SELECT *, {names_where({leaf.path: f"{leaf.column} IS NULL" for leaf in LEAVES})} AS bad_leaves,
           coalesce(http_status = 200 AND bad_leaves IS NULL, false) AS usable
    FROM leaves
)"""

# One row per run and catalog entry, left-joined to the entry's latest response in that run.
ENTRIES = f"""{CATALOG}, {VALIDATED_RESPONSES},
runs AS (
    SELECT site, execution_id, min(run_date) AS run_date, min(response_id) AS first_response
    FROM api_responses GROUP BY ALL
),
entries AS (
    SELECT runs.*, catalog.* EXCLUDE (site), answer.* EXCLUDE (site, execution_id, api_name, run_date, usable),
           coalesce(usable, false) AS usable
    FROM runs JOIN catalog USING (site)
    LEFT JOIN (
        FROM judged QUALIFY response_id = max(response_id) OVER (PARTITION BY site, execution_id, api_name)
    ) answer USING (site, execution_id, api_name)
)"""


def leaf_value(column: str, data_type: str) -> str:
    if column == "condition_icon":
        return f"CASE WHEN starts_with({column}, '//') THEN 'https:' || {column} ELSE {column} END"
    if data_type in ("int", "bigint"):
        return f"try_cast(trunc(CAST({column} AS double)) AS {data_type})"
    return f"CAST({column} AS {data_type})"


def extracted(run_date: str, site_filter: str = "true") -> str:
    """Build the ``extracted`` CTE: the feed rows from each site's first successful run on ``run_date``."""
    formatted_columns = ", ".join(
        (
            f"{format_fixed_point(leaf.column, leaf.places)} AS {leaf.column}"
            if leaf.data_type == "double"
            else f"CAST({leaf_value(leaf.column, 'bigint' if leaf.data_type == 'int' else leaf.data_type)} AS varchar)"
            f" AS {leaf.column}"
        )
        for leaf in LEAVES
    )
    return f"""{ENTRIES},
written AS (
    SELECT site, arg_min(execution_id, first_response) AS execution_id
    FROM (SELECT site, execution_id, first_response FROM entries
          WHERE run_date = DATE '{run_date}' AND {site_filter} GROUP BY ALL HAVING bool_and(usable))
    GROUP BY site
),
extracted AS (
    SELECT site, entry_id, execution_id, location_name, location_code, region, {formatted_columns},
           strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS extract_time
    FROM entries SEMI JOIN written USING (site, execution_id)
)"""


def _split(line: str) -> str:
    unquoted = """CASE WHEN starts_with(part, '"') THEN replace(part[2:-2], '""', '"') ELSE part END"""
    fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return f"list_transform({fields}, lambda part: {cell(unquoted)})"


def _field_by_header(name: str) -> str:
    field = f"parts[list_position(names, '{name}')]"
    return (
        f"coalesce({field}, {_field_by_header('icon')})"
        if name == "condition_icon"
        else field
    )


# ``files`` holds each file's header names; ``file_rows`` holds each data line parsed into feed columns.
FILE_ROWS = f"""
files AS (
    SELECT file_path, split_part(file_path, '/', 2) AS site,
           CAST(strptime(file_path[-12:-5], '%Y%m%d') AS date) AS file_day,
           {_split("ltrim(line_text, chr(65279))")} AS names
    FROM feed_lines WHERE line_no = 1
),
file_rows AS (
    SELECT *, {", ".join(f"{_field_by_header(header)} AS {name}" for name, header in zip(FEED_COLUMNS, FEED_HEADER))}
    FROM (SELECT files.*, line_no, {_split("line_text")} AS parts
          FROM feed_lines JOIN files USING (file_path) WHERE line_no > 1 AND {cell("line_text")} IS NOT NULL)
)"""

_VALIDATION_CHECKS = {
    "location_name": "location_name IS NULL",
    **{
        name: f"{name} IS NOT NULL AND {integer(name, 'smallint')} IS NULL"
        for name in ("humidity", "cloud")
    },
    **{
        name: f"{name} IS NOT NULL AND {integer(name)} IS NULL"
        for name in ("condition_code", "aqi_us", "aqi_gb")
    },
    "wind_degree": f"{is_integer('wind_degree')} AND {integer('wind_degree')} IS NULL",
    **{name: f"NOT {is_decimal(name)}" for name in POLLUTANTS},
    "last_updated": f"length(last_updated) >= 10 AND {time('last_updated')} IS NULL",
}


def build_feed_ctes(
    source: str = "raw_feed",
    row_id: str = "row_id",
    load: str = "1",
    passes: str = "true",
) -> str:
    """Build ``cells`` (all rows) and ``sound`` (valid rows). ``age`` ranks newest first; ``load_no`` orders loads."""
    return f"""
cells AS (
    SELECT *, {names_where(_VALIDATION_CHECKS)} AS bad_columns, {execution_id_part("execution_id", 1)} AS run_day,
           row_number() OVER (ORDER BY {execution_id_part("execution_id", 1)} DESC NULLS LAST,
                              CAST({execution_id_part("execution_id", 2)} AS bigint) DESC, row_id DESC) AS age
    FROM (SELECT {row_id} AS row_id, {load} AS load_no, {format_each(FEED_COLUMNS, cell("{0}") + " AS {0}")} FROM {source})
),
sound AS (FROM cells WHERE bad_columns IS NULL AND {passes})"""


VALID_FEED = build_feed_ctes()

IN_VALID_BATCH = """NOT EXISTS (
    FROM cells other WHERE other.bad_columns IS NOT NULL AND other.load_no = cells.load_no
                       AND other.execution_id IS NOT DISTINCT FROM cells.execution_id)"""

_EPOCH = """CASE WHEN localtime_epoch IS NULL THEN 0
    WHEN regexp_full_match(localtime_epoch, '[0-9]{1,10}') THEN try_cast(localtime_epoch AS bigint) END"""
_EPOCH_LOCAL_TIME = f"TIMESTAMP '1970-01-01 07:00:00' + to_seconds({_EPOCH})"
_DAY_FLAG = (
    f"CASE WHEN is_day IS NULL THEN '0' WHEN {is_integer('is_day')} THEN is_day END"
)
_LINEAGE = "execution_id AS batch_id, 'pending' AS record_status, 'weather_service' AS source_system"
_OBSERVATION_TIME = f"CASE WHEN length(last_updated) < 10 THEN TIMESTAMP '1900-01-01' ELSE {time('last_updated')} END"

# The four staging tables, built from the valid rows in ``sound`` and deduplicated within each load.
STAGED = f"""
stg_location AS (
    SELECT location_name AS location_id, location_name AS city, region, country, {decimal("lat")} AS lat,
           {decimal("lon")} AS lon, tz_id, {_EPOCH_LOCAL_TIME} AS local_time, {_EPOCH} AS localtime_epoch,
           md5(concat(location_name, region, country, CASE WHEN {is_decimal("sound.lat")} THEN sound.lat END,
                      CASE WHEN {is_decimal("sound.lon")} THEN sound.lon END, sound.local_time)) AS hash_key,
           {_LINEAGE}
    FROM sound QUALIFY age = min(age) OVER (PARTITION BY load_no, location_name)
),
stg_weather_condition AS (
    SELECT condition_code AS condition_id, {integer("condition_code")} AS condition_code, condition_text,
           condition_icon, md5(concat(sound.condition_code, condition_text, condition_icon)) AS hash_key, {_LINEAGE}
    FROM sound WHERE sound.condition_code IS NOT NULL
    QUALIFY age = min(age) OVER (PARTITION BY load_no, sound.condition_code)
),
stg_weather_observation AS (
    SELECT md5(concat(location_name, last_updated)) AS observation_id, location_name AS location_id, last_updated,
           condition_code AS condition_id, CAST({_OBSERVATION_TIME} AS date) AS observation_date,
           {_OBSERVATION_TIME} AS observation_time, CASE {_DAY_FLAG} WHEN '1' THEN true WHEN '0' THEN false END AS is_day,
           {", ".join(f"{decimal(source)} AS {name}" for source, name in MEASURES.items())},
           {integer("humidity", "smallint")} AS humidity_pct, {integer("cloud", "smallint")} AS cloud_pct,
           {integer("wind_degree")} AS wind_deg, wind_dir,
           md5(concat(sound.temp_c, humidity, sound.precip_mm, uv, sound.wind_kph, sound.pressure_mb, sound.vis_km,
                      {_DAY_FLAG})) AS hash_key,
           {_LINEAGE}, load_no, age
    FROM sound QUALIFY age = min(age) OVER (PARTITION BY load_no, location_name, last_updated)
),
stg_air_quality AS (
    SELECT md5(concat(location_name, execution_id)) AS aq_id, location_name AS location_id,
           coalesce({_EPOCH_LOCAL_TIME}, TIMESTAMP '1900-01-01') AS observation_time,
           {format_each(POLLUTANTS, decimal("{0}") + " AS {0}")},
           {integer("aqi_us")} AS us_epa_index, {integer("aqi_gb")} AS gb_defra_index,
           md5(concat(sound.co, sound.no2, sound.pm2_5, sound.pm10, aqi_us)) AS hash_key, {_LINEAGE}, load_no, age
    FROM sound WHERE execution_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY load_no, location_name, execution_id)
)"""


def _merged_facts(
    name: str,
    target_sql: str,
    staging_table: str,
    watched: str,
    updated: Iterable[str],
    kept: Iterable[str],
) -> str:
    """Build the fact upsert CTEs: keep each fact's latest version that is new or changes a ``watched`` column."""
    return f"""
{name}_versions AS (
    SELECT *, 0 AS load_no FROM ({target_sql})
    UNION ALL BY NAME
    SELECT *, {date_key("observation_time")} AS date_sk, TIMESTAMP '2025-03-26 01:00:00' AS loaded_at
    FROM {staging_table} WHERE {in_calendar("observation_time")}
    QUALIFY age = min(age) OVER (PARTITION BY load_no, location_id, observation_time)
),
{name}_changes AS (
    FROM {name}_versions WINDOW fact AS (PARTITION BY location_id, observation_time ORDER BY load_no)
    QUALIFY row_number() OVER fact = 1 OR {format_each(watched.split(), "{0} IS DISTINCT FROM lag({0}) OVER fact", " OR ")}
),
{name} AS (
    SELECT location_id, observation_time, {format_each(updated)}, batch_id, loaded_at,
           {format_each(kept, "first_value({0}) OVER fact AS {0}")},
           CASE WHEN load_no = 0 THEN 'keep' WHEN first_value(load_no) OVER fact = 0 THEN 'update' ELSE 'insert' END
               AS merge_action
    FROM {name}_changes WINDOW fact AS (PARTITION BY location_id, observation_time ORDER BY load_no)
    QUALIFY lead(load_no) OVER fact IS NULL
)"""


STORED_WEATHER = """
SELECT facts.*, location_id, condition_id
FROM fact_weather_daily facts JOIN dim_location USING (location_sk)
LEFT JOIN dim_weather_condition USING (condition_sk)"""

# ``weather`` and ``air``: the fact tables after merging all staged loads, with natural keys.
MERGED_WEATHER = _merged_facts(
    "weather",
    STORED_WEATHER,
    "stg_weather_observation",
    watched="temp_c condition_id pressure_mb wind_kph",
    updated=("condition_id", *WEATHER_READINGS),
    kept=("date_sk", "observation_date", "source_system"),
)
MERGED_AIR = _merged_facts(
    "air",
    "SELECT facts.*, location_id FROM fact_air_quality_daily facts JOIN dim_location USING (location_sk)",
    "stg_air_quality",
    watched="pm2_5 co",
    updated=[name for name in AIR_READINGS if name != "pm10"],
    kept=("date_sk", "pm10", "source_system"),
)


def finished_sites(process_type: str, run_date: str) -> str:
    return f"""SELECT site FROM run_configs JOIN run_log USING (config_id)
        WHERE process_type = '{process_type}' AND status = 'success' AND CAST(start_time AS date) = DATE '{run_date}'"""
