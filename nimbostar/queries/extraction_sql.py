"""DuckDB reference SQL for the extraction queries."""

from nimbostar.plans.responses import LEAVES
from nimbostar.queries.sql_parts import (
    CATALOG,
    ENTRIES,
    VALIDATED_RESPONSES,
    format_each,
    extracted,
    finished_sites,
    leaf_value,
)
from nimbostar.schema import FEED_COLUMNS

EXTRACT_DAILY_FEED = f"""
WITH {extracted("2025-03-31", f"site NOT IN ({finished_sites('extract', '2025-03-31')})")}
SELECT site, {format_each(FEED_COLUMNS, "nullif({0}, '') AS {0}")} FROM extracted
"""

READ_LOCATION_CATALOG = f"WITH {CATALOG} SELECT * EXCLUDE (entry_id) FROM catalog"

PLAN_EXTRACT_REQUESTS = rf"""
WITH {CATALOG}
SELECT entry_id, site, 'EXT_' || site || '_20250402' AS config_name,
       string_split(source_path, '?')[1] || '?q=' || replace(api_name, ' ', '%20') || '&aqi=yes' AS request_url,
       regexp_replace(replace(target_path, '\', '/'), '[^/]*$', '') || 'feed_20250402.csv' AS output_file
FROM catalog JOIN (
    FROM run_configs WHERE process_type = 'extract' QUALIFY config_id = max(config_id) OVER (PARTITION BY site)
) USING (site)
"""

FETCH_PER_LOCATION = f"""
WITH {ENTRIES}
SELECT execution_id, entry_id, api_name, http_status, coalesce(http_status = 200, false) AS ok,
       CASE WHEN http_status = 200 THEN body END AS body,
       CASE WHEN http_status IS NULL THEN coalesce(error_message, 'no response')
            WHEN http_status <> 200 THEN 'HTTP ' || http_status END AS failure
FROM entries
"""

FLATTEN_RESPONSES = f"""
WITH {VALIDATED_RESPONSES}
SELECT response_id, execution_id, api_name,
       {", ".join(f"{leaf_value(leaf.column, leaf.data_type)} AS {leaf.column}" for leaf in LEAVES)}
FROM judged WHERE usable
"""

REJECT_BAD_RESPONSES = f"""
WITH {VALIDATED_RESPONSES}
SELECT response_id, execution_id, api_name, http_status,
       CASE WHEN http_status IS NULL THEN 'transport' WHEN http_status <> 200 THEN 'http'
            WHEN document IS NULL THEN 'not_json' ELSE 'leaves' END AS reason,
       CASE WHEN reason = 'leaves' THEN bad_leaves END AS bad_leaves
FROM judged WHERE NOT usable
"""

BATCH_COMPLETENESS_GATE = f"""
WITH {ENTRIES}
SELECT site, execution_id, count(entry_id) AS entries, count(*) FILTER (usable) AS succeeded,
       count(*) FILTER (NOT usable) AS failed, CASE WHEN bool_and(usable) THEN 'success' ELSE 'failed' END AS status,
       CASE WHEN bool_and(usable) THEN count(*) ELSE 0 END AS records_extracted
FROM runs LEFT JOIN entries USING (site, execution_id)
GROUP BY site, execution_id
"""

EXTRACT_FAILURE_REPORT = f"""
WITH {ENTRIES},
lines AS (
    SELECT *, row_number() OVER (PARTITION BY site, execution_id, usable ORDER BY entry_id)
              || '. ' || location_name || ' (' || location_code || ') - '
              || CASE WHEN response_id IS NULL THEN 'no response' WHEN http_status IS NULL THEN 'transport error'
                      WHEN http_status <> 200 THEN 'HTTP ' || http_status ELSE 'bad body' END AS line
    FROM entries
)
SELECT site, execution_id, count(*) AS entries, count(*) FILTER (NOT usable) AS failed,
       string_agg(line, chr(10) ORDER BY entry_id) FILTER (NOT usable) AS report
FROM lines GROUP BY site, execution_id HAVING failed > 0
"""

RESPONSE_SCHEMA_DRIFT = f"""
WITH RECURSIVE {VALIDATED_RESPONSES},
taken AS (SELECT response_id, run_date, document FROM documents WHERE http_status = 200 AND document IS NOT NULL),
nodes AS (
    SELECT response_id, run_date, CAST(NULL AS varchar) AS path, CAST(document AS json) AS node FROM taken
    UNION ALL
    SELECT response_id, run_date, concat_ws('.', path, name), json_extract(node, '/' || name)
    FROM (SELECT *, unnest(json_keys(node)) AS name FROM nodes WHERE json_type(node) = 'OBJECT')
)
SELECT run_date, path AS leaf_path,
       CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
            WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT response_id) AS responses, day_responses,
       path IN ({format_each((leaf.path for leaf in LEAVES), "'{0}'")}) AS expected
FROM nodes JOIN (SELECT run_date, count(*) AS day_responses FROM taken GROUP BY ALL) USING (run_date)
WHERE json_type(node) <> 'OBJECT' GROUP BY ALL
"""

EXTRACT_TO_STORED_PATHS = rf"""
WITH {extracted("2025-03-30")},
sites AS (
    SELECT listed.site, config_id IS NULL AS config_created,
           regexp_extract(replace(if(config_created, 'data/', target_path), '\', '/'), '(?s)^.*/')
               || 'feed_20250330.csv' AS output_file,
           string_split(regexp_replace(output_file, '^[A-Za-z]:', ''), '/') AS parts
    FROM (SELECT DISTINCT site FROM location_catalog) listed
    LEFT JOIN run_configs ON config_name = 'EXT_' || listed.site || '_20250330'
    QUALIFY row_number() OVER (PARTITION BY listed.site ORDER BY config_id DESC) = 1
),
feeds AS (
    SELECT site, array_to_string([part FOR part IN parts IF part NOT IN ('', '.')], '/') AS found_at, execution_id,
           count(*) AS file_rows
    FROM extracted JOIN sites USING (site) WHERE NOT list_contains(parts, '..') GROUP BY ALL
)
SELECT site, config_created, output_file, if(found_at IS NULL, 'failed', 'success') AS status, found_at, execution_id,
       coalesce(file_rows, 0) AS file_rows
FROM sites LEFT JOIN feeds USING (site)
"""

# Each request is sent exactly once. A site with no recorded run counts as one attempt with no responses.
RESUME_STOPPED_EXTRACT = f"""
WITH {extracted("2025-03-31")}
SELECT site, places * coalesce(attempts, 1) AS requests_sent, coalesce(file_rows, 0) AS feed_rows
FROM (SELECT site, count(DISTINCT api_name) AS places FROM catalog GROUP BY site)
LEFT JOIN (
    SELECT site, count(DISTINCT execution_id) AS attempts FROM api_responses
    WHERE run_date = DATE '2025-03-31' GROUP BY site
) USING (site)
LEFT JOIN (SELECT site, count(*) AS file_rows FROM extracted GROUP BY site) USING (site)
"""
