"""DuckDB reference SQL for the ledger queries."""

from nimbostar.queries.sql_parts import VALIDATED_RESPONSES, execution_id_part

_STAGES = "['extract', 'load_staging', 'transform', 'load_warehouse']"

_RUNS = f"""
runs AS (
    SELECT *, CAST(start_time AS date) AS run_date, status = 'success' AS ok,
           list_position({_STAGES}, process_type) AS stage_no
    FROM run_log LEFT JOIN run_configs USING (config_id)
)"""

_RECORDS = "CAST(coalesce(sum(records_inserted) FILTER (ok), 0) AS bigint)"

REGISTER_CONFIGS = """
WITH requested AS (
    SELECT DISTINCT 'LOD_STG_' || split_part(file_path, '/', 2) || '_' || file_path[-12:-5] AS config_name,
           split_part(file_path, '/', 2) AS site, file_path
    FROM feed_lines
)
SELECT *, false AS created FROM run_configs SEMI JOIN requested USING (config_name)
UNION ALL
SELECT (SELECT coalesce(max(config_id), 0) FROM run_configs) + row_number() OVER (ORDER BY config_name),
       config_name, site, 'load_staging', file_path, 'raw', true, true
FROM requested ANTI JOIN run_configs USING (config_name)
"""

OPEN_RETRY_RUNS = f"""
SELECT config_id, run_number, printf('%s_%03d', config_name, run_number) AS execution_id, 'running' AS status,
       TIMESTAMP '2025-04-02 06:00:00' AS start_time
FROM (
    SELECT config_id, config_name, coalesce(max(CAST({execution_id_part("execution_id", 2)} AS bigint)), 0) + 1 AS run_number
    FROM run_configs LEFT JOIN run_log USING (config_id)
    GROUP BY ALL HAVING count(*) FILTER (status = 'success') = 0
)
"""

CLOSE_EXTRACT_RUNS = f"""
WITH {VALIDATED_RESPONSES},
outcomes AS (
    SELECT execution_id, CAST(count(*) AS int) AS asked, CAST(count(*) FILTER (NOT good) AS int) AS bad
    FROM (SELECT execution_id, api_name, arg_max(usable, response_id) AS good FROM judged GROUP BY ALL)
    GROUP BY ALL
)
SELECT *, false AS closed_now FROM run_log ANTI JOIN outcomes USING (execution_id)
UNION ALL
SELECT execution_id, config_id, CASE WHEN bad = 0 THEN 'success' ELSE 'failed' END, start_time,
       TIMESTAMP '2025-04-02 06:00:00', CASE WHEN bad = 0 THEN asked ELSE 0 END, bad,
       CASE WHEN bad > 0 THEN bad || '/' || asked || ' locations failed' END, true
FROM run_log JOIN outcomes USING (execution_id)
"""

EXPIRE_ABANDONED_RUNS = """
SELECT execution_id, config_id, 'failed' AS status, start_time, TIMESTAMP '2025-04-02 06:00:00' AS end_time,
       'abandoned' AS error_message
FROM run_log WHERE run_log.status = 'running' AND start_time < TIMESTAMP '2025-04-01 06:00:00'
"""

COMPLETED_DAYS = f"""
WITH {_RUNS}
SELECT name_prefix, site, run_date, min(start_time) AS first_start
FROM runs JOIN (SELECT unnest(['LOD_STG', 'TRF_STG_', 'LOD_DW']) AS name_prefix)
    ON starts_with(config_name, name_prefix)
WHERE ok GROUP BY ALL
"""

DAILY_EXTRACT_SUCCESS = f"""
WITH {_RUNS}
SELECT run_date, count(*) AS runs, count(*) FILTER (ok) AS successes, bool_or(ok) AS done,
       count(DISTINCT site) AS sites_tried, count(DISTINCT site) FILTER (ok) AS sites_done,
       {_RECORDS} AS records_extracted
FROM runs WHERE process_type = 'extract' GROUP BY run_date
"""

PENDING_STAGE_PLAN = f"""
WITH {_RUNS},
days AS (SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS date) AS run_date
         FROM runs),
stages AS (
    SELECT site, run_date, stage_no, count(status) AS attempts, count(*) FILTER (ok) > 0 AS done,
           count(*) FILTER (status = 'running') > 0 AS still_running
    FROM (SELECT DISTINCT site, unnest([1, 2, 3, 4]) AS stage_no FROM run_configs) JOIN days ON true
    LEFT JOIN runs USING (site, run_date, stage_no)
    GROUP BY ALL
)
SELECT site, run_date, {_STAGES}[stage_no] AS next_stage, attempts, still_running,
       CAST(count(*) FILTER (done) OVER (PARTITION BY site, run_date ORDER BY stage_no DESC) AS int)
           AS later_stages_done
FROM stages QUALIFY stage_no = min(stage_no) FILTER (NOT done) OVER (PARTITION BY site, run_date)
"""

STAGE_RUN_STATISTICS = f"""
WITH {_RUNS}
SELECT * EXCLUDE (seconds), seconds[(len(seconds) + 1) // 2] AS median_seconds,
       seconds[(len(seconds) * 95 + 99) // 100] AS p95_seconds, seconds[-1] AS max_seconds
FROM (
    SELECT process_type, run_date, count(*) FILTER (ok) AS successes, count(*) FILTER (status = 'failed') AS failures,
           count(*) FILTER (status = 'running') AS still_running, {_RECORDS} AS records,
           list_sort(list(date_diff('microsecond', start_time, end_time) / 1e6)
                     FILTER (ok AND end_time >= start_time)) AS seconds
    FROM runs GROUP BY process_type, run_date
)
"""

FAILURE_RECOVERY_TIMES = f"""
WITH {_RUNS},
ordered AS (
    SELECT *, row_number() OVER history AS place,
           count(*) FILTER (ok) OVER history - CAST(ok AS int) AS earlier_successes
    FROM runs WHERE site IS NOT NULL
    WINDOW history AS (PARTITION BY site, process_type ORDER BY start_time, execution_id)
)
SELECT site, process_type, first(execution_id ORDER BY place) AS first_execution_id, min(start_time) AS began_at,
       first(error_message ORDER BY place) AS first_error, count(*) FILTER (NOT ok) AS attempts,
       max(start_time) FILTER (ok) AS recovered_at,
       date_diff('microsecond', began_at, recovered_at) / 1e6 AS recovery_seconds
FROM ordered GROUP BY site, process_type, earlier_successes HAVING attempts > 0
"""

OUT_OF_ORDER_RUNS = f"""
WITH {_RUNS}
SELECT * FROM (
    SELECT execution_id, site, process_type, status, start_time,
           (SELECT min(u.end_time) FROM runs u
            WHERE u.ok AND u.site = r.site AND u.run_date = r.run_date AND u.stage_no = r.stage_no - 1)
               AS upstream_done_at
    FROM runs r WHERE stage_no > 1
)
WHERE upstream_done_at IS NULL OR upstream_done_at > start_time
"""
