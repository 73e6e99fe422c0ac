"""DuckDB reference SQL for the exact reports. Approximate queries and models are tested against their guarantees."""

_WEATHER = """fact_weather_daily JOIN dim_location USING (location_sk)
    LEFT JOIN dim_weather_condition USING (condition_sk)"""

DAILY_WEATHER_SUMMARY = f"""
SELECT location_id, observation_date, count(*) AS readings, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c,
       avg(temp_c) AS mean_temp_c, avg(humidity_pct) AS mean_humidity_pct, max(precip_mm) AS max_precip_mm,
       max(gust_kph) AS max_gust_kph, first(condition_id ORDER BY seen DESC, condition_id) AS main_condition_id,
       first(condition_text ORDER BY seen DESC, condition_id) AS main_condition_text
FROM (SELECT *, count(condition_id) OVER (PARTITION BY location_id, observation_date, condition_id) AS seen
      FROM {_WEATHER})
GROUP BY location_id, observation_date
"""

DAILY_AIR_SUMMARY = """
SELECT location_id, CAST(observation_time AS date) AS fact_day, count(*) AS readings, avg(pm2_5) AS mean_pm2_5,
       avg(pm10) AS mean_pm10, avg(co) AS mean_co, avg(no2) AS mean_no2, avg(o3) AS mean_o3, avg(so2) AS mean_so2,
       max(us_epa_index) AS max_us_epa_index, max(gb_defra_index) AS max_gb_defra_index
FROM fact_air_quality_daily JOIN dim_location USING (location_sk) GROUP BY ALL
"""

REGION_WEATHER_ROLLUP = f"""
SELECT observation_date,
       CASE grouping(country, region) WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'all' END AS scope_name,
       country, region, count(*) AS readings, count(DISTINCT location_sk) AS locations, avg(temp_c) AS mean_temp_c,
       min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c, count(*) FILTER (precip_mm > 0) AS wet_readings
FROM {_WEATHER} GROUP BY observation_date, ROLLUP (country, region)
"""

CONDITION_MIX_BY_REGION = f"""
SELECT region, condition_id, condition_text, count(*) AS readings, count(*) FILTER (is_day) AS day_readings,
       count(*) FILTER (NOT is_day) AS night_readings, count(*) - count(is_day) AS unknown_readings,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS region_share
FROM {_WEATHER} GROUP BY region, condition_id, condition_text
"""

AIR_WITH_LATEST_WEATHER = """
WITH weather AS (
    SELECT facts.*, epoch_us(timezone(coalesce(zones.name, 'Etc/GMT-7'), observation_time)) AS instant
    FROM fact_weather_daily facts JOIN dim_location USING (location_sk)
    LEFT JOIN pg_timezone_names() zones ON zones.name = tz_id
),
air AS (SELECT *, epoch_us(observation_time - INTERVAL 7 HOUR) AS instant FROM fact_air_quality_daily)
SELECT a.location_sk, a.observation_time AS air_time, pm2_5, w.observation_time AS weather_time,
       (a.instant - w.instant) // 1000000 AS age_seconds, temp_c, wind_kph, precip_mm
FROM air a LEFT JOIN weather w
    ON a.location_sk = w.location_sk AND w.instant BETWEEN a.instant - 10800000000 AND a.instant
QUALIFY row_number() OVER (PARTITION BY a.location_sk, air_time ORDER BY w.instant DESC, weather_time DESC) = 1
"""

ROLLING_PM25_MEAN = """
SELECT location_sk, observation_time, count(pm2_5) OVER past AS readings_24h, avg(pm2_5) OVER past AS mean_pm2_5_24h,
       max(pm2_5) OVER past AS max_pm2_5_24h
FROM fact_air_quality_daily
WINDOW past AS (PARTITION BY location_sk ORDER BY epoch_us(observation_time)
                RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""

MOST_POLLUTED_LOCATIONS = """
SELECT region, CAST(observation_time AS date) AS fact_day,
       CAST(row_number() OVER (PARTITION BY region, fact_day ORDER BY max(pm2_5) DESC, location_id) AS int) AS rank_no,
       location_id, max(pm2_5) AS peak_pm2_5, first(observation_time ORDER BY pm2_5 DESC, observation_time) AS peak_at
FROM fact_air_quality_daily JOIN dim_location USING (location_sk) WHERE pm2_5 IS NOT NULL
GROUP BY region, fact_day, location_id QUALIFY rank_no <= 3
"""
