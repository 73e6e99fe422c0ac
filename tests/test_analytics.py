"""Test approximate aggregates against exact results, models against holdout data, and time zone alignment."""

import bisect
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull, to_date, when

from nimbostar import schema
from nimbostar.analytics import air, models, sketches
from nimbostar.quality import star
from nimbostar.queries import reports
from nimbostar.queries.snapshot import Snapshot
from nimbostar.queries.sql_parts import VALID_FEED, format_each
from tests.samples import feed_row, feed_table
from tests.support import collect_rows, sql_rows, table, collect_sorted_tuples

CUTOFF = reports.HOLDOUT_START_DATE


def test_pollutant_quantiles_are_within_their_rank_error(spark, snapshot_folder):
    query = f"""
        SELECT region, pollutant, list_sort(list(level)) AS levels
        FROM (UNPIVOT (FROM fact_air_quality_daily JOIN dim_location USING (location_sk))
              ON {format_each(schema.POLLUTANTS)} INTO NAME pollutant VALUE level)
        GROUP BY ALL"""
    exact = {
        (row["region"], row["pollutant"]): row["levels"]
        for row in sql_rows(snapshot_folder, query)
    }
    rows = collect_rows(reports.approx_pollutant_quantiles(spark, snapshot_folder))
    assert len(rows) == len(exact)
    for row in rows:
        levels = exact[row["region"], row["pollutant"]]
        assert row["readings"] == len(levels)
        for name, probability in sketches.QUANTILES.items():
            assert (
                bisect.bisect_left(levels, row[name])
                <= (probability + 0.005) * len(levels) + 1
            )
            assert (
                bisect.bisect_right(levels, row[name])
                >= (probability - 0.005) * len(levels) - 1
            )


def test_cardinalities_are_within_five_percent(spark, snapshot_folder):
    query = f"""WITH {VALID_FEED}
        SELECT coalesce(run_day, 'all') AS day, count(*) AS feed_rows, count(DISTINCT location_name) AS locations,
               count(DISTINCT [location_name, last_updated]) AS readings
        FROM cells WHERE run_day || location_name || last_updated IS NOT NULL GROUP BY ROLLUP (run_day) ORDER BY day"""
    estimates = collect_sorted_tuples(
        reports.approx_feed_cardinality(spark, snapshot_folder)
    )
    for estimate, row in zip(estimates, sql_rows(snapshot_folder, query), strict=True):
        assert estimate[:2] == (row["day"], row["feed_rows"])
        assert estimate[2:] == pytest.approx(
            (row["locations"], row["readings"]), rel=0.05, abs=2
        )


def test_sketches_skip_incomplete_rows_and_deduplicate_readings_across_days(spark):
    rows = [
        feed_row(),
        feed_row(location_name=" Alder "),
        feed_row(execution_id="X-20250310-1"),
    ]
    rows += [
        feed_row(execution_id="manual"),
        feed_row(last_updated=" "),
        feed_row(location_name=None),
    ]
    estimates = sketches.estimate_cardinalities(
        sketches.daily_sketches(feed_table(spark, rows))
    )
    assert collect_sorted_tuples(estimates) == [
        ("20250309", 2, 1, 1),
        ("20250310", 1, 1, 1),
        ("all", 3, 1, 1),
    ]


def test_quantiles_keep_a_null_region_and_omit_pollutants_without_values(spark):
    readings = table(
        spark, schema.FACT_AIR, [{"location_sk": 1, "co": 4.0}, {"location_sk": 1}]
    )
    locations = table(spark, schema.DIM_LOCATION, [{"location_sk": 1}])
    assert collect_sorted_tuples(sketches.pollutant_quantiles(readings, locations)) == [
        (None, "co", 1, 4.0, 4.0, 4.0)
    ]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    name = (
        when(row_id % 3 == 0, " hot ")
        .when(row_id % 999 == 1, "just in")
        .when(row_id % 2100 == 2, "just out")
    )
    feed = spark.range(210_000).withColumns(
        dict.fromkeys(schema.FEED_COLUMNS, name.otherwise(row_id.cast("string")))
    )
    assert collect_sorted_tuples(sketches.heavy_hitter_locations(feed)) == [
        ("hot", pytest.approx(70_000, abs=105), 210_000),
        ("just in", pytest.approx(211, abs=105), 210_000),
    ]


def test_climate_clusters_are_compact_and_converged(spark, snapshot_folder):
    rows = np.array(
        collect_sorted_tuples(reports.climate_clusters(spark, snapshot_folder))
    )
    means = format_each(models.CLIMATE_FEATURES, "avg({0})")
    exact = sql_rows(
        snapshot_folder,
        f"SELECT location_sk, {means} FROM fact_weather_daily GROUP BY ALL ORDER BY ALL",
    )
    np.testing.assert_allclose(
        rows[:, :5], [list(row.values()) for row in exact if None not in row.values()]
    )

    points = (rows[:, 1:5] - rows[:, 1:5].mean(axis=0)) / rows[:, 1:5].std(axis=0)
    clusters = rows[:, 5].astype(int)
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == clusters).mean() >= 0.98
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize(
    "temperatures, clusters",
    [([1.0] * 3, 1), ([1.0, 2.0], 2), ([1.0] * 40 + [2.0, 3.0, 4.0, 90.0], 5)],
)
def test_assigns_one_cluster_per_distinct_climate_up_to_k(
    spark, temperatures, clusters
):
    defaults = {"humidity_pct": 50, "wind_kph": 0.1, "precip_mm": 0.0}
    facts = [
        defaults | {"location_sk": key, "temp_c": temp}
        for key, temp in enumerate([*temperatures, None])
    ]
    assignments = collect_sorted_tuples(
        models.climate_clusters(table(spark, schema.FACT_WEATHER, facts)), "cluster_no"
    )
    assert (len(assignments), len(set(assignments))) == (len(temperatures), clusters)


def test_forecast_beats_persistence_baseline_without_data_leakage(
    spark, snapshot_folder
):
    readings, weather = Snapshot(spark, snapshot_folder).tables(
        "fact_air_quality_daily", "fact_weather_daily"
    )
    forecast = models.forecast_pm25(readings, weather, CUTOFF)
    previous, actual, predicted = np.array(
        collect_sorted_tuples(
            forecast, "previous_pm2_5", "actual_pm2_5", "predicted_pm2_5"
        )
    ).T
    assert (
        len(predicted) >= 300
        and np.isfinite(predicted).all()
        and (predicted >= 0).all()
    )
    assert abs(predicted - actual).mean() < abs(previous - actual).mean()

    factor = when(to_date("observation_time") >= CUTOFF, 10).otherwise(1)
    perturbed_inputs = (
        readings.withColumn("pm2_5", col("pm2_5") * factor),
        weather.withColumn("wind_kph", col("wind_kph") * factor),
    )
    first_day, first_day_perturbed = (
        dict(
            collect_sorted_tuples(
                df.filter(col("forecast_day") == CUTOFF),
                "location_sk",
                "predicted_pm2_5",
            )
        )
        for df in (forecast, models.forecast_pm25(*perturbed_inputs, CUTOFF))
    )
    assert first_day_perturbed == pytest.approx(first_day)


def test_forecast_falls_back_to_recent_level_without_training_data(spark):
    levels = {1: 3.0, 2: 15.0, 3: 9.0, 4: None, 5: 1.0}
    rows = [
        {"location_sk": 1, "observation_time": datetime(2025, 3, day), "pm2_5": pm}
        for day, pm in levels.items()
    ]
    forecast = models.forecast_pm25(
        table(spark, schema.FACT_AIR, rows),
        table(spark, schema.FACT_WEATHER, []),
        CUTOFF,
    )
    assert [row[2:] for row in collect_sorted_tuples(forecast)] == [
        (3.0, 15.0, pytest.approx(3)),
        (15.0, 9.0, pytest.approx(7)),
    ]


def test_imputes_known_condition_when_all_readings_are_null(spark):
    dry_sk, wet_sk = 1 << 60, 7
    facts = [
        {"condition_sk": dry_sk, "precip_mm": 0.0},
        {"condition_sk": wet_sk, "precip_mm": 9.0},
    ] * 5
    facts += [{"precip_mm": 0.1}, {"precip_mm": 8.0}, {}]
    dated_facts = [
        fact | {"location_sk": key, "observation_date": date(2025, 1, 1)}
        for key, fact in enumerate(facts)
    ]
    rows = collect_sorted_tuples(
        models.impute_conditions(table(spark, schema.FACT_WEATHER, dated_facts), CUTOFF)
    )
    *with_readings, without_readings = [row[-1] for row in rows]
    assert with_readings == [dry_sk, wet_sk] and without_readings in (dry_sk, wet_sk)


def test_condition_imputation_is_accurate_without_label_leakage(spark, snapshot_folder):
    weather = Snapshot(spark, snapshot_folder).table("fact_weather_daily")
    rows = collect_sorted_tuples(models.impute_conditions(weather, CUTOFF))
    is_holdout = col("observation_date") >= CUTOFF
    assert len(rows) == weather.filter(is_holdout | isnull("condition_sk")).count()
    assert None not in {predicted for *_, predicted in rows}
    assert (
        np.mean(
            [label == predicted for *_, label, predicted in rows if label is not None]
        )
        >= 0.65
    )

    relabelled = weather.withColumn(
        "condition_sk", when(is_holdout, 999).otherwise(col("condition_sk"))
    )
    assert [
        row[-1]
        for row in collect_sorted_tuples(models.impute_conditions(relabelled, CUTOFF))
    ] == [row[-1] for row in rows]


def test_latest_weather_join_handles_dst_transitions_and_invalid_time_zones(spark):
    invalid_zones = (None, "+01:00", "PST", "asia/tokyo")
    # Each weather timestamp is one minute before its air quality timestamp, which is expressed in UTC+7.
    cases = [
        ("America/New_York", datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 14, 31)),
        (
            "America/New_York",
            datetime(2025, 11, 2, 1, 30),
            datetime(2025, 11, 2, 12, 31),
        ),
        *(
            (zone, datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 2, 31))
            for zone in invalid_zones
        ),
    ]
    location_rows = [
        {"location_sk": key, "tz_id": case[0]} for key, case in enumerate(cases)
    ]
    locations = table(spark, schema.DIM_LOCATION, location_rows)
    weather, readings = (
        table(
            spark,
            schema_ddl,
            [
                {"location_sk": key, "observation_time": case[i]}
                for key, case in enumerate(cases)
            ],
        )
        for i, schema_ddl in ((1, schema.FACT_WEATHER), (2, schema.FACT_AIR))
    )
    assert collect_sorted_tuples(
        air.with_latest_weather(readings, weather, locations), "age_seconds"
    ) == [(60,)] * len(cases)


def test_empty_fact_table_has_no_observation_gaps(spark):
    locations = table(
        spark, schema.DIM_LOCATION, [{"location_sk": 1, "location_id": "Alder"}]
    )
    assert star.find_observation_gaps(
        table(spark, schema.FACT_WEATHER, []), locations
    ).isEmpty()
