"""Spark ML models trained on the star schema."""

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    expm1,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    log1p,
    stddev_pop,
    struct,
    to_date,
)

from nimbostar.schema import FACT_KEY, NUMERIC_WEATHER_READINGS
from nimbostar.sources.scratch import materialize

CLIMATE_FEATURES = ("temp_c", "humidity_pct", "wind_kph", "precip_mm")

# Means of equal values differ by about this much through floating-point error alone.
_MIN_STDDEV = 1e-12
_MAX_KMEANS_ATTEMPTS = 5
_ACCEPTABLE_VARIANCE_RATIO = 0.55

# Lower than any real reading, so a decision tree can split missing values into their own branch.
_MISSING_VALUE_SENTINEL = -1e9


def climate_clusters(weather: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each location's mean climate readings and its k-means cluster, fitted on the standardized means."""
    means = {f"mean_{name}": avg(name) for name in CLIMATE_FEATURES}
    profiles = materialize(
        weather.groupBy("location_sk")
        .agg(*(mean.alias(name) for name, mean in means.items()))
        .dropna(),
        "profiles",
    )
    count, *stats = profiles.agg(
        F.count("*"), *(struct(avg(name), stddev_pop(name)) for name in means)
    ).first()
    non_constant = {
        name: stat for name, stat in zip(means, stats) if (stat[1] or 0) > _MIN_STDDEV
    }
    if not non_constant:
        return profiles.withColumn("cluster_no", lit(0))

    standardized = array(
        *((col(name) - mean) / stddev for name, (mean, stddev) in non_constant.items())
    )
    features_df = profiles.withColumn("features", array_to_vector(standardized))
    model = _fit_best_kmeans(
        features_df, num_clusters, total_spread=count * len(non_constant)
    )
    return model.transform(features_df).select(
        *profiles.columns, col("prediction").alias("cluster_no")
    )


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, total_spread: float
) -> KMeansModel:
    """Fit k-means with restarts to avoid poor local optima, and return the best model.

    Stops early once no cluster is empty and the model explains enough of the variance.
    """
    candidates = []
    for seed in range(_MAX_KMEANS_ATTEMPTS):
        model = KMeans(k=num_clusters, seed=seed, maxIter=200, tol=1e-3).fit(
            features_df
        )
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        candidates.append((num_empty, model.summary.trainingCost, seed, model))
        if (
            not num_empty
            and model.summary.trainingCost <= _ACCEPTABLE_VARIANCE_RATIO * total_spread
        ):
            break
    return min(candidates)[-1]


def _log_scale(col_name: str) -> Column:
    """Apply ``log1p`` to a column, treating null and negative values as 0."""
    return log1p(greatest(col_name, lit(0.0)))


def forecast_pm25(
    air: DataFrame, weather: DataFrame, first_forecast_day: date
) -> DataFrame:
    """Forecast each location's daily mean PM2.5 one day ahead.

    A single linear model for all locations is trained on the days before ``first_forecast_day``. Values are
    log-transformed so that a few high-pollution days do not dominate the fit. The features are the previous
    day's PM2.5, the location's rolling and cumulative means, and the previous day's wind, precipitation and
    humidity. Falls back to the rolling mean if there is no training data.
    """
    examples = materialize(
        _build_forecast_examples(air, weather), "examples"
    ).withColumns(
        {
            "features": array_to_vector(col("inputs")),
            "label": _log_scale("actual_pm2_5"),
        }
    )
    train_df = examples.filter(col("forecast_day") < first_forecast_day)
    forecast_df = examples.filter(col("forecast_day") >= first_forecast_day)
    if train_df.isEmpty():
        predictions = forecast_df.withColumn("prediction", col("recent_level"))
    else:
        predictions = (
            LinearRegression(regParam=1e-3, solver="normal")
            .fit(train_df)
            .transform(forecast_df)
        )
    predicted_pm25 = greatest(expm1("prediction"), lit(0.0)).alias("predicted_pm2_5")
    return predictions.select(
        "location_sk", "forecast_day", "previous_pm2_5", "actual_pm2_5", predicted_pm25
    )


def _build_forecast_examples(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Build one example per location and pair of consecutive days that both have a PM2.5 mean."""
    daily_pm25 = (
        air.filter(isnotnull("pm2_5"))
        .groupBy("location_sk", to_date("observation_time").alias("day"))
        .agg(avg("pm2_5").alias("level"))
    )
    weather_cols = ("wind_kph", "precip_mm", "humidity_pct")
    daily_weather = weather.groupBy(
        "location_sk", col("observation_date").alias("day")
    ).agg(*(avg(name).alias(name) for name in weather_cols))
    window = Window.partitionBy("location_sk").orderBy("day")
    log_pm25 = _log_scale("level")
    rolling_mean = avg(log_pm25).over(window.rowsBetween(-2, 0))
    features = array(
        log_pm25,
        rolling_mean,
        avg(log_pm25).over(window.rowsBetween(Window.unboundedPreceding, 0)),
        *(_log_scale(name) for name in weather_cols),
        *(isnull(name).cast("double") for name in weather_cols),
    )
    return (
        daily_pm25.join(daily_weather, ["location_sk", "day"], "left")
        .select(
            "location_sk",
            "day",
            lead("day").over(window).alias("forecast_day"),
            col("level").alias("previous_pm2_5"),
            lead("level").over(window).alias("actual_pm2_5"),
            rolling_mean.alias("recent_level"),
            features.alias("inputs"),
        )
        .filter(col("forecast_day") == date_add("day", 1))
    )


def impute_conditions(weather: DataFrame, first_test_day: date) -> DataFrame:
    """Predict the condition for all unlabelled facts, and for labelled facts on or after ``first_test_day``.

    A decision tree is trained on the readings of the earlier labelled facts; the later ones are the test set.
    """
    feature_cols = ["is_day", *NUMERIC_WEATHER_READINGS]
    numeric_df = weather.withColumns(
        {name: col(name).cast("double") for name in feature_cols}
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    facts = assembler.transform(
        numeric_df.fillna(_MISSING_VALUE_SENTINEL, feature_cols)
    )
    is_training = isnotnull("condition_sk") & (col("observation_date") < first_test_day)
    train_df = facts.filter(is_training)

    indexer = StringIndexer(
        inputCol="condition_sk", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    if not indexer.labels:
        if weather.isEmpty():
            return weather.select(
                *FACT_KEY, "condition_sk", col("condition_sk").alias("predicted_sk")
            )
        raise ValueError(
            f"no fact before {first_test_day} has a condition to learn from"
        )
    tree = DecisionTreeClassifier(
        maxDepth=8, maxBins=64, minInstancesPerNode=3, seed=0
    ).fit(indexer.transform(train_df))
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_sk", labels=indexer.labels
    )
    predictions = decoder.transform(tree.transform(facts.filter(~is_training)))
    return predictions.select(
        *FACT_KEY, "condition_sk", col("predicted_sk").cast("bigint")
    )
