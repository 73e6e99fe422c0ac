"""Detect schema drift in API responses before it causes an extract to fail."""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    pandas_udf,
    regexp_replace,
    schema_of_variant,
    sha2,
    try_parse_json,
)

from nimbostar.operators.lookup import join_aggregate
from nimbostar.plans.responses import HTTP_OK, LEAVES, is_json_object
from nimbostar.sources.scratch import materialize

_JSON_TYPES = ((str, "string"), (float, "number"), (bool, "boolean"), (list, "array"))

# Matches the numeric type names in a variant schema string.
_NUMBER_TYPES = r"(?<=: )(?:DECIMAL\([0-9]+,[0-9]+\)|BIGINT|DOUBLE)(?=[,>])"


def _iter_leaves(node: dict, prefix: str = "") -> Iterator[tuple[str, str]]:
    for key, value in node.items():
        if isinstance(value, dict):
            yield from _iter_leaves(value, f"{prefix}{key}.")
        else:
            yield prefix + key, next(
                (name for py_type, name in _JSON_TYPES if isinstance(value, py_type)),
                "null",
            )


def _list_leaves(bodies: pd.Series) -> pd.Series:
    return bodies.map(
        lambda body: sorted(set(_iter_leaves(json.loads(body, parse_int=float))))
    )


def detect_response_schema_drift(responses: DataFrame) -> DataFrame:
    """Count well-formed response bodies per day, leaf path and JSON type, and flag whether each path is expected.

    Spark groups the bodies by schema. Only one sample per group is traversed in Python, which handles
    arbitrarily deep nesting.
    """
    bodies = responses.where(col("http_status") == HTTP_OK).where(
        is_json_object("body")
    )
    # A body with duplicate keys cannot be parsed as a variant, so fall back to grouping by its raw text.
    schema_key = coalesce(
        regexp_replace(
            schema_of_variant(try_parse_json("body")), _NUMBER_TYPES, "NUMBER"
        ),
        "body",
    )
    schema_samples = materialize(
        bodies.groupBy("run_date", sha2(schema_key, 256).alias("shape")).agg(
            count("*").alias("responses"), F.min("body").alias("sample")
        ),
        "shapes",
    )
    list_leaves_udf = pandas_udf(
        _list_leaves, "array<struct<leaf_path: string, json_type: string>>"
    )
    leaf_counts = (
        schema_samples.select(
            "run_date", "responses", inline(list_leaves_udf("sample"))
        )
        .groupBy("run_date", "leaf_path", "json_type")
        .agg(F.sum("responses").alias("responses"))
    )
    daily_totals = schema_samples.groupBy("run_date").agg(
        F.sum("responses").alias("day_responses")
    )
    is_expected = col("leaf_path").isin([leaf.path for leaf in LEAVES])
    return join_aggregate(leaf_counts, daily_totals, ["run_date"]).withColumn(
        "expected", is_expected
    )
