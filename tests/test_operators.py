"""Test the generic operators against brute-force results on small random tables with skewed keys and nulls."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import groupby

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructType

from nimbostar.operators.calendar import Calendar, filter_by_day
from nimbostar.operators.components import connected_components
from nimbostar.operators.latest import get_latest_per_key
from nimbostar.operators.lookup import join_aggregate
from nimbostar.operators.merge import (
    MergeRule,
    conditional_upsert,
    align_to_target_schema,
)
from nimbostar.operators.neighbors import nearest_neighbors
from nimbostar.operators.numbering import assign_surrogate_keys, build_key_table
from nimbostar.operators.quantiles import exact_percentiles
from nimbostar.operators.stretches import find_consecutive_runs
from nimbostar.operators.timeseries import asof_join, trailing_statistics
from tests.support import assert_same_rows, collect_rows, table, collect_sorted_tuples

START = datetime(2025, 3, 8)
MERGE_SCHEMA = "k int, watched string, follows string, fixed string"
RULE = MergeRule(keys=("k",), compare=("watched",), update=("watched", "follows"))


@pytest.fixture(autouse=True)
def many_partitions(configure):
    """Disable AQE partition coalescing so small tables span multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("partitions", [1, 5])
def test_latest_per_key_returns_entire_row_regardless_of_partitioning(
    spark, partitions
):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "undated"),
        (None, 1, "x"),
        (None, 1, "y"),
    ]
    latest_df = get_latest_per_key(
        table(spark, "k string, n int, v string", rows).repartition(partitions),
        ["k"],
        ["n"],
    )
    assert collect_sorted_tuples(latest_df) == [(None, 1, "y"), ("a", 2, None)]


def test_upsert_inserts_updates_and_keeps_rows(spark):
    target_rows = [
        (1, "a", "old", "old"),
        (2, "a", "old", "old"),
        (3, None, "old", "old"),
        (4, "a", "old", "old"),
    ]
    source_rows = [
        (1, "a", "new", "new"),
        (2, None, None, "new"),
        (3, None, "new", "new"),
        (5, None, None, None),
    ]
    target_df = table(spark, MERGE_SCHEMA, target_rows)
    source_df = table(spark, MERGE_SCHEMA, source_rows)
    merged_df = conditional_upsert(target_df, source_df, RULE)
    assert collect_sorted_tuples(merged_df) == [
        (1, "a", "old", "old", "keep"),
        (2, None, None, "old", "update"),
        (3, None, "old", "old", "keep"),
        (4, "a", "old", "old", "keep"),
        (5, None, None, None, "insert"),
    ]
    rerun_df = conditional_upsert(merged_df.drop("merge_action"), source_df, RULE)
    assert set(collect_sorted_tuples(rerun_df, "merge_action")) == {("keep",)}


@pytest.mark.parametrize(
    "keys, complaint",
    [([1, 2, 1], "repeated merge key"), ([1, None], "null merge key")],
)
@pytest.mark.parametrize("stored", [[], [(1, "a", "a", "a")]])
def test_upsert_rejects_duplicate_or_null_source_keys(spark, keys, complaint, stored):
    source_df = table(spark, MERGE_SCHEMA, [(key, "a", "b", "c") for key in keys])
    with pytest.raises(PySparkException, match=complaint):
        conditional_upsert(table(spark, MERGE_SCHEMA, stored), source_df, RULE).count()


def test_schema_alignment_matches_by_name_and_rejects_extra_source_columns(spark):
    source_df = table(spark, "a int, b string", [(1, "x")])
    aligned_df = align_to_target_schema(
        source_df, StructType.fromDDL("extra date, b string, a bigint")
    )
    assert aligned_df.dtypes == [("extra", "date"), ("b", "string"), ("a", "bigint")]
    assert collect_sorted_tuples(aligned_df) == [(None, "x", 1)]
    with pytest.raises(ValueError, match="no column b"):
        align_to_target_schema(source_df, StructType.fromDDL("a int"))


def test_join_aggregate_matches_null_keys(spark):
    df = table(
        spark, "a string, b int", [("x", None), ("x", None), (None, None), ("x", 1)]
    )
    joined_df = join_aggregate(df, df.groupBy("a", "b").count(), ["a", "b"])
    assert collect_sorted_tuples(joined_df) == [
        (None, None, 1),
        ("x", None, 2),
        ("x", None, 2),
        ("x", 1, 1),
    ]


@pytest.mark.parametrize(
    "stored, first_key", [([], 1), ([("m7", 3), ("gone", 1 << 40)], (1 << 40) + 1)]
)
def test_surrogate_keys_are_gapless_in_code_point_order(spark, stored, first_key):
    names = [f"m{i}" for i in range(500)] + ["Z", "é", "\uffff", "\U0001f327"]
    random.Random(1).shuffle(names)
    members_df = table(spark, "id string", [(name,) for name in names])
    dimension_df = table(spark, "id string, sk bigint", stored)
    new_members_df = assign_surrogate_keys(members_df, dimension_df, "id", "sk")
    new_names = sorted(set(names) - dict(stored).keys())
    assert collect_sorted_tuples(new_members_df) == [
        (name, key) for key, name in enumerate(new_names, first_key)
    ]
    assert assign_surrogate_keys(
        members_df, dimension_df.unionByName(new_members_df), "id", "sk"
    ).isEmpty()


def test_calendar_assigns_keys_only_within_date_range(spark):
    calendar = Calendar(date(2024, 2, 28), date(2024, 3, 1))
    assert collect_sorted_tuples(calendar.dimension(spark), "date_sk") == [
        (20240228,),
        (20240229,),
        (20240301,),
    ]
    df = table(
        spark,
        "t timestamp_ntz",
        [(datetime(2024, 3, 1, 23, 59, 59),), (datetime(2024, 3, 2),), (None,)],
    )
    assert collect_sorted_tuples(df.select(calendar.key("t").alias("key"))) == [
        (None,),
        (None,),
        (20240301,),
    ]
    assert filter_by_day(df, "t", date(2024, 3, 1)).count() == 1


def test_exact_percentiles(spark):
    rng = random.Random(2)
    hot_key_values = [
        rng.choice([0.0, 1.0, rng.uniform(-50, 5000)]) for _ in range(400)
    ]
    groups = {"hot": hot_key_values, None: [3.0, 1.0], "one": [7.0]}
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("hot", None),
        ("empty", None),
    ]
    result_df = exact_percentiles(
        table(spark, "k string, v double", rows), ["k"], "v", {"p50": 50, "p95": 95}
    )
    assert {
        key: percentiles for key, *percentiles in collect_sorted_tuples(result_df)
    } == {
        key: [
            sorted(values)[math.ceil(len(values) * percent / 100) - 1]
            for percent in (50, 95)
        ]
        for key, values in groups.items()
    }


@pytest.mark.parametrize("chunk_size, min_length", [(1, 1), (7, 1), (1000, 1), (7, 5)])
def test_consecutive_runs_are_independent_of_chunk_size(spark, chunk_size, min_length):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None]),
            position,
            rng.choice(["a"] * 8 + ["b", None]),
        )
        for position in range(300)
    ]
    expected = []
    for key in (None, "hot"):
        runs = [
            list(run)
            for _, run in groupby(
                (row for row in rows if row[0] == key), key=lambda row: row[2]
            )
        ]
        next_starts = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, run_number, run[0][2], len(run), run[0][1], run[-1][1], next_start)
            for run_number, (run, next_start) in enumerate(zip(runs, next_starts), 1)
        ]
    chunk = floor(col("n") / chunk_size)
    df = table(spark, "k string, n int, v string", rows)
    runs_df = find_consecutive_runs(
        df, ["k"], ["n"], ["v"], chunk, min_length=min_length
    )
    result_df = runs_df.selectExpr(
        "k",
        "stretch_no",
        "v",
        "length",
        "first.n as a",
        "last.n as b",
        "following.n as c",
    )
    assert collect_sorted_tuples(result_df) == [
        run for run in expected if run[3] >= min_length
    ]


def _random_keyed_timestamps(
    rng: random.Random, count: int
) -> list[tuple[int, datetime]]:
    """Generate (key, timestamp) pairs at half-hour steps so ties and exact window boundaries are common."""
    return [
        (rng.choice([1, 1, 1, 2]), START + timedelta(minutes=30 * rng.randrange(200)))
        for _ in range(count)
    ]


def test_asof_join(spark):
    rng = random.Random(4)
    tolerance = timedelta(hours=3)
    left = _random_keyed_timestamps(rng, 300) + [(3, START), (1, None), (None, START)]
    right = [
        (key, ts, row_id)
        for row_id, (key, ts) in enumerate(
            _random_keyed_timestamps(rng, 60) + [(None, START), (1, None)]
        )
    ]
    expected = []
    for key, ts in left:
        key_matches = [
            (right_ts, row_id)
            for right_key, right_ts, row_id in right
            if key and right_ts and right_key == key
        ]
        candidates = [
            (right_ts, row_id)
            for right_ts, row_id in key_matches
            if ts and ts - tolerance <= right_ts <= ts
        ]
        right_ts, row_id = max(candidates, default=(None, None))
        age_micros = (ts - right_ts) // timedelta(microseconds=1) if right_ts else None
        expected.append(
            {
                "k": key,
                "at": ts,
                "then": right_ts,
                "n": row_id,
                "age_micros": age_micros,
            }
        )
    input_dfs = table(spark, "k int, at timestamp_ntz", left), table(
        spark, "k int, then timestamp_ntz, n int", right
    )
    assert_same_rows(
        collect_rows(
            asof_join(*input_dfs, ["k"], "at", "then", tolerance, tie_break=["n"])
        ),
        expected,
    )


def test_trailing_statistics(spark):
    rng = random.Random(5)
    lookback = timedelta(hours=24)
    keyed_timestamps = _random_keyed_timestamps(rng, 250) + [
        (3, datetime(1969, 12, 31, 23)),
        (3, datetime(1970, 1, 1, 1)),
    ]
    rows = [
        (key, ts, rng.choice([None, rng.uniform(0, 99)]))
        for key, ts in keyed_timestamps
    ] + [(4, START, None)]
    expected = []
    for key, ts, _ in rows:
        window_values = [
            value
            for row_key, row_ts, value in rows
            if row_key == key and ts - lookback < row_ts <= ts and value is not None
        ]
        mean = sum(window_values) / len(window_values) if window_values else None
        expected.append(
            {
                "k": key,
                "at": ts,
                "count": len(window_values),
                "mean": mean,
                "max": max(window_values, default=None),
            }
        )
    result_df = trailing_statistics(
        table(spark, "k int, at timestamp_ntz, v double", rows),
        ["k"],
        "at",
        "v",
        lookback,
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(6)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(range(150), range(1, 151)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, leaf) for leaf in range(2000, 2100)),
        *((rng.randrange(3000, 3150), rng.randrange(3000, 3150)) for _ in range(80)),
        (5000, 5000),
    ]
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        table(spark, "a int, b int", [*edges, (7, None)]), "a", "b"
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def _haversine(point_a: tuple, point_b: tuple) -> float:
    lon_term = math.sin(math.radians(point_b[1] - point_a[1]) / 2) ** 2
    lat_term = math.sin(math.radians(point_b[0] - point_a[0]) / 2) ** 2
    return (
        lat_term
        + math.cos(math.radians(point_a[0]))
        * math.cos(math.radians(point_b[0]))
        * lon_term
    )


def _edge_case_coordinates() -> list[tuple[float, float]]:
    rng = random.Random(7)
    return [
        *[(10.0, 20.0)] * 60,
        *((10 + rng.gauss(0, 1e-5), 20 + rng.gauss(0, 1e-5)) for _ in range(80)),
        *((rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)),
        *((rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(20)),
        *(
            (rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179.5, 180))
            for _ in range(20)
        ),
    ]


@pytest.mark.parametrize(
    "positions",
    [
        _edge_case_coordinates(),
        [(0.0, 0.0), (0.0, 180.0), (45.0, 9.0)],
        [(1.0, 1.0)],
        [],
    ],
    ids=len,
)
def test_nearest_neighbors(spark, positions):
    expected = []
    for key, position in enumerate(positions):
        neighbors = sorted(
            (_haversine(position, other_position), other_key)
            for other_key, other_position in enumerate(positions)
            if other_key != key
        )
        expected += [(key, other_key) for _, other_key in neighbors[:5]]
    points_df = table(
        spark,
        "k int, lat double, lon double",
        [(key, *position) for key, position in enumerate(positions)],
    )
    assert collect_sorted_tuples(nearest_neighbors(points_df, "k", 5)) == sorted(
        expected
    )


def test_key_table_keeps_lowest_existing_key_and_assigns_new_keys_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    new_names = [f"n{i:03d}" for i in range(300)]
    rows = [
        ("n100a", 9),
        ("n100a", 4),
        ("n100a", None),
        ("zeta", 2),
        (None, 20),
        *((name, None) for name in new_names * 2),
    ]
    expected = [
        ("n100a", 4, False),
        ("zeta", 2, False),
        *((name, sk, True) for sk, name in enumerate(new_names, 21)),
    ]
    assert collect_sorted_tuples(
        build_key_table(table(spark, "id string, sk bigint", rows), "id", "sk")
    ) == sorted(expected)
