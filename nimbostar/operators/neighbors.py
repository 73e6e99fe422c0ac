"""Exact k-nearest neighbors on the globe, without a cross join.

1. Points are grouped by position, since only the lowest ids at a position can be selected as neighbors.
2. Positions are sorted along a Z-order curve. Adjacent positions on the curve determine a search radius
   that is guaranteed to contain enough neighbors and is small where points are dense.
3. Each position searches the grid level whose cells just fit that radius: at most eight cells, by equi-join.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    floor,
    get,
    inline,
    lit,
    log2,
    row_number,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
)

from nimbostar.functions.geo import great_circle_km, unit_vector
from nimbostar.operators.lookup import join_aggregate
from nimbostar.sources.scratch import materialize

_POSITION_COLUMNS = ["lat", "lon"]
_AXES = ("x", "y", "z")
_CELL_COLUMNS = ["level", *(f"cell_{axis}" for axis in _AXES)]
_BITS_PER_WORD = 20
_UNIT_SPHERE_DIAMETER = 2.0
_ROUNDING_MARGIN = 1e-12


def nearest_neighbors(points: DataFrame, key: str, k: int) -> DataFrame:
    """Return (``key``, ``neighbor``) rows for each point's ``k`` nearest neighbors, or all if there are fewer.

    ``points`` must have a unique ``key``, plus ``lat`` and ``lon``. Neighbors are ranked by great-circle
    distance, with ties broken by the lower key.
    """
    # Each point matches itself, so search for one extra neighbor and drop the self-match at the end.
    limit = k + 1
    positions = materialize(
        _with_search_radius(_group_by_position(points, key, limit), k), "positions"
    )
    nearest = (
        _limit_per_position(
            _find_candidates(positions), ["distance", "neighbor"], limit
        )
        .groupBy(*_POSITION_COLUMNS)
        .agg(
            sort_array(collect_list(struct("distance", "neighbor")))["neighbor"].alias(
                "nearest"
            )
        )
    )
    neighbors = F.slice(array_remove("nearest", col(key)), 1, k)
    return join_aggregate(points, nearest, _POSITION_COLUMNS).select(
        key, explode(neighbors).alias("neighbor")
    )


def _limit_per_position(df: DataFrame, order_cols: list[str], limit: int) -> DataFrame:
    """Keep the first ``limit`` rows per position. Spark applies this rank limit in each task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(*_POSITION_COLUMNS).orderBy(*order_cols)
    )
    return df.withColumn("_rank", rank).filter(col("_rank") <= limit).drop("_rank")


def _group_by_position(points: DataFrame, key: str, limit: int) -> DataFrame:
    lowest_keys = _limit_per_position(
        points.select(key, *_POSITION_COLUMNS), [key], limit
    )
    return (
        lowest_keys.groupBy(*_POSITION_COLUMNS)
        .agg(collect_list(key).alias("members"))
        .withColumns(unit_vector(*_POSITION_COLUMNS))
    )


def _z_order(word_index: int) -> Column:
    """Interleave the bits of each coordinate's 20-bit word at ``word_index`` (1-based)."""

    def spread_bits(axis: str) -> Column:
        bits = floor((col(axis) + 2) / 4 * 2.0 ** (_BITS_PER_WORD * word_index)) % (
            1 << _BITS_PER_WORD
        )
        # Parsing binary digits as octal inserts two zero bits between adjacent bits.
        return conv(F.bin(bits), 8, 10).cast("bigint")

    return spread_bits("x") * 4 + spread_bits("y") * 2 + spread_bits("z")


def _chord_distance(other: Column) -> Column:
    return sqrt(sum(F.pow(other[axis] - col(axis), 2) for axis in _AXES))


def _with_search_radius(positions: DataFrame, k: int) -> DataFrame:
    """Add a search radius (a chord length) that covers ``k`` other positions, and the grid level that fits it."""
    z_order_cols = ["_coarse", "_fine"]
    z_order_window = (
        Window.partitionBy("_section").orderBy(*z_order_cols).rowsBetween(-k, k)
    )
    distances = array_sort(transform("_beside", _chord_distance))
    return (
        positions.withColumns({"_coarse": _z_order(1), "_fine": _z_order(2)})
        .repartitionByRange(*z_order_cols)
        .withColumn("_section", spark_partition_id())
        .withColumn("_beside", collect_list(struct(*_AXES)).over(z_order_window))
        .withColumn(
            "radius",
            coalesce(get(distances, k), lit(_UNIT_SPHERE_DIAMETER)) + _ROUNDING_MARGIN,
        )
        .select(
            *positions.columns,
            "radius",
            floor(-log2(col("radius") * 2)).cast("int").alias("level"),
        )
    )


def _cell_index(coordinate: Column) -> Column:
    return floor(coordinate * F.pow(lit(2.0), "level"))


def _find_candidates(positions: DataFrame) -> DataFrame:
    """Return the candidate neighbors within each position's search radius, with their distances."""
    # Safe to collect: the rounding margin and the sphere's diameter allow only about forty levels.
    levels = [level for level, in positions.select("level").distinct().collect()]
    grid_index = positions.select(
        struct(*_POSITION_COLUMNS, *_AXES, "members").alias("other"),
        explode(lit(levels).cast("array<int>")).alias("level"),
    ).withColumns({f"cell_{axis}": _cell_index(col(f"other.{axis}")) for axis in _AXES})

    extents = [
        [
            _cell_index(col(axis) + sign * col("radius")).alias(f"cell_{axis}")
            for sign in (-1, 1)
        ]
        for axis in _AXES
    ]
    corners = array_distinct(array(*(struct(*corner) for corner in product(*extents))))
    search_cells = positions.select(
        *_POSITION_COLUMNS, *_AXES, "radius", "level", inline(corners)
    )
    return (
        search_cells.join(grid_index, _CELL_COLUMNS)
        .filter(_chord_distance(col("other")) <= col("radius"))
        .select(
            *_POSITION_COLUMNS,
            great_circle_km("lat", "lon", "other.lat", "other.lon").alias("distance"),
            explode("other.members").alias("neighbor"),
        )
    )
