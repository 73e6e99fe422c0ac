"""Location quality checks on the feed, covering issues that a dimension keyed by display name hides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, shiftright, struct

from nimbostar.functions import with_pushdown_barrier
from nimbostar.functions.cells import guarded_decimal
from nimbostar.functions.geo import great_circle_km, is_valid_coordinate
from nimbostar.functions.naming import recency
from nimbostar.operators.components import connected_components
from nimbostar.operators.lookup import join_aggregate, lookup_optional
from nimbostar.operators.stretches import find_consecutive_runs
from nimbostar.plans.raw import normalize_feed
from nimbostar.sources.scratch import materialize

HISTORY_ATTRIBUTES = ("region", "country", "tz_id")

# Rows for each location and run are scanned in chunks of 2 ** 20 row IDs.
_ROW_ID_BITS_PER_CHUNK = 20


def find_misresolved_locations(feed: DataFrame, limit_km: float = 100.0) -> DataFrame:
    """Return feed rows more than ``limit_km`` from the most frequent position for their location name."""
    position = struct(
        guarded_decimal("lat").alias("lat"), guarded_decimal("lon").alias("lon")
    )
    geolocated_rows = (
        normalize_feed(feed)
        .withColumn("position", with_pushdown_barrier(position))
        .select("row_id", "location_name", "country", "position.*")
        .filter(isnotnull("location_name") & is_valid_coordinate("lat", "lon"))
    )
    modal_positions = (
        geolocated_rows.groupBy("location_name", "lat", "lon")
        .count()
        .groupBy("location_name")
        .agg(F.min(struct(-col("count"), "lat", "lon")).alias("usual"))
        .select(
            "location_name",
            col("usual.lat").alias("usual_lat"),
            col("usual.lon").alias("usual_lon"),
        )
    )
    # Materialize the positions so Spark can broadcast them if they are small enough, avoiding a shuffle of the feed.
    return (
        geolocated_rows.join(
            materialize(modal_positions, "usual-positions"), "location_name"
        )
        .withColumn(
            "distance_km", great_circle_km("lat", "lon", "usual_lat", "usual_lon")
        )
        .filter(col("distance_km") > limit_km)
        .select(*geolocated_rows.columns, "usual_lat", "usual_lon", "distance_km")
    )


def build_change_history(feed: DataFrame) -> DataFrame:
    """Build the version history of each location's attributes, which the dimension overwrites in place."""
    location_rows = (
        normalize_feed(feed)
        .withColumn("recency", with_pushdown_barrier(recency("execution_id", "row_id")))
        .select(
            col("location_name").alias("location_id"), *HISTORY_ATTRIBUTES, "recency.*"
        )
        .dropna()
    )
    versions = find_consecutive_runs(
        location_rows,
        keys=["location_id"],
        order=["run_day", "run_number", "arrival"],
        values=HISTORY_ATTRIBUTES,
        chunk=struct(
            "run_day",
            "run_number",
            shiftright("arrival", _ROW_ID_BITS_PER_CHUNK).alias("ids"),
        ),
    )
    return versions.select(
        "location_id",
        col("stretch_no").cast("int").alias("version_no"),
        *HISTORY_ATTRIBUTES,
        col("first.run_day").alias("from_day"),
        col("following.run_day").alias("until_day"),
        col("first.arrival").alias("first_row_id"),
        col("length").alias("feed_rows"),
    )


def find_alias_groups(feed: DataFrame) -> DataFrame:
    """Group location names connected by shared codes or positions, labeling each group with its minimum name."""
    match_keys = ["location_code", "lat", "lon"]
    location_variants = materialize(
        normalize_feed(feed)
        .select("location_name", *match_keys)
        .distinct()
        .filter(isnotnull("location_name"))
        .withColumns({"lat": guarded_decimal("lat"), "lon": guarded_decimal("lon")}),
        "sightings",
    )
    by_code = location_variants.select("location_name", "location_code").dropna()
    by_position = location_variants.select("location_name", "lat", "lon").dropna()
    keyed_names = by_code.unionByName(by_position, allowMissingColumns=True)
    # Linking each name to the minimum name for its key gives the same connected components as linking all pairs.
    min_names = keyed_names.groupBy(*match_keys).agg(
        F.min("location_name").alias("lowest")
    )
    roots = connected_components(
        join_aggregate(keyed_names, min_names, match_keys), "location_name", "lowest"
    )

    nodes = lookup_optional(
        location_variants.select(col("location_name").alias("node")).distinct(),
        roots,
        "node",
        "root",
    )
    members = nodes.select(
        col("node").alias("location_name"), coalesce("root", "node").alias("group_name")
    )
    group_sizes = roots.groupBy(col("root").alias("group_name")).agg(
        (count("*") + 1).alias("group_size")
    )
    return join_aggregate(members, group_sizes, ["group_name"], "left").fillna(
        1, ["group_size"]
    )
