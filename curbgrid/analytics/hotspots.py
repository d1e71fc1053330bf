"""Grid-based and density-based trip hotspot detection, independent of zone boundaries."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbgrid.functions import grid, hexagons
from curbgrid.functions.scalars import is_valid_point
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.operators.components import connected_components
from curbgrid.operators.density import density_clusters
from curbgrid.operators.lookup import Lookup
from curbgrid.runtime import checkpoint, checkpoint_with_metrics
from curbgrid.sources.tables import TRIPS
from curbgrid.trips import DROPOFF, PICKUP, count_trip_ends, trip_ends

PYRAMID_LEVELS = (12, 14, 16, 18)
PYRAMID_RESOLUTIONS = (7, 8, 9)
REGION_LEVEL = 18
# A hotspot cell has at least this multiple of the mean pickup count of non-empty cells.
HOTSPOT_THRESHOLD_FACTOR = 2
CLUSTER_RADIUS_METRES = 50.0
# A core point has at least this many dropoffs in its radius, and at least 1 / CORE_THRESHOLD_DIVISOR of the total.
MIN_CORE_DROPOFFS = 5
CORE_THRESHOLD_DIVISOR = 5000


def _with_cell(
    points: DataFrame, longitude: str, latitude: str, level: int
) -> DataFrame:
    return points.withColumns(
        {
            "x": F.expr(grid.cell_x(longitude, level)),
            "y": F.expr(grid.cell_y(latitude, level)),
        }
    )


def _explode_offsets(offsets: Sequence[tuple[int, int]]) -> str:
    return f"inline(array({', '.join(f'struct({dx} AS dx, {dy} AS dy)' for dx, dy in offsets)}))"


def build_heatmap_pyramid(
    trips: DataFrame, levels: Sequence[int] = PYRAMID_LEVELS
) -> DataFrame:
    """Count pickups and dropoffs per cell and level, rolling up coarser levels from the finest."""
    finest_level = max(levels)
    endpoints = trip_ends(trips).where(is_valid_point("longitude", "latitude"))
    return (
        count_trip_ends(
            _with_cell(endpoints, "longitude", "latitude", finest_level), "x", "y"
        )
        .withColumn("level", F.explode(F.array(*map(F.lit, levels))))
        .groupBy(
            "level",
            F.expr(f"shiftright(x, {finest_level} - level)").alias("x"),
            F.expr(f"shiftright(y, {finest_level} - level)").alias("y"),
        )
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )


def build_hexagon_pyramid(
    trips: DataFrame, resolutions: Sequence[int] = PYRAMID_RESOLUTIONS
) -> DataFrame:
    """Count pickups and dropoffs per ``h3`` cell, rolling up coarser cells from their descendants."""
    endpoints = trip_ends(trips).where(is_valid_point("longitude", "latitude"))
    finest_h3 = hexagons.point_to_hexagon("longitude", "latitude", max(resolutions))[
        "id"
    ]
    return (
        count_trip_ends(endpoints.withColumn("h3", finest_h3), "h3")
        .withColumn("resolution", F.explode(F.array(*map(F.lit, resolutions))))
        .groupBy("resolution", hexagons.parent("h3", "resolution").alias("h3"))
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )


def compute_hotspot_scores(
    trips: DataFrame, zones: ZoneMap, level: int = grid.DEFAULT_LEVEL
) -> DataFrame:
    """Compute the Getis-Ord statistic for every cell in the bounding box of pickups that match a zone.

    ``z_score`` is the number of standard deviations by which pickups in the cell's 3x3 neighbourhood
    exceed the count expected under a uniform distribution.
    """
    cell_counts, metrics = checkpoint_with_metrics(
        _with_cell(zones.zoned(trips, PICKUP), *PICKUP.point, level)
        .groupBy("x", "y")
        .count(),
        west="coalesce(min(x), 1)",
        east="coalesce(max(x), 0)",
        south="coalesce(min(y), 0)",
        north="coalesce(max(y), 0)",
        total="coalesce(sum(count), 0)",
        squares="coalesce(sum(cast(count AS DECIMAL(18, 0)) * count), 0)",
    )
    west, east, south, north = (
        metrics[side] for side in ("west", "east", "south", "north")
    )
    num_rows = north - south + 1
    num_cells = (east - west + 1) * num_rows
    mean = metrics["total"] / max(num_cells, 1)
    stddev = math.sqrt(
        num_cells * int(metrics["squares"]) - metrics["total"] ** 2
    ) / max(num_cells, 1)

    dense_grid = trips.sparkSession.range(num_cells).selectExpr(
        f"{west} + id DIV {num_rows} AS x",
        f"{south} + id % {num_rows} AS y",
        "0L AS own",
        "0L AS count",
    )
    contributions = (
        cell_counts.selectExpr(
            "*", _explode_offsets(list(product((-1, 0, 1), repeat=2)))
        )
        .selectExpr(
            "x + dx AS x", "y + dy AS y", "IF(dx = 0 AND dy = 0, count, 0L)", "count"
        )
        .where(f"x BETWEEN {west} AND {east} AND y BETWEEN {south} AND {north}")
    )
    block_size = f"""((least(x + 1, {east}) - greatest(x - 1, {west}) + 1)
               * (least(y + 1, {north}) - greatest(y - 1, {south}) + 1))"""
    block_stddev = f"{stddev!r}D * sqrt({block_size} * ({num_cells} - {block_size}) / {max(num_cells - 1, 1)})"
    return (
        dense_grid.union(contributions)
        .groupBy("x", "y")
        .agg(F.sum("own").alias("pickups"), F.sum("count").alias("block_pickups"))
        .withColumn(
            "z_score",
            F.expr(
                f"try_divide(block_pickups - {mean!r}D * {block_size}, {block_stddev})"
            ),
        )
    )


def find_hotspot_regions(trips: DataFrame, level: int = REGION_LEVEL) -> DataFrame:
    """Label each hotspot cell with its region, a connected component of cells sharing an edge or corner.

    A region is identified by its cell with the lowest ``x``, then ``y``.
    """
    cell_counts, metrics = checkpoint_with_metrics(
        _with_cell(trips.where(PICKUP.is_valid), *PICKUP.point, level)
        .groupBy("x", "y")
        .count(),
        cells="greatest(count(*), 1)",
        pickups="coalesce(sum(count), 0)",
    )
    min_pickups = -(-HOTSPOT_THRESHOLD_FACTOR * metrics["pickups"] // metrics["cells"])
    hot_cells = cell_counts.where(f"count >= {min_pickups}").selectExpr(
        "x", "y", "count AS pickups", f"{grid.cell_id('x', 'y', level)} AS node"
    )
    forward_offsets = hot_cells.selectExpr(
        "*", _explode_offsets([(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)])
    )
    edges = forward_offsets.selectExpr(
        "node AS start", "x + dx AS x", "y + dy AS y"
    ).join(hot_cells, ["x", "y"])
    labelled_cells = checkpoint(
        hot_cells.join(connected_components(edges.select("start", "node")), "node")
    )
    regions = labelled_cells.groupBy("component").agg(
        F.min_by("x", "node").alias("region_x"),
        F.min_by("y", "node").alias("region_y"),
        F.count("*").alias("region_cells"),
        F.sum("pickups").alias("region_pickups"),
    )
    return (
        Lookup.of(regions).join(labelled_cells, ["component"]).drop("node", "component")
    )


def cluster_dropoffs(
    trips: DataFrame, radius_metres: float = CLUSTER_RADIUS_METRES
) -> DataFrame:
    """Label each distinct dropoff location with its ``role`` and its ``cluster``, numbered from 1.

    Core points of different clusters are farther apart than the radius, so a dropoff contributes to
    at most five clusters. This bounds the cluster count at ``5 * CORE_THRESHOLD_DIVISOR``, small enough
    to assign ids in a single task.
    """
    locations, metrics = checkpoint_with_metrics(
        trips.where(DROPOFF.is_valid)
        .groupBy(*DROPOFF.point)
        .count()
        .toDF("longitude", "latitude", "weight"),
        dropoffs="coalesce(sum(weight), 0)",
    )
    min_dropoffs = max(
        MIN_CORE_DROPOFFS, math.ceil(metrics["dropoffs"] / CORE_THRESHOLD_DIVISOR)
    )
    labelled_locations = checkpoint(
        density_clusters(locations, radius_metres, min_dropoffs)
    )
    cluster_ids = (
        labelled_locations.where("cluster = struct(longitude, latitude)")
        .select("cluster")
        .withColumn("number", F.row_number().over(Window.orderBy("cluster")))
    )
    return (
        Lookup.of(cluster_ids)
        .join(labelled_locations, ["cluster"], how="left")
        .selectExpr(
            "longitude",
            "latitude",
            "weight AS dropoffs",
            "role",
            "bigint(number) AS cluster",
        )
    )


def trip_heatmap_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and dropoffs per grid cell at four zoom levels, for heatmaps."""
    return build_heatmap_pyramid(TRIPS.read(spark, data_dir))


def trip_hex_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and dropoffs per H3 cell at resolutions 7 to 9, for comparison with other H3 data."""
    return build_hexagon_pyramid(TRIPS.read(spark, data_dir))


def pickup_hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each grid cell as a statistical hot or cold spot for pickups."""
    return compute_hotspot_scores(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent hotspot cells into regions based on demand rather than zone boundaries."""
    return find_hotspot_regions(TRIPS.read(spark, data_dir))


def dropoff_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dropoffs by density to separate popular destinations from noise."""
    return cluster_dropoffs(TRIPS.read(spark, data_dir))
