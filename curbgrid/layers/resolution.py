"""Choose a grid level for a polygon layer.

A grid that is too coarse leaves many trapezoids to test per cell; one that is too fine inflates the
index. When in doubt, prefer the coarser level.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.functions import grid, pieces, shapes
from curbgrid.layers.parcels import build_parcel_layer
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.operators.lookup import Lookup
from curbgrid.operators.tessellation import cover
from curbgrid.sources.tables import PARCELS, TRIPS
from curbgrid.trips import PICKUP

SAMPLE_FRACTION = 0.75
SAMPLE_ROWS = 150
# The recommended level is the coarsest at which the median shape spans this many cells.
TARGET_CELLS = 16
METRIC_LEVELS = range(10, 23)
COST_LEVELS = range(13, 18)
_SEED = 2024


def _deterministic_random(layer: DataFrame) -> str:
    """Hash each shape's key to a pseudorandom number from 0 to 1, independent of row order."""
    return f"(xxhash64({layer.columns[0]}, {_SEED}) / pow(2D, 64D) + 0.5D)"


def _explode_levels(levels: Sequence[int]) -> str:
    return f"explode(array({', '.join(str(grid.validate_level(level)) for level in levels)}))"


def level_metrics(
    layer: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    levels: Sequence[int] = METRIC_LEVELS,
) -> DataFrame:
    """Estimate the quartiles and mean of cells per shape at each level from a random sample."""
    sample = layer.orderBy(
        F.expr(_deterministic_random(layer)), layer.columns[0]
    ).limit(sample_rows)
    area_stats = sample.selectExpr(f"{shapes.area('shape')} AS area").selectExpr(
        "count(*) AS sampled",
        "percentile(area, array(0.25D, 0.5D, 0.75D)) AS quartiles",
        "avg(area) AS mean",
    )
    return area_stats.selectExpr("*", f"{_explode_levels(levels)} AS level").selectExpr(
        "level",
        f"{grid.cell_area('level')} AS cell_area",
        "sampled",
        "quartiles[0] / cell_area AS cells_p25",
        "quartiles[1] / cell_area AS cells_median",
        "quartiles[2] / cell_area AS cells_p75",
        "mean / cell_area AS cells_mean",
    )


def recommend_level(
    layer: DataFrame, sample_fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Return one row with the ``shapes`` and ``sampled`` counts and the ``level`` for the median shape.

    A shape's level decreases as its area increases, so the median is taken over at most 30 distinct
    levels instead of over all areas. The result is clamped to the 35th to 65th percentile of all
    shapes to guard against an unrepresentative sample, such as one from a very small layer.
    """
    unclamped_level = (
        f"ceil(log2({TARGET_CELLS * grid.WORLD_AREA}D / greatest(area, 1e-300D)) / 2D)"
    )
    shape_levels = layer.selectExpr(
        f"{_deterministic_random(layer)} AS draw", f"{shapes.area('shape')} AS area"
    ).selectExpr(
        f"greatest(least({unclamped_level}, {grid.MAX_LEVEL}), 0) AS level",
        f"IF(draw < {sample_fraction}D, level, NULL) AS sampled_level",
    )
    return shape_levels.selectExpr(
        "count(*) AS shapes",
        "count(sampled_level) AS sampled",
        """int(least(greatest(
            percentile_disc(0.5) WITHIN GROUP (ORDER BY sampled_level),
            percentile_disc(0.35) WITHIN GROUP (ORDER BY level)),
            percentile_disc(0.65) WITHIN GROUP (ORDER BY level))) AS level""",
    )


def estimate_join_cost(
    points: DataFrame,
    x: str,
    y: str,
    layer: DataFrame,
    levels: Sequence[int] = COST_LEVELS,
) -> DataFrame:
    """Compare the layer's index size with the number of exact point-in-polygon tests at each level.

    All levels are tessellated in one job and the points are scanned once. The lookup table has one
    row per chip, used to count the points in its cell, and one per trapezoid of a border chip, used
    to count the points inside that trapezoid.
    """
    chips = cover(layer.selectExpr("*", f"{_explode_levels(levels)} AS level"), "level")
    chip_lookup = Lookup.of(
        chips.selectExpr(
            "level",
            "cell",
            "is_core",
            "explode(IF(is_core, array(NULL), array_append(pieces, NULL))) AS piece",
        )
    )
    point_cells = ", ".join(grid.point_cell(x, y, level) for level in levels)
    indexed_points = points.selectExpr(x, y, f"explode(array({point_cells})) AS cell")
    matches = chip_lookup.join(
        indexed_points, ["cell"], f"piece IS NULL OR {pieces.contains('piece', x, y)}"
    )
    common_columns = ["level", "is_core", "piece IS NULL AS is_chip"]
    level_placeholders = layer.sparkSession.sql(
        f"SELECT {_explode_levels(levels)}, NULL, NULL, NULL"
    )
    return (
        chip_lookup.rows.selectExpr(*common_columns, "false AS is_point")
        .union(matches.selectExpr(*common_columns, "true"))
        .union(level_placeholders)
        .groupBy("level")
        .agg(
            F.expr("count_if(NOT is_point AND is_core) AS core_chips"),
            F.expr(
                "count_if(NOT is_point AND NOT is_core AND is_chip) AS border_chips"
            ),
            F.expr("count_if(is_point AND is_core) AS core_matches"),
            F.expr("count_if(is_point AND NOT is_core AND is_chip) AS border_tests"),
            F.expr("count_if(is_point AND NOT is_chip) AS border_matches"),
        )
    )


def resolution_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of grid cells per zone at each level from a sample of 150 zones."""
    return level_metrics(ZoneMap.read(spark, data_dir).layer())


def optimal_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend grid levels for the zone and parcel layers, using a 75% sample of each."""
    zone_recommendation = recommend_level(ZoneMap.read(spark, data_dir).layer())
    parcel_recommendation = recommend_level(
        build_parcel_layer(PARCELS.read(spark, data_dir))
    )
    return zone_recommendation.selectExpr(
        "'taxi_zones' AS layer", "shapes", "level"
    ).union(
        parcel_recommendation.selectExpr("'land_parcels' AS layer", "shapes", "level")
    )


def resolution_join_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each grid level's join cost on actual pickups: chips stored versus exact tests run."""
    zones = ZoneMap.read(spark, data_dir)
    return estimate_join_cost(TRIPS.read(spark, data_dir), *PICKUP.point, zones.layer())
