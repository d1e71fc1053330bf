"""Tessellate shapes on the H3 hexagonal grid."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.functions import grid, hexagons, pieces, shapes
from curbgrid.functions.scalars import clamp
from curbgrid.operators.outlines import common_outline
from curbgrid.operators.overlay import INTERSECTION_AREA, TessellatedLayer
from curbgrid.runtime import repartition_by_keys

# Covered or uncovered fractions of a hexagon below this tolerance are treated as rounding error.
NEGLIGIBLE_SHARE = 1e-10


def hexagon_cover(
    layer: DataFrame, resolution: int = hexagons.DEFAULT_RESOLUTION
) -> DataFrame:
    """Return ``hexagon, is_core, area, chip`` for each overlapping shape and hexagon.

    ``layer`` has a well-formed ``shape``; its other columns must form a unique key. ``chip`` is the
    intersection geometry, or null for a core hexagon. Candidate hexagons are built as a second layer
    and overlaid on the input. Like the shapes' edges, their edges are straight in longitude and
    latitude, which at resolution 9 is within a millimetre of the great circles.
    """
    keys = [name for name in layer.columns if name != "shape"]
    # Use square cells about as wide as a hexagon.
    level = math.floor(math.log2(360 / hexagons.max_centre_spacing(resolution)))
    tessellated = TessellatedLayer.build(layer, level)
    in_bounds = tessellated.table.rows.where(grid.is_in_world("x", "y", "level"))
    pairs = TessellatedLayer.build(
        _find_candidate_hexagons(in_bounds, resolution), level
    ).overlay(tessellated)
    return (
        repartition_by_keys(pairs, "hexagon", *keys)
        .groupBy(*keys, "hexagon", "full_area")
        .agg(
            F.expr(f"sum({INTERSECTION_AREA}) AS area"),
            F.expr("collect_list(struct(piece, other_piece)) AS pairs"),
        )
        .where(f"area > full_area * {NEGLIGIBLE_SHARE}D")
        .withColumn(
            "is_core", F.expr(f"area >= full_area * (1D - {NEGLIGIBLE_SHARE}D)")
        )
        .withColumn("chip", common_outline("IF(is_core, NULL, pairs)"))
        .select(*keys, "hexagon", "is_core", "area", "chip")
    )


def _find_candidate_hexagons(tessellated: DataFrame, resolution: int) -> DataFrame:
    """Return ``hexagon, full_area, shape`` for all hexagons that may intersect a tessellated layer.

    Points are sampled over the bounding box of each cell's pieces, buffered by one hexagon. Sampling
    is dense enough that even the smallest hexagon at this resolution contains a point.
    """
    spacing = hexagons.max_centre_spacing(resolution)
    step = spacing / 2.5
    margin = f"least({spacing}D / cos(radians(least(abs(row * {step}D) + {spacing}D, 90D))), 180D)"

    def sample_range(low: str, high: str) -> str:
        return f"explode(sequence(floor(({low}) / {step}D), ceil(({high}) / {step}D)))"

    longitude = f"pmod(column * {step}D + 180D, 360D) - 180D"
    latitude = clamp(f"row * {step}D", "-90D", "90D")
    west, east = (
        ", ".join(
            pieces.edge_x_at("piece", side, y) for y in ("piece.bottom", "piece.top")
        )
        for side in ("west", "east")
    )
    sample_rows = (
        tessellated.groupBy("level", "x", "y")
        .agg(
            F.expr(f"min(least({west})) AS west"),
            F.expr(f"max(greatest({east})) AS east"),
            F.min("piece.bottom").alias("south"),
            F.max("piece.top").alias("north"),
        )
        .selectExpr(
            "west",
            "east",
            f"{sample_range(f'south - {spacing}D', f'north + {spacing}D')} AS row",
        )
    )
    candidates = (
        repartition_by_keys(sample_rows, "row")
        .selectExpr(
            "row", f"{sample_range(f'west - {margin}', f'east + {margin}')} AS column"
        )
        .distinct()
        .select(
            hexagons.point_to_hexagon(longitude, latitude, resolution).alias("place")
        )
        .selectExpr("place.id AS hexagon", "place")
    )
    return (
        repartition_by_keys(candidates, "hexagon")
        .groupBy("hexagon")
        .agg(F.min("place").alias("place"))
        .select("hexagon", hexagons.outline("place", resolution).alias("shape"))
        .selectExpr(
            "hexagon", f"{shapes.ring_area('shape[0][0]')} AS full_area", "shape"
        )
    )
