"""Distance joins: within a radius, to the nearest site, and to the nearest outline."""

import math
from collections.abc import Mapping
from itertools import pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.functions import grid, shapes, sphere
from curbgrid.functions.scalars import clamp
from curbgrid.operators.lookup import Lookup
from curbgrid.operators.segments import ENDPOINT_COLUMNS, walk_grid
from curbgrid.runtime import checkpoint, repartition_by_keys

# Side lengths in metres of the nested cubes used to prune nearest-site candidates. Eight cubes of the
# largest size cover the globe.
NEAREST_CUBE_SIDES = (2.0**23, 2.0**17, 2.0**12, 2.0**9)
# Site distances that agree to this many metres count as ties.
TOLERANCE_METRES = 1e-7
# Outline distances that agree to this many degrees count as ties.
TOLERANCE_DEGREES = 1e-12


def bucket_sql(sizes: Mapping[str, float]) -> str:
    """Return SQL for a row's bucket key, given a mapping of coordinate expressions to bucket sizes."""
    return f"xxhash64({', '.join(f'floor({expr} / {size!r}D)' for expr, size in sizes.items())})"


def with_buckets(df: DataFrame, ranges: Mapping[tuple[str, str], float]) -> DataFrame:
    """Explode each row into one row per ``_bucket`` that its (low, high) coordinate ranges overlap."""
    index_cols = [f"_step_{i}" for i in range(len(ranges))]
    for index_col, ((low, high), size) in zip(index_cols, ranges.items(), strict=True):
        index_range = (
            f"sequence(floor(({low}) / {size!r}D), floor(({high}) / {size!r}D))"
        )
        df = df.selectExpr("*", f"explode({index_range}) AS {index_col}")
    return df.withColumn("_bucket", F.xxhash64(*index_cols)).drop(*index_cols)


def bucket_coordinates(vector: str, size: float) -> dict[str, float]:
    """Map each coordinate of a vector to the bucket ``size``, for ``bucket_sql``."""
    return {f"{vector}.{axis}": size for axis in sphere.AXES}


def bucket_ranges(
    vector: str, radius: str, size: float
) -> dict[tuple[str, str], float]:
    """Return the coordinate ranges within a SQL ``radius`` of a vector, for ``with_buckets``."""
    return {
        (f"{vector}.{i} - ({radius})", f"{vector}.{i} + ({radius})"): size
        for i in sphere.AXES
    }


def join_within(
    points: DataFrame,
    x: str,
    y: str,
    places: DataFrame,
    radius_m: float,
    how: str = "inner",
) -> DataFrame:
    """Join each point to the places within a great-circle distance of ``radius_m`` metres.

    ``places`` has ``longitude`` and ``latitude``; its other columns are added to the points. All
    coordinates must be valid.
    """
    max_chord = sphere.metres_to_chord(radius_m)
    size = max(max_chord, 1.0)
    vectors_df = places.withColumn(
        "_place", F.expr(sphere.to_vector("longitude", "latitude"))
    )
    lookup = Lookup.of(
        with_buckets(
            vectors_df.drop("longitude", "latitude"),
            bucket_ranges("_place", f"{max_chord!r}D", size),
        )
    )
    probe_df = points.withColumn("_point", F.expr(sphere.to_vector(x, y))).withColumn(
        "_bucket", F.expr(bucket_sql(bucket_coordinates("_point", size)))
    )
    within_radius = f"{sphere.chord_distance('_point', '_place')} <= {max_chord!r}D"
    return lookup.join(probe_df, ["_bucket"], within_radius, how).drop(
        "_point", "_place", "_bucket"
    )


def with_nearest_site(
    points: DataFrame, x: str, y: str, sites: DataFrame, key: str
) -> DataFrame:
    """Add the nearest site's ``key`` and ``distance_m`` to each point, with no distance limit.

    ``sites`` has ``key``, ``longitude`` and ``latitude``; all coordinates must be valid. Ties are
    broken by the lowest key. Both columns are null if there are no sites.

    A site is pruned from a cube if another site is closer to every point in that cube. Pruning runs
    from coarse to fine cubes, and only for cubes that contain points. Each point is then compared
    with the one or two candidates left for its cube, without shuffling the points.
    """
    finest_side = NEAREST_CUBE_SIDES[-1]
    vectors_df = points.withColumn("_point", F.expr(sphere.to_vector(x, y)))
    occupied_cubes = checkpoint(
        vectors_df.selectExpr(
            f"{sphere.cube_centre('_point', finest_side)} AS centre"
        ).distinct()
    )
    octants = ", ".join(
        sphere.cube_id(*signs) for signs in product(("-1L", "0L"), repeat=3)
    )
    candidates = (
        sites.groupBy("longitude", "latitude")
        .agg(F.min(key).alias("key"))
        .selectExpr(
            "struct(key, longitude, latitude) AS place",
            f"{sphere.to_vector('longitude', 'latitude')} AS site",
            f"explode(array({octants})) AS _cube",
        )
    )
    for parent_side, side in pairwise(NEAREST_CUBE_SIDES):
        cubes = (
            occupied_cubes.selectExpr(f"{sphere.cube_centre('centre', side)} AS centre")
            .distinct()
            .withColumn("_cube", F.expr(sphere.cube("centre", parent_side)))
        )
        candidates = _prune_candidate_sites(
            Lookup.of(candidates).join(cubes, ["_cube"]), side
        )
    candidates_by_cube = Lookup.of(
        candidates.groupBy("_cube").agg(
            F.expr("collect_list(struct(place, site.*)) AS _sites")
        )
    )
    nearest = f"""array_min(transform(_sites, s -> struct(
        rint({sphere.chord_distance("_point", "s")} / {TOLERANCE_METRES}D) AS steps, s.place AS place)))"""
    distance = sphere.haversine_distance(
        x, y, "_nearest.longitude", "_nearest.latitude"
    )
    probe_df = vectors_df.withColumn(
        "_cube", F.expr(sphere.cube("_point", finest_side))
    )
    return (
        candidates_by_cube.join(probe_df, ["_cube"], how="left")
        .withColumn(
            "_nearest",
            F.expr(f"IF(size(_sites) = 1, _sites[0].place, {nearest}.place)"),
        )
        .selectExpr(
            *points.columns,
            f"_nearest.key AS {key}",
            f"IF(_nearest IS NULL, NULL, {distance}) AS distance_m",
        )
    )


def _prune_candidate_sites(pairs: DataFrame, side: float) -> DataFrame:
    """Drop sites that are farther from every point in a cube than the site nearest to its ``centre``.

    The difference of two squared distances is linear in the point, so checking one corner is enough.
    """
    l1_distance = " + ".join(
        f"abs(site.{axis} - best.site.{axis})" for axis in sphere.AXES
    )
    margin = (
        f"{side!r}D * ({l1_distance}) + {4 * TOLERANCE_METRES!r}D * (away + {side!r}D)"
    )
    return (
        pairs.selectExpr(
            "place",
            "site",
            f"{sphere.cube('centre', side)} AS _cube",
            f"{sphere.chord_distance('centre', 'site')} AS away",
        )
        .selectExpr("*", "min(struct(away, site)) OVER (PARTITION BY _cube) AS best")
        .where(f"away * away - best.away * best.away <= {margin}")
        .select("place", "site", "_cube")
    )


def with_nearest_outline(
    points: DataFrame, x: str, y: str, layer: DataFrame, key: str, radius_deg: float
) -> DataFrame:
    """Add the ``key`` of the shape with the nearest outline and the planar ``distance`` to that outline.

    Both are null if no outline is within ``radius_deg`` degrees. Ties are broken by the lowest key.
    ``layer`` has ``key`` and a well-formed ``shape``. Distances are computed once per distinct location,
    and only to edges that pass through the surrounding cells.
    """
    level = min(
        max(math.floor(math.log2(360 / radius_deg)), grid.MIN_LEVEL), grid.MAX_LEVEL
    )
    segments = layer.selectExpr(
        key, f"{level} AS level", f"inline({shapes.edges('shape')})"
    )
    edges = Lookup.of(
        walk_grid(segments).selectExpr(key, *ENDPOINT_COLUMNS, "x AS _x", "y AS _y")
    )

    def explode_cells_sql(to_cell_index, coord: str) -> str:
        low, high = (
            to_cell_index(f"({coord} {sign} {radius_deg!r}D)", level) for sign in "-+"
        )
        return f"explode(sequence({low}, {high}))"

    probe_df = (
        repartition_by_keys(points.select(x, y).distinct(), x, y)
        .selectExpr("*", f"{explode_cells_sql(grid.cell_x, x)} AS _x")
        .selectExpr("*", f"{explode_cells_sql(grid.cell_y, y)} AS _y")
    )
    dx = "(x2 - x1)"
    dy = "(y2 - y1)"
    offset_x = f"({x} - x1)"
    offset_y = f"({y} - y1)"
    projection = f"({offset_x} * {dx} + {offset_y} * {dy}) / greatest({dx} * {dx} + {dy} * {dy}, 1e-300D)"
    t = clamp(projection, "0D", "1D")
    nearest_df = (
        edges.join(probe_df, ["_x", "_y"])
        .groupBy(x, y, key)
        .agg(
            F.expr(
                f"min(hypot({offset_x} - {t} * {dx}, {offset_y} - {t} * {dy})) AS distance"
            )
        )
        .where(f"distance <= {radius_deg!r}D")
        .selectExpr(
            "*", f"min(distance) OVER (PARTITION BY {x}, {y}) AS least_distance"
        )
        .where(f"distance <= least_distance + {TOLERANCE_DEGREES}D")
        .groupBy(x, y)
        .agg(F.min(key).alias(key), F.min_by("distance", key).alias("distance"))
    )
    return Lookup.of(nearest_df).join(points, [x, y], how="left")
