"""Check whether the total weight within a radius of each location meets a threshold.

Enumerating neighbours would be quadratic in dense areas. Instead, locations are grouped into
*cubes* small enough that all locations in a cube are neighbours, and whole cubes are compared by
weight and bounding sphere. Only cube pairs that straddle the radius and can still affect the result
are subdivided into *patches* and compared again, recursively down to individual locations.
This is a dual-tree search (Gray and Moore, 2000).

The upper levels run as joins. Once a query (a patch and a candidate group) involves few enough
locations, they are shuffled to the query's *tile*, where one task traverses the remaining levels.
This shuffles a few copies of each location rather than the patch pairs, whose count grows with density.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.functions import sphere
from curbgrid.operators.lookup import Lookup
from curbgrid.operators.proximity import (
    bucket_coordinates,
    bucket_ranges,
    bucket_sql,
    with_buckets,
)
from curbgrid.operators.tile_search import search_tile
from curbgrid.runtime import repartition_by_keys

CUBES_PER_BUCKET = 4
# Number of subdivisions of a patch per axis at each join level.
SPLITS = 4
MAX_DEPTH = 9
# Queries involving more locations are subdivided by another join, which bounds the tile size.
MAX_LOCATIONS_PER_QUESTION = 250_000
# Tile width in patches, chosen so that most locations are replicated to only two or three tiles.
PATCHES_PER_TILE = 8
LOCATIONS_PER_TASK = 1_000_000
# Below this many location pairs per patch pair, brute force is faster than another level within a tile.
FEW_COMPARISONS = 32

_PATCH = ("cube", "patch")
_OTHER_PATCH = ("other_cube", "other_patch")
_QUERY_KEYS = (*_PATCH, "other_group")


@dataclass(frozen=True)
class RadiusSearch:
    """Fixed-radius neighbour search on the sphere, with the radius given in ``metres``."""

    metres: float

    def place(self, locations: DataFrame) -> DataFrame:
        """Add ``point`` and ``cube`` columns to rows with a valid ``longitude, latitude``.

        Both are cheaper to recompute than to store or shuffle.
        """
        with_point = locations.withColumn(
            "point", F.expr(sphere.to_vector("longitude", "latitude"))
        )
        # A non-nullable key avoids the null filter that Spark would infer and evaluate twice.
        return with_point.withColumn(
            "cube", F.expr(f"coalesce({sphere.cube('point', self._side)}, -1L)")
        )

    def nearby_cubes(
        self, cubes: DataFrame, others: Lookup, condition: str = "true"
    ) -> DataFrame:
        """Join each cube to the ``other_`` cubes within the radius, by bounding sphere (``ball``)."""
        bucket_size = CUBES_PER_BUCKET * self._side
        bucket = bucket_sql(bucket_coordinates("other_ball", bucket_size))
        probes = with_buckets(
            cubes, bucket_ranges("ball", f"ball.radius + {self._reach}", bucket_size)
        )
        bucketed = others.prefixed("other_").select("*", f"{bucket} AS _bucket")
        return bucketed.join(
            probes, ["_bucket"], f"({condition}) AND {self._some_near}"
        )

    def reaching(
        self, locations: DataFrame, min_weight: float, condition: str = "true"
    ) -> DataFrame:
        """Pair each location with every ``other_group`` that has at least ``min_weight`` within the radius.

        ``locations`` must come from ``place`` and have a ``weight``, plus a ``group`` that is constant per
        cube. Only groups that satisfy ``condition`` on ``group`` and ``other_group`` are considered.
        The input is scanned several times, so checkpoint it before ``place`` if it is expensive to compute.
        """
        members = locations.selectExpr("*", "0L AS parent", "0L AS patch")
        cubes = _summarise_patches(members, "group")
        queries = cubes.rows.withColumn("known", F.expr("0L"))
        find_pairs = partial(
            self.nearby_cubes, others=cubes.where("weight > 0"), condition=condition
        )
        join_keys, results = _PATCH, []
        is_unresolved = f"known < {min_weight!r}D"
        for depth in range(MAX_DEPTH):
            fits_in_tile = (
                f"(involved <= {MAX_LOCATIONS_PER_QUESTION})"
                if depth + 1 < MAX_DEPTH
                else "true"
            )
            weight_bounds = Lookup.of(
                self._judge(find_pairs(queries), min_weight),
                fitting=f"count_if({is_unresolved} AND {fits_in_tile})",
                crowded=f"count_if({is_unresolved} AND NOT {fits_in_tile})",
            )
            satisfied = weight_bounds.where(f"known >= {min_weight!r}D").select(
                *_QUERY_KEYS
            )
            results.append(satisfied.join(members, _PATCH))
            if not any(weight_bounds.totals.values()):
                break

            unresolved = weight_bounds.where(is_unresolved).select(
                *join_keys,
                "known",
                "other_group AS open_group",
                f"{fits_in_tile} AS fits",
            )
            tile = bucket_sql(
                bucket_coordinates(
                    "ball", PATCHES_PER_TILE * self._side / SPLITS**depth
                )
            )
            unresolved_pairs = Lookup.of(
                find_pairs(
                    unresolved.join(queries.drop("known"), join_keys).withColumn(
                        "tile", F.expr(tile)
                    )
                )
                .where(f"other_group = open_group AND NOT {self._all_near}")
                .select(
                    *_QUERY_KEYS,
                    "known",
                    *_OTHER_PATCH,
                    "members",
                    "other_members",
                    "fits",
                    "tile",
                )
            )
            if weight_bounds.totals["fitting"]:
                results.append(
                    self._settle_in_tiles(
                        members, unresolved_pairs.rows.where("fits"), depth, min_weight
                    )
                )
            if not weight_bounds.totals["crowded"]:
                break

            oversized = unresolved_pairs.where("NOT fits").select(
                *_QUERY_KEYS, "known", *_OTHER_PATCH
            )
            members = _filter_paired_locations(members, oversized).withColumns(
                {"parent": F.col("patch"), "patch": F.expr(self._patch(depth + 1))}
            )
            patches = _summarise_patches(members)
            parents = oversized.rows.withColumnsRenamed(
                {"patch": "parent", "other_patch": "other_parent"}
            )
            queries = patches.join(
                repartition_by_keys(parents, "cube", "parent"), ["cube", "parent"]
            )
            find_pairs = partial(
                self._nearby_patches, others=patches.where("weight > 0")
            )
            join_keys = _QUERY_KEYS
        return reduce(
            DataFrame.union,
            (df.select(*locations.columns, "other_group") for df in results),
        )

    def _judge(self, pairs: DataFrame, min_weight: float) -> DataFrame:
        """Compute weight bounds (``known``, ``at_most``) and prune queries that cannot meet ``min_weight``."""
        return (
            pairs.withColumn("is_open", F.expr(f"NOT {self._all_near}"))
            .groupBy(*_QUERY_KEYS)
            .agg(
                F.expr("max(known) + sum(other_weight) AS at_most"),
                F.expr("max(known) + sum(IF(is_open, 0L, other_weight)) AS known"),
                F.expr(
                    "max(members) + sum(IF(is_open, other_members, 0L)) AS involved"
                ),
            )
            .where(f"at_most >= {min_weight!r}D")
        )

    def _settle_in_tiles(
        self, members: DataFrame, pairs: DataFrame, depth: int, min_weight: float
    ) -> DataFrame:
        """Evaluate unresolved pairs per tile, replicating each location once to every tile that needs it."""
        stack_sql = (
            "stack(2, cube, patch, members, other_cube, other_patch, other_members)"
        )
        tile_patches = Lookup.of(
            pairs.selectExpr(
                "tile AS _tile", f"{stack_sql} AS (cube, patch, members)"
            ).distinct(),
            copies="sum(members)",
        )
        tasks = math.ceil(tile_patches.totals["copies"] / LOCATIONS_PER_TASK)
        payload = members.drop("point", "parent", *_PATCH)
        replicated = (
            tile_patches.select("_tile", *_PATCH)
            .join(members, _PATCH)
            .select("_tile", *payload.columns)
        )
        tile_locations = self.place(
            repartition_by_keys(replicated, "_tile", at_least=tasks)
        ).selectExpr(
            *replicated.columns,
            "cube",
            f"{self._patch(depth)} AS patch",
            *(f"point.{axis} AS _{axis}" for axis in sphere.AXES),
        )
        queries = repartition_by_keys(
            pairs.select("tile", *_QUERY_KEYS, "known", *_OTHER_PATCH),
            "tile",
            at_least=tasks,
        )
        search_args = (
            self._side / SPLITS**depth,
            sphere.metres_to_chord(self.metres),
            min_weight,
            FEW_COMPARISONS,
        )
        output_fields = [*payload.dtypes, *pairs.select("other_group").dtypes]
        return self.place(
            queries.groupBy("tile")
            .cogroup(tile_locations.groupBy("_tile"))
            .applyInArrow(
                lambda unresolved_pairs, locations: search_tile(
                    unresolved_pairs, locations, *search_args
                ),
                ", ".join(f"`{name}` {dtype}" for name, dtype in output_fields),
            )
        )

    def _nearby_patches(self, patches: DataFrame, others: Lookup) -> DataFrame:
        """Join each patch to the children of its ``other_parent`` that may be within the radius."""
        return others.prefixed("other_").join(
            patches, ["other_cube", "other_parent"], self._some_near
        )

    def _patch(self, depth: int) -> str:
        if depth == 0:
            return "0L"
        cube_offsets = (
            f"pmod(point.{axis} / {self._side!r}D, 1D)" for axis in sphere.AXES
        )
        return sphere.cube_id(
            *(f"floor({offset} * {SPLITS**depth}D)" for offset in cube_offsets)
        )

    @property
    def _side(self) -> float:
        return sphere.max_cube_side(self.metres)

    @property
    def _reach(self) -> str:
        return f"{sphere.metres_to_chord(self.metres)!r}D"

    @property
    def _some_near(self) -> str:
        return f"({sphere.min_chord_distance('ball', 'other_ball')} <= {self._reach})"

    @property
    def _all_near(self) -> str:
        return f"({sphere.max_chord_distance('ball', 'other_ball')} <= {self._reach})"


def _summarise_patches(members: DataFrame, *attributes: str) -> Lookup:
    return Lookup.of(
        members.groupBy("cube", "parent", "patch", *attributes).agg(
            F.count("*").alias("members"),
            F.sum("weight").alias("weight"),
            F.expr(sphere.bounding_sphere_agg("point")).alias("ball"),
        )
    )


def _filter_paired_locations(members: DataFrame, pairs: Lookup) -> DataFrame:
    """Return the locations whose patch appears on either side of a pair."""
    patch_keys = pairs.select(
        f"stack(2, {', '.join((*_PATCH, *_OTHER_PATCH))}) AS (cube, patch)"
    )
    return patch_keys.narrowed(lambda df: df.distinct()).join(
        members, _PATCH, how="left_semi"
    )
