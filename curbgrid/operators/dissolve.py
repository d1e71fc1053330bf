"""Dissolve shapes by group, so that overlapping areas are counted once.

Shapes are merged per cell, so a group of any size is distributed across the cluster. Pieces are
deduplicated before the shuffle, and cells containing only one shape of a group skip the merge.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.functions import grid
from curbgrid.functions.pieces import TRAPEZOID_TYPE
from curbgrid.operators.lookup import Lookup
from curbgrid.operators.overlay import TessellatedLayer
from curbgrid.runtime import checkpoint


def dissolve(layer: DataFrame, group_col: str, level: int) -> TessellatedLayer:
    """Return the union of the shapes for each value of ``group_col``, as non-overlapping pieces."""
    tessellated = TessellatedLayer.build(layer, level).table
    cell_keys = [group_col, "level", "x", "y"]
    pieces = checkpoint(
        tessellated.rows.groupBy(*cell_keys, "piece").agg(
            F.min(layer.columns[0]).alias("owner")
        )
    )
    cells = checkpoint(
        pieces.unionByName(
            _find_coarser_pieces(pieces, group_col, tessellated.totals["levels"]),
            allowMissingColumns=True,
        )
        .groupBy(*cell_keys)
        .agg(
            F.collect_list("piece").alias("pieces"),
            F.collect_list("coarser").alias("coarser"),
            F.expr("min(owner) < max(owner) OR count(coarser) > 0 AS is_shared"),
        )
    )
    merged = F.arrow_udf(_merge_cells, f"array<{TRAPEZOID_TYPE}>")("pieces", "coarser")
    unshared = cells.where("NOT is_shared").select(
        *cell_keys, F.explode("pieces").alias("piece")
    )
    shared = cells.where("is_shared").select(*cell_keys, F.explode(merged))
    return TessellatedLayer(
        Lookup.of(unshared.union(shared), levels="collect_set(level)")
    )


def _find_coarser_pieces(
    pieces: DataFrame, group_col: str, levels: list[int]
) -> DataFrame:
    """Find same-group ``coarser`` pieces that may overlap each cell, to avoid double-counting their area."""
    levels_sql = f"cast(array({', '.join(map(str, levels))}) AS ARRAY<INT>)"
    ancestor_id = grid.cell_id(
        "shiftright(x, level - above)", "shiftright(y, level - above)", "above"
    )
    cells = (
        pieces.select(group_col, "level", "x", "y")
        .distinct()
        .selectExpr(
            "*", f"explode(filter({levels_sql}, other -> other < level)) AS above"
        )
        .withColumn("parent", F.expr(ancestor_id))
    )
    coarser = pieces.where(F.col("level") < max(levels, default=0)).selectExpr(
        group_col, f"{grid.cell_id('x', 'y', 'level')} AS parent", "piece AS coarser"
    )
    south = grid.extended_south_edge("y", "level")
    north = grid.extended_south_edge("y + 1L", "level")
    overlaps_row = f"coarser.top > {south} AND coarser.bottom < {north}"
    return (
        Lookup.of(coarser)
        .join(cells, [group_col, "parent"], overlaps_row, nulls_match=True)
        .drop("above", "parent")
    )


class _SweepEdge(NamedTuple):
    """A piece's edge, with the changes in own and coarser coverage depth when crossing it eastward."""

    x: float
    y: float
    slope: float
    own: int
    coarser: int

    def at(self, latitude: float) -> float:
        return self.x + (latitude - self.y) * self.slope


def _merge_cells(pieces: pa.Array, coarser: pa.Array) -> pa.Array:
    cells = zip(pieces.to_pylist(), coarser.to_pylist(), strict=True)
    return pa.array([list(_merge_cell_pieces(*cell)) for cell in cells], pieces.type)


def _merge_cell_pieces(cell_pieces: list[dict], coarser: list[dict]) -> Iterator[tuple]:
    """Yield trapezoids covering the union of ``cell_pieces`` minus the ``coarser`` pieces."""
    spans = [
        (
            p["bottom"],
            p["top"],
            _SweepEdge(p[f"{side}_x"], p[f"{side}_y"], p[f"{side}_slope"], *deltas),
        )
        for side, delta in (("west", 1), ("east", -1))
        for pieces, deltas in ((cell_pieces, (delta, 0)), (coarser, (0, delta)))
        for p in pieces
    ]
    for bottom, top in pairwise(
        sorted({latitude for *latitudes, _ in spans for latitude in latitudes})
    ):
        active_edges = [
            edge for low, high, edge in spans if low <= bottom and top <= high
        ]
        for low, high in pairwise(
            sorted({bottom, top, *_find_edge_crossings(active_edges, bottom, top)})
        ):
            depth = coarser_depth = 0
            for (_, west), (_, east) in pairwise(
                sorted((e.at((low + high) / 2), e) for e in active_edges)
            ):
                depth = depth + west.own
                coarser_depth = coarser_depth + west.coarser
                if depth > 0 and coarser_depth <= 0:
                    yield low, high, *west[:3], *east[:3]


def _find_edge_crossings(
    edges: list[_SweepEdge], bottom: float, top: float
) -> Iterator[float]:
    endpoints = sorted({(edge.at(bottom), edge.at(top)) for edge in edges})
    for (bottom_x, top_x), (other_bottom_x, other_top_x) in combinations(endpoints, 2):
        if top_x > other_top_x:
            fraction = (other_bottom_x - bottom_x) / (
                (other_bottom_x - bottom_x) + (top_x - other_top_x)
            )
            yield min(bottom + (top - bottom) * fraction, top)
