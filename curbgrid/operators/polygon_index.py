"""Indexed spatial join: match points and lines to polygons with an equi-join on grid cells."""

import math
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.functions import grid, pieces
from curbgrid.operators.lookup import Lookup
from curbgrid.operators.segments import (
    ENDPOINT_COLUMNS,
    WORLD,
    Box,
    estimated_cell_count_sql,
    walk_grid,
)
from curbgrid.operators.tessellation import adaptive_level_sql, tessellate
from curbgrid.runtime import repartition_by_keys

# Cells with more pieces than this are split into latitude strips for point joins.
DENSE_CELL_THRESHOLD = 128
STRIPS_PER_CELL = 512
# Strips can't separate overlapping shapes, so cap the average replication factor of a cell's pieces.
MAX_STRIPS_PER_PIECE = 16
# Only the densest cells are inlined in the join key expression; points elsewhere just test more pieces.
MAX_DENSE_CELLS = 10_000
# A task holds all matches for its segments in memory, so limit the number of cells they traverse.
CELLS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class PolygonIndex:
    """A tessellated polygon layer keyed by grid cell. Build it once and reuse it across joins.

    A point is tested only against the few pieces in its cell and lies in at most one piece per shape,
    so matching needs neither a loop over edges nor deduplication. A small index is broadcast and the
    points are never shuffled; see ``Lookup`` for how a large one is joined.
    """

    table: Lookup
    levels: tuple[int, ...]
    extent: Box
    crowded_cells: tuple[int, ...]
    rows_per_piece: float

    @classmethod
    def build(cls, layer: DataFrame, level: int = grid.DEFAULT_LEVEL) -> Self:
        """Index a layer. ``level`` affects only performance, not results.

        All columns other than ``shape`` are *attributes*, which a join adds to each match.
        """
        attributes = [name for name in layer.columns if name != "shape"]
        lookup = Lookup.of(
            tessellate(layer, adaptive_level_sql(level)),
            pieces="count(*)",
            levels="bit_or(shiftleft(1L, level))",
            west=f"min({grid.west_edge('x', 'level')})",
            south="min(piece.bottom)",
            east=f"max({grid.west_edge('x + 1L', 'level')})",
            north="max(piece.top)",
        )
        level_mask = lookup.totals["levels"]
        levels = tuple(
            n for n in range(grid.MAX_LEVEL + 1) if (level_mask or 1 << level) >> n & 1
        )
        extent = (
            Box(*(lookup.totals[side] for side in Box._fields)) if level_mask else WORLD
        )
        columns = [
            f"{grid.cell_id('x', 'y', 'level')} AS _cell",
            "piece AS _piece",
            *attributes,
        ]
        dense_cells = _find_dense_cells(lookup.rows)
        rows_per_piece = 1 + sum(dense_cells.values()) / max(lookup.totals["pieces"], 1)
        return cls(
            lookup.select(*columns), levels, extent, tuple(dense_cells), rows_per_piece
        )

    def pieces(self) -> DataFrame:
        """Return the index as a DataFrame of ``cell``, ``piece`` and the attributes."""
        return self.table.rows.withColumnsRenamed({"_cell": "cell", "_piece": "piece"})

    def select(self, *attributes: str) -> Self:
        """Return the index with only these attributes, which may be aliased with ``AS``."""
        return replace(self, table=self.table.select("_cell", "_piece", *attributes))

    def where(self, condition: str) -> Self:
        """Filter the index to shapes whose attributes satisfy ``condition``."""
        return replace(self, table=self.table.where(condition))

    def merge_equal_pieces(self, attribute: str, *aggregates: str) -> Self:
        """Deduplicate pieces per ``attribute`` value; SQL ``aggregates`` compute the other attributes."""
        keys = ("_cell", "_piece", attribute)
        merged = self.table.narrowed(
            lambda df: df.groupBy(*keys).agg(*map(F.expr, aggregates))
        )
        return replace(self, table=merged)

    def join(
        self,
        points: DataFrame,
        x: str,
        y: str,
        how: str = "inner",
        condition: str = "true",
        counted: DataFrame | None = None,
    ) -> DataFrame:
        """Join each point to every shape that contains it and satisfies ``condition``.

        ``how`` is ``inner``, ``left_semi`` or ``left_anti``. Null, NaN and infinite coordinates
        match no shape. A point on a boundary shared by two shapes matches exactly one of them.
        The points are scanned once. See ``Lookup.join`` for ``counted``.
        """
        predicate = f"{pieces.contains('_piece', x, y)} AND ({condition})"
        lookup = self.keyed_for_points()
        cells = self._cells(x, y)

        def join_on_cell(df: DataFrame, cell: str, join_type: str) -> DataFrame:
            keys_df = (
                None if lookup.is_small else self._keyed(counted or points, cell, y)
            )
            joined_df = lookup.join(
                self._keyed(df, cell, y),
                ["_cell"],
                predicate,
                join_type,
                counted=keys_df,
            )
            return joined_df.drop("_cell", "_piece")

        if how not in ("inner", "left_semi", "left_anti"):
            raise ValueError(f"unsupported kind of join: {how}")
        if how == "left_semi" and condition != "true":
            raise ValueError(
                "a semi join takes no condition; narrow the index with where() instead"
            )
        if len(cells) == 1:
            return join_on_cell(points, cells[0], how)
        if how == "inner":
            return join_on_cell(points, f"explode(array({', '.join(cells)}))", how)
        if how == "left_anti":
            return reduce(lambda df, cell: join_on_cell(df, cell, how), cells, points)
        matches_df = self.with_matches(points, x, y, "true", "_found", counted)
        return matches_df.where("size(_found) > 0").drop("_found")

    def with_matches(
        self,
        points: DataFrame,
        x: str,
        y: str,
        value: str,
        output_col: str,
        counted: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``output_col``, an array of ``value`` for each containing shape, keeping one row per point.

        This avoids a join followed by a group-by, which would shuffle all points. Each cell's pieces
        are collected into one row, so it is intended for layers where only a few shapes overlap at a point.
        """
        pieces_by_cell = self.keyed_for_points().narrowed(
            lambda df: df.groupBy("_cell").agg(
                F.expr(f"collect_list(struct(_piece.*, {value} AS value)) AS _pieces")
            )
        )
        matches = f"coalesce(filter(_pieces, _p -> {pieces.contains('_p', x, y)}).value, array())"
        counted = counted or points
        for i, cell in enumerate(self._cells(x, y)):
            keys_df = None if pieces_by_cell.is_small else self._keyed(counted, cell, y)
            points = (
                pieces_by_cell.join(
                    self._keyed(points, cell, y), ["_cell"], how="left", counted=keys_df
                )
                .withColumn(
                    output_col,
                    F.expr(f"concat({output_col}, {matches})" if i else matches),
                )
                .drop("_cell", "_pieces")
            )
        return points

    def join_segments(
        self, segments: DataFrame, counted: DataFrame | None = None
    ) -> DataFrame:
        """Return one row for each intersecting pair of line segment and shape.

        ``segments`` has finite endpoints ``x1, y1, x2, y2``, which are dropped; its other columns must
        form a unique key. ``holds_end`` is true if the shape contains either endpoint.

        The segments' total length is computed first to choose the partition count. If ``segments`` is
        expensive to compute, pass the cheaper upstream segments as ``counted``.
        """
        keys = [name for name in segments.columns if name not in ENDPOINT_COLUMNS]
        attributes = [
            name for name in self.table.rows.columns if name not in ("_cell", "_piece")
        ]
        levels_sql = f"explode(array({', '.join(map(str, self.levels))})) AS level"
        cell_count_sql = " + ".join(
            estimated_cell_count_sql(level, self.extent) for level in self.levels
        )
        (total_cells,) = (
            (counted or segments)
            .selectExpr(f"coalesce(sum({cell_count_sql}), 0D)")
            .first()
        )
        partitioned_df = repartition_by_keys(
            segments, *keys, at_least=math.ceil(total_cells / CELLS_PER_TASK)
        )
        probe_df = walk_grid(
            partitioned_df.selectExpr("*", levels_sql), self.extent
        ).selectExpr(
            *keys,
            *ENDPOINT_COLUMNS,
            "slope",
            f"{grid.cell_id('x', 'y', 'level')} AS _cell",
        )
        contains_end = " OR ".join(
            pieces.contains("_piece", *end)
            for end in (ENDPOINT_COLUMNS[:2], ENDPOINT_COLUMNS[2:])
        )
        return (
            self.table.join(
                probe_df,
                ["_cell"],
                pieces.intersects_segment("_piece", *ENDPOINT_COLUMNS, "slope"),
            )
            .groupBy(*keys, *attributes)
            .agg(F.expr(f"bool_or({contains_end}) AS holds_end"))
        )

    def keyed_for_points(self) -> Lookup:
        """Return the lookup table with each piece in a dense cell replicated for every strip it spans."""
        if not self.crowded_cells:
            return self.table
        strip_range = f"sequence({_strip('_piece.bottom')}, {_strip('_piece.top')})"
        strips = F.expr(f"explode(IF({self._is_crowded()}, {strip_range}, array(0L)))")
        rows = self._by_strip(
            self.table.rows.withColumn("_strip", strips), "_strip"
        ).drop("_strip")
        size = round(self.table.size_in_bytes * self.rows_per_piece)
        return replace(self.table, rows=rows, size_in_bytes=size)

    def _cells(self, x: str, y: str) -> list[str]:
        # A non-nullable join key stops Spark from inferring a null filter that evaluates it a second time.
        return [
            f"coalesce({grid.point_cell_with_overflow(x, y, level)}, -1L)"
            for level in self.levels
        ]

    def _keyed(self, points: DataFrame, cell: str, y: str) -> DataFrame:
        keyed_df = points.withColumn("_cell", F.expr(cell))
        return self._by_strip(keyed_df, _strip(y)) if self.crowded_cells else keyed_df

    def _by_strip(self, df: DataFrame, strip: str) -> DataFrame:
        return df.withColumn(
            "_cell",
            F.expr(f"IF({self._is_crowded()}, xxhash64(_cell, {strip}), _cell)"),
        )

    def _is_crowded(self) -> str:
        return f"_cell IN ({', '.join(f'{cell}L' for cell in self.crowded_cells)})"


def _strip(latitude: str) -> str:
    """Return SQL for the strip index of ``latitude`` at the grid level of ``_cell``."""
    cells_per_side = grid.cells_per_side(
        f"int(shiftright(_cell, {2 * grid.MAX_LEVEL}))"
    )
    return f"floor({latitude} * {cells_per_side} * {STRIPS_PER_CELL / 180!r}D)"


def _find_dense_cells(pieces_df: DataFrame) -> dict[int, int]:
    """Map each cell worth splitting into strips to its row count after the split."""
    return dict(
        pieces_df.where(grid.is_in_world("x", "y", "level"))
        .selectExpr(f"{grid.cell_id('x', 'y', 'level')} AS _cell", "piece")
        .groupBy("_cell")
        .agg(
            F.count("*").alias("pieces"),
            F.expr(
                f"sum({_strip('piece.top')} - {_strip('piece.bottom')} + 1) AS listed"
            ),
        )
        .where(
            f"pieces > {DENSE_CELL_THRESHOLD} AND listed <= {MAX_STRIPS_PER_PIECE} * pieces"
        )
        .orderBy(F.desc("pieces"), "_cell")
        .limit(MAX_DENSE_CELLS)
        .select("_cell", "listed")
        .collect()
    )
