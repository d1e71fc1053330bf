"""Polygon overlay: intersect shapes through their tessellated pieces, without polygon clipping."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.functions import grid, pieces
from curbgrid.operators.lookup import Lookup
from curbgrid.operators.tessellation import adaptive_level_sql, tessellate

INTERSECTION_AREA = pieces.intersection_area("piece", "other_piece")
# Smaller area shares are slivers caused by imprecise digitizing.
MIN_SHARE = 0.001


@dataclass(frozen=True)
class TessellatedLayer:
    """A tessellated polygon layer that can be overlaid with another layer or with itself."""

    table: Lookup

    @classmethod
    def build(cls, layer: DataFrame, level: int) -> Self:
        """Tessellate ``layer``. Its ``shape`` must be well-formed and its other columns a unique key."""
        return cls(
            Lookup.of(
                tessellate(layer, adaptive_level_sql(level)),
                levels="collect_set(level)",
            )
        )

    def select(self, *attributes: str) -> Self:
        """Return the layer with only these attributes, which may be aliased with ``AS``."""
        return type(self)(self.table.select("level", "x", "y", "piece", *attributes))

    def overlay(self, other: Self, condition: str = "true") -> DataFrame:
        """Return the overlapping pairs of ``piece`` and ``other_piece`` that satisfy ``condition``.

        Summing ``INTERSECTION_AREA`` by the attributes of both sides gives the intersection area of two
        shapes. Only pieces in the same cell are compared. Shapes tessellated at different levels are
        joined on the coarser cell, so each pair appears exactly once.
        """
        join_keys = ["_own_level", "_other_level", "_cell"]
        left_df = _keyed(
            self.table.rows, "_own_level", "_other_level", other.table.totals["levels"]
        )
        right_df = _keyed(
            other.table.rows, "_other_level", "_own_level", self.table.totals["levels"]
        )
        size = other.table.size_in_bytes * len(self.table.totals["levels"])
        lookup = Lookup(right_df.withColumnRenamed("piece", "other_piece"), size, {})
        join_condition = f"({condition}) AND {pieces.overlaps('piece', 'other_piece')}"
        return lookup.join(left_df, join_keys, join_condition).drop(*join_keys)


def area_shares(
    layer: DataFrame, other: DataFrame, level: int, min_share: float = MIN_SHARE
) -> DataFrame:
    """Compute the ``share`` of each shape's ``area`` covered by each shape of the ``other`` layer."""
    keys = [
        name
        for name in (*layer.columns, *other.columns)
        if name not in ("area", "shape")
    ]
    return (
        TessellatedLayer.build(layer, level)
        .overlay(TessellatedLayer.build(other, level))
        .groupBy(*keys)
        .agg(F.expr(f"least(sum({INTERSECTION_AREA} / area), 1D) AS share"))
        .where(F.col("share") > min_share)
    )


def overlapping_pairs(
    layer: DataFrame, level: int, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return each overlap's ``lower`` and ``higher`` shape keys and its ``share`` of the smaller ``area``.

    Only shapes with pieces in the same cell are compared.
    """
    tessellated = TessellatedLayer.build(layer, level)
    key = layer.columns[0]
    return (
        tessellated.select(f"{key} AS lower", "area AS lower_area")
        .overlay(
            tessellated.select(f"{key} AS higher", "area AS higher_area"),
            "lower < higher",
        )
        .groupBy("lower", "higher")
        .agg(
            F.expr(
                f"least(sum({INTERSECTION_AREA} / least(lower_area, higher_area)), 1D) AS share"
            )
        )
        .where(F.col("share") > min_share)
    )


def _keyed(
    df: DataFrame, level_col: str, other_level_col: str, other_levels: list[int]
) -> DataFrame:
    """Replicate each piece per level of the other layer and add the coarser cell as a join key."""
    levels_sql = (
        f"cast(array({', '.join(map(str, sorted(other_levels)))}) AS ARRAY<INT>)"
    )
    shift = f"greatest(level - {other_level_col}, 0)"
    cell = grid.cell_id(
        f"shiftright(x, {shift})", f"shiftright(y, {shift})", f"level - {shift}"
    )
    return (
        df.selectExpr("*", f"explode({levels_sql}) AS {other_level_col}")
        .selectExpr("*", f"level AS {level_col}", f"{cell} AS _cell")
        .drop("level", "x", "y")
    )
