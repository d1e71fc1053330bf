"""Baseline point-in-polygon join using a bounding-box test and ray casting against the original edges.

It does no tessellation and shares no logic with ``PolygonIndex``, so it serves as an independent
reference for the indexed join. Both sides are bucketed by latitude only, so that Spark runs a hash
join instead of a cross join of points and shapes.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.functions import shapes
from curbgrid.functions.scalars import clamp
from curbgrid.operators.lookup import Lookup

# About 55 m, so that a band contains only a few edges even for a complex polygon.
BAND_DEGREES = 0.0005


def _band(latitude: str) -> str:
    return f"floor({clamp(latitude, '-90D', '90D')} / {BAND_DEGREES}D)"


@dataclass(frozen=True)
class EdgeBands:
    """Lookup table of the edges that a ray can cross, per shape and latitude band."""

    table: Lookup

    @classmethod
    def build(cls, layer: DataFrame) -> Self:
        """Build the lookup from a layer with a well-formed ``shape``; other columns must form a unique key."""
        keys = [name for name in layer.columns if name != "shape"]
        bands = (
            layer.selectExpr(*keys, f"explode({shapes.edges('shape')}) AS e")
            .where("e.y1 != e.y2")
            .selectExpr(
                "*", f"explode(sequence({_band('e.y1')}, {_band('e.y2')})) AS _band"
            )
            .groupBy(*keys, "_band")
            .agg(
                F.expr("min(least(e.x1, e.x2)) AS _west"),
                F.expr("max(greatest(e.x1, e.x2)) AS _east"),
                F.expr("collect_list(e) AS _edges"),
            )
        )
        return cls(Lookup.of(bands))

    def join(self, points: DataFrame, x: str, y: str, *attributes: str) -> DataFrame:
        """Return one row per point and containing shape, with the requested shape attributes."""
        internal_columns = ["_band", "_west", "_east", "_edges"]
        table = self.table.select(*internal_columns, *attributes)
        is_inside = (
            f"{x} >= _west AND {x} <= _east AND {shapes.contains_point('_edges', x, y)}"
        )
        return table.join(
            points.withColumn("_band", F.expr(_band(y))), ["_band"], is_inside
        ).drop(*internal_columns)
