"""Cover shapes with mixed-level cells: as coarse as possible in the interior, fine on the boundary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.functions import grid
from curbgrid.operators.tessellation import covered_runs
from curbgrid.runtime import checkpoint


def compact_cover(layer: DataFrame, min_level: int, max_level: int) -> DataFrame:
    """Return the non-overlapping cells ``level, x, y, is_core`` that cover each shape.

    Core cells are fully contained in the shape and as coarse as the level range allows; partially
    covered cells are at ``max_level``. The interior is run-length encoded, so the cost scales with
    a shape's perimeter rather than its area.
    """
    if grid.validate_level(min_level) > grid.validate_level(max_level):
        raise ValueError("the coarsest level must not exceed the finest")
    keys = [name for name in layer.columns if name != "shape"]
    runs = checkpoint(covered_runs(layer, max_level).drop("pieces", "level"))
    boundary_cells = runs.where("NOT is_core").selectExpr(
        *keys, f"{max_level} AS level", "first_x AS x", "y", "is_core"
    )
    core_cells = _find_maximal_cells(
        _merge_adjacent_runs(runs.where("is_core"), keys), keys, max_level - min_level
    )
    return boundary_cells.union(
        core_cells.selectExpr(*keys, f"{max_level} - climb", "x", "y", "true")
    )


def _merge_adjacent_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Merge adjacent runs in each grid row into half-open ranges ``[start, stop)``."""
    partition_keys = ", ".join([*keys, "y"])
    cumulative_length = f"sum(last_x + 1 - first_x) OVER (PARTITION BY {partition_keys} ORDER BY first_x)"
    return (
        runs.selectExpr("*", f"last_x - {cumulative_length} AS uncovered_so_far")
        .groupBy(*keys, "y", "uncovered_so_far")
        .agg(F.expr("min(first_x) AS start"), F.expr("max(last_x) + 1 AS stop"))
    )


def _find_maximal_cells(
    runs: DataFrame, keys: list[str], max_levels_up: int
) -> DataFrame:
    """Return the fully covered cells, ``climb`` levels up, whose parent is not fully covered.

    A cell is fully covered if a run spans it in each of its 2^climb finest-level rows. Each run emits
    +1/-1 events at the ends of the range of cells it spans, and likewise for the children of the
    parents it spans. A running sum along each coarse row gives the coverage counts.
    """

    def build_events_sql(
        row: str, level_offset: int, own_delta: int, parent_delta: int
    ) -> str:
        shift = f"climb + {level_offset}"
        start = f"shiftleft(-shiftright(-start, {shift}), {level_offset})"
        stop = f"shiftleft(shiftright(stop, {shift}), {level_offset})"
        endpoints = ", ".join(
            f"named_struct('y', {row}, 'x', {x}, 'own', {own_delta * sign}, 'parent', {parent_delta * sign})"
            for x, sign in ((start, 1), (stop, -1))
        )
        return f"IF({start} < {stop} AND {shift} <= {max_levels_up}, array({endpoints}), array())"

    row = "shiftright(y, climb)"
    events = [
        build_events_sql(row, 0, 1, 0),
        build_events_sql(row, 1, 0, 1),
        build_events_sql(f"{row} ^ 1L", 1, 0, 1),
    ]
    row_window = f"OVER (PARTITION BY {', '.join(keys)}, climb, y ORDER BY x)"
    return (
        runs.selectExpr("*", f"explode(sequence(0, {max_levels_up})) AS climb")
        .selectExpr(*keys, "climb", f"inline(concat({', '.join(events)}))")
        .selectExpr(
            *keys,
            "climb",
            "y",
            "x AS start",
            f"lead(x) {row_window} AS stop",
            f"sum(own) {row_window} = shiftleft(1L, climb) AS is_full",
            f"sum(parent) {row_window} = shiftleft(2L, climb) AS parent_is_full",
        )
        .where("is_full AND NOT parent_is_full AND start < stop")
        .selectExpr(*keys, "climb", "explode(sequence(start, stop - 1)) AS x", "y")
    )
