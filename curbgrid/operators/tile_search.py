"""In-memory quadtree traversal for the lower levels of a radius search, run one tile at a time.

Patch pairs far outnumber locations, so they are generated in batches and never fully materialised.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from curbgrid.functions.sphere import AXES
from curbgrid.operators.runs import lengths_to_offsets, runs

# Maximum number of times a patch is subdivided. The next level holds individual locations.
QUADTREE_DEPTH = 16
PAIRS_PER_BATCH = 1 << 16

_LEAF_LEVEL = QUADTREE_DEPTH + 1


def search_tile(
    pairs: pa.Table,
    locations: pa.Table,
    patch_size: float,
    radius: float,
    min_weight: float,
    brute_force_limit: float,
) -> pa.Table:
    """Return ``locations`` with each ``other_group`` that meets ``min_weight`` once ``pairs`` are resolved.

    Patches start with side length ``patch_size`` and are subdivided until patch pairs average at most
    ``brute_force_limit`` location pairs.
    """
    cubes, patches = (
        np.union1d(pairs[name], pairs[f"other_{name}"]) for name in ("cube", "patch")
    )

    def encode_patch_ids(table: pa.Table, prefix: str = "") -> np.ndarray:
        cube, patch = (table[prefix + name].to_numpy() for name in ("cube", "patch"))
        return np.searchsorted(cubes, cube) * len(patches) + np.searchsorted(
            patches, patch
        )

    points = np.stack([locations[f"_{axis}"].to_numpy() for axis in AXES])
    paths = encode_patch_ids(locations) << 2 * QUADTREE_DEPTH | _encode_quadtree_paths(
        points, patch_size
    )
    order = np.argsort(paths)
    weights = locations["weight"].fill_null(0).to_numpy()
    tree = _Quadtree(
        paths[order],
        points.take(order, axis=1),
        weights[order],
        radius,
        min_weight,
        brute_force_limit,
    )

    pairs = pairs.sort_by(
        [(name, "ascending") for name in ("cube", "patch", "other_group")]
    )
    nodes = encode_patch_ids(pairs)
    others = encode_patch_ids(pairs, "other_")
    groups = pairs["other_group"].to_numpy()
    nodes, others = np.searchsorted(np.union1d(nodes, others), [nodes, others])
    starts = np.flatnonzero(
        np.r_[True, (nodes[1:] != nodes[:-1]) | (groups[1:] != groups[:-1])]
    )
    known_weights = pairs["known"].to_numpy()[starts]
    counts = np.diff(starts, append=len(nodes))
    rows, query_ids = map(
        np.concatenate,
        zip(*tree.answers(0, starts, nodes[starts], known_weights, counts, others)),
    )
    payload = locations.drop_columns(
        ["_tile", "cube", "patch", *(f"_{axis}" for axis in AXES)]
    )
    return payload.take(order[rows]).append_column(
        "other_group", pairs["other_group"].take(query_ids)
    )


def _encode_quadtree_paths(points: np.ndarray, patch_size: float) -> np.ndarray:
    """Return each point's Morton (Z-order) code within its patch, on the two axes most parallel to the surface."""
    projected = np.delete(points, np.abs(points[:, 0]).argmax(), axis=0)
    bits = (
        np.floor(projected / patch_size * 2**QUADTREE_DEPTH).astype(np.int64)
        % 2**QUADTREE_DEPTH
    )
    for shift, mask in (
        (8, 0x00FF00FF),
        (4, 0x0F0F0F0F),
        (2, 0x33333333),
        (1, 0x55555555),
    ):
        bits = (bits | bits << shift) & mask
    return bits[0] << 1 | bits[1]


class _QuadtreeLevel(NamedTuple):
    """The patches at one depth: their row ranges in the sorted locations, bounding spheres and weights."""

    bounds: np.ndarray
    sizes: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    weights: np.ndarray


class _Quadtree:
    """Linear quadtree over locations sorted by path, so that each patch is a contiguous row range."""

    def __init__(
        self,
        paths: np.ndarray,
        points: np.ndarray,
        weights: np.ndarray,
        radius: float,
        min_weight: float,
        brute_force_limit: float,
    ) -> None:
        self.paths = paths
        self.points = points
        self.weights = weights
        self.reach = radius
        self.needed = min_weight
        self.few = brute_force_limit
        n_rows = len(paths)
        leaves = _QuadtreeLevel(
            np.arange(n_rows + 1),
            np.ones(n_rows, np.int64),
            points,
            np.zeros(n_rows),
            weights,
        )
        self._levels = {_LEAF_LEVEL: leaves}
        self._parts: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def level(self, depth: int) -> _QuadtreeLevel:
        if depth not in self._levels:
            starts = np.flatnonzero(
                np.diff(self.paths >> 2 * (QUADTREE_DEPTH - depth), prepend=-1)
            )
            sizes = np.diff(starts, append=len(self.paths))
            low, high = (
                ufunc.reduceat(self.points, starts, axis=1)
                for ufunc in (np.minimum, np.maximum)
            )
            centres = (low + high) / 2
            squared_distances = (
                (self.points - np.repeat(centres, sizes, axis=1)) ** 2
            ).sum(axis=0)
            radii = np.sqrt(np.maximum.reduceat(squared_distances, starts))
            weights = np.add.reduceat(self.weights, starts)
            self._levels[depth] = _QuadtreeLevel(
                lengths_to_offsets(sizes), sizes, centres, radii, weights
            )
        return self._levels[depth]

    def parts(self, depth: int, child_depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and count of the descendants at ``child_depth`` for each patch at ``depth``."""
        if (depth, child_depth) not in self._parts:
            offsets = np.searchsorted(
                self.level(child_depth).bounds, self.level(depth).bounds
            )
            self._parts[depth, child_depth] = offsets, np.diff(offsets)
        return self._parts[depth, child_depth]

    def answers(
        self,
        depth: int,
        query_ids: np.ndarray,
        patches: np.ndarray,
        known_weights: np.ndarray,
        counts: np.ndarray,
        others: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the row indices that meet the weight threshold, with their query IDs.

        For each of ``patches``, ``known_weights`` gives the weight confirmed to be within the radius and
        ``counts`` gives the number of its unresolved candidate patches in ``others``.
        """
        sizes = self.level(depth).sizes
        use_brute_force = (
            np.repeat(sizes[patches], counts) * sizes[others]
        ).mean() <= self.few
        child_depth = _LEAF_LEVEL if use_brute_force else depth + 1
        level, (first_child, n_children) = self.level(child_depth), self.parts(
            depth, child_depth
        )
        offsets = lengths_to_offsets(counts)
        child_offsets = lengths_to_offsets(n_children[others])[offsets]
        fanouts = np.diff(child_offsets)
        parents = np.repeat(np.arange(len(patches)), n_children[patches])
        splits = (
            np.flatnonzero(np.diff(np.cumsum(fanouts[parents]) // PAIRS_PER_BATCH)) + 1
        )
        for parent, child in np.split(
            np.stack([parents, runs(first_child[patches], n_children[patches])]),
            splits,
            axis=1,
        ):
            batch, fanout = (
                others[offsets[parent[0]] : offsets[parent[-1] + 1]],
                fanouts[parent],
            )
            other = runs(first_child[batch], n_children[batch])[
                runs(child_offsets[parent] - child_offsets[parent[0]], fanout)
            ]
            chord = np.sqrt(
                sum(
                    (np.repeat(axis[child], fanout) - axis[other]) ** 2
                    for axis in level.centres
                )
            )
            radii = np.repeat(level.radii[child], fanout) + level.radii[other]
            weight = level.weights[other]
            starts = lengths_to_offsets(fanout)[:-1]
            fully_within = chord + radii <= self.reach
            is_unresolved = ~fully_within & (chord - radii <= self.reach) & (weight > 0)

            lower_bound = known_weights[parent] + np.add.reduceat(
                weight * fully_within, starts
            )
            satisfied = lower_bound >= self.needed
            row_counts = level.sizes[child[satisfied]]
            yield runs(level.bounds[child[satisfied]], row_counts), np.repeat(
                query_ids[parent[satisfied]], row_counts
            )

            pending = ~satisfied & (
                lower_bound + np.add.reduceat(weight * is_unresolved, starts)
                >= self.needed
            )
            if pending.any():
                is_unresolved &= np.repeat(pending, fanout)
                candidates = (
                    np.add.reduceat(is_unresolved, starts, dtype=np.int64)[pending],
                    other[is_unresolved],
                )
                yield from self.answers(
                    child_depth,
                    query_ids[parent[pending]],
                    child[pending],
                    lower_bound[pending],
                    *candidates,
                )
