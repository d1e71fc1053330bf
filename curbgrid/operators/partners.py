"""Flag the trips in a time block that have a matching trip, stopping at each trip's first match."""

from itertools import product

import numpy as np

from curbgrid.operators.runs import runs

PAIRS_PER_BATCH = 1 << 18
# Hash the grid cells of both endpoints into one key. Collisions add comparisons but never lose a match.
_STRIDES = 65_521 ** np.arange(4, dtype=np.int64)


def has_matching_trip(
    ids: np.ndarray,
    times: np.ndarray,
    coords: np.ndarray,
    max_gap: int,
    radius: float,
    max_comparisons: float,
) -> np.ndarray | None:
    """Flag trips within ``max_gap`` in time and ``radius`` at both endpoints of a trip with another id.

    ``coords`` is indexed by endpoint, axis and trip. Each endpoint is projected along the dominant axis
    onto a grid with cells twice as wide as the radius, so a match must lie in one of the four cells around
    the nearest corner. Returns ``None`` if the average comparisons per trip would exceed ``max_comparisons``.
    """
    num_trips = len(ids)
    projected = np.concatenate(
        [np.delete(end, np.abs(end).sum(axis=1).argmax(), axis=0) for end in coords]
    )
    scaled = projected / (2 * radius * (1 + 1e-6))
    cells = np.floor(scaled)
    route_keys, route_idx = np.unique(
        _STRIDES @ cells.astype(np.int64), return_inverse=True
    )
    unique_times, time_idx = np.unique(times, return_inverse=True)
    windows = np.searchsorted(
        unique_times, [unique_times - max_gap, unique_times + max_gap + 1]
    )
    keys = route_idx * len(unique_times) + time_idx
    order = np.argsort(keys)
    ids, route_idx, time_idx, keys, coords = (
        x.take(order, axis=-1) for x in (ids, route_idx, time_idx, keys, coords)
    )
    neighbour_offsets = np.where(scaled - cells < 0.5, -1, 1).T[order] * _STRIDES

    has_match = np.zeros(num_trips, bool)
    budget = max_comparisons * num_trips
    for offset_mask in product((0, 1), repeat=len(_STRIDES)):
        pending = np.flatnonzero(~has_match)
        probe_keys = (
            route_keys[route_idx[pending]] + neighbour_offsets[pending] @ offset_mask
        )
        probe_idx = np.searchsorted(route_keys, probe_keys)
        exists = route_keys[np.minimum(probe_idx, len(route_keys) - 1)] == probe_keys
        pending = pending[exists]
        starts, stops = np.searchsorted(
            keys, probe_idx[exists] * len(unique_times) + windows[:, time_idx[pending]]
        )
        scan_width = 1
        while (is_active := (starts < stops) & ~has_match[pending]).any():
            pending = pending[is_active]
            starts = starts[is_active]
            stops = stops[is_active]
            scan_width = max(min(2 * scan_width, PAIRS_PER_BATCH // len(pending)), 1)
            counts = np.minimum(stops - starts, scan_width)
            left, right = np.repeat(pending, counts), runs(starts, counts)
            if (budget := budget - len(left)) < 0:
                return None
            is_match = ids[left] != ids[right]
            for end in coords:
                is_match &= (
                    np.sqrt(sum((axis[left] - axis[right]) ** 2 for axis in end))
                    <= radius
                )
            has_match[left[is_match]] = has_match[right[is_match]] = True
            starts = starts + counts
    return has_match[np.argsort(order)]
