"""Count trips that could have shared a cab with another trip close in pickup time, origin and destination.

Only the existence of a match matters, so trip pairs are not materialised. Trips are shuffled once into
time *blocks* with an overlap margin on either side, and a task searches the block for each trip's first match.

Skewed blocks that are too expensive for one task fall back to joins. Their trips are grouped into
*cells* small enough that any two trips in the same cell match. If a cell has at least two distinct trip ids,
all of its trips are shareable, so dense clusters need no comparisons. Cells with a single trip id are compared
with the bounding spheres of a limited number of neighbouring cells. Individual trips are compared only
where those bounds straddle a match threshold.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.functions import clock, sphere
from curbgrid.operators.lookup import Lookup
from curbgrid.operators.partners import has_matching_trip
from curbgrid.operators.proximity import (
    bucket_coordinates,
    bucket_ranges,
    bucket_sql,
    with_buckets,
)
from curbgrid.runtime import checkpoint, checkpoint_with_metrics, repartition_by_keys
from curbgrid.sources.tables import TRIPS
from curbgrid.trips import DROPOFF, PICKUP

MATCH_WINDOW_SECONDS = 300
MATCH_RADIUS_METRES = 200.0
# A slot is as long as the match window, so a block needs a one-slot margin on each side.
SLOTS_PER_BLOCK = 12
TRIPS_PER_TASK = 1_000_000
# A block is treated as skewed if it exceeds this trip count or this average number of comparisons per trip.
MAX_BLOCK_TRIPS = 1_000_000
MAX_COMPARISONS_PER_TRIP = 1000
# Bucket size along each axis: small enough to scan, yet large enough that a search touches few buckets.
CELLS_PER_BUCKET = 16
SLOTS_PER_BUCKET = 8

_CELL_KEYS = ("block", "pickup_date", "slot", "start_cube", "end_cube")
_OTHER_CELL_KEYS = tuple(f"other_{name}" for name in _CELL_KEYS)
_BOUNDING_SPHERE_COLUMNS = ("starts", "ends")
# Trips in a block's margins are only match candidates; they are counted in their primary block.
_IS_PRIMARY_BLOCK = f"(slot DIV {SLOTS_PER_BLOCK} = block)"


def count_shareable_trips(
    trips: DataFrame,
    seconds: int = MATCH_WINDOW_SECONDS,
    radius_m: float = MATCH_RADIUS_METRES,
) -> DataFrame:
    """Count the ``trips`` with valid endpoints per pickup date, and how many of them are ``shareable``.

    A trip is shareable if a trip with a different ``trip_id`` is picked up within ``seconds`` of it, and
    starts and ends within ``radius_m`` of its origin and destination respectively.
    """
    limits = _Limits(seconds, radius_m)
    block_trips = limits.deal_to_blocks(trips)
    block_sizes = Lookup.of(
        block_trips.groupBy("block").count(), trips="coalesce(sum(count), 0L)"
    )
    oversized = block_sizes.where(f"count > {MAX_BLOCK_TRIPS}").select("block")
    num_tasks = math.ceil(block_sizes.totals["trips"] / TRIPS_PER_TASK)
    partitioned = repartition_by_keys(
        oversized.join(block_trips, ["block"], how="left_anti"),
        "block",
        at_least=num_tasks,
    )
    block_counts = checkpoint(
        _count_in_blocks(limits.place_in_cells(partitioned), limits)
    )
    counts = block_counts.where("shareable IS NOT NULL").drop("block")
    aborted_blocks = block_counts.where("shareable IS NULL").select("block")
    skewed_blocks = Lookup.of(oversized.rows.union(aborted_blocks), blocks="count(*)")
    if skewed_blocks.totals["blocks"]:
        skewed_trips = limits.place_in_cells(
            skewed_blocks.join(block_trips, ["block"], how="left_semi")
        )
        counts = counts.union(_count_by_cells(skewed_trips, limits))
    return counts.groupBy("pickup_date").agg(
        F.sum("trips").alias("trips"), F.sum("shareable").alias("shareable")
    )


def _count_in_blocks(rows: DataFrame, limits: "_Limits") -> DataFrame:
    """Count ``trips`` and ``shareable`` per block and date; the latter is null if the comparison limit is exceeded."""
    search_args = (
        limits.seconds * 10**6,
        sphere.metres_to_chord(limits.metres),
        MAX_COMPARISONS_PER_TRIP,
    )
    axis_columns = {
        f"{end}_{axis}": f"{end}.{axis}"
        for end in ("origin", "destination")
        for axis in sphere.AXES
    }

    def count_block(block: pa.Table) -> pa.Table:
        has_id = block["trip_id"].is_valid()
        valid_trips = block.filter(has_id)
        endpoints = np.stack(
            [valid_trips[name].to_numpy() for name in axis_columns]
        ).reshape(2, 3, len(valid_trips))
        has_match = has_matching_trip(
            valid_trips["trip_id"].to_numpy(),
            valid_trips["time"].to_numpy(),
            endpoints,
            *search_args,
        )
        shareable = pa.nulls(len(block), pa.int64())
        if has_match is not None:
            flags = np.zeros(len(block), np.int64)
            flags[has_id.to_numpy()] = has_match
            shareable = pa.array(flags)
        keys = ["block", "pickup_date"]
        primary_trips = (
            block.select(keys)
            .append_column("shareable", shareable)
            .filter(block["is_own"])
        )
        counts = primary_trips.group_by(keys, use_threads=False).aggregate(
            [([], "count_all"), ("shareable", "sum")]
        )
        return counts.select([*keys, "count_all", "shareable_sum"]).rename_columns(
            [*keys, "trips", "shareable"]
        )

    coordinates = (f"{value} AS {name}" for name, value in axis_columns.items())
    return (
        rows.selectExpr(
            "block",
            "pickup_date",
            "trip_id",
            "time",
            f"{_IS_PRIMARY_BLOCK} AS is_own",
            *coordinates,
        )
        .groupBy("block")
        .applyInArrow(
            count_block,
            "block bigint, pickup_date date, trips bigint, shareable bigint",
        )
    )


def _count_by_cells(rows: DataFrame, limits: "_Limits") -> DataFrame:
    """Return partial ``pickup_date, trips, shareable`` counts, using joins that handle blocks of any size."""
    cells = Lookup.of(_aggregate_bounds(rows, *_CELL_KEYS))
    primary_cells = cells.rows.where(_IS_PRIMARY_BLOCK)
    other_cells = cells.prefixed("other_").select(
        "*", f"{limits.bucket_of_other} AS _bucket"
    )
    singleton_cells = limits.with_buckets_around(
        primary_cells.where("low_id = high_id")
    )
    cell_matches, metrics = checkpoint_with_metrics(
        other_cells.join(singleton_cells, ["_bucket"], limits.may_hold_partner)
        .groupBy(*_CELL_KEYS, "trips")
        .agg(F.expr(f"bool_or({limits.all_are_near}) AS certain")),
        doubtful="count_if(NOT certain)",
    )
    matched_counts = cell_matches.where("certain").select("pickup_date", "trips")
    if metrics["doubtful"]:
        ambiguous_cells = cells.rows.join(
            cell_matches.where("NOT certain"), list(_CELL_KEYS), "left_semi"
        )
        search_buckets = Lookup.of(limits.with_buckets_around(ambiguous_cells))
        candidate_pairs = search_buckets.join(
            other_cells.rows, ["_bucket"], limits.may_hold_partner
        )
        matched_counts = matched_counts.union(
            _count_exact_matches(rows, candidate_pairs, limits)
        )
    intra_cell_counts = primary_cells.selectExpr(
        "pickup_date", "trips", "IF(low_id < high_id, trips, 0L) AS shareable"
    )
    return intra_cell_counts.union(
        matched_counts.selectExpr("pickup_date", "0L", "trips")
    )


@dataclass(frozen=True)
class _Limits:
    """Time and distance thresholds for a match, and the cells, buckets and SQL predicates derived from them."""

    seconds: int
    metres: float

    def deal_to_blocks(self, trips: DataFrame) -> DataFrame:
        """Assign each valid trip to its primary ``block`` and replicate it to any block whose margin covers it."""
        valid_trips = trips.where(
            f"{PICKUP.is_valid} AND {DROPOFF.is_valid} AND pickup_datetime IS NOT NULL"
        )
        slot = clock.period("pickup_datetime", self.seconds)
        blocks = f"sequence(({slot} - 1) DIV {SLOTS_PER_BLOCK}, ({slot} + 1) DIV {SLOTS_PER_BLOCK})"
        return valid_trips.selectExpr(
            "trip_id",
            "pickup_datetime",
            *PICKUP.point,
            *DROPOFF.point,
            f"explode({blocks}) AS block",
        )

    def place_in_cells(self, block_trips: DataFrame) -> DataFrame:
        cube_side = sphere.max_cube_side(self.metres)
        return block_trips.selectExpr(
            "block",
            "trip_id",
            f"{clock.to_microseconds('pickup_datetime')} AS time",
            f"{sphere.to_vector(*PICKUP.point)} AS origin",
            f"{sphere.to_vector(*DROPOFF.point)} AS destination",
            "date(pickup_datetime) AS pickup_date",
            f"{clock.period('pickup_datetime', self.seconds)} AS slot",
            f"{sphere.cube('origin', cube_side)} AS start_cube",
            f"{sphere.cube('destination', cube_side)} AS end_cube",
        )

    def with_buckets_around(self, cells: DataFrame) -> DataFrame:
        ranges = {("slot - 1", "slot + 1"): SLOTS_PER_BUCKET}
        for column in _BOUNDING_SPHERE_COLUMNS:
            ranges |= bucket_ranges(
                column, f"{column}.radius + {self._reach}", self._bucket_side
            )
        return with_buckets(cells, ranges)

    @property
    def bucket_of_other(self) -> str:
        coordinates = {"other_slot": SLOTS_PER_BUCKET}
        for column in _BOUNDING_SPHERE_COLUMNS:
            coordinates |= bucket_coordinates(f"other_{column}", self._bucket_side)
        return bucket_sql(coordinates)

    @property
    def may_hold_partner(self) -> str:
        """SQL predicate: the other group may contain a match for a single-id group. Exact for single points."""
        conditions = (
            f"{sphere.min_chord_distance(column, f'other_{column}')} <= {self._reach}"
            for column in _BOUNDING_SPHERE_COLUMNS
        )
        return f"""greatest(other_earliest - latest, earliest - other_latest) <= {self.seconds * 10**6}
            AND (other_low_id != low_id OR other_high_id != low_id) AND {" AND ".join(conditions)}"""

    @property
    def all_are_near(self) -> str:
        conditions = (
            f"{sphere.max_chord_distance(column, f'other_{column}')} <= {self._reach}"
            for column in _BOUNDING_SPHERE_COLUMNS
        )
        return f"""greatest(other_latest - earliest, latest - other_earliest) <= {self.seconds * 10**6}
            AND {" AND ".join(conditions)}"""

    @property
    def _reach(self) -> str:
        return f"{sphere.metres_to_chord(self.metres)!r}D"

    @property
    def _bucket_side(self) -> float:
        return CELLS_PER_BUCKET * sphere.max_cube_side(self.metres)


def _aggregate_bounds(rows: DataFrame, *keys: str) -> DataFrame:
    """Aggregate each group's trip count and the bounds of its ids, times, origins and destinations."""
    return rows.groupBy(*keys).agg(
        F.count("*").alias("trips"),
        F.min("trip_id").alias("low_id"),
        F.max("trip_id").alias("high_id"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
        F.expr(sphere.bounding_sphere_agg("origin")).alias("starts"),
        F.expr(sphere.bounding_sphere_agg("destination")).alias("ends"),
    )


def _count_exact_matches(
    rows: DataFrame, candidate_pairs: DataFrame, limits: _Limits
) -> DataFrame:
    """Return ``pickup_date, trips`` for the points with a confirmed match in a candidate pair of cells."""
    pairs = Lookup.of(candidate_pairs.select(*_CELL_KEYS, *_OTHER_CELL_KEYS))
    point_keys = [*_CELL_KEYS, "time", "origin", "destination"]
    candidate_cells = pairs.narrowed(
        lambda df: df.select(*_CELL_KEYS).union(df.select(*_OTHER_CELL_KEYS))
    )
    points = Lookup.of(
        _aggregate_bounds(
            candidate_cells.join(rows, _CELL_KEYS, how="left_semi"), *point_keys
        )
    )
    probe_points = pairs.join(points.rows, _CELL_KEYS)
    matched = points.prefixed("other_").join(
        probe_points, _OTHER_CELL_KEYS, limits.may_hold_partner
    )
    return (
        matched.select(*point_keys, "trips").distinct().select("pickup_date", "trips")
    )


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips per day that have another trip within five minutes and 200 m at both endpoints."""
    return count_shareable_trips(TRIPS.read(spark, data_dir))
