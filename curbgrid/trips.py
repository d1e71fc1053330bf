"""Definitions shared by all trip jobs: pickup and dropoff endpoints, and trip duration."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame

from curbgrid.functions import clock, sphere
from curbgrid.functions.scalars import is_valid_point


@dataclass(frozen=True)
class TripEnd:
    """A trip endpoint (pickup or dropoff) and its column names."""

    name: str

    @property
    def point(self) -> tuple[str, str]:
        """The longitude and latitude column names."""
        return self.column("longitude"), self.column("latitude")

    @property
    def is_valid(self) -> str:
        """A SQL predicate that is true if this endpoint has valid coordinates."""
        return is_valid_point(*self.point)

    def column(self, attribute: str) -> str:
        """Return this endpoint's column name for an attribute, such as ``pickup_zone``."""
        return f"{self.name}_{attribute}"


PICKUP = TripEnd("pickup")
DROPOFF = TripEnd("dropoff")
BOTH_ENDS = (PICKUP, DROPOFF)

DURATION_SECONDS = clock.seconds_between("pickup_datetime", "dropoff_datetime")
# Durations under a minute or over three hours mean the meter was started or stopped by mistake.
MIN_DURATION_SECONDS = 60
MAX_DURATION_SECONDS = 10_800
HAS_PLAUSIBLE_DURATION = f"""(dropoff_datetime - pickup_datetime
    BETWEEN {clock.interval(MIN_DURATION_SECONDS)} AND {clock.interval(MAX_DURATION_SECONDS)})"""
GREAT_CIRCLE_METRES = sphere.haversine_distance(*PICKUP.point, *DROPOFF.point)
METRES_PER_MILE = 1609.344


def trip_ends(trips: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each trip into a pickup row and a dropoff row in a single scan.

    The output has ``columns``, then ``side`` (the endpoint name), ``longitude``, ``latitude`` and ``time``.
    """
    stack_args = ", ".join(
        f"'{end.name}', {', '.join(end.point)}, {end.column('datetime')}"
        for end in BOTH_ENDS
    )
    return trips.selectExpr(
        *columns, f"stack(2, {stack_args}) AS (side, longitude, latitude, time)"
    )


def count_trip_ends(endpoints: DataFrame, *keys: str) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` in the output of ``trip_ends``, grouped by ``keys``."""
    flags = (f"IF(side = '{end.name}', 1L, 0L) AS {end.name}s" for end in BOTH_ENDS)
    counts_df = (
        endpoints.selectExpr(*keys, *flags).groupBy(*keys).sum("pickups", "dropoffs")
    )
    return counts_df.toDF(*keys, "pickups", "dropoffs")


def split_by_pickup_date(
    trips: DataFrame, split_date: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Split trips into those picked up before and on or after ``split_date``, dropping null pickup times."""
    cutoff = f"TIMESTAMP_NTZ '{split_date}'"
    return trips.where(f"pickup_datetime < {cutoff}"), trips.where(
        f"pickup_datetime >= {cutoff}"
    )
