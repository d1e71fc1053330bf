"""Estimate the effective tariff of each pickup zone."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.layers.zone_map import ZoneMap
from curbgrid.sources.tables import TRIPS
from curbgrid.trips import HAS_PLAUSIBLE_DURATION, PICKUP, DURATION_SECONDS

MIN_TRIPS = 30
MAX_MILES = 100
MAX_FARE = 300
# If the squared correlation of miles and minutes is this close to 1, their rates aren't identifiable.
COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(
    trips: DataFrame, zones: ZoneMap, min_trips: int = MIN_TRIPS
) -> DataFrame:
    """Fit ``base_fare``, ``per_mile`` and ``per_minute`` for each pickup zone by least squares.

    A single aggregation computes each zone's means and covariances, which give the coefficients in
    closed form. Zones with too few trips or no unique solution are excluded.
    """
    valid_trips = trips.where(
        f"""{HAS_PLAUSIBLE_DURATION} AND trip_distance > 0 AND trip_distance <= {MAX_MILES}
        AND fare_amount > 0 AND fare_amount <= {MAX_FARE}"""
    )
    variables = {
        "miles": "trip_distance",
        "minutes": f"{DURATION_SECONDS} / 60D",
        "fare": "fare_amount",
    }
    moments = (
        zones.match(valid_trips, PICKUP)
        .selectExpr(
            "objectid", *(f"{sql} AS {name}" for name, sql in variables.items())
        )
        .groupBy("objectid")
        .agg(
            F.count("*").alias("trips"),
            # Compare min and max: merging partial aggregates can give a constant a tiny nonzero variance.
            F.expr(
                "min(miles) < max(miles) AND min(minutes) < max(minutes) AS both_vary"
            ),
            *(F.avg(name).alias(name) for name in variables),
            *(
                F.covar_pop(a, b).alias(f"{a}_{b}")
                for a, b in combinations_with_replacement(variables, 2)
            ),
        )
    )
    determinant = "(miles_miles * minutes_minutes - miles_minutes * miles_minutes)"
    return (
        moments.where(f"trips >= {min_trips} AND both_vary")
        .where(
            f"{determinant} > {COLLINEARITY_TOLERANCE}D * miles_miles * minutes_minutes"
        )
        .selectExpr(
            "*",
            f"(miles_fare * minutes_minutes - minutes_fare * miles_minutes) / {determinant} AS per_mile",
            f"(minutes_fare * miles_miles - miles_fare * miles_minutes) / {determinant} AS per_minute",
        )
        .selectExpr(
            "objectid",
            "trips",
            "fare - per_mile * miles - per_minute * minutes AS base_fare",
            "per_mile",
            "per_minute",
            "sqrt(greatest(fare_fare - per_mile * miles_fare - per_minute * minutes_fare, 0D)) AS rmse",
        )
    )


def zone_fare_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pickup zone's base fare, per-mile rate and per-minute rate from charged fares."""
    return fit_tariffs(TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir))
