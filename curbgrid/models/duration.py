"""Predict trip duration from the pickup location, dropoff location and pickup time."""

import datetime
import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.functions import clock, grid
from curbgrid.functions.scalars import clamp
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.operators.lookup import Lookup
from curbgrid.runtime import checkpoint_with_metrics
from curbgrid.sources.tables import TRIPS
from curbgrid.trips import (
    BOTH_ENDS,
    DROPOFF,
    HAS_PLAUSIBLE_DURATION,
    MAX_DURATION_SECONDS,
    MIN_DURATION_SECONDS,
    PICKUP,
    DURATION_SECONDS,
    GREAT_CIRCLE_METRES,
    split_by_pickup_date,
)

FIRST_TEST_DAY = datetime.date(2024, 2, 26)
# Cells of about 1.8 km by 1.2 km.
AREA_LEVEL = 14
# Prior weight: an effect estimated from this many trips is shrunk by half.
PRIOR_TRIPS = 10
# Fallback prediction when the training set is empty.
DEFAULT_SECONDS = 600

_LOG_METRES = f"ln({GREAT_CIRCLE_METRES} + 100D)"
_MIDPOINT = [
    f"(({a} + {b}) * 0.5D)" for a, b in zip(PICKUP.point, DROPOFF.point, strict=True)
]
_FACTORS = {
    "distance_band": "floor(log_metres * 5D)",
    "hour_of_day": clock.hour_of_day_type("pickup_datetime"),
    "area_halfway": grid.point_cell(*_MIDPOINT, AREA_LEVEL),
    "area_at_start": grid.point_cell(*PICKUP.point, AREA_LEVEL),
}


@dataclass(frozen=True)
class DurationModel:
    """Linear regression of log duration on log distance, plus one effect table per factor.

    Each table holds the mean residuals after applying the regression and the preceding tables,
    shrunk toward zero for factor values with few trips.
    """

    intercept: float
    slope: float
    effects: dict[str, Lookup]

    @classmethod
    def fit(cls, trips: DataFrame) -> Self:
        """Fit the model in a single pass. Trips must have valid endpoints and a positive duration."""
        groups, moments = checkpoint_with_metrics(
            _with_factors(trips)
            .groupBy(*_FACTORS)
            .agg(
                F.count("*").alias("n"),
                F.avg("log_metres").alias("x"),
                F.expr(f"avg(ln({DURATION_SECONDS})) AS y"),
            ),
            **{
                name: f"sum(n * {' * '.join(name)}) / sum(n)"
                for name in ("x", "y", "xx", "xy")
            },
        )
        if moments["y"] is None:
            return cls(math.log(DEFAULT_SECONDS), 0.0, {})
        variance = moments["xx"] - moments["x"] ** 2
        slope = (
            (moments["xy"] - moments["x"] * moments["y"]) / variance
            if variance > 1e-9
            else 0.0
        )
        intercept = moments["y"] - slope * moments["x"]

        effects = {}
        groups = groups.withColumn("y", F.col("y") - intercept - slope * F.col("x"))
        for factor in _FACTORS:
            shrunk_effect = F.expr(f"sum(n * y) / (sum(n) + {PRIOR_TRIPS}) AS effect")
            effects[factor] = Lookup.of(groups.groupBy(factor).agg(shrunk_effect))
            with_effect = effects[factor].join(groups, [factor])
            groups = with_effect.withColumn("y", F.expr("y - effect")).drop("effect")
        return cls(intercept, slope, effects)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, using only the trips' coordinates and pickup time."""
        scored = _with_factors(trips).withColumn(
            "_log", self.intercept + self.slope * F.col("log_metres")
        )
        for factor, effect_table in self.effects.items():
            scored = effect_table.join(scored, [factor], how="left")
            scored = scored.withColumn(
                "_log", F.expr("_log + coalesce(effect, 0D)")
            ).drop("effect")
        seconds = clamp(
            "rint(exp(_log))", f"{MIN_DURATION_SECONDS}D", f"{MAX_DURATION_SECONDS}D"
        )
        return scored.selectExpr(*trips.columns, f"{seconds} AS predicted_seconds")


def _with_factors(trips: DataFrame) -> DataFrame:
    with_distance = trips.withColumn("log_metres", F.expr(_LOG_METRES))
    return with_distance.selectExpr(
        "*", *(f"coalesce({sql}, -1) AS {name}" for name, sql in _FACTORS.items())
    )


def predict_holdout_durations(
    trips: DataFrame, zones: ZoneMap, first_test_day: datetime.date
) -> DataFrame:
    """Train on zoned trips before ``first_test_day``; return actual and predicted durations for the rest."""
    valid_trips = zones.zoned(trips.where(HAS_PLAUSIBLE_DURATION), *BOTH_ENDS)
    train_trips, test_trips = split_by_pickup_date(valid_trips, first_test_day)
    return (
        DurationModel.fit(train_trips)
        .predict(test_trips)
        .selectExpr(
            "trip_id",
            "pickup_datetime",
            f"{DURATION_SECONDS} AS actual_seconds",
            "predicted_seconds",
        )
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual trip durations for the last two weeks, training on earlier weeks."""
    zones = ZoneMap.read(spark, data_dir)
    return predict_holdout_durations(TRIPS.read(spark, data_dir), zones, FIRST_TEST_DAY)
