"""Score trips for anomalous distance, duration or fare relative to their zone pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.analytics.flows import ZONE_PAIR_KEYS
from curbgrid.functions.scalars import finite_or_null
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.operators.lookup import Lookup
from curbgrid.plans.assurance import with_single_zones
from curbgrid.runtime import checkpoint
from curbgrid.sources.tables import TRIPS
from curbgrid.trips import DURATION_SECONDS, GREAT_CIRCLE_METRES

# Each measure's SQL expression and asinh scale, below which differences are absolute rather than relative.
MEASURES = {
    "distance": ("trip_distance", 0.5),
    "duration": (DURATION_SECONDS, 120.0),
    "fare": ("fare_amount", 3.0),
}
# Shrinkage prior: a zone pair's statistics get weight 0.5 at this trip count, and 0 below it.
PRIOR_TRIPS = 8
MIN_SCALE = 0.1
ANOMALY_THRESHOLD = 4.0
QUANTILE_ACCURACY = 1000

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def score_trips(
    trips: DataFrame, zones: ZoneMap, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return one row per trip with both pickup and dropoff zones, with a signed score for each measure.

    Scores are robust z-scores on an asinh scale, which is log-like but handles zero and negative
    values. The baseline is the median for trips of similar great-circle distance, adjusted by the zone
    pair's median residual. Using medians and quartiles prevents outliers from masking themselves.
    ``score`` is the largest absolute score of the three, and ``reason`` names that measure if it
    reaches ``threshold``.
    """
    zoned_df = with_single_zones(trips, zones).dropna(subset=list(ZONE_PAIR_KEYS))
    measures_df = checkpoint(
        zoned_df.selectExpr(
            "trip_id",
            *ZONE_PAIR_KEYS,
            f"coalesce(floor(ln({GREAT_CIRCLE_METRES} + 100D) * 5D), 0L) AS length_band",
            *(
                f"asinh({finite_or_null(expr)} / {scale}D) AS {name}"
                for name, (expr, scale) in MEASURES.items()
            ),
        )
    )

    with_band_stats_df = _compute_robust_stats(measures_df, "length_band").join(
        measures_df, ["length_band"]
    )
    measures_df = with_band_stats_df.selectExpr(
        "trip_id",
        *ZONE_PAIR_KEYS,
        *(f"{name} - {name}_median AS {name}" for name in MEASURES),
        *(f"{name}_scatter AS {name}_broad" for name in MEASURES),
    )
    weight = f"IF(trips >= {PRIOR_TRIPS}, trips / (trips + {PRIOR_TRIPS}), 0D)"
    scores = (f"""({name} - {weight} * {name}_median)
            / greatest({weight} * {name}_scatter + (1D - {weight}) * {name}_broad, {MIN_SCALE}D)
            AS {name}_score""" for name in MEASURES)
    reason_cases = " ".join(
        f"WHEN score = abs({name}_score) THEN '{name}'" for name in MEASURES
    )
    return (
        _compute_robust_stats(measures_df, *ZONE_PAIR_KEYS)
        .join(measures_df, ZONE_PAIR_KEYS)
        .selectExpr("trip_id", *ZONE_PAIR_KEYS, *scores)
        .withColumn("score", F.greatest(*(F.abs(f"{name}_score") for name in MEASURES)))
        .withColumn(
            "reason",
            F.expr(f"CASE WHEN score < {threshold}D THEN NULL {reason_cases} END"),
        )
    )


def _compute_robust_stats(df: DataFrame, *keys: str) -> Lookup:
    """Compute per-group trip counts and each measure's ``_median`` and ``_scatter`` (normalised IQR)."""
    quartiles = (
        F.percentile_approx(name, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias(name)
        for name in MEASURES
    )
    return Lookup.of(
        df.groupBy(*keys)
        .agg(F.count("*").alias("trips"), *quartiles)
        .selectExpr(
            *keys,
            "trips",
            *(f"{name}[1] AS {name}_median" for name in MEASURES),
            *(
                f"({name}[2] - {name}[0]) / {_IQR_PER_STDDEV}D AS {name}_scatter"
                for name in MEASURES
            ),
        )
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distance, duration and fare anomaly scores for selecting trips to inspect."""
    return score_trips(TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir))
