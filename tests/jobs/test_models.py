"""Tests that the models outperform simple baselines on holdout trips without data leakage."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curbgrid.layers.zone_map import ZoneMap
from curbgrid.models import anomalies, destinations, duration, fares, forecast, stands
from curbgrid.sources.tables import TRIPS
from tests.comparing import assert_same_rows, by_sql
from tests.town import EAST, NORTH, make_trip, create_trips_df

SPLIT_DATE = pd.Timestamp(duration.FIRST_TEST_DAY)


def deduplicate_trips(trips: pd.DataFrame, **zone_columns: str) -> pd.DataFrame:
    """Keep rows with the lowest zone ID per endpoint. `zone_columns` maps pickup/dropoff to its zone ID column."""
    for side, column in zone_columns.items():
        min_zone_id = trips.groupby([f"{side}_longitude", f"{side}_latitude"])[
            column
        ].transform("min")
        trips = trips[trips[column] == min_zone_id]
    return trips


def test_duration_model_outperforms_median_baseline(spark, city):
    rows = by_sql("zoned_trips", city).to_pandas().query("60 <= seconds <= 10800")
    rows = deduplicate_trips(rows, pickup="pickup_objectid", dropoff="dropoff_objectid")
    train = rows[rows.pickup_datetime < SPLIT_DATE]
    holdout = rows[rows.pickup_datetime >= SPLIT_DATE]
    predictions = duration.trip_duration_model(spark, city).toArrow().to_pandas()
    labels = holdout[["trip_id", "seconds"]].values.tolist()
    assert_same_rows(predictions[["trip_id", "actual_seconds"]].values.tolist(), labels)
    mae = (predictions.predicted_seconds - predictions.actual_seconds).abs().mean()
    assert mae <= 0.4 * (holdout.seconds - train.seconds.median()).abs().mean()


def test_duration_model_does_not_leak_holdout_labels(town_trips, town_zones):
    def predict_with_duration(seconds: int):
        synthetic_dropoff = f"pickup_datetime + INTERVAL {seconds} SECOND"
        dropoff_expr = f"IF(pickup_datetime < '{SPLIT_DATE}', dropoff_datetime, {synthetic_dropoff})"
        trips = town_trips.withColumn("dropoff_datetime", F.expr(dropoff_expr))
        return (
            duration.predict_holdout_durations(trips, town_zones, SPLIT_DATE.date())
            .drop("actual_seconds")
            .collect()
        )

    predictions = predict_with_duration(100)
    assert all(0 < row.predicted_seconds < math.inf for row in predictions)
    assert_same_rows(predict_with_duration(9000), predictions)


def test_models_fall_back_to_defaults_without_training_data(spark, town_zones):
    trips = create_trips_df(spark, [make_trip(1, EAST, NORTH)])
    split_date = datetime.date(2024, 3, 4)
    duration_row = duration.predict_holdout_durations(
        trips, town_zones, split_date
    ).first()
    assert duration_row.predicted_seconds == duration.DEFAULT_SECONDS
    destination_row = destinations.predict_holdout_destinations(
        trips, town_zones, split_date
    ).first()
    assert destination_row.predicted == [1, 2, 3, 4, 5]
    predictions = forecast.forecast_week(trips, town_zones, split_date)
    assert tuple(
        predictions.selectExpr("count(*)", "sum(actual)", "max(forecast)").first()
    ) == (15 * 168, 1, 0.0)


def test_destination_model_outperforms_popularity_baseline(spark, city):
    rows = by_sql("zoned_trips", city).to_pandas()
    train = rows[rows.pickup_datetime < SPLIT_DATE]
    holdout = rows[rows.pickup_datetime >= SPLIT_DATE]
    predictions = destinations.dropoff_zone_model(spark, city).collect()
    examples = holdout[
        ["trip_id", "pickup_objectid", "dropoff_objectid"]
    ].values.tolist()
    assert_same_rows([row[:3] for row in predictions], examples)
    assert all(len(set(row.predicted)) == 5 for row in predictions)
    top_zones = train.dropoff_objectid.value_counts().index[:5]
    hits = sum(row.dropoff_objectid in row.predicted for row in predictions)
    assert hits >= 1.25 * holdout.dropoff_objectid.isin(top_zones).sum()


def test_forecast_outperforms_seasonal_naive_baseline(spark, city):
    rows = by_sql("zoned_pickups", city).to_pandas()
    counts = rows.groupby(["objectid", rows.pickup_datetime.dt.floor("h")]).size()
    result = forecast.zone_demand_forecast(spark, city).toArrow().to_pandas()

    def get_pickup_counts(hours: pd.Series) -> np.ndarray:
        return counts.reindex(
            pd.MultiIndex.from_arrays([result.objectid, hours]), fill_value=0
        ).to_numpy()

    zone_count = by_sql("trips_per_zone", city).num_rows
    assert len(result.drop_duplicates(["objectid", "hour_start"])) == 168 * zone_count
    assert (result.actual == get_pickup_counts(result.hour_start)).all() and (
        result.forecast >= 0
    ).all()
    last_week = get_pickup_counts(result.hour_start - pd.Timedelta(weeks=1))
    assert ((result.forecast - result.actual) ** 2).sum() <= 0.9 * (
        (last_week - result.actual) ** 2
    ).sum()


def test_forecast_does_not_leak_target_week(town_trips, town_zones):
    history = town_trips.where(f"pickup_datetime < '{forecast.FORECAST_WEEK}'")
    with_week, without_week = (
        forecast.forecast_week(trips, town_zones, forecast.FORECAST_WEEK)
        for trips in (town_trips, history)
    )
    assert_same_rows(with_week.drop("actual"), without_week.drop("actual"))


def test_forecast_uses_old_history_and_is_robust_to_outlier_dates(spark, town_zones):
    mondays = [
        datetime.datetime(2023, 5, 1, 8) + datetime.timedelta(weeks=n) for n in range(3)
    ]
    outliers = [
        datetime.datetime(1990, 1, 1, 8) + datetime.timedelta(weeks=n) for n in range(6)
    ]
    trips = create_trips_df(
        spark,
        [
            make_trip(1, EAST, at=pickup_time)
            for pickup_time in mondays * 100 + outliers
        ],
    )
    predictions = forecast.forecast_week(trips, town_zones, forecast.FORECAST_WEEK)
    (nonzero_row,) = predictions.where("forecast > 0").collect()
    assert (nonzero_row.objectid, nonzero_row.hour_start) == (
        3,
        datetime.datetime(2024, 3, 4, 8),
    )
    assert nonzero_row.forecast == pytest.approx(100, rel=0.05)


def test_constant_distance_yields_no_tariff_regardless_of_partitioning(
    spark, town_zones
):
    rows = [
        make_trip(
            n, EAST, seconds=120 + 17 * n, trip_distance=0.8, fare_amount=5 + n % 9
        )
        for n in range(44)
    ]
    for num_partitions in (3, 4, 7):
        assert fares.fit_tariffs(
            create_trips_df(spark, rows).repartition(num_partitions), town_zones
        ).isEmpty()


def test_tariff_fit_recovers_coefficients_unless_features_are_collinear(
    spark, town_zones
):
    def make_metered_trip(pickup, miles, minutes):
        fare = 2.5 + 2 * miles + 0.4 * minutes
        return make_trip(
            1, pickup, seconds=60 * minutes, trip_distance=miles, fare_amount=fare
        )

    independent = [make_metered_trip(EAST, 1 + n % 7, 2 + n % 11) for n in range(30)]
    collinear = [make_metered_trip(NORTH, 0.1 * n, 0.3 * n) for n in range(10, 60)]
    (fit,) = fares.fit_tariffs(
        create_trips_df(spark, independent + collinear), town_zones
    ).collect()
    assert fit == pytest.approx((3, 30, 2.5, 2, 0.4, 0), abs=1e-6)


@pytest.mark.parametrize("tables", ["town", "city"])
def test_stand_sites_converge_to_pickup_cluster_centroids(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = deduplicate_trips(
        by_sql("zoned_pickups", data_dir).to_pandas(), pickup="objectid"
    )
    points = (
        rows.pickup_longitude * 84_200 + 1j * rows.pickup_latitude * 111_200
    ).to_numpy()
    sites = stands.taxi_stand_sites(spark, data_dir).toArrow().to_pandas()
    assert sites.sort_values(["longitude", "latitude"]).site.tolist() == list(
        range(1, 51)
    )

    centroids = (sites.longitude * 84_200 + 1j * sites.latitude * 111_200).to_numpy()
    squared_distances = abs(points[:, None] - centroids) ** 2
    labels = squared_distances.argmin(axis=1)
    assert (
        sites.pickups.tolist() == np.bincount(labels).tolist()
        and sites.pickups.min() >= 1
    )
    costs = [math.fsum(squared_distances[labels == site, site]) for site in range(50)]
    assert sites.cost.tolist() == pytest.approx(costs, abs=1e-6)
    assert sites.cost.sum() <= 0.04 * (abs(points - points.mean()) ** 2).sum()
    recentred_cost = sum(
        (abs(points[labels == n] - points[labels == n].mean()) ** 2).sum()
        for n in range(50)
    )
    assert recentred_cost > 0.99 * sites.cost.sum()


def test_injected_anomalies_are_detected(spark, city):
    trips = TRIPS.read(spark, city)
    # Inject synthetic anomalies by inflating distances, fares and durations.
    with_anomalies = trips.withColumns(
        {
            "trip_distance": F.expr(
                "IF(trip_id % 200 = 1, 6 * trip_distance + 5, trip_distance)"
            ),
            "fare_amount": F.expr(
                "IF(trip_id % 200 = 2, 6 * fare_amount + 20, fare_amount)"
            ),
            "dropoff_datetime": F.expr(
                "dropoff_datetime + IF(trip_id % 200 = 3, 5, 0) * INTERVAL 1 HOUR"
            ),
        }
    )
    scores = (
        anomalies.score_trips(with_anomalies, ZoneMap.read(spark, city))
        .toArrow()
        .to_pandas()
    )
    for remainder, reason in ((1, "distance"), (2, "fare"), (3, "duration")):
        assert (scores[scores.trip_id % 200 == remainder].reason == reason).mean() > 0.9
    assert scores[scores.trip_id % 200 > 3].reason.notna().mean() < 0.05


def test_every_zoned_trip_is_scored_once(spark, town):
    labels = by_sql("trips_single_zone", town).select(
        ["trip_id", "pickup_objectid", "dropoff_objectid"]
    )
    scores = anomalies.trip_anomaly_scores(spark, town).collect()
    assert_same_rows([row[:3] for row in scores], labels.drop_null())
    assert all(row.score is None or 0 <= row.score < math.inf for row in scores)
