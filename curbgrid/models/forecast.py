"""Forecast each zone's hourly pickups for a week."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.functions import clock
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.runtime import checkpoint
from curbgrid.sources.tables import TRIPS
from curbgrid.trips import PICKUP

FORECAST_WEEK = datetime.date(2024, 3, 4)
# Days below this fraction of the typical daily volume are outliers and don't count as service days.
MIN_DAILY_VOLUME_SHARE = 0.1
# Prior weights: at this many pickups, a zone's deviation from citywide seasonality is shrunk by half.
# Applied first per hour and day type (workday or weekend), then per hour and day of the week.
PRIOR_PICKUPS_PER_DAY_TYPE = 15
PRIOR_PICKUPS_PER_WEEKDAY = 150


def forecast_week(
    trips: DataFrame, zones: ZoneMap, first_day: datetime.date
) -> DataFrame:
    """Return each zone's ``forecast`` and ``actual`` pickups for the 168 hours from ``first_day``.

    The baseline is the citywide weekly seasonality scaled to the zone's volume. The zone's own
    seasonality gets more weight the more history it has. All earlier trips are used for training.
    """
    start = f"TIMESTAMP_NTZ '{first_day}'"
    hour_offset = f"{clock.period('pickup_datetime', clock.SECONDS_PER_HOUR)} - {clock.period(start, clock.SECONDS_PER_HOUR)}"
    hourly_counts = checkpoint(
        zones.match(
            trips.where(f"pickup_datetime < {start} + INTERVAL '7' DAY"), PICKUP
        )
        .groupBy("objectid", F.expr(hour_offset).alias("hour"))
        .count()
    )
    slot_counts = hourly_counts.selectExpr(
        "objectid",
        f"int(pmod(hour, {clock.HOURS_PER_WEEK})) AS slot",
        "IF(hour < 0, count, 0L) AS seen",
        "IF(hour < 0, 0L, count) AS actual",
    )
    zero_filled_slots = zones.ids().selectExpr(
        "objectid", f"explode(sequence(0, {clock.HOURS_PER_WEEK - 1}))", "0L", "0L"
    )
    shares, weeks_observed = _weekly_seasonality_sql(hourly_counts.where("hour < 0"))
    hour_start = f"({start} + slot * INTERVAL '1' HOUR)"
    window = f"OVER (PARTITION BY objectid, {clock.hour_of_day_type('hour_start')})"
    day_type_prior = PRIOR_PICKUPS_PER_DAY_TYPE
    weekday_prior = PRIOR_PICKUPS_PER_WEEKDAY
    return (
        slot_counts.union(zero_filled_slots)
        .groupBy("objectid", "slot")
        .agg(F.sum("seen").alias("seen"), F.sum("actual").alias("actual"))
        .selectExpr(
            "*",
            f"{hour_start} AS hour_start",
            f"{shares}[slot] * sum(seen) OVER (PARTITION BY objectid) AS like_city",
        )
        .selectExpr(
            "*",
            f"""like_city * (sum(seen) {window} + {day_type_prior}) / (sum(like_city) {window} + {day_type_prior})
                AS usual""",
        )
        .selectExpr(
            "objectid",
            "hour_start",
            "actual",
            f"usual * (seen + {weekday_prior}) / (usual + {weekday_prior}) / {weeks_observed}[slot] AS forecast",
        )
    )


def _weekly_seasonality_sql(history: DataFrame) -> tuple[str, str]:
    """Return two SQL arrays indexed by hour of week: share of all pickups, and weeks observed.

    The typical daily volume is a pickup-weighted mean, so it is robust to low-volume outlier dates.
    """
    pickups_by_slot = dict(
        history.groupBy(F.pmod("hour", F.lit(clock.HOURS_PER_WEEK)))
        .sum("count")
        .collect()
    )
    daily = history.groupBy(F.expr("floor(hour / 24) AS day")).agg(
        F.expr("double(sum(count)) AS pickups")
    )
    typical_volume = daily.selectExpr("sum(pickups * pickups) / sum(pickups)").scalar()
    service_days = daily.where(
        F.col("pickups") >= MIN_DAILY_VOLUME_SHARE * typical_volume
    )
    days_by_weekday = dict(
        service_days.groupBy(F.expr("pmod(day, 7)")).count().collect()
    )
    total = sum(pickups_by_slot.values()) or 1
    slots = range(clock.HOURS_PER_WEEK)
    shares = [pickups_by_slot.get(slot, 0) / total for slot in slots]
    weeks = [days_by_weekday.get(slot // 24, 1) for slot in slots]
    return tuple(
        f"array({', '.join(f'{value!r}D' for value in values)})"
        for values in (shares, weeks)
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's forecast and actual hourly pickups for the last week of data."""
    return forecast_week(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir), FORECAST_WEEK
    )
