"""Zone-level demand: trip volume, weekly profiles, revenue, anomalies and service gaps.

Each job joins trips to zones without a shuffle and pre-aggregates map-side, so data skew adds no
cost, even if one zone has a third of all trips.
"""

import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.functions import clock, shapes
from curbgrid.functions.scalars import finite_or_null
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.runtime import checkpoint
from curbgrid.sources.tables import TRIPS
from curbgrid.trips import PICKUP, count_trip_ends


class DateRange(NamedTuple):
    """An inclusive range of dates."""

    first: datetime.date
    last: datetime.date

    def holds(self, timestamp: str) -> str:
        """Return a SQL predicate that tests whether ``timestamp`` falls within the range."""
        return f"date({timestamp}) BETWEEN DATE '{self.first}' AND DATE '{self.last}'"


ANOMALY_PERIOD = DateRange(datetime.date(2024, 2, 12), datetime.date(2024, 3, 10))
SERVICE_PERIOD = DateRange(datetime.date(2024, 1, 15), datetime.date(2024, 3, 10))
BASELINE_WEEKS = 4
ANOMALY_SCORE_THRESHOLD = 3.0
# A zone has recovered once it reaches this fraction of its baseline pickups.
RECOVERY_THRESHOLD = 0.9
# Days below this fraction of the busiest day's pickups are inactive. More than a week of consecutive
# inactive days is treated as a data gap rather than a disruption.
INACTIVE_DAY_THRESHOLD = 0.001
MAX_INACTIVE_DAYS = 7
LONG_GAP_SECONDS = 3600


def count_trips_by_zone(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return each zone's ``pickups``, ``dropoffs`` and the share of all trips that start in it."""
    total_trips = trips.select(F.count("*")).scalar()
    return (
        zones.features.select("objectid", "properties.zone", "properties.borough")
        .join(count_trip_ends(zones.match_ends(trips), "objectid"), "objectid", "left")
        .fillna(0, ["pickups", "dropoffs"])
        .withColumn("pickup_share", F.try_divide("pickups", total_trips))
    )


def compute_weekly_profile(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return the pickup count and share for all 168 hours of the week, for each zone with pickups."""
    return (
        zones.match(trips.where("pickup_datetime IS NOT NULL"), PICKUP)
        .groupBy(
            "objectid", F.expr(clock.hour_of_week("pickup_datetime")).alias("slot")
        )
        .count()
        .groupBy("objectid")
        .agg(
            F.expr("map_from_entries(collect_list(struct(slot, count))) AS by_slot"),
            F.sum("count").alias("total"),
        )
        .selectExpr("*", f"explode(sequence(0, {clock.HOURS_PER_WEEK - 1})) AS slot")
        .selectExpr(
            "objectid",
            "int(slot DIV 24) + 1 AS weekday",
            "slot % 24 AS hour",
            "coalesce(by_slot[slot], 0L) AS pickups",
            "pickups / total AS share",
        )
    )


def compute_daily_revenue(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Aggregate ``trips``, ``revenue`` and ``tips`` by pickup zone, date and payment type."""
    payment_expr = "coalesce(nullif(upper(trim(payment_type)), ''), 'UNKNOWN')"
    return (
        zones.match(trips.where("pickup_datetime IS NOT NULL"), PICKUP)
        .groupBy(
            "objectid",
            F.expr("date(pickup_datetime)").alias("pickup_date"),
            F.expr(payment_expr).alias("payment"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.expr(
                f"round(coalesce(sum({finite_or_null('total_amount')}), 0D), 2) AS revenue"
            ),
            F.expr(
                f"round(coalesce(sum({finite_or_null('tip_amount')}), 0D), 2) AS tips"
            ),
        )
    )


def neighbours(layer: DataFrame) -> DataFrame:
    """Return ``(objectid, neighbour)`` pairs for zones that share an edge, in both directions.

    A border has many edges, so the sets of adjacent zones are deduplicated before being exploded.
    """
    return (
        layer.selectExpr("objectid", f"inline({shapes.undirected_edges('shape')})")
        .groupBy("x1", "y1", "x2", "y2")
        .agg(F.expr("sort_array(collect_set(objectid)) AS meeting"))
        .where("size(meeting) > 1")
        .select("meeting")
        .distinct()
        .selectExpr("explode(meeting) AS objectid", "meeting")
        .selectExpr("objectid", "explode(array_remove(meeting, objectid)) AS neighbour")
        .distinct()
    )


def compute_neighbour_demand(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return each zone's pickups per square degree and the mean density of its adjacent zones."""
    densities = checkpoint(
        zones.measurable()
        .join(
            zones.match(trips, PICKUP).groupBy("objectid").count(), "objectid", "left"
        )
        .selectExpr("objectid", "coalesce(count, 0) / area AS density")
    )
    neighbour_stats = (
        neighbours(zones.layer())
        .join(densities.toDF("neighbour", "density"), "neighbour")
        .groupBy("objectid")
        .agg(
            F.expr("int(count(*)) AS neighbours"),
            F.avg("density").alias("neighbour_density"),
        )
    )
    return densities.join(neighbour_stats, "objectid", "left").fillna({"neighbours": 0})


def detect_demand_anomalies(
    trips: DataFrame, zones: ZoneMap, period: DateRange
) -> DataFrame:
    """Compare each zone's daily pickups with its same-weekday mean over the previous four weeks.

    ``score`` is the difference in estimated standard deviations; ``status`` is ``surge``,
    ``drop`` or ``usual``.
    """
    period_with_baseline = period._replace(
        first=period.first - datetime.timedelta(weeks=BASELINE_WEEKS)
    )
    daily_pickups = _count_daily_pickups(
        trips.where(period_with_baseline.holds("pickup_datetime")), zones
    )
    return _compare_to_baseline(daily_pickups, zones, period)


def _count_daily_pickups(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    matched_trips = zones.match(trips.where("pickup_datetime IS NOT NULL"), PICKUP)
    return matched_trips.groupBy(
        "objectid", F.expr("date(pickup_datetime)").alias("day")
    ).count()


def _compare_to_baseline(
    daily_pickups: DataFrame, zones: ZoneMap, period: DateRange
) -> DataFrame:
    pickups_by_date = daily_pickups.groupBy("objectid").agg(
        F.expr("map_from_entries(collect_list(struct(day, count))) AS by_date")
    )
    pickups_expr, *baseline_exprs = (
        f"coalesce(by_date[date_sub(pickup_date, {7 * weeks_ago})], 0L)"
        for weeks_ago in range(BASELINE_WEEKS + 1)
    )
    return (
        zones.ids()
        .join(pickups_by_date, "objectid", "left")
        .selectExpr(
            "*",
            f"explode(sequence(DATE '{period.first}', DATE '{period.last}')) AS pickup_date",
        )
        .selectExpr(
            "objectid",
            "pickup_date",
            f"{pickups_expr} AS pickups",
            f"({' + '.join(baseline_exprs)}) / {BASELINE_WEEKS} AS expected",
            "(pickups - expected) / sqrt(expected + 1) AS score",
            f"""CASE WHEN score >= {ANOMALY_SCORE_THRESHOLD}D THEN 'surge'
                WHEN score <= -{ANOMALY_SCORE_THRESHOLD}D THEN 'drop' ELSE 'usual' END AS status""",
        )
    )


def compute_disruption_recovery(
    trips: DataFrame, zones: ZoneMap, recovery_threshold: float = RECOVERY_THRESHOLD
) -> DataFrame:
    """Return each zone's actual and ``expected`` pickups on the day of the largest citywide shortfall.

    Candidate days need four weeks of prior history with no data gap; if none qualify, the result is empty.
    ``days_to_recover`` is 0 if the zone met the threshold that day, and null if the data ends before it does.
    """
    daily_pickups = checkpoint(_count_daily_pickups(trips, zones))
    recovery_period = _find_recovery_period(
        daily_pickups.groupBy("day").agg(F.sum("count").alias("pickups"))
    )
    if recovery_period is None:
        schema = "objectid bigint, worst_date date, pickups bigint, expected double, days_to_recover int"
        return trips.sparkSession.createDataFrame([], schema)
    is_recovered = f"pickups >= {recovery_threshold!r}D * expected"
    return (
        _compare_to_baseline(daily_pickups, zones, recovery_period)
        .withColumn("worst_date", F.expr(f"DATE '{recovery_period.first}'"))
        .groupBy("objectid", "worst_date")
        .agg(
            F.min_by("pickups", "pickup_date").alias("pickups"),
            F.min_by("expected", "pickup_date").alias("expected"),
            F.expr(
                f"min(IF({is_recovered}, datediff(pickup_date, worst_date), NULL)) AS days_to_recover"
            ),
        )
    )


def _find_recovery_period(daily_totals: DataFrame) -> DateRange | None:
    """Return the date range from the largest shortfall to the next data gap, given one row per day."""
    candidate_days = (
        daily_totals.selectExpr("*", "max(pickups) OVER () AS busiest")
        .where(f"pickups >= {INACTIVE_DAY_THRESHOLD}D * busiest")
        .selectExpr("day", "datediff(day, lag(day) OVER (ORDER BY day)) - 1 AS silence")
        .selectExpr(
            "day",
            f"count_if(silence > {MAX_INACTIVE_DAYS}) OVER (ORDER BY day) AS spell",
        )
        .groupBy("spell")
        .agg(
            F.date_add(F.min("day"), 7 * BASELINE_WEEKS).alias("first"),
            F.max("day").alias("last"),
        )
        .where("first <= last")
        .selectExpr("explode(sequence(first, last)) AS day", "last")
    )
    contributions = daily_totals.selectExpr(
        "*", f"explode(sequence(0, {BASELINE_WEEKS})) AS weeks"
    ).selectExpr(
        "date_add(day, 7 * weeks) AS day",
        f"IF(weeks = 0, {BASELINE_WEEKS}, -1) * pickups AS excess",
    )
    total_excess = F.expr("coalesce(sum(excess), 0L) AS excess")
    daily_excess = (
        candidate_days.join(contributions, "day", "left")
        .groupBy("day", "last")
        .agg(total_excess)
    )
    worst_row = daily_excess.orderBy("excess", "day").first()
    return worst_row and DateRange(worst_row.day, worst_row.last)


def find_service_gaps(
    trips: DataFrame,
    zones: ZoneMap,
    period: DateRange,
    long_gap_seconds: int = LONG_GAP_SECONDS,
) -> DataFrame:
    """Return each zone's number of long gaps between consecutive pickups, and its longest gap.

    To avoid sorting a busy zone's pickups in a single task, time is split into buckets too short to
    contain a long gap. Each bucket is searched independently and reduced to one row, and those rows
    are used to find the gaps between buckets.
    """

    def gap_sort_key(start: str, end: str) -> str:
        # The minimum key is the longest gap, with ties broken by earliest start.
        sort_key = f"struct(-{clock.seconds_between(start, end)} AS minus_seconds, {start} AS start)"
        return f"IF({start} IS NULL, NULL, {sort_key})"

    bucket_stats = (
        zones.match(trips.where(period.holds("pickup_datetime")), PICKUP)
        .selectExpr("objectid", "pickup_datetime AS time")
        .distinct()
        .withColumn("block", F.expr(clock.period("time", min(long_gap_seconds, 600))))
        .selectExpr(
            "*",
            "lag(time) OVER (PARTITION BY objectid, block ORDER BY time) AS previous",
        )
        .groupBy("objectid", "block")
        .agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            F.expr(f"min({gap_sort_key('previous', 'time')}) AS within"),
        )
    )
    gap_stats = (
        bucket_stats.selectExpr(
            "*", "lag(last) OVER (PARTITION BY objectid ORDER BY block) AS previous"
        )
        .groupBy("objectid")
        .agg(
            F.expr(
                f"count_if(first - previous > {clock.interval(long_gap_seconds)}) AS long_gaps"
            ),
            F.expr(
                f"min(least(within, {gap_sort_key('previous', 'first')})) AS longest"
            ),
        )
    )
    return (
        zones.ids()
        .join(gap_stats, "objectid", "left")
        .selectExpr(
            "objectid",
            "coalesce(long_gaps, 0L) AS long_gaps",
            "-longest.minus_seconds AS longest_gap_seconds",
            "longest.start AS longest_gap_start",
        )
    )


def trips_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and dropoffs for every zone."""
    return count_trips_by_zone(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )


def zone_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's pickup distribution by hour of the week."""
    return compute_weekly_profile(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )


def zone_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and tips by pickup zone, date and payment type."""
    return compute_daily_revenue(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )


def zone_neighbour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's pickup density with its neighbours' to find local highs and lows."""
    return compute_neighbour_demand(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )


def zone_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a zone's pickups deviate from the baseline, for example during a storm."""
    return detect_demand_anomalies(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir), ANOMALY_PERIOD
    )


def zone_disruption_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-zone impact and recovery time for the worst citywide disruption, for disaster planning."""
    return compute_disruption_recovery(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir)
    )


def zone_service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gaps between pickups in each zone to identify underserved areas."""
    return find_service_gaps(
        TRIPS.read(spark, data_dir), ZoneMap.read(spark, data_dir), SERVICE_PERIOD
    )
