"""Gold table partitioned by pickup date, so late-arriving trips rebuild only the affected partitions."""

import datetime
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.functions.scalars import finite_or_null
from curbgrid.layers.zone_map import ZoneMap
from curbgrid.operators.lookup import Lookup
from curbgrid.plans import silver
from curbgrid.runtime import new_scratch_path
from curbgrid.sources.tables import TRIPS
from curbgrid.sources.warehouse import Warehouse, quote_sql_string
from curbgrid.trips import DROPOFF, PICKUP

TABLE = "trips_gold_by_date"
COLUMNS = {
    "trip_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "trip_distance": "double",
    "pickup_geom": "string",
    "dropoff_geom": "string",
    "pickup_zone": "string",
    "dropoff_zone": "string",
}
# Partitions are built in batches, so an interrupted run loses at most one batch. Trips per batch are
# capped by both this setting and this fraction of the total; only a single-date batch may exceed the cap.
BUILD_SETTING = "spark.curbgrid.backfill.tripsPerBuild"
DEFAULT_TRIPS_PER_BUILD = 100_000_000
MAX_SHARE_PER_BUILD = 0.4

# An ISO date string. None identifies the separate partition for trips with a null pickup time.
Day = str | None

_LEDGER_SCHEMA = "day string, trips bigint, build string"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


class DailyGold:
    """A catalog table partitioned by pickup date, with a ledger of completed partitions.

    Each build writes to new directories, updates the partition locations, and only then records
    the dates and their source trip counts in the ledger. The date lists collected to the driver
    scale with the number of dates, not the number of trips.
    """

    def __init__(self, warehouse: Warehouse, zones: ZoneMap) -> None:
        self._spark = warehouse.spark
        self._zones = zones
        self._name = warehouse.full_name(TABLE)
        self._builds = warehouse.versions(TABLE)
        self._ledger = warehouse.versions(f"{TABLE}_ledger")
        columns_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMNS.items()
        )
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._name} ({columns_ddl}, pickup_date date) USING parquet
            PARTITIONED BY (pickup_date) LOCATION {quote_sql_string(warehouse.folder(TABLE))}"""
        )
        self._add_partitions({row.day: row.build for row in self._finished().collect()})

    def read(self) -> DataFrame:
        """Read the gold table, including the ``pickup_date`` partition column."""
        return self._spark.table(self._name)

    def backfill(
        self, trips: DataFrame, trips_per_build: int | None = None
    ) -> list[Day]:
        """Build partitions that are incomplete or whose trip count has changed, and return their dates."""
        ledger_counts = {row.day: row.trips for row in self._finished().collect()}
        counts = _count_by_day(trips)
        pending = {day: n for day, n in counts.items() if ledger_counts.get(day) != n}
        max_trips = int(
            self._spark.conf.get(BUILD_SETTING, str(DEFAULT_TRIPS_PER_BUILD))
        )
        batch_size = trips_per_build or min(
            max_trips, math.ceil(MAX_SHARE_PER_BUILD * sum(counts.values()))
        )
        batches = list(_batches(pending, batch_size))
        for batch, batch_trips in zip(batches, _split(trips, batches), strict=True):
            self._build(batch_trips, batch)
        return list(pending)

    def rebuild(self, trips: DataFrame, dates: Iterable[datetime.date | None]) -> None:
        """Force a rebuild of the partitions for ``dates``, leaving other partitions untouched."""
        days = [date and date.isoformat() for date in dates]
        if days:
            filtered_trips = _filter_by_days(trips, days)
            self._build(
                filtered_trips, dict.fromkeys(days, 0) | _count_by_day(filtered_trips)
            )

    def summary(self) -> DataFrame:
        """Return source ``trips`` and stored ``gold_rows`` and ``total_distance`` per completed partition."""
        partition_stats = (
            self.read()
            .groupBy(F.col("pickup_date").alias("stored_date"))
            .agg(
                F.count("*").alias("gold_rows"),
                F.expr(f"sum({finite_or_null('trip_distance')}) AS total_distance"),
            )
        )
        return (
            self._finished()
            .selectExpr("date(day) AS pickup_date", "trips")
            .join(partition_stats, F.expr("pickup_date <=> stored_date"), "left")
            .drop("stored_date")
            .fillna({"gold_rows": 0})
        )

    def _build(self, trips: DataFrame, counts: dict[Day, int]) -> None:
        matched_trips = silver.with_points(self._zones.match_both(trips, "zone"))
        gold_df = matched_trips.selectExpr(
            *COLUMNS, "date(pickup_datetime) AS pickup_date"
        )
        # Rebalance to write each small partition as one file and split large ones across tasks.
        build_path = self._builds.write(
            gold_df.hint("rebalance", "pickup_date"), partition_by=["pickup_date"]
        )

        # The table is external, so dropping a partition does not delete its files.
        self._spark.sql(
            f"ALTER TABLE {self._name} DROP IF EXISTS {', '.join(map(_partition_clause, counts))}"
        )
        self._add_partitions(dict.fromkeys(counts, build_path))

        ledger_columns = [
            pa.array(counts.keys(), pa.string()),
            list(counts.values()),
            [build_path] * len(counts),
        ]
        ledger_df = self._spark.createDataFrame(
            pa.table(ledger_columns, ["day", "trips", "build"])
        )
        self._ledger.write(ledger_df.coalesce(1))

    def _add_partitions(self, builds: dict[Day, str]) -> None:
        if builds:
            specs = " ".join(
                f"{_partition_clause(day)} {_location_clause(day, path)}"
                for day, path in builds.items()
            )
            self._spark.sql(f"ALTER TABLE {self._name} ADD IF NOT EXISTS {specs}")

    def _finished(self) -> DataFrame:
        """Return the latest ledger entry for each date. Build paths sort chronologically."""
        entries = self._spark.read.schema(_LEDGER_SCHEMA).parquet(
            *self._ledger.finished().values()
        )
        return entries.groupBy("day").agg(
            F.max_by("trips", "build").alias("trips"), F.max("build").alias("build")
        )


def _count_by_day(trips: DataFrame) -> dict[Day, int]:
    counts_df = trips.groupBy(F.expr("date(pickup_datetime) AS day")).count()
    counts = counts_df.selectExpr("string(day)", "count").collect()
    return dict(sorted(counts, key=lambda row: row[0] or ""))


def _batches(counts: dict[Day, int], batch_size: int) -> Iterator[dict[Day, int]]:
    batch, batch_total = {}, 0
    for day, trip_count in counts.items():
        if batch and batch_total + trip_count > batch_size:
            yield batch
            batch, batch_total = {}, 0
        batch[day] = trip_count
        batch_total += trip_count
    if batch:
        yield batch


def _split(trips: DataFrame, batches: list[dict[Day, int]]) -> list[DataFrame]:
    """Return one DataFrame per batch. Multiple batches are staged as partitions to scan the source once."""
    if len(batches) < 2:
        return [_filter_by_days(trips, list(batch)) for batch in batches]
    spark = trips.sparkSession
    staging_path = new_scratch_path(trips.sparkSession)
    batch_ids = {
        day: batch_id for batch_id, batch in enumerate(batches) for day in batch
    }
    batch_lookup = pa.table(
        {
            "day": pa.array(batch_ids.keys(), pa.string()),
            "batch": list(batch_ids.values()),
        }
    )
    columns = [
        name
        for name in (*COLUMNS, *PICKUP.point, *DROPOFF.point)
        if name in trips.columns
    ]
    with_day = _filter_by_days(trips, list(batch_ids)).selectExpr(
        *columns, "string(date(pickup_datetime)) AS day"
    )
    with_batch = Lookup.of(spark.createDataFrame(batch_lookup)).join(
        with_day, ["day"], nulls_match=True
    )
    with_batch.drop("day").write.partitionBy("batch").parquet(staging_path)
    staged_trips = spark.read.parquet(staging_path)
    return [
        staged_trips.where(F.col("batch") == batch_id)
        for batch_id in range(len(batches))
    ]


def _filter_by_days(trips: DataFrame, days: list[Day]) -> DataFrame:
    """Filter trips by pickup date. The range predicate enables file skipping."""
    predicates = ["pickup_datetime IS NULL"] if None in days else []
    if date_literals := ", ".join(f"DATE '{day}'" for day in days if day):
        range_clause = f"BETWEEN array_min(array({date_literals})) AND array_max(array({date_literals}))"
        predicates.append(
            f"(date(pickup_datetime) {range_clause} AND date(pickup_datetime) IN ({date_literals}))"
        )
    return trips.where(" OR ".join(predicates))


def _folder_name(day: Day) -> str:
    return f"pickup_date={day or _NULL_FOLDER}"


def _partition_clause(day: Day) -> str:
    return f"PARTITION (pickup_date = {quote_sql_string(day) if day else 'NULL'})"


def _location_clause(day: Day, build_path: str) -> str:
    return f"LOCATION {quote_sql_string(f'{build_path}/{_folder_name(day)}')}"


def gold_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full backfill and return the source trip and gold row counts per pickup date."""
    table = DailyGold(Warehouse.of_session(spark), ZoneMap.read(spark, data_dir))
    table.backfill(TRIPS.read(spark, data_dir))
    return table.summary()
