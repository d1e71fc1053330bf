"""Apply change data capture (CDC) inserts, updates and deletes to a table derived from trips."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbgrid.layers.zone_map import ZoneMap
from curbgrid.operators.lookup import Lookup
from curbgrid.runtime import checkpoint
from curbgrid.sources.tables import TRIP_CHANGES, TRIPS
from curbgrid.sources.versions import VersionedDirectory
from curbgrid.sources.warehouse import Warehouse

TABLE = "trips_gold_merged"
GOLD_COLUMNS = (
    "trip_id",
    "pickup_datetime",
    "trip_distance",
    "total_amount",
    "pickup_zone",
    "dropoff_zone",
    "change_id",
)
# Maximum number of merges a read has to resolve before they are compacted into a new snapshot.
MERGES_PER_SNAPSHOT = 16
# A merge looks up its trip IDs with at most 2 ** ID_RANGE_BITS + 1 range predicates.
ID_RANGE_BITS = 6


class MergedTable:
    """A merge-on-read table of trips transformed by ``derive`` and updated from a change log.

    Changes are scattered across all trips, so copy-on-write would rewrite the whole table. Instead,
    each merge writes a delta with only the changed trips' new rows, which override the snapshot on read.
    It also writes a tombstone (``is_marker``) per changed trip, which records the change even if the
    trip no longer has any rows. Deltas are compacted into a snapshot every ``MERGES_PER_SNAPSHOT`` merges.

    ``derive`` receives trips with a ``change_id`` and must preserve both that column and ``trip_id``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, derive: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._spark = spark
        self._derive = derive
        self._snapshots = VersionedDirectory(spark, f"{folder}/snapshots")
        self._merges = VersionedDirectory(spark, f"{folder}/merges")

    def create_if_absent(self, trips: DataFrame) -> None:
        """Write the initial snapshot from ``trips`` if no snapshot exists."""
        if not self._snapshots.finished():
            self._snapshots.write(
                self._rows(trips.withColumn("change_id", F.expr("bigint(NULL)"))), 0
            )

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Apply each trip's latest change, unless an equal or higher ``change_id`` was already applied.

        Merge versions start at 1. A ``version`` that is already committed is skipped.
        """
        committed_versions = self._merges.finished()
        version = version or max(committed_versions, default=0) + 1
        if version in committed_versions:
            return
        if len(self._folders()) > MERGES_PER_SNAPSHOT:
            self.compact()
        latest_changes = changes.groupBy("trip_id").agg(
            F.max_by(F.struct("*"), "change_id").alias("change")
        )
        existing_tombstones = _filter_changed_trips(
            self._stored().where("is_marker"), changes
        )
        applied_changes = existing_tombstones.selectExpr(
            "trip_id AS id", "change_id AS applied"
        )
        is_stale = F.expr("trip_id = id AND change_id <= applied")
        new_changes = checkpoint(
            latest_changes.select("change.*").join(
                applied_changes, is_stale, "left_anti"
            )
        )
        tombstones = new_changes.selectExpr("trip_id", "change_id", "true AS is_marker")
        upserts = self._rows(new_changes.where("change_type != 'delete'"))
        self._merges.write(
            upserts.unionByName(tombstones, allowMissingColumns=True), version
        )

    def read(self) -> DataFrame:
        """Read the table with all committed merges applied."""
        return _drop_tombstones(self._current())

    def effect_of(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and the rows added by a committed merge."""
        delta = self._spark.read.parquet(self._merges.finished()[version])
        replaced_rows = _filter_changed_trips(self._current(version), delta)
        return _drop_tombstones(replaced_rows), _drop_tombstones(delta)

    def compact(self) -> None:
        """Compact all merges into a new snapshot so that reads need no join.

        Tombstones and data rows are each sorted by trip ID, so a merge can skip most files.
        """
        version = max(self._merges.finished(), default=0)
        if version not in self._snapshots.finished():
            snapshot = self._current()
            # The row hash spreads a skewed trip ID across partitions.
            self._snapshots.write(
                snapshot.orderBy("is_marker", "trip_id", F.xxhash64(*snapshot.columns)),
                version,
            )

    def _rows(self, trips: DataFrame) -> DataFrame:
        return self._derive(trips).withColumn("is_marker", F.lit(False))

    def _folders(self, before_version: int | None = None) -> list[str]:
        """Return the path of the latest snapshot, followed by the paths of subsequent deltas."""
        snapshots = self._snapshots.finished(before_version)
        if not snapshots:
            raise ValueError(f"no table has been created under {self._snapshots.root}")
        snapshot_version = max(snapshots)
        delta_paths = (
            path
            for n, path in self._merges.finished(before_version).items()
            if n > snapshot_version
        )
        return [snapshots[snapshot_version], *delta_paths]

    def _stored(self) -> DataFrame:
        return self._spark.read.parquet(*self._folders())

    def _current(self, before_version: int | None = None) -> DataFrame:
        snapshot_path, *delta_paths = self._folders(before_version)
        snapshot = self._spark.read.parquet(snapshot_path)
        if not delta_paths:
            return snapshot
        deltas = self._spark.read.schema(snapshot.schema).parquet(*delta_paths)
        latest_changes = Lookup.of(
            deltas.groupBy("trip_id").agg(F.max("change_id").alias("winner"))
        )
        unchanged_rows = latest_changes.join(snapshot, ["trip_id"], how="left_anti")
        return unchanged_rows.union(
            latest_changes.join(deltas, ["trip_id"], "change_id = winner", "left_semi")
        )


def _filter_changed_trips(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Filter ``df`` to the trip IDs present in ``changes``.

    IDs increase in arrival order, so range predicates let the scan skip files between the changed ranges.
    An update to an old trip in a batch of recent ones therefore does not scan everything in between.
    """
    changed_ids = Lookup.of(
        changes.select("trip_id").distinct(), low="min(trip_id)", high="max(trip_id)"
    )
    id_span = (changed_ids.totals["high"] or 0) - (changed_ids.totals["low"] or 0)
    id_bucket = F.shiftright("trip_id", max(id_span.bit_length() - ID_RANGE_BITS, 0))
    id_ranges = (
        changed_ids.rows.groupBy(id_bucket)
        .agg(F.min("trip_id"), F.max("trip_id"))
        .collect()
    )
    in_range = reduce(
        or_,
        (F.col("trip_id").between(low, high) for _, low, high in id_ranges),
        F.lit(False),
    )
    return changed_ids.join(df.where(in_range), ["trip_id"], how="left_semi")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where("NOT is_marker").drop("is_marker")


def mergeable_gold(folder: str, zones: ZoneMap) -> MergedTable:
    """Return a merge-on-read gold table in ``folder`` that rematches changed trips to zones."""

    def match_zones(trips: DataFrame) -> DataFrame:
        return zones.match_both(trips, "zone").select(*GOLD_COLUMNS)

    return MergedTable(zones.features.sparkSession, folder, match_zones)


def gold_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log of trip inserts, updates and deletes into a gold table and return the table."""
    table = mergeable_gold(
        Warehouse.of_session(spark).folder(TABLE), ZoneMap.read(spark, data_dir)
    )
    table.create_if_absent(TRIPS.read(spark, data_dir))
    table.merge(TRIP_CHANGES.read(spark, data_dir))
    return table.read()
