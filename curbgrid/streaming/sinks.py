"""Shared streaming utilities: stream writer helpers and a running totals table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbgrid.sources.versions import VersionedDirectory

# Write a full snapshot when the version is a multiple of this, to limit the directories a read scans.
BATCHES_PER_SNAPSHOT = 16


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def checkpointed_writer(stream: DataFrame, folder: str) -> DataStreamWriter:
    """Return a writer for ``stream`` with its checkpoint location under the job's ``folder``."""
    return stream.writeStream.option("checkpointLocation", f"{folder}/progress")


class RunningTotals:
    """Per-key sums of the bigint metric columns in ``figures``, stored as one version of deltas per batch.

    Write cost scales with the changes rather than the table size, and batch replays are idempotent.
    Keys whose metrics all sum to 0 are dropped. ``keys`` maps column names to SQL types.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Mapping[str, str],
        figures: Sequence[str],
    ) -> None:
        self._spark = spark
        self._batches = VersionedDirectory(spark, folder)
        self._keys = list(keys)
        self._figures = list(figures)
        column_types = {**keys, **dict.fromkeys(figures, "bigint")}
        self._schema = ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return version in self._batches.finished()

    def add(self, version: int, deltas: DataFrame) -> None:
        """Add a batch of signed per-key deltas as ``version``, unless it is already committed."""
        if self.has(version):
            return
        rows = deltas.select(*self._keys, *self._figures)
        if version % BATCHES_PER_SNAPSHOT == 0 and (
            previous_folders := self._folders()
        ):
            rows = rows.union(self._rows(previous_folders))
        self._batches.write(self._summed(rows), version)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return the totals across all committed batches, applying ``key_filter`` before the shuffle."""
        folders = self._folders()
        rows = key_filter(self._rows(folders))
        return self._summed(rows) if len(folders) > 1 else rows

    def _folders(self) -> list[str]:
        committed = self._batches.finished()
        latest_snapshot = max(
            (version for version in committed if version % BATCHES_PER_SNAPSHOT == 0),
            default=0,
        )
        return [
            folder
            for version, folder in committed.items()
            if version >= latest_snapshot
        ]

    def _rows(self, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _summed(self, rows: DataFrame) -> DataFrame:
        totals = rows.groupBy(*self._keys).agg(
            *(F.sum(name).alias(name) for name in self._figures)
        )
        return totals.where(" OR ".join(f"{name} != 0" for name in self._figures))
