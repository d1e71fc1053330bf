"""Immutable, versioned directories that make jobs on plain Parquet safe to interrupt and rerun.

Each write goes to its own directory and is committed only once Spark writes the ``_SUCCESS`` marker.
Incomplete writes are therefore invisible, and readers of earlier versions are unaffected.
Nothing is ever deleted; expire superseded versions with the storage system's retention policy.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbgrid.sources import files

SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class VersionedDirectory:
    """Numbered version directories under ``root``. Concurrent writers are not supported."""

    spark: SparkSession
    root: str

    def finished(self, before: int | None = None) -> dict[int, str]:
        """Map each committed version to its directory, in ascending version order."""
        markers = files.glob_paths(self.spark, self.root, "v*-*/_SUCCESS")
        folders = (marker.rpartition("/")[0] for marker in markers)
        committed = {
            int(folder.rpartition("/v")[2].partition("-")[0]): folder
            for folder in folders
        }
        return {
            version: folder
            for version, folder in committed.items()
            if before is None or version < before
        }

    def latest(self) -> str | None:
        """Return the directory of the latest committed version, if any."""
        return next(reversed(self.finished().values()), None)

    def next_number(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max(self.finished(), default=-1) + 1

    def new_folder(self, version: int | None = None) -> str:
        """Return a unique path for an attempt to write ``version`` (default: the next version)."""
        version = self.next_number() if version is None else version
        return f"{self.root}/v{version:010d}-{uuid.uuid4().hex[:12]}"

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        source: str = "parquet",
    ) -> str:
        """Write ``df`` as ``version`` (default: the next version) and return its directory."""
        folder = self.new_folder(version)
        df.write.option(SUCCESS_MARKER_OPTION, "true").partitionBy(
            *partition_by
        ).format(source).save(folder)
        return folder
