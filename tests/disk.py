"""Measure a job's disk usage."""

import contextlib
import os
from collections.abc import Callable

from pyspark.sql import SparkSession

from curbgrid.runtime import get_shared_dir


def bytes_written(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` in a local session and return the size of the shuffle and checkpoint files it adds."""
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    roots = [get_shared_dir(spark), *block_manager.localDirsString()]

    def list_files() -> set[str]:
        return {
            os.path.join(parent, name)
            for root in roots
            for parent, _, names in os.walk(root)
            for name in names
        }

    existing_files, total_bytes = list_files(), 0
    job()
    for path in list_files() - existing_files:
        with contextlib.suppress(FileNotFoundError):
            total_bytes += os.path.getsize(path)
    return total_bytes
