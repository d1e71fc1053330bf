"""Spark session setup and the shared directory for checkpoints and intermediate results."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"


def session_builder(app_name: str = "curbgrid") -> SparkSession.Builder:
    """Return a session builder with the project defaults, leaving master and resource sizing unset."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Iterative jobs reuse more generated classes than fit in the default cache of 100.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Per-session class loaders would make every session, and thus every stream, recompile them.
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Capturing the Python call site costs several JVM calls per column expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Use RocksDB instead of the on-heap state store for new streams, unless a provider is already set."""
    if spark.conf.get(STATE_STORE_SETTING, None) is None:
        provider = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
        spark.conf.set(STATE_STORE_SETTING, provider)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may omit the checkpoint directory; it falls back to a temporary one.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if shared_dir is None:
        if not _is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="curbgrid-")
    if current_dir is None:
        sc.setCheckpointDir(shared_dir)
    return spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/curbgrid_{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate the SQL aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    aggregates = [
        F.expr(metric_sql).alias(name) for name, metric_sql in metrics.items()
    ]
    checkpointed_df = checkpoint(df.observe(observation, *aggregates))
    return checkpointed_df, observation.get


def with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Prepend a unique row ID column. Checkpointing keeps the IDs stable across retries."""
    return checkpoint(df.select(F.monotonically_increasing_id().alias(id_column), "*"))


def repartition_by_keys(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition by ``keys`` before work that is expensive relative to the data size.

    The partition count is explicit because adaptive query execution would otherwise coalesce by size.
    Callers that have measured the workload can set a minimum with ``at_least`` to keep tasks small.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A cluster may scale up to the configured count, but local mode gains nothing from extra partitions.
    if _is_local(spark):
        num_partitions = min(num_partitions, 4 * spark.sparkContext.defaultParallelism)
    return df.repartition(max(num_partitions, at_least), *keys)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
