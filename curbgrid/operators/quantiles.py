"""Compute exact per-group quantiles without loading a large group into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.functions.scalars import is_finite
from curbgrid.operators.lookup import Lookup
from curbgrid.runtime import checkpoint

# Histogram buckets per factor of e in each refinement pass. The last separates adjacent doubles.
RESOLUTIONS = (2**4, 2**14, 2**24, 2**34, 2**44, 2**53)
MAX_BUCKET_ROWS = 200_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    counts: Mapping[str, str] | None = None,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Compute exact, linearly interpolated ``quantiles`` (column name to fraction) of a SQL ``value``.

    Rows with non-finite values are ignored. ``counts`` maps additional output columns to SQL
    conditions whose matching rows are counted.

    Spark's ``percentile`` keeps all values of a group in one task's memory. To avoid that, a histogram
    locates the buckets containing the target ranks and is refined until they are small. Every other
    bucket is collapsed to a single weighted value, which does not change the quantiles.
    """
    counters = {"_rows": "true", **(counts or {})}
    columns = [*keys, "_value", *counters]
    sums = [F.sum(name).alias(name) for name in counters]
    pending_df = df.selectExpr(
        *keys,
        f"double({value}) AS _value",
        *(f"IF({cond}, 1L, 0L) AS {name}" for name, cond in counters.items()),
    ).where(is_finite("_value"))
    collapsed_df = pending_df.limit(0)

    for resolution in RESOLUTIONS:
        bucket = f"floor(signum(_value) * log1p(abs(_value)) * {resolution}D)"
        pending_df = pending_df.withColumn("_bucket", F.expr(bucket))
        histogram = pending_df.groupBy(*keys, "_bucket").agg(
            F.min("_value").alias("_value"),
            F.expr("min(_value) < max(_value) AS _mixed"),
            *sums,
        )
        buckets = Lookup.of(
            _flag_target_buckets(
                histogram.unionByName(collapsed_df, allowMissingColumns=True),
                keys,
                quantiles,
            ),
            largest="max(IF(_wanted, _rows, 0L))",
        )
        target_buckets = buckets.where("_wanted").select(*keys, "_bucket")
        collapsed_df = buckets.rows.where("NOT _wanted").select(*columns)
        pending_df = target_buckets.join(
            pending_df, [*keys, "_bucket"], how="left_semi", nulls_match=True
        )
        if (buckets.totals["largest"] or 0) <= max_bucket_rows:
            break
        pending_df = checkpoint(pending_df)

    fractions = ", ".join(f"{fraction}D" for fraction in quantiles.values())
    return (
        collapsed_df.union(pending_df.select(*columns))
        .groupBy(*keys)
        .agg(F.expr(f"percentile(_value, array({fractions}), _rows) AS _found"), *sums)
        .selectExpr(
            *keys,
            *(counts or {}),
            *(f"_found[{i}] AS {name}" for i, name in enumerate(quantiles)),
        )
    )


def _flag_target_buckets(
    buckets: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Flag buckets that have multiple distinct values and contain a rank needed to interpolate a quantile."""
    partition_by = f"PARTITION BY {', '.join(keys)}"
    contains_rank = " OR ".join(
        f"(_through - _rows <= ceil((_total - 1) * {p}D) AND floor((_total - 1) * {p}D) < _through)"
        for p in quantiles.values()
    )
    return (
        buckets.selectExpr(
            "*",
            f"sum(_rows) OVER ({partition_by} ORDER BY _value ROWS UNBOUNDED PRECEDING) AS _through",
            f"sum(_rows) OVER ({partition_by}) AS _total",
        )
        .withColumn("_wanted", F.expr(f"coalesce(_mixed, false) AND ({contains_rank})"))
        .drop("_through", "_total", "_mixed")
    )
