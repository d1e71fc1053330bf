"""Size-aware lookup joins: broadcast a small table, otherwise use a salted shuffle join."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from curbgrid.runtime import checkpoint_with_metrics

BROADCAST_SETTING = "spark.curbgrid.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Number of hash slots per shuffle partition used to detect skewed keys.
SLOTS_PER_PARTITION = 16
# Skew can't be measured up front on a stream, so every key gets this many salts.
STREAM_SIDE_SALTS = 16
# Maximum number of non-key columns hashed into a salt; more would defeat column pruning.
MAX_SALT_COLUMNS = 2

_WORD_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A checkpointed table of known size that can be reused across joins.

    After ``narrowed``, ``size_in_bytes`` is only an upper bound. If that bound exceeds the broadcast
    threshold, a join first recomputes the size.
    """

    rows: DataFrame
    size_in_bytes: int
    totals: dict[str, Any]
    is_narrowed: bool = False
    # Cache of skewed slots, shared with every narrowed copy so that keys are counted only once.
    _hot: dict[tuple[str, ...], dict[int, int]] = field(
        default_factory=dict, repr=False
    )

    @classmethod
    def of(cls, df: DataFrame, **aggregates: str) -> Self:
        """Checkpoint ``df`` and estimate its size, storing any SQL ``aggregates`` in ``totals``."""
        rows, metrics = checkpoint_with_metrics(
            df, _bytes=_total_size_sql(df), **aggregates
        )
        return cls(
            rows, metrics["_bytes"], {name: metrics[name] for name in aggregates}
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        threshold = self.rows.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.size_in_bytes <= int(threshold)

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a transformation that doesn't grow the table, such as a filter or a rename."""
        return replace(self, rows=transform(self.rows), is_narrowed=True)

    def select(self, *columns: str) -> Self:
        """Project the SQL expressions in ``columns``, which must not noticeably grow the table."""
        return self.narrowed(lambda df: df.selectExpr(*columns))

    def where(self, condition: str) -> Self:
        """Filter the table by a SQL ``condition``."""
        return self.narrowed(lambda df: df.where(condition))

    def prefixed(self, prefix: str) -> Self:
        """Add ``prefix`` to every column name to allow a self-join."""
        return self.narrowed(
            lambda df: df.toDF(*(prefix + name for name in df.columns))
        )

    def join(
        self,
        probe_df: DataFrame,
        keys: Sequence[str],
        condition: str = "true",
        how: str = "inner",
        nulls_match: bool = False,
        counted: DataFrame | None = None,
    ) -> DataFrame:
        """Equi-join ``probe_df`` to this table on ``keys``, with an additional SQL ``condition``.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The two sides must not share
        column names other than the join keys. A shuffle join first counts the probe-side keys to detect
        skew. If ``probe_df`` is expensive to compute, e.g. after another join, pass a cheaper upstream
        DataFrame as ``counted``.
        """
        lookup_df, salt_cols = self.rows, []
        if self.is_small or (self.is_narrowed and self._measured_again().is_small):
            strategy = "broadcast"
        else:
            strategy = "merge"
            if skewed_slots := _find_skewed_slots(
                probe_df if counted is None else counted, keys
            ):
                salt_cols.append("_probe_salt")
                probe_df, lookup_df = _salt_skewed_keys(
                    probe_df, lookup_df, keys, "_probe_salt", skewed_slots
                )
            if how == "inner" and (skewed_slots := self._own_hot_slots(tuple(keys))):
                salt_cols.append("_table_salt")
                lookup_df, probe_df = _salt_skewed_keys(
                    lookup_df, probe_df, keys, "_table_salt", skewed_slots
                )
        key_aliases = {key: f"_their_{key}" for key in (*keys, *salt_cols)}
        equality_op = "<=>" if nulls_match else "="
        key_condition = " AND ".join(
            f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()
        )
        lookup_df = lookup_df.withColumnsRenamed(key_aliases).hint(strategy)
        joined_df = probe_df.join(
            lookup_df, F.expr(f"{key_condition} AND ({condition})"), how
        )
        return joined_df.drop(*key_aliases.values(), *salt_cols)

    def _own_hot_slots(self, keys: tuple[str, ...]) -> dict[int, int]:
        if keys not in self._hot:
            self._hot[keys] = _find_skewed_slots(self.rows, keys)
        return self._hot[keys]

    def _measured_again(self) -> Self:
        (size,) = self.rows.selectExpr(_total_size_sql(self.rows)).first()
        return replace(self, size_in_bytes=size, is_narrowed=False)


def _total_size_sql(df: DataFrame) -> str:
    row_size = _row_size_sql(
        [(f"`{column.name}`", column.dataType) for column in df.schema]
    )
    return f"coalesce(sum({row_size}), 0L)"


def _row_size_sql(fields: list[tuple[str, DataType]]) -> str:
    """Return SQL that estimates the size in bytes of a Spark row with these fields."""
    variable_sizes = (_content_size_sql(expr, data_type) for expr, data_type in fields)
    return " + ".join(
        [f"{_WORD_BYTES * (len(fields) + 1)}L", *filter(None, variable_sizes)]
    )


def _content_size_sql(expr: str, data_type: DataType) -> str | None:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return _row_size_sql(
            [(f"{expr}.`{member.name}`", member.dataType) for member in data_type]
        )
    if isinstance(data_type, ArrayType):
        item_size = _row_size_sql([("item", data_type.elementType)])
        return (
            f"coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_size}), 0L)"
        )
    if isinstance(data_type, (MapType, VariantType)):
        return f"coalesce(octet_length(to_json({expr})), 0)"
    return None


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _slot(df: DataFrame, keys: Sequence[str]) -> str:
    return f"pmod(xxhash64({', '.join(keys)}), {SLOTS_PER_PARTITION * _get_shuffle_partitions(df)})"


def _find_skewed_slots(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the number of salts for each hash slot larger than half an average partition.

    Counting slots instead of keys bounds the rows collected to the driver, regardless of key cardinality.
    """
    if df.isStreaming:
        return dict.fromkeys(
            range(SLOTS_PER_PARTITION * _get_shuffle_partitions(df)), STREAM_SIDE_SALTS
        )
    slot_counts = dict(df.groupBy(F.expr(_slot(df, keys))).count().collect())
    threshold = max(sum(slot_counts.values()) / (2 * _get_shuffle_partitions(df)), 1)
    return {
        slot: math.ceil(count / threshold)
        for slot, count in slot_counts.items()
        if count > threshold
    }


def _salt_skewed_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    skewed_slots: dict[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed keys of ``skewed_df`` and replicate the matching rows of ``other_df`` for each salt.

    The salt is a hash of non-key columns and the input partition ID. This spreads both a key confined to
    one partition and identical rows from several partitions, and is deterministic across task retries.
    """
    values_sql = ", ".join(
        f"({slot}L, {count})" for slot, count in skewed_slots.items()
    )
    salt_counts_df = F.broadcast(
        skewed_df.sparkSession.sql(f"VALUES {values_sql} AS hot(_slot, _parts)")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(
            salt_counts_df, F.expr(f"_slot = {_slot(df, keys)}"), "left"
        )
        return joined_df.withColumn(salt_col, F.expr(salt_expr)).drop("_slot", "_parts")

    hash_inputs = ", ".join(
        [*_choose_salt_columns(skewed_df, keys), "spark_partition_id()"]
    )
    return (
        add_salt(skewed_df, f"int(pmod(xxhash64({hash_inputs}), coalesce(_parts, 1)))"),
        add_salt(other_df, "explode(sequence(0, coalesce(_parts, 1) - 1))"),
    )


def _choose_salt_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Pick the first non-key numeric or temporal columns, which tend to be unique, else string or binary."""

    def get_columns_of_type(*data_types: type) -> list[str]:
        non_key_cols = (column for column in df.schema if column.name not in keys)
        return [
            f"`{column.name}`"
            for column in non_key_cols
            if isinstance(column.dataType, data_types)
        ]

    preferred_cols = get_columns_of_type(
        NumericType, DateType, TimestampType, TimestampNTZType
    )
    return (preferred_cols or get_columns_of_type(StringType, BinaryType))[
        :MAX_SALT_COLUMNS
    ]
