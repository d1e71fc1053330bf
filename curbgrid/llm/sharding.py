"""Partition documents into shards of nearly equal byte size, keeping duplicate texts together.

Groups of identical texts are sorted by text hash, which also shuffles the corpus. A binary search
finds the minimum shard capacity at which greedy packing fits all groups, and cut points are chosen
so that no shard exceeds that capacity.

The search avoids collecting all groups to the driver. It treats uncollected groups as splittable,
collects the groups near the candidate cuts, and repeats. Once every cut falls on a group boundary,
no other partitioning of this order can have a smaller maximum shard size.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from curbgrid.llm.columns import restore_columns, alias_passthrough_columns
from curbgrid.runtime import checkpoint, checkpoint_with_metrics

GROUP_PARTS = 512
# Number of hash ranges per shuffle partition. Running totals are computed within each range.
RANGES_PER_PARTITION = 16
# Maximum number of groups collected per cut in each iteration.
GROUPS_PER_CUT = 1024


def assign_shards(
    documents: DataFrame, num_shards: int, group_parts: int = GROUP_PARTS
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 bytes plus 1), a zero-based ``shard`` and a ``slot`` within it.

    Slots are consecutive from 0, and identical texts get adjacent slots. The result depends only on
    ``text`` and ``doc_id``; ties on both are ordered arbitrarily. Null text is treated as empty.
    A text or group larger than the average shard size sets the capacity. With fewer groups than shards,
    the trailing shards stay empty. Other columns are preserved unless they share a name with an output
    column, and empty input returns no rows.

    Large duplicate groups are salted so that up to ``group_parts`` tasks number their rows. Increase it
    if copies of one text total terabytes; it affects only the slot order within a group.
    """
    if num_shards < 1 or group_parts < 1:
        raise ValueError("there must be at least one shard, and one part to a group")
    rows = alias_passthrough_columns(documents, "doc_id", "text").selectExpr(
        "*",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "xxhash64(coalesce(text, '')) AS text_hash",
        f"pmod(xxhash64(doc_id), {group_parts}) AS part",
    )
    parts, metrics = checkpoint_with_metrics(
        _with_offsets(rows),
        size="coalesce(max(group_end), 0L)",
        groups="count_if(opens_group)",
    )
    boundaries = GroupBoundaries(metrics["size"])
    max_distance = GROUPS_PER_CUT // 4 * metrics["size"] // max(metrics["groups"], 1)
    while unresolved_cuts := [
        cut for cut in boundaries.cuts(num_shards) if not boundaries.is_boundary(cut)
    ]:
        boundaries.learn(
            _collect_groups_near_cuts(parts, unresolved_cuts, max_distance)
        )

    cuts = boundaries.cuts(num_shards)
    first_rows_sql = ", ".join(
        f"{boundaries.first_rows.get(cut, 0)}L" for cut in (0, *cuts)
    )
    part_shards = parts.withColumn(
        "shard", F.expr(_cut_count_sql("start", cuts))
    ).selectExpr(
        "text_hash",
        "part",
        "shard",
        f"first_row - array({first_rows_sql})[shard] AS first_slot",
    )
    slot_sql = "first_slot + row_number() OVER (PARTITION BY text_hash, part ORDER BY doc_id) - 1"
    assigned = rows.join(part_shards.hint("merge"), ["text_hash", "part"]).withColumn(
        "slot", F.expr(slot_sql)
    )
    return restore_columns(assigned, documents, "size", "shard", "slot")


def write_shards(
    documents: DataFrame, num_shards: int, path: str, group_parts: int = GROUP_PARTS
) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Each shard's file names sort in slot order."""
    assigned = checkpoint(assign_shards(documents, num_shards, group_parts))
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


class GroupBoundaries:
    """Known group boundaries within ``size`` bytes. Outside known groups, any offset is a candidate cut."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.first_rows: dict[int, int] = {}
        self._ends: dict[int, int] = {}
        self._starts: list[int] = []

    def learn(self, groups: Iterable[tuple[int, int, int]]) -> None:
        """Record groups given as (start offset, end offset, first row index) tuples."""
        for start, end, first_row in groups:
            self._ends[start], self.first_rows[start] = end, first_row
        self._starts = sorted(self._ends)

    def is_boundary(self, offset: int) -> bool:
        """Return whether this byte offset is a known group start or the end of the corpus."""
        return offset == self.size or offset in self._ends

    def capacity(self, num_shards: int) -> int:
        """Return the minimum shard capacity, in bytes, that fits all groups."""

        def is_feasible(capacity: int) -> bool:
            offset = 0
            for _ in range(num_shards):
                offset = self._around(offset + capacity)[0]
            return offset == self.size

        return bisect_left(range(self.size), True, key=is_feasible)

    def cuts(self, num_shards: int) -> list[int]:
        """Return the start offset of each shard after the first, spreading spare capacity across shards."""
        capacity = self.capacity(num_shards)
        lower_bounds = [self.size]
        while len(lower_bounds) < num_shards:
            lower_bounds.append(self._around(lower_bounds[-1] - capacity)[1])
        cuts = [0]
        for remaining in range(num_shards, 1, -1):
            target = cuts[-1] + (self.size - cuts[-1]) // remaining
            before, after = self._around(target)
            nearest = before if target - before <= after - target else after
            candidate = max(
                nearest, lower_bounds[remaining - 1], self._around(cuts[-1] + 1)[1]
            )
            cuts.append(min(candidate, self._around(cuts[-1] + capacity)[0]))
        return cuts[1:]

    def _around(self, offset: int) -> tuple[int, int]:
        """Return the nearest candidate cuts at or before and at or after this byte offset."""
        offset = min(max(offset, 0), self.size)
        if num_preceding := bisect_right(self._starts, offset - 1):
            start = self._starts[num_preceding - 1]
            if offset < self._ends[start]:
                return start, self._ends[start]
        return offset, offset


def _with_offsets(rows: DataFrame) -> DataFrame:
    """Return one row per group part, with its ``start`` and ``group_end`` byte offsets and ``first_row``."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (RANGES_PER_PARTITION * num_partitions).bit_length()
    parts = checkpoint(
        rows.groupBy("text_hash", "part")
        .agg(F.sum("size").alias("n_bytes"), F.count("*").alias("n_rows"))
        .withColumn("stretch", F.shiftright("text_hash", 64 - range_bits))
    )
    # One row per hash range, so the shuffle partition count bounds both the global window and the broadcast.
    range_offsets = (
        parts.groupBy("stretch")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_rows").alias("n_rows"))
        .selectExpr(
            "stretch",
            "sum(n_bytes) OVER (ORDER BY stretch) - n_bytes AS bytes_before",
            "sum(n_rows) OVER (ORDER BY stretch) - n_rows AS rows_before",
        )
    )
    part_window = "PARTITION BY stretch ORDER BY text_hash, part"
    return parts.join(F.broadcast(range_offsets), "stretch").selectExpr(
        "text_hash",
        "part",
        f"bytes_before + sum(n_bytes) OVER ({part_window}) - n_bytes AS start",
        f"rows_before + sum(n_rows) OVER ({part_window}) - n_rows AS first_row",
        f"lag(text_hash) OVER ({part_window}) IS DISTINCT FROM text_hash AS opens_group",
        "bytes_before + sum(n_bytes) OVER (PARTITION BY stretch ORDER BY text_hash) AS group_end",
    )


def _collect_groups_near_cuts(
    parts: DataFrame, cuts: list[int], max_distance: int
) -> list[Row]:
    """Collect the groups containing ``cuts`` and their nearest neighbours within ``max_distance`` bytes."""
    cuts_sql = f"array({', '.join(f'{cut}L' for cut in cuts)})"
    distances_sql = (
        f"start - get({cuts_sql}, passed - 1), get({cuts_sql}, passed) - group_end + 1"
    )
    return (
        parts.where("opens_group")
        .withColumn("passed", F.expr(_cut_count_sql("start", cuts)))
        .withColumn("distance", F.expr(f"least({distances_sql})"))
        .where(F.col("distance") <= max_distance)
        .orderBy("distance")
        .limit(GROUPS_PER_CUT * len(cuts))
        .select("start", "group_end", "first_row")
        .collect()
    )


def _cut_count_sql(offset_col: str, cuts: list[int], base_count: int = 0) -> str:
    """Build a SQL expression that counts the sorted ``cuts`` at or before ``offset_col`` by binary search."""
    if not cuts:
        return str(base_count)
    mid = len(cuts) // 2
    left_sql = _cut_count_sql(offset_col, cuts[:mid], base_count)
    right_sql = _cut_count_sql(offset_col, cuts[mid + 1 :], base_count + mid + 1)
    return f"IF({offset_col} < {cuts[mid]}L, {left_sql}, {right_sql})"
