"""Find candidate duplicate hashes using two Bloom filters: seen-once and seen-twice.

Each hash sets four bits in one 64-bit word, one per 16-bit quarter. A bit that is set again is also
set in the seen-twice filter, so there are no false negatives. The filters are stored as DataFrames of
non-zero words, so they scale with the corpus and neither has to fit on a single machine.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.llm.batches import concat_ranges
from curbgrid.operators.lookup import Lookup

# This load factor gives a false positive rate of about 1 in 200 unique hashes.
HASHES_PER_WORD = 4
# Number of Arrow batches per task-local partial filter: half a million hashes by default.
BATCHES_PER_FILTER = 50

_QUARTERS = range(4)


class DuplicateBloomFilter:
    """A seen-twice Bloom filter built from a ``hash`` column."""

    def __init__(self, hashes: DataFrame, expected_rows: int) -> None:
        """Build the filter. An inaccurate ``expected_rows`` only affects the false positive rate."""
        self.words = expected_rows // HASHES_PER_WORD + 1
        partial_filters = hashes.selectExpr(*self._address()).mapInArrow(
            _build_filters, "word bigint, once bigint, twice bigint"
        )
        window_spec = "PARTITION BY word ORDER BY once ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        twice_expr = f"twice | (once & coalesce(bit_or(once) OVER ({window_spec}), 0L))"
        can_match = " AND ".join(
            f"shiftright(twice, {16 * quarter}) & 65535 != 0" for quarter in _QUARTERS
        )
        grouped = partial_filters.selectExpr("word", f"{twice_expr} AS twice").groupBy(
            "word"
        )
        self.twice = Lookup.of(
            grouped.agg(F.bit_or("twice").alias("twice")).where(can_match)
        )

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``hash`` is a candidate duplicate."""
        keyed_df = df.selectExpr("*", *self._address())
        return self.twice.join(
            keyed_df, ["word"], "twice & bits = bits", "left_semi"
        ).drop("word", "bits")

    def _address(self) -> tuple[str, str]:
        bits = (
            f"shiftleft(1L, {16 * n} + int(shiftright(hash, {4 * n}) & 15))"
            for n in _QUARTERS
        )
        return (
            f"pmod(shiftright(hash, 16), {self.words}L) AS word",
            f"{' | '.join(bits)} AS bits",
        )


def _build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build partial filters, reducing each word's bits pairwise to one row regardless of hash skew."""
    for batch_group in batched(batches, BATCHES_PER_FILTER):
        table = pa.Table.from_batches(batch_group).sort_by("word")
        words, counts = np.unique(table["word"].to_numpy(), return_counts=True)
        once = table["bits"].to_numpy().copy()
        twice = np.zeros_like(once)
        positions = concat_ranges(0, counts)
        while len(once) > len(words):
            right_idx = np.flatnonzero(positions % 2)
            is_left = positions % 2 == 0
            twice[right_idx - 1] |= twice[right_idx] | (
                once[right_idx - 1] & once[right_idx]
            )
            once[right_idx - 1] |= once[right_idx]
            once = once[is_left]
            twice = twice[is_left]
            positions = positions[is_left] // 2
        yield pa.record_batch([words, once, twice], ["word", "once", "twice"])
