"""Detect benchmark contamination in training documents using MinHash containment search.

A short item in a long document has near-zero Jaccard similarity to it, so the metric is *containment*:
the fraction of the item's shingles present in the document. An item's smallest shingle hashes, its
MinHash sketch, are a random sample of its shingles, each present with probability equal to the containment.

Items are partitioned by size. Each partition determines the sketch length for its items and the minimum
document length needed for a match. A document containing any sketch value is a candidate, and is then
verified against that item's full shingle set.
"""

import math
import string
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbgrid.llm.batches import (
    Ragged,
    make_arrow_udf,
    lists_to_ragged,
    lengths_to_offsets,
    concat_ranges,
    share,
)
from curbgrid.llm.columns import restore_columns, alias_passthrough_columns
from curbgrid.llm.shingles import (
    SHINGLE_WORDS,
    shingle_hashes,
    shingle_sets,
    word_hashes,
)
from curbgrid.operators.lookup import Lookup
from curbgrid.runtime import checkpoint_with_metrics

MIN_CONTAINMENT_PERCENT = 50
# Split on punctuation so that quotes or markup around a leaked item do not prevent a match.
SEPARATORS = string.whitespace + string.punctuation
# Probability of missing a long item exactly at the containment threshold. Short items are never missed.
FALSE_NEGATIVE_RATE = 1e-9
# Items are sent to the executors in blocks of about this many shingles, roughly 100 MB including the index.
SHINGLES_PER_BLOCK = 2_000_000

_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])
)
_MATCHES_TYPE = "array<struct<item_id: bigint, containment: double>>"
_PREFILTER_SLOTS_PER_VALUE = 16


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold_pct: int = MIN_CONTAINMENT_PERCENT,
    width: int = SHINGLE_WORDS,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Add ``matches``: the ``item_id`` and ``containment`` of each item at or above ``threshold_pct``.

    Shingles have ``width`` words, ignoring ASCII punctuation and case. An item with fewer words is
    matched as a single shingle. Null texts and texts without words match nothing; long texts are not
    truncated. Matches are deduplicated and sorted by id, nulls first, and duplicate documents get the
    same matches. Other columns are preserved; an existing ``matches`` column is replaced. An empty
    benchmark produces no matches, and empty input produces no rows.

    If the benchmark fits in one block, documents are scanned once with no shuffle. Each extra block adds a scan.
    """
    if not 0 < threshold_pct <= 100 or width < 1:
        raise ValueError(
            "the containment must be from 1 to 100 percent, and a shingle at least one word"
        )
    df = alias_passthrough_columns(documents, "text")
    match_cols = [
        _find_matches(block, threshold_pct)
        for block in _split_benchmark(benchmark, width, shingles_per_block)
    ]
    if len(match_cols) == 1:
        return restore_columns(
            df.withColumn("matches", match_cols[0]), documents, "matches"
        )
    keyed_df = df.withColumn("digest", F.unhex(F.sha2("text", 256)))
    hits_df = reduce(
        DataFrame.union,
        (keyed_df.select("digest", F.explode(col).alias("hit")) for col in match_cols),
    )
    hits_lookup = Lookup.of(
        hits_df.groupBy("digest").agg(F.sort_array(F.collect_set("hit")).alias("hits"))
    )
    joined_df = hits_lookup.join(keyed_df, ["digest"], how="left")
    return restore_columns(
        joined_df.withColumn("matches", F.expr("coalesce(hits, array())")),
        documents,
        "matches",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold_pct: int = MIN_CONTAINMENT_PERCENT,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the documents that contain no benchmark item, preserving all columns."""
    annotated_df = find_benchmark_items(
        alias_passthrough_columns(documents, "text"), benchmark, threshold_pct, width
    )
    return restore_columns(annotated_df.where("size(matches) = 0"), documents)


def sketch_length(max_shingles: int, threshold_pct: int) -> int:
    """Return the number of MinHash values needed for an item of up to ``max_shingles`` shingles.

    One more than the number of shingles a matching document may lack guarantees detection. For long
    items, fewer values are enough to meet ``FALSE_NEGATIVE_RATE``.
    """
    exact_length = max_shingles * (100 - threshold_pct) // 100 + 1
    return (
        min(
            exact_length,
            math.ceil(math.log(FALSE_NEGATIVE_RATE, 1 - threshold_pct / 100)),
        )
        if threshold_pct < 100
        else exact_length
    )


class _SizePartition:
    """Sketch index for items with the same shingle width and sizes within a factor of two."""

    def __init__(self, items: pa.Table, threshold_pct: int) -> None:
        self.percent = threshold_pct
        self.item_ids = items["item_id"].to_pylist()
        signed_shingles = lists_to_ragged(items["shingles"].combine_chunks())
        self.sets = Ragged(
            signed_shingles.values.view(np.uint64), signed_shingles.offsets
        )
        self.sizes = self.sets.lengths
        self.shortest_document = self.sizes.min() * threshold_pct / 100

        sketch_sizes = np.minimum(
            self.sizes, sketch_length(int(self.sizes.max()), threshold_pct)
        )
        hashes = self.sets.values[concat_ranges(self.sets.starts, sketch_sizes)]
        order = np.argsort(hashes)
        self.sketches = hashes[order]
        self.owners = np.repeat(np.arange(len(sketch_sizes)), sketch_sizes)[order]
        # The prefilter rejects most shingles with one array read, before the binary search.
        self.screen = np.zeros(
            2 ** (_PREFILTER_SLOTS_PER_VALUE * len(hashes)).bit_length(), bool
        )
        self.screen[self._slots(hashes)] = True

    def search(self, shingles: Ragged) -> Iterator[tuple[int, list[tuple]]]:
        """Yield the index of each candidate row with its verified ``(item_id, containment)`` matches."""
        prefiltered = np.flatnonzero(self.screen[self._slots(shingles.values)])
        hits = prefiltered[_isin_sorted(shingles.values[prefiltered], self.sketches)]
        hits_by_row = Ragged(
            shingles.values[hits], np.searchsorted(hits, shingles.offsets)
        )
        for row in np.flatnonzero(
            (hits_by_row.lengths > 0) & (shingles.lengths >= self.shortest_document)
        ):
            yield row, self._verify(
                self._owners_of(np.unique(hits_by_row.row(row))),
                np.sort(shingles.row(row)),
            )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.screen) - 1)

    def _owners_of(self, hashes: np.ndarray) -> np.ndarray:
        starts, ends = (
            np.searchsorted(self.sketches, hashes, side) for side in ("left", "right")
        )
        return np.unique(self.owners[concat_ranges(starts, ends - starts)])

    def _verify(
        self, item_indices: np.ndarray, doc_shingles: np.ndarray
    ) -> list[tuple]:
        sizes = self.sizes[item_indices]
        is_present = _isin_sorted(
            self.sets.values[concat_ranges(self.sets.offsets[item_indices], sizes)],
            doc_shingles,
        )
        overlap_counts = np.add.reduceat(
            is_present, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        match_indices = np.flatnonzero(100 * overlap_counts >= self.percent * sizes)
        return [
            (self.item_ids[item_indices[i]], overlap_counts[i] / sizes[i])
            for i in match_indices
        ]


class _ItemIndex:
    """Index over one block of benchmark items, partitioned by shingle width and size."""

    def __init__(self, items: pa.Table, threshold_pct: int) -> None:
        widths = items["width"].to_numpy()
        size_classes = items["size_class"].to_numpy()
        self.partitions: dict[int, list[_SizePartition]] = {}
        for width, size_class in sorted(
            set(zip(widths.tolist(), size_classes.tolist(), strict=True))
        ):
            partition_items = items.filter(
                (widths == width) & (size_classes == size_class)
            )
            self.partitions.setdefault(width, []).append(
                _SizePartition(partition_items, threshold_pct)
            )

    def search(self, texts: pa.Array) -> pa.ListArray:
        words = word_hashes(texts, SEPARATORS)
        matches_by_row = [[] for _ in range(len(texts))]
        for width, partitions in self.partitions.items():
            shingles = shingle_hashes(words, width)
            for partition in partitions:
                for row, matches in partition.search(shingles):
                    matches_by_row[row] += matches
        return pa.array(matches_by_row, _MATCHES_ARROW_TYPE)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _compute_sorted_shingles(texts: pa.Array, width: int) -> pa.StructArray:
    """Return each item's shingle width and sorted hashes. The width is capped at the item's word count."""
    words = word_hashes(texts, SEPARATORS)
    sets = shingle_sets(words, width)
    shingle_lists = Ragged(sets.values.view(np.int64), sets.offsets).to_lists()
    return pa.StructArray.from_arrays(
        [np.minimum(words.lengths, width), shingle_lists], ["width", "shingles"]
    )


def _split_benchmark(
    benchmark: DataFrame, width: int, shingles_per_block: int
) -> list[DataFrame]:
    shingle_udf = make_arrow_udf(
        benchmark.sparkSession,
        partial(_compute_sorted_shingles, width=width),
        "width bigint, shingles array<bigint>",
    )
    distinct_df = benchmark.selectExpr("bigint(item_id) AS item_id", "text").distinct()
    shingled_df = distinct_df.select(
        "item_id", shingle_udf("text").alias("item")
    ).select("item_id", "item.*")
    items_df, metrics = checkpoint_with_metrics(
        shingled_df.where("width > 0").selectExpr(
            "*", "ceil(log2(size(shingles))) AS size_class"
        ),
        shingles="coalesce(sum(size(shingles)), 0L)",
    )
    num_blocks = max(math.ceil(metrics["shingles"] / shingles_per_block), 1)
    return [
        items_df.where(f"pmod(xxhash64(item_id, shingles), {num_blocks}) = {i}")
        for i in range(num_blocks)
    ]


def _find_matches(block_df: DataFrame, threshold_pct: int) -> Column:
    shared_index = share(
        block_df.sparkSession, _ItemIndex(block_df.toArrow(), threshold_pct)
    )
    search_udf = make_arrow_udf(
        block_df.sparkSession,
        lambda texts: shared_index.value.search(texts),
        _MATCHES_TYPE,
    )
    return F.sort_array(F.array_distinct(search_udf("text")))
