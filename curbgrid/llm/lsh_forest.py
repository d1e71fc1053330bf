"""Generate candidate pairs of similar sets with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree assigns every set a path of MinHash digits, and is stored as the sets sorted by path. The
leading digits identify a *region* (an LSH bucket); the tree count is chosen so that two sets at the
threshold almost certainly share a region in at least one tree. Depth is adaptive within a region: a
set's prefix grows until at most ``LEAF_SIZE`` sets share it, and those neighbours are its candidates.

Longer prefixes can separate similar sets. Members of oversized (``crowded``) regions are therefore
returned too, so that an exact search among them can recover the missed pairs.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.llm.batches import Ragged, lengths_to_offsets
from curbgrid.llm.hashing import GOLDEN_GAMMA, mix64
from curbgrid.operators.lookup import Lookup
from curbgrid.runtime import checkpoint

PATHS_TYPE = "array<struct<region: bigint, tail: bigint>>"
REGION_DIGITS = 5
SUFFIX_DIGITS = 3
DIGIT_BITS = 16
LEAF_SIZE = 6
# Maximum probability that two sets exactly at the threshold share no region; it falls as similarity rises.
MAX_FALSE_NEGATIVE_RATE = 1e-6
# Large regions are salted into window partitions of about this many sets to spread the sort across tasks.
RUN_SIZE = 256


class Candidates(NamedTuple):
    """Candidate ``pairs`` (``doc_id`` > ``other_id``) and ``crowded``, the ids of sets in oversized regions."""

    pairs: DataFrame
    crowded: Lookup


def required_tree_count(threshold_pct: int) -> int:
    """Return the number of trees needed to meet ``MAX_FALSE_NEGATIVE_RATE`` at the similarity threshold."""
    miss_probability = 1 - (threshold_pct / 100) ** REGION_DIGITS
    return (
        math.ceil(math.log(MAX_FALSE_NEGATIVE_RATE, miss_probability))
        if miss_probability
        else 1
    )


def paths(sets: Ragged, trees: int) -> pa.ListArray:
    """Compute each set's path in each tree: a hash of the leading digits, and the bit-packed suffix digits."""
    non_empty = sets.lengths > 0
    starts = sets.starts[non_empty]
    hashes = sets.values.astype(np.uint32)
    depth = REGION_DIGITS + SUFFIX_DIGITS
    # The values are already hashed, so an odd multiplier is enough to produce a new permutation.
    multipliers = (
        mix64(np.arange(1, trees * depth + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
            np.uint32
        )
        | 1
    )
    minhashes = [
        np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers
    ]
    digits = np.array(minhashes, np.uint64).reshape(depth, trees, len(starts))

    regions = mix64(np.arange(trees, dtype=np.uint64))[:, None]
    for digit in digits[:REGION_DIGITS]:
        regions = mix64(regions + digit)
    suffixes = np.zeros_like(regions)
    for digit in digits[REGION_DIGITS:]:
        suffixes = (suffixes << DIGIT_BITS) | (digit % 2**DIGIT_BITS)
    fields = [field.T.ravel().view(np.int64) for field in (regions, suffixes)]
    offsets = pa.array(lengths_to_offsets(non_empty * trees), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["region", "tail"])
    )


def find_candidates(sketches_df: DataFrame, threshold_pct: int) -> Candidates:
    """Find candidate pairs in ``sketches_df``, which has ``doc_id``, ``n_shingles`` and ``paths`` columns.

    Among neighbours that are also crowded, a crowded set is paired only with the one sharing the longest
    prefix. This connects a large near-duplicate cluster with one pair per set; the exact search finds the rest.
    """
    leaves_df = sketches_df.selectExpr("doc_id", "n_shingles", "inline(paths)")
    region_sizes = Lookup.of(
        leaves_df.groupBy("region")
        .agg(F.count("*").alias("members"))
        .where("members > 1")
    )
    collisions_df = checkpoint(region_sizes.join(leaves_df, ["region"]))
    crowded_ids = Lookup.of(
        collisions_df.where(f"members > {LEAF_SIZE}").select("doc_id").distinct()
    )
    flagged_df = crowded_ids.select("doc_id", "true AS is_crowded").join(
        collisions_df, ["doc_id"], how="left"
    )
    size_cols = "n_shingles, other.n_shingles"
    pairs_df = (
        _pair_neighbours(flagged_df)
        .where(
            f"doc_id != other.doc_id AND 100 * least({size_cols}) >= {threshold_pct} * greatest({size_cols})"
        )
        .selectExpr(
            "greatest(doc_id, other.doc_id) AS higher",
            "least(doc_id, other.doc_id) AS lower",
            "is_crowded AND other.is_crowded AS both_crowded",
            "common",
        )
        .groupBy("higher", F.expr("IF(both_crowded, NULL, lower)"))
        .agg(F.expr("min(struct(-common, lower)).lower AS other_id"))
        .selectExpr("higher AS doc_id", "other_id")
    )
    return Candidates(checkpoint(pairs_df), crowded_ids)


def _pair_neighbours(leaves_df: DataFrame) -> DataFrame:
    """Pair each leaf with every preceding ``other`` whose ``common`` prefix length is at least the leaf's depth.

    A node exceeds ``LEAF_SIZE`` if and only if it contains two sets that many rows apart in sort order.
    """
    window_spec = f"PARTITION BY region, pmod(xxhash64(doc_id), members DIV {RUN_SIZE} + 1) ORDER BY tail, doc_id"
    overflow_depth_expr = _common_prefix_length_sql("tail", "tail_ahead")
    return (
        leaves_df.selectExpr(
            "*", f"lead(tail, {LEAF_SIZE}) OVER ({window_spec}) AS tail_ahead"
        )
        .selectExpr(
            "*",
            f"coalesce(max({overflow_depth_expr}) OVER ({window_spec} ROWS {LEAF_SIZE} PRECEDING) + 1, 0) AS depth",
            f"""collect_list(struct(doc_id, n_shingles, is_crowded, tail))
                OVER ({window_spec} ROWS BETWEEN {LEAF_SIZE - 1} PRECEDING AND 1 PRECEDING) AS others""",
        )
        .selectExpr("*", "explode(others) AS other")
        .selectExpr("*", f"{_common_prefix_length_sql('tail', 'other.tail')} AS common")
        .where(f"common >= least(depth, {SUFFIX_DIGITS})")
    )


def _common_prefix_length_sql(left_col: str, right_col: str) -> str:
    shifts = range(0, SUFFIX_DIGITS * DIGIT_BITS, DIGIT_BITS)
    return " + ".join(
        f"int(shiftright({left_col} ^ {right_col}, {shift}) = 0)" for shift in shifts
    )
