"""Tests that shards are contiguous ranges of unsplit duplicate groups and minimize the maximum shard size."""

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from curbgrid.llm import sharding
from curbgrid.llm.queries import shard_assignment
from curbgrid.llm.sharding import GroupBoundaries, assign_shards, write_shards
from curbgrid.llm.tables import DOCUMENTS
from tests.comparing import assert_same_rows
from tests.frames import create_df, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_ordered, random_text


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    """Compute the smallest possible maximum shard size by dynamic programming over all cut points."""
    best = ends = [0, *accumulate(sizes)]
    for _ in range(num_shards - 1):
        best = [
            min(max(best[cut], end - ends[cut]) for cut in range(n + 1))
            for n, end in enumerate(ends)
        ]
    return best[-1]


def assert_optimal_sharding(assigned_df, num_shards: int) -> None:
    rows = assigned_df.withColumn(
        "order", F.expr("xxhash64(coalesce(text, ''))")
    ).collect()
    group_sizes = Counter()
    shard_sizes = Counter()
    slots = defaultdict(list)
    group_shards = defaultdict(set)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.size == len((row.text or "").encode()) + 1
        group_sizes[row.order] += row.size
        shard_sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
        group_shards[row.order].add(row.shard)
    assert list(group_sizes) == sorted(group_sizes) and all(
        len(shard_ids) == 1 for shard_ids in group_shards.values()
    )
    assert list(slots) == list(range(len(slots))) and len(slots) <= num_shards
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        list(group_sizes.values()), num_shards
    )


@pytest.mark.parametrize("seed", range(40))
def test_refining_only_groups_at_cut_points_converges_to_optimum(seed):
    rng = random.Random(seed)
    sizes = [int(rng.paretovariate(0.9)) for _ in range(rng.randint(1, 60))]
    num_shards = rng.randint(1, 9)
    groups = [(start, end, 0) for start, end in pairwise([0, *accumulate(sizes)])]
    boundaries = GroupBoundaries(sum(sizes))
    while unresolved_cuts := [
        cut for cut in boundaries.cuts(num_shards) if not boundaries.is_boundary(cut)
    ]:
        boundaries.learn(
            group
            for group in groups
            if any(group[0] <= cut < group[1] for cut in unresolved_cuts)
        )
    loads = [
        end - start
        for start, end in pairwise([0, *boundaries.cuts(num_shards), sum(sizes)])
    ]
    assert (
        len(loads) == num_shards
        and min(loads) >= 0
        and max(loads) == optimal_max_shard_size(sizes, num_shards)
    )


@pytest.mark.parametrize("groups_per_cut", [4, 1024])
def test_sharding_is_optimal_regardless_of_groups_per_cut(
    spark, monkeypatch, groups_per_cut
):
    monkeypatch.setattr(sharding, "GROUPS_PER_CUT", groups_per_cut)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(random_text(n % 250, 1 + n % 250 % 47) for n in range(300)),
    ]
    assert_optimal_sharding(assign_shards(documents(spark, texts), 8), 8)


def test_large_duplicate_group_and_long_text_are_not_split(spark):
    texts = (
        [random_text("copied", 90)] * 700
        + [random_text("long", 50_000)]
        + [random_text(n, 20) for n in range(200)]
    )
    assert_optimal_sharding(assign_shards(documents(spark, texts), 8), 8)


def test_handles_few_groups_with_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, None), (2, "")]
    assert_optimal_sharding(
        assign_shards(create_df(spark, rows, "doc_id bigint, text string"), 8), 8
    )


def test_written_shards_match_assignment_regardless_of_partitioning(spark, tmp_path):
    docs_df = documents(spark, [random_text(n % 40, 10) for n in range(60)])
    write_shards(docs_df.repartition(7), 3, str(tmp_path / "shards"))
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        "shard=0",
        "shard=1",
        "shard=2",
    }
    assigned_df = assign_shards(docs_df, 3)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(assigned_df.columns),
        assigned_df,
    )


def test_shared_corpus_yields_eight_balanced_shards_without_python_udfs(spark, city):
    result = shard_assignment(spark, city)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    texts = collect_ordered(DOCUMENTS.read(spark, city), "text")
    assert collect_ordered(result, "text_crc32") == [
        zlib.crc32(text.encode()) for text in texts
    ]
    shard_sizes = dict(result.groupBy("shard").sum("size").collect())
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.1 * min(shard_sizes.values())


def test_part_count_only_affects_order_of_duplicates(spark):
    docs_df = documents(spark, ["copy"] * 40 + [str(n) * n for n in range(20)])
    one_part, many_parts = (
        collect_ordered(assign_shards(docs_df, 3, parts), "text", "shard", "slot")
        for parts in (1, 100_000)
    )
    assert one_part != many_parts and sorted(one_part) == sorted(many_parts)
