"""Line deduplication matches a reference implementation based on exact line counts."""

import random
import string
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from curbgrid.llm.bloom import DuplicateBloomFilter
from curbgrid.llm.line_dedup import dedup_lines
from tests.comparing import assert_same_rows
from tests.frames import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    collect_ordered,
    random_text,
)


def reference_line_dedup(
    texts: list[str | None], min_documents: int, keep_first: bool
) -> list[tuple]:
    doc_lines = [(text or "").split("\n") for text in texts]
    positions_by_line = defaultdict(list)
    for doc_id, lines in enumerate(doc_lines):
        for line_number, line in enumerate(lines):
            if key := ascii_lower(line.strip(string.whitespace)):
                positions_by_line[key].append((doc_id, line_number))
    duplicate_groups = (
        positions
        for positions in positions_by_line.values()
        if len(dict(positions)) >= min_documents
    )
    dropped = {
        position
        for positions in duplicate_groups
        for position in positions[keep_first:]
    }
    kept_lines = [
        [line for n, line in enumerate(lines) if (doc, n) not in dropped]
        for doc, lines in enumerate(doc_lines)
    ]
    return [
        (len(old), len(old) - len(new), "\n".join(new))
        for old, new in zip(doc_lines, kept_lines, strict=True)
    ]


def make_mixed_corpus() -> list[str | None]:
    rng = random.Random(4)
    common_lines = [
        "Home",
        " home\r",
        "HOME\t",
        "École",
        "école",
        "ÉCOLE",
        "",
        "  ",
        "\u00a0",
        "\x1chome",
    ]
    line_pool = common_lines + [random_text(n, 3) for n in range(120)]
    texts = [
        "\n".join([*rng.choices(line_pool, k=4), random_text(f"own{n}", 6)])
        for n in range(90)
    ]
    return [*EDGE_CASE_TEXTS * 3, *texts, "alone\n" * 20, "Home\nnot home\n" * 40_000]


@pytest.mark.parametrize("keep_first", [False, True])
def test_dedup_lines_matches_reference(spark, either_join, keep_first):
    texts = make_mixed_corpus()
    result_df = dedup_lines(documents(spark, texts), 3, keep_first)
    assert collect_ordered(
        result_df, "n_lines", "n_dropped", "kept_text"
    ) == reference_line_dedup(texts, 3, keep_first)


def test_saturated_bloom_filter_does_not_affect_results(spark):
    texts = make_mixed_corpus()
    result_df = dedup_lines(documents(spark, texts), 2, expected_lines=1)
    assert collect_ordered(
        result_df, "n_lines", "n_dropped", "kept_text"
    ) == reference_line_dedup(texts, 2, True)


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(41_000, numPartitions=5).selectExpr(
        "IF(id < 200, id DIV 2 * 2, id % 40000) AS value"
    )
    hashed_df = df.withColumn("hash", F.xxhash64("value"))
    candidates = {
        row.value
        for row in DuplicateBloomFilter(hashed_df, 41_000).suspects(hashed_df).collect()
    }
    duplicates = {
        row.value for row in df.groupBy("value").count().where("count > 1").collect()
    }
    assert duplicates <= candidates and len(candidates - duplicates) < 400


def test_duplicate_ids_count_as_one_document_and_null_ids_sort_first(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "c\nx"), (None, "y\nx"), (2, "x\nz")]
    result_df = dedup_lines(create_df(spark, rows, "doc_id bigint, text string"), 2)
    expected = [(1, "a\nb"), (1, "a\nb"), (1, "c"), (None, "y\nx"), (2, "z")]
    assert_same_rows(result_df.select("doc_id", "kept_text"), expected)
