"""Benchmark contamination detection matches a brute-force comparison of each document with every item."""

import re
import string

import pytest

from curbgrid.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    sketch_length,
)
from tests.frames import create_df, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_ordered,
    random_text,
    shingles,
)

# Synthetic benchmark items of 2 to 700 words.
BENCHMARK_ITEMS = [
    random_text(f"item{n}", length)
    for n, length in enumerate((2, 4, 5, 9, 14, 24, 40, 59, 130, 700))
]


def brute_force_matches(text: str | None, min_percent: int) -> list[dict]:
    normalized = re.sub(f"[{re.escape(string.punctuation)}]", " ", text or "")
    matches = []
    for item_id, item in enumerate(BENCHMARK_ITEMS):
        width = min(len(item.split()), 5)
        item_shingles = shingles(item, width)
        if 100 * (
            overlap := len(item_shingles & shingles(normalized, width))
        ) >= min_percent * len(item_shingles):
            matches.append(
                {"item_id": item_id, "containment": overlap / len(item_shingles)}
            )
    return matches


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [
        *enumerate(BENCHMARK_ITEMS),
        (3, BENCHMARK_ITEMS[3]),
        (97, None),
        (98, ""),
        (99, "?!"),
    ]
    return create_df(spark, rows, "item_id bigint, text string")


@pytest.fixture(scope="module")
def texts():
    corpus = [
        *EDGE_CASE_TEXTS,
        f"{random_text('long', 40_000)} {BENCHMARK_ITEMS[4]}",
        " ".join(BENCHMARK_ITEMS),
        *BENCHMARK_ITEMS,
    ]
    for n, item in enumerate(BENCHMARK_ITEMS):
        words = item.split()
        corpus.append(
            f'{random_text(n, 200)} "{", ".join(words).upper()}"\n{random_text(-n, 30)}'
        )
        corpus += [
            " ".join(words[: len(words) * tenths // 10]) for tenths in range(1, 10)
        ]
        corpus += [
            f"{random_text(n, 50)} {replace_random_words(item, seed, len(words) // 8)}"
            for seed in range(5)
        ]
        corpus.append(
            " ".join(
                [
                    *words[len(words) // 2 :],
                    random_text(n, 3000),
                    *words[: len(words) // 2],
                ]
            )
        )
    return corpus


@pytest.mark.parametrize(
    ("percent", "block"), [(50, 10**6), (80, 10**6), (100, 10**6), (50, 400)]
)
def test_matches_agree_with_brute_force(spark, benchmark, texts, percent, block):
    result_df = find_benchmark_items(
        documents(spark, texts), benchmark, percent, shingles_per_block=block
    )
    assert collect_ordered(result_df, "matches") == [
        brute_force_matches(text, percent) for text in texts
    ]


def test_sketch_length_grows_with_partition_size_up_to_limit():
    assert [sketch_length(size, 50) for size in (1, 8, 32, 64, 10**6)] == [
        1,
        5,
        17,
        30,
        30,
    ]


def test_drop_contaminated_keeps_clean_documents_without_shuffle(spark, benchmark):
    rows = [(1, "clean"), (1, "clean"), (2, BENCHMARK_ITEMS[5]), (None, None)]
    clean_df = drop_contaminated(
        create_df(spark, rows, "doc_id bigint, text string"), benchmark
    )
    assert "Exchange" not in get_physical_plan(clean_df)
    assert collect_ordered(clean_df, "text") == ["clean", "clean", None]


def test_null_id_item_is_matched_and_empty_benchmark_matches_nothing(spark):
    null_id_benchmark_df = create_df(
        spark, [(None, BENCHMARK_ITEMS[5])], "item_id bigint, text string"
    )
    contaminated_df = documents(spark, [BENCHMARK_ITEMS[5]])
    (matches,) = collect_ordered(
        find_benchmark_items(contaminated_df, null_id_benchmark_df), "matches"
    )
    assert matches == [{"item_id": None, "containment": 1}]
    assert collect_ordered(
        find_benchmark_items(contaminated_df, null_id_benchmark_df.limit(0)), "matches"
    ) == [[]]
