"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from curbgrid.llm import lsh_forest
from curbgrid.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from curbgrid.llm.prefix_filter import PrefixIndex
from curbgrid.llm.shingles import shingle_sets, word_hashes
from curbgrid.operators.lookup import Lookup
from tests.comparing import assert_same_rows, to_tuples
from tests.frames import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_ordered,
    random_text,
    shingles,
)


def find_similar_pairs(sets: list[set], threshold_pct: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= threshold_pct * len(sets[a] | sets[b])
    }


def brute_force_duplicate_groups(
    texts: list[str | None], threshold_pct: int
) -> list[tuple]:
    sets, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in find_similar_pairs(sets, threshold_pct):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return [(len(sets[n]), label, label == n) for n, label in enumerate(labels)]


def create_shingles_df(spark, texts: list[str]):
    rows = [
        (n, [hash(shingle) for shingle in shingles(text)])
        for n, text in enumerate(texts)
    ]
    return create_df(spark, rows, "doc_id bigint, shingles array<bigint>")


def make_mixed_corpus() -> list[str | None]:
    """Return edge cases, exact duplicates, an edit chain, variants of an absent text, and texts sharing a passage."""
    original = random_text("original", 150)
    passage = random_text("passage", 90)
    long_text = random_text("long", 60_000)
    chain = [random_text("chain", 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 2))
    return [
        *EDGE_CASE_TEXTS * 2,
        *["ONE two\tthree", "one  Two three\n", "É", "é", "one two three four"],
        *[random_text("copied", 30)] * 150,
        *reversed(chain),
        *(replace_random_words(original, n, 1 + n % 4) for n in range(200)),
        *(f"{random_text(n, 5 + n % 20)} {passage}" for n in range(80)),
        long_text,
        replace_random_words(long_text, 0, 300),
    ]


def test_groups_match_brute_force(spark, either_join):
    texts = make_mixed_corpus()
    result = group_near_duplicates(documents(spark, texts), 85)
    assert collect_ordered(
        result, "n_shingles", "component_id", "kept"
    ) == brute_force_duplicate_groups(texts, 85)


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = []
    for n in range(300):
        words = random_text(n, 104).split()
        texts += [" ".join(words), " ".join(words[: 89 - n % 2])]
    kept_flags = collect_ordered(
        group_near_duplicates(documents(spark, texts), 85), "kept"
    )
    assert kept_flags == [True, False, True, True] * 150


def test_prefix_index_candidates_include_all_similar_pairs(spark):
    texts = [
        replace_random_words(random_text("base", 100 + n % 9), n, n % 4)
        for n in range(90)
    ]
    index = PrefixIndex(create_shingles_df(spark, texts), 80)
    empty_components = Lookup.of(create_df(spark, [], "node bigint, component bigint"))
    candidates = to_tuples(
        index.pairs_with_hubs().union(index.open_pairs(empty_components))
    )
    assert {tuple(sorted(pair)) for pair in candidates} >= find_similar_pairs(
        list(map(shingles, texts)), 80
    )


def test_candidate_count_is_linear_in_number_of_variants(spark):
    original = random_text("original", 200)
    texts = [
        original,
        *(replace_random_words(original, n, 1 + n % 6) for n in range(400)),
    ]
    index = PrefixIndex(create_shingles_df(spark, texts), 85)
    assert index.pairs_with_hubs().distinct().count() < 2 * len(texts)
    labels = [
        (n, label)
        for n, (_, label, _) in enumerate(brute_force_duplicate_groups(texts, 85))
    ]
    components = Lookup.of(create_df(spark, labels, "node bigint, component bigint"))
    assert index.open_pairs(components).count() < len(texts)


def test_lsh_region_collisions_match_binomial_mean_and_variance():
    texts = [
        " ".join(random_text(n, 104).split()[:length])
        for n in range(400)
        for length in (104, 89)
    ]
    num_trees = lsh_forest.required_tree_count(85)
    paths = lsh_forest.paths(shingle_sets(word_hashes(pa.array(texts)), 5), num_trees)
    regions = paths.flatten().field("region").to_numpy().reshape(-1, 2, num_trees)
    collisions = (regions[:, 0] == regions[:, 1]).sum(axis=1)
    probability = 0.85**lsh_forest.REGION_DIGITS
    assert np.mean(collisions) == pytest.approx(num_trees * probability, rel=0.05)
    assert np.var(collisions) == pytest.approx(
        num_trees * probability * (1 - probability), rel=0.25
    )


def test_deduplicates_by_group_and_id_but_keeps_null_ids(spark):
    text_a = random_text(1, 40)
    text_b = random_text(2, 40)
    rows = [
        (5, text_a),
        (5, text_a),
        (6, text_a),
        (None, text_a),
        (None, text_a),
        (7, None),
        (7, None),
    ]
    rows += [(8, text_b), (8, text_a)]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows, "doc_id bigint, text string")
    )
    assert_same_rows(
        deduplicated_df, [(5, text_a), (None, text_a), (None, text_a), (7, None)]
    )
