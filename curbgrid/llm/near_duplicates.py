"""Cluster near-duplicate documents by Jaccard similarity of word shingles, and keep one per cluster.

1. Sketch every text in one scan. Identical shingle sets are linked by fingerprint, and only the
   lowest id of each group is included in the search.
2. Generate candidate pairs with an LSH forest, and reread only the candidates' texts.
3. Verify candidates against their full shingle sets, and compute connected components.
4. In the forest's oversized regions, run an exact search over every pair that is still unconnected
   and cannot be pruned.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.llm import lsh_forest
from curbgrid.llm.batches import Ragged, make_arrow_udf
from curbgrid.llm.columns import restore_columns, alias_passthrough_columns
from curbgrid.llm.hashing import mix64
from curbgrid.llm.lsh_forest import paths
from curbgrid.llm.prefix_filter import PrefixIndex
from curbgrid.llm.shingles import SHINGLE_WORDS, shingle_sets, word_hashes
from curbgrid.operators.components import connected_components
from curbgrid.operators.lookup import Lookup
from curbgrid.runtime import checkpoint, checkpoint_with_metrics

SIMILARITY_THRESHOLD_PERCENT = 80

_SKETCH_TYPE = (
    f"struct<n_shingles: bigint, fingerprint: binary, paths: {lsh_forest.PATHS_TYPE}>"
)


def group_near_duplicates(
    documents: DataFrame,
    threshold_pct: int = SIMILARITY_THRESHOLD_PERCENT,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Two documents are linked if their ``width``-word shingle sets have a Jaccard similarity of at least
    ``threshold_pct``. A component's id is its lowest ``doc_id``, and that document is kept. Texts are not
    truncated; null texts and texts without words match nothing. Rows with the same id count as one
    document, which matches if any of its texts does. Rows with a null id have no component and are kept.
    Other columns are ignored. Empty input produces no rows.
    """
    if not 0 < threshold_pct <= 100 or width < 1:
        raise ValueError(
            "the similarity must be from 1 to 100 percent, and a shingle at least one word"
        )
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    sketch_fn = partial(
        _compute_sketches,
        width=width,
        trees=lsh_forest.required_tree_count(threshold_pct),
    )
    with_sketch_df = texts.withColumn(
        "sketch", make_arrow_udf(texts.sparkSession, sketch_fn, _SKETCH_TYPE)("text")
    )
    sketches_df = checkpoint(with_sketch_df.select("doc_id", "sketch.*"))
    components = _find_duplicate_components(
        texts,
        sketches_df.where("doc_id IS NOT NULL AND n_shingles > 0"),
        threshold_pct,
        width,
    )
    return (
        components.select("node AS doc_id", "component")
        .join(sketches_df.select("doc_id", "n_shingles"), ["doc_id"], how="left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold_pct: int = SIMILARITY_THRESHOLD_PERCENT,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop near-duplicates, preserving all columns. For rows with the same id, keep the first ordered by text."""
    duplicates_df = (
        group_near_duplicates(documents, threshold_pct, width)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
        .where("NOT kept OR count > 1")
    )
    affected_ids = Lookup.of(duplicates_df.drop("count"), any_repeated="bool_or(kept)")
    df = alias_passthrough_columns(documents, "doc_id", "text")
    deduplicated_df = affected_ids.join(df, ["doc_id"], how="left_anti")
    if affected_ids.totals["any_repeated"]:
        same_id_df = affected_ids.where("kept").join(df, ["doc_id"], how="left_semi")
        ranked_df = same_id_df.selectExpr(
            "*", "row_number() OVER (PARTITION BY doc_id ORDER BY text) AS copy"
        )
        deduplicated_df = deduplicated_df.union(
            ranked_df.where("copy = 1").drop("copy")
        )
    return restore_columns(deduplicated_df, documents)


def _find_duplicate_components(
    texts: DataFrame, sketches_df: DataFrame, threshold_pct: int, width: int
) -> Lookup:
    fingerprints_df = sketches_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n")
    )
    labelled_df = Lookup.of(fingerprints_df.where("n > 1").drop("n")).join(
        sketches_df, ["fingerprint"], how="left"
    )
    exact_duplicates_df = labelled_df.where("doc_id > first_id").select(
        "doc_id", "first_id"
    )
    pairs_df, crowded_ids = lsh_forest.find_candidates(
        labelled_df.where("doc_id = coalesce(first_id, doc_id)"), threshold_pct
    )
    candidate_ids = pairs_df.selectExpr(
        "explode(array(doc_id, other_id)) AS doc_id"
    ).union(crowded_ids.rows)
    sets_df = _build_shingle_sets(
        Lookup.of(candidate_ids.distinct()).join(texts, ["doc_id"], how="left_semi"),
        width,
    )

    prefix_index = PrefixIndex(
        crowded_ids.join(sets_df, ["doc_id"], how="left_semi"), threshold_pct
    )
    edges_df = _verify_candidate_pairs(
        pairs_df.union(prefix_index.pairs_with_hubs()).distinct(),
        sets_df,
        threshold_pct,
    )
    components = Lookup.of(connected_components(edges_df.union(exact_duplicates_df)))
    unverified_df, metrics = checkpoint_with_metrics(
        prefix_index.open_pairs(components), pairs="count(*)"
    )
    if (
        metrics["pairs"]
        and not (
            new_edges_df := checkpoint(
                _verify_candidate_pairs(unverified_df, sets_df, threshold_pct)
            )
        ).isEmpty()
    ):
        return Lookup.of(connected_components(components.rows.union(new_edges_df)))
    return components


def _verify_candidate_pairs(
    pairs_df: DataFrame, sets_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return pairs that meet the Jaccard threshold. The hub side is joined last so AQE can split skewed keys."""
    left_df = sets_df.hint("merge")
    right_df = sets_df.toDF("other_id", "other_shingles").hint("merge")
    overlap_expr = "size(array_intersect(shingles, other_shingles))"
    size_sum_expr = "size(shingles) + size(other_shingles)"
    return (
        pairs_df.hint("merge")
        .join(left_df, "doc_id")
        .join(right_df, "other_id")
        .where(
            f"{100 + threshold_pct}L * {overlap_expr} >= {threshold_pct}L * ({size_sum_expr})"
        )
        .select("doc_id", "other_id")
    )


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    shingle_udf = make_arrow_udf(
        texts.sparkSession, partial(_signed_shingle_sets, width=width), "array<bigint>"
    )
    return checkpoint(
        texts.distinct().select("doc_id", shingle_udf("text").alias("shingles"))
    )


def _signed_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    sets = shingle_sets(word_hashes(texts), width)
    return Ragged(sets.values.view(np.int64), sets.offsets).to_lists()


def _compute_sketches(texts: pa.Array, width: int, trees: int) -> pa.StructArray:
    """Compute the size, 128-bit fingerprint and LSH forest paths of each text's shingle set."""
    sets = shingle_sets(word_hashes(texts), width)
    non_empty = sets.lengths > 0
    hash_sums = np.zeros((len(texts), 2), np.uint64)
    for i, hashes in enumerate((sets.values, mix64(sets.values))):
        hash_sums[non_empty, i] = np.add.reduceat(hashes, sets.starts[non_empty])
    fingerprints = Ragged(hash_sums.ravel(), 2 * np.arange(len(texts) + 1)).to_binary()
    fields = [pa.array(sets.lengths), fingerprints, paths(sets, trees)]
    return pa.StructArray.from_arrays(fields, ["n_shingles", "fingerprint", "paths"])
