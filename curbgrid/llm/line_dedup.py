"""Remove boilerplate lines duplicated across many documents, such as menus, licences and cookie notices.

Most lines in a corpus are unique. Bloom filters over the line hashes eliminate nearly all of those, so
only candidate duplicates are shuffled for an exact count.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.llm.bloom import DuplicateBloomFilter
from curbgrid.llm.columns import restore_columns
from curbgrid.llm.lines import (
    DOCUMENT_KEYS,
    LINES_EXPR,
    with_document_key,
    explode_lines,
    drop_lines,
)
from curbgrid.operators.lookup import Lookup
from curbgrid.runtime import checkpoint

MIN_DOCUMENTS = 10


def dedup_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = True,
    expected_lines: int | None = None,
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``, omitting lines in at least ``min_documents`` documents.

    Line comparison ignores surrounding whitespace and ASCII case; blank lines are always kept.
    ``keep_first`` retains the first occurrence of a duplicate line, ordered by ``doc_id`` (nulls first),
    text hash and line number. ``expected_lines`` sizes the Bloom filters and avoids an extra scan.

    A null text is treated as one empty line. Texts are not truncated. Rows with the same id and text
    count as one document and get the same result. Other columns are preserved unless they share a
    name with an output column. Empty input produces no rows.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is in at least two documents")
    keyed_df = with_document_key(documents)
    if expected_lines is None:
        (expected_lines,) = keyed_df.selectExpr(
            f"coalesce(sum(size({LINES_EXPR})), 0L)"
        ).first()
    lines_df = _keyed_lines(keyed_df)
    bloom_filter = DuplicateBloomFilter(lines_df, expected_lines)
    if not bloom_filter.twice.is_small:
        # A filter this large requires shuffling the lines, so replace their text with a digest.
        lines_df = lines_df.withColumn("key", F.unhex(F.sha2("key", 256)))
    candidates_df = checkpoint(
        bloom_filter.suspects(lines_df)
        .groupBy("key", *DOCUMENT_KEYS)
        .agg(F.collect_set("number").alias("numbers"))
    )
    drops_df = _lines_to_drop(candidates_df, min_documents, keep_first)
    return restore_columns(
        drop_lines(keyed_df, drops_df, DOCUMENT_KEYS),
        documents,
        "n_lines",
        "n_dropped",
        "kept_text",
    )


def _keyed_lines(df: DataFrame) -> DataFrame:
    """Return the non-blank lines, each with a normalised ``key`` and its ``hash``."""
    # Both branches are equivalent for ASCII input, but the first is much faster.
    line_key = F.when(
        F.octet_length("line") == F.char_length("line"), F.lower("line")
    ).otherwise(F.translate("line", string.ascii_uppercase, string.ascii_lowercase))
    return (
        explode_lines(df, *DOCUMENT_KEYS)
        .where(F.col("line").rlike(r"\S"))
        .withColumn("line", F.btrim("line", F.lit(string.whitespace)))
        # The explode blocks predicate pushdown, so downstream filters do not recompute the key.
        .select(*DOCUMENT_KEYS, "number", F.explode(F.array(line_key)).alias("key"))
        .withColumn("hash", F.xxhash64("key"))
    )


def _lines_to_drop(
    candidates_df: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    doc_key_expr = f"struct({', '.join(DOCUMENT_KEYS)})"
    counts_df = candidates_df.groupBy("key").agg(
        F.count("*").alias("n"), F.expr(f"min({doc_key_expr}) AS first")
    )
    duplicates = Lookup.of(counts_df.where(F.col("n") >= min_documents).drop("n"))
    dropped_expr = f"IF({keep_first} AND {doc_key_expr} <=> first, array_remove(numbers, array_min(numbers)), numbers)"
    return (
        duplicates.join(candidates_df, ["key"])
        .groupBy(*DOCUMENT_KEYS)
        .agg(F.expr(f"flatten(collect_list({dropped_expr})) AS dropped"))
    )
