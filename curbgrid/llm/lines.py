"""Split documents into lines and take chosen lines out again, with built-in functions only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.functions.scalars import let
from curbgrid.llm.columns import alias_passthrough_columns
from curbgrid.operators.lookup import Lookup

LINES_EXPR = r"split(coalesce(text, ''), '\n')"
# Rows are one document if id and text agree, so a missing or reused id can't mix up two texts.
DOCUMENT_KEYS = ["doc_id", "text_hash"]


def with_document_key(documents: DataFrame, *needed: str) -> DataFrame:
    """The rows with their ``DOCUMENT`` key, ``text`` and the ``needed`` columns; the rest is set aside."""
    return alias_passthrough_columns(documents, "doc_id", "text", *needed).withColumn(
        "text_hash", F.xxhash64("text")
    )


def explode_lines(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per ``line``, with ``columns`` and its ``number`` from 0."""
    return rows.selectExpr(*columns, f"posexplode({LINES_EXPR}) AS (number, line)")


def drop_lines(
    rows: DataFrame, drops: DataFrame, keys: list[str], counted: DataFrame | None = None
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and the ``kept_text`` that the other lines make up.

    ``drops`` has ``keys`` and the ``dropped`` line numbers of only those documents that lose any.
    For ``counted`` see ``Lookup.join``.
    """
    remaining = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n])"
    )
    rejoined = let("lines", LINES_EXPR, rf"array_join({remaining}, '\n')")
    return (
        Lookup.of(drops)
        .join(rows, keys, how="left", nulls_match=True, counted=counted)
        .selectExpr(
            "*",
            f"bigint(size({LINES_EXPR})) AS n_lines",
            "IF(dropped IS NULL, 0L, size(dropped)) AS n_dropped",
            f"IF(dropped IS NULL, coalesce(text, ''), {rejoined}) AS kept_text",
        )
    )
