"""Rule-based filtering of documents that are too short, too repetitive, or mostly boilerplate.

A line shared by many documents from the same host is treated as boilerplate (a header, footer or
notice) and removed. Documents that lose too much text are flagged as ``depleted``. Only built-in SQL
functions are used. Lines are shuffled as hashes and partially aggregated within each task, so large
hosts do not cause skew.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.functions.scalars import let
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

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "[#*$%&|<>]"

_DOCUMENT_WITH_SOURCE = ["source", *DOCUMENT_KEYS]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A line is boilerplate if its document frequency within a host exceeds ``min_line_documents`` and
    also exceeds either ``host_percent`` of that host's documents or ``max_line_documents``.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    host_percent: int = 5
    min_line_documents: int = 4
    max_line_documents: int = 100
    max_removed_percent: int = 50


def apply_quality_rules(
    documents: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Evaluate the quality rules on each document's ``text``, using ``source`` as its host.

    Added columns:

    - ``n_words``, ``word_chars`` and ``n_symbols``: counts of words, word characters and ``SYMBOLS``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line in the text;
    - ``n_repeat_words``: words covered by trigrams that occur more than once in the text;
    - ``n_dropped`` and ``removed_chars``: boilerplate lines and characters removed, leaving ``kept_text``;
    - ``base_failed`` (too short or too repetitive), ``depleted``, and ``kept`` if neither is true.

    Null text is treated as empty and fails. Texts are processed in full, in O(n log n). Documents with
    a null source share one host. Rows with the same id and text count as one document and get the same
    result. A value equal to a threshold passes. Other columns are preserved unless they collide with
    an output column. Empty input returns no rows.
    """
    keyed_df = with_document_key(documents, "source")
    metrics_df = keyed_df.selectExpr("*", f"inline({_metrics_sql()})")
    flagged_df = (
        drop_lines(
            metrics_df,
            _find_boilerplate(keyed_df, limits),
            _DOCUMENT_WITH_SOURCE,
            counted=keyed_df,
        )
        .fillna(0, ["removed_chars"])
        .selectExpr(
            "*",
            f"""n_words < {limits.min_words}
                OR 100 * n_repeat_words > {limits.max_repeated_percent} * n_words AS base_failed""",
            f"100 * removed_chars > {limits.max_removed_percent} * text_chars AS depleted",
        )
        .selectExpr("*", "NOT (base_failed OR depleted) AS kept")
    )
    output_columns = (
        *METRICS,
        "n_dropped",
        "removed_chars",
        "kept_text",
        "base_failed",
        "depleted",
        "kept",
    )
    return restore_columns(flagged_df, documents, *output_columns)


def _metrics_sql() -> str:
    """Build SQL for a single-element array holding a struct of metrics for ``text``."""
    text = "coalesce(text, '')"
    non_blank_lines = rf"filter({LINES_EXPR}, line -> line RLIKE r'\S')"
    duplicate_line_count = let(
        "lines", non_blank_lines, "size(lines) - size(array_distinct(lines))"
    )
    return rf"""transform(array(regexp_extract_all({text}, r'\S++', 0)), words -> struct(
        bigint(size(words)) AS n_words,
        bigint(char_length(array_join(words, ''))) AS word_chars,
        bigint(regexp_count({text}, '{SYMBOLS}')) AS n_symbols,
        bigint({duplicate_line_count}) AS n_dup_lines,
        bigint(IF(size(words) > 3, {_repeated_word_count_sql("words")}, 0)) AS n_repeat_words,
        bigint(char_length({text})) AS text_chars))"""


def _repeated_word_count_sql(words: str) -> str:
    """Build SQL that sorts trigrams to find duplicates, then counts the distinct word positions in them."""
    trigrams = f"""sort_array(transform({_candidate_trigrams_sql(words)}, n -> struct(
        concat_ws(' ', {_trigram_at_sql(words, "n")}) AS run, n AS place)))"""
    duplicates = "filter(runs, (r, n) -> r.run = get(runs, n - 1).run OR r.run = get(runs, n + 1).run)"
    positions = (
        f"transform({duplicates}.place, place -> array(place, place + 1, place + 2))"
    )
    return let("runs", trigrams, f"size(array_distinct(flatten({positions})))")


def _candidate_trigrams_sql(words: str) -> str:
    """Build SQL for the positions of trigrams that share a 32-bit hash; only these need a string sort."""
    key = f"shiftleft(xxhash64({_trigram_at_sql(words, 'n')}), 32) | n"
    keys = f"sort_array(transform(sequence(0, size({words}) - 3), n -> {key}))"
    same_hash = " OR ".join(
        f"shiftright(key ^ get(keys, n {sign} 1), 32) = 0" for sign in "-+"
    )
    return let(
        "keys",
        keys,
        f"transform(filter(keys, (key, n) -> {same_hash}), key -> int(key & {2**32 - 1}))",
    )


def _trigram_at_sql(words: str, position: str) -> str:
    return f"{words}[{position}], {words}[{position} + 1], {words}[{position} + 2]"


def _normalise_whitespace_sql(line: str) -> str:
    """Build SQL to collapse whitespace. Most lines are single-spaced, so cheap checks skip the regex."""
    needs_normalising = " OR ".join(
        f"contains({line}, '{space}')" for space in ("  ", *"\t\v\f\r")
    )
    return rf"trim(IF({needs_normalising}, regexp_replace({line}, r'\s\s++|[^\S ]', ' '), {line}))"


def _find_boilerplate(df: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the ``dropped`` line numbers and ``removed_chars`` for each document with boilerplate.

    Lines are compared after lowercasing, replacing numbers with 0 and collapsing whitespace, so that
    templated lines match even when their dates or counters differ.
    """
    normalised = (
        f"lower(regexp_replace({_normalise_whitespace_sql('line')}, '[0-9]++', '0'))"
    )
    lines_df = checkpoint(
        explode_lines(df, *_DOCUMENT_WITH_SOURCE)
        .where(r"line RLIKE r'\S'")
        .selectExpr(
            *_DOCUMENT_WITH_SOURCE,
            "number",
            f"xxhash64({normalised}) AS line_hash",
            "char_length(line) AS chars",
        )
        .distinct()
    )
    shared_df = (
        lines_df.groupBy("source", "line_hash")
        .agg(F.count_distinct(F.struct(*DOCUMENT_KEYS)).alias("holders"))
        .where(F.col("holders") > limits.min_line_documents)
    )
    hosts_df = lines_df.groupBy("source").agg(
        F.count_distinct(F.struct(*DOCUMENT_KEYS)).alias("hosted")
    )
    is_frequent = f"holders > {limits.max_line_documents} OR 100 * holders > {limits.host_percent} * hosted"
    frequent_df = Lookup.of(hosts_df).join(
        shared_df, ["source"], is_frequent, "left_semi", nulls_match=True
    )
    return (
        Lookup.of(frequent_df.drop("holders"))
        .join(lines_df, ["source", "line_hash"], how="left_semi", nulls_match=True)
        .groupBy(*_DOCUMENT_WITH_SOURCE)
        .agg(
            F.collect_list("number").alias("dropped"),
            F.sum("chars").alias("removed_chars"),
        )
    )
