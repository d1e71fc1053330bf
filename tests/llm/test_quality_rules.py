"""Tests that quality metrics match a Python reference and that boilerplate is detected per host."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from curbgrid.llm.quality_rules import METRICS, QualityThresholds, apply_quality_rules
from curbgrid.llm.queries import quality_rule_verdicts
from tests.comparing import assert_same_rows
from tests.frames import create_df, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_ordered, random_text

WORD = re.compile(r"[^\x20\x09-\x0d]+")
SCHEMA = "doc_id bigint, source string, text string"


def reference_quality_metrics(text: str) -> tuple:
    words = WORD.findall(text)
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    num_repeated = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in text.split("\n") if WORD.search(line)]
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_metrics_match_reference(spark):
    rng = random.Random(8)
    passage = random_text("quarter", 15)
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * length for length in range(1, 7)),
        *(
            "".join(rng.choices(["a ", "b ", "A ", "#𝒳| ", "\n", "c\r\n"], k=n))
            for n in range(120)
        ),
        *(random_text(1, length) for length in (49, 50)),
        *(f"{passage} {random_text(2, length)} {passage}" for length in (29, 30)),
        "la la\n" * 50_000 + random_text("long", 50_000),
    ]
    result = apply_quality_rules(
        documents(spark, texts).withColumn("source", F.lit("host"))
    )
    assert collect_ordered(result, *METRICS, "base_failed") == [
        reference_quality_metrics(text or "") for text in texts
    ]


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # 400,000 distinct trigrams produce about 20 collisions in a 32-bit hash.
    docs_df = create_df(
        spark, [(0, "host", " ".join(map(str, range(400_000))))], SCHEMA
    )
    assert collect_ordered(
        apply_quality_rules(docs_df), "n_words", "n_repeat_words"
    ) == [(400_000, 0)]


def test_boilerplate_matching_normalizes_whitespace(spark):
    rows = [
        (n, "host", f"all{separator}rights")
        for n, separator in enumerate([" ", "  ", *"\t\v\f\r", ""])
    ]
    assert collect_ordered(
        apply_quality_rules(create_df(spark, rows, SCHEMA)), "n_dropped"
    ) == [1] * 6 + [0]


def test_removes_boilerplate_lines_per_host(spark, either_join):
    bodies = [random_text(n, 20) for n in range(9)]
    rows = [
        (0, "a", f"Page 1 of 20\n{bodies[0]}"),
        (1, "a", f"{bodies[1]}\n\n  page 7\tOF  300\r"),
        (None, "a", "Page 2 of 20\nnearly all"),
        (3, "b", f"Page 1 of 20\n{bodies[3]}"),
        *[(4, "b", f"Page 1 of 20\nPage 2 of 20\n{bodies[4]}")] * 3,
        *((n, None, f"{bodies[n]}\nMenu") for n in (5, 6)),
        (7, None, "Menu\nabc"),
    ]
    result = apply_quality_rules(
        create_df(spark, rows, SCHEMA),
        QualityThresholds(min_words=2, min_line_documents=2),
    )
    expected = [
        (0, bodies[0], True),
        (1, f"{bodies[1]}\n", True),
        (None, "nearly all", False),
        *((doc_id, text, True) for doc_id, _, text in rows[3:7]),
        *((n, bodies[n], True) for n in (5, 6)),
        (7, "abc", True),
    ]
    assert_same_rows(result.select("doc_id", "kept_text", "kept"), expected)


def test_boilerplate_threshold_scales_with_host_size_up_to_cap(spark):
    def make_host_rows(name: str, num_docs: int, num_footers: int) -> list[tuple]:
        return [
            (n, name, random_text((name, n), 3) + "\nFooter" * (n < num_footers))
            for n in range(num_docs)
        ]

    rows = (
        make_host_rows("within", 200, 10)
        + make_host_rows("beyond", 200, 11)
        + make_host_rows("huge", 1000, 21)
    )
    result = apply_quality_rules(
        create_df(spark, rows, SCHEMA), QualityThresholds(max_line_documents=20)
    )
    dropped_by_host = dict(result.groupBy("source").sum("n_dropped").collect())
    assert dropped_by_host == {"within": 0, "beyond": 11, "huge": 21}


def test_plan_has_no_python_udfs(spark, city):
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(quality_rule_verdicts(spark, city))
    )
