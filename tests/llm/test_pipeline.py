"""Tests that each corpus pipeline stage drops the expected rows and passes the rest downstream."""

import pytest

import corpus_pipeline
from curbgrid.llm.tables import BENCHMARK, DOCUMENTS
from tests.frames import create_df
from tests.llm.corpus import (
    replace_random_words,
    collect_ordered,
    random_text,
    with_clashing_columns,
)

# Alphabets of two synthetic languages.
ONE, OTHER = "aeiklmn", "ourstvw"
ITEM = random_text("item", 20, ONE)
FOOTER = random_text("footer", 8, ONE)
BODIES = [
    random_text(n, 20_000 if n == 5 else 120, ONE if n < 12 else OTHER)
    for n in range(20)
]
CLEAN_ROWS = [
    (n, f"{body}\n{FOOTER}" if n < 12 else body, "aa" if n < 12 else "bb", "host", 0)
    for n, body in enumerate(BODIES)
]
DIRTY_ROWS = [
    (20, None, "aa", None, None),
    (21, "", None, None, None),
    (22, "12345 678", "aa", "host", 9),
    (23, FOOTER, "aa", "host", 0),
    (24, BODIES[15], "bb", "host", 0),
    (25, replace_random_words(BODIES[16], 0, 1), "bb", "host", 0),
    CLEAN_ROWS[17],
    (26, f"{random_text('leak', 300, ONE)} {ITEM}", "aa", "host", 0),
    (27, random_text("unlabelled", 80, OTHER), None, None, None),
    (None, random_text("nameless", 80, ONE), "aa", "host", 0),
]


def write_corpus(spark, data_dir, rows: list[tuple]) -> str:
    create_df(spark, rows, DOCUMENTS.schema).write.parquet(DOCUMENTS.path(data_dir))
    create_df(spark, [(0, ITEM)], BENCHMARK.schema).write.parquet(
        BENCHMARK.path(data_dir)
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, CLEAN_ROWS + DIRTY_ROWS)
    docs_df = input_df = with_clashing_columns(DOCUMENTS.read(spark, data_dir))
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        previous_df = docs_df
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        dropped_df = previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids[name] = sorted(row.doc_id for row in dropped_df.collect())
    assert list(dropped_ids.values()) == [[20, 21, 22], [23], [17, 24, 25], [26], []]
    assert set(
        collect_ordered(docs_df, "score", "kept_text", "matches", "decodes_back")
    ) == {("mine",) * 3 + (True,)}


def test_run_tokenizes_cleaned_texts(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, CLEAN_ROWS + DIRTY_ROWS)
    )
    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert set(rows_by_id) == {*range(20), 27, None} and rows_by_id[27].lang == "bb"
    assert [rows_by_id[n].n_chars for n in range(20)] == [
        len(CLEAN_ROWS[0][1]),
        *map(len, BODIES[1:]),
    ]
    assert all(
        row.decodes_back and row.n_tokens == len(row.token_ids) > 0
        for row in rows_by_id.values()
    )


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs_df = create_df(
        spark,
        [(1, "words", None, None, None), (2, "123", None, None, None)],
        DOCUMENTS.schema,
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert collect_ordered(filtered_df, "text", "lang") == [("words", "und")]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


def test_resumes_after_failure_and_recomputes_when_input_changes(
    spark, tmp_path, monkeypatch, capsys
):
    data_dir = write_corpus(spark, tmp_path, CLEAN_ROWS)
    input_counts = []

    def filter_stage(spark, docs, sf_dir):
        input_counts.append(docs.count())
        return docs.where("doc_id < 10")

    def failing_stage(spark, docs, sf_dir):
        return docs.where("assert_true(doc_id != 7, 'stopped') IS NULL")

    def run_stages(*stages) -> list[list[str]]:
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            list(zip(("filter", "encode"), stages, strict=True)),
        )
        corpus_pipeline.main([data_dir, "--root", f"{data_dir}/stages"])
        return [line.split()[:2] for line in capsys.readouterr().out.splitlines()]

    with pytest.raises(Exception, match="stopped"):
        run_stages(filter_stage, failing_stage)
    assert run_stages(filter_stage, corpus_pipeline.encode_tokens) == [
        ["filter", "10"],
        ["encode", "10"],
    ]
    assert input_counts == [20]

    create_df(spark, CLEAN_ROWS[:1], DOCUMENTS.schema).write.mode("append").parquet(
        DOCUMENTS.path(data_dir)
    )
    assert run_stages(filter_stage, corpus_pipeline.encode_tokens) == [
        ["filter", "11"],
        ["encode", "11"],
    ]
    assert input_counts == [20, 21]
