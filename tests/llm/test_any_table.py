"""Every operator and report handles empty tables, nulls, duplicate rows and arbitrary column names."""

import pytest
from pyspark.sql import functions as F

from curbgrid import reference_sql
from curbgrid.llm import queries, tables
from curbgrid.llm.byte_bpe import BytePairCodec, Vocabulary
from curbgrid.llm.decontamination import find_benchmark_items
from curbgrid.llm.language import LanguageModel, identify_languages
from curbgrid.llm.line_dedup import dedup_lines
from curbgrid.llm.quality_model import score_quality, train_quality_model
from curbgrid.llm.quality_rules import apply_quality_rules
from curbgrid.llm.sharding import assign_shards
from curbgrid.llm.token_counts import count_tokens
from tests.comparing import assert_same_rows, by_sql
from tests.frames import create_df, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_clashing_columns

OPERATORS = {
    "tokenize": lambda df: BytePairCodec(df.sparkSession, Vocabulary.read()).tokenize(
        df
    ),
    "dedup_lines": lambda df: dedup_lines(df, 2),
    "find_benchmark_items": lambda df: find_benchmark_items(
        df, df.withColumn("item_id", F.lit(1))
    ),
    "score_quality": lambda df: score_quality(
        df, train_quality_model(df, df.withColumn("label", F.col("doc_id") % 2))
    ),
    "count_tokens": lambda df: count_tokens(
        df, tables.tokenizer_file(queries.PIECE_MODEL_FILE), chunk=200, overlap=100
    ),
    "apply_quality_rules": apply_quality_rules,
    "assign_shards": lambda df: assign_shards(df, 3),
    "identify_languages": lambda df: identify_languages(df, LanguageModel.train(df)),
}
REPORTS = [
    queries.token_digests,
    queries.near_duplicate_groups,
    queries.repeated_line_removal,
    queries.benchmark_leaks,
    queries.quality_scores,
    queries.token_counts,
    queries.quality_rule_verdicts,
    queries.shard_assignment,
    queries.language_predictions,
]


@pytest.fixture(scope="module")
def odd_rows(spark):
    rows = [
        (n, text, "xx", "host", 1)
        for n, text in enumerate([*EDGE_CASE_TEXTS, random_text(1, 200)])
    ]
    rows += [rows[-1], (None, "x", None, None, None), (None,) * 5]
    return create_df(spark, rows, tables.DOCUMENTS.schema)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("no_corpus"))
    for table in (tables.DOCUMENTS, tables.LABELS, tables.BENCHMARK):
        create_df(spark, [], table.schema).write.parquet(table.path(data_dir))
    return data_dir


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(odd_rows, name):
    baseline = OPERATORS[name](odd_rows).toArrow()
    wide_df = with_clashing_columns(odd_rows)
    actual = OPERATORS[name](wide_df).toArrow()
    assert_same_rows(baseline.select(odd_rows.columns), odd_rows)
    assert_same_rows(actual.select(baseline.column_names), baseline)
    assert sorted(actual.column_names) == sorted(
        {*wide_df.columns, *baseline.column_names}
    )
    for column in {*wide_df.columns} - {*baseline.column_names}:
        assert set(actual[column].to_pylist()) == {"mine"}


@pytest.mark.parametrize("report", REPORTS)
def test_reports_on_empty_tables_are_empty(spark, empty_tables, report):
    assert report(spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    "report", [report for report in REPORTS if reference_sql.exists(report.__name__)]
)
def test_reports_match_reference_sql(spark, city, report):
    result_df = report(spark, city)
    expected = by_sql(report.__name__, city)
    assert result_df.columns == expected.column_names
    assert "CartesianProduct" not in get_physical_plan(
        result_df
    ) and "NestedLoopJoin" not in get_physical_plan(result_df)
    assert_same_rows(result_df, expected)
