"""Tests that lookup joins broadcast only small tables and otherwise salt hot keys."""

import pytest
from pyspark.sql import functions as F

from curbgrid.operators.lookup import BROADCAST_SETTING, Lookup
from tests.comparing import assert_same_rows
from tests.frames import get_physical_plan


@pytest.fixture(scope="module")
def probes(spark):
    """Return a skewed probe-side DataFrame in which a third of the rows are identical."""
    df = spark.range(6000, numPartitions=24)
    return df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS probe",
        "nullif(IF(id % 3 = 0, 0, id % 499), 7) AS key",
    )


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(600).selectExpr("nullif(id % 400, 7) AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("equal", ["=", "<=>"])
def test_lookup_join_matches_plain_join(probes, table, either_join, how, equal):
    condition = "(probe + value) % 5 < 3"
    expected = probes.join(
        table.toDF("other", "value"), F.expr(f"key {equal} other AND {condition}"), how
    )
    result = Lookup.of(table).join(
        probes, ["key"], condition, how, nulls_match=equal == "<=>"
    )
    assert_same_rows(result, expected.drop("other"))


def test_size_estimate_includes_long_strings_and_nested_values(spark, probes, setting):
    setting(BROADCAST_SETTING, 10_000)
    nested_expr = "array(named_struct('text', repeat('x', {}))) AS value"
    small_lookup, large_lookup = (
        Lookup.of(spark.range(10).selectExpr("id AS key", nested_expr.format(n)))
        for n in (10, 1000)
    )
    assert "SortMergeJoin" not in get_physical_plan(small_lookup.join(probes, ["key"]))
    assert "SortMergeJoin" in get_physical_plan(large_lookup.join(probes, ["key"]))


def test_broadcasts_large_table_filtered_below_threshold(probes, table, setting):
    setting(BROADCAST_SETTING, 1000)
    large_lookup = Lookup.of(table)
    assert "SortMergeJoin" in get_physical_plan(
        large_lookup.where("value >= 10").join(probes, ["key"])
    )
    assert "SortMergeJoin" not in get_physical_plan(
        large_lookup.where("value < 10").join(probes, ["key"])
    )


def test_salts_duplicate_rows_across_partitions(
    probes, table, nothing_is_small, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    for joined_df in (
        Lookup.of(table).join(probes, ["key"]),
        Lookup.of(probes).join(table, ["key"]),
    ):
        hot_key_df = joined_df.select(
            "key", F.spark_partition_id().alias("task")
        ).where("key = 0")
        rows_per_partition = [
            row["count"] for row in hot_key_df.groupBy("task").count().collect()
        ]
        assert max(rows_per_partition) <= sum(rows_per_partition) / 2


def test_salts_hot_key_from_single_input_partition(
    spark, table, nothing_is_small, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(6000).selectExpr(
        "id AS probe", "IF(id % 3 = 0, 0, id % 499) AS key"
    )
    joined_df = Lookup.of(table).join(skewed_df.repartition("key"), ["key"])
    hot_key_df = joined_df.select("key", F.spark_partition_id().alias("task")).where(
        "key = 0"
    )
    rows_per_partition = [
        row["count"] for row in hot_key_df.groupBy("task").count().collect()
    ]
    assert max(rows_per_partition) <= sum(rows_per_partition) / 2


def test_key_counting_does_not_evaluate_expensive_probe_side(
    probes, table, nothing_is_small
):
    expensive_df = probes.where("assert_true(probe < 0) IS NULL")
    assert "_probe_salt" in get_physical_plan(
        Lookup.of(table).join(expensive_df, ["key"], counted=probes)
    )
