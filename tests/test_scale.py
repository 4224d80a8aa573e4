"""Test that physical plans stay scalable and results stay correct when Spark treats the tables as large."""

import pytest
from pyspark.sql.functions import col, desc

from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql,
    get_executed_plan,
    collect_rows,
    settings,
)
from wingtally.dataflow import (
    lookup_join,
    with_exclusive_prefix_sum,
    ensure_parallelism,
)
from wingtally.operators.versions import split_by_period, latest_per_key
from wingtally.plans.catalog import QUERIES, SQL_STATEMENTS
from wingtally.sources.tables import read_table


@pytest.mark.parametrize(
    "name",
    [
        "accuracy_by_site",
        "auc_by_probability",
        "compact_to_single_file",
        "evaluate_stored_forest",
        "label_index",
        "paired_run_comparison",
        "species_sightings_long",
    ],
)
def test_results_match_sql_across_many_partitions_and_batches(spark, data_dir, name):
    folder = data_dir("awkward")
    with settings(spark, LARGE_INPUT_CONF):
        assert_matches_sql(QUERIES[name](spark, folder), folder, SQL_STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    [
        "assemble_scoring_vectors",
        "assign_folds",
        "binarize_label",
        "sample_by_event_id",
    ],
)
def test_row_level_queries_prune_columns_and_avoid_shuffles_and_python_udfs(
    spark, data_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, data_dir("awkward")))
    assert [
        token for token in ("Exchange", "Python", "observer_id") if token in plan
    ] == []


def test_split_by_period_pushes_down_time_range_filters(spark, data_dir):
    first_batch_df, *_ = split_by_period(
        read_table(spark, data_dir("awkward"), "prediction_log"), "logged_at", "week"
    )
    assert "GreaterThanOrEqual(logged_at" in get_executed_plan(first_batch_df)


def test_hot_key_is_partially_aggregated_before_shuffle(spark):
    latest_df = latest_per_key(
        spark.range(1000).selectExpr("id % 3 = 0 AS is_hot", "id"), ["is_hot"], ["id"]
    )
    assert "partial_max_by" in get_executed_plan(latest_df)
    assert sorted(collect_rows(latest_df)) == [(False, 998), (True, 999)]


def test_input_with_enough_partitions_is_not_shuffled(spark):
    df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism)
    assert "Exchange" not in get_executed_plan(ensure_parallelism(df, "id"))


@pytest.mark.parametrize(
    ("limit_bytes", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_threshold(spark, limit_bytes, join):
    joined_df = lookup_join(
        spark.range(1000), spark.range(100), "id", limit_bytes=limit_bytes
    )
    assert join in get_executed_plan(joined_df)
    assert joined_df.count() == 100


def test_exclusive_prefix_sum_across_many_partitions(spark):
    with settings(spark, LARGE_INPUT_CONF):
        totals = collect_rows(
            with_exclusive_prefix_sum(
                spark.range(500).repartition(3), [desc("id")], col("id"), "before"
            )
        )
    assert sorted(totals) == [
        (row_id, sum(range(row_id + 1, 500))) for row_id in range(500)
    ]
