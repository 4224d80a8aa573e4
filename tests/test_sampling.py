"""Test that samples, splits and folds have the expected sizes and are independent of data layout."""

from collections import Counter

import pytest

from tests import datasets
from tests.support import (
    assert_binomial,
    assert_same_rows,
    labels_by_row,
    collect_rows,
    read_table_rows,
)
from wingtally.operators.sampling import in_sample, with_fold, with_train_test_split
from wingtally.plans.sampling import assign_folds, sample_rows, split_train_test


def count_events_by_value(folder: str, assignments: dict) -> Counter:
    """Count events per assigned value, asserting that all rows of an event share the same value."""
    event_ids = {
        row["row_id"]: row["sampling_event_id"]
        for row in read_table_rows(folder, "checklists")
    }
    pairs = {
        (row_id if event_ids[row_id] is None else event_ids[row_id], value)
        for row_id, value in assignments.items()
    }
    assert len(pairs) == len(dict(pairs))
    return Counter(value for _, value in pairs)


def test_sample_returns_twenty_percent_of_rows_unchanged(spark, data_dir):
    folder = data_dir("learnable")
    sample_df = sample_rows(spark, folder)
    source = {row["row_id"]: row for row in read_table_rows(folder, "checklists")}
    sample = sample_df.collect()
    assert_same_rows(
        sample,
        [
            tuple(map(source[row_id].get, sample_df.columns))
            for row_id in {row[0] for row in sample}
        ],
    )
    assert_binomial(len(sample), len(source), 0.2)
    hot_key_count = sum(row["loc_id"] == "L0" for row in source.values())
    assert_binomial(sum(row.loc_id == "L0" for row in sample), hot_key_count, 0.2)


def test_train_test_split_is_grouped_by_event(spark, data_dir):
    folder = data_dir("learnable")
    split_by_row_id = {
        row.row_id: row.side for row in split_train_test(spark, folder).collect()
    }
    assert len(split_by_row_id) == len(read_table_rows(folder, "checklists"))
    event_counts = count_events_by_value(folder, split_by_row_id)
    assert event_counts.keys() == {"train", "test"}
    assert_binomial(event_counts["train"], event_counts.total(), 0.7)


def test_folds_are_grouped_by_event(spark, data_dir):
    folder = data_dir("learnable")
    rows = assign_folds(spark, folder).collect()
    assert {row.row_id: row.label for row in rows} == labels_by_row(folder)
    event_counts = count_events_by_value(folder, {row.row_id: row.fold for row in rows})
    assert event_counts.keys() == {0, 1, 2, 3}
    for size in event_counts.values():
        assert_binomial(size, event_counts.total(), 0.25)


@pytest.mark.parametrize("query", [sample_rows, split_train_test, assign_folds])
def test_sampling_is_independent_of_row_order_and_other_rows(
    spark, data_dir, tmp_path, query
):
    folder = data_dir("learnable")
    subset = read_table_rows(folder, "checklists")[::-3]
    subset_ids = {row["row_id"] for row in subset}
    expected = [
        row for row in collect_rows(query(spark, folder)) if row[0] in subset_ids
    ]
    assert_same_rows(
        collect_rows(query(spark, datasets.write_tables(tmp_path, checklists=subset))),
        expected,
    )


def test_sample_split_and_fold_assignments_are_independent(spark):
    assigned_df = with_fold(
        with_train_test_split(spark.range(100_000).where(in_sample("id", 0.2)), "id"),
        "id",
    )
    for split, _, size in assigned_df.groupBy("side", "fold").count().collect():
        assert_binomial(size, 100_000, 0.2 * 0.25 * (0.7 if split == "train" else 0.3))


def test_smaller_sample_is_subset_of_larger_sample_with_same_seed(spark):
    small_sample_df = spark.range(100_000).where(in_sample("id", 0.005))
    assert small_sample_df.where(~in_sample("id", 0.2)).isEmpty()
    assert not small_sample_df.where(~in_sample("id", 0.2, seed=1)).isEmpty()


def test_fraction_above_one_is_rejected():
    with pytest.raises(ValueError, match="between 0 and 1"):
        in_sample("id", 20)
