"""Tests for forest training at scale: exact splits with large weights and balanced tasks. All input is synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import make_line_table, collect_rows
from tests.test_growing import FEATURES
from wingtally.models.growing import group_round_robin
from wingtally.models.split_arrays import Splitter


def test_splits_remain_exact_with_large_weights():
    rng = np.random.default_rng(2)
    splitter = Splitter(9, 100, 30, 0)
    bins = rng.integers(0, 100, (500, 9)).astype(np.uint8)
    weights = np.eye(2, dtype=np.uint32)[rng.integers(0, 2, 500)]
    base_tree, scaled_tree = (
        splitter.subtree(1, bins, weights.T * factor) for factor in (1, 2**31)
    )
    base_tree["sides"] *= 2**31
    assert base_tree.tobytes() == scaled_tree.tobytes()


def test_round_robin_balances_groups_across_two_partitions_per_core(spark):
    n_cores = spark.sparkContext.defaultParallelism
    groups_df = group_round_robin(
        spark.range(6 * n_cores), "id", 6 * n_cores
    ).applyInArrow(lambda group: group.select(["id"]), "id long")
    groups_per_partition = Counter(
        partition_id
        for _, partition_id in collect_rows(
            groups_df.select("id", spark_partition_id())
        )
    )
    assert list(groups_per_partition.values()) == 2 * n_cores * [3]
