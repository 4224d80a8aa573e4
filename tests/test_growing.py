"""Compare forests trained on executors with exhaustive search and Spark ML's trainer, using synthetic data."""

import numpy as np
import pytest

from tests.support import accuracy
from wingtally.dataflow import create_small_df, materialize
from wingtally.models import growing, presets
from wingtally.models.classifier import fit
from wingtally.models.forest_folder import ForestFolder
from wingtally.models.split_arrays import Splitter

FEATURES = ("latitude", "longitude", "bcr")


def make_noisy_rows(spark, n_rows: int, seed: int = 0):
    rng = np.random.default_rng(seed)
    values = rng.random((n_rows, 3)).round(2)
    labels = (values[:, 0] + values[:, 1] > 1.1) ^ (rng.random(n_rows) < 0.05)
    rows = zip(range(n_rows), labels.astype(int).tolist(), values.tolist(), strict=True)
    return materialize(
        create_small_df(
            spark, rows, "row_id bigint, label int, features array<double>"
        ).coalesce(2)
    )


def test_every_split_maximizes_gini_gain():
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 20, (300, 2)).astype(np.uint8)
    weights = np.vstack(
        [np.eye(2)[rng.integers(0, 2, 300)].T * rng.integers(1, 4, 300), np.ones(300)]
    )
    splits = {
        split["key"]: split for split in Splitter(2, 20, 6, 0).subtree(1, bins, weights)
    }

    def compute_impurity(mask) -> float:
        class_0_weight, class_1_weight = weights[:2, mask].sum(axis=1)
        return (
            2
            * class_0_weight
            * class_1_weight
            / max(class_0_weight + class_1_weight, 1)
        )

    def compute_gain(mask, feature: int, threshold: int) -> float:
        left = bins[:, feature] <= threshold
        return (
            compute_impurity(mask)
            - compute_impurity(mask & left)
            - compute_impurity(mask & ~left)
        ) / weights[:2, mask].sum()

    pending = [(1, np.ones(300, bool))]
    while pending:
        node_no, mask = pending.pop()
        best_gain = max(
            compute_gain(mask, feature, threshold)
            for feature in (0, 1)
            for threshold in range(20)
        )
        if best_gain > 1e-12 and node_no < 2**6:
            split = splits.pop(node_no)
            assert (
                split["gain"],
                compute_gain(mask, split["feature"], split["bin"]),
            ) == pytest.approx((best_gain, best_gain))
            left = bins[:, split["feature"]] <= split["bin"]
            pending += [(2 * node_no, mask & left), (2 * node_no + 1, mask & ~left)]
    assert not splits


def test_deep_forest_on_large_input_is_lazy_and_matches_spark_accuracy(
    spark, monkeypatch
):
    train_df = make_noisy_rows(spark, 9000)
    test_df = make_noisy_rows(spark, 3000, seed=1)
    custom_forest = fit(presets.forest(11, trees=8), train_df, FEATURES, "row_id")
    assert isinstance(custom_forest.final_stage, ForestFolder)
    roots_df = spark.read.parquet(f"{custom_forest.final_stage.path}/data").where(
        "nodeData.id = 0"
    )
    assert [root.nodeData.rawCount for root in roots_df.collect()] == pytest.approx(
        8 * [9000], rel=0.05
    )
    monkeypatch.setattr(growing, "FEW_ROWS_IF_DEEP", 9000)
    spark_forest = fit(presets.forest(11, trees=8), train_df, FEATURES, "row_id")
    actual, expected = (
        accuracy(forest.predict(test_df).collect())
        for forest in (custom_forest, spark_forest)
    )
    assert actual == pytest.approx(expected, abs=0.01)
    assert custom_forest.final_stage.totalNumNodes == pytest.approx(
        spark_forest.final_stage.totalNumNodes, rel=0.15
    )
    assert {tree.depth for tree in custom_forest.final_stage.trees} == {11}
