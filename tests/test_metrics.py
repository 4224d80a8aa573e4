"""Compare single-model metrics with Spark ML's evaluators."""

import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from tests.support import LARGE_INPUT_CONF, settings
from wingtally.dataflow import create_small_df
from wingtally.operators.metrics import overall_metrics
from wingtally.operators.roc import auc_of_predictions, auc_of_probabilities


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic predictions in which class 2 is never predicted and class 3 is never the label."""
    rng = random.Random(3)
    labels = rng.choices([0.0, 1.0, 2.0], weights=[6, 3, 1], k=500)
    records = [
        (
            label,
            rng.choice([min(label, 1.0), 0.0, 3.0]),
            round(rng.random() + label / 4, 2),
        )
        for label in labels
    ]
    return create_small_df(
        spark, records, "label double, prediction double, probability double"
    )


@pytest.mark.parametrize(
    ("metric", "spark_name"),
    [
        ("accuracy", "accuracy"),
        ("weighted_precision", "weightedPrecision"),
        ("weighted_recall", "weightedRecall"),
        ("weighted_f1", "f1"),
    ],
)
def test_overall_metrics_match_spark_evaluator(rows, metric, spark_name):
    expected = MulticlassClassificationEvaluator(metricName=spark_name).evaluate(
        rows.drop("probability")
    )
    assert overall_metrics(rows).first()[metric] == pytest.approx(expected)
    string_labels_df = rows.selectExpr(
        "concat('class ', label) AS label", "concat('class ', prediction) AS prediction"
    )
    assert overall_metrics(string_labels_df).first()[metric] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("auc", "score"),
    [(auc_of_predictions, "prediction"), (auc_of_probabilities, "probability")],
)
def test_auc_matches_spark_evaluator(spark, rows, auc, score):
    binary_df = rows.where(f"label < 2 AND {score} < 2")
    expected = BinaryClassificationEvaluator(
        rawPredictionCol=score, numBins=0
    ).evaluate(binary_df)
    with settings(spark, LARGE_INPUT_CONF):
        assert auc(rows).first().auc == pytest.approx(expected)
