"""Validate fitted models against independent calculations."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.datasets import LEARNABLE_FEATURES
from tests.support import accuracy, collect_rows
from wingtally.dataflow import create_small_df, materialize
from wingtally.models import presets
from wingtally.models.classifier import Classifier, compute_class_order, fit
from wingtally.models.logistic import LogisticModel
from wingtally.models.studies import logistic_terms
from wingtally.plans.inputs import read_labeled_vectors


@pytest.fixture(scope="module")
def rows(spark, data_dir, tmp_path_factory):
    return materialize(
        read_labeled_vectors(spark, data_dir("learnable"))[0],
        str(tmp_path_factory.mktemp("models") / "rows"),
    )


@pytest.fixture(scope="module")
def forest(rows):
    return fit(presets.forest(), rows, LEARNABLE_FEATURES, "row_id")


@pytest.fixture(scope="module")
def supplied(spark, data_dir, tmp_path_factory):
    vectors_df, features = read_labeled_vectors(spark, data_dir("sf0.01"))
    return (
        materialize(vectors_df, str(tmp_path_factory.mktemp("models") / "supplied")),
        features,
    )


def probabilities(model, rows) -> list[tuple]:
    return collect_rows(model.predict(rows).select("row_id", "probability"))


def test_predictions_use_original_labels_when_positive_class_has_index_zero(
    forest, rows
):
    assert forest.classes == (1, 0)
    assert accuracy(forest.predict(rows).collect()) > 0.9


def test_fit_is_independent_of_input_partitioning(forest, rows):
    refitted = fit(presets.forest(), rows.repartition(5), LEARNABLE_FEATURES, "row_id")
    assert probabilities(refitted, rows) == probabilities(forest, rows)


@pytest.mark.parametrize("kind", ["forest", "logistic", "boosted"])
def test_classifier_save_load_round_trip(spark, rows, tmp_path, kind):
    fitted = fit(presets.build_classifier(kind, 5), rows, LEARNABLE_FEATURES, "row_id")
    fitted = replace(fitted, fill_values=(1.0, 0.1, 0.0, 0.2, 2.5))
    fitted.save(spark, str(tmp_path / "model"))
    loaded = Classifier.load(spark, str(tmp_path / "model"))
    assert replace(loaded, model=fitted.model) == fitted
    assert probabilities(loaded, rows) == probabilities(fitted, rows)


def test_tie_predicts_negative_when_positive_class_has_index_zero(rows):
    zero_weight_model = Classifier(
        PipelineModel([LogisticModel([0.0] * 6)]), LEARNABLE_FEATURES, (1, 0)
    )
    assert set(
        collect_rows(
            zero_weight_model.predict(rows).select("probability", "prediction")
        )
    ) == {(0.5, 0)}


def test_class_order_supports_high_cardinality_labels(spark):
    classes, n_rows = compute_class_order(
        spark.range(12_001).selectExpr("string(least(id, 11999)) AS label")
    )
    assert (classes[:3], len(classes), n_rows) == (("11999", "0", "1"), 12_000, 12_001)


_FOREST_PARAMS = {
    "impurity": "gini",
    "featureSubsetStrategy": "sqrt",
    "seed": 5043,
    "minWeightFractionPerNode": 0,
    "minInstancesPerNode": 1,
    "subsamplingRate": 1,
}
_LAYER_SIZES = [66, 60, 55, 52, 47, 42, 37, 32, 27, 22, 17, 12, 7, 4, 2]


@pytest.mark.parametrize(
    ("build", "expected"),
    [
        (
            lambda: presets.forest(30),
            _FOREST_PARAMS | {"numTrees": 30, "maxDepth": 30, "maxBins": 100},
        ),
        (
            presets.forest,
            _FOREST_PARAMS | {"numTrees": 30, "maxDepth": 10, "maxBins": 100},
        ),
        (
            presets.quick_forest,
            _FOREST_PARAMS | {"numTrees": 10, "maxDepth": 5, "maxBins": 32},
        ),
        (
            presets.large_forest,
            _FOREST_PARAMS | {"numTrees": 300, "maxDepth": 5, "maxBins": 32},
        ),
        (
            presets.boosted_trees,
            {"maxIter": 10, "maxDepth": 5, "maxBins": 32, "stepSize": 0.1},
        ),
        (
            lambda: presets.logistic().regression,
            {"maxIter": 300, "tol": 1e-10, "regParam": 0},
        ),
        (
            lambda: presets.build_perceptron(66),
            dict(layers=_LAYER_SIZES, maxIter=400, tol=1e-10, blockSize=128, seed=1234),
        ),
    ],
    ids=[
        "deepest forest",
        "forest",
        "quick forest",
        "large forest",
        "boosted",
        "logistic",
        "perceptron",
    ],
)
def test_preset_hyperparameters(spark, build, expected):
    assert {name: build().getOrDefault(name) for name in expected} == expected


def test_fit_preserves_hyperparameters(forest):
    expected = _FOREST_PARAMS | {"numTrees": 30, "maxDepth": 10, "maxBins": 100}
    assert {
        name: forest.final_stage.getOrDefault(name) for name in expected
    } == expected


def test_perceptron_gives_equal_weight_to_rows_in_partial_block(spark):
    df = spark.range(129).selectExpr(
        "id", "int(id % 3 = 0) AS label", "array(1D) AS features"
    )
    fitted = fit(
        presets.build_perceptron(1).setLayers([1, 2]).setMaxIter(10),
        df,
        ["constant"],
        "id",
    )
    assert fitted.predict(df).first().probability == pytest.approx(1 / 3, abs=0.005)


def test_logistic_fit_converges_with_constant_and_collinear_features(rows):
    terms = {
        row.term: row
        for row in logistic_terms(rows, LEARNABLE_FEATURES, "row_id").collect()
    }
    labels, vectors = map(
        np.array, zip(*collect_rows(rows.select("label", "features")), strict=True)
    )
    design = np.column_stack([vectors, np.ones(len(labels))])

    def log_loss(weights) -> float:
        return np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).mean()

    newton_weights = np.zeros(design.shape[1])
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design @ newton_weights))
        newton_weights += (
            np.linalg.pinv(design.T * (probs * (1 - probs)) @ design)
            @ design.T
            @ (labels - probs)
        )

    fitted_weights = [
        terms[name].coefficient for name in (*LEARNABLE_FEATURES, "intercept")
    ]
    assert terms["intercept"].log_loss == pytest.approx(log_loss(fitted_weights))
    assert terms["intercept"].log_loss == pytest.approx(log_loss(newton_weights))
    assert terms["bcr"].coefficient == 0


@pytest.mark.parametrize("spread", [0.0, 1e300], ids=["constant", "overflowing"])
def test_logistic_fit_on_uninformative_features_predicts_base_rate(spark, spread):
    records = [
        (row_id, int(row_id % 4 == 0), [7.0, spread * (row_id % 5)])
        for row_id in range(40)
    ]
    df = create_small_df(
        spark, records, "row_id bigint, label int, features array<double>"
    )
    fitted = fit(presets.logistic(), df, ["bcr", "latitude"], "row_id")
    assert [
        probability for _, probability in probabilities(fitted, df)
    ] == pytest.approx(40 * [0.25])
