"""Supported classifiers and their hyperparameter presets."""

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from wingtally.functions.draws import DEFAULT_SEED
from wingtally.models.logistic import WhitenedLogistic

CLASSIFIER_KINDS = ("forest", "logistic", "boosted", "perceptron")

# Candidate maximum depths for cross-validation.
FOREST_DEPTHS = (10, 15, 20, 30)

# Units per hidden layer of the perceptron.
HIDDEN_LAYERS = (60, 55, 52, 47, 42, 37, 32, 27, 22, 17, 12, 7, 4)


def build_classifier(kind: str, n_features: int) -> Estimator:
    """Build the estimator for one of ``CLASSIFIER_KINDS``."""
    if kind == "perceptron":
        return build_perceptron(n_features)
    return {"forest": forest, "logistic": logistic, "boosted": boosted_trees}[kind]()


def forest(
    max_depth: int = 10, trees: int = 30, bins: int = 100
) -> RandomForestClassifier:
    """Build the production random forest. Deep forests cache node IDs to avoid sending the trees with every task."""
    return _LazyTreesClassifier(
        impurity="gini",
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=bins,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=max_depth > 10,
        seed=DEFAULT_SEED,
    )


def quick_forest() -> RandomForestClassifier:
    return forest(max_depth=5, trees=10, bins=32)


def large_forest() -> RandomForestClassifier:
    return forest(max_depth=5, trees=300, bins=32)


def boosted_trees() -> GBTClassifier:
    return GBTClassifier(
        maxIter=10, maxDepth=5, maxBins=32, stepSize=0.1, seed=DEFAULT_SEED
    )


def logistic() -> Estimator:
    return WhitenedLogistic(
        LogisticRegression(maxIter=300, tol=1e-10, regParam=0.0, family="binomial")
    )


def build_perceptron(n_features: int) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(
        layers=[n_features, *HIDDEN_LAYERS, 2],
        maxIter=400,
        tol=1e-10,
        blockSize=128,
        seed=1234,
    )


class _LazyTreesClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> RandomForestClassificationModel:
        return _LazyTreesModel(java_model)


class _LazyTreesModel(RandomForestClassificationModel):
    """Makes ``trees`` a plain property. Otherwise PySpark fetches every tree after each fit, which takes seconds."""

    @property
    def trees(self) -> list:
        return super().trees
