"""A fitted model bundled with its inference metadata: feature order, class order and fill values."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    spark_partition_id,
    struct,
)

from wingtally.dataflow import cached
from wingtally.functions.draws import uniform_draw
from wingtally.functions.labels import probability_to_label
from wingtally.functions.values import feature_vector, literal_array
from wingtally.models.forest_folder import load_stages
from wingtally.models.growing import fit_forest, should_use_custom_forest
from wingtally.models.perceptron import fit_perceptron, should_use_numpy_perceptron
from wingtally.operators.sampling import TRAIN, filter_by_split
from wingtally.storage import read_json, require_paths_absent, write_json

SEEN = 1
PRESENCE_CLASSES = (0, SEEN)

# Overhead of sending and merging one task's statistics in a training pass, expressed as the number of
# rows that a 30-tree forest processes in the same time.
_TASK_COST_IN_ROWS = 2_500

# Limits a task's cached rows to a few hundred megabytes.
_MAX_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class Classifier:
    """A fitted Spark model. ``classes`` maps its predicted indices (most frequent class first) back to labels."""

    model: PipelineModel
    features: tuple[str, ...]
    classes: tuple[int, ...] | tuple[str, ...]
    fill_values: tuple[float, ...] | None = None

    @property
    def final_stage(self) -> Transformer:
        return self.model.stages[-1]

    def vector(self) -> Column:
        """Build the feature vector of a typed checklist, using the feature order and fill values from training."""
        return feature_vector(self.features, self.fill_values)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the decoded ``prediction`` and, for presence models, the ``probability`` of ``SEEN``. Ties predict 0."""
        scored_df = self.model.transform(
            rows.select(struct("*").alias("row"), features_to_vector())
        )
        if set(self.classes) != set(PRESENCE_CLASSES):
            predicted_label = get(
                _class_array(self.classes), col("prediction").cast("int")
            )
            return scored_df.select("row.*", predicted_label.alias("prediction"))
        prob = vector_to_array("probability")[self.classes.index(SEEN)]
        return scored_df.select(
            "row.*",
            probability_to_label(prob).alias("prediction"),
            prob.alias("probability"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory. The manifest is written last, so a partially written model cannot be loaded."""
        require_paths_absent(spark, path)
        self.model.write().save(f"{path}/model")
        manifest = {
            "features": self.features,
            "classes": self.classes,
            "fill_values": self.fill_values,
        }
        write_json(spark, manifest_path(path), manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        manifest = read_json(spark, manifest_path(path))
        fields = {
            name: tuple(values)
            for name, values in manifest.items()
            if values is not None
        }
        return cls(PipelineModel(load_stages(spark, f"{path}/model")), **fields)


def manifest_path(path: str) -> str:
    return f"{path}/manifest.json"


def features_to_vector() -> Column:
    return array_to_vector("features").alias("features")


def compute_class_order(rows: DataFrame) -> tuple[tuple, int]:
    """Return the labels sorted by descending frequency, then by value, along with the row count.

    Presence labels always include both classes, even if only one occurs.
    """
    counts = dict(
        sorted(
            rows.groupBy("label").count().collect(),
            key=lambda row: (-row["count"], row.label),
        )
    )
    if counts.keys() <= set(PRESENCE_CLASSES):
        counts |= {label: 0 for label in PRESENCE_CLASSES if label not in counts}
    return tuple(counts), sum(counts.values())


def label_index(classes: Sequence) -> Column:
    return (array_position(_class_array(classes), col("label")) - 1).cast("int")


def fit(
    estimator: Estimator,
    rows: DataFrame,
    features: Sequence[str],
    key: str,
    *,
    classes: Sequence | None = None,
    max_rows: int | None = None,
) -> Classifier | None:
    """Fit on ``rows``, partitioned evenly by their unique ``key``. Return ``None`` if there are no rows or features.

    The model depends only on the data, not on its partitioning or the cluster. ``classes`` overrides the default
    class order by frequency. Large datasets use ``fit_forest`` for presence forests and ``fit_perceptron`` for
    perceptrons. ``max_rows`` limits training to a random sample of about that many rows.
    """
    classes_by_frequency, n_rows = compute_class_order(rows)
    if not (features and n_rows):
        return None
    classes = tuple(classes or classes_by_frequency)
    if max_rows and n_rows > max_rows:
        return fit(
            estimator,
            rows.where(uniform_draw(key, "fit") * n_rows < max_rows),
            features,
            key,
            classes=classes,
        )
    if set(classes) == set(PRESENCE_CLASSES) and should_use_custom_forest(
        estimator, n_rows
    ):
        forest = fit_forest(
            estimator, rows.withColumn("label", label_index(classes)), key, n_rows
        )
        return Classifier(PipelineModel([forest]), tuple(features), classes)
    if should_use_numpy_perceptron(estimator, n_rows):
        indexed_df = rows.select(key, "features", label_index(classes).alias("label"))
        sorted_df = indexed_df.repartition(
            _num_training_partitions(estimator, n_rows), key
        ).sortWithinPartitions(key)
        return Classifier(
            PipelineModel([fit_perceptron(estimator, sorted_df, n_rows)]),
            tuple(features),
            classes,
        )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}}
    # Bootstrap sampling depends on row order. Sorting makes it deterministic, so a partition recomputed
    # after executor loss gets the same samples. Sorting by features also groups rows that share tree paths,
    # whereas a perceptron needs a random order so that each block is a representative sample.
    is_perceptron = isinstance(estimator, MultilayerPerceptronClassifier)
    train_df = (
        rows.select(key, "label", "features")
        .repartition(_num_training_partitions(estimator, n_rows), key)
        .sortWithinPartitions(
            uniform_draw(key, "block") if is_perceptron else "features", key
        )
        .select(
            key,
            label_index(classes).cast("double").alias("label", metadata=label_metadata),
            features_to_vector(),
        )
        .withMetadata("features", {"ml_attr": {"num_attrs": len(features)}})
    )
    with cached(train_df):
        model = (
            _with_balanced_block_size(estimator, train_df)
            if is_perceptron
            else estimator
        ).fit(train_df)
    return Classifier(
        model if isinstance(model, PipelineModel) else PipelineModel([model]),
        tuple(features),
        classes,
    )


def predict(classifier: Classifier | None, rows: DataFrame) -> DataFrame:
    """Apply ``Classifier.predict``, or add null output columns if no model was fitted."""
    if classifier is None:
        return rows.withColumns(
            {
                "prediction": lit(None).cast("int"),
                "probability": lit(None).cast("double"),
            }
        )
    return classifier.predict(rows)


def predict_if_fitted(classifier: Classifier | None, rows: DataFrame) -> DataFrame:
    """Apply ``Classifier.predict``, or return an empty DataFrame if no model was fitted."""
    return predict(classifier, rows).where(lit(classifier is not None))


def fit_predict_holdout(
    estimator: Estimator, rows: DataFrame, features: Sequence[str], key: str
) -> DataFrame:
    """Fit on the training split, as marked by the ``side`` column, and predict on both splits."""
    return predict_if_fitted(
        fit(estimator, filter_by_split(rows, TRAIN), features, key), rows
    )


def _with_balanced_block_size(
    perceptron: MultilayerPerceptronClassifier, train_df: DataFrame
) -> Estimator:
    """Reduce the block size by at most half, so that the last block of each partition is nearly full.

    Spark weights all blocks equally, so the rows of a partial block would be overweighted.
    """
    partition_sizes = [
        row["count"] for row in train_df.groupBy(spark_partition_id()).count().collect()
    ]

    def excess_weight(size: int) -> float:
        return sum(
            (size - remainder) ** 2 / remainder
            for n_rows in partition_sizes
            if (remainder := n_rows % size)
        )

    max_size = perceptron.getBlockSize()
    return perceptron.copy(
        {
            perceptron.blockSize: min(
                range(max_size, max_size // 2, -1), key=excess_weight
            )
        }
    )


def _num_training_partitions(estimator: Estimator, n_rows: int) -> int:
    """Choose the partition count that balances scan time against merge time in a training pass.

    More tasks speed up the scan but slow down the merge; the total is minimized at the square root of the cost ratio.
    Bootstrap sampling depends on partitioning, so the result must not depend on the core count. A power of two
    spreads evenly over the cores of most machines.
    """
    optimal_count = 2 ** round(
        math.log2(n_rows * _relative_cost_per_row(estimator) / _TASK_COST_IN_ROWS) / 2
    )
    return math.ceil(max(n_rows / _MAX_ROWS_PER_TASK, optimal_count))


def _relative_cost_per_row(estimator: Estimator) -> float:
    """Estimate the training cost per row relative to a 30-tree forest."""
    if isinstance(estimator, MultilayerPerceptronClassifier):
        return 6
    return (
        estimator.getOrDefault("numTrees") / 30 if estimator.hasParam("numTrees") else 1
    )


def _class_array(classes: Sequence) -> Column:
    return literal_array(classes, "string" if isinstance(classes[0], str) else "int")
