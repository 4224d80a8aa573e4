"""Multilayer perceptron training for large datasets. Each task sums gradients with NumPy's native matrix routines.

The initial weights, loss and optimizer (full-batch L-BFGS in double precision) match Spark ML, and the result is
a Spark ML model. Unlike in Spark ML, all rows are weighted exactly equally.
"""

import math
import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wingtally.dataflow import create_small_df
from wingtally.models.tree_arrays import as_matrix

# Pickle this module's functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this row count, task startup takes longer than the computation in each pass, so Spark ML is used instead.
SMALL_DATASET_ROWS = 50_000

# Small enough for the activations of all layers to fit in the CPU cache.
_BLOCK_ROWS = 256

_REMEMBERED_STEPS = 10
_COMPARED_LOSSES = 20
_TRIED_LENGTHS = 30

type Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def should_use_numpy_perceptron(estimator: Estimator, n_rows: int) -> bool:
    """Return whether ``fit_perceptron`` supports this estimator and the dataset is large enough to need it."""
    is_perceptron = isinstance(estimator, MultilayerPerceptronClassifier)
    return (
        is_perceptron
        and estimator.getSolver() == "l-bfgs"
        and n_rows > SMALL_DATASET_ROWS
    )


def fit_perceptron(
    estimator: MultilayerPerceptronClassifier, df: DataFrame, n_rows: int
) -> MultilayerPerceptronClassificationModel:
    """Fit on all ``n_rows`` rows of ``features`` and an indexed ``label``, keeping the existing partitioning."""
    layers = estimator.getLayers()

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = np.vstack(
                [
                    as_matrix(batch["features"]).T,
                    np.ones(len(batch)),
                    batch["label"].to_numpy(),
                ]
            )
            if len(data) - 2 != layers[0]:
                raise ValueError(
                    f"the perceptron has {layers[0]} inputs, but the rows have {len(data) - 2} features"
                )
            blocks = np.array_split(data, math.ceil(len(batch) / _BLOCK_ROWS), axis=1)
            yield pa.record_batch({"block": [block.tobytes() for block in blocks]})

    packed_rdd = (
        df.select("features", "label").mapInArrow(to_blocks, "block binary").rdd
    )
    blocks = packed_rdd.map(
        lambda row: np.frombuffer(row.block).reshape(layers[0] + 2, -1)
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        # Add the partial sums in partition order, so that floating-point rounding is deterministic.
        means = (
            sum(
                blocks.mapPartitions(
                    lambda part: [loss_and_gradient(part, layers, weights)]
                ).collect()
            )
            / n_rows
        )
        return means[0], means[1:]

    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        initial_weights = _init_model(estimator, df).weights.toArray()
        weights = minimize_lbfgs(
            objective, initial_weights, estimator.getMaxIter(), estimator.getTol()
        )
    finally:
        blocks.unpersist()
    model = _init_model(
        estimator.copy({estimator.initialWeights: Vectors.dense(weights)}), df
    )
    model.clear(model.initialWeights)
    return model.copy({model.maxIter: estimator.getMaxIter()})


def loss_and_gradient(
    blocks: Iterable[np.ndarray], layers: Sequence[int], weights: np.ndarray
) -> np.ndarray:
    """Return the total log loss followed by its gradient. Each block column is one sample: features, 1, label."""
    sums = np.zeros(1 + weights.size)
    layer_weights = _split_weights_by_layer(weights, layers)
    gradients = _split_weights_by_layer(sums[1:], layers)
    negated_weights = [np.ascontiguousarray(-matrix.T) for matrix in layer_weights[:-1]]
    hidden = []
    for block in blocks:
        n_rows = block.shape[1]
        if not hidden or hidden[0].shape[1] != n_rows:
            hidden = [np.ones((n_units + 1, n_rows)) for n_units in layers[1:-1]]
        inputs = [block[:-1], *hidden]
        label_indices = (block[-1].astype(int), np.arange(n_rows))
        with np.errstate(over="ignore"):
            for matrix, (layer_input, layer_output) in zip(
                negated_weights, pairwise(inputs), strict=True
            ):
                activations = np.matmul(matrix, layer_input, out=layer_output[:-1])
                np.exp(activations, out=activations)
                activations += 1
                np.reciprocal(activations, out=activations)
        logits = layer_weights[-1].T @ inputs[-1]
        logits -= np.logaddexp.reduce(logits)
        sums[0] -= logits[label_indices].sum()
        deltas = np.exp(logits)
        deltas[label_indices] -= 1
        for layer in reversed(range(len(layer_weights))):
            gradients[layer] += inputs[layer] @ deltas.T
            if layer:
                deltas = layer_weights[layer][:-1] @ deltas
                activations = inputs[layer][:-1]
                deltas *= activations
                deltas *= np.subtract(1, activations, out=activations)
    return sums


def minimize_lbfgs(
    objective: Objective, weights: np.ndarray, max_iterations: int, tolerance: float
) -> np.ndarray:
    """Run L-BFGS until the gradient norm or recent loss improvement is within ``tolerance``, or line search fails."""
    loss, gradient = objective(weights)
    history = deque(maxlen=_REMEMBERED_STEPS)
    losses = deque([loss], _COMPARED_LOSSES)
    for _ in range(max_iterations):
        if np.linalg.norm(gradient) <= max(tolerance, 1e-8):
            break
        if not (
            result := _line_search(
                objective, weights, loss, gradient, _lbfgs_direction(gradient, history)
            )
        ):
            if not history:
                break
            history.clear()
            continue
        step, loss, next_gradient = result
        history.append((step, next_gradient - gradient))
        weights, gradient = weights + step, next_gradient
        if len(losses) > 1 and max(losses) - loss <= tolerance:
            break
        losses.append(loss)
    return weights


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over the recent (step, gradient difference) pairs."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _line_search(
    objective: Objective,
    weights: np.ndarray,
    loss: float,
    gradient: np.ndarray,
    direction: np.ndarray,
) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Return a step that meets the strong Wolfe conditions with its loss and gradient, or ``None`` if none is found."""
    slope = gradient @ direction
    step_size = 1.0
    lower_bound = 0.0
    upper_bound = math.inf
    for _ in range(_TRIED_LENGTHS):
        next_loss, next_gradient = objective(weights + step_size * direction)
        next_slope = next_gradient @ direction
        if (
            not next_loss <= loss + 1e-4 * step_size * slope
            or next_slope > -0.9 * slope
        ):
            upper_bound = step_size
        elif next_slope < 0.9 * slope:
            lower_bound = step_size
        else:
            return step_size * direction, next_loss, next_gradient
        step_size = min((lower_bound + upper_bound) / 2, 4 * step_size)
    return None


def _split_weights_by_layer(
    weights: np.ndarray, layers: Sequence[int]
) -> list[np.ndarray]:
    """Return a matrix view of the weights for each layer, with one row per input and a final row of biases."""
    parts = np.split(
        weights,
        np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(layers)])[:-1],
    )
    return [
        part.reshape(-1, n_out) for part, n_out in zip(parts, layers[1:], strict=True)
    ]


def _init_model(
    estimator: MultilayerPerceptronClassifier, df: DataFrame
) -> MultilayerPerceptronClassificationModel:
    """Create a model with the initial weights. Spark only creates models by fitting, so fit for zero iterations."""
    dummy_df = create_small_df(
        df.sparkSession, [(estimator.getLayers()[0] * [0.0],)], "features array<double>"
    )
    dummy_df = dummy_df.select(
        array_to_vector("features").alias("features"), lit(0.0).alias("label")
    )
    return estimator.copy({estimator.maxIter: 0}).fit(dummy_df)
