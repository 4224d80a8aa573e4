"""Unregularized logistic regression that converges in few passes despite correlated features."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    arrow_udf,
    col,
    exp,
    lit,
    zip_with,
)

from wingtally.dataflow import cached
from wingtally.functions.values import literal_array

# A component with less than this fraction of the total variance is rounding noise from collinear features.
_RELATIVE_VARIANCE_TOLERANCE = 1e-12


class LogisticModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Models the log-odds of class index 1 as a linear function of the unscaled features."""

    terms = Param(
        Params._dummy(),
        "terms",
        "a coefficient per feature, then the intercept",
        TypeConverters.toListFloat,
    )

    def __init__(self, terms: Sequence[float] = ()):
        super().__init__()
        self.set(self.terms, terms)

    def log_odds(self, features: Column) -> Column:
        *coefficients, intercept = self.getOrDefault(self.terms)
        products = zip_with(
            features,
            literal_array(coefficients, "double"),
            lambda value, weight: value * weight,
        )
        return aggregate(products, lit(intercept), lambda acc, x: acc + x)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        log_odds = col("log_odds")
        probabilities = array(1 / (1 + exp(log_odds)), 1 / (1 + exp(-log_odds)))
        return dataset.withColumn(
            "log_odds", self.log_odds(vector_to_array("features"))
        ).withColumns(
            {
                "probability": array_to_vector(probabilities),
                "prediction": (log_odds > 0).cast("double"),
            }
        )


class WhitenedLogistic(Estimator):
    """Fit ``regression`` on the principal components of the standardized features, then map the coefficients back.

    Land cover barely changes between years, and on such nearly collinear features the optimizer needs
    hundreds of passes. Without regularization, rotating the features does not change the optimal model, and
    uncorrelated components converge in a few dozen passes. Computing the rotation takes one pass.
    """

    def __init__(self, regression: LogisticRegression):
        super().__init__()
        self.regression = regression

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        # If the label metadata declares two classes but only one occurs, Spark always predicts index 1.
        dataset = dataset.withMetadata("label", {})
        mean, covariance = _compute_mean_and_covariance(dataset)
        std = np.sqrt(covariance.diagonal().clip(min=0))
        if not (std.any() and np.isfinite(covariance).all()):
            # PCA is undefined if all features are constant or the variance overflows.
            model = self.regression.fit(dataset)
            return LogisticModel([*model.coefficients.toArray(), model.intercept])

        inv_std = np.divide(1, std, out=np.zeros_like(std), where=std > 0)[:, None]
        eigenvalues, eigenvectors = np.linalg.eigh(inv_std * covariance * inv_std.T)
        rotation = (
            inv_std
            * eigenvectors[
                :, eigenvalues > _RELATIVE_VARIANCE_TOLERANCE * eigenvalues.sum()
            ]
        )

        @arrow_udf("array<double>")
        def rotate(vectors: pa.Array) -> pa.Array:
            rotated = (
                vectors.flatten().to_numpy().reshape(-1, mean.size) - mean
            ) @ rotation
            return pa.ListArray.from_arrays(
                np.arange(0, rotated.size + 1, rotation.shape[1]), rotated.ravel()
            )

        components = array_to_vector(rotate(vector_to_array("features")))
        features_metadata = {"ml_attr": {"num_attrs": rotation.shape[1]}}
        with cached(
            dataset.select(
                "label", components.alias("features", metadata=features_metadata)
            )
        ) as whitened_df:
            model = self.regression.fit(whitened_df)
        coefficients = rotation @ model.coefficients.toArray()
        return LogisticModel([*coefficients, model.intercept - coefficients @ mean])


def _compute_mean_and_covariance(dataset: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance in one pass, from the Gram matrix of the features with a 1 prepended.

    Shifting by the first row avoids catastrophic cancellation for large values with a small variance.
    """
    origin = dataset.select("features").first()[0].toArray()
    shifted = zip_with(
        vector_to_array("features"),
        literal_array(origin, "double"),
        lambda x, shift: x - shift,
    )
    rows = dataset.select(array_to_vector(array_prepend(shifted, 1.0)).alias("row"))
    gram = (
        RowMatrix(MLUtils.convertVectorColumnsFromML(rows), 0, origin.size + 1)
        .computeGramianMatrix()
        .toArray()
    )
    with np.errstate(over="ignore", invalid="ignore"):
        gram = gram / gram[0, 0]
        return origin + gram[0, 1:], gram[1:, 1:] - np.outer(gram[0, 1:], gram[0, 1:])
