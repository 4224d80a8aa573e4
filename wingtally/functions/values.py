"""Column expressions for typed values. Null, NaN and infinite values are all treated as missing."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    from_json,
    lit,
    transform,
    try_divide,
    when,
    zip_with,
)

# Values are divided by this factor before summing to prevent overflow. A power of two avoids rounding error.
SUM_SCALE_FACTOR = 2.0**64


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sending it to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def is_finite(value: Column) -> Column:
    """Check whether a value is finite, returning null for null. NaN fails because Spark orders it above infinity."""
    return F.abs(value.cast("double")) < float("inf")


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def scale_for_sum(value: Column) -> Column:
    return value / SUM_SCALE_FACTOR


def mean_from_scaled_sum(scaled_total: Column, count: Column) -> Column:
    """Compute the mean from a sum of ``count`` values scaled by ``scale_for_sum``, or null if ``count`` is zero."""
    return try_divide(scaled_total, count) * SUM_SCALE_FACTOR


def double_array(columns: Sequence[str]) -> Column:
    """The named numeric columns as one ``array<double>``."""
    return expr(f"array({', '.join(map(quoted, columns))})").cast("array<double>")


def fill_missing(values: Column, fill_values: Sequence[float] | None = None) -> Column:
    """Replace missing array elements with zero, or with ``fill_values`` by position."""
    if fill_values is None:
        return transform(
            values, lambda value: when(is_finite(value), value).otherwise(0.0)
        )
    return zip_with(
        values,
        literal_array(fill_values, "double"),
        lambda value, fill_value: when(is_finite(value), value).otherwise(fill_value),
    )


def feature_vector(
    features: Sequence[str], fill_values: Sequence[float] | None = None
) -> Column:
    """Assemble the feature columns into an array, in order, imputing missing values."""
    if fill_values is not None:
        return fill_missing(double_array(features), fill_values)
    # Per-column expressions support code generation, unlike higher-order array functions.
    exprs = [
        f"IF(abs(double({name})) < double('inf'), double({name}), 0D)"
        for name in map(quoted, features)
    ]
    return expr(f"array({', '.join(exprs)})").cast("array<double>")


def fill_value_by_type(col_type: Column, mean: Column) -> Column:
    """Return the imputation value for a column based on its type.

    Double columns use their mean. Int columns are treated as flags and use 1 if the mean is
    at least 0.5, else 0. Both default to 0 if the mean is null. Other types are not imputed.
    """
    return when(col_type == "double", coalesce(mean, lit(0.0))).when(
        col_type == "int", when(mean >= 0.5, 1.0).otherwise(0.0)
    )
