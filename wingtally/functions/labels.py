"""Label expressions: 1 means the species was observed, 0 means not observed, and null means unknown."""

from pyspark.sql import Column
from pyspark.sql.functions import get, isnan, rint, size, when

from wingtally.functions.cells import to_number
from wingtally.layout import MISSING_MARKER, PRESENCE_MARKER


def label_of_count(count: Column) -> Column:
    """Label counts of at least one as 1. NaN is explicitly mapped to 0 because Spark orders it above all numbers."""
    return when(isnan(count), 0).otherwise((count >= 1).cast("int"))


def parse_count(cell: Column) -> Column:
    """Parse a trimmed species cell as a count: 1 for the presence marker, 0 for the missing marker, null if invalid."""
    return (
        when(cell == PRESENCE_MARKER, 1.0)
        .when(cell == MISSING_MARKER, 0.0)
        .otherwise(to_number(cell))
    )


def label_of_cell(cell: Column) -> Column:
    return (parse_count(cell) >= 1).cast("int")


def parse_class(cell: Column) -> Column:
    """Return a trimmed species cell as a class label: ``0`` for the missing marker, null if empty."""
    return when(cell == MISSING_MARKER, "0").when(cell != "", cell)


def probability_to_label(probability: Column) -> Column:
    """Convert a probability to a binary label with a threshold of 0.5. Exactly 0.5 maps to 0."""
    return (probability > 0.5).cast("int")


def decode_index(index: Column, classes: Column) -> Column:
    """Look up a zero-based, double-typed index in ``classes``. Return null if it is fractional or out of range."""
    is_valid = (index >= 0) & (index < size(classes)) & (index == rint(index))
    return when(is_valid, get(classes, index.try_cast("int")))
