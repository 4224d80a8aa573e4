"""Column expressions for parsing a single trimmed text cell."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate, when

from wingtally.functions.values import finite_or_null
from wingtally.layout import MISSING_MARKER

# Restrict the allowed characters, since Spark's cast also accepts "7d", "0x1p3", "NaN" and tab padding.
_NUMERIC_CHARS_PATTERN = r"\A[0-9.eE+ -]++\z"

_TO_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def is_missing(cell: Column) -> Column:
    return cell.isin("", MISSING_MARKER)


def to_number(cell: Column) -> Column:
    """Parse decimal or scientific notation, allowing surrounding spaces. Return null if invalid or non-finite."""
    return when(cell == "0", 0.0).when(
        cell.rlike(_NUMERIC_CHARS_PATTERN), finite_or_null(cell.try_cast("double"))
    )


def fits_bigint(numeric_text: Column) -> Column:
    """Check whether a cell already known to be numeric is an integer literal that fits in 64 bits."""
    is_float_literal = (
        numeric_text.contains(".")
        | numeric_text.contains("e")
        | numeric_text.contains("E")
    )
    return ~is_float_literal & numeric_text.try_cast("bigint").isNotNull()


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so Unicode homoglyphs such as the Kelvin sign cannot match a name."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_name(name: str) -> str:
    """Lowercase the ASCII letters in a Python string, matching ``ascii_lower``."""
    return name.translate(_TO_ASCII_LOWER)
