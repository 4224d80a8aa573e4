"""Parse the names file, which lists a model's features as one ``name: kind.`` entry per line."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    get,
    lit,
    nullif,
    regexp_replace,
    split,
    trim,
)

from wingtally.functions.cells import ascii_lower, normalize_name
from wingtally.functions.values import literal_array
from wingtally.layout import COVARIATES, TARGET_COLUMN
from wingtally.sources.lines import read_lines

log = logging.getLogger(__name__)

_MAX_REPORTED = 2000

# A path to a names file or an already loaded sequence of feature names.
type Names = str | Sequence[str]


def parse_feature_names(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into ``line_id``, ``listed_name``, the lowercased ``name`` and ``kind``."""
    parts = split("line_text", ":")
    listed_name = trim(parts[0])
    kind = regexp_replace(trim(get(parts, 1)), r"\.\z", "")
    return lines.where(trim("line_text") != "").select(
        "line_id",
        listed_name.alias("listed_name"),
        ascii_lower(listed_name).alias("name"),
        nullif(kind, lit("")).alias("kind"),
    )


def select_listed_features(
    lines: DataFrame, candidates: Sequence[str] = COVARIATES
) -> tuple[str, ...]:
    """Return the lowercase ``candidates`` listed in the file, in order of first occurrence.

    The target is not a candidate, so listing it cannot cause label leakage.
    """
    first_occurrences = (
        parse_feature_names(lines)
        .where(array_contains(literal_array(candidates, "string"), col("name")))
        .groupBy("name")
        .agg(F.min("line_id").alias("line_id"))
    )
    return tuple(
        row.name
        for row in sorted(first_occurrences.collect(), key=lambda row: row.line_id)
    )


def read_features(
    spark: SparkSession,
    names: Names,
    extra_columns: Sequence[str] = (),
    *,
    covariates: bool = True,
) -> tuple[str, ...]:
    """Return the features in a names file, restricted to ``extra_columns`` and, if enabled, the covariates.

    Logs a warning for any listed names that are ignored, other than the target.
    """
    if not isinstance(names, str):
        return tuple(names)
    lines = read_lines(spark, names)
    extra_features = [
        normalize_name(name)
        for name in extra_columns
        if normalize_name(name) != TARGET_COLUMN
    ]
    candidates = [*(COVARIATES if covariates else ()), *extra_features]
    is_known = array_contains(
        literal_array([*candidates, TARGET_COLUMN], "string"), col("name")
    )
    if (
        ignored := parse_feature_names(lines)
        .where(~is_known)
        .orderBy("line_id")
        .take(_MAX_REPORTED)
    ):
        log.warning(
            "listed names that are no usable column: %s",
            ", ".join(row.listed_name for row in ignored),
        )
    return select_listed_features(lines, candidates)
