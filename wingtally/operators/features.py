"""Model input preparation: feature vectors, labels and label indices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit

from wingtally.dataflow import with_exclusive_prefix_sum
from wingtally.functions.labels import parse_class, label_of_count
from wingtally.functions.values import feature_vector
from wingtally.layout import TARGET, TARGET_COLUMN
from wingtally.sources.lines import Records


def with_label(checklists_df: DataFrame) -> DataFrame:
    """Add ``label``: whether the target species was seen, or null if it was not recorded."""
    return checklists_df.withColumn("label", label_of_count(col(TARGET_COLUMN)))


def labeled(checklists_df: DataFrame) -> DataFrame:
    """Filter to checklists with a non-null target and add ``label``."""
    return with_label(checklists_df.where(col(TARGET_COLUMN).isNotNull()))


def build_training_rows(
    checklists_df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``row_id``, the ``keep`` columns, ``label`` and ``features`` for the labeled checklists."""
    return labeled(checklists_df).select(
        "row_id", *keep, "label", feature_vector(features).alias("features")
    )


def extract_target_classes(records: Records) -> DataFrame:
    """Return ``line_id`` and the target field parsed as ``class_value``, dropping nulls."""
    class_value = parse_class(records.header.cell(TARGET)).alias("class_value")
    return records.rows.select("line_id", class_value).dropna()


def rank_classes(df: DataFrame, column: str) -> DataFrame:
    """Return distinct values with ``class_count`` and ``class_index``, ranked by descending frequency, then value.

    ``StringIndexer`` uses the same order but collects the values in one process. This ranking stays
    distributed, so a high-cardinality column (malformed data or ids) cannot exhaust that process's memory.
    """
    counts_df = df.groupBy(column).agg(count("*").alias("class_count"))
    ranked_df = with_exclusive_prefix_sum(
        counts_df, [desc("class_count"), column], lit(1), "class_index"
    )
    return ranked_df.withColumn("class_index", col("class_index").cast("int"))
