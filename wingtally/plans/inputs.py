"""Helpers for reading query inputs from a data directory."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wingtally.dataflow import union_all
from wingtally.operators.features import build_training_rows
from wingtally.sources.lines import LineTable
from wingtally.sources.names import select_listed_features
from wingtally.sources.tables import read_table, table_path


def read_line_table(spark: SparkSession, data_dir: str, name: str) -> LineTable:
    return LineTable.read(spark, table_path(data_dir, name))


def read_feature_list(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    return select_listed_features(read_table(spark, data_dir, "feature_names"))


def read_labeled_vectors(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the labeled checklists as training rows, along with the feature names."""
    features = read_feature_list(spark, data_dir)
    return (
        build_training_rows(read_table(spark, data_dir, "checklists"), features, keep),
        features,
    )


def union_line_table_reports(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    report_fn: Callable[[LineTable], DataFrame],
) -> DataFrame:
    """Apply ``report_fn`` to each line table and union the results, tagging each row with its ``source_table``."""
    return union_all(
        report_fn(read_line_table(spark, data_dir, name)).select(
            lit(name).alias("source_table"), "*"
        )
        for name in names
    )
