"""Jobs that export tables for model training and downstream consumers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wingtally.dataflow import lookup_join, materialize
from wingtally.functions.draws import event_key
from wingtally.models.classifier import compute_class_order, label_index, manifest_path
from wingtally.operators.features import (
    rank_classes,
    extract_target_classes,
    build_training_rows,
)
from wingtally.operators.runs import decode_log_entries
from wingtally.operators.sampling import with_train_test_split
from wingtally.sources.delimited import write_csv_by
from wingtally.sources.lines import Records
from wingtally.storage import require_paths_absent, write_json


def write_split(checklists: DataFrame, output_dir: str) -> DataFrame:
    """Split checklists by event and write them to ``output_dir/side=train`` and ``output_dir/side=test``."""
    return materialize(
        with_train_test_split(checklists, event_key()),
        output_dir,
        partition_by=["side"],
    )


def write_training_table(
    checklists: DataFrame, features: Sequence[str], output_dir: str
) -> DataFrame:
    """Write training rows to ``output_dir/rows`` and record the feature and class order in a manifest."""
    spark = checklists.sparkSession
    require_paths_absent(spark, output_dir)
    training_df = build_training_rows(checklists, features)
    classes, _ = compute_class_order(training_df)
    indexed_df = training_df.select(
        "row_id", "label", label_index(classes).alias("label_index"), "features"
    )
    stored_df = materialize(indexed_df, f"{output_dir}/rows")
    write_json(
        spark, manifest_path(output_dir), {"features": features, "classes": classes}
    )
    return stored_df


def write_class_list(records: Records, output_dir: str) -> DataFrame:
    """Write the raw target values, indexed by frequency, and return each record with its class index."""
    targets = materialize(extract_target_classes(records))
    classes = materialize(rank_classes(targets, "class_value"), output_dir)
    return lookup_join(targets, classes, "class_value").select(
        "line_id", *classes.columns
    )


def publish_predictions(
    prediction_log: DataFrame, runs: DataFrame, output_dir: str
) -> DataFrame:
    """Write event ids and decoded predictions as CSV, one subdirectory per run, and return the decoded log."""
    require_paths_absent(prediction_log.sparkSession, output_dir)
    decoded_df = materialize(decode_log_entries(prediction_log, runs))
    write_csv_by(
        decoded_df.select("run_id", "sampling_event_id", "predicted_class"),
        output_dir,
        "run_id",
    )
    return decoded_df
