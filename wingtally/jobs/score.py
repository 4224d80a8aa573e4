"""Batch scoring of raw unlabeled files with a saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, when

from wingtally.dataflow import materialize
from wingtally.functions.values import fill_missing
from wingtally.layout import PREDICTION, PREDICTION_COLUMN, EVENT_ID
from wingtally.models.classifier import PRESENCE_CLASSES
from wingtally.models.node_forest import NodeForest
from wingtally.models.stored import bounded_scorer, load_model
from wingtally.operators.columns import rename_columns
from wingtally.operators.validation import ACCEPTED, screen_lines
from wingtally.sources.delimited import write_csv
from wingtally.sources.lines import Source, open_line_table
from wingtally.sources.names import Names, read_features
from wingtally.storage import require_paths_absent


def score_file(
    spark: SparkSession,
    names: Names,
    model_path: str,
    source: Source,
    output_dir: str,
    *,
    classes: Sequence[int] = PRESENCE_CLASSES,
    single_file: bool = True,
    with_probability: bool = False,
) -> DataFrame:
    """Score a raw file with a saved model in a single pass, without training.

    Writes the id and prediction CSV to ``output_dir/submission``. Every input line is recorded in
    ``output_dir/lines``; lines that have the wrong column count or cannot be parsed go to its quarantine
    partition. See ``load_model`` for the formats supported at ``model_path`` and for ``classes``.
    """
    require_paths_absent(spark, output_dir)
    listed_features = read_features(spark, names)
    model = load_model(spark, model_path, listed_features, classes)
    # A node table may split on any covariate, but only invalid values in listed features make a line unreadable.
    validated_cols = (
        listed_features if isinstance(model, NodeForest) else model.features
    )
    table = open_line_table(spark, source)
    validated_df = screen_lines(
        table,
        validated_cols,
        labeled=False,
        unchecked=model.features[len(validated_cols) :],
    )
    # Non-record lines get a vector of fill values so that all lines can be processed in one pass.
    vector = fill_missing(
        coalesce("readings", array()), model.fill_values or [0] * len(model.features)
    )
    df = bounded_scorer(spark, model).predict(
        validated_df.withColumn("features", vector)
    )
    is_accepted = col("outcome") == ACCEPTED
    prediction = when(is_accepted, col("prediction")).alias(PREDICTION_COLUMN)
    prob = when(is_accepted, col("probability")).alias("probability")
    lines = df.select(
        "line_id",
        "file_name",
        "status",
        "line_text",
        "sampling_event_id",
        prob,
        prediction,
        "outcome",
    )
    stored_df = materialize(lines, f"{output_dir}/lines", partition_by=["outcome"])
    predictions = stored_df.where(is_accepted).select(
        "line_id", "sampling_event_id", "probability", PREDICTION_COLUMN
    )
    write_submission(predictions, f"{output_dir}/submission", single_file=single_file)
    return predictions if with_probability else predictions.drop("probability")


def write_submission(
    predictions: DataFrame, output_dir: str, *, single_file: bool = True
) -> None:
    """Write unmodified event ids and their 0/1 predictions as CSV. Single-file output preserves input order."""
    submission_df = rename_columns(
        predictions, {"sampling_event_id": EVENT_ID, PREDICTION_COLUMN: PREDICTION}
    )
    write_csv(
        submission_df, output_dir, [EVENT_ID, PREDICTION], single_file=single_file
    )
