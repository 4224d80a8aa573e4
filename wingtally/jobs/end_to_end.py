"""Resumable end-to-end pipeline from raw files to a submission."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wingtally.dataflow import materialize
from wingtally.jobs.ingest import read_accepted, write_screened
from wingtally.jobs.score import write_submission
from wingtally.layout import PREDICTION_COLUMN
from wingtally.models import presets
from wingtally.models.classifier import (
    Classifier,
    fit,
    manifest_path,
    predict_if_fitted,
)
from wingtally.sources.journal import JobCheckpoints, files_digest
from wingtally.sources.lines import LineTable
from wingtally.sources.names import Names, read_features
from wingtally.storage import exists

_ANSWER_SCHEMA = f"line_id bigint, sampling_event_id string, {PREDICTION_COLUMN} int"


def raw_to_submission(
    spark: SparkSession,
    labeled: str,
    unlabeled: str,
    names: Names,
    work: str,
    *,
    single_file: bool = True,
    read: Callable[[SparkSession, str], LineTable] = LineTable.read_headed,
) -> tuple[DataFrame, str]:
    """Ingest both inputs, train and save a random forest, then reload it to score the unlabeled data.

    Each stage writes to its own directory under ``work``. A rerun with the same arguments reuses
    completed stages and restarts the interrupted one. If input files were added or changed in the
    meantime, the stages that depend on them are rerun too. Returns the predictions and the submission
    directory.
    """
    features = read_features(spark, names)
    stages = JobCheckpoints(
        spark,
        work,
        {"labeled": labeled, "unlabeled": unlabeled, "features": list(features)},
    )

    def run_ingest_stage(stage: str, source: str, *, labeled: bool) -> str:
        def write(output_dir: str) -> None:
            write_screened(read(spark, source), features, output_dir, labeled=labeled)

        return stages.run(stage, write, [files_digest(spark, source)])

    training_dir = run_ingest_stage("training", labeled, labeled=True)
    scoring_dir = run_ingest_stage("scoring", unlabeled, labeled=False)

    def train(output_dir: str) -> None:
        if forest := fit(
            presets.forest(), read_accepted(spark, training_dir), features, "line_id"
        ):
            forest.save(spark, output_dir)

    model_dir = stages.run("model", train, [training_dir])

    def score(output_dir: str) -> None:
        forest = (
            Classifier.load(spark, model_dir)
            if exists(spark, manifest_path(model_dir))
            else None
        )
        df = predict_if_fitted(forest, read_accepted(spark, scoring_dir))
        materialize(
            df.select(
                "line_id",
                "sampling_event_id",
                col("prediction").alias(PREDICTION_COLUMN),
            ),
            output_dir,
        )

    predictions_dir = stages.run("answers", score, [model_dir, scoring_dir])
    predictions = spark.read.schema(_ANSWER_SCHEMA).parquet(predictions_dir)

    def publish(output_dir: str) -> None:
        write_submission(predictions, output_dir, single_file=single_file)

    return predictions, stages.run("submission", publish, [predictions_dir])
