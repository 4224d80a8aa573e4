"""Test scoring of raw files with saved models, and the resumable end-to-end job."""

from statistics import fmean

import pytest
from pyspark.ml.classification import RandomForestClassifier

from tests import datasets
from tests.datasets import LEARNABLE_FEATURES
from tests.support import (
    SimulatedInterruption,
    list_data_files,
    interrupt,
    read_raw_records,
    read_table_rows,
)
from wingtally.functions.values import feature_vector
from wingtally.jobs import end_to_end
from wingtally.models import classifier, presets
from wingtally.plans import scoring
from wingtally.plans.inputs import read_labeled_vectors
from wingtally.sources.tables import read_table, table_path


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir("learnable")


def assert_predictions_match_label_rule(folder: str, predictions: list) -> None:
    _, records = read_raw_records(folder, "unlabeled_lines")
    valid_keys = [
        (line_id, cells[0]) for line_id, cells in records.items() if cells[4] != "7d"
    ]
    assert sorted(row[:2] for row in predictions) == valid_keys
    assert (
        fmean(
            prediction == (float(records[line_id][2]) > 0.3)
            for line_id, _, prediction in predictions
        )
        > 0.9
    )


def assert_submission_matches(submission_path: str, predictions: list) -> None:
    [file] = list_data_files(submission_path)
    expected = [
        f"{event_id},{prediction}" for _, event_id, prediction in sorted(predictions)
    ]
    assert file.read_text().splitlines() == [
        "SAMPLING_EVENT_ID,SAW_AGELAIUS_PHOENICEUS",
        *expected,
    ]


def test_all_saved_model_formats_give_identical_predictions(spark, folder):
    rows = scoring.score_any_saved_model(spark, folder).collect()
    bare, staged, tuned = (
        sorted(row[1:] for row in rows if row[0] == model_format)
        for model_format in ("bare", "staged", "tuned")
    )
    assert bare == staged == tuned
    assert all(
        depth in presets.FOREST_DEPTHS and prediction == (probability > 0.5)
        for *_, depth, probability, prediction in bare
    )
    assert_predictions_match_label_rule(
        folder,
        [(line_id, event_id, prediction) for line_id, event_id, *_, prediction in bare],
    )


def test_saved_forest_agrees_with_spark_ml_baseline(spark, data_dir):
    train_df, features = read_labeled_vectors(spark, data_dir("sf0.01"))
    estimator = RandomForestClassifier(numTrees=30, maxDepth=10, maxBins=100, seed=1)
    baseline_model = estimator.fit(
        train_df.select("label", classifier.features_to_vector())
    )
    scoring_df = read_table(spark, data_dir("sf0.01"), "new_checklists").withColumn(
        "features", feature_vector(features)
    )
    scored_df = baseline_model.transform(
        scoring_df.select("row_id", classifier.features_to_vector())
    )
    expected = dict(scored_df.select("row_id", "prediction").collect())
    predictions = scoring.model_save_load_parity(spark, data_dir("sf0.01")).collect()
    assert fmean(row.prediction == expected[row.row_id] for row in predictions) >= 0.88


def test_restart_scores_new_lines_without_retraining(spark, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    lines = read_table_rows(folder, "unlabeled_lines")
    inputs = (
        table_path(folder, "labeled_lines"),
        str(input_dir),
        LEARNABLE_FEATURES,
        str(tmp_path / "work"),
    )
    input_dir.mkdir()
    for name, batch in (("a", lines[:100]), ("b", lines[100:])):
        datasets.write_table(input_dir / name, "unlabeled_lines", batch)
        predictions_df, submission_path = end_to_end.raw_to_submission(spark, *inputs)
    assert_predictions_match_label_rule(folder, predictions_df.collect())
    assert_submission_matches(submission_path, predictions_df.collect())
    assert len(list(tmp_path.glob("work/model-*"))) == 1


def test_scores_raw_files_end_to_end(spark, folder):
    assert_predictions_match_label_rule(
        folder, scoring.raw_to_submission_resumable(spark, folder).collect()
    )


def test_job_skips_completed_stages_and_reruns_partially_written_stage(
    spark, folder, tmp_path, monkeypatch
):
    inputs = [
        table_path(folder, name)
        for name in ("labeled_lines", "unlabeled_lines", "feature_names")
    ]
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(classifier, "write_json", interrupt)
        end_to_end.raw_to_submission(spark, *inputs, str(tmp_path))

    monkeypatch.setattr(end_to_end, "write_screened", interrupt)
    predictions_df, submission_path = end_to_end.raw_to_submission(
        spark, *inputs, str(tmp_path)
    )
    assert_predictions_match_label_rule(folder, predictions_df.collect())
    assert_submission_matches(submission_path, predictions_df.collect())
    assert len(list(tmp_path.glob("*/outcome=quarantined"))) == 2

    existing_paths = set(tmp_path.rglob("*"))
    assert (
        end_to_end.raw_to_submission(spark, *inputs, str(tmp_path))[1]
        == submission_path
    )
    assert set(tmp_path.rglob("*")) == existing_paths


def test_save_and_load_preserves_probabilities(spark, folder):
    rows = scoring.model_save_load_parity(spark, folder).collect()
    latitudes = {
        row["row_id"]: row["latitude"]
        for row in read_table_rows(folder, "new_checklists")
    }
    assert sorted(row.row_id for row in rows) == sorted(latitudes)
    assert all(row.probability_before == row.probability_after for row in rows)
    assert fmean(row.prediction == (latitudes[row.row_id] > 0.3) for row in rows) > 0.9


def test_exported_trees_are_complete(spark, folder):
    nodes = {
        (row.tree_no, row.node_no): row
        for row in scoring.export_trained_forest_nodes(spark, folder).collect()
    }
    assert sum(node_no == 1 for _, node_no in nodes) == 30
    assert len({row.node_id for row in nodes.values()}) == len(nodes)
    for (tree_no, node_no), row in nodes.items():
        is_split = row.feature_name is not None
        assert [
            (tree_no, 2 * node_no + child_offset) in nodes for child_offset in (0, 1)
        ] == [is_split, is_split]
        assert 0 <= row.seen_share <= 1
