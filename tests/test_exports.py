"""Tests for the files written by the export jobs."""

import pytest

from tests.support import (
    assert_same_rows,
    list_data_files,
    make_line_table,
    collect_rows,
)
from wingtally.jobs import exports
from wingtally.models.classifier import manifest_path
from wingtally.sources.tables import read_table
from wingtally.storage import read_json


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_write_split_partitions_full_rows_into_train_and_test(spark, data_dir, output):
    checklists_df = read_table(spark, data_dir("awkward"), "checklists")
    exports.write_split(checklists_df, output)
    train, test = (
        collect_rows(spark.read.parquet(f"{output}/side={split}"))
        for split in ("train", "test")
    )
    assert len(train) > len(test) > 0
    assert_same_rows(train + test, collect_rows(checklists_df))


def test_training_table_manifest_records_feature_and_class_order(
    spark, data_dir, output
):
    exports.write_training_table(
        read_table(spark, data_dir("learnable"), "checklists"),
        ["latitude", "bcr"],
        output,
    )
    assert read_json(spark, manifest_path(output)) == {
        "features": ["latitude", "bcr"],
        "classes": [1, 0],
    }


def test_class_list_is_ordered_by_frequency_and_then_by_code_point(spark, output):
    lines = [f"S1,{label}" for label in ("x", "X", "?", "0", " ", "1.0")]
    exports.write_class_list(
        make_line_table(
            spark, "SAMPLING_EVENT_ID,Agelaius_phoeniceus", *lines
        ).records(),
        output,
    )
    assert sorted(collect_rows(spark.read.parquet(output))) == [
        ("0", 2, 0),
        ("1.0", 1, 1),
        ("X", 1, 2),
        ("x", 1, 3),
    ]


def test_publish_predictions_maps_indexes_to_class_labels(spark, data_dir, output):
    log_df, runs_df = (
        read_table(spark, data_dir("awkward"), name)
        for name in ("prediction_log", "model_runs")
    )
    exports.publish_predictions(
        log_df.where("prediction = 0 AND sampling_event_id = 'S1'"), runs_df, output
    )
    for run_id, expected_line in ((1, "S1,0"), (2, "S1,1")):
        lines = {
            line
            for part in list_data_files(f"{output}/run_id={run_id}")
            for line in part.read_text().splitlines()
        }
        assert lines == {"sampling_event_id,predicted_class", expected_line}
