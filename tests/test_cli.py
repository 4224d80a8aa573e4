"""End-to-end CLI tests, from raw text input to console output and written files."""

import json
import logging
import subprocess
import sys
from pathlib import Path

import pytest

from tests import datasets
from tests.support import list_data_files
from wingtally.cli import build_parser
from wingtally.streaming.lines import PreparedLinesSink


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    root = tmp_path_factory.mktemp("inputs")
    tables = datasets.learnable()
    text_table_names = (
        "labeled_lines",
        "unlabeled_lines",
        "extract_lines",
        "feature_names",
    )
    paths = {
        name: datasets.write_text_files(root / name, tables[name])
        for name in text_table_names
    }
    for name in ("checklists", "unlabeled_lines"):
        landing_dir = paths[f"{name}_inbox"] = tmp_path_factory.mktemp("inbox")
        datasets.write_table(landing_dir / "1.parquet", name, tables[name])
    return paths


@pytest.fixture
def run(spark, inputs, tmp_path, capsys, caplog):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout and logs."""

    def run_command(command: str) -> str:
        args = build_parser().parse_args(
            [arg.format(**inputs, out=tmp_path) for arg in command.split()]
        )
        with caplog.at_level(logging.INFO, "wingtally"):
            args.run(spark, args)
        return capsys.readouterr().out + caplog.text

    return run_command


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            "check {labeled_lines} {feature_names}",
            ["b.csv|absent", "elev_ned", "bad_label"],
        ),
        ("schema {labeled_lines}", ["LATITUDE", "double"]),
        (
            "ingest {labeled_lines} {feature_names} {out}",
            ["bad_feature", "count as missing: bcr, elev_ned"],
        ),
        (
            "train-quick {labeled_lines} {out}/sample {feature_names} --fraction 0.2",
            ["test weighted_precision: 0."],
        ),
        (
            "train-large {extract_lines} {feature_names}",
            ["test weighted_precision: 0.9"],
        ),
        (
            "train-species {labeled_lines} {feature_names} {out}/models --species 1",
            ["Agelaius_phoeniceus"],
        ),
        (
            "train {labeled_lines} {out}/prepared {feature_names} {out}/model --classifier boosted",
            ["accuracy: 0.9"],
        ),
        ("stream-monitor label-balance {checklists_inbox} {out}", ["seen_share", "L0"]),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_command_prints_expected_report(run, command, expected):
    output = run(command)
    assert [text for text in expected if text not in output] == []


@pytest.mark.parametrize(
    ("command", "opening"),
    [
        (
            "prepare {labeled_lines} {out}/result --fraction 0.5 --single-file",
            b"LATITUDE,",
        ),
        ("prepare {unlabeled_lines} {out}/result --for-scoring", b"SAMPLING_EVENT_ID,"),
        ("impute {extract_lines} {out}/result --audit", b"line_id,filled_positions,"),
        ("recover {extract_lines} {out}/result", b"SAMPLING_EVENT_ID,"),
        ("compact {extract_lines} {out}/result", b"SAMPLING_EVENT_ID,"),
        ("load-doubles {extract_lines} {out}/result", b"PAR1"),
    ],
)
def test_command_writes_files_with_expected_header(run, tmp_path, command, opening):
    run(command)
    output_files = [
        file for file in list_data_files(tmp_path) if file.parent.name != "rejected"
    ]
    assert output_files and all(
        file.read_bytes().startswith(opening) for file in output_files
    )


def test_train_then_export_then_score_in_batch_and_stream(spark, run, tmp_path):
    assert "test accuracy: 0.9" in run(
        "train {labeled_lines} {out}/prepared {feature_names} {out}/model --depths 2 4"
    )
    run("export-nodes {feature_names} {out}/model {out}/nodes")
    run("score {feature_names} {out}/model {unlabeled_lines} {out}/by-model")
    run("score {feature_names} {out}/nodes {unlabeled_lines} {out}/by-nodes")
    [model_output], [nodes_output] = (
        list_data_files(tmp_path / name / "submission")
        for name in ("by-model", "by-nodes")
    )
    assert model_output.read_text() == nodes_output.read_text()

    run(
        "stream-score {feature_names} {out}/model {checklists_inbox} {out}/live --output {out}/predictions"
    )
    run("merge checklists {checklists_inbox} {out}/current --output {out}/events")
    predictions_df, events_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("predictions", "events")
    )
    assert sorted(predictions_df.select("row_id").collect()) == sorted(
        events_df.select("row_id").collect()
    )


def test_end_to_end_run_from_stored_line_table(run):
    assert "903 lines" in run("load-lines {labeled_lines} {out}/lines")
    assert "203 lines" in run(
        "follow-lines {unlabeled_lines} {out}/followed --output {out}/snapshot"
    )
    assert "answers in" in run(
        "run {out}/lines {out}/snapshot {feature_names} {out}/work --allow C5"
    )


def test_downstream_commands_read_prepared_output_without_data_loss(
    spark, run, tmp_path
):
    run("prepare {labeled_lines} {out}/raw")
    with pytest.raises(ValueError, match="--first-line-header"):
        run("train {out}/raw/prepared {out}/table {feature_names} {out}/model")
    run("impute {out}/raw/prepared {out}/filled --first-line-header")
    run("compact {out}/filled/table {out}/merged --first-line-header")
    run("load-doubles {out}/merged {out}/doubles --first-line-header")
    assert (
        spark.read.parquet(str(tmp_path / "doubles"))
        .where("LATITUDE IS NOT NULL")
        .count()
        == 900
    )
    output = run(
        "train {out}/raw/prepared {out}/table {feature_names} {out}/model --first-line-header --depths 2"
    )
    assert "test accuracy: 0.9" in output


def test_train_prepared_selects_features_only_from_names_file(run, tmp_path):
    (tmp_path / "names").write_text(
        "Species_21: count.\nPOND: deep.\nlatitude:\nAgelaius_phoeniceus: count.\n"
    )
    run("prepare {labeled_lines} {out}/raw")
    output = run(
        "train-prepared {out}/raw/prepared {out}/names {out}/model --depths 2 --parallel-folds 2"
    )
    assert "no usable column: POND\n" in output and "test accuracy: 0.9" in output
    assert json.loads((tmp_path / "model" / "manifest.json").read_text())[
        "features"
    ] == ["species_21", "latitude"]


def test_tidy_lists_stale_directories_from_previous_runs(run, tmp_path):
    for _ in range(2):
        run("merge fill-history {checklists_inbox} {out}")
    stale_dirs = run("tidy fill-history {out}").split()
    assert len(stale_dirs) == 2 and all(
        Path(directory).is_dir() for directory in stale_dirs
    )


def test_stream_prepare(spark, run, tmp_path):
    run("stream-prepare {unlabeled_lines}/a.csv {unlabeled_lines_inbox} {out}")
    assert PreparedLinesSink(spark, str(tmp_path)).read().count() == 200


def test_module_entry_point(data_dir, tmp_path):
    program = [sys.executable, "-m", "wingtally", "--master", "local[2]"]
    command = [
        "query",
        "binarize_label",
        data_dir("awkward"),
        "--output",
        tmp_path / "out",
    ]
    subprocess.run(
        [*program, *command], cwd=Path(__file__).parents[1], check=True, timeout=300
    )
    assert list_data_files(tmp_path)
