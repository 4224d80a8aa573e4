"""Tests for reading raw text, writing output files with headers, and managing scratch directories."""

import bz2
import csv
import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import (
    LARGE_INPUT_CONF,
    with_row_counter,
    list_data_files,
    interrupt,
    make_line_table,
    collect_rows,
    settings,
)
from wingtally import storage
from wingtally.sources import single_file
from wingtally.sources.lines import read_lines
from wingtally.sources.names import read_features
from wingtally.sources.single_file import write_single_file


@pytest.fixture(params=["shared mount", "concatenating", "any other"])
def file_system(request, spark, monkeypatch):
    """Simulate each type of file system using local directories."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    raw_fs_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    if request.param == "concatenating":
        for key, value in raw_fs_conf.items():
            hadoop_conf.set(key, value)
    if request.param == "shared mount":
        spark.conf.set(single_file.SHARED_MOUNT, "true")
    else:
        monkeypatch.setattr(single_file, "_copy_side_by_side", interrupt)
    assert storage.can_concatenate(spark, "any") == (request.param == "concatenating")
    yield
    spark.conf.unset(single_file.SHARED_MOUNT)
    for key in raw_fs_conf:
        hadoop_conf.unset(key)


@pytest.mark.parametrize(
    "changes", [{}, LARGE_INPUT_CONF], ids=["whole files", "many splits"]
)
def test_text_lines_are_numbered_across_files_and_splits(spark, tmp_path, changes):
    lines = [f"S{i},é🐦" if i % 7 else "" for i in range(3000)]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines[:2000]).encode())
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress("\n".join([*lines[2000:2500], ""]).encode())
    )
    (tmp_path / "c.csv").touch()
    (tmp_path / "d.csv.bz2").write_bytes(
        bz2.compress("\n".join([*lines[2500:], ""]).encode())
    )
    with settings(spark, changes):
        numbered_lines = collect_rows(
            read_lines(spark, str(tmp_path)).select("line_id", "line_text")
        )
    assert sorted(numbered_lines) == list(enumerate(lines, 1))


def test_read_features_excludes_target_and_logs_ignored_names(spark, tmp_path, caplog):
    names_file = tmp_path / "features.names"
    names_file.write_text(
        "EFFORT_HRS: continuous.\nBCR: discrete.\nAgelaius_phoeniceus: continuous.\n\n latitude\nbcr:"
    )
    assert read_features(spark, str(names_file)) == ("bcr", "latitude")
    assert caplog.messages == ["listed names that are no usable column: EFFORT_HRS"]
    assert read_features(
        spark, str(names_file), ["Effort_Hrs", "Agelaius_phoeniceus"]
    ) == ("effort_hrs", "bcr", "latitude")


@pytest.mark.usefixtures("file_system")
def test_single_file_writes_header_and_ordered_rows_without_recomputation(
    spark, tmp_path
):
    lines_df = (
        spark.range(-500, 500)
        .repartition(5)
        .selectExpr("id AS line_id", "concat('é', id) AS line_text")
    )
    lines_df, row_counter = with_row_counter(lines_df)
    with settings(spark, LARGE_INPUT_CONF):
        write_single_file(lines_df, "heading", str(tmp_path / "o ut"))
    assert row_counter.value == 1000
    [file] = list_data_files(tmp_path)
    assert file.read_text().splitlines() == [
        "heading",
        *(f"é{i}" for i in range(-500, 500)),
    ]
    assert spark.read.text(str(file)).count() == 1001
    assert [path.name for path in tmp_path.iterdir()] == ["o ut"]


def test_single_file_write_cleans_up_on_failure(spark, tmp_path):
    lines_df = spark.range(10).selectExpr(
        "id AS line_id", "string(assert_true(id < 9)) AS line_text"
    )
    with pytest.raises(SparkRuntimeException):
        write_single_file(lines_df, "heading", str(tmp_path / "out"))
    assert list(tmp_path.iterdir()) == []


def test_cluster_scratch_path_requires_shared_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    stub_session = SimpleNamespace(
        sparkContext=stub_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert storage.new_scratch_path(stub_session, "table").startswith(
        "hdfs:///shared/wingtally-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(
            SimpleNamespace(sparkContext=stub_context, conf={}), "table"
        )


def test_remove_scratch_preserves_directories_of_other_applications(spark):
    scratch_dir = Path(
        storage.to_local_path(spark, storage.new_scratch_path(spark, "table"))
    )
    other_app_dir = scratch_dir.parents[1] / storage.unique_name("wingtally")
    for directory in (scratch_dir, other_app_dir):
        directory.mkdir(parents=True)
    storage.remove_scratch(spark)
    assert (scratch_dir.exists(), other_app_dir.exists()) == (False, True)
