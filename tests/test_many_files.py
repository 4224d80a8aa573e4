"""Test incremental ingestion of a directory of many small files, using synthetic data."""

import gzip

import pytest

from tests.support import SimulatedInterruption, interrupt, collect_rows, settings
from wingtally.dataflow import many_small_files
from wingtally.sources.file_table import LineStore


def test_task_count_scales_with_input_size_not_file_count(spark, tmp_path):
    sc = spark.sparkContext
    input_dir = tmp_path / "inbox"
    max_tasks = 2 * max(sc.defaultParallelism, 8)
    file_numbers = range(20 * max_tasks)
    input_dir.mkdir()
    for file_no in file_numbers:
        (input_dir / f"{file_no}.txt.gz").write_bytes(
            gzip.compress(f"{file_no} 1\n{file_no} 2\n".encode())
        )
    table = LineStore(spark, str(tmp_path / "table"))
    tracker = sc.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        table.follow(str(input_dir))
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in set(tracker.getJobIdsForGroup()) - previous_job_ids
    ]
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= max_tasks
    expected = [
        (f"{file_no} {line_no}", line_no)
        for file_no in file_numbers
        for line_no in (1, 2)
    ]
    assert sorted(collect_rows(table.read().select("line_text", "line_no"))) == sorted(
        expected
    )


def test_session_config_is_restored_after_failed_read(spark):
    with settings(spark, {"spark.sql.files.openCostInBytes": "12345"}):
        with pytest.raises(SimulatedInterruption), many_small_files(spark):
            interrupt()
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "12345"
