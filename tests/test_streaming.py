"""Test that streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

import random

import pytest

from tests import datasets
from tests.support import (
    assert_matches_sql,
    read_raw_records,
    collect_rows,
    read_table_rows,
)
from wingtally.plans import streams
from wingtally.sources.lines import find_header
from wingtally.sources.tables import read_table
from wingtally.streaming.files import replay_table, run_streams, read_folder_stream
from wingtally.streaming.lines import PreparedLinesSink


def simulate_file_arrivals(folder: str, table: str, input_dir):
    """Write a table's rows in random order to three files in the input directory, yielding after each file."""
    rows = read_table_rows(folder, table)
    random.Random(1).shuffle(rows)
    input_dir.mkdir()
    for file_no in range(3):
        datasets.write_table(input_dir / f"{file_no}.parquet", table, rows[file_no::3])
        yield file_no


def test_prepared_lines_stream_resumes_and_quarantines_malformed_lines(
    spark, data_dir, tmp_path
):
    folder = data_dir("awkward")
    sink = PreparedLinesSink(spark, str(tmp_path / "job"))
    header = find_header(read_table(spark, folder, "unlabeled_lines"))
    for _ in simulate_file_arrivals(folder, "unlabeled_lines", tmp_path / "inbox"):
        run_streams(
            sink.follow(
                read_folder_stream(spark, str(tmp_path / "inbox"), "unlabeled_lines"),
                header,
            )
        )
    assert_matches_sql(
        sink.read().drop("received_at"), folder, streams.STREAM_PREPARE_LINES_SQL
    )
    _, records = read_raw_records(folder, "unlabeled_lines")
    malformed_lines = [
        (line["line_id"], line["line_text"])
        for line in read_table_rows(folder, "unlabeled_lines")
        if line["line_id"] not in records
        and not line["line_text"].startswith("SAMPLING_EVENT_ID,")
    ]
    assert sorted(
        collect_rows(sink.quarantine().select("line_id", "line_text"))
    ) == sorted(malformed_lines)


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_streams_entire_table_in_multiple_micro_batches(
    spark, data_dir, tmp_path, n_files
):
    rows = read_table_rows(data_dir("awkward"), "checklists")
    folder = tmp_path / "checklists.parquet"
    folder.mkdir()
    for file_no in range(n_files):
        datasets.write_table(
            folder / f"{file_no}.parquet", "checklists", rows[file_no::n_files]
        )
    batch_sizes = []
    writer = replay_table(spark, str(tmp_path), "checklists", ["row_id"]).writeStream
    writer = writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
    run_streams(
        [writer.foreachBatch(lambda batch_df, _: batch_sizes.append(batch_df.count()))]
    )
    assert batch_sizes == [40, 40, 40]
