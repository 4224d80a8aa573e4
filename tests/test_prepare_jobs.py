"""Test the output written by the data preparation and ingestion jobs."""

import gzip
from pathlib import Path

import pytest

from tests import datasets
from tests.support import (
    assert_binomial,
    make_line_table,
    read_raw_records,
    collect_rows,
    sql,
)
from wingtally.plans.cleaning import PREPARE_TRAINING_LINES_SQL, prepare_training_sample
from wingtally.sources.file_table import LineStore
from wingtally.sources.lines import LineTable

# Synthetic input batch. The second file has no header, and two lines are deliberately corrupt.
HEADER = "SAMPLING_EVENT_ID,LATITUDE,COUNTY,Agelaius_phoeniceus,ELEV_GT,REMARKS"
FILES = {
    "a.csv": [HEADER, "S1,24.5,Xeric,X,3,z", "S002,?,La?e, X,?,z", "S5,1"],
    "b.csv": ["S3,18.5,b,3,0,z", "S4,20,b,many,0,"],
}


@pytest.fixture
def source(tmp_path):
    return datasets.write_text_files(tmp_path / "raw", datasets.make_line_rows(FILES))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_training_sample_is_deterministic_subset_of_prepared_lines(spark, tmp_path):
    lines = datasets.make_line_rows({"a.csv": FILES["a.csv"] * 3000})
    folder = datasets.write_tables(tmp_path, labeled_lines=lines)
    header, *sample = sorted(collect_rows(prepare_training_sample(spark, folder)))
    assert header == (1, "COUNTY,Agelaius_phoeniceus,ELEV_GT")
    assert sample and set(sample) < set(
        sql(folder, PREPARE_TRAINING_LINES_SQL).fetchall()
    )
    assert_binomial(
        len(sample), len(read_raw_records(folder, "labeled_lines")[1]), 0.005
    )
    assert sorted(collect_rows(prepare_training_sample(spark, folder))) == [
        header,
        *sample,
    ]


def test_line_store_handles_added_reordered_and_touched_files(spark, tmp_path, output):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()

    def ingest_and_read() -> dict[tuple, tuple]:
        LineStore(spark, output).follow(str(input_dir))
        rows = LineStore(spark, output).read().collect()
        assert len({row.line_id for row in rows}) == len(rows)
        return {
            (row.file_name.rpartition("/")[2][0], row.line_no): (
                row.line_text,
                row.line_id,
            )
            for row in rows
        }

    (input_dir / "a[1].txt").write_text("one\ntwo\n")
    (input_dir / "c.txt").write_text("same\n\n")
    before = ingest_and_read()
    (input_dir / "a[1].txt").write_text("two\none\n")
    (input_dir / "b.gz").write_bytes(gzip.compress(b"new\n"))
    (input_dir / "c.txt").touch()
    after = ingest_and_read()
    assert [after[key][0] for key in sorted(after)] == ["two", "one", "new", "same", ""]
    assert after["c", 2] == before["c", 2]
    assert ingest_and_read() == after


def test_first_line_is_header_and_must_match_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"A,B\r\n1,x\ry\r\nA,B\r\n")
    (tmp_path / "b.csv").write_text("A,B\nSAMPLING_EVENT_ID,2\nshort\n")
    table = LineTable.read_by_first_line(spark, str(tmp_path))
    assert table.header.names == ("A", "B")
    assert sorted(row.line_text for row in table.records().rows.collect()) == [
        "1,x\ry",
        "A,B",
        "SAMPLING_EVENT_ID,2",
    ]
    (tmp_path / "c.csv").write_text("B,A\n")
    with pytest.raises(ValueError, match="c.csv opens with another line"):
        LineTable.read_by_first_line(spark, str(tmp_path))
