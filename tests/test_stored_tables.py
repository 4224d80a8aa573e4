"""Test persisted tables with replayed batches, out-of-order batches and interrupted writes."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedInterruption,
    assert_same_rows,
    interrupt,
    get_executed_plan,
    collect_rows,
    sql,
)
from wingtally.dataflow import create_small_df
from wingtally.jobs.upserts import CurrentChecklists, FillHistory, LatestPredictions
from wingtally.operators.versions import split_by_period
from wingtally.sources.journal import Journal, JobCheckpoints
from wingtally.sources.merged_table import MergedTable
from wingtally.sources.tables import read_table


def make_sum_table(spark, root, **options) -> MergedTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    return MergedTable(
        spark, str(root), "key int, amount bigint", sum_by_key, **options
    )


def make_amounts(spark, ids):
    return create_small_df(
        spark,
        [(row_id, row_id % 2, 1) for row_id in ids],
        "id bigint, key int, amount bigint",
    )


def test_small_merges_do_not_rewrite_large_table(spark, tmp_path):
    table = make_sum_table(spark, tmp_path, rewrite_limit_bytes=0)
    table.merge(spark.range(50_000).selectExpr("int(id) AS key", "1L AS amount"))
    [base_folder] = table.live_folders()
    for _ in range(8):
        table.merge(make_amounts(spark, [0]))
    assert table.live_folders()[0] == base_folder
    assert len(table.live_folders()) <= 2 + math.log2(8)
    before = sorted(collect_rows(table.read()))
    assert before[:2] == [(0, 9), (1, 1)]

    table.compact()
    assert sorted(collect_rows(table.read())) == before
    assert "Exchange" not in get_executed_plan(table.read())


def test_merge_once_deduplicates_ids_across_overlapping_batches(spark, tmp_path):
    for ids in ([0, 2, 4], [1, 3], [3, 4, 5], [], [0, 2, 4]):
        make_sum_table(spark, tmp_path, rewrite_limit_bytes=0).merge_once(
            make_amounts(spark, ids), "id"
        )
    assert sorted(collect_rows(make_sum_table(spark, tmp_path).read())) == [
        (0, 3),
        (1, 3),
    ]


def test_late_duplicate_lookup_scans_only_its_bucket(spark, tmp_path):
    table = make_sum_table(spark, tmp_path)
    table.merge_once(
        spark.range(1_000_000).selectExpr("id", "0 AS key", "1L AS amount"), "id"
    )
    batch_df = make_amounts(spark, [4, 999_998, 1_000_002])
    seen_ids_df = table.seen_near(batch_df.select("id"))
    assert sorted(row.id for row in seen_ids_df.collect()) == [4, 999_998, 999_999]
    scan = seen_ids_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2 * 2**16
    table.merge_once(batch_df, "id")
    assert collect_rows(table.read()) == [(0, 1_000_001)]


def test_merge_once_deduplicates_sparse_ids(spark, tmp_path):
    ids = [-(2**63), 2**63 - 1, *range(0, 2**30, 2**22)]
    for _ in range(2):
        make_sum_table(spark, tmp_path).merge_once(make_amounts(spark, ids), "id")
    assert sorted(collect_rows(make_sum_table(spark, tmp_path).read())) == [
        (0, 257),
        (1, 1),
    ]


def test_long_running_writer_removes_only_its_own_superseded_folders(spark, tmp_path):
    make_sum_table(spark, tmp_path).merge_once(make_amounts(spark, [0]), "id")
    existing_folders = set(tmp_path.glob("*-*"))
    table = make_sum_table(spark, tmp_path)
    for batch_no in range(1, 21):
        table.merge_once(make_amounts(spark, [2 * batch_no]), "id")
        assert len(set(tmp_path.glob("*-*")) - existing_folders) <= 4
    assert collect_rows(table.read()) == [(0, 21)]
    assert set(map(str, existing_folders)) < set(table.unused_folders())


def test_interrupted_merge_preserves_last_committed_version(
    spark, tmp_path, monkeypatch
):
    make_sum_table(spark, tmp_path).merge_once(make_amounts(spark, [0]), "id")
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(Journal, "commit", interrupt)
        make_sum_table(spark, tmp_path).merge_once(make_amounts(spark, [2]), "id")
    assert collect_rows(make_sum_table(spark, tmp_path).read()) == [(0, 1)]
    make_sum_table(spark, tmp_path).merge_once(make_amounts(spark, [2]), "id")
    assert collect_rows(make_sum_table(spark, tmp_path).read()) == [(0, 2)]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.commit(owner="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(owner="second")
    assert second_writer.latest() == {"owner": "first"}


def test_checkpoint_folder_with_different_inputs_is_rejected(spark, tmp_path):
    JobCheckpoints(spark, str(tmp_path), {"source": "a"}).run(
        "stage", lambda folder: None
    )
    with pytest.raises(ValueError, match="other inputs"):
        JobCheckpoints(spark, str(tmp_path), {"source": "b"})


@pytest.mark.parametrize(
    ("kind", "table", "instant", "unit"),
    [
        (CurrentChecklists, "checklists", "received_at", "year"),
        (FillHistory, "checklists", "received_at", "quarter"),
        (LatestPredictions, "prediction_log", "logged_at", "week"),
    ],
)
def test_upserts_are_idempotent_and_order_independent(
    spark, data_dir, tmp_path, kind, table, instant, unit
):
    df = read_table(spark, data_dir("awkward"), table)
    full_load_table = kind(spark, str(tmp_path / "at-once"))
    full_load_table.merge(df)
    batches = split_by_period(df, instant, unit)
    assert len(batches) > 1
    for batch_df in [*reversed(batches), batches[-1]]:
        kind(spark, str(tmp_path / "piecewise")).merge(batch_df)
    assert_same_rows(
        collect_rows(kind(spark, str(tmp_path / "piecewise")).read()),
        collect_rows(full_load_table.read()),
    )


def test_checklist_upsert_preserves_columns_and_quarantines_null_ids(
    spark, data_dir, tmp_path
):
    folder = data_dir("awkward")
    df = read_table(spark, folder, "checklists")
    table = CurrentChecklists(spark, str(tmp_path))
    table.merge(df)
    table.merge(df)
    assert table.read().columns == [*df.columns, "n_versions"]
    null_id_rows = sql(
        folder, "SELECT row_id FROM checklists WHERE sampling_event_id IS NULL"
    ).fetchall()
    assert null_id_rows
    assert_same_rows(collect_rows(table.without_id().select("row_id")), null_id_rows)
