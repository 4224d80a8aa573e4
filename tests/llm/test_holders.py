"""Test first-occurrence lookup on synthetic keys partitioned into many more buckets than tasks."""

import numpy as np
import pyarrow as pa

from tests.support import collect_rows
from wingtally.llm.holders import Buckets
from wingtally.llm.words import mix64


def test_many_buckets_share_tasks_and_use_large_batches(spark):
    buckets = Buckets.holding(spark, 1_000_000_000)
    assert (buckets.count, buckets.tasks) == (2000, 250)
    batches = ({"doc_id": np.arange(100_000)} for _ in range(25))
    assert [
        len(batch["doc_id"]) for batch in buckets._gathered(batches, {"doc_id": "<i8"})
    ] == [10**6, 10**6, 500_000]


def test_finds_first_occurrence_per_key_when_buckets_share_a_task(spark):
    def make_keyed_records(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield {
                "key": mix64((ids % 700).astype(np.uint64)),
                "doc_id": ids,
                "at": ids + 1,
            }

    def to_record_batch(records):
        return pa.record_batch(
            {name: records[name] for name in ("doc_id", "source_doc_id", "source_at")}
        )

    fields = {"doc_id": "<i8", "at": "<i4"}
    schema = "doc_id long, source_doc_id long, source_at int"
    result_df = Buckets(40, 4).first_holders(
        spark.range(1000), make_keyed_records, fields, to_record_batch, schema
    )
    assert sorted(collect_rows(result_df)) == [
        (doc_id, doc_id % 700, doc_id % 700 + 1)
        for doc_id in range(1000)
        if doc_id % 700 < 300
    ]
