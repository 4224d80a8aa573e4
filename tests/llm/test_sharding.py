"""Tests that shards are complete, ordered and balanced, even when a hot key accounts for a third of the rows."""

import random
import zlib
from collections import Counter

from pyspark.sql.functions import col, lit

from tests.llm.corpus import run_corpus_sql, make_documents, edge_case_rows, random_text
from tests.support import assert_same_rows, collect_rows
from wingtally.llm import sharding
from wingtally.llm.queries import balanced_shards
from wingtally.llm.sharding import assign_shards, write_shards


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int, int]], n_shards: int, tolerance: float
) -> None:
    sizes, counts = Counter(), Counter()
    for shard, slot, size in sorted(assignments):
        assert slot == counts[shard]
        sizes[shard] += size
        counts[shard] += 1
    assert sorted(sizes) == list(range(n_shards))
    assert all(
        abs(size * n_shards / sizes.total() - 1) <= tolerance for size in sizes.values()
    )


def test_splits_hot_key_and_colocates_small_groups(spark):
    rng = random.Random(1)
    hot_text = random_text(rng, 30)
    other_texts = [random_text(rng, rng.choice([3, 10, 80])) for _ in range(2000)]
    actual = assign_shards(
        make_documents(spark, enumerate(2 * other_texts + 2000 * [hot_text])),
        8,
        ranges_per_shard=32,
    ).collect()
    assert sorted(row.doc_id for row in actual) == list(range(6000))
    assert_balanced_and_contiguous(
        [(row.shard, row.slot, len(row.text) + 1) for row in actual], 8, 0.05
    )
    assert (
        len({(row.text, row.shard) for row in actual if row.text != hot_text}) == 2000
    )


def test_range_partitions_by_custom_key(spark):
    rng = random.Random(2)
    docs_df = make_documents(
        spark,
        [
            (i, None if i % 3 == 0 else random_text(rng, 1, "aé沼🐦￮"))
            for i in range(900)
        ],
    )
    actual = (
        assign_shards(docs_df, 5, key=col("text"), size=lit(1))
        .orderBy("shard", "slot")
        .collect()
    )
    assert [row.text or "" for row in actual] == sorted(
        row.text or "" for row in actual
    )
    assert_balanced_and_contiguous(
        [(row.shard, row.slot, 1) for row in actual], 5, 0.02
    )


def test_oversized_ranges_are_split_again(spark, monkeypatch):
    keys_df = spark.range(20_000).selectExpr("id AS key", "id AS tie", "1L AS size")
    original_fn = sharding._quantile_splitters
    skewed_stubs = iter([lambda *_: {(True, 500, 0)}])
    monkeypatch.setattr(
        sharding,
        "_quantile_splitters",
        lambda *args: next(skewed_stubs, original_fn)(*args),
    )
    _, ranges = sharding._choose_ranges(keys_df, target=1000, seed=0)
    assert sum(row.size for row in ranges) == 20_000
    assert max(row.size for row in ranges) <= 2000


def test_edge_case_rows_round_trip_through_written_shards(spark, tmp_path):
    sharded_df = assign_shards(make_documents(spark, edge_case_rows()), 3)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=2)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        collect_rows(written_df.select("doc_id", "text", "key")),
        [(*row, "extra") for row in edge_case_rows()],
    )
    assert written_df.select("shard", "slot").distinct().count() == len(
        edge_case_rows()
    )


def test_empty_table(spark):
    assert assign_shards(make_documents(spark, []), 4).collect() == []


def test_query_assigns_all_documents_to_balanced_shards(spark, data_dir):
    actual = balanced_shards(spark, data_dir("sf0.1")).collect()
    texts = run_corpus_sql(
        data_dir("sf0.1"), "SELECT doc_id, encode(text) FROM documents"
    )
    assert sorted(row[:4] for row in actual) == sorted(
        (doc_id, len(raw) + 1, zlib.crc32(raw), "bytes") for doc_id, raw in texts
    )
    assert_balanced_and_contiguous(
        [(row.shard, row.slot, row.size) for row in actual], 16, 0.05
    )
