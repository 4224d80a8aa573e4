"""Tests that sequence packing preserves all tokens and respects capacity limits."""

import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import run_corpus_sql, make_documents, edge_case_rows, random_text
from tests.support import collect_rows
from wingtally.llm.packing import (
    PackingRule,
    assemble_sequences,
    pack_best_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from wingtally.llm.queries import packed_pieces


def reference_pieces(rows: list[tuple], size: int) -> Counter:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces.update(
            (doc_id, i // size, i, ids[i : i + size].tobytes())
            for i in range(0, len(ids), size)
        )
    return pieces


@pytest.mark.parametrize("choice", ["norm", "dot"])
def test_best_fit_respects_capacities_with_bounded_waste(choice):
    lengths = np.sort(np.random.default_rng(1).integers(1, 40, 2000))[::-1]
    rule = PackingRule(100, 6, 3000, choice, (1.0, 1.0, 1.0))
    sequence_ids, offsets = pack_best_fit(lengths, rule)
    usage = np.stack(
        [np.bincount(sequence_ids, lengths**power) for power in (1, 0, 2)], axis=1
    )
    assert (usage <= rule.capacity).all() and (usage == rule.capacity).any(axis=0)[
        :2
    ].all()
    assert len(usage) <= 1.3 * (usage.sum(axis=0) / rule.capacity).max()
    assert all(
        offsets[i] == lengths[:i][sequence_ids[:i] == sequence_ids[i]].sum()
        for i in range(2000)
    )


def test_residual_weights_determine_best_fit():
    lengths = np.array([70, 40, 10, 5])
    assert pack_best_fit(lengths, PackingRule(100, 3))[0].tolist() == [0, 1, 0, 0]
    lengths = np.array([80, 30, 30, 5])
    assert pack_best_fit(lengths, PackingRule(100, 3))[0].tolist() == [0, 1, 1, 0]
    assert pack_best_fit(lengths, PackingRule(100, 3, weights=(0.0, 1.0, 0.0)))[
        0
    ].tolist() == [0, 1, 1, 1]


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="1 to 30 tokens"):
        pack_best_fit(np.array([31]), PackingRule(100, max_attention=900))


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(2)
    rows = [
        *((i, random_text(rng, rng.randrange(150))) for i in range(200)),
        (200, "a " * 255),
        *edge_case_rows(),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents(spark, rows), 256),
        PackingRule(256, 8),
        pool_pieces=150,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        len(row.ids) == 4 * sum(row.lengths) <= 4 * 256 and len(row.doc_ids) <= 8
        for row in sequences.values()
    )
    recovered = Counter(
        (
            *row[:3],
            bytes(
                sequences[row.sequence_id].ids[
                    4 * row.offset : 4 * (row.offset + row.length)
                ]
            ),
        )
        for row in packed_df.collect()
    )
    assert recovered == reference_pieces(rows, 256)


def test_pool_size_is_bounded_with_skewed_doc_ids(spark):
    pieces_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, id, NULL) AS doc_id", "0 AS piece", "1L AS length"
    )
    sizes = [
        row["count"]
        for row in pack_pieces(pieces_df, pool_pieces=300)
        .groupBy("sequence_id")
        .count()
        .collect()
    ]
    assert sum(sizes) == 3000 and max(sizes) <= 600


def test_empty_table(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_into_pieces(make_documents(spark, [])))
        ).collect()
        == []
    )


def test_query_sequence_count_is_within_one_percent_of_optimal(spark, data_dir):
    actual = collect_rows(packed_pieces(spark, data_dir("sf0.01")))
    pieces = reference_pieces(
        run_corpus_sql(data_dir("sf0.01"), "SELECT doc_id, text FROM documents"), 4096
    )
    assert sorted(row[:5] for row in actual) == sorted(
        (*key, len(ids) // 4, zlib.crc32(ids)) for *key, ids in pieces
    )
    assert max(row[3] + row[6] for row in actual) == 4096
    assert len({row[5] for row in actual}) <= math.ceil(
        1.01 * sum(row[3] for row in actual) / 4096
    )
