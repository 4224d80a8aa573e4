"""Test the one-bit quantized index against brute-force nearest neighbour search."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import run_corpus_sql, make_documents
from tests.support import assert_same_rows, collect_rows
from wingtally.llm.neighbours import OneBitIndex, Quantizer
from wingtally.llm.queries import nearest_embeddings

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector)
        for vec_id, vector in vectors.items()
    }
    neighbours = []
    for query_id in query_ids:
        ranked = sorted(
            (-float(unit_vector @ unit_vectors[query_id]), vec_id)
            for vec_id, unit_vector in unit_vectors.items()
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[0:3:2] for row in actual} & {row[0:3:2] for row in expected}) / len(
        expected
    )


def test_similarity_estimates_are_unbiased_with_calibrated_standard_errors():
    vectors = np.random.default_rng(1).normal(0.3, 1, (2000, 48))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantizer = Quantizer({48: unit_vectors.mean(axis=0)}, 256, 0)
    codes = pa.table(quantizer.encode(unit_vectors[50:]))
    estimates, std_errors = map(
        np.array, zip(*quantizer.estimates(unit_vectors[:50], codes))
    )
    z_scores = (estimates - unit_vectors[:50] @ unit_vectors[50:].T) / std_errors
    assert len(codes["code"][0].as_py()) == 32
    assert (z_scores.mean(), z_scores.std()) == pytest.approx((0, 1), abs=0.1)
    assert std_errors.max() < 0.08


def test_search_across_tiles_with_duplicate_vectors(spark):
    random_vectors = np.random.default_rng(2).normal(size=(600, 16)).tolist()
    vectors = {
        vec_id: random_vectors[0 if vec_id % 3 == 0 else vec_id]
        for vec_id in range(600)
    }
    embeddings_df = make_documents(spark, vectors.items(), SCHEMA)
    actual = collect_rows(
        OneBitIndex.build(embeddings_df).search(
            embeddings_df.where("vec_id < 250"), k=5, tile_rows=200
        )
    )
    expected = brute_force_neighbours(vectors, list(range(250)), 5)
    assert recall(actual, expected) >= 0.99
    assert_same_rows(
        [row for row in actual if row[0] % 3 == 0],
        [row for row in expected if row[0] % 3 == 0],
    )


def test_search_skips_invalid_vectors_and_handles_extreme_magnitudes(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [1.0, -inf]]
    valid_rows = [
        (1, [1e300, 0.0]),
        (2, [3e-310, 0.0]),
        (2, [3e-310, 0.0]),
        (3, [3.0, 4.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    embeddings_df = make_documents(
        spark,
        [*enumerate(invalid_vectors, 10), (None, [1.0, 0.0]), *valid_rows],
        SCHEMA,
    )
    assert_same_rows(
        collect_rows(OneBitIndex.build(embeddings_df).search(embeddings_df, k=5)),
        [
            (1, 1, 2, 1.0),
            (1, 2, 3, 0.6),
            (2, 1, 1, 1.0),
            (2, 2, 3, 0.6),
            (3, 1, 1, 0.6),
            (3, 2, 2, 0.6),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    embeddings_df = make_documents(spark, [], SCHEMA)
    assert OneBitIndex.build(embeddings_df).search(embeddings_df, k=5).collect() == []


def test_recall_on_supplied_dataset(spark, data_dir):
    vectors = dict(
        run_corpus_sql(data_dir("sf0.1"), "SELECT vec_id, embedding FROM embeddings")
    )
    neighbours_df = nearest_embeddings(spark, data_dir("sf0.1"))
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(
            collect_rows(neighbours_df),
            brute_force_neighbours(
                vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
            ),
        )
        >= 0.99
    )
