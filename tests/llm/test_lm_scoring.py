"""Test the attention model and the unigram baseline against reference implementations."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    run_corpus_sql,
    make_documents,
    edge_case_rows,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from wingtally.llm.attention import AttentionModel, ModelShape
from wingtally.llm.lm_scoring import compute_attention_scores
from wingtally.llm.queries import language_model_scores
from wingtally.llm.unigram import compute_unigram_scores


@pytest.fixture
def model():
    untrained_model = AttentionModel.untrained(
        np.arange(1, 12), ModelShape(window=6, stride=4, width=5, classes=4)
    )
    return untrained_model.with_weights(
        np.random.default_rng(1).normal(0, 0.5, len(untrained_model.flat_weights()))
    )


def reference_log_probability(
    model: AttentionModel, context: list[int], target: int, position_offset: int = 0
) -> float:
    weights = model.weights
    embeddings = (
        weights["embedding"][context]
        + weights["position"][position_offset : position_offset + len(context)]
    )
    attention = np.exp(embeddings @ (embeddings[-1] @ weights["query"]))
    hidden = embeddings[-1] + np.tanh(
        attention / attention.sum() @ embeddings @ weights["value"]
    )
    exp_logits = np.exp(weights["output"] @ hidden + weights["bias"][:, 0])
    return (
        math.log(exp_logits[model.class_of[target]] / exp_logits.sum())
        + model.log_share[target]
    )


def reference_unigram_scores(rows: list[tuple], is_training_doc) -> list[tuple]:
    tokenized_docs = [(doc_id, [*split_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training_doc(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    scores = [
        sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        for _, tokens in tokenized_docs
    ]
    return [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            score,
        )
        for (doc_id, tokens), score in zip(tokenized_docs, scores, strict=True)
    ]


def test_overlapping_windows_score_each_token_once_using_its_document_context(model):
    rng = random.Random(2)
    sequences = [
        [*rng.choices(range(10), k=length), model.end_id]
        for length in (0, 3, 4, 700, 7, 0)
    ]
    expected = []
    for sequence in sequences:
        for position, target in enumerate(sequence):
            window_start = position // 4 * 4 - 2
            context = [model.end_id, *sequence][max(window_start, 0) : position + 1]
            expected.append(
                reference_log_probability(model, context, target, max(-window_start, 0))
            )
    log_probs = model.token_log_probabilities(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    assert log_probs == pytest.approx(expected)


def test_next_token_probabilities_sum_to_one(model):
    log_probs = [
        model.token_log_probabilities(np.array([3, 1, 4, token]), np.array([0, 4]))[-1]
        for token in range(11)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(model):
    inputs, targets = np.random.default_rng(3).integers(0, 11, (2, 3, 6))

    def compute_loss(flat_weights: np.ndarray) -> float:
        perturbed_model = model.with_weights(flat_weights)
        return -sum(
            reference_log_probability(
                perturbed_model, inputs[w, : t + 1], targets[w, t]
            )
            for w, t in np.ndindex(3, 6)
        )

    token_ids, gradients = model.gradients(inputs, targets)
    embedding_grad = np.zeros_like(model.weights["embedding"])
    embedding_grad[token_ids] = gradients["embedding"]
    analytic_grad = np.concatenate(
        [grad.ravel() for grad in (gradients | {"embedding": embedding_grad}).values()]
    )
    flat_weights = model.flat_weights()
    numerical_grad = [
        (compute_loss(flat_weights + step) - compute_loss(flat_weights - step)) / 2e-5
        for step in 1e-5 * np.eye(len(flat_weights))
    ]
    assert analytic_grad == pytest.approx(numerical_grad, abs=1e-6)


def test_attention_learns_context_beyond_previous_token():
    """Filler tokens are interleaved with long runs of one token, so the previous token alone is not predictive."""
    content_ids = np.repeat(np.random.default_rng(4).integers(1, 5, 15_000), 40)
    token_ids = np.stack([content_ids, np.zeros_like(content_ids)], axis=1).ravel()
    trained_model = AttentionModel.untrained(
        np.bincount(token_ids, minlength=6), ModelShape()
    ).trained_on(token_ids[4000:], rate=0.1)
    assert (
        np.exp(
            trained_model.token_log_probabilities(
                token_ids[:4000], np.array([0, 4000])
            )[::2].mean()
        )
        > 0.5
    )


def test_model_prefers_training_word_order_regardless_of_partitioning(spark):
    words = "one two three four five six seven eight nine ten".split()
    train_rows = [(doc_id, " ".join(words * 60)) for doc_id in range(10, 130)]
    rows = [
        *train_rows,
        (1, " ".join(words * 3)),
        (2, " ".join(words[::-1] * 3)),
        *edge_case_rows(),
    ]
    docs_df = make_documents(spark, rows)
    scoring_kwargs = {
        "learn_from": col("doc_id").between(10, 200),
        "shard_tokens": 30_000,
    }
    scored_rows = collect_rows(compute_attention_scores(docs_df, **scoring_kwargs))
    results_by_id = {
        doc_id: (n_tokens, score) for doc_id, n_tokens, score in scored_rows
    }
    assert len(scored_rows) == len(rows)
    assert all(-math.inf < score < 0 for *_, score in scored_rows)
    assert results_by_id[1][0] == results_by_id[2][0] == 31
    assert results_by_id[1][1] > results_by_id[2][1] + 20
    assert results_by_id[-1] == pytest.approx(results_by_id[-2])

    repartitioned_subset_df = docs_df.where(
        "doc_id BETWEEN 10 AND 200 OR doc_id = 1"
    ).repartition(5)
    rescored_row = (
        compute_attention_scores(repartitioned_subset_df, **scoring_kwargs)
        .where("doc_id = 1")
        .first()
    )
    assert rescored_row.score == pytest.approx(results_by_id[1][1], rel=1e-4)


@pytest.mark.parametrize("common_words", [0, 20, 10**6])
def test_unigram_scores_match_reference(spark, common_words):
    rng = random.Random(5)
    rows = [
        *((doc_id, random_text(rng, 40, "abAB")) for doc_id in range(30)),
        *edge_case_rows(),
    ]
    scores_df = compute_unigram_scores(
        make_documents(spark, rows), col("doc_id") < 20, common_words
    )
    assert_same_rows(
        collect_rows(scores_df),
        reference_unigram_scores(
            rows, lambda doc_id: doc_id is not None and doc_id < 20
        ),
    )


def test_scoring_handles_empty_training_set_and_empty_input(spark):
    docs_df = make_documents(spark, [(1, "a")])
    assert collect_rows(compute_unigram_scores(docs_df, lit(False))) == [
        (1, 2, 0, 0, 0.0)
    ]
    assert compute_attention_scores(docs_df, lit(False)).first().score == pytest.approx(
        2 * -math.log10(49_409)
    )
    assert (
        compute_unigram_scores(docs_df.limit(0)).collect()
        == compute_attention_scores(docs_df.limit(0)).collect()
        == []
    )


def test_query_holds_out_one_document_in_seven(spark, data_dir):
    def is_training_doc(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    actual = language_model_scores(spark, data_dir("sf0.001")).collect()
    expected = reference_unigram_scores(
        run_corpus_sql(data_dir("sf0.001"), "SELECT doc_id, text FROM documents"),
        is_training_doc,
    )
    assert_same_rows(
        [row[:6] for row in actual],
        [(row[0], not is_training_doc(row[0]), *row[1:]) for row in expected],
    )
