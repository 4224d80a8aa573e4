"""Tests for classifier chains on held-out texts. The insults and threats here are synthetic nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import make_documents, edge_case_rows, random_text
from tests.support import collect_rows
from wingtally.dataflow import create_small_df
from wingtally.llm.labelled import SampleLimits, sample_labelled_texts
from wingtally.llm.queries import read_table, toxicity_scores
from wingtally.llm.toxicity import ClassifierChain, Link, Terms, predict_out_of_fold

LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def make_labelled_text(rng: random.Random, doc_id: int) -> tuple[tuple, tuple]:
    has_insult = rng.random() < 0.15
    has_threat = rng.random() < 0.15
    words = random_text(rng, rng.choice([10, 60, 400])).split()
    words += rng.sample(["grumbleface", "SNORKWIT!", "“blatherhead”"], 2 * has_insult)
    words += [f"zorch{random_text(rng, 1)}"] * has_threat
    rng.shuffle(words)
    return (doc_id, " ".join(words)), (
        doc_id,
        int(has_insult),
        int(has_threat),
        int(has_insult or has_threat),
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    return tuple(zip(*(make_labelled_text(rng, doc_id) for doc_id in range(600))))


@pytest.fixture(scope="module")
def chain(spark, corpus):
    texts, labels = corpus
    edge_case_labels = [
        labels[0],
        (None, 1, 1, 1),
        (-1, 0, 0, 0),
        (-2, None, None, None),
        (-5, 0, None, 0),
        (9999, 1, 1, 1),
    ]
    labels_df = make_documents(spark, [*labels[:400], *edge_case_labels], LABELS_SCHEMA)
    return ClassifierChain.fit(
        make_documents(spark, [*texts, *edge_case_rows()]),
        labels_df,
        ["insult", "threat", "toxic"],
    )


def test_predicts_all_categories_correctly_on_held_out_texts(spark, corpus, chain):
    predictions = collect_rows(chain.predict(make_documents(spark, corpus[0][400:])))
    assert sorted(
        (doc_id, *(int(score >= 0.5) for score in scores))
        for doc_id, *scores in predictions
    ) == list(corpus[1][400:])


def test_downstream_model_uses_upstream_probabilities(chain):
    assert chain.links["toxic"].context_weights[-2:].min() > 0


def test_removes_long_toxic_text_and_preserves_edge_case_rows(spark, chain):
    long_toxic_row = (
        1,
        f"{random_text(random.Random(2), 20_000)} snorkwit, grumbleface.",
    )
    docs_df = make_documents(spark, [long_toxic_row, long_toxic_row, *edge_case_rows()])
    filtered_df = chain.remove(docs_df, "toxic")
    assert filtered_df.columns == docs_df.columns
    assert sorted(
        map(repr, collect_rows(filtered_df.select("doc_id", "text")))
    ) == sorted(map(repr, edge_case_rows()))
    assert (
        chain.predict(
            docs_df.withColumn("text", lit(b"a\xff\xfe").cast("string"))
        ).count()
        == docs_df.count()
    )


def test_out_of_fold_predictions_do_not_leak_labels():
    """Labels are random and each text appears twelve times, so duplicates across folds would leak labels."""
    rng = random.Random(3)
    terms = Terms.of(
        [pa.record_batch({"text": [random_text(rng, 10) for _ in range(100)] * 12})]
    )
    is_positive = np.array([rng.random() < 0.3 for _ in range(100)] * 12)
    inputs = (terms, terms.context([]), is_positive, np.ones(1200))
    assert Link.fit(*inputs).probabilities(*inputs[:2])[is_positive].mean() > 0.9
    assert predict_out_of_fold(*inputs, folds=4)[is_positive].mean() < 0.4


def test_sample_respects_byte_limit_and_preserves_rare_class(spark):
    docs_df = make_documents(spark, [(i, 50 * "x" + str(i)) for i in range(2000)])
    labels_df = create_small_df(
        spark, [(i, i % 100 == 0) for i in range(2000)], "doc_id long, rare boolean"
    )
    sample = sample_labelled_texts(
        docs_df, labels_df, ["rare"], SampleLimits(rows=200, text_bytes=4000)
    ).collect()
    assert 2000 < sum(len(row["text"]) for row in sample) <= 4000
    assert sum(row["labels"]["rare"] for row in sample) == 20
    assert sum(row["weight"] for row in sample) == pytest.approx(2000)


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    docs_df = make_documents(spark, [(1, "snorkwit")])
    model = ClassifierChain.fit(
        docs_df, create_small_df(spark, [], LABELS_SCHEMA), ["insult", "toxic"]
    )
    assert model.predict(docs_df).first().toxic_score < 0.01
    assert model.predict(docs_df.limit(0)).collect() == []


def test_held_out_recall_and_false_positive_rate(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    model = ClassifierChain.fit(docs_df, labels_df.where("doc_id % 4 > 0"), ["toxic"])
    predictions = collect_rows(
        model.predict(docs_df.where("doc_id % 4 = 0"))
        .join(labels_df, "doc_id")
        .select("toxic", "toxic_score")
    )
    assert np.mean([score >= 0.5 for toxic, score in predictions if toxic]) > 0.8
    assert np.mean([score >= 0.5 for toxic, score in predictions if not toxic]) < 0.01


def test_query_scores_every_document(spark, data_dir):
    actual = toxicity_scores(spark, data_dir("sf0.001")).collect()
    assert sorted(row.doc_id for row in actual) == list(range(200))
    assert {row.toxic for row in actual} == {False, True}
