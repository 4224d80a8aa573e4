"""Test error-correcting output codes and language identification on held-out texts."""

import random
import string
from statistics import fmean

import numpy as np
import pytest

from tests.llm.corpus import run_corpus_sql, make_documents, edge_case_rows, random_text
from wingtally.llm.language import LanguageCode, build_codewords, decode
from wingtally.llm.queries import predicted_languages

SCHEMA = "doc_id long, text string, lang string"


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decode_corrects_single_bit_errors(languages):
    codewords = build_codewords(languages)
    bit_weights = np.full(codewords.shape, 1 / codewords.shape[1])
    for flip_mask in 1 - 2 * np.eye(codewords.shape[1]):
        assert decode(3 * codewords * flip_mask, bit_weights).argmax(
            axis=1
        ).tolist() == list(range(languages))


def test_decode_downweights_unreliable_bits():
    margins = build_codewords(3)[[0]] * [-9, 2, 2]
    assert decode(margins, np.full((3, 3), 1 / 3)).argmax() != 0
    assert decode(margins, np.tile([0.02, 0.49, 0.49], (3, 1))).argmax() == 0


def test_predict_handles_nine_languages_mixed_text_and_edge_cases(spark):
    rng = random.Random(1)
    alphabets = {
        f"l{i}": "".join(rng.sample(string.ascii_lowercase + "äéñжя沼", 8))
        for i in range(9)
    }
    train_rows = [
        (doc_id, random_text(rng, 120, alphabets[lang]), lang)
        for doc_id, lang in enumerate([*alphabets] * 20)
    ]
    model = LanguageCode.fit(
        make_documents(
            spark,
            [*train_rows, (500, None, "l0"), (501, "?", "xx"), (502, "abc", None)],
            SCHEMA,
        )
    )
    assert model.languages == list(alphabets)

    held_out_rows = [
        (doc_id, random_text(rng, 30, alphabet).upper())
        for doc_id, alphabet in enumerate(alphabets.values())
    ]
    mixed_language_row = (
        20,
        f"{random_text(rng, 500, alphabets['l1'])} {random_text(rng, 5000, alphabets['l2'])}",
    )
    predictions = model.predict(
        make_documents(
            spark, [*held_out_rows, mixed_language_row, (21, "ไทย"), *edge_case_rows()]
        )
    ).collect()
    predictions_by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == 11 + len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [
        (predictions_by_id[doc_id].lang_pred, predictions_by_id[doc_id].ambiguous)
        for doc_id in range(9)
    ] == [(lang, False) for lang in alphabets]
    assert predictions_by_id[20].lang_pred == "l2"
    assert (
        predictions_by_id[21].ambiguous and predictions_by_id[21].lang_pred in alphabets
    )
    assert {predictions_by_id[doc_id][1:] for doc_id in (-1, -2, -3, -5)} == {
        ("und", 0.0, True)
    }


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, True)), ([(1, "abc", "en")], ("en", 1.0, False))],
)
def test_fit_with_fewer_than_two_languages(spark, rows, expected):
    model = LanguageCode.fit(make_documents(spark, rows, SCHEMA))
    assert model.predict(make_documents(spark, [(1, "xyz")])).first()[1:] == expected
    assert model.predict(make_documents(spark, [])).collect() == []


def test_held_out_accuracy_on_supplied_dataset(spark, data_dir):
    labels_by_id = dict(
        run_corpus_sql(data_dir("sf0.01"), "SELECT doc_id, lang FROM documents")
    )
    predictions = predicted_languages(spark, data_dir("sf0.01")).collect()
    assert len(predictions) == len(labels_by_id)
    assert (
        fmean(
            row.lang_pred == labels_by_id[row.doc_id]
            for row in predictions
            if row.held_out
        )
        > 0.95
    )
