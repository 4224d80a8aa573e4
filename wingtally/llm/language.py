"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit has a logistic classifier over hashed byte n-grams. Decoding
weights each bit's loss by that classifier's accuracy on the language, then picks the language with the
lowest loss. Codewords differ in about half their bits, so decoding tolerates several classifier errors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wingtally.llm.labelled import (
    SampleLimits,
    sort_by_draw,
    sample_labelled_texts,
    sanitize_texts,
)
from wingtally.llm.words import blocks

UNDETERMINED = "und"

_FEATURE_BITS = 18
_MAX_NGRAM_LENGTH = 4
_MAX_EXHAUSTIVE_LANGUAGES = 6
# Training snippets cycle through these lengths, in characters, so the model also handles short texts.
_SNIPPET_LENGTHS = (24, 64, 160, 400, 1000)
_LEARNING_RATE = 0.3


def build_codewords(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: an exhaustive code for a few languages, otherwise a Hadamard code."""
    rows = np.arange(n_languages)[:, None]
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        bits = np.arange(1, 2 ** max(n_languages - 1, 0)) >> rows & 1
    else:
        bits = (
            np.bitwise_count(rows & np.arange(1, 1 << (n_languages - 1).bit_length()))
            & 1
        )
    return 1 - 2 * bits.astype(np.float32)


def _ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector: hashed byte n-gram indices and the square roots of their relative frequencies."""
    byte_values = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    ngrams = [byte_values.astype(np.uint32)]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | byte_values[offset:])
    hashed = np.concatenate(ngrams)
    hashed *= np.uint32(0x9E3779B1)
    hashed >>= 32 - _FEATURE_BITS
    features, counts = np.unique(hashed, return_counts=True)
    return features, np.sqrt(counts.astype(np.float32) / len(hashed))


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _split_snippets(text: str) -> Iterator[str]:
    start, lengths = 0, cycle(_SNIPPET_LENGTHS)
    while start < len(text):
        end = start + next(lengths)
        yield text[start:end]
        start = end


@dataclass(frozen=True)
class LanguageCode:
    """An ECOC language classifier.

    ``weights`` has one column per bit classifier. ``trust`` holds each language's decoding weights, which sum to 1.
    """

    languages: list[str]
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        limits: SampleLimits = SampleLimits(text_bytes=8 << 20),
    ) -> "LanguageCode":
        """Fit on a sample, capped by ``limits``, of the rows that have an id, a ``lang`` and text containing letters.

        Runs one epoch of AdaGrad over text snippets. Each snippet is evaluated before the update (progressive
        validation), which measures every classifier's per-language accuracy without a holdout set.
        """
        labelled = documents.where(col("lang").isNotNull())
        sample = sort_by_draw(
            sample_labelled_texts(labelled, labelled, ["lang"], limits).toArrow()
        ).to_pylist()
        examples = [
            (snippet, row["labels"]["lang"])
            for row in sample
            for snippet in _split_snippets(row["text"])
        ]
        examples = [example for example in examples if _has_letter(example[0])]
        language_index = {
            language: i
            for i, language in enumerate(sorted({lang for _, lang in examples}))
        }
        codewords = build_codewords(len(language_index))
        weights = np.zeros((1 << _FEATURE_BITS, codewords.shape[1]), np.float32)
        squared_grad_sums = np.full_like(weights, 1e-3)
        n_correct = np.ones(codewords.shape)
        for example_index in np.random.default_rng(0).permutation(len(examples)):
            text, language = examples[example_index]
            (features, values), bits = (
                _ngram_features(text),
                codewords[language_index[language]],
            )
            active_weights = weights.take(features, axis=0)
            signed_margins = bits * (values @ active_weights)
            n_correct[language_index[language]] += signed_margins > 0
            gradient = np.outer(values, bits * (np.tanh(signed_margins / 2) - 1) / 2)
            squared_grad_sums[features] = updated_sums = (
                squared_grad_sums.take(features, axis=0) + gradient * gradient
            )
            weights[features] = active_weights - _LEARNING_RATE * gradient / np.sqrt(
                updated_sums
            )
        return cls(
            list(language_index),
            weights,
            n_correct / np.maximum(n_correct.sum(axis=1, keepdims=True), 1),
        )

    def predict(self, documents: DataFrame, min_score_gap: float = 0.5) -> DataFrame:
        """Classify each row's full text, returning ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

        A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. Ties go to the
        first language in code point order. Texts that are null or have no letters are labelled ``und``, scored
        0 and marked ambiguous, as is every text if the model has no languages. Null and duplicate ids are
        passed through.
        """
        labels = np.array([*self.languages, UNDETERMINED])
        decoding_weights = self.trust
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(self.weights)

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                texts = block["text"].to_pylist()
                is_scorable = np.array(
                    [len(decoding_weights) > 0 and _has_letter(text) for text in texts]
                )
                margins = np.zeros((len(texts), decoding_weights.shape[1]))
                for row in np.flatnonzero(is_scorable):
                    features, values = _ngram_features(texts[row])
                    margins[row] = values @ broadcast_weights.value.take(
                        features, axis=0
                    )
                scores = np.pad(
                    decode(margins, decoding_weights) * is_scorable[:, None],
                    ((0, 0), (0, 2)),
                )
                second_score, top_score = np.sort(scores, axis=1)[:, -2:].T
                predictions = labels[np.where(is_scorable, scores.argmax(axis=1), -1)]
                columns = [
                    block["doc_id"],
                    predictions,
                    top_score,
                    top_score - second_score < min_score_gap,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "lang_pred", "score", "ambiguous"]
                )

        schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
        return sanitize_texts(documents).mapInArrow(predict_batches, schema)


def decode(margins: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute language probabilities, one row per text, from each codeword's weighted logistic loss."""
    positive = build_codewords(len(weights)) > 0
    loss = (
        np.logaddexp(0, -margins) @ (weights * positive).T
        + np.logaddexp(0, margins) @ (weights * ~positive).T
    )
    # Two codewords differ in half their bits, so twice the difference in loss is their mean log odds.
    odds = np.exp(2 * (loss.min(axis=1, keepdims=True, initial=np.inf) - loss))
    return odds / odds.sum(axis=1, keepdims=True)
