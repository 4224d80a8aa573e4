"""Classifier chains for multi-label toxicity classification.

Each category has a logistic regression model whose features include a text's words and word prefixes and
the predicted probabilities of all earlier categories. Training uses out-of-fold probabilities, so later
models learn how reliable they are on unseen text. Term features are binary and their weights are
non-negative, so a few toxic words are not diluted by many benign ones.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wingtally.functions.values import quoted
from wingtally.llm.frames import exclude_documents
from wingtally.llm.labelled import (
    SampleLimits,
    sort_by_draw,
    sample_labelled_texts,
    sanitize_texts,
)
from wingtally.llm.words import (
    split_normalized_words,
    blocks,
    is_ascii_alphanumeric,
    concat_text_bytes,
    run_starts,
    mix64,
)

_STEM_BYTE_LENGTHS = range(4, 9)
_MAX_TERMS = 4096
# Critical value of the likelihood ratio test at p = 0.001.
_MIN_CHI_SQUARED = 10.83
_TRAINING_STEPS = 300
_TERM_PENALTY = 0.05
_CONTEXT_PENALTY = 0.5


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def _style_features(texts: pa.Array) -> np.ndarray:
    """Return each text's log-scaled length and its fractions of uppercase letters and ASCII symbols."""
    data, text_offsets = concat_text_bytes(texts)
    codes = np.frombuffer(data, np.uint8)
    lengths = np.diff(text_offsets)
    masks = (
        codes - np.uint8(ord("A")) < 26,
        (codes > 0x20) & (codes < 0x7F) & ~is_ascii_alphanumeric(codes),
    )
    fractions = [
        np.diff(np.searchsorted(np.flatnonzero(mask), text_offsets)) / lengths
        for mask in masks
    ]
    return np.column_stack([np.log1p(lengths / 6000), *fractions])


@dataclass(frozen=True)
class Terms:
    """A sparse document-term matrix: text ``rows[i]`` contains ``keys[columns[i]]``. ``style`` has one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    keys: pd.Index
    style: np.ndarray

    @classmethod
    def of(
        cls, text_blocks: Iterable[pa.RecordBatch], vocabulary: pd.Index | None = None
    ) -> "Terms":
        """Build the matrix from 32-bit hashes of words and word prefixes, restricted to ``vocabulary`` if given."""
        rows = [np.empty(0, np.int32)]
        keys = [np.empty(0, np.uint32)]
        style = np.empty((0, 3))
        for block in text_blocks:
            words = split_normalized_words(block["text"])
            text_indices = words.text_numbers() + len(style)
            lengths = words.ends - words.starts
            occurrences = [(text_indices, words.hashes())]
            for prefix_length in _STEM_BYTE_LENGTHS:
                long_words = np.flatnonzero(lengths > prefix_length)
                occurrences.append(
                    (
                        text_indices[long_words],
                        mix64(words.packed(words.starts[long_words], prefix_length)),
                    )
                )
            term_rows, hashes = map(np.concatenate, zip(*occurrences, strict=True))
            hashes = hashes.astype(np.uint32)
            in_vocabulary = (
                slice(None)
                if vocabulary is None
                else vocabulary.get_indexer(hashes) >= 0
            )
            pairs = np.sort(term_rows[in_vocabulary] << 32 | hashes[in_vocabulary])
            pairs = pairs[run_starts(pairs)]
            rows.append((pairs >> 32).astype(np.int32))
            keys.append(pairs.astype(np.uint32))
            style = np.vstack([style, _style_features(block["text"])])
        columns, unique_keys = pd.factorize(np.concatenate(keys), size_hint=1 << 10)
        return cls(
            np.concatenate(rows), columns.astype(np.int32), pd.Index(unique_keys), style
        )

    def context(self, previous_scores: Sequence[np.ndarray]) -> np.ndarray:
        """Return the dense features: an intercept, the style features and the earlier categories' probabilities."""
        return np.column_stack([np.ones(len(self.style)), self.style, *previous_scores])


@dataclass(frozen=True)
class Link:
    """The logistic regression model for one category in the chain."""

    keys: np.ndarray
    term_weights: np.ndarray
    context_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        terms: Terms,
        context: np.ndarray,
        is_positive: np.ndarray,
        weights: np.ndarray,
    ) -> "Link":
        """Minimize the regularized log loss with projected Adam. Rows with weight 0 are ignored."""
        selected_terms = _select_significant_terms(terms, is_positive, weights > 0)
        feature_indices = np.full(len(terms.keys), -1, np.int32)
        feature_indices[selected_terms] = np.arange(len(selected_terms))
        entries = np.flatnonzero((feature_indices >= 0)[terms.columns])
        rows = terms.rows[entries].astype(int)
        columns = feature_indices[terms.columns[entries]].astype(int)
        n_terms = len(selected_terms)

        coefs = np.zeros(n_terms + context.shape[1])
        coefs[n_terms] = np.log(
            (weights @ is_positive + 1e-9) / (weights @ ~is_positive + 1e-3)
        )
        l2_penalty = np.full(len(coefs), _CONTEXT_PENALTY)
        l2_penalty[: n_terms + 1] = 0
        first_moment, second_moment = np.zeros((2, len(coefs)))
        for step in range(1, _TRAINING_STEPS + 1):
            logits = (
                np.bincount(rows, coefs[columns], len(weights))
                + context @ coefs[n_terms:]
            )
            errors = weights * (_sigmoid(logits) - is_positive)
            gradient = np.append(
                np.bincount(columns, errors[rows], n_terms) + _TERM_PENALTY,
                errors @ context,
            )
            gradient += l2_penalty * coefs
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            coefs -= (
                0.3
                * (1 - step / _TRAINING_STEPS)
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            coefs[:n_terms] = coefs[:n_terms].clip(min=0)
        nonzero_terms = np.flatnonzero(coefs[:n_terms])
        return cls(
            terms.keys.to_numpy(np.int64)[selected_terms[nonzero_terms]],
            coefs[nonzero_terms],
            coefs[n_terms:],
        )

    def probabilities(self, terms: Terms, context: np.ndarray) -> np.ndarray:
        column_weights = np.append(self.term_weights, 0.0)[
            pd.Index(self.keys).get_indexer(terms.keys)
        ]
        matches = np.flatnonzero((column_weights > 0)[terms.columns])
        term_logits = np.bincount(
            terms.rows[matches], column_weights[terms.columns[matches]], len(context)
        )
        return _sigmoid(term_logits + context @ self.context_weights)


def _select_significant_terms(
    terms: Terms, is_positive: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Return the column indices of terms that are significantly overrepresented in positive texts, by G-test."""
    pos_counts, neg_counts = (
        np.bincount(
            terms.columns[(train_mask & class_mask)[terms.rows]],
            minlength=len(terms.keys),
        )
        for class_mask in (is_positive, ~is_positive)
    )
    pos_fraction = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
    columns = np.flatnonzero(
        (pos_counts > 1) & (pos_counts > pos_fraction * (pos_counts + neg_counts))
    )
    observed = np.stack([pos_counts[columns], neg_counts[columns]])
    expected = np.outer([pos_fraction, 1 - pos_fraction], observed.sum(axis=0))
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    top_indices = np.argsort(-g_statistic, kind="stable")[:_MAX_TERMS]
    return columns[top_indices[g_statistic[top_indices] >= _MIN_CHI_SQUARED]]


def predict_out_of_fold(
    terms: Terms,
    context: np.ndarray,
    is_positive: np.ndarray,
    weights: np.ndarray,
    folds: int,
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds. Duplicate texts share a fold."""
    text_hashes = np.zeros(len(weights), np.uint32)
    np.add.at(text_hashes, terms.rows, terms.keys.to_numpy()[terms.columns])
    probabilities = np.empty(len(weights))
    for fold in range(folds):
        held_out = text_hashes % folds == fold
        probabilities[held_out] = Link.fit(
            terms, context, is_positive, weights * ~held_out
        ).probabilities(terms, context)[held_out]
    return probabilities


def fit_chain(sample: pa.Table, folds: int) -> list[Link]:
    """Fit one link for each field of the sample's ``labels``, in order."""
    terms = Terms.of(blocks(sample.to_batches()))
    labels = sample["labels"].combine_chunks()
    weights = sample["weight"].to_numpy()
    weights = weights * len(weights) / max(weights.sum(), 1)
    links, previous_scores = [], []
    for label in labels.flatten():
        context = terms.context(previous_scores)
        is_positive = np.asarray(label.fill_null(False))
        masked_weights = weights * np.asarray(label.is_valid())
        links.append(Link.fit(terms, context, is_positive, masked_weights))
        if len(links) < labels.type.num_fields:
            previous_scores.append(
                predict_out_of_fold(terms, context, is_positive, masked_weights, folds)
            )
    return links


def predict_chain_probabilities(
    links: Sequence[Link], block: pa.RecordBatch
) -> list[np.ndarray]:
    """Return each link's probabilities for a block of texts, using earlier links' predictions as features."""
    terms = Terms.of(
        [block],
        pd.Index(
            np.concatenate([link.keys for link in links]).astype(np.uint32)
        ).unique(),
    )
    scores: list[np.ndarray] = []
    for link in links:
        scores.append(link.probabilities(terms, terms.context(scores)))
    return scores


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in prediction order. Each model uses at most 4096 terms."""

    links: dict[str, Link]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        folds: int = 4,
        limits: SampleLimits = SampleLimits(),
    ) -> "ClassifierChain":
        """Fit the chain in a single task on a sample of labelled documents, capped by ``limits``.

        ``labels`` has ``doc_id`` and a 0/1 column per category. A null label excludes its row from that category
        only. A category with no positive labels gets probabilities near 0, so a chain fitted without labels
        filters out nothing.
        """
        flags_df = labels.select(
            "doc_id",
            *((col(quoted(name)).cast("int") > 0).alias(name) for name in categories),
        )
        sample_df = sample_labelled_texts(
            documents, flags_df, list(map(quoted, categories)), limits
        )

        def fit_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                for link in fit_chain(
                    sort_by_draw(pa.Table.from_batches(batches)), folds
                ):
                    columns = {
                        name: pa.ListArray.from_arrays([0, len(values)], values)
                        for name, values in vars(link).items()
                    }
                    yield pa.record_batch(columns)

        schema = "keys array<long>, term_weights array<double>, context_weights array<double>"
        links = [
            Link(*map(np.array, row))
            for row in sample_df.repartition(1).mapInArrow(fit_links, schema).collect()
        ]
        return cls(
            dict(
                zip(
                    categories,
                    links or fit_chain(sample_df.limit(0).toArrow(), folds),
                    strict=True,
                )
            )
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``<category>_score`` probability per category for every row, regardless of its id.

        The full text is scored. A null or empty text is scored as a text with no matching terms.
        """
        links = list(self.links.values())
        schema = StructType().add("doc_id", "long")
        for category in self.links:
            schema.add(f"{category}_score", "double")

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                yield pa.record_batch(
                    [block["doc_id"], *predict_chain_probabilities(links, block)],
                    schema.names,
                )

        return sanitize_texts(documents).mapInArrow(score_batches, schema)

    def remove(
        self, documents: DataFrame, category: str, threshold: float = 0.5
    ) -> DataFrame:
        """Drop rows whose id has any text scoring at least ``threshold`` in ``category``. Null ids are kept."""
        scores_df = self.predict(documents)
        return exclude_documents(
            documents, scores_df.where(col(quoted(f"{category}_score")) >= threshold)
        )
