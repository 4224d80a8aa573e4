"""A small causal self-attention language model with backpropagation, implemented in NumPy.

A single masked attention head with a residual connection processes a window of subword ids. With one head,
the query and key projections merge into one matrix, as do the value and output projections. The softmax is
class-factored: the network predicts the next subword's frequency class, and the within-class probability
comes from corpus counts. This keeps the per-token cost low enough to train on and score a full corpus on CPUs.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wingtally.llm.words import lengths_to_offsets

_WINDOWS_PER_UPDATE = 128
# Small enough for a batch's activations to fit in the CPU cache.
_PREDICTIONS_PER_BATCH = 960
# RMSProp decay: the fraction of the accumulated squared gradient retained at each update.
_DECAY_RATE = 0.9
# Scores are clipped to this magnitude so that their exponentials fit in float32.
_SCORE_LIMIT = 30.0


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions. Windows of ``window`` subwords advance by ``stride``; the overlap is already-scored context."""

    window: int = 32
    stride: int = 24
    width: int = 16
    classes: int = 64

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("stride must be 1 to window")


class _Activations(NamedTuple):
    """Forward pass activations. ``hidden`` and ``odds_before_bias`` have one column per prediction."""

    embedded: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    update: np.ndarray
    hidden: np.ndarray
    odds_before_bias: np.ndarray


def _exponentiate(scores: np.ndarray) -> np.ndarray:
    if max(scores.max(), -scores.min()) > _SCORE_LIMIT:
        scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=scores)
    return np.exp(scores, out=scores)


def _row_sums(rows: np.ndarray, repeats: int) -> np.ndarray:
    """Sum over the last axis and repeat each sum. For short rows, a matmul is faster than summing and broadcasting."""
    ones = np.ones((rows.shape[-1], repeats), rows.dtype)
    return (rows.reshape(-1, len(ones)) @ ones).reshape(*rows.shape[:-1], repeats)


def _batch_slices(targets: np.ndarray) -> list[slice]:
    batch_size = max(_PREDICTIONS_PER_BATCH // targets.shape[1], 1)
    return [
        slice(start, start + batch_size) for start in range(0, len(targets), batch_size)
    ]


def _unique_with_inverse(
    ids: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ids and their inverse indices, avoiding a sort."""
    seen = np.zeros(vocab_size, bool)
    id_to_index = np.empty(vocab_size, np.int64)
    seen[ids] = True
    unique_ids = np.flatnonzero(seen)
    id_to_index[unique_ids] = np.arange(len(unique_ids))
    return unique_ids, id_to_index.take(ids)


@dataclass(frozen=True)
class AttentionModel:
    """Single-head causal language model. The last vocabulary id serves as both the BOS and EOS token."""

    shape: ModelShape
    class_of: np.ndarray
    log_share: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, counts: np.ndarray, shape: ModelShape, seed: int = 0
    ) -> "AttentionModel":
        """Initialize a unigram model from subword ``counts``, with classes of roughly equal probability mass."""
        probs = counts + 0.01
        probs /= probs.sum()
        order = np.argsort(-probs, kind="stable")
        bins = (
            ((np.cumsum(probs[order]) - probs[order]) * shape.classes)
            .astype(np.int64)
            .clip(0, shape.classes - 1)
        )
        class_of = np.empty(len(probs), np.int64)
        class_of[order] = np.unique(bins, return_inverse=True)[1]
        class_probs = np.bincount(class_of, probs)
        sample_normal = np.random.default_rng(seed).normal
        width = shape.width
        weights = {
            "embedding": sample_normal(0, 0.1, (len(probs), width)),
            "position": sample_normal(0, 0.3, (shape.window, width)),
            "query": sample_normal(0, 0.1, (width, width)),
            "value": sample_normal(0, 0.1, (width, width)),
            "output": np.zeros((len(class_probs), width)),
            "bias": np.log(class_probs)[:, None],
        }
        weights_fp32 = {
            name: values.astype(np.float32) for name, values in weights.items()
        }
        return cls(shape, class_of, np.log(probs / class_probs[class_of]), weights_fp32)

    @property
    def end_id(self) -> int:
        return len(self.class_of) - 1

    def flat_weights(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def with_weights(self, flat: np.ndarray) -> "AttentionModel":
        parts = np.split(
            flat, np.cumsum([values.size for values in self.weights.values()])[:-1]
        )
        weights = {
            name: part.reshape(old.shape)
            for (name, old), part in zip(self.weights.items(), parts, strict=True)
        }
        return replace(self, weights=weights)

    def _forward(
        self, inputs: np.ndarray, mask: np.ndarray, is_padded: np.ndarray | None = None
    ) -> _Activations:
        """Run the forward pass for the last positions of each window, one per row of the causal ``mask``.

        In windows flagged by ``is_padded``, the earlier positions are left padding and are also masked out.
        """
        weights, width, (n_scored, window) = self.weights, self.shape.width, mask.shape
        embedded = weights["embedding"].take(inputs, axis=0)
        embedded += weights["position"]
        residual = embedded[:, -n_scored:].reshape(-1, width)
        keys = embedded.mT.copy()
        queries = (residual @ weights["query"]).reshape(-1, n_scored, width)
        attention = _exponentiate(queries @ keys)
        attention *= mask
        if is_padded is not None:
            attention[is_padded, :, : window - n_scored] = 0
        attention /= _row_sums(attention, window)
        context = (attention @ embedded).reshape(-1, width)
        update = np.tanh(context @ weights["value"])
        hidden = (residual + update).T.copy()
        exp_logits = _exponentiate(weights["output"] @ hidden)
        return _Activations(
            embedded, keys, queries, attention, context, update, hidden, exp_logits
        )

    def _backward(
        self, activations: _Activations, classes: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Compute gradients of the summed loss with respect to the embedded inputs and the downstream weights."""
        embedded, keys, queries, attention, context, update, hidden, errors = (
            activations
        )
        weights = self.weights
        exp_bias = np.exp(self.weights["bias"])
        # The logit gradient is exp_bias * errors / normalizers. It is cheaper to scale the smaller arrays instead.
        normalizers = exp_bias[:, 0] @ errors
        errors.ravel()[
            classes * len(classes) + np.arange(len(classes))
        ] -= normalizers / exp_bias.take(classes)
        d_hidden = (
            (exp_bias * weights["output"]).T.copy() @ errors / normalizers
        ).T.copy()
        d_update = d_hidden * (1 - update * update)
        d_context = (d_update @ weights["value"].T.copy()).reshape(embedded.shape)
        d_scores = d_context @ keys
        d_scores -= _row_sums(
            d_context * context.reshape(embedded.shape), self.shape.window
        )
        d_scores *= attention
        d_queries = (d_scores @ embedded).reshape(context.shape)
        d_embedded = attention.mT @ d_context
        d_embedded += d_scores.mT @ queries
        d_embedded += (d_hidden + d_queries @ weights["query"].T.copy()).reshape(
            embedded.shape
        )
        return d_embedded, {
            "query": embedded.reshape(context.shape).T @ d_queries,
            "value": context.T @ d_update,
            "output": exp_bias * (errors @ (hidden / normalizers).T),
            "bias": exp_bias * (errors @ (1 / normalizers))[:, None],
        }

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the unique input ids and the summed-loss gradients. The embedding gradient covers only those ids."""
        mask = np.tri(self.shape.window, dtype=np.float32)
        classes = self.class_of.take(targets)
        grads = (
            self._backward(self._forward(inputs[s], mask), classes[s].ravel())
            for s in _batch_slices(targets)
        )
        input_grads, weight_grads = zip(*grads, strict=True)
        d_embedded = np.concatenate(input_grads)
        width = self.shape.width
        ids, rows = _unique_with_inverse(inputs.ravel(), len(self.class_of))
        flat_idx = np.arange(len(ids) * width).reshape(-1, width).take(rows, axis=0)
        return ids, {
            "embedding": np.bincount(flat_idx.ravel(), d_embedded.ravel())
            .reshape(-1, width)
            .astype(d_embedded.dtype),
            "position": d_embedded.sum(axis=0),
            **{
                name: sum(batch_grads[name] for batch_grads in weight_grads)
                for name in weight_grads[0]
            },
        }

    def trained_on(
        self, ids: np.ndarray, rate: float, seed: int = 0
    ) -> "AttentionModel":
        """Return a copy trained for one RMSProp epoch on shuffled windows of the concatenated texts.

        The learning rate decays linearly. The last window wraps around to the start, so every id is a target.
        """
        model = self.with_weights(self.flat_weights())
        window = self.shape.window
        n_windows = -(-len(ids) // window)
        inputs, targets = (
            np.resize(stream, (n_windows, window)) for stream in (np.roll(ids, 1), ids)
        )
        sq_grads = {
            name: np.zeros_like(values) for name, values in model.weights.items()
        }
        order = np.random.default_rng(seed).permutation(n_windows)
        for start in range(0, n_windows, _WINDOWS_PER_UPDATE):
            batch = order[start : start + _WINDOWS_PER_UPDATE]
            unique_ids, gradients = model.gradients(
                inputs[batch].astype(np.int64), targets[batch]
            )
            for name, gradient in gradients.items():
                rows = unique_ids if name == "embedding" else np.arange(len(gradient))
                sq_grads[name][rows] = sq_sum = (
                    _DECAY_RATE * sq_grads[name].take(rows, axis=0)
                    + gradient * gradient
                )
                step = rate * (1 - start / n_windows) * gradient / np.sqrt(sq_sum + 1)
                model.weights[name][rows] = (
                    model.weights[name].take(rows, axis=0) - step
                )
        return model

    def token_log_probabilities(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each token in the concatenated texts, given its left context.

        Each window scores its last ``stride`` positions, so every token is scored exactly once. Context never
        crosses a text boundary.
        """
        window = self.shape.window
        stride = self.shape.stride
        overlap = window - stride
        window_counts = -(-np.diff(offsets) // stride)
        text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        window_idx = (
            np.arange(len(text_idx)) - lengths_to_offsets(window_counts)[text_idx]
        )
        starts = offsets[text_idx] + window_idx * stride
        ends = offsets[text_idx + 1]
        prev_ids = np.roll(ids, 1)
        prev_ids[offsets[:-1]] = self.end_id
        inputs = sliding_window_view(np.pad(prev_ids, (overlap, stride)), window)[
            starts
        ]
        targets = sliding_window_view(np.pad(ids, (0, stride)), stride)[starts]
        mask = np.tri(window, dtype=np.float32)[overlap:]
        exp_bias = np.exp(self.weights["bias"][:, 0])
        scores = []
        for batch in _batch_slices(targets):
            exp_logits = self._forward(
                inputs[batch], mask, window_idx[batch] == 0
            ).odds_before_bias
            classes = self.class_of.take(targets[batch].ravel())
            scores.append(
                exp_logits.take(classes * len(classes) + np.arange(len(classes)))
                / (exp_bias @ exp_logits)
            )
        in_text = (
            np.tri(stride + 1, stride, -1, bool)
            .take(ends - starts, axis=0, mode="clip")
            .ravel()
        )
        token_bias = self.log_share + self.weights["bias"].take(self.class_of)
        return np.log(np.concatenate(scores)[in_text]) + token_bias.take(ids)
