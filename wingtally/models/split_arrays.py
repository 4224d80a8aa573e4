"""NumPy helpers that find Gini splits for binary classification. Nodes are identified by key, as in ``tree_arrays``.

``bins`` holds the binned rows, one byte per feature, and ``weights`` has shape (n_classes, n_rows). A histogram has
one cell per node and bin. Each cell packs the total weight with the class 1 weight (see ``pack_weight_pairs``), so
both are accumulated in a single pass.
"""

import math
import sys
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from wingtally.models.tree_arrays import NODE_NO_MASK

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows with a bin <= ``bin`` go left. ``sides`` holds each child's class weights. A node with zero gain is a leaf.
SPLIT_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("feature", "<i4"),
        ("bin", "<i4"),
        ("gain", "<f8"),
        ("sides", "<f8", (2, 2)),
    ]
)


@dataclass(frozen=True)
class Splitter:
    """Split finder for a random forest. Sampling depends on the seed, rows and node, so retries are deterministic."""

    n_features: int
    n_bins: int
    max_depth: int
    seed: int

    def bag(self, tree_no: int, bins: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sample a tree's Poisson bootstrap weights. Duplicate rows of the same class share a single draw."""
        return np.random.default_rng([self.seed, tree_no, zlib.crc32(bins[0])]).poisson(
            counts
        )

    def drawn_features(self, keys: np.ndarray) -> np.ndarray:
        """Sample the candidate split features, returning one column per node."""
        node_seeds = _splitmix64_finalize(
            _splitmix64_finalize(keys.astype(np.uint64)) + np.uint64(self.seed)
        )
        hashes = _splitmix64_finalize(
            node_seeds[:, None] + np.arange(self.n_features, dtype=np.uint64)
        )
        order = np.sort(
            hashes.view(np.int64) & ~NODE_NO_MASK | np.arange(self.n_features), axis=1
        )
        return np.ascontiguousarray(
            order[:, : math.ceil(math.sqrt(self.n_features))].T & NODE_NO_MASK
        )

    def cells(
        self,
        candidates: np.ndarray,
        node_idx: np.ndarray,
        bins: np.ndarray,
        row_idx: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the histogram cell indices for each row of ``candidates``, whose columns ``node_idx`` indexes."""
        cell_offsets = node_idx * self.n_bins
        row_offsets = row_idx * self.n_features
        for features in candidates:
            flat_idx = features.take(node_idx)
            flat_idx += row_offsets
            yield np.add(cell_offsets, bins.take(flat_idx), out=flat_idx)

    def best_splits(
        self, keys: np.ndarray, candidates: np.ndarray, histograms: Iterable[tuple]
    ) -> np.ndarray:
        """Return each node's first maximum-gain split, given one ``filled_cells`` result per row of ``candidates``."""
        cells, sums = zip(*histograms, strict=True)
        node_idx = np.arange(keys.size + 1)
        # A segment consists of the non-empty cells of one (node, feature) pair.
        lengths = np.diff(
            [cell_idx.searchsorted(node_idx * self.n_bins) for cell_idx in cells]
        ).ravel()
        starts = lengths.cumsum() - lengths
        left_sums = np.concatenate(sums)
        totals = np.tile(np.add.reduceat(sums[0], starts[: keys.size]), len(candidates))
        left_sums[starts[1:]] -= totals[:-1]
        np.cumsum(left_sums, out=left_sums)
        gain = _gini_gains(
            *_unpack_weight_pairs(left_sums),
            *(total.repeat(lengths) for total in _unpack_weight_pairs(totals)),
        )
        max_gain = np.maximum.reduceat(gain, starts)
        best_segment = (
            max_gain.reshape(candidates.shape).argmax(axis=0) * keys.size
            + node_idx[:-1]
        )
        max_idx = np.flatnonzero(gain == max_gain.repeat(lengths))
        best_idx = max_idx[max_idx.searchsorted(starts[best_segment])]
        splits = np.zeros(keys.size, SPLIT_DTYPE)
        splits["key"], splits["gain"], splits["feature"] = (
            keys,
            gain[best_idx],
            candidates.take(best_segment),
        )
        splits["bin"] = np.concatenate(cells)[best_idx] % self.n_bins
        n_total, n_class1 = _unpack_weight_pairs(
            np.column_stack(
                [left_sums[best_idx], totals[best_segment] - left_sums[best_idx]]
            )
        )
        splits["sides"] = np.stack([n_total - n_class1, n_class1], axis=2)
        return splits

    def may_split(self, splits: np.ndarray) -> np.ndarray:
        """Return a mask of each split's children that exist, have not reached the maximum depth and are impure."""
        can_grow = (splits["gain"] > 0) & (
            splits["key"] & NODE_NO_MASK < 1 << self.max_depth - 1
        )
        return can_grow[:, None] & (splits["sides"] > 0).all(axis=2)

    def subtree(
        self, root_key: int, bins: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Grow a node's subtree from all of its rows and return the splits sorted by key."""
        keys, row_idx, node_idx, levels = (
            np.array([root_key]),
            np.arange(len(bins)),
            np.zeros(len(bins), int),
            [],
        )
        packed_weights = _bitpack_weight_pairs(weights)
        while keys.size:
            candidates = self.drawn_features(keys)
            histograms = (
                _build_sparse_histogram(cells, packed_weights, keys.size * self.n_bins)
                for cells in self.cells(candidates, node_idx, bins, row_idx)
            )
            splits = self.best_splits(keys, candidates, histograms)
            levels.append(splits[splits["gain"] > 0])
            can_split = self.may_split(splits).ravel()
            values = bins.take(
                row_idx * self.n_features + splits["feature"].take(node_idx)
            )
            child_idx = 2 * node_idx + (values > splits["bin"].take(node_idx))
            keys, active = child_keys(splits).ravel()[can_split], np.flatnonzero(
                can_split[child_idx]
            )
            row_idx, packed_weights, node_idx = (
                row_idx[active],
                packed_weights[active],
                (can_split.cumsum() - 1)[child_idx[active]],
            )
        return np.concatenate(levels)


def pack_weight_pairs(weights: np.ndarray) -> np.ndarray:
    """Pack each row's total weight (real part) and class 1 weight (imaginary part) into a complex number."""
    packed_weights = np.empty(weights.shape[1], complex)
    packed_weights.real, packed_weights.imag = (
        np.add(weights[0], weights[1], dtype=float),
        weights[1],
    )
    return packed_weights


def filled_cells(tally: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of a histogram's non-empty cells, and their sums."""
    cells = (tally.real > 0).nonzero()[0]
    return cells, tally.take(cells)


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast non-negative counts to the smallest integer dtype that fits."""
    return counts.astype(np.min_scalar_type(int(counts.max())))


def decode_counts(packed: pa.Scalar, *shape: int) -> np.ndarray:
    """Deserialize the bytes of a ``downcast_counts`` array."""
    data = packed.as_buffer()
    return np.frombuffer(data, f"u{data.size // math.prod(shape)}").reshape(shape)


def child_keys(splits: np.ndarray) -> np.ndarray:
    return (splits["key"] + (splits["key"] & NODE_NO_MASK))[:, None] + [0, 1]


def find_leaf_indices(
    splits: np.ndarray, bins: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Return each row's leaf as an index into the flattened ``child_keys`` of a tree's or subtree's sorted splits."""
    next_split = np.append(
        find_key_indices(splits["key"], child_keys(splits).ravel()), 0
    )
    left = np.where(next_split < 0, np.arange(next_split.size), 2 * next_split)
    feature = splits["feature"][next_split].astype(int)
    threshold = splits["bin"][next_split].astype(np.uint8)
    # No bin exceeds this threshold, so a row that has reached a leaf stays there.
    threshold[next_split < 0] = 255
    node_idx = np.full(row_idx.size, next_split.size - 1)
    row_offsets = row_idx * bins.shape[1]
    for _ in np.unique(np.frexp(splits["key"] & NODE_NO_MASK)[1]):
        goes_right = bins.take(row_offsets + feature.take(node_idx)) > threshold.take(
            node_idx
        )
        node_idx = left.take(node_idx)
        node_idx += goes_right
    return node_idx


def reached(
    splits: np.ndarray, keys: np.ndarray, bins: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Route rows through one tree's sorted splits and return each final node's index in ``keys``, or -1."""
    if not splits.size:
        return np.zeros(row_idx.size, int)
    return find_key_indices(keys, child_keys(splits).ravel()).take(
        find_leaf_indices(splits, bins, row_idx)
    )


def build_tree_nodes(splits: np.ndarray, bin_edges: np.ndarray) -> pa.Table:
    """Build a tree's node table with 0-based ids, parents first. Prune splits whose leaves all predict one class."""
    splits = splits[np.argsort(splits["key"])]
    tree_no = splits["key"][0] >> 32
    root_weights = splits["sides"][0].sum(axis=0)
    node_no = splits["key"] & NODE_NO_MASK
    predictions = splits["sides"][:, :, 1] > splits["sides"][:, :, 0]
    level = np.frexp(node_no)[1]
    keep_mask = (splits["gain"] > 0) & (predictions[:, 0] != predictions[:, 1])
    for level_no in range(level[-1], 1, -1):
        keep_mask[
            np.searchsorted(node_no, node_no[keep_mask & (level == level_no)] >> 1)
        ] = True
    splits = splits[keep_mask]
    node_no = node_no[keep_mask]
    weights = np.vstack([root_weights, splits["sides"].reshape(-1, 2)])
    ids = np.where(
        node_no > 1, 2 * np.searchsorted(node_no, node_no >> 1) + 1 + (node_no & 1), 0
    )
    nodes = {"tree_no": np.full(len(weights), tree_no), "id": np.arange(len(weights))}
    nodes |= {"first": weights[:, 0], "second": weights[:, 1]}
    split_columns = {
        "left": 2 * np.arange(ids.size) + 1,
        "feature": splits["feature"],
        "gain": splits["gain"],
    }
    for name, values in (
        split_columns | {"threshold": bin_edges[splits["feature"], splits["bin"]]}
    ).items():
        nodes[name] = np.full(len(weights), -1, values.dtype)
        nodes[name][ids] = values
    return pa.table(nodes)


def find_key_indices(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in ``sorted_keys``, or -1 if it is absent."""
    indices = np.minimum(
        np.searchsorted(sorted_keys, lookup_keys), sorted_keys.size - 1
    )
    return np.where(sorted_keys[indices] == lookup_keys, indices, -1)


def _bitpack_weight_pairs(weights: np.ndarray) -> np.ndarray:
    """Pack each weight pair into an int64 for faster sums, or use ``pack_weight_pairs`` if the total would overflow."""
    if weights[:2].sum() >= 2**31:
        return pack_weight_pairs(weights)
    class0, class1 = weights[:2].astype(np.int64)
    return class0 + class1 << 32 | class1


def _unpack_weight_pairs(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack complex or bit-packed sums into total weights and class 1 weights."""
    components = (
        (sums.real, sums.imag)
        if np.iscomplexobj(sums)
        else (sums >> 32, sums & 0xFFFFFFFF)
    )
    return components[0].astype(float), components[1].astype(float)


def _gini_gains(
    n_left: np.ndarray,
    class1_left: np.ndarray,
    n_total: np.ndarray,
    class1_total: np.ndarray,
) -> np.ndarray:
    deviation = (class1_left * n_total - class1_total * n_left) / n_total
    return 2 * deviation**2 / np.maximum(n_left * (n_total - n_left), 1)


def _build_sparse_histogram(
    cells: np.ndarray, packed_weights: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum weights per cell in ``filled_cells`` format. If very sparse, sorting is faster than a dense scan."""
    if n_cells < 24 * cells.size:
        tally = np.zeros(n_cells, packed_weights.dtype)
        np.add.at(tally, cells, packed_weights)
        return filled_cells(tally)
    sort_keys = cells << 32 | np.arange(cells.size)
    sort_keys.sort()
    cells = sort_keys >> 32
    ends = _find_run_ends(cells)
    return cells.take(ends), np.diff(
        packed_weights.take(sort_keys & 0xFFFFFFFF).cumsum().take(ends), prepend=0
    )


def _find_run_ends(values: np.ndarray) -> np.ndarray:
    is_last = np.ones(values.size, bool)
    np.not_equal(values[1:], values[:-1], out=is_last[:-1])
    return np.flatnonzero(is_last)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(factor)
    return values ^ values >> np.uint64(31)
