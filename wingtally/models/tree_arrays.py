"""Array helpers for heap-indexed binary trees, where node k has children 2k and 2k + 1.

A node's key is ``tree_no * 2**32 + node_no``, so keys increase along every root-to-leaf path.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit the (row, tree) pairs per chunk so that the working arrays fit in the CPU cache.
_TRAVERSALS_PER_CHUNK = 16_384
NODE_NO_MASK = 0xFFFFFFFF


def link_nodes(nodes: pa.Table, depth_limits: Sequence[float]) -> dict[str, np.ndarray]:
    """Build the arrays for ``traverse_from_nodes`` from full or partial trees. Self-links mark where traversal stops.

    ``shares`` has one column per depth limit, holding the ``seen_share`` of the deepest node on the path within
    that limit, or NaN if that node is an ancestor outside ``nodes``.
    """
    nodes = nodes.sort_by("key")
    keys, feature, threshold, share, min_depth = (
        nodes[name].to_numpy()
        for name in ("key", "feature_pos", "threshold", "seen_share", "min_depth")
    )
    node_idx = np.arange(keys.size)
    is_split = (feature >= 0) & np.isfinite(threshold)
    child_keys = (keys + (keys & NODE_NO_MASK))[:, None] + [0, 1]
    child_idx = np.minimum(np.searchsorted(keys, child_keys), keys.size - 1)
    children = np.where(
        (keys[child_idx] == child_keys) & is_split[:, None],
        child_idx,
        node_idx[:, None],
    )
    shares = np.where(min_depth[:, None] <= depth_limits, share[:, None], np.nan)
    level = np.frexp(keys & NODE_NO_MASK)[1]
    for parents in (node_idx[level == level_no] for level_no in np.unique(level)):
        child_shares = shares[children[parents]]
        shares[children[parents]] = np.where(
            np.isnan(child_shares), shares[parents, None], child_shares
        )
    roots = node_idx[level == 1]
    feature = np.maximum(feature, 0)
    return dict(
        keys=keys,
        roots=roots,
        children=children,
        feature=feature,
        threshold=threshold,
        splits=is_split,
        shares=shares,
    )


def traverse_from_nodes(
    trees: dict[str, np.ndarray], values: np.ndarray, start_nodes: np.ndarray
) -> np.ndarray:
    """Return the terminal node indices reached from ``start_nodes``, which has one column per input row."""
    terminal_nodes = np.empty(start_nodes.shape, int)
    for row_idx in np.array_split(
        np.arange(len(values)), 1 + start_nodes.size // _TRAVERSALS_PER_CHUNK
    ):
        previous = None
        current = start_nodes[:, row_idx]
        row_offsets = row_idx * values.shape[1]
        while not np.array_equal(previous, current):
            goes_right = values.take(
                row_offsets + trees["feature"].take(current)
            ) > trees["threshold"].take(current)
            previous = current
            current = trees["children"].take(2 * current + goes_right)
        terminal_nodes[:, row_idx] = current
    return terminal_nodes


def traverse_trees(trees: dict[str, np.ndarray], values: np.ndarray) -> np.ndarray:
    """Return each row's terminal node index in each tree, with shape (n_trees, n_rows)."""
    return traverse_from_nodes(
        trees, values, np.repeat(trees["roots"][:, None], len(values), axis=1)
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def packed(records: np.ndarray, partition_ids: np.ndarray) -> pa.RecordBatch:
    """Group records by partition id (``part``) and serialize each group into one binary value (``pack``)."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    starts = np.flatnonzero(np.diff(partition_ids[order], prepend=-1))
    payloads = [
        records.take(indices).tobytes() for indices in np.split(order, starts)[1:]
    ]
    return pa.record_batch(
        {"part": partition_ids[order[starts]], "pack": pa.array(payloads, pa.binary())}
    )


def unpack_binary_column(
    payloads: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> np.ndarray:
    """Deserialize a binary column into a single array of ``dtype``."""
    return np.frombuffer(b"".join(payloads.to_numpy(zero_copy_only=False)), dtype)


def encode(values: np.ndarray, bin_edges: np.ndarray | None) -> pa.Array:
    """Encode each row as bytes: each feature's bin index (the number of edges below it), or its value if no edges."""
    if bin_edges is not None:
        columns = zip(bin_edges, np.fmax(values, -np.inf).T, strict=True)
        values = np.column_stack(
            [
                np.searchsorted(edges, column).astype(np.uint8)
                for edges, column in columns
            ]
        )
    codes = np.ascontiguousarray(values, float if bin_edges is None else np.uint8)
    return pa.Array.from_buffers(
        pa.binary(codes[0].nbytes), len(codes), [None, pa.py_buffer(codes)]
    ).cast(pa.binary())


def decode(codes: np.ndarray, bin_edges: np.ndarray | None) -> np.ndarray:
    """Decode rows into values that fall in the same bins as the originals."""
    values = (
        np.ascontiguousarray(codes)
        .view(float if bin_edges is None else np.uint8)
        .reshape(len(codes), -1)
    )
    return (
        values
        if bin_edges is None
        else bin_edges.take(values + np.arange(len(bin_edges)) * bin_edges.shape[1])
    )


def add_node_numbers(tree: pa.Table) -> pa.Table:
    """Add ``node_no`` and ``min_depth`` to the nodes of one saved Spark tree with 0-based ids.

    Spark prunes a split if all of its leaves predict the same class. A node therefore exists only if the
    depth limit reaches the first depth at which a descendant of its parent predicts a different class.
    """
    tree = tree.sort_by("id")
    prediction, left, right = (
        tree[name].to_numpy() for name in ("vote", "left", "right")
    )
    node_no, min_depth, divergence_depth = (
        np.full(len(tree), value, np.int32) for value in (1, 0, np.iinfo(np.int32).max)
    )
    levels, level = [], np.zeros(1, np.int32)
    while (parents := level[left[level] >= 0]).size:
        node_no[left[parents]], node_no[right[parents]] = (
            2 * node_no[parents],
            2 * node_no[parents] + 1,
        )
        levels.append(parents)
        level = np.append(left[parents], right[parents])
    for depth, parents in reversed(list(enumerate(levels, 1))):
        children = np.stack([left[parents], right[parents]])
        divergence_depth[parents] = np.where(
            (prediction[children] == prediction[parents]).all(axis=0),
            divergence_depth[children].min(axis=0),
            depth,
        )
        min_depth[children] = divergence_depth[parents]
    return tree.append_column("node_no", pa.array(node_no)).append_column(
        "min_depth", pa.array(min_depth)
    )
