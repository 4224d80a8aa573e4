"""Random forest training for large datasets. Trees are built on the executors and written to a table.

Rows are binned, duplicates are aggregated into counts, and all bootstrap samples are drawn once. The upper levels
of all trees are split with one aggregation per level. Once a node is small enough, its rows are shuffled to a single
group, which builds the whole subtree. Only the upper splits are collected to the driver.
"""

import math
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, count_if, monotonically_increasing_id

from wingtally.dataflow import (
    cached,
    create_small_df,
    materialize_and_clean_shuffle,
    union_all,
)
from wingtally.functions.draws import uniform_draw
from wingtally.models.forest_folder import ForestFolder
from wingtally.models.split_arrays import (
    SPLIT_DTYPE,
    Splitter,
    child_keys,
    filled_cells,
    downcast_counts,
    pack_weight_pairs,
    reached,
    decode_counts,
    build_tree_nodes,
)
from wingtally.models.tree_arrays import as_matrix, encode, unpack_binary_column

# Pickle this module's functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this depth a level's histograms are smaller than its rows, so no rows are shuffled, and the forest stays small.
SHALLOW_DEPTH = 10

# Up to these row counts, Spark ML trains a forest just as fast and uses little memory.
FEW_ROWS_IF_DEEP = 8_000
FEW_ROWS_IF_SHALLOW = 100_000

SUBTREE_ROWS = 250_000
_TASK_SUBTREES = 6
_TASK_ROWS = 200_000
_LEAST_TASKS = 4

# Small enough for a block's bins and working arrays to fit in the CPU cache.
_BLOCK_ROWS = 16_384

# Each tree needs its own copy of the rows. Trees are batched so that about this many rows are on disk at once.
_SHUFFLED_ROWS = 8_000_000

_METHOD = {
    "impurity": "gini",
    "featureSubsetStrategy": "sqrt",
    "bootstrap": True,
    "subsamplingRate": 1,
    "minInstancesPerNode": 1,
    "minWeightFractionPerNode": 0,
    "minInfoGain": 0,
}
_NODES = "tree_no long, id long, first double, second double, left long, feature int, gain double, threshold double"


class PartialForest(NamedTuple):
    """A partially trained forest: its ``upper`` splits, row ``blocks``, and batches of pending node keys (``turns``)."""

    borders: np.ndarray
    splitter: Splitter
    blocks: DataFrame
    upper: np.ndarray
    turns: list[np.ndarray]


def should_use_custom_forest(estimator: Estimator, n_rows: int) -> bool:
    """Return whether ``fit_forest`` supports this estimator's settings and the dataset is large enough to need it."""
    if (
        not isinstance(estimator, RandomForestClassifier)
        or estimator.getMaxBins() > 256
        or not estimator.getMaxDepth()
    ):
        return False
    row_threshold = (
        FEW_ROWS_IF_DEEP
        if estimator.getMaxDepth() > SHALLOW_DEPTH
        else FEW_ROWS_IF_SHALLOW
    )
    return n_rows > row_threshold and all(
        estimator.getOrDefault(name) == value for name, value in _METHOD.items()
    )


def fit_forest(
    estimator: RandomForestClassifier, rows: DataFrame, key: str, n_rows: int
) -> ForestFolder:
    """Fit a random forest on all ``n_rows`` rows, which must have ``features`` and a ``label`` of 0 or 1."""
    with grown_crown(estimator, rows, key, n_rows) as partial_forest:
        lower_dfs = [
            _lower_splits(partial_forest, keys) for keys in partial_forest.turns
        ]
    bin_edges = partial_forest.borders
    n_trees = estimator.getNumTrees()
    upper_by_tree = [
        filter_splits_by_tree(partial_forest.upper, tree).tobytes()
        for tree in range(n_trees)
    ]
    splits = union_all(
        [
            create_small_df(
                rows.sparkSession, enumerate(upper_by_tree), "tree long, splits binary"
            ),
            *lower_dfs,
        ]
    )

    def to_nodes(tree_splits: pa.Table) -> pa.Table:
        return build_tree_nodes(
            unpack_binary_column(tree_splits["splits"], SPLIT_DTYPE), bin_edges
        )

    return ForestFolder.of_nodes(
        estimator,
        group_round_robin(splits, "tree", n_trees).applyInArrow(to_nodes, _NODES),
        len(bin_edges),
    )


@contextmanager
def grown_crown(
    estimator: RandomForestClassifier, rows: DataFrame, key: str, n_rows: int
) -> Iterator[PartialForest]:
    """Split all large nodes and yield the partial forest, keeping its rows cached for building the subtrees."""
    bin_edges = _compute_bin_edges(rows, key, n_rows, estimator.getMaxBins())
    n_trees = estimator.getNumTrees()
    splitter = Splitter(
        *bin_edges.shape, estimator.getMaxDepth(), estimator.getSeed() % 2**64
    )

    def draw_bootstrap_weights(
        bins: np.ndarray, counts: np.ndarray
    ) -> list[np.ndarray]:
        return [
            downcast_counts(splitter.bag(tree, bins, counts)) for tree in range(n_trees)
        ]

    blocks, n_distinct = build_binned_blocks(rows, bin_edges, draw_bootstrap_weights)
    with cached(blocks):
        upper, pending = _compute_upper_splits(blocks, splitter, n_trees, n_distinct)
        batch_ids = (pending >> 32) // max(_SHUFFLED_ROWS // n_distinct, 1)
        yield PartialForest(
            bin_edges,
            splitter,
            blocks,
            upper,
            [pending[batch_ids == i] for i in np.unique(batch_ids)],
        )


def build_binned_blocks(
    rows: DataFrame, bin_edges: np.ndarray, weight_fn: Callable
) -> tuple[DataFrame, int]:
    """Bin and deduplicate rows. Return numbered blocks of ``bins`` and ``weights``, and the distinct row count.

    ``weight_fn`` maps a partition's bins and class counts to a list of weight arrays: one per tree, or one shared.
    """

    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "bins": encode(as_matrix(batch["features"]), bin_edges),
                    "label": batch["label"],
                }
            )

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        bins = unpack_binary_column(table["bins"], np.uint8).reshape(len(table), -1)
        weights = weight_fn(
            bins, np.stack([table["first"].to_numpy(), table["second"].to_numpy()])
        )
        for start in range(0, len(bins), _BLOCK_ROWS):
            block_slice = slice(start, start + _BLOCK_ROWS)
            packed_weights = [
                downcast_counts(tree_weights[:, block_slice]).tobytes()
                for tree_weights in weights
            ]
            yield pa.record_batch(
                {"bins": [bins[block_slice].tobytes()], "weights": [packed_weights]}
            )

    binned_df = rows.select("features", col("label").cast("int")).mapInArrow(
        to_bins, "bins binary, label int"
    )
    counts = [
        count_if(col("label") == index).alias(name)
        for index, name in enumerate(("first", "second"))
    ]
    distinct_df = materialize_and_clean_shuffle(binned_df.groupBy("bins").agg(*counts))
    n_distinct = distinct_df.count()
    # Bootstrap sampling depends on partitioning and row order, so derive both from the data alone.
    n_partitions = max(_LEAST_TASKS, math.ceil(n_distinct / _TASK_ROWS))
    sorted_df = distinct_df.repartition(n_partitions, "bins").sortWithinPartitions(
        "bins"
    )
    blocks = sorted_df.mapInArrow(to_blocks, "bins binary, weights array<binary>")
    return blocks.withColumn("block", monotonically_increasing_id()), n_distinct


def pack_rows_by_node(
    blocks: DataFrame, splitter: Splitter, upper: np.ndarray, keys: np.ndarray
) -> DataFrame:
    """Pack the ``bins`` and ``weights`` of in-bag rows per partition and node. ``place`` indexes into ``keys``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree_keys, routed_blocks in _iter_rows_by_tree(
            batches, splitter, upper, keys
        ):
            parts = [
                (node, bins.take(rows, axis=0), weights.T)
                for node, bins, rows, weights in routed_blocks
            ]
            node, bins, weights = map(np.concatenate, zip(*parts, strict=True))
            if groups := group_row_indices_by_node(node):
                packed = [
                    [array.take(rows, axis=0).tobytes() for rows in groups.values()]
                    for array in (bins, weights)
                ]
                node_keys = tree_keys[list(groups)]
                yield pa.record_batch(
                    [node_keys, keys.searchsorted(node_keys), *packed],
                    ["key", "place", "bins", "weights"],
                )

    return blocks.mapInArrow(
        pack_partition, "key long, place long, bins binary, weights binary"
    )


def group_by_subtree(packed_df: DataFrame, keys: np.ndarray) -> GroupedData:
    """Group the output of ``pack_rows_by_node`` into one group per node in ``keys``."""
    return group_round_robin(packed_df, "place", keys.size, _TASK_SUBTREES)


def grow_subtree(splitter: Splitter, packed: pa.Table) -> np.ndarray:
    """Compute the splits of one node's subtree from all of its ``pack_rows_by_node`` records."""
    sizes = [blob.as_buffer().size // splitter.n_features for blob in packed["bins"]]
    weights = np.vstack(
        [
            decode_counts(blob, size, 2)
            for blob, size in zip(packed["weights"], sizes, strict=True)
        ]
    )
    bins = unpack_binary_column(packed["bins"], np.uint8).reshape(
        -1, splitter.n_features
    )
    return splitter.subtree(packed["key"][0].as_py(), bins, weights.T)


def group_row_indices_by_node(node: np.ndarray) -> dict[int, np.ndarray]:
    """Map each node index to its row indices, excluding rows assigned to -1."""
    order = np.argsort(downcast_counts(node + 1), kind="stable") if node.size else node
    groups = np.split(order, np.bincount(node + 1).cumsum())[1:]
    return {node_index: rows for node_index, rows in enumerate(groups) if rows.size}


def filter_splits_by_tree(splits: np.ndarray, tree: int) -> np.ndarray:
    return splits[splits["key"] >> 32 == tree]


def group_round_robin(
    df: DataFrame, group_col: str, n_groups: int, groups_per_task: int = 4
) -> GroupedData:
    """Group by the integer ``group_col``, assigning groups to partitions round-robin in full waves of tasks.

    Partitioning is explicit because packed rows are small relative to the computation they require.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        n_groups, n_cores * math.ceil(n_groups / groups_per_task / n_cores)
    )
    df = df.withColumn("task", (col(group_col) % n_partitions).cast("int"))
    return df.repartitionById(n_partitions, "task").groupBy("task", group_col)


def _compute_bin_edges(
    rows: DataFrame, key: str, n_rows: int, n_bins: int
) -> np.ndarray:
    """Compute the upper edges of each feature's quantile bins, using the same sample size as Spark ML."""
    sample = (
        rows.where(uniform_draw(key, "bins") * n_rows < max(n_bins**2, 10_000))
        .select("features")
        .toArrow()
    )
    columns = as_matrix(sample["features"].combine_chunks()).T
    bin_edges = np.full((len(columns), n_bins), np.inf)
    for feature_edges, column in zip(bin_edges, columns, strict=True):
        values, counts = np.unique(column, return_counts=True)
        cuts = np.arange(values.size - 1)
        if cuts.size >= n_bins:
            midranks = counts.cumsum() - counts / 2
            cuts = np.unique(
                np.searchsorted(
                    midranks[1:-1], np.arange(1, n_bins) * column.size / n_bins
                )
            )
        feature_edges[: cuts.size] = values[cuts] / 2 + values[cuts + 1] / 2
    return bin_edges


def _compute_upper_splits(
    blocks: DataFrame, splitter: Splitter, n_trees: int, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the splits of the roots and all large nodes, and the keys of the pending nodes below them."""
    max_subtree_rows = SUBTREE_ROWS if splitter.max_depth > SHALLOW_DEPTH else 0
    upper = np.empty(0, SPLIT_DTYPE)
    keys = (np.arange(n_trees) << 32) + 1
    pending = []
    while keys.size:
        level = _split_level(blocks, splitter, upper, keys)
        upper = np.concatenate([upper, level])
        upper = upper[np.argsort(upper["key"])]
        # A node's weight is an upper bound on its distinct row count.
        can_split = splitter.may_split(level)
        is_small = np.minimum(level["sides"].sum(axis=2), n_rows) <= max_subtree_rows
        keys = np.sort(child_keys(level)[can_split & ~is_small])
        pending.append(child_keys(level)[can_split & is_small])
    return upper, np.sort(np.concatenate(pending))


def _split_level(
    blocks: DataFrame, splitter: Splitter, upper: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split the nodes in ``keys`` by building histograms per partition and merging them by tree."""

    def init_histograms(tree_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = splitter.drawn_features(tree_keys)
        return features, np.zeros(
            (len(features), tree_keys.size * splitter.n_bins), complex
        )

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree_keys, routed_blocks in _iter_rows_by_tree(
            batches, splitter, upper, keys
        ):
            features, histograms = init_histograms(tree_keys)
            for node, bins, rows, weights in routed_blocks:
                weight_pairs = pack_weight_pairs(weights)
                for histogram, cells in zip(
                    histograms, splitter.cells(features, node, bins, rows), strict=True
                ):
                    np.add.at(histogram, cells, weight_pairs)
            if (nonzero := histograms.real > 0).any():
                packed = [
                    [np.packbits(nonzero).tobytes()],
                    [downcast_counts(histograms[nonzero].view(float)).tobytes()],
                ]
                yield pa.record_batch(
                    [tree_keys[:1] >> 32, *packed], ["tree", "filled", "sums"]
                )

    def find_best_splits(partials: pa.Table) -> pa.Table:
        tree_keys = keys[keys >> 32 == partials["tree"][0].as_py()]
        features, histograms = init_histograms(tree_keys)
        for bitmask, partial_sums in zip(
            partials["filled"], partials["sums"], strict=True
        ):
            cells = np.flatnonzero(
                np.unpackbits(np.frombuffer(bitmask.as_buffer(), np.uint8)).view(bool)
            )
            np.add.at(
                histograms.ravel(),
                cells,
                decode_counts(partial_sums, 2 * cells.size).astype(float).view(complex),
            )
        return pa.table(
            {
                "splits": [
                    splitter.best_splits(
                        tree_keys, features, map(filled_cells, histograms)
                    ).tobytes()
                ]
            }
        )

    histograms_df = blocks.mapInArrow(
        build_histograms, "tree long, filled binary, sums binary"
    )
    splits_df = group_round_robin(
        histograms_df, "tree", np.unique(keys >> 32).size
    ).applyInArrow(find_best_splits, "splits binary")
    return unpack_binary_column(splits_df.toArrow()["splits"], SPLIT_DTYPE)


def _lower_splits(partial_forest: PartialForest, keys: np.ndarray) -> DataFrame:
    """Shuffle each row to the nodes in ``keys`` that it reaches, and materialize the ``splits`` of each subtree."""
    splitter = partial_forest.splitter

    def fit_subtree(packed: pa.Table) -> pa.Table:
        return pa.table(
            {
                "tree": [packed["key"][0].as_py() >> 32],
                "splits": [grow_subtree(splitter, packed).tobytes()],
            }
        )

    packed_df = pack_rows_by_node(
        partial_forest.blocks, splitter, partial_forest.upper, keys
    )
    return materialize_and_clean_shuffle(
        group_by_subtree(packed_df, keys).applyInArrow(
            fit_subtree, "tree long, splits binary"
        )
    )


def _iter_rows_by_tree(
    batches: Iterator[pa.RecordBatch],
    splitter: Splitter,
    upper: np.ndarray,
    keys: np.ndarray,
) -> Iterator[tuple[np.ndarray, Iterator[tuple]]]:
    """Yield each tree's ``keys`` with an iterator over the in-bag rows that reach those nodes.

    The iterator yields one tuple per block: node indices, the block's bins, row indices and weights.
    """
    blocks = [
        block
        for batch in batches
        for block in zip(batch["bins"], batch["weights"], strict=True)
    ]

    def route_rows(tree: int, tree_keys: np.ndarray) -> Iterator[tuple]:
        splits = filter_splits_by_tree(upper, tree)
        for packed_bins, packed_weights in blocks:
            bins = np.frombuffer(packed_bins.as_buffer(), np.uint8).reshape(
                -1, splitter.n_features
            )
            weights = decode_counts(packed_weights[tree], 2, len(bins))
            rows = np.flatnonzero((weights[0] | weights[1]) > 0)
            node = reached(splits, tree_keys, bins, rows)
            rows = rows[has_node := node >= 0]
            yield node[has_node], bins, rows, weights.take(rows, axis=1)

    for tree in np.unique(keys >> 32).tolist() if blocks else ():
        tree_keys = keys[keys >> 32 == tree]
        yield tree_keys, route_rows(tree, tree_keys)
