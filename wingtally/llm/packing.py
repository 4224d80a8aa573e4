"""Pack tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the squared
lengths of its pieces when attention does not cross documents. Pieces are hash-partitioned into pools of a few
thousand. Each pool then follows the corpus's length distribution, so it is packed independently, longest piece first.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wingtally.dataflow import lookup_join
from wingtally.llm.frames import settle, select_texts
from wingtally.llm.subwords import SharedTokenizer
from wingtally.llm.words import to_binary_array, blocks, lengths_to_offsets
from wingtally.storage import unique_name


@dataclass(frozen=True)
class PackingRule:
    """Sequence capacity limits and the heuristic for selecting among the sequences that can fit a piece.

    ``max_attention`` defaults to the cost of one piece that fills a sequence. With each capacity normalized to
    1, ``norm`` selects the sequence with the smallest weighted sum of squared residuals after placement, and
    ``dot`` selects the one whose residual capacity best aligns with the piece's demand, by weighted dot product.
    ``weights`` apply to tokens, documents and attention, in that order.
    """

    max_tokens: int = 4096
    max_documents: int = 512
    max_attention: int | None = None
    choice: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)

    def __post_init__(self):
        if self.choice not in ("norm", "dot"):
            raise ValueError(f"choice must be 'norm' or 'dot', not {self.choice!r}")
        if self.capacity.min() < 1 or min(self.weights) < 0 or max(self.weights) == 0:
            raise ValueError(
                "capacities must be positive, and weights neither negative nor all zero"
            )

    @property
    def capacity(self) -> np.ndarray:
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, self.max_documents, attention], np.int64)

    @property
    def longest_piece(self) -> int:
        return min(self.max_tokens, math.isqrt(self.capacity[2]))


def tokenize_into_pieces(
    documents: DataFrame,
    piece_tokens: int = 4096,
    eos_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split it into pieces of ``piece_tokens`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset), ``length`` and ``ids`` (little-endian
    uint32). A null or empty text yields only the EOS token. Each row is treated as a separate document, even if
    its id is null or duplicated. Other columns are not read.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            token_ids, offsets = tokenizer.encoder().encode(block["text"], eos_id)
            piece_counts = -(-np.diff(offsets) // piece_tokens)
            row_idx = np.repeat(np.arange(len(block)), piece_counts)
            piece_idx = (
                np.arange(len(row_idx)) - lengths_to_offsets(piece_counts)[row_idx]
            )
            piece_offsets = np.append(
                offsets[row_idx] + piece_idx * piece_tokens, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * piece_tokens,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(token_ids.astype("<u4"), piece_offsets),
                }
            )

    return select_texts(documents).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_best_fit(
    lengths: np.ndarray, rule: PackingRule
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return their sequence ids and offsets. Ties go to the earliest sequence."""
    if len(lengths) and not (
        lengths.min() >= 1 and lengths.max() <= rule.longest_piece
    ):
        raise ValueError(
            f"pieces must have 1 to {rule.longest_piece} tokens to fit a sequence"
        )
    scale = np.array(rule.weights) / rule.capacity.astype(float) ** 2
    free_capacity = np.repeat(
        rule.capacity[:, None].astype(float), len(lengths), axis=1
    )
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        demand = np.array([[length], [1], [length * length]], float)
        candidates = np.flatnonzero(
            (free_capacity[:, :n_sequences] >= demand).all(axis=0)
        )
        residual = free_capacity[:, candidates]
        if not len(candidates):
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        elif rule.choice == "norm":
            sequence_id = candidates[np.argmin(scale @ (residual - demand) ** 2)]
        else:
            sequence_id = candidates[
                np.argmax(scale @ (residual * demand) / np.sqrt(scale @ residual**2))
            ]
        sequence_ids[i], offsets[i] = (
            sequence_id,
            rule.max_tokens - free_capacity[0, sequence_id],
        )
        free_capacity[:, sequence_id] -= demand[:, 0]
    return sequence_ids, offsets


def pack_pieces(
    pieces: DataFrame, rule: PackingRule = PackingRule(), pool_pieces: int = 4096
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to pieces with ``doc_id``, ``piece`` and ``length``.

    Other columns are carried through the shuffle, so drop ``ids`` first if only the layout is needed. Every row
    is packed exactly once, including duplicates. Pieces of equal length are ordered by id, nulls last, so the
    layout does not depend on the cluster. Only pools skewed by null or duplicate ids are redistributed, by
    row id. Empty input returns no rows.
    """
    row_col, pool_col, skew_col = map(unique_name, ("row", "pool", "crowd"))
    indexed_df = settle(
        pieces.drop("sequence_id", "offset").withColumn(
            row_col, monotonically_increasing_id()
        )
    )
    n_pools = max(math.ceil(indexed_df.count() / pool_pieces), 1)
    pool_by_id, pool_by_row = (
        pmod(xxhash64(*key), lit(n_pools)) for key in (["doc_id", "piece"], [row_col])
    )
    skew_df = indexed_df.groupBy(pool_by_id.alias(pool_col)).agg(
        (count("*") > 2 * pool_pieces).alias(skew_col)
    )
    pooled_df = lookup_join(
        indexed_df.withColumn(pool_col, pool_by_id),
        settle(skew_df.where(col(skew_col))),
        pool_col,
        "left",
    )
    pooled_df = pooled_df.withColumn(
        pool_col, when(col(skew_col), pool_by_row).otherwise(col(pool_col))
    ).drop(row_col, skew_col)

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        local_ids, offsets = pack_best_fit(pool["length"].to_numpy(), rule)
        packed = pool.drop_columns(pool_col).append_column(
            "sequence_id", pa.array(local_ids * n_pools + key[0].as_py())
        )
        return packed.append_column("offset", pa.array(offsets))

    schema = (
        StructType(indexed_df.drop(row_col).schema.fields)
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return pooled_df.groupBy(pool_col).applyInArrow(pack_pool, schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``lengths`` in offset order."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
