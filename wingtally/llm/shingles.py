"""Build word shingle sets and count the shingles that are unique to each document.

A shingle is identified by a 64-bit hash of its words, and a set by a 128-bit hash of its shingles.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from wingtally.llm.words import (
    to_binary_array,
    blocks,
    from_binary_array,
    hash_ngrams,
    lengths_to_offsets,
    run_starts,
    mix64,
    split_on_whitespace,
)

_SHINGLES_PER_BUCKET = 1 << 20
_SCATTER_BYTES = 2 << 20


def _compute_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingles. A text under ``width`` words has one, or none if it has no words."""
    words = split_on_whitespace(texts)
    hashes = words.hashes()
    shingles = hash_ngrams(hashes, width)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < width:
            shingle_sets.append(hash_ngrams(hashes[start:end], max(end - start, 1)))
        else:
            doc_shingles = np.sort(shingles[start : end - width + 1])
            shingle_sets.append(doc_shingles[run_starts(doc_shingles)])
    return shingle_sets


def build_shingle_sets(
    texts: DataFrame, width: int, with_shingles: bool = True
) -> DataFrame:
    """Return ``doc_id``, its shingle set's ``size`` and ``fingerprint``, and optionally ``shingles`` sorted by hash."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            shingle_sets = _compute_shingles(block["text"], width)
            sizes = np.fromiter(map(len, shingle_sets), np.int64)
            columns = {
                "doc_id": block["doc_id"],
                "size": sizes,
                "fingerprint": list(map(xxhash.xxh3_128_digest, shingle_sets)),
            }
            if with_shingles:
                columns["shingles"] = pa.ListArray.from_arrays(
                    lengths_to_offsets(sizes),
                    np.concatenate(shingle_sets).view(np.int64),
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, size long, fingerprint binary"
    return texts.mapInArrow(
        shingle_batches, f"{schema}, shingles array<long>" if with_shingles else schema
    )


def _pack_by_hash_range(
    hashes: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack entries already sorted by hash into one row per hash range, so Spark shuffles fewer, larger rows."""
    bucket_ids = ((hashes >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
    offsets = np.append(np.flatnonzero(run_starts(bucket_ids)), len(bucket_ids))
    packed = {
        name: to_binary_array(values, offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[offsets[:-1]].astype(np.int32)} | packed
    )


def count_unshared_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return ``doc_id`` and ``n_private``, a close lower bound on the number of shingles unique to that row.

    Every shingle of every text is counted, and documents with a count of zero are omitted. Each block emits a
    shingle at most twice, which is enough to mark it as shared and keeps common passages from skewing a
    bucket. Within a bucket, a shingle is identified by a 32-bit tag; a hash collision makes two shingles look
    shared, which lowers the bound.
    """
    n_buckets = max(math.ceil(total_shingles / _SHINGLES_PER_BUCKET), 1)

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=_SCATTER_BYTES):
            shingle_sets = _compute_shingles(block["text"], width)
            shingles = np.concatenate(shingle_sets)
            doc_ids = np.repeat(
                block["doc_id"].to_numpy(), list(map(len, shingle_sets))
            )
            order = np.argsort(shingles)
            shingles = shingles[order]
            emit_mask = np.ones(len(order), bool)
            emit_mask[2:] = shingles[2:] != shingles[:-2]
            shingles = shingles[emit_mask]
            yield _pack_by_hash_range(
                shingles,
                n_buckets,
                tags=shingles.astype(np.uint32),
                owners=doc_ids[order[emit_mask]],
            )

    def count_unshared_in_bucket(bucket_rows: pa.Table) -> pa.Table:
        tags = from_binary_array(bucket_rows["tags"], np.uint32)[0]
        doc_ids = from_binary_array(bucket_rows["owners"], np.int64)[0]
        entries = (tags.astype(np.int64) << 32) | np.arange(len(tags))
        entries.sort()
        is_run_start = np.append(run_starts(entries >> 32), True)
        doc_ids, counts = np.unique(
            doc_ids[entries[is_run_start[:-1] & is_run_start[1:]] & 0xFFFFFFFF],
            return_counts=True,
        )
        hashes = mix64(doc_ids.view(np.uint64))
        order = np.argsort(hashes)
        return pa.table(
            _pack_by_hash_range(
                hashes[order],
                n_buckets,
                owners=doc_ids[order],
                counts=counts[order].astype(np.int32),
            )
        )

    def sum_partial_counts(bucket_rows: pa.Table) -> pa.Table:
        doc_ids = from_binary_array(bucket_rows["owners"], np.int64)[0]
        counts = from_binary_array(bucket_rows["counts"], np.int32)[0]
        grouped = pa.table({"doc_id": doc_ids, "n": counts}).group_by(
            "doc_id", use_threads=False
        )
        return grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n_private"})

    return (
        texts.mapInArrow(bucket_shingles, "bucket int, tags binary, owners binary")
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            count_unshared_in_bucket, "bucket int, owners binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(sum_partial_counts, "doc_id long, n_private long")
    )
