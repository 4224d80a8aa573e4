"""Deduplicate runs of lines across the corpus using content-defined chunking.

A rolling hash is computed over a text's line hashes, and a chunk ends where that hash is a local minimum.
Each boundary therefore depends only on nearby lines: inserting text elsewhere does not shift it, and a long
passage is split the same way wherever it occurs. The first pass shuffles only chunk hashes. Chunk text is
shuffled only for duplicate hashes, and is then compared to confirm each match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wingtally.dataflow import lookup_join
from wingtally.functions.values import quoted
from wingtally.llm.frames import select_texts_with_id, settle
from wingtally.storage import unique_name

# Blank lines count as part of the preceding line.
_LINE_BREAK_PATTERN = r"\n(?=[^\S\n]*+\S)"


def _bind_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often lambdas inside ``func`` reference it."""
    return transform(array(value), lambda x: func(x))[0]


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )


def split_line_chunks(text: Column, window: int = 2, radius: int = 1) -> Column:
    """Split a text into chunks that reproduce the original when joined with newlines.

    The rolling hash is a cyclic polynomial (Buzhash) over ``window`` lines. A chunk ends at a line whose hash
    is lower than those of the ``radius`` lines on either side. Chunks therefore have more than ``radius`` lines,
    unless the whole text is shorter, and average ``2 * radius + 1`` lines.
    """
    if not 1 <= window <= 64 or radius < 1:
        raise ValueError("window must be 1 to 64 lines and radius at least 1")

    def compute_rolling_hashes(hashes: Column) -> Column:
        def hash_window(_: Column, line_index: Column) -> Column:
            window_hashes = (
                coalesce(get(hashes, line_index - lag), lit(0)) for lag in range(window)
            )
            return reduce(
                Column.bitwiseXOR,
                (_rotate_left(value, lag) for lag, value in enumerate(window_hashes)),
            )

        return transform(hashes, hash_window)

    def find_boundaries(rolling_hashes: Column) -> Column:
        def is_boundary(offset: Column) -> Column:
            local_min_checks = [
                get(rolling_hashes, offset - 1)
                < get(rolling_hashes, offset - 1 + direction * distance)
                for distance in range(1, radius + 1)
                for direction in (-1, 1)
            ]
            is_interior_boundary = reduce(
                Column.__and__, local_min_checks, offset < size(rolling_hashes) - radius
            )
            return (
                (offset == 0) | (offset == size(rolling_hashes)) | is_interior_boundary
            )

        return F.filter(sequence(lit(0), size(rolling_hashes)), is_boundary)

    def build_chunks(lines: Column) -> Column:
        def split_at(offsets: Column) -> Column:
            starts = F.slice(offsets, 1, size(offsets) - 1)
            return transform(
                starts,
                lambda pos, i: array_join(
                    F.slice(lines, pos + 1, offsets[i + 1] - pos), "\n"
                ),
            )

        hashes = transform(lines, lambda line: xxhash64(line))
        return _bind_once(
            _bind_once(_bind_once(hashes, compute_rolling_hashes), find_boundaries),
            split_at,
        )

    return when(
        text.isNotNull(), _bind_once(split(text, _LINE_BREAK_PATTERN), build_chunks)
    )


def find_repeated_chunks(
    documents: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Find every occurrence of a multi-line chunk except the first (smallest ``doc_id`` and position).

    Returns ``doc_id``, ``text_hash`` (of the full text), ``chunk_no`` (zero-based), ``chunk`` and ``first_doc_id``.
    """
    chunks = (
        select_texts_with_id(documents)
        .select("doc_id", xxhash64("text").alias("text_hash"), "text")
        .select(
            "doc_id",
            "text_hash",
            posexplode(split_line_chunks(col("text"), window, radius)),
        )
        .select(
            "doc_id",
            "text_hash",
            col("pos").alias("chunk_no"),
            col("col").alias("chunk"),
        )
        .withColumn("chunk_hash", xxhash64("chunk"))
    )
    duplicate_hashes = settle(
        chunks.groupBy("chunk_hash").count().where("count > 1").select("chunk_hash")
    )
    candidates = settle(
        lookup_join(chunks, duplicate_hashes, "chunk_hash", "left_semi")
    )
    position = struct("doc_id", "text_hash", "chunk_no")
    is_multiline = btrim("chunk", lit(" \t\n\x0b\x0c\r")).contains("\n")
    first_seen = settle(
        candidates.where(is_multiline)
        .groupBy("chunk_hash", "chunk")
        .agg(F.min(position).alias("first"))
    )
    duplicates = candidates.join(first_seen, ["chunk_hash", "chunk"]).where(
        position != col("first")
    )
    return duplicates.select(
        "doc_id",
        "text_hash",
        "chunk_no",
        "chunk",
        col("first.doc_id").alias("first_doc_id"),
    )


def remove_repeated_chunks(
    documents: DataFrame,
    window: int = 2,
    radius: int = 1,
    count_column: str = "n_removed_chunks",
) -> DataFrame:
    """Remove duplicate multi-line chunks from ``text`` and record the number removed in ``count_column``.

    The first occurrence of each chunk is kept, and all rows and columns are preserved. Single-line, null and
    empty texts are left unchanged, as are rows with a null id. A text becomes empty if all its chunks are
    removed. Rows with the same id and text are treated as one document and get the same result; rows that
    share only the id are separate documents.
    """
    text_hash_col = unique_name("text_hash")
    removed_col = unique_name("removed")
    removals = settle(
        find_repeated_chunks(documents, window, radius)
        .groupBy("doc_id", col("text_hash").alias(text_hash_col))
        .agg(collect_set("chunk_no").alias(removed_col))
    )

    def join_remaining_chunks(chunks: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(chunks) - 1), removed_col
        )
        return array_join(transform(remaining_indices, lambda i: chunks[i]), "\n")

    text = col("text").cast("string")
    deduplicated_text = _bind_once(
        split_line_chunks(text, window, radius), join_remaining_chunks
    )
    return (
        lookup_join(
            documents.withColumn(text_hash_col, xxhash64(text)),
            removals,
            ["doc_id", text_hash_col],
            "left",
        )
        .select(*map(quoted, documents.columns), removed_col)
        .withColumn(
            "text", when(col(removed_col).isNull(), text).otherwise(deduplicated_text)
        )
        .withColumn(count_column, coalesce(array_size(removed_col), lit(0)))
        .drop(removed_col)
    )
