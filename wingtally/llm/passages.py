"""Find and remove long exact or near-duplicate passages across documents.

Shared seeds (:mod:`wingtally.llm.seeds`) pair each document with a few earlier candidates. For each pair, the
regions around those seeds are chained and aligned by :mod:`wingtally.llm.chaining`. A second pass looks up
the unmatched seeds in pairs. A final exact-match pass adds the verbatim passages that both passes missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    exists,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    row_number,
    struct,
    substring,
    when,
)

from wingtally.dataflow import lookup_join
from wingtally.functions.values import quoted
from wingtally.llm.chaining import (
    ANCHOR_WORDS,
    Match,
    find_common_passages,
    find_anchors,
    may_align,
)
from wingtally.llm.frames import select_texts_with_id, keep_documents, settle
from wingtally.llm.seeds import WORD_DTYPE, SeedMatcher
from wingtally.llm.words import to_binary_array, blocks, split_on_whitespace
from wingtally.storage import unique_name

_PASSAGE_COLUMNS = [
    "doc_id",
    "source_doc_id",
    "start_word",
    "end_word",
    "source_start",
    "source_end",
    "edits",
]


def _hash_words(texts: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``words`` as 32-bit hashes, keeping the text with the most words for each id."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = split_on_whitespace(block["text"])
            hashes = to_binary_array(words.hashes().astype(WORD_DTYPE), words.offsets)
            yield pa.record_batch({"doc_id": block["doc_id"], "words": hashes})

    row_num = row_number().over(
        Window.partitionBy("doc_id").orderBy(octet_length("words").desc(), "words")
    )
    return (
        texts.mapInArrow(hash_batches, "doc_id long, words binary")
        .withColumn("copy", row_num)
        .where("copy = 1")
        .drop("copy")
    )


def _align_regions(
    regions: DataFrame,
    words: DataFrame,
    min_words: int,
    min_identity: float,
    max_gap: int,
) -> DataFrame:
    """Align each region pair and return its passages, plus exact matches of at least ``min_words`` (``is_anchor`` 1)."""
    columns = [*_PASSAGE_COLUMNS, "is_anchor"]

    def slice_region(first_col: str, last_col: str) -> Column:
        margin = 2 * min_words
        start = greatest(col(first_col) - margin, lit(0))
        segment = substring(
            "words",
            start * WORD_DTYPE.itemsize + 1,
            (col(last_col) + margin - start) * WORD_DTYPE.itemsize,
        )
        return struct(start.alias("start"), segment.alias("words"))

    def align_pair(pair: dict) -> Iterator[tuple[int, ...]]:
        target, source = pair["own"], pair["source"]
        segments = [
            np.frombuffer(region["words"], WORD_DTYPE) for region in (target, source)
        ]
        if not may_align(*segments, min_words, min_identity):
            return
        offsets = Match(
            target["start"], target["start"], source["start"], source["start"]
        )
        anchors = find_anchors(*segments)
        passages = find_common_passages(
            anchors, *segments, min_words, min_identity, max_gap
        )
        long_anchors = (
            anchor for anchor in anchors if anchor.end - anchor.start >= min_words
        )
        for matches, is_anchor in ((passages, 0), (long_anchors, 1)):
            for match in matches:
                yield pair["doc_id"], pair["source_doc_id"], *np.add(
                    match, offsets
                ), is_anchor

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [
                match
                for pair in batch.to_struct_array()
                for match in align_pair(pair.as_py())
            ]
            if matches:
                yield pa.record_batch(list(np.array(matches, np.int64).T), columns)

    return settle(
        regions.join(words, "doc_id")
        .select(
            "doc_id",
            "source_doc_id",
            "source_first",
            "source_last",
            slice_region("first", "last").alias("own"),
        )
        .join(words.withColumnRenamed("doc_id", "source_doc_id"), "source_doc_id")
        .select(
            "doc_id",
            "source_doc_id",
            "own",
            slice_region("source_first", "source_last").alias("source"),
        )
        # Avoid skew in the expensive alignment step: the join puts all pairs for a heavily copied source in one task.
        .repartition(
            int(regions.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "doc_id",
            "source_doc_id",
        )
        .mapInArrow(align_batches, ", ".join(f"{name} long" for name in columns))
    )


def _filter_uncovered_matches(
    matches: DataFrame, known_matches: DataFrame
) -> DataFrame:
    """Return the matches that are not contained in any passage of ``known_matches``."""
    is_contained = expr(
        "new.doc_id = old.doc_id AND old.start_word <= new.start_word AND new.end_word <= old.end_word"
    )
    return settle(
        matches.alias("new").join(
            known_matches.where("is_anchor = 0").alias("old"), is_contained, "left_anti"
        )
    )


def find_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    min_identity: float = 0.8,
    max_gap: int = 20,
    seed_words: int = ANCHOR_WORDS,
) -> DataFrame:
    """Find passages of at least ``min_words`` that a document shares with a source document that has a smaller id.

    Returns ``doc_id``, ``source_doc_id``, ``start_word`` and ``end_word`` (0-based, end exclusive), the source
    offsets ``source_start`` and ``source_end``, the number of word-level ``edits`` and the ``identity`` ratio.
    Texts are split on ASCII whitespace and A-Z is lowercased. Passages may overlap, and they cover every run of
    ``min_words`` consecutive words that also occurs in an earlier document. A fuzzy match starts and ends on
    matching words and spans gaps of up to ``max_gap`` words. It is found through seeds, which are exact matches of
    ``seed_words`` consecutive words: a 50-word passage with 20% edits retains at least seven four-word seeds.

    Null, empty and short texts produce no passages, and rows with a null id are ignored. Rows with the same id
    are deduplicated to the text with the most words and are not compared with each other. Empty input returns
    no rows.
    """
    if not 0 < min_identity <= 1:
        raise ValueError("min_identity must lie in (0, 1]")
    texts = select_texts_with_id(documents)
    matcher = SeedMatcher(seed_words, min_words, min_identity)
    shared_seeds = matcher.shared_seeds(texts)
    regions = settle(shared_seeds.select("doc_id", inline("regions")))
    candidate_ids = shared_seeds.select("doc_id").union(regions.select("source_doc_id"))
    words = settle(_hash_words(keep_documents(texts, candidate_ids)))
    matches = _align_regions(regions, words, min_words, min_identity, max_gap)
    extra_matches = _align_regions(
        matcher.further_regions(shared_seeds, matches),
        words,
        min_words,
        min_identity,
        max_gap,
    )
    matches = matches.unionByName(_filter_uncovered_matches(extra_matches, matches))
    exact_matches = matcher.remaining_repeats(shared_seeds, words, matches)
    max_length = greatest(
        col("end_word") - col("start_word"), col("source_end") - col("source_start")
    )
    passages = (
        matches.where("is_anchor = 0")
        .select(_PASSAGE_COLUMNS)
        .unionByName(settle(exact_matches))
    )
    return passages.withColumn("identity", 1 - col("edits") / max_length)


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the words in ``passages`` and their trailing whitespace from ``text``, keeping all rows and columns.

    Passages may overlap. Texts with no passages, including null texts, are left unchanged.
    """
    spans_col = unique_name("spans")
    spans_df = settle(
        passages.groupBy("doc_id").agg(
            collect_set(struct("start_word", "end_word")).alias(spans_col)
        )
    )

    def is_outside_spans(_: Column, word_idx: Column) -> Column:
        return ~exists(
            spans_col,
            lambda span: (span.start_word <= word_idx) & (word_idx < span.end_word),
        )

    cleaned_text = array_join(
        F.filter(regexp_extract_all("text", lit(r"\s*+\S++\s*+"), 0), is_outside_spans),
        "",
    )
    return (
        lookup_join(documents, spans_df, "doc_id", "left")
        .withColumn(
            "text", when(col(spans_col).isNull(), col("text")).otherwise(cleaned_text)
        )
        .select(*map(quoted, documents.columns))
    )
