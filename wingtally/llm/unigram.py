"""Word unigram scores with add-one smoothing, used as a baseline for language model scores.

Every word in the training texts is counted by its 64-bit hash. Counts for a fixed number of the most frequent
words are broadcast, so scoring never shuffles those words. All other counts are looked up with a join.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from wingtally.llm.frames import settle, select_texts
from wingtally.llm.words import blocks, lengths_to_offsets, split_on_whitespace

_BLOCKS_PER_COUNT = 24


def _count_words(texts: DataFrame) -> DataFrame:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for hashes in batched(
            (split_on_whitespace(block["text"]).hashes() for block in blocks(batches)),
            _BLOCKS_PER_COUNT,
        ):
            words, counts = np.unique(
                np.concatenate(hashes).view(np.int64), return_counts=True
            )
            yield pa.record_batch({"word": words, "n": counts})

    return (
        texts.select("text")
        .mapInArrow(compute_partial_counts, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def compute_unigram_scores(
    documents: DataFrame,
    train_filter: Column | None = None,
    max_broadcast_words: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score``.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. The score is
    the sum of log10((c + 1) / (N + V + 1)), where c is the token's count, N the total token count and V the
    vocabulary size in the rows matching ``train_filter`` (all rows by default). ``max_broadcast_words`` limits
    how many counts are broadcast and does not affect the result. Every row is scored, even if its id is null
    or duplicated. A null or empty text has only the end-of-text token. With no training rows, every score is 0.
    """
    train_df = select_texts(
        documents if train_filter is None else documents.where(train_filter)
    )
    counts_df = settle(_count_words(train_df))
    n_end_tokens = train_df.count()
    frequency_bins = (
        counts_df.groupBy(floor(4 * log2("n")))
        .agg(F.min("n"), count("*"), F.sum("n"))
        .collect()
    )
    vocab_size = 0
    train_tokens = n_end_tokens
    min_broadcast_count = math.inf
    for _, bin_min_count, bin_words, bin_tokens in sorted(frequency_bins, reverse=True):
        vocab_size = vocab_size + bin_words
        train_tokens = train_tokens + bin_tokens
        min_broadcast_count = (
            bin_min_count if vocab_size <= max_broadcast_words else min_broadcast_count
        )
    common_words = counts_df.where(col("n") >= min_broadcast_count).toArrow()
    broadcast_counts = documents.sparkSession.sparkContext.broadcast(
        (pd.Index(common_words["word"].to_numpy()), common_words["n"].to_numpy())
    )

    def score_common_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary, counts = broadcast_counts.value
        log_counts = np.append(np.log10(counts + 1.0), 0.0)
        for block in blocks(batches):
            words = split_on_whitespace(block["text"])
            hashes = words.hashes().view(np.int64)
            text_indices = words.text_numbers()
            vocab_indices = vocabulary.get_indexer(hashes)
            n_rare = np.bincount(text_indices[vocab_indices < 0], minlength=len(block))
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_words": np.diff(words.offsets),
                    "n_common": np.diff(words.offsets) - n_rare,
                    "common_gain": np.bincount(
                        text_indices, log_counts[vocab_indices], len(block)
                    ).astype(np.float64),
                    "rare": pa.ListArray.from_arrays(
                        lengths_to_offsets(n_rare), hashes[vocab_indices < 0]
                    ),
                }
            )

    schema = (
        "doc_id long, n_words long, n_common long, common_gain double, rare array<long>"
    )
    common_scores_df = select_texts(documents).mapInArrow(score_common_words, schema)
    common_scores_df = settle(
        common_scores_df.withColumn("row", monotonically_increasing_id())
    )
    rare_scores_df = (
        common_scores_df.select("row", explode("rare").alias("word"))
        .join(counts_df.where(col("n") < min_broadcast_count), "word")
        .groupBy("row")
        .agg(count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("rare_gain"))
    )
    n_tokens = col("n_words") + 1
    end_token_known = int(n_end_tokens > 0)
    log_count_sum = (
        col("common_gain")
        + coalesce("rare_gain", lit(0.0))
        + math.log10(n_end_tokens + 1)
    )
    return common_scores_df.join(settle(rare_scores_df), "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("n_common") + coalesce("n_rare", lit(0)) + end_token_known).alias(
            "n_known"
        ),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            log_count_sum
            - n_tokens * math.log10(train_tokens + vocab_size + end_token_known + 1)
        ).alias("base_score"),
    )
