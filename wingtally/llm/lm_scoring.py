"""Score documents with a causal self-attention model trained on the corpus itself.

Training runs for one epoch over all subwords of the training documents, which are hash-partitioned into
evenly sized shards. Each task trains a model replica on one shard, and the replicas are averaged after each
round. The first round uses a single shard to give the replicas a common initialization, and each later round
uses eight times as many shards as the previous one. Sharding depends only on the data, so the model is
independent of the cluster configuration.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wingtally.llm.attention import AttentionModel, ModelShape
from wingtally.llm.frames import settle
from wingtally.llm.subwords import SharedTokenizer
from wingtally.llm.words import to_binary_array, blocks, from_binary_array

_ROUND_GROWTH_FACTOR = 8


def _tokenize(texts: DataFrame, tokenizer: SharedTokenizer, end_id: int) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ids, offsets = tokenizer.encoder().encode(block["text"], end_id)
            with_counts = block.drop_columns("text").append_column(
                "n_subwords", pa.array(np.diff(offsets))
            )
            yield with_counts.append_column(
                "ids", to_binary_array(ids.astype(np.min_scalar_type(end_id)), offsets)
            )

    return texts.mapInArrow(
        encode_batches, "doc_id long, learn boolean, n_subwords long, ids binary"
    )


def _sum_sparse_entries(entries: DataFrame, length: int) -> np.ndarray:
    """Sum ``value`` by ``position`` in Spark and collect the result as a fixed-length dense vector."""
    sums = entries.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["position"].to_numpy(), sums["value"].to_numpy(), length)


def _to_sparse_entries(vector: np.ndarray) -> dict[str, np.ndarray]:
    positions = np.flatnonzero(vector)
    return {"position": positions, "value": vector[positions].astype(np.float64)}


def _count_subwords(train_df: DataFrame, end_id: int) -> np.ndarray:
    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(end_id + 1, np.int64)
        for block in blocks(batches, "ids"):
            counts += np.bincount(
                from_binary_array(block["ids"], np.min_scalar_type(end_id))[0],
                minlength=end_id + 1,
            )
        yield pa.record_batch(_to_sparse_entries(counts))

    return _sum_sparse_entries(
        train_df.select("ids").mapInArrow(count_ids, "position long, value double"),
        end_id + 1,
    )


def _train_round(
    model: AttentionModel, sharded_df: DataFrame, shards: range, lr: float
) -> AttentionModel:
    def train_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        ids = from_binary_array(
            shard.sort_by("draw")["ids"], np.min_scalar_type(model.end_id)
        )[0]
        return pa.table(
            _to_sparse_entries(
                model.trained_on(ids, lr, key[0].as_py()).flat_weights()
                - model.flat_weights()
            )
        )

    round_data = sharded_df.where(col("shard").between(shards[0], shards[-1]))
    round_data = round_data.repartitionById(len(shards), "shard").groupBy("shard")
    weights = model.flat_weights()
    delta_sum = _sum_sparse_entries(
        round_data.applyInArrow(train_shard, "position long, value double"),
        len(weights),
    )
    return model.with_weights((weights + delta_sum / len(shards)).astype(weights.dtype))


def _train(
    train_df: DataFrame, end_id: int, shape: ModelShape, shard_tokens: int, lr: float
) -> AttentionModel:
    counts = _count_subwords(train_df, end_id)
    model = AttentionModel.untrained(counts, shape)
    shards = range(math.ceil(counts.sum() / shard_tokens))
    row_hash = xxhash64("doc_id", "ids")
    shard = pmod(row_hash, lit(max(len(shards), 1))).cast("int")
    sharded_df = train_df.select(shard.alias("shard"), row_hash.alias("draw"), "ids")
    round_index = 0
    while shards:
        round_size = _ROUND_GROWTH_FACTOR**round_index
        model = _train_round(
            model, sharded_df, shards[:round_size], lr / (1 + round_index)
        )
        shards = shards[round_size:]
        round_index = round_index + 1
    return model


def compute_attention_scores(
    documents: DataFrame,
    learn_from: Column | None = None,
    shape: ModelShape = ModelShape(),
    shard_tokens: int = 1 << 22,
    learning_rate: float = 0.1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_subwords`` and ``score``, the log10 probability of the text's subwords and end token.

    The model is trained on the rows where ``learn_from`` is true (all rows by default). Every row is scored,
    even if its id is null or duplicated, and training rows are not deduplicated. A null or empty text is
    encoded as just the end token. With no training rows, all subwords are equally likely. Empty input returns
    no rows.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)
    end_id = len(tokenizer.vocabulary())
    is_training = lit(True) if learn_from is None else learn_from
    texts = documents.select(
        col("doc_id").cast("long"),
        is_training.alias("learn"),
        col("text").cast("string"),
    )
    tokens = settle(_tokenize(texts, tokenizer, end_id))
    model = _train(tokens.where("learn"), end_id, shape, shard_tokens, learning_rate)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "ids"):
            ids, offsets = from_binary_array(block["ids"], np.min_scalar_type(end_id))
            scores = np.add.reduceat(
                model.token_log_probabilities(ids, offsets), offsets[:-1]
            ) / math.log(10)
            yield block.drop_columns("ids").append_column("score", pa.array(scores))

    return tokens.drop("learn").mapInArrow(
        score_batches, "doc_id long, n_subwords long, score double"
    )
