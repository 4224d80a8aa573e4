"""Queries that run each corpus operator with production settings on a directory of Parquet tables."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, struct

from wingtally.dataflow import ensure_parallelism
from wingtally.llm.decontamination import find_contamination
from wingtally.llm.frames import text_bytes, select_texts
from wingtally.llm.jaccard import cluster_near_duplicates
from wingtally.llm.language import LanguageCode
from wingtally.llm.line_chunks import remove_repeated_chunks
from wingtally.llm.lm_scoring import compute_attention_scores
from wingtally.llm.neighbours import OneBitIndex
from wingtally.llm.packing import tokenize_into_pieces, pack_pieces
from wingtally.llm.passages import find_repeated_passages
from wingtally.llm.sharding import assign_shards
from wingtally.llm.toxicity import ClassifierChain
from wingtally.llm.unigram import compute_unigram_scores


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def _is_held_out(n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds == 2).alias(
        "held_out"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine of each vector whose id is divisible by 50, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return OneBitIndex.build(embeddings).search(
        embeddings.where(col("vec_id") % 50 == 0), k=5
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove multi-line chunks that occur earlier in the corpus, returning each text and the number removed."""
    return remove_repeated_chunks(select_texts(_read_documents(spark, data_dir)))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with at least 75% Jaccard similarity on five-word shingles."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * shared.n >= 75 * (one.n + other.n - shared.n)),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other_id)
SELECT doc_id, n AS n_shingles, min(other_id) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under self-attention and unigram models trained on 6/7 of the corpus.

    Rows with the same id, including null, all receive the minimum attention score of their group.
    """
    documents = _read_documents(spark, data_dir)
    held_out = _is_held_out(7)
    min_score = F.min(struct("score", "n_subwords")).alias("model")
    attention_df = (
        compute_attention_scores(documents, ~held_out)
        .groupBy(col("doc_id").alias("scored_id"))
        .agg(min_score)
    )
    scores = compute_unigram_scores(documents, ~held_out).join(
        attention_df, col("doc_id").eqNullSafe(col("scored_id"))
    )
    return scores.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "model.*",
    )


def toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the ``labels`` table that predicts low quality first, then toxicity."""
    labels = read_table(spark, data_dir, "labels").withColumn(
        "low_quality", 1 - col("quality")
    )
    return ClassifierChain.fit(
        read_table(spark, data_dir, "documents"), labels, ["low_quality", "toxic"]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and the predicted probability of each label in the chain."""
    scores = toxicity_chain(spark, data_dir).predict(_read_documents(spark, data_dir))
    return scores.select(
        "doc_id",
        (col("toxic_score") >= 0.5).alias("toxic"),
        "toxic_score",
        "low_quality_score",
    )


def fuzzy_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that match an earlier document with up to 20% edits."""
    return find_repeated_passages(_read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language with a model fitted on a sample of the 75% training split."""
    held_out = _is_held_out(4)
    model = LanguageCode.fit(read_table(spark, data_dir, "documents").where(~held_out))
    return model.predict(_read_documents(spark, data_dir)).select(
        "doc_id", held_out, "lang_pred", "score", "ambiguous"
    )


def packing_layout(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in 4096-token sequences, with a checksum in place of its token ids."""
    return pack_pieces(
        tokenize_into_pieces(documents)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`packing_layout` of all documents."""
    return packing_layout(_read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 75% of the item's five-word shingles."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM documents),
items AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words,
           least(len(words), 5) AS width
    FROM benchmark),
wanted AS (
    SELECT *, count(*) OVER (PARTITION BY item_id, words) AS n_shingles
    FROM (SELECT DISTINCT item_id, words,
                 unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS shingle
          FROM items WHERE width > 0)),
held AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM texts, (SELECT DISTINCT width FROM items WHERE width > 0))
SELECT doc_id, item_id, count(*) AS n_shared, n_shingles, count(*) / n_shingles AS containment
FROM held JOIN wanted USING (shingle)
GROUP BY doc_id, item_id, words, n_shingles HAVING 100 * count(*) >= 75 * n_shingles
"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size. Null text is checksummed as an empty string."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    documents = select_texts(_read_documents(spark, data_dir)).withColumns(
        {"size": text_bytes() + 1, "text_crc32": checksum}
    )
    return assign_shards(documents, shards=16, size=col("size")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
