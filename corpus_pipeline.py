"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All stages except
the last preserve the ``documents`` schema. ``run`` checkpoints each result to ``spark.checkpoint.dir`` and reads
it back, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wingtally.dataflow import ensure_parallelism
from wingtally.llm.decontamination import remove_contaminated
from wingtally.llm.frames import settle
from wingtally.llm.jaccard import remove_near_duplicates
from wingtally.llm.line_chunks import remove_repeated_chunks
from wingtally.llm.queries import packing_layout, read_table, toxicity_chain
from wingtally.storage import unique_name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted on the labelled documents in ``sf_dir``."""
    return toxicity_chain(spark, sf_dir).remove(docs, "toxic")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, drop documents left blank, and update ``n_chars`` for modified documents.

    Documents whose text was already null or empty are kept.
    """
    count_column = unique_name("n_removed")
    is_modified = col(count_column) > 0
    deduped_df = remove_repeated_chunks(docs, count_column=count_column).where(
        ~is_modified | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
    return deduped_df.drop(count_column)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (five-word shingle Jaccard similarity >= 0.75)."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document segment to a sequence of at most 4096 tokens."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequence layout.

    Null and empty texts pass every filter and produce a single end-of-text token. An empty table returns no rows.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, ensure_parallelism(docs, "doc_id"), sf_dir))
    return docs
