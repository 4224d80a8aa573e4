"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from wingtally.dataflow import lookup_join, materialize
from wingtally.functions.values import quoted

_WRITE_CONF = {
    # Shuffle files are redundant once the result is written, but would otherwise remain until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row may hold a full text or a page of shingle sets, so keep Parquet reader and Arrow batches small.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def settle(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, clean up its shuffle files and read it back without lineage."""
    conf = rows.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _WRITE_CONF}
    try:
        for name, value in _WRITE_CONF.items():
            conf.set(name, value)
        return materialize(rows)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id because they cannot be compared."""
    return select_texts(documents).where(col("doc_id").isNotNull())


def text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def keep_documents(documents: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Return the documents whose id is in ``included_ids``. Texts are shuffled only if the id set is large."""
    return _filter_by_id(documents, included_ids, "left_semi")


def exclude_documents(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the documents whose id is not in ``excluded_ids``, including those with a null id."""
    return _filter_by_id(documents, excluded_ids, "left_anti")


def _filter_by_id(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    filtered = lookup_join(
        documents, settle(ids.select("doc_id").distinct()), "doc_id", how
    )
    return filtered.select(*map(quoted, documents.columns))
