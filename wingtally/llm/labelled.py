"""Draw a stratified sample of labelled texts that is small enough to fit a classifier in a single process."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    make_valid_utf8,
    octet_length,
    struct,
    to_json,
)

from wingtally.dataflow import lookup_join
from wingtally.functions.draws import uniform_draw
from wingtally.llm.frames import settle, text_bytes, select_texts


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and text bytes in a sample, split evenly across label combinations."""

    rows: int = 8192
    text_bytes: int = 24 << 20


def sanitize_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing malformed UTF-8 with U+FFFD."""
    return select_texts(documents).withColumn("text", make_valid_utf8("text"))


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    columns: Sequence[str],
    limits: SampleLimits,
) -> DataFrame:
    """Sample full texts with their ``labels`` (a struct of ``columns``) and ``weight`` (the rows each represents).

    Ids are sampled by hash before any text is read, so the sample is reproducible on any cluster. Labels
    without an id or a text are dropped, and duplicate rows count once.
    """
    labelled = labels.where(col("doc_id").isNotNull()).select(
        "doc_id", struct(*columns).alias("labels")
    )
    labelled = labelled.withColumn("stratum", to_json("labels"))
    sizes = settle(labelled.groupBy("stratum").agg(count("*").alias("size")))
    n_strata = max(sizes.count(), 1)
    max_rows = limits.rows // n_strata
    max_bytes = limits.text_bytes // n_strata
    sampled = lookup_join(labelled, sizes, "stratum").withColumn(
        "draw", uniform_draw("doc_id", "labelled sample")
    )
    sampled = settle(sampled.where(col("draw") * col("size") < max_rows).distinct())
    texts = sanitize_texts(documents).where(octet_length("text") <= max_bytes)
    by_stratum = Window.partitionBy("stratum")
    running = by_stratum.orderBy("draw", "text").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        lookup_join(texts, sampled, "doc_id")
        .distinct()
        .withColumn(
            "fits",
            (count("*").over(running) <= max_rows)
            & (F.sum(text_bytes()).over(running) <= max_bytes),
        )
        .where("fits")
        .select(
            "draw",
            "stratum",
            "text",
            "labels",
            (col("size") / count("*").over(by_stratum)).alias("weight"),
        )
    )


def sort_by_draw(sample: pa.Table) -> pa.Table:
    return sample.sort_by([(name, "ascending") for name in ("draw", "stratum", "text")])
