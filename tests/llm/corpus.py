"""Helpers for small test corpora. All texts are synthetic, and some are deliberately corrupt."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wingtally.dataflow import create_small_df

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    *(
        "size",
        "words",
        "score",
        "chunk",
        "row",
        "key",
        "range",
        "first",
        "seed",
        "ids",
        "learn",
        "tile",
        "vector",
    ),
    *(
        "component_id",
        "item_id",
        "shard",
        "slot",
        "n_removed_chunks",
        "toxic_score",
        "labels",
        "a.b",
        "`c`",
    ),
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(
    rng: random.Random, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = random_text(rng, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, duplicate, repetitive and very long documents with null, negative or extreme ids."""
    rng = random.Random(99)
    duplicate_text = "\n".join(random_text(rng, 9) for _ in range(9))
    return [
        (None, None),
        (None, duplicate_text),
        (-1, None),
        (-2, ""),
        (-3, " \t\n\r\n\x0b"),
        (-4, duplicate_text),
        (-4, duplicate_text),
        (-5, "12 + 34 = ?!"),
        (-6, "ÉTÉ İstanbul 沼🐦 a\u00a0b J\u030c \0 <|endoftext|> <|ENDOFTEXT|>"),
        (-7, "la " * 5000),
        (-(2**63), "x" * 3000),
        (2**63 - 1, random_text(rng, 30_000)),
    ]


def make_documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    df = create_small_df(spark, rows, schema).coalesce(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def run_corpus_sql(data_dir: str, query: str) -> list[tuple]:
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark", "labels", "embeddings"):
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection.sql(query).fetchall()
