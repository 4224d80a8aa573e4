"""Test content-defined line chunking and chunk deduplication."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tests.llm.corpus import make_documents, edge_case_rows, random_text
from tests.support import assert_same_rows, collect_rows
from wingtally.llm.line_chunks import split_line_chunks, remove_repeated_chunks


def lines(rng: random.Random, n_lines: int) -> list[str]:
    return [random_text(rng, 4) for _ in range(n_lines)]


def chunks_by_text(docs_df) -> dict[str, list[str]]:
    return dict(
        collect_rows(
            docs_df.where("text IS NOT NULL").select(
                "text", split_line_chunks(col("text"))
            )
        )
    )


def test_chunking_is_lossless_and_shift_resistant(spark):
    rng = random.Random(1)
    passage = lines(rng, 90)
    shifted_texts = [
        "\n".join(lines(rng, offset) + passage + lines(rng, 3)) for offset in range(6)
    ]
    text_to_chunks = chunks_by_text(
        make_documents(
            spark,
            [*enumerate([*shifted_texts, "\n\na\r\n \nb\n\n"]), *edge_case_rows()],
        )
    )
    assert all("\n".join(chunks) == text for text, chunks in text_to_chunks.items())
    assert all(
        "\n" in chunk for text in shifted_texts for chunk in text_to_chunks[text]
    )
    shared_chunks = set.intersection(
        *(set(text_to_chunks[text]) for text in shifted_texts)
    )
    assert len(shared_chunks) >= 20
    assert sum(chunk.count("\n") + 1 for chunk in shared_chunks) >= 80


def test_deduplication_matches_sequential_scan_in_id_order(spark):
    rng = random.Random(2)
    passage = lines(rng, 14)
    header = random_text(rng, 5)
    texts = [
        "\n".join([header, *lines(rng, i % 5), *passage * (i % 3), *lines(rng, 2)])
        for i in range(40)
    ]
    rows = [
        *enumerate([*texts, texts[7], header, header, header + "\n", header + "\n"]),
        (3, texts[8]),
        *edge_case_rows(),
    ]
    docs_df = make_documents(spark, rows)
    text_to_chunks = chunks_by_text(docs_df)
    seen_chunks = set()
    expected = {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        retained_chunks = []
        for chunk in text_to_chunks[text]:
            retained_chunks += (
                [] if chunk in seen_chunks and "\n" in chunk.strip() else [chunk]
            )
            seen_chunks.add(chunk)
        expected[doc_id, text] = (
            "\n".join(retained_chunks),
            len(text_to_chunks[text]) - len(retained_chunks),
        )

    result_df = remove_repeated_chunks(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "text", "n_removed_chunks", "chunk")),
        [
            (doc_id, *expected.get((doc_id, text), (text, 0)), "extra")
            for doc_id, text in rows
        ],
    )
    assert (
        expected[40, texts[7]][0],
        expected[42, header][0],
        expected[1, texts[1]][0],
    ) == ("", header, texts[1])


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    original_xxhash64 = xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda column: original_xxhash64(column) * int(str(column) != "chunk"),
    )
    result_df = remove_repeated_chunks(
        make_documents(spark, enumerate(["a\nb", "c\nd", "a\nb"]))
    )
    assert sorted(collect_rows(result_df.select("doc_id", "text"))) == [
        (0, "a\nb"),
        (1, "c\nd"),
        (2, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_documents(spark, [])).collect() == []
