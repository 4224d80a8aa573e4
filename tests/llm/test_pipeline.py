"""End-to-end pipeline tests on a corpus with one injected case per stage. The insults are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
)
from wingtally.dataflow import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, texts, labels, benchmark_items) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in texts
    ]
    make_documents(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_small_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_small_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture
def stage_results(monkeypatch):
    results = []
    original_settle = corpus_pipeline.settle
    monkeypatch.setattr(
        corpus_pipeline,
        "settle",
        lambda df: results.append(original_settle(df)) or results[-1],
    )
    return results


def test_each_stage_drops_only_expected_documents(spark, tmp_path, stage_results):
    rng = random.Random(1)
    texts = {
        i: random_text(rng, 100) + (" snorkwit grumbleface" if i % 5 == 0 else "")
        for i in range(100)
    }
    footer = "\n".join(random_text(rng, 5) for _ in range(20))
    benchmark_text = random_text(rng, 20)
    texts |= {
        101: f"{random_text(rng, 300)}\n{footer}",
        102: f"{random_text(rng, 300)}\n{footer}",
        104: apply_random_edits(rng, texts[1], 2),
        106: f"{random_text(rng, 200)} {benchmark_text}",
    }
    texts[103] = texts[101]
    labels = [(i, None if i % 2 else 1, int(i % 5 == 0)) for i in range(80)]
    folder = write_tables(
        spark,
        tmp_path,
        [*texts.items(), *edge_case_rows()],
        labels,
        [(1, benchmark_text)],
    )
    corpus_pipeline.run(spark, folder)

    source_df = spark.read.parquet(f"{folder}/documents.parquet")
    ids = [
        {row.doc_id for row in df.select("doc_id").collect()}
        for df in [source_df, *stage_results]
    ]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {*range(0, 100, 5)},
        {103},
        {104},
        {106},
        set(),
    ]
    assert all(df.dtypes == source_df.dtypes for df in stage_results[:-1])
    docs_by_id = {row.doc_id: row for row in stage_results[-2].collect()}
    assert docs_by_id[101].text == texts[101]
    assert (
        docs_by_id[102].n_chars
        == len(docs_by_id[102].text)
        < len(texts[102]) - len(footer) / 2
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
