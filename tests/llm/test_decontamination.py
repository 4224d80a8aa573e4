"""Test containment search against a brute-force comparison of every benchmark item with every document."""

import random
import re
from functools import partial

import pytest

from tests.llm.corpus import (
    run_corpus_sql,
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows
from wingtally.llm import decontamination
from wingtally.llm.decontamination import (
    find_contamination,
    remove_contaminated,
    sketch_items,
)
from wingtally.llm.queries import BENCHMARK_LEAKS_SQL, benchmark_leaks

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], percent: int
) -> list[tuple]:
    normalized_texts = {
        doc_id: f" {' '.join(re.findall(r'\w+', text.lower()))} "
        for doc_id, text in rows
        if text
    }
    matches = []
    for item_id, words in {
        (item_id, tuple(re.findall(r"\w+", text.lower())))
        for item_id, text in items
        if text
    }:
        shingles = {
            f" {' '.join(words[i : i + 5])} "
            for i in range(max(len(words) - 4, 1))
            if words
        }
        for doc_id, text in normalized_texts.items():
            n_shared = sum(shingle in text for shingle in shingles)
            if (
                doc_id is not None
                and n_shared
                and 100 * n_shared >= percent * len(shingles)
            ):
                matches.append(
                    (doc_id, item_id, n_shared, len(shingles), n_shared / len(shingles))
                )
    return matches


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_matches_brute_force_without_python_udfs_or_cross_joins(
    spark, monkeypatch, percent
):
    rng = random.Random(percent)
    texts = [random_text(rng, length) for length in (3, 5, 8, 12, 20, 21, 36, 60, 300)]
    items = [
        *enumerate(texts),
        (2, texts[2]),
        (20, texts[3].upper()),
        (None, texts[4]),
        (21, None),
        (22, "?!"),
    ]
    edited_texts = [
        apply_random_edits(rng, text, rng.randrange(2 + len(text) // 70))
        for text in texts * 15
    ]
    rows = [
        (doc_id, f"{random_text(rng, 80)}: {text.title().replace(' ', ',\n')}.")
        for doc_id, text in enumerate(edited_texts)
    ]
    rows += [rows[0], (None, texts[5]), *edge_case_rows()]

    plans = []
    original_settle = decontamination.settle
    monkeypatch.setattr(
        decontamination,
        "settle",
        lambda df: plans.append(get_executed_plan(df)) or original_settle(df),
    )
    matches_df = find_contamination(
        make_documents(spark, rows),
        make_documents(spark, items, ITEMS_SCHEMA),
        percent=percent,
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_executed_plan(matches_df)]),
    )
    assert_same_rows(
        collect_rows(matches_df), brute_force_contamination(rows, items, percent)
    )


def test_non_broadcast_join_does_not_shuffle_full_texts(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "lookup_join",
        partial(decontamination.lookup_join, limit_bytes=0),
    )
    matches_df = find_contamination(
        make_documents(spark, [(1, "a b c d e f")]),
        make_documents(spark, [(2, "b c d e f")], ITEMS_SCHEMA),
    )
    assert not re.search(
        r"Exchange hashpartitioning\([^\n]*words#", get_executed_plan(matches_df)
    )
    assert collect_rows(matches_df) == [(1, 2, 1, 1, 1.0)]


def test_sketch_length_depends_on_size_class(spark):
    rng = random.Random(1)
    items_df = make_documents(
        spark,
        [(length, random_text(rng, length)) for length in (14, 20, 104, 132)],
        ITEMS_SCHEMA,
    )
    sizes_df = sketch_items(items_df).selectExpr(
        "item_id", "size_class", "size(sketch)"
    )
    assert sorted(collect_rows(sizes_df)) == [
        (14, 4, 8),
        (20, 4, 8),
        (104, 7, 36),
        (132, 7, 36),
    ]


def test_removal_preserves_uncontaminated_rows_and_all_columns(spark):
    docs_df = make_documents(
        spark,
        [
            (1, "so one two three four five six"),
            (2, "one two three"),
            (None, "x"),
            (3, None),
        ],
    )
    clean_df = remove_contaminated(
        docs_df,
        make_documents(spark, [(1, "One, two, three, four, five.")], ITEMS_SCHEMA),
    )
    assert clean_df.columns == docs_df.columns
    assert {row.doc_id for row in clean_df.collect()} == {2, None, 3}


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_input_returns_no_rows(spark, rows, items):
    assert (
        find_contamination(
            make_documents(spark, rows), make_documents(spark, items, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_sql_without_rdd_api(spark, data_dir, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "rdd", None)
    expected = run_corpus_sql(data_dir("sf0.01"), BENCHMARK_LEAKS_SQL)
    assert expected
    assert_same_rows(collect_rows(benchmark_leaks(spark, data_dir("sf0.01"))), expected)
