"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.llm.corpus import (
    run_corpus_sql,
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from wingtally.dataflow import create_small_df
from wingtally.llm import shingles
from wingtally.llm.components import connected_components
from wingtally.llm.frames import select_texts_with_id
from wingtally.llm.jaccard import cluster_near_duplicates
from wingtally.llm.queries import NEAR_DUPLICATE_CLASSES_SQL, near_duplicate_classes


def make_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def reference_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def brute_force_clusters(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    shingled_docs = [
        (doc_id, make_shingles(text, width))
        for doc_id, text in rows
        if doc_id is not None
    ]
    shingles_by_id = dict(sorted(shingled_docs, key=lambda row: -len(row[1])))
    pairs = combinations(shingles_by_id.items(), 2)
    edges = [
        (id_a, id_b)
        for (id_a, set_a), (id_b, set_b) in pairs
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    ]
    return [
        (doc_id, len(shingles_by_id[doc_id]), root)
        for doc_id, root in reference_components(shingles_by_id, edges).items()
    ]


def test_clusters_match_brute_force_with_duplicates_chained_edits_and_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "_SHINGLES_PER_BUCKET", 9000)
    rng = random.Random(1)
    base_text = random_text(rng, 120)
    boilerplate = random_text(rng, 60)
    revisions = [random_text(rng, 100)]
    words = random_text(rng, 12).split()
    for _ in range(40):
        revisions.append(
            apply_random_edits(rng, revisions[-1], rng.choice([2, 2, 2, 3]))
        )
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(120)),
        *(f"{boilerplate} {random_text(rng, rng.randint(4, 30))}" for _ in range(60)),
        *revisions,
        *30 * [random_text(rng, 40)],
        *(" ".join(words[:length]) for length in (12, 10, 8)),
        *("Two words", "two\tWORDS", "two words more", "É", "é", ""),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (texts.index(revisions[5]), random_text(rng, 300)),
        *edge_case_rows(),
    ]
    assert_same_rows(
        collect_rows(
            cluster_near_duplicates(make_documents(spark, rows), page_tokens=300)
        ),
        brute_force_clusters(rows, 5, 75),
    )


@pytest.mark.parametrize(("percent", "vocabulary"), [(50, 40), (75, 15)])
def test_clusters_match_brute_force_on_dense_random_sets(spark, percent, vocabulary):
    rng = random.Random(percent)
    rows = [
        (doc_id, " ".join(map(str, rng.sample(range(vocabulary), rng.randint(3, 10)))))
        for doc_id in range(400)
    ]
    expected = brute_force_clusters(rows, 1, percent)
    assert 20 < len({root for *_, root in expected}) < 390
    assert_same_rows(
        collect_rows(
            cluster_near_duplicates(
                make_documents(spark, rows), 1, percent, page_tokens=12
            )
        ),
        expected,
    )


def test_counts_unshared_shingles_per_document(spark):
    rng = random.Random(3)
    shared_text = random_text(rng, 30)
    rows = [
        (doc_id, f"{random_text(rng, doc_id)} {shared_text * (doc_id % 2)}")
        for doc_id in range(30)
    ]
    doc_frequencies = Counter(
        shingle for _, text in rows for shingle in make_shingles(text, 5)
    )
    expected = Counter(
        doc_id
        for doc_id, text in rows
        for shingle in make_shingles(text, 5)
        if doc_frequencies[shingle] == 1
    )
    counts_df = shingles.count_unshared_shingles(
        select_texts_with_id(make_documents(spark, rows)), 5, total_shingles=10**7
    )
    assert dict(collect_rows(counts_df)) == expected


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    nodes = random.Random(4).sample(range(-100, 100), 120)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], leaf) for leaf in nodes[61:]),
        (nodes[0], nodes[0]),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "a long, b long"), links_per_task=25
    )
    expected = reference_components(nodes, edges)
    assert sorted(collect_rows(components_df)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    sf_dir = data_dir("sf0.01")
    assert_same_rows(
        collect_rows(near_duplicate_classes(spark, sf_dir)),
        run_corpus_sql(sf_dir, NEAR_DUPLICATE_CLASSES_SQL),
    )
