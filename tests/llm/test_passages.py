"""Tests for anchor chaining against brute-force references, and passage detection on injected duplicates."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    run_corpus_sql,
    make_documents,
    edge_case_rows,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from wingtally.llm.chaining import (
    ANCHOR_WORDS,
    score_chains,
    find_common_passages,
    edit_distance,
    find_anchors,
)
from wingtally.llm.passages import remove_passages, find_repeated_passages
from wingtally.llm.queries import fuzzy_repeated_passages


@pytest.mark.parametrize("seed", range(10))
def test_fenwick_chaining_matches_brute_force(seed):
    words, source = np.random.default_rng(seed).integers(0, 3, (2, 150))
    anchors = find_anchors(words, source)
    expected = []
    for anchor in anchors:
        assert np.array_equal(
            words[anchor.start : anchor.end],
            source[anchor.source_start : anchor.source_end],
        )
        candidate_scores = [0]
        for prev, score in zip(anchors, expected):
            gaps = (
                np.array(
                    [anchor.start - prev.end, anchor.source_start - prev.source_end]
                )
                + ANCHOR_WORDS
                - 1
            )
            candidate_scores += [score - gaps.sum() / 4] if gaps.min() >= 0 else []
        expected.append(
            anchor.end - anchor.start - ANCHOR_WORDS + 1 + max(candidate_scores)
        )
    assert score_chains(anchors)[0] == pytest.approx(expected)


@pytest.mark.parametrize("seed", range(10))
def test_chain_alignment_cost_equals_edit_distance(seed):
    rng = random.Random(seed)
    source = rng.sample(range(1000), 150)
    words = source.copy()
    for pos in range(135, 10, -15):
        words[pos : pos + rng.randint(0, 2)] = rng.sample(
            range(1000, 2000), rng.randint(0, 2)
        )
    pair = np.array(words), np.array(source)
    [match] = find_common_passages(find_anchors(*pair), *pair, 50, 0.8, 20)
    assert match == (0, len(words), 0, 150, edit_distance(words, source))


def test_chain_below_identity_threshold_yields_partial_match():
    source = np.arange(200)
    words = np.where((source > 70) & (source % 10 < 4), -1, source)
    [match] = find_common_passages(
        find_anchors(words, source), words, source, 50, 0.9, 20
    )
    assert match.start == 0 and 71 <= match.end < 100


def test_detects_and_removes_injected_passages(spark):
    rng = random.Random(1)
    passage = random_text(rng, 120).split()
    short_text = random_text(rng, 49)
    edited = [
        *passage[:30],
        "changed",
        *passage[31:60],
        *passage[62:90],
        "added",
        *passage[90:],
    ]
    contexts = {i: (random_text(rng, 200 + i), random_text(rng, 10)) for i in range(40)}
    variants = {
        1: " ".join(edited),
        2: "\n".join(passage[40:90]).upper(),
        3: short_text,
        4: short_text,
    }
    rows = [
        (i, f"{prefix} {variants.get(i, ' '.join(passage))} {suffix}")
        for i, (prefix, suffix) in contexts.items()
    ]
    docs_df = make_documents(
        spark, [*rows, rows[5], (50, "la " * 60), *edge_case_rows()]
    )

    matches_df = find_repeated_passages(docs_df)
    assert_same_rows(
        collect_rows(matches_df),
        [
            (1, 0, 201, 320, 200, 320, 4, 1 - 4 / 120),
            (2, 0, 202, 252, 240, 290, 0, 1.0),
            (50, -7, 0, 60, 0, 60, 0, 1.0),
            *((i, 0, 200 + i, 320 + i, 200, 320, 0, 1.0) for i in range(5, 40)),
        ],
    )
    cleaned_df = remove_passages(docs_df, matches_df)
    expected = [
        (i, text if i in (0, 3, 4) else " ".join(contexts[i]))
        for i, text in [*rows, rows[5]]
    ]
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(cleaned_df.select("doc_id", "text")),
        [*expected, (50, ""), *edge_case_rows()],
    )


def mutate_passage(rng: random.Random, passage: list[str], n_edits: int) -> list[str]:
    """Replace interior words, preserving word count. Half the time, two edits become a deletion and an insertion."""
    words = passage.copy()
    positions = rng.sample(range(1, len(passage) - 1), n_edits)
    for pos in positions:
        words[pos] = random_text(rng, 1)
    if rng.random() < 0.5:
        words[positions[0]], words[positions[1]] = (
            "",
            f"{words[positions[1]]} {passage[positions[1]]}",
        )
    return " ".join(words).split()


def test_detects_passages_regardless_of_edit_positions(spark):
    # The texts and edits are synthetic.
    rng, pairs = random.Random(3), []
    for n_words, n_edits in [
        (50, 2),
        (52, 3),
        (60, 6),
        (100, 15),
        (50, 10),
        (75, 15),
        (100, 20),
    ] * 40:
        passage = random_text(rng, n_words).split()
        pairs.append((passage, mutate_passage(rng, passage, n_edits)))
    for positions in (range(2, 50, 5), range(3, 40, 4), range(20, 30), range(1, 11)):
        passage = random_text(rng, 50).split()
        pairs.append(
            (
                passage,
                [
                    random_text(rng, 1) if i in positions else word
                    for i, word in enumerate(passage)
                ],
            )
        )
    rows = list(
        enumerate(
            " ".join([random_text(rng, 30), *words, random_text(rng, 30)])
            for pair in pairs
            for words in pair
        )
    )

    matches = find_repeated_passages(make_documents(spark, rows)).collect()
    assert {(row.doc_id, row.source_doc_id) for row in matches} == {
        (i, i - 1) for i in range(1, len(rows), 2)
    }
    for row in matches:
        target = split_words(rows[row.doc_id][1])[row.start_word : row.end_word]
        source = split_words(rows[row.source_doc_id][1])[
            row.source_start : row.source_end
        ]
        assert (
            len(target) >= 50
            and row.identity >= 0.8
            and edit_distance(target, source) <= row.edits
        )


def test_empty_table(spark):
    assert find_repeated_passages(make_documents(spark, [])).collect() == []


def assert_passages_complete_and_valid(
    matches: list, texts: list[tuple], min_words: int = 50
) -> None:
    """Assert that the matches are valid and cover every ``min_words``-word span seen in an earlier document."""
    words_by_doc = {doc_id: split_words(text) for doc_id, text in sorted(texts)}
    first_doc_by_hash = {}
    repeated = set()
    for doc_id, words in words_by_doc.items():
        for start in range(len(words) - min_words + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + min_words])), doc_id
                )
                != doc_id
            ):
                repeated.update(
                    (doc_id, pos) for pos in range(start, start + min_words)
                )
    assert repeated
    assert not repeated - {
        (row.doc_id, pos)
        for row in matches
        for pos in range(row.start_word, row.end_word)
    }
    for row in matches:
        words = words_by_doc[row.doc_id][row.start_word : row.end_word]
        assert row.source_doc_id < row.doc_id and len(words) >= min_words
        if len(words) < 200:
            assert (
                edit_distance(
                    words,
                    words_by_doc[row.source_doc_id][row.source_start : row.source_end],
                )
                <= row.edits
            )


def test_detects_exact_passage_despite_earlier_fragments(spark):
    passage = random_text(random.Random(2), 80).split()
    rows = [(start, " ".join(passage[start : start + 20])) for start in range(61)]
    rows += [(100, " ".join(passage)), (101, " ".join(["before", *passage, "after"]))]
    assert collect_rows(find_repeated_passages(make_documents(spark, rows))) == [
        (101, 100, 1, 81, 0, 80, 0, 1.0)
    ]


def test_detects_edited_passage_despite_earlier_fragments(spark):
    # The texts and edits are synthetic.
    passage = random_text(random.Random(2), 80).split()
    rows = [(start, " ".join(passage[start : start + 20])) for start in range(61)]
    rows += [
        (100, " ".join(passage)),
        (101, " ".join(["before", *passage[:40], "changed", *passage[41:], "after"])),
    ]
    assert collect_rows(find_repeated_passages(make_documents(spark, rows))) == [
        (101, 100, 1, 81, 0, 80, 1, 1 - 1 / 80)
    ]


def test_detects_edited_passages_regardless_of_fragment_length(spark):
    # The texts and edits are synthetic.
    rng, texts, expected = random.Random(4), [], set()
    for n_words, n_edits, fragment_len in [
        (50, 10, 5),
        (50, 10, 12),
        (60, 6, 20),
        (100, 20, 20),
        (60, 3, 45),
    ] * 8:
        passage = random_text(rng, n_words).split()
        texts += [
            passage[start : start + fragment_len]
            for start in range(n_words - fragment_len + 1)
        ]
        texts += [passage, mutate_passage(rng, passage, n_edits)]
        expected.add((len(texts) - 1, len(texts) - 2))
    matches = find_repeated_passages(
        make_documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert {(row.doc_id, row.source_doc_id) for row in matches} == expected


@pytest.mark.parametrize("min_words", [19, 50])
def test_detects_all_repeats_in_highly_repetitive_corpus(spark, min_words):
    rng = random.Random(min_words)
    lines = [random_text(rng, rng.randint(6, 20)) for _ in range(7)] + ["la " * 30]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 12))))
        for doc_id in range(120)
    ]
    assert_passages_complete_and_valid(
        find_repeated_passages(make_documents(spark, rows), min_words).collect(),
        rows,
        min_words,
    )


def test_query_covers_all_repeated_fifty_word_spans(spark, data_dir):
    texts = run_corpus_sql(data_dir("sf0.01"), "SELECT doc_id, text FROM documents")
    assert_passages_complete_and_valid(
        fuzzy_repeated_passages(spark, data_dir("sf0.01")).collect(), texts
    )
