"""Tests for vectorized word and subword tokenization against reference implementations."""

import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import split_words
from wingtally.llm import subwords
from wingtally.llm.words import split_normalized_words, blocks, split_on_whitespace

TEXT_FRAGMENTS = [
    *" \t\n\x0b\r\x1c\x85\u00a0\u2003\0.,'|<>=-!07aZJéÉßÿ÷İΣ沼🐦\u0301\u030c\u0338",
    *(
        "'s",
        "'LL",
        "word",
        "Word",
        "abcdefgh",
        70 * "y",
        "<|endoftext|>",
        "<|EndOfText|>",
    ),
]
TEXTS_STRATEGY = st.lists(
    st.none()
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
    | st.text(),
    max_size=5,
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_hashes_match_iff_words_match(texts):
    words = split_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [end - start for start, end in pairwise(words.offsets)] == [
        len(split_words(text)) for text in texts
    ]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


def test_normalization_lowercases_and_strips_punctuation():
    words = split_normalized_words(pa.array(["«ÉTÉ», “it's”—OK…", None]))
    assert [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == ["été", "it", "s", "ok"]


def test_blocks_split_by_size_and_preserve_all_rows():
    texts = ["aaaa", None, "", 50 * "b", "c", "dddddddd", "ee"]
    actual = [
        block["text"].to_pylist()
        for block in blocks([pa.record_batch({"text": texts})], size=10)
    ]
    assert actual == [texts[:4], texts[4:6], texts[6:]]


@pytest.mark.parametrize(
    ("file", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_despite_cache_overflow(monkeypatch, file, by_word):
    monkeypatch.setattr(subwords, "_SLOT_BITS", 4)
    monkeypatch.setattr(subwords, "_POOL_IDS", 300)
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))
    encoder = subwords.SubwordEncoder(tokenizer)
    assert encoder.by_word == by_word

    @given(TEXTS_STRATEGY)
    @settings(deadline=None, max_examples=400 if by_word else 20)
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=1)
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_matches_tokenizer()
