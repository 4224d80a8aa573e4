"""Encode text as subword ids with a ``tokenizers`` file, caching by word to avoid encoding every occurrence."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wingtally.llm.words import (
    Words,
    is_ascii_alphanumeric,
    is_space,
    concat_text_bytes,
    lengths_to_offsets,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_SLOT_BITS = 22
_POOL_IDS = 1 << 23
_PROBES = [
    "It's  the End.\nOf 2024,5 DON'T!!\t(Été) x-ray 'sure'",
    " a\r\n\nb... ",
    "Über naïve ÆON’s",
]
# Byte-level vocabularies map the unprintable bytes, in this order, to the characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SPELLING = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE)}
# Lowercase ASCII and Latin-1 letters, which normalization leaves unchanged.
_PLAIN_LETTERS = frozenset(
    letter
    for letter in map(chr, [*range(0x61, 0x7B), *range(0xDF, 0x100)])
    if letter.isalpha()
)


class SharedTokenizer:
    """A tokenizer file, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``, sent to the executors."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        tokenizer_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._shared = spark.sparkContext.broadcast(
            {"definition": tokenizer_path.read_bytes()}
        )

    def vocabulary(self) -> dict[str, int]:
        return Tokenizer.from_buffer(self._shared.value["definition"]).get_vocab()

    def encoder(self) -> "SubwordEncoder":
        """Return this worker's encoder. It lives as long as the broadcast, so its word cache is reused across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = SubwordEncoder(
                Tokenizer.from_buffer(worker_state["definition"])
            )
        return worker_state["encoder"]


class SubwordEncoder:
    """A caching encoder that produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that lowercases, discards whitespace and splits letters from punctuation encodes each word
    independently, so its output is cached in a fixed-size table keyed by word hash. Probe texts detect whether
    a tokenizer behaves this way; if not, the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._starts = np.zeros(1 << _SLOT_BITS, np.int32)
        self._lengths = np.zeros(1 << _SLOT_BITS, np.int32)
        self._pool = np.empty(_POOL_IDS, np.min_scalar_type(tokenizer.get_vocab_size()))
        self._used = 0
        self.by_word = all(
            map(
                np.array_equal,
                self._encode_by_word(pa.array(_PROBES)),
                self._encode_whole(_PROBES),
            )
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the text offsets. Nulls count as empty."""
        if self.by_word:
            ids, offsets = self._encode_by_word(texts)
        else:
            raw_texts = texts.cast(pa.large_binary()).to_pylist()
            ids, offsets = self._encode_whole(
                [(text or b"").decode(errors="replace") for text in raw_texts]
            )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self._flatten(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts
            ]
        )

    def _flatten(self, id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        offsets = lengths_to_offsets(
            np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        )
        return (
            np.fromiter(chain.from_iterable(id_lists), self._pool.dtype, offsets[-1]),
            offsets,
        )

    def _encode_word(self, word: bytes) -> list[int]:
        text = word.decode(errors="replace")
        if _PLAIN_LETTERS.issuperset(text):
            byte_level_text = (
                text
                if word.isascii()
                else word.decode("latin-1").translate(_BYTE_SPELLING)
            )
            return [
                token.id for token in self._tokenizer.model.tokenize(byte_level_text)
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used > _POOL_IDS:
            self._keys[:], self._used = 0, 0
        words = _pretokenize(texts)
        word_codes, hashes = pd.factorize(words.hashes())
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        starts = self._starts[slots]
        lengths = self._lengths[slots]

        misses = np.flatnonzero(self._keys[slots] != hashes)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[word_codes] = np.arange(len(word_codes))
        spans = zip(
            words.starts[word_indices[misses]].tolist(),
            words.ends[word_indices[misses]].tolist(),
            strict=True,
        )
        ids, offsets = self._flatten(
            [self._encode_word(words.data[start:end]) for start, end in spans]
        )
        starts[misses], lengths[misses] = self._append(ids) + offsets[:-1], np.diff(
            offsets
        )
        misses = misses[np.unique(slots[misses], return_index=True)[1]]
        for table, values in (
            (self._keys, hashes),
            (self._starts, starts),
            (self._lengths, lengths),
        ):
            table[slots[misses]] = values[misses]

        token_counts = lengths.take(word_codes)
        token_offsets = lengths_to_offsets(token_counts)
        pool_indices = np.repeat(
            starts.take(word_codes) - token_offsets[:-1], token_counts
        )
        pool_indices += np.arange(len(pool_indices))
        return self._pool.take(pool_indices), token_offsets[words.offsets]

    def _append(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        return start


def _pretokenize(texts: pa.Array) -> Words:
    """Split texts on whitespace and wherever ASCII punctuation follows an ASCII letter or digit.

    Special tokens such as ``<|endoftext|>`` are neither split nor lowercased. An uppercase letter before a
    combining mark also keeps its case, because it may compose differently from the lowercase letter.
    """
    data, text_offsets = concat_text_bytes(texts)
    codes = np.frombuffer(data, np.uint8)
    in_word = ~is_space(codes)
    is_alphanumeric = is_ascii_alphanumeric(codes)
    is_punctuation = (
        (codes > 0x20) & (codes < 0x7F) & ~is_alphanumeric & (codes != ord("|"))
    )
    is_boundary = is_alphanumeric[:-1] & is_punctuation[1:]
    starts = np.flatnonzero((in_word[1:] > in_word[:-1]) | is_boundary) + 1
    ends = np.flatnonzero((in_word[1:] < in_word[:-1]) | is_boundary) + 1
    if b"<|" not in data:
        lowercased = codes.copy()
        lowercased[
            np.flatnonzero((codes[:-1] - np.uint8(ord("A")) < 26) & (codes[1:] < 0xCC))
        ] |= 0x20
        data = lowercased.tobytes()
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))
