"""Vectorized word splitting and hashing, using NumPy arrays over UTF-8 bytes."""

import ctypes
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 20

_PADDING = b" " * 8
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of whole rows with about ``size`` bytes in ``column``, to bound memory usage."""
    release_memory()
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        block_ids = (np.cumsum(lengths) - lengths) // size
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(block_ids)), len(batch)]
        ):
            yield batch.slice(start, end - start)
    release_memory()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose row i holds the raw bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary column with no nulls. Inverse of :func:`to_binary_array`."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` consecutive hashes."""
    hashes, n_ngrams = hashes.astype(np.uint64, copy=False), max(
        len(hashes) - width + 1, 0
    )
    combined = hashes[:n_ngrams].copy()
    for shift in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[shift : shift + n_ngrams]
    return mix64(combined)


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as one byte string with spaces around each, and their offsets. Nulls count as empty."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    padded_texts = pc.binary_join_element_wise(
        empty, texts.cast(pa.large_binary()).fill_null(empty), space
    )
    data, text_offsets = from_binary_array(padded_texts, np.uint8)
    return data.tobytes() + _PADDING, text_offsets


def is_space(codes: np.ndarray) -> np.ndarray:
    return (codes == 0x20) | (codes - np.uint8(0x09) <= 0x0D - 0x09)


def is_ascii_alphanumeric(codes: np.ndarray) -> np.ndarray:
    return ((codes | 0x20) - np.uint8(ord("a")) < 26) | (
        codes - np.uint8(ord("0")) < 10
    )


@dataclass(frozen=True)
class Words:
    """Word spans in a byte buffer. Word w is ``data[starts[w]:ends[w]]``; text t has words ``offsets[t]:offsets[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_runs(
        cls, data: bytes, text_offsets: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
        ends = np.flatnonzero(in_word[1:] < in_word[:-1]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def packed(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack the first ``lengths`` bytes (at most eight) at each position into one integer."""
        windows = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        return windows[positions] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed eight bytes at a time."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.packed(self.starts, lengths)
            + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[long_words] - offset
            hashes[long_words] = mix64(
                hashes[long_words]
                ^ self.packed(self.starts[long_words] + offset, remaining)
            )
            long_words = long_words[remaining > 8]
        for word_index in long_words:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and lowercase A-Z."""
    data, text_offsets = concat_text_bytes(texts)
    return Words.of_runs(
        data.lower(), text_offsets, ~is_space(np.frombuffer(data, np.uint8))
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split valid UTF-8 texts into lowercase words, dropping punctuation in ASCII, Latin-1 and U+2000 to U+203F."""
    data, text_offsets = concat_text_bytes(pc.utf8_lower(texts))
    codes = np.frombuffer(data, np.uint8)
    in_word = is_ascii_alphanumeric(codes) | (codes >= 0x80)
    latin1_punct = np.flatnonzero(codes == 0xC2)
    general_punct = np.flatnonzero((codes[:-1] == 0xE2) & (codes[1:] == 0x80))
    in_word[
        np.concatenate(
            [
                latin1_punct,
                latin1_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            ]
        )
    ] = False
    return Words.of_runs(data, text_offsets, in_word)
