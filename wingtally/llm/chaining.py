"""Fuzzy passage matching between two word sequences using anchors, collinear chaining and alignment."""

from collections.abc import Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

from wingtally.llm.words import hash_ngrams

ANCHOR_WORDS = 4

# Chain score penalty per skipped word in either text, in units of matched words.
_GAP_PENALTY = 0.25


class Match(NamedTuple):
    """An alignment of text words ``start:end`` to source words ``source_start:source_end``, with its edit count."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )

    def covers(self, other: "Match") -> bool:
        return self.start <= other.start and other.end <= self.end


class PrefixMaxTree:
    """A Fenwick tree for inclusive prefix-maximum queries."""

    def __init__(self, size: int, min_value: tuple):
        self._lowest = min_value
        self._nodes = [min_value] * (size + 1)

    def offer(self, position: int, entry: tuple) -> None:
        node = position + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], entry)
            node += node & -node

    def up_to(self, position: int) -> tuple:
        best, node = self._lowest, position + 1
        while node:
            best = max(best, self._nodes[node])
            node &= node - 1
        return best


def _common_prefix_length(words: np.ndarray, other: np.ndarray) -> int:
    limit = min(len(words), len(other))
    start = 0
    step = 128
    while start < limit:
        end = min(start + step, limit)
        if (mismatches := words[start:end] != other[start:end]).any():
            return start + int(mismatches.argmax())
        start, step = end, 4 * step
    return limit


def find_anchors(words: np.ndarray, source: np.ndarray) -> list[Match]:
    """Find maximal exact matches, seeded by shared k-mers, that cover every shared k-mer in ``words``.

    K-mers inside an earlier match are not used as seeds, so repetitive text produces few anchors. The result
    is sorted by both start and end.
    """
    kmers = hash_ngrams(words, ANCHOR_WORDS)
    source_kmers, first_positions = np.unique(
        hash_ngrams(source, ANCHOR_WORDS), return_index=True
    )
    if not len(source_kmers):
        return []
    kmer_idx = np.searchsorted(source_kmers, kmers).clip(max=len(source_kmers) - 1)
    seed_positions = np.flatnonzero(source_kmers[kmer_idx] == kmers)
    anchors: list[Match] = []
    cursor = 0
    while cursor < len(seed_positions):
        pos = int(seed_positions[cursor])
        source_pos = int(first_positions[kmer_idx[pos]])
        left_len = _common_prefix_length(words[:pos][::-1], source[:source_pos][::-1])
        right_len = max(
            _common_prefix_length(words[pos:], source[source_pos:]), ANCHOR_WORDS
        )
        while anchors and anchors[-1].start >= pos - left_len:
            anchors.pop()
        anchors.append(
            Match(
                pos - left_len,
                pos + right_len,
                source_pos - left_len,
                source_pos + right_len,
            )
        )
        cursor = np.searchsorted(seed_positions, pos + right_len - ANCHOR_WORDS + 1)
    return anchors


def score_chains(anchors: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each anchor, and the anchor's predecessor index (-1 if none).

    An anchor scores one point per k-mer. It can follow an anchor whose k-mers all start earlier in both texts,
    with a gap penalty per k-mer skipped in either. The penalty decomposes into one term per anchor, so a sweep
    over the text only needs the best completed anchor up to a given source position.
    """
    ends = [
        (anchor.end - ANCHOR_WORDS + 1, anchor.source_end - ANCHOR_WORDS + 1)
        for anchor in anchors
    ]
    tree = PrefixMaxTree(max(anchor.source_end for anchor in anchors), (-np.inf, -1))
    scores, predecessors, cursor = [], [], 0
    for anchor, (end, _) in zip(anchors, ends, strict=True):
        while ends[cursor][0] <= anchor.start:
            tree.offer(
                ends[cursor][1],
                (scores[cursor] + _GAP_PENALTY * sum(ends[cursor]), cursor),
            )
            cursor += 1
        value, predecessor = tree.up_to(anchor.source_start)
        prefix_score = value - _GAP_PENALTY * (anchor.start + anchor.source_start)
        scores.append(end - anchor.start + max(prefix_score, 0))
        predecessors.append(predecessor if prefix_score > 0 else -1)
    return scores, predecessors


def _extract_chains(anchors: Sequence[Match], max_gap: int) -> Iterator[list[Match]]:
    """Yield disjoint anchor chains, best first, splitting at gaps longer than ``max_gap`` words in either text."""
    scores, predecessors = score_chains(anchors)
    unused = set(range(len(anchors)))
    for idx in sorted(unused, key=lambda i: -scores[i]):
        chain: list[Match] = []
        while idx in unused:
            anchor = anchors[idx]
            if (
                chain
                and max(
                    chain[-1].start - anchor.end,
                    chain[-1].source_start - anchor.source_end,
                )
                > max_gap
            ):
                break
            chain.append(anchor)
            unused.remove(idx)
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def edit_distance(words: Sequence[int], other: Sequence[int]) -> int:
    row = list(range(len(other) + 1))
    for i, word in enumerate(words, 1):
        prev_row, row = row, [i]
        for j, other_word in enumerate(other):
            row.append(
                min(prev_row[j] + (word != other_word), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def _align(chain: Sequence[Match], words: np.ndarray, source: np.ndarray) -> list[int]:
    """Return the edit distance of each gap in a chain. If adjacent anchors overlap, the earlier one is trimmed."""
    edits = []
    for left, right in pairwise(chain):
        overlap = max(left.end - right.start, left.source_end - right.source_start, 0)
        gap = words[left.end - overlap : right.start]
        edits.append(
            edit_distance(
                gap.tolist(),
                source[left.source_end - overlap : right.source_start].tolist(),
            )
        )
    return edits


def _passages_from_chains(
    anchors: Sequence[Match],
    words: np.ndarray,
    source: np.ndarray,
    min_words: int,
    min_identity: float,
    max_gap: int,
) -> Iterator[Match]:
    """Yield aligned chains of at least ``min_words`` words.

    A chain below ``min_identity`` is split at the gap with the most edits, and both parts are retried.
    """
    candidates = (
        chain
        for chain in _extract_chains(anchors, max_gap)
        if chain[-1].end - chain[0].start >= min_words
    )
    pending = [(chain, _align(chain, words, source)) for chain in candidates]
    while pending:
        chain, edits = pending.pop()
        match = Match(
            chain[0].start,
            chain[-1].end,
            chain[0].source_start,
            chain[-1].source_end,
            sum(edits),
        )
        if match.end - match.start < min_words:
            continue
        if match.identity >= min_identity:
            yield match
        else:
            split_idx = max(
                range(len(edits)),
                key=lambda gap: (edits[gap], min(gap, len(edits) - gap)),
            )
            pending += [
                (chain[: split_idx + 1], edits[:split_idx]),
                (chain[split_idx + 1 :], edits[split_idx + 1 :]),
            ]


def may_align(
    words: np.ndarray, source: np.ndarray, min_words: int, min_identity: float
) -> bool:
    """Check whether any span of at least ``min_words`` has a ``min_identity`` fraction of its words in the source."""
    if len(words) < min_words or not len(source):
        return False
    sorted_source = np.sort(source)
    in_source = (
        sorted_source.take(sorted_source.searchsorted(words), mode="clip") == words
    )
    prefix_scores = np.append(0, in_source.cumsum()) - min_identity * np.arange(
        len(words) + 1
    )
    return (
        prefix_scores[min_words:] - np.minimum.accumulate(prefix_scores[:-min_words])
    ).max() > -1e-6


def _find_extensions(
    words: list[int], source: list[int], max_edits: int
) -> list[tuple[int, int, int]]:
    """Return ``(length, source_length, edits)`` for the longest prefix alignments that end in matching words.

    Only the furthest-reaching alignment on each diagonal (difference in prefix lengths) needs to be tracked.
    """
    extensions = [(0, 0, 0)]
    frontier = {0: 0}
    n_words = len(words)
    n_source = len(source)
    for edits in range(1, max_edits + 1):
        prev = frontier
        frontier = {}
        best = extensions[-1]
        for diagonal in range(-min(edits, n_words), min(edits, n_source) + 1):
            start = max(
                prev.get(diagonal, -1) + 1,
                prev.get(diagonal + 1, -1) + 1,
                prev.get(diagonal - 1, 0),
            )
            end = start = min(start, n_words, n_source - diagonal)
            while (
                end < n_words
                and end + diagonal < n_source
                and words[end] == source[end + diagonal]
            ):
                end += 1
            frontier[diagonal] = end
            if end > start and end > best[0]:
                best = end, end + diagonal, edits
        if best != extensions[-1]:
            extensions.append(best)
    return extensions


def _extend_anchor(
    anchor: Match,
    words: np.ndarray,
    source: np.ndarray,
    min_words: int,
    min_identity: float,
    max_gap: int,
) -> Match | None:
    """Extend an anchor with up to ``max_gap`` edits on each side and return the best passage, or None."""
    margin = 2 * min_words
    spans = [
        (words, anchor.start, anchor.end),
        (source, anchor.source_start, anchor.source_end),
    ]
    windows = (
        text[max(start - margin, 0) : end + margin] for text, start, end in spans
    )
    if not may_align(*windows, min_words, min_identity):
        return None
    left_exts = _find_extensions(
        *(text[:start][::-1][:margin].tolist() for text, start, _ in spans), max_gap
    )
    right_exts = _find_extensions(
        *(text[end : end + margin].tolist() for text, _, end in spans), max_gap
    )
    start, end, source_start, source_end, _ = anchor
    matches = (
        Match(
            start - left,
            end + right,
            source_start - source_left,
            source_end + source_right,
            l_edits + r_edits,
        )
        for (left, source_left, l_edits), (right, source_right, r_edits) in product(
            left_exts, right_exts
        )
        if left + end - start + right >= min_words
    )
    passages = (match for match in matches if match.identity >= min_identity)
    return max(
        passages,
        key=lambda match: match.end - match.start - 2 * match.edits,
        default=None,
    )


def find_common_passages(
    anchors: Sequence[Match],
    words: np.ndarray,
    source: np.ndarray,
    min_words: int,
    min_identity: float,
    max_gap: int,
) -> list[Match]:
    """Find shared passages of at least ``min_words`` by chaining anchors, then extending any uncovered anchors.

    A chain stops where edits are too dense for anchors to form, so it may not reach the ends of a passage.
    """
    if not anchors:
        return []
    passages = list(
        _passages_from_chains(anchors, words, source, min_words, min_identity, max_gap)
    )
    for anchor in sorted(anchors, key=lambda anchor: anchor.start - anchor.end):
        if any(passage.covers(anchor) for passage in passages):
            continue
        if extended := _extend_anchor(
            anchor, words, source, min_words, min_identity, max_gap
        ):
            passages = [
                *(passage for passage in passages if not extended.covers(passage)),
                extended,
            ]
    return passages
