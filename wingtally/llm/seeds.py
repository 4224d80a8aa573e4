"""Find candidate duplicate passages across documents using word k-mers as seeds.

Every k-mer of a text is a seed. An edit changes at most k of them, so a passage retains a guaranteed number of seeds
regardless of where its edits fall. Each seed is joined only to the first document containing it, so the number of
pairs is linear rather than quadratic in the number of copies. These pairs miss a passage whose parts all occur
even earlier as scattered fragments. :meth:`SeedMatcher.further_regions` therefore also pairs a text with the first
document that contains two of its parts close together, and :meth:`SeedMatcher.remaining_repeats` finds any
remaining exact duplicates.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    floor,
    lag,
    lead,
    octet_length,
    row_number,
    struct,
)

from wingtally.llm.frames import settle, text_bytes
from wingtally.llm.holders import Buckets, Records, hash_positions, take_records
from wingtally.llm.words import (
    to_binary_array,
    blocks,
    from_binary_array,
    hash_ngrams,
    lengths_to_offsets,
    run_starts,
    mix64,
    split_on_whitespace,
)

# Words are represented as hashes of this dtype.
WORD_DTYPE = np.dtype("<u4")

_TYPICAL_WORD_BYTES = 6
_TYPICAL_PAIRS_PER_PIECE = 20
_PIECE_BLOCK_BYTES = 1 << 17
_POSITION_FIELDS = {"doc_id": "<i8", "at": "<i4"}
_REGION_SCHEMA = (
    "source_doc_id long, first int, last int, source_first int, source_last int"
)

# A piece is a span of consecutive shared seeds that always co-occur. Its name is the same hash in every document.
_PIECE_DTYPE = np.dtype(
    [("name", "<u8"), ("at", "<i4"), ("size", "<i4"), ("is_first", "?")]
)


def _sliding_extrema(
    values: np.ndarray, window: int, reduce_fn: Callable
) -> np.ndarray:
    """Return the rolling minimum or maximum over ``window`` consecutive values."""
    width = 1
    while width < window:
        step = min(width, window - width)
        values = reduce_fn(values[:-step], values[step:])
        width = width + step
    return values


def _pair_starts(hits: Records) -> np.ndarray:
    return run_starts(hits["doc_id"]) | run_starts(hits["source_doc_id"])


def _hit_extents(hits: Records, spans: np.ndarray | int = 0) -> Records:
    """Return the range of hit positions on both sides of each (document, source) pair. Hits must be grouped by pair."""
    starts = np.flatnonzero(_pair_starts(hits))
    return {
        "doc_id": hits["doc_id"][starts],
        "source_doc_id": hits["source_doc_id"][starts],
        "first": np.minimum.reduceat(hits["at"], starts),
        "last": np.maximum.reduceat(hits["at"] + spans, starts),
        "source_first": np.minimum.reduceat(hits["source_at"], starts),
        "source_last": np.maximum.reduceat(hits["source_at"] + spans, starts),
    }


def _with_matches(documents: DataFrame, matches: DataFrame) -> DataFrame:
    spans = collect_set(array("start_word", "end_word", "edits")).alias("matches")
    return documents.join(matches.groupBy("doc_id").agg(spans), "doc_id", "left")


@dataclass(frozen=True)
class SeedMatcher:
    """Finds candidate passages of at least ``min_identity`` using seeds of ``seed_words`` words.

    A *run* is ``min_words`` consecutive words.
    """

    seed_words: int
    min_words: int
    min_identity: float

    def __post_init__(self):
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError("min_words must cover a seed, which may not be empty")

    @property
    def _sure_share(self) -> float:
        """The minimum fraction of a long passage's seeds that are unaffected by edits."""
        return 1 - self.seed_words * (1 - self.min_identity)

    @property
    def _sure_seeds(self) -> int:
        """The minimum number of seeds that a passage shares with its source."""
        return max(
            math.ceil(round(self._sure_share * self.min_words, 9))
            - self.seed_words
            + 1,
            1,
        )

    @property
    def _reach(self) -> int:
        """The window size within which a passage of any length has ``_sure_seeds`` shared seeds."""
        if self._sure_seeds == 1:
            return self.min_words
        return math.ceil(
            (2 * self._sure_seeds + self.seed_words - 3) / self._sure_share
        )

    def _seeds(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for block in blocks(batches):
            words = split_on_whitespace(block["text"])
            kmers = hash_ngrams(words.hashes().astype(WORD_DTYPE), self.seed_words)
            word_rows = words.text_numbers()
            valid_idx = np.flatnonzero(
                word_rows[: len(kmers)] == word_rows[self.seed_words - 1 :]
            )
            row_idx = word_rows[valid_idx]
            yield {
                "key": kmers[valid_idx],
                "doc_id": block["doc_id"].to_numpy()[row_idx],
                "at": valid_idx - words.offsets[row_idx],
            }

    def _crowded(self, is_group_start: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Flag seeds in a window dense enough for a passage. ``positions`` must be ascending within each group."""
        global_positions = (np.cumsum(is_group_start) << 32) + positions
        lookahead = self._sure_seeds - 1
        if len(global_positions) <= lookahead:
            return np.zeros(len(global_positions), bool)
        is_dense = (
            global_positions[lookahead:]
            - global_positions[: len(global_positions) - lookahead]
            <= self._reach
        )
        return _sliding_extrema(np.pad(is_dense, lookahead), lookahead + 1, np.maximum)

    def _pieces(
        self, seeds: Records, is_span_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pieces and their document ids. ``is_span_start`` marks seeds with no adjacent predecessor."""
        starts = np.flatnonzero(is_span_start | run_starts(seeds["company"]))
        first_seeds = take_records(seeds, starts)
        pieces = np.empty(len(starts), _PIECE_DTYPE)
        pieces["name"] = hash_positions(
            first_seeds["source_doc_id"], first_seeds["source_at"]
        )
        pieces["at"], pieces["size"] = (
            first_seeds["at"],
            np.maximum.reduceat(seeds["at"], starts) - first_seeds["at"] + 1,
        )
        pieces["is_first"] = first_seeds["source_doc_id"] == first_seeds["doc_id"]
        is_candidate = np.maximum.reduceat(
            self._crowded(run_starts(seeds["doc_id"]), seeds["at"]), starts
        )
        return pieces[is_candidate], first_seeds["doc_id"][is_candidate]

    def _by_document(self, seeds: Records) -> pa.RecordBatch:
        seeds = take_records(seeds, np.lexsort((seeds["at"], seeds["doc_id"])))
        positions = seeds["at"]
        is_span_start = run_starts(seeds["doc_id"]) | (
            positions - np.roll(positions, 1) > 1
        )
        run_doc_ids = seeds["doc_id"][is_span_start][
            positions[np.roll(is_span_start, -1)] - positions[is_span_start]
            >= self.min_words - self.seed_words
        ]
        pieces, piece_doc_ids = self._pieces(seeds, is_span_start)
        doc_ids = piece_doc_ids[run_starts(piece_doc_ids)]

        def compute_offsets(sorted_doc_ids: np.ndarray) -> np.ndarray:
            return np.append(
                np.searchsorted(sorted_doc_ids, doc_ids), len(sorted_doc_ids)
            )

        hits = take_records(seeds, seeds["source_doc_id"] < seeds["doc_id"])
        hits = take_records(hits, np.lexsort((hits["source_doc_id"], hits["doc_id"])))
        regions = _hit_extents(
            take_records(hits, self._crowded(_pair_starts(hits), hits["at"]))
        )
        region_offsets = compute_offsets(regions.pop("doc_id"))
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "pieces": to_binary_array(pieces, compute_offsets(piece_doc_ids)),
                "may_share_a_run": np.isin(doc_ids, run_doc_ids),
                "regions": pa.ListArray.from_arrays(
                    region_offsets, pa.record_batch(regions).to_struct_array()
                ),
            }
        )

    def shared_seeds(self, texts: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` that shares enough nearby seeds with other documents to contain a passage.

        ``pieces`` holds its spans of consecutive shared seeds, and ``may_share_a_run`` indicates whether they cover
        a run. ``regions`` lists the earlier documents in which enough of those seeds first occur, with the position
        ranges in both documents.
        """
        n_words = (
            texts.agg(F.sum(text_bytes())).first()[0] or 0
        ) // _TYPICAL_WORD_BYTES
        buckets = Buckets.holding(texts.sparkSession, n_words)
        schema = f"doc_id long, pieces binary, may_share_a_run boolean, regions array<struct<{_REGION_SCHEMA}>>"
        return settle(
            buckets.first_holders(
                texts, self._seeds, _POSITION_FIELDS, self._by_document, schema
            )
        )

    def _piece_pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        """Yield piece pairs within ``_reach`` that span enough seeds for a passage, unless both are already matched."""
        for block in blocks(batches, "pieces", _PIECE_BLOCK_BYTES):
            pieces, offsets = from_binary_array(block["pieces"], _PIECE_DTYPE)
            row_idx = np.repeat(np.arange(len(block)), np.diff(offsets))
            first = pieces["at"]
            last = pieces["at"] + pieces["size"] - 1
            is_covered = np.zeros(len(pieces), bool)
            for (low, high), matches in zip(
                pairwise(offsets), block["matches"].to_pylist(), strict=True
            ):
                for start, end, _ in matches or ():
                    is_covered[low:high] |= (start <= first[low:high]) & (
                        last[low:high] + self.seed_words <= end
                    )
            is_candidate = pieces["is_first"] | ~is_covered
            cum_sizes = np.cumsum(pieces["size"])
            right_start = np.searchsorted(
                cum_sizes, cum_sizes - pieces["size"] + self._sure_seeds
            ).clip(np.arange(len(row_idx)) + 1)
            right_end = np.searchsorted(
                (row_idx << 32) + first, (row_idx << 32) + last + self._reach, "right"
            )
            pair_counts = (right_end - right_start).clip(0)
            left = np.repeat(np.arange(len(row_idx)), pair_counts)
            right = (
                np.arange(len(left))
                + (right_start - lengths_to_offsets(pair_counts)[:-1])[left]
            )
            has_candidate = is_candidate[left] | is_candidate[right]
            left = left[has_candidate]
            right = right[has_candidate]
            yield {
                "key": mix64(mix64(pieces["name"])[left] + pieces["name"][right]),
                "doc_id": block["doc_id"].to_numpy()[row_idx[left]],
                "at": first[left],
                "span": last[right] - first[left],
            }

    def further_regions(self, shared_seeds: DataFrame, matches: DataFrame) -> DataFrame:
        """Find regions for seeds not covered by ``matches``, using the first occurrence of each nearby piece pair.

        A fragment cannot contain two pieces further apart than its own length, so it cannot mask their real source.
        """

        def build_regions(pairs: Records) -> pa.RecordBatch:
            hits = take_records(pairs, pairs["source_doc_id"] < pairs["doc_id"])
            hits = take_records(
                hits, np.lexsort((hits["source_doc_id"], hits["doc_id"]))
            )
            return pa.record_batch(_hit_extents(hits, hits["span"]))

        n_pieces = (
            shared_seeds.agg(F.sum(octet_length("pieces"))).first()[0] or 0
        ) // _PIECE_DTYPE.itemsize
        buckets = Buckets.holding(
            shared_seeds.sparkSession, n_pieces * _TYPICAL_PAIRS_PER_PIECE
        )
        pieces = _with_matches(shared_seeds.select("doc_id", "pieces"), matches)
        fields = _POSITION_FIELDS | {"span": "<i4"}
        return settle(
            buckets.first_holders(
                pieces,
                self._piece_pairs,
                fields,
                build_regions,
                f"doc_id long, {_REGION_SCHEMA}",
            )
        )

    def _open_runs(self, document: pa.StructScalar) -> tuple[np.ndarray, ...]:
        """Return runs made entirely of shared seeds with no known earlier copy, flagging those covered by matches."""
        words = np.frombuffer(document["words"].as_buffer(), WORD_DTYPE)
        is_shared = np.zeros(max(len(words) - self.seed_words + 1, 0), bool)
        is_covered = np.zeros(len(words), bool)
        for first, size in np.frombuffer(document["pieces"].as_buffer(), _PIECE_DTYPE)[
            ["at", "size"]
        ].tolist():
            is_shared[first : first + size] = True
        is_candidate = _sliding_extrema(
            is_shared, self.min_words - self.seed_words + 1, np.minimum
        )
        for start, end, edits in document["matches"].as_py() or ():
            is_covered[start:end] = True
            if not edits:
                is_candidate[start : end - self.min_words + 1] = False
        positions = np.flatnonzero(is_candidate)
        run_hashes = (
            hash_ngrams(words, self.min_words)[positions].view(np.int64)
            if len(positions)
            else positions
        )
        doc_ids = np.full(len(positions), document["doc_id"].as_py())
        return (
            run_hashes,
            doc_ids,
            positions,
            _sliding_extrema(is_covered, self.min_words, np.minimum)[positions],
        )

    def remaining_repeats(
        self, shared_seeds: DataFrame, words: DataFrame, matches: DataFrame
    ) -> DataFrame:
        """Find exact matches for runs that also occur in a document with a smaller id but aren't covered by ``matches``.

        All seeds of such a run are shared, and its first occurrence is not inside an exact match. Only runs that
        meet both conditions are shuffled, which excludes the runs of nearly all copies.
        """

        def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, "words"):
                columns = zip(
                    *map(self._open_runs, block.to_struct_array()), strict=True
                )
                yield pa.record_batch(
                    list(map(np.concatenate, columns)),
                    ["run", "doc_id", "at", "covered"],
                )

        candidates = (
            shared_seeds.where("may_share_a_run")
            .select("doc_id", "pieces")
            .join(words, "doc_id")
        )
        runs = settle(
            _with_matches(candidates, matches).mapInArrow(
                extract_runs, "run long, doc_id long, at long, covered boolean"
            )
        )
        first_occurrence = F.min(struct("doc_id", "at"))
        occurrences = runs.groupBy("run").agg(
            first_occurrence.alias("source"), F.max("doc_id").alias("last")
        )
        sources = settle(
            occurrences.where(col("source.doc_id") < col("last")).drop("last")
        )
        duplicate_runs = (
            runs.where("NOT covered")
            .join(sources, "run")
            .where(col("source.doc_id") < col("doc_id"))
        )
        return self._merged(duplicate_runs)

    def _merged(self, duplicate_runs: DataFrame) -> DataFrame:
        """Merge runs that are consecutive in both texts, and drop matches covered by their neighbours."""
        diagonal_keys = ["doc_id", "source_doc_id", "shift"]
        chain_id = col("at") - row_number().over(
            Window.partitionBy(*diagonal_keys).orderBy("at")
        )
        bucket_window = Window.partitionBy(
            "doc_id", floor(col("start_word") / self.min_words)
        ).orderBy("start_word")
        is_outermost = (
            lag("start_word").over(bucket_window).isNull()
            | lead("start_word").over(bucket_window).isNull()
        )
        return (
            duplicate_runs.selectExpr(
                "doc_id",
                "source.doc_id AS source_doc_id",
                "at",
                "source.at - at AS shift",
            )
            .repartition("doc_id")
            .withColumn("chain", chain_id)
            .groupBy(*diagonal_keys, "chain")
            .agg(
                F.min("at").alias("start_word"),
                (F.max("at") + self.min_words).alias("end_word"),
            )
            .withColumn("outermost", is_outermost)
            .where("outermost")
            .selectExpr(
                *("doc_id", "source_doc_id", "start_word", "end_word"),
                *(
                    "start_word + shift AS source_start",
                    "end_word + shift AS source_end",
                    "0L AS edits",
                ),
            )
        )
