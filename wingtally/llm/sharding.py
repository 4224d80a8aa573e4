"""Range-partition rows into shards of nearly equal size, using sampled splitters.

Keys are sampled with probability proportional to row size, and the sample's quantiles split the key space
into many small ranges. Exact range sizes are then computed over all rows, and oversized ranges are
resampled and split again. Each shard consists of consecutive ranges. Row numbers are assigned per range,
so no task has to hold an entire shard.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    floor,
    greatest,
    lit,
    row_number,
    xxhash64,
)

from wingtally.dataflow import lookup_join, create_small_df
from wingtally.functions.draws import uniform_draw
from wingtally.functions.values import quoted
from wingtally.llm.frames import settle, text_bytes
from wingtally.storage import unique_name

# A splitter is the inclusive lower bound of a range of (key, tie) values. The leading flag sorts null keys first.
Splitter = tuple[bool, object, int]

_LOWEST_TIE = -(1 << 63)
_SAMPLES_PER_RANGE = 16
_OVERFULL = 1.5


def _make_splitter(key: object, tie: int) -> Splitter:
    return key is not None, key, tie


def _range_index(splitters: Sequence[Splitter], key: Column, tie: Column) -> Column:
    @arrow_udf("int")
    def find_range(keys: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        sort_keys = map(_make_splitter, keys.to_pylist(), tiebreakers.to_pylist())
        return pa.array(
            [bisect_right(splitters, sort_key) for sort_key in sort_keys], pa.int32()
        )

    return find_range.asNondeterministic()(key, tie)


def _quantile_splitters(sample: Sequence[Row], target: float) -> set[Splitter]:
    """Return splitters spaced about ``target`` weight apart. A key is split only if its weight exceeds ``target``."""
    splitters, range_weight = set(), 0.0
    for key, rows in groupby(
        sorted(sample, key=lambda row: _make_splitter(row.key, row.tie)),
        attrgetter("key"),
    ):
        rows = list(rows)
        key_weight = sum(row.weight for row in rows)
        parts = (
            [(row.tie, row.weight) for row in rows]
            if key_weight > target
            else [(_LOWEST_TIE, key_weight)]
        )
        for i, (tie, part_weight) in enumerate(parts):
            if range_weight and range_weight + part_weight > target:
                splitters.add(_make_splitter(key, tie if i else _LOWEST_TIE))
                range_weight = 0.0
            range_weight += part_weight
    return splitters


def _choose_ranges(
    keys: DataFrame, target: float, seed: int
) -> tuple[list[Splitter], list[Row]]:
    """Return the splitters and the exact ``size`` and ``n_rows`` of each non-empty ``range``, in order."""
    sample_interval = target / _SAMPLES_PER_RANGE
    splitters: list[Splitter] = []
    range_stats: list[Row] = []
    to_split_df = keys
    while True:
        sampled_df = to_split_df.where(
            uniform_draw("tie", f"splitters after {len(splitters)}", seed)
            * sample_interval
            < col("size")
        )
        sample = (
            sampled_df.groupBy("key", "tie")
            .agg(F.sum(greatest("size", lit(sample_interval))).alias("weight"))
            .collect()
        )
        refined_splitters = sorted(_quantile_splitters(sample, target).union(splitters))
        if range_stats and len(refined_splitters) == len(splitters):
            return splitters, range_stats
        splitters = refined_splitters
        with_range_df = keys.withColumn(
            "range", _range_index(splitters, col("key"), col("tie"))
        )
        is_splittable = (F.min("tie") < F.max("tie")).alias("divisible")
        stats_df = with_range_df.groupBy("range").agg(
            F.sum("size").alias("size"), count("*").alias("n_rows"), is_splittable
        )
        range_stats = sorted(stats_df.collect())
        oversized_ranges = [
            row.range
            for row in range_stats
            if row.size > _OVERFULL * target and row.divisible
        ]
        if not oversized_ranges:
            return splitters, range_stats
        to_split_df = with_range_df.where(col("range").isin(oversized_ranges))


def assign_shards(
    documents: DataFrame,
    shards: int,
    key: Column | None = None,
    size: Column | None = None,
    ranges_per_shard: int = 128,
    max_range_size: int = 4 << 30,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot`` (consecutive from 0 within the shard, in key order) to every row.

    ``key`` is a string, binary or integer column. It defaults to a hash of the text, which shuffles the corpus
    and keeps duplicate texts adjacent. Rows with the same key share a shard unless they exceed the size of a
    range; a hot key is split by a hash of ``doc_id``. ``size`` defaults to the text's byte length plus 1, and
    values that are null or below 1 count as 1. A shard deviates from its target size by about one range or one
    row, whichever is larger. Null keys sort first. Duplicate rows get consecutive slots, and empty input
    returns no rows.
    """
    if shards < 1 or ranges_per_shard < 1:
        raise ValueError("shards and ranges_per_shard must be at least 1")
    key = xxhash64("text") if key is None else key
    size = greatest(text_bytes() + 1 if size is None else size.cast("long"), lit(1))
    tie = xxhash64("doc_id", key)
    keys = settle(
        documents.select(key.alias("key"), tie.alias("tie"), size.alias("size"))
    )
    total_size = keys.agg(F.sum("size")).first()[0] or 1
    splitters, range_stats = _choose_ranges(
        keys, min(total_size / (shards * ranges_per_shard), max_range_size), seed
    )

    assignments = []
    cumulative_size = 0
    next_slots = [0] * shards
    for row in range_stats:
        shard = (2 * cumulative_size + row.size) * shards // (2 * total_size)
        assignments.append((row.range, shard, next_slots[shard]))
        cumulative_size += row.size
        next_slots[shard] += row.n_rows

    key_col, tie_col, range_col = map(unique_name, ("key", "tie", "range"))
    assignments_df = create_small_df(
        documents.sparkSession, assignments, f"`{range_col}` int, shard int, slot long"
    )
    keyed_df = documents.withColumns({key_col: key, tie_col: tie}).drop("shard", "slot")
    with_range_df = keyed_df.withColumn(
        range_col, _range_index(splitters, col(key_col), col(tie_col))
    )
    row_offset = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_col, tie_col)) - 1
    )
    input_cols = map(quoted, documents.drop("shard", "slot").columns)
    return lookup_join(with_range_df, assignments_df, range_col).select(
        *input_cols, "shard", (col("slot") + row_offset).alias("slot")
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write :func:`assign_shards` output to a new Parquet directory, partitioned by shard with files sorted by slot."""
    file_index = floor(col("slot") / rows_per_file)
    sorted_df = sharded_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(path)
