"""DataFrame utilities that maintain parallelism and bound resource usage regardless of data size and skew."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from operator import call
from threading import Lock, RLock

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    octet_length,
    spark_partition_id,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wingtally.storage import new_scratch_path

BROADCAST_LIMIT_BYTES = 64 << 20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_CLEANUP_LOCK = Lock()

_FILE_OPEN_COST_BYTES = 64 << 10
_SMALL_FILES_LOCK = RLock()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def ensure_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the input would use at most half the cores. Other inputs are not shuffled."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, key)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def evaluate_once(rows: DataFrame, output_col: str, expression: Column) -> DataFrame:
    """Add an expensive column that downstream filters and projections reuse rather than recompute.

    Catalyst inlines a projected expression into every filter that references it, but does not
    inline expressions wrapped in a generator.
    """
    return rows.withColumn(output_col, explode(array(expression)))


def materialize(
    rows: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. ``path`` defaults to shared scratch space.

    This truncates the lineage, so the result is cheap to reuse and survives executor loss.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and delete the shuffle files immediately.

    A lock serializes calls, so at most one such shuffle is on disk at a time.
    """
    conf = rows.sparkSession.conf
    with _SHUFFLE_CLEANUP_LOCK:
        original_value = conf.get(_SHUFFLE_CLEANUP_KEY)
        conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            return materialize(rows)
        finally:
            conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to list and read many files per task. A lock serializes concurrent use.

    By default, Spark starts one listing task per path and assumes an open cost of 4 MB per file.
    """
    overrides = {
        "spark.sql.files.openCostInBytes": _FILE_OPEN_COST_BYTES,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 2
        * spark.sparkContext.defaultParallelism,
    }
    with _SMALL_FILES_LOCK:
        original_conf = {key: spark.conf.get(key) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession, func: Callable, items: Sequence, max_workers: int | None = None
) -> list:
    """Map ``func`` over a few items in a thread pool, overlapping their Spark jobs to improve utilization."""
    with ThreadPoolExecutor(max_workers or max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, such as writes to different directories."""
    return map_concurrently(spark, call, actions)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join a large table to a lookup table with one row per join key.

    The lookup is broadcast only if its estimated size is within ``limit_bytes``. Otherwise a
    sort-merge join shuffles both sides, and adaptive query execution splits skewed partitions.
    Estimating the size takes an extra scan, so the lookup should be cheap to read twice.
    """
    size_bytes = lookup.agg(F.sum(octet_length(to_json(F.struct("*"))))).first()[0] or 0
    return rows.join(
        lookup.hint("broadcast" if size_bytes <= limit_bytes else "merge"), on, how
    )


def with_range_partition_id(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``order_by`` into roughly equal partitions and add the partition ID as ``slice_no``.

    Partition boundaries are sampled, so a plan must read the result only once or materialize it first.
    """
    return rows.repartitionByRange(*order_by).withColumn(
        "slice_no", spark_partition_id()
    )


def with_exclusive_prefix_sum(
    rows: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows, without sorting the table in a single partition.

    Running sums are computed within range partitions; only the partition totals are sorted globally.
    """
    partitioned_df = materialize(with_range_partition_id(rows, order_by))
    total = col("slice_total")
    offsets_df = (
        partitioned_df.groupBy("slice_no")
        .agg(F.sum(value).alias("slice_total"))
        .select(
            "slice_no",
            (F.sum(total).over(Window.orderBy("slice_no")) - total).alias(
                "slice_offset"
            ),
        )
    )
    running_window = (
        Window.partitionBy("slice_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup_join(partitioned_df, offsets_df, "slice_no")
        .withColumn(
            output_col, col("slice_offset") + F.sum(value).over(running_window) - value
        )
        .drop("slice_no", "slice_offset")
    )
