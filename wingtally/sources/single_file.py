"""Write a single output file using a distributed sort, computing the input only once.

Each task sorts one range partition. On HDFS, the part files are then concatenated. On other file systems, one
task copies the sorted partitions sequentially, the minimum work needed for a single file. If
``spark.wingtally.sharedMount`` is true, tasks instead copy the part files to their offsets in parallel. This
requires a file system that is mounted on every node and supports concurrent writers to one file.
"""

import shutil
from itertools import accumulate
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession

from wingtally import storage
from wingtally.dataflow import cached, create_small_df

FILE_NAME = "part-00000.csv"
SHARED_MOUNT = "spark.wingtally.sharedMount"


def write_single_file(lines: DataFrame, header: str, folder: str) -> None:
    """Write ``header``, if non-empty, followed by ``line_text`` ordered by ``line_id``.

    The output directory must not exist, and becomes visible only once the file is complete.
    """
    spark = lines.sparkSession
    storage.require_paths_absent(spark, folder)
    header_df = create_small_df(
        spark, [(None, header)] if header else [], "line_id bigint, line_text string"
    )
    use_shared_mount = spark.conf.get(
        SHARED_MOUNT, "false"
    ) == "true" and storage.to_local_path(spark, folder)
    # Cache the input because the sort reads it twice, first to sample the range partition boundaries.
    with cached(header_df.unionByName(lines.select(*header_df.columns))) as lines:
        sorted_df = lines.orderBy("line_id").select("line_text")
        if not (use_shared_mount or storage.can_concatenate(spark, folder)):
            sorted_df = storage.checkpoint(sorted_df).coalesce(1)
        with storage.staging_beside(spark, folder) as staging_dir:
            sorted_df.write.option("maxRecordsPerFile", 0).text(f"{staging_dir}/parts")
            storage.move(
                spark,
                _merge_part_files(spark, f"{staging_dir}/parts"),
                f"{staging_dir}/complete/{FILE_NAME}",
            )
            storage.move(spark, f"{staging_dir}/complete", folder)


def _merge_part_files(spark: SparkSession, folder: str) -> str:
    """Concatenate a directory's part files in partition order and return the path of the merged file."""
    files = storage.file_sizes(spark, folder, "part-*")
    if len(files) == 1:
        return f"{folder}/{min(files)}"
    sizes = {
        name: files[name]
        for name in sorted(files, key=lambda name: int(name.split("-")[1]))
        if files[name]
    }
    if storage.can_concatenate(spark, folder):
        storage.concatenate(
            spark, [f"{folder}/{name}" for name in sizes], f"{folder}/joined"
        )
    else:
        _copy_side_by_side(
            spark, sizes, Path(storage.to_local_path(spark, folder), "joined")
        )
    return f"{folder}/joined"


def _copy_side_by_side(
    spark: SparkSession, sizes: dict[str, int], target: Path
) -> None:
    """Copy sibling part files into ``target`` in parallel. Task retries are idempotent."""

    def copy_part(part: Row) -> None:
        with open(target.with_name(part.name), "rb") as source_file, open(
            target, "r+b"
        ) as target_file:
            target_file.seek(part.end - part.size)
            shutil.copyfileobj(source_file, target_file)

    target.touch()
    parts = zip(sizes, sizes.values(), accumulate(sizes.values()), strict=True)
    create_small_df(spark, parts, "name string, size bigint, end bigint").foreach(
        copy_part
    )
