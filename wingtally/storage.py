"""File system utilities for any storage Spark can access: local, HDFS or an object store."""

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


# Directory name for all of this process's scratch data, unique to avoid collisions with other processes.
_PROCESS_SCRATCH_NAME = unique_name("wingtally")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that does not exist yet, inside the shared folder named by ``spark.checkpoint.dir``."""
    if not _get_checkpoint_dir(spark):
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wingtally-"))
    return f"{_get_checkpoint_dir(spark)}/{_PROCESS_SCRATCH_NAME}/{unique_name(prefix)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint to shared storage to truncate lineage. Unlike a table write, this keeps partitions and their order."""
    spark = df.sparkSession
    checkpoint_dir = new_scratch_path(spark, "checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def remove_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch data. DataFrames that depend on it become unusable."""
    if checkpoint_dir := _get_checkpoint_dir(spark):
        _delete(spark, f"{checkpoint_dir}/{_PROCESS_SCRATCH_NAME}")


@contextmanager
def staging_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique staging directory path next to ``path`` and delete the directory on exit."""
    staging_dir = unique_name(f"{path.rstrip('/')}.staging")
    try:
        yield staging_dir
    finally:
        _delete(spark, staging_dir)


class ManagedFolders:
    """Allocates unique directory paths and only ever deletes the paths it allocated."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def new(self, prefix: str) -> str:
        self._made.add(folder := unique_name(prefix))
        return folder

    def remove_all_but(self, paths_to_keep: Iterable[str]) -> None:
        for folder in self._made.difference(paths_to_keep):
            _delete(self._spark, folder)
            self._made.remove(folder)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"refusing to overwrite {path}")


def count_files(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the directory entries that match a glob. Returns 0 if the directory does not exist."""
    return len(_list_status(spark, folder, pattern))


def file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return a mapping of name to size in bytes for the files in a directory that match a glob."""
    return {
        status.getPath().getName(): status.getLen()
        for status in _list_status(spark, folder, pattern)
    }


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or ``None`` if ``path`` is on HDFS or an object store."""
    uri = _resolve_fs_and_path(spark, path)[1].toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def can_concatenate(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, parts: Sequence[str], path: str) -> None:
    """Concatenate non-empty ``parts`` into a new file using native concat, which is metadata-only on HDFS."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    sources = spark.sparkContext._gateway.new_array(
        _hadoop_fs_package(spark).Path, len(parts)
    )
    sources[:] = [_resolve_fs_and_path(spark, part)[1] for part in parts]
    fs.create(hadoop_path, False).close()
    fs.concat(hadoop_path, sources)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    require_paths_absent(spark, target)
    fs, target_path = _resolve_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def read_first_bytes(spark: SparkSession, uri: str, n_bytes: int) -> bytes:
    """Read the first ``n_bytes`` of a file, given an encoded URI as returned by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _resolve_fs_and_path(spark, spark._jvm.java.net.URI(uri))
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(n_bytes))


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. If the file already exists, it must be empty."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    with closing(
        fs.create(
            hadoop_path,
            fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).getLen() == 0,
        )
    ) as out:
        out.write(text.encode())


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Atomically write a small JSON file. The path must not already exist."""
    temp_path = unique_name(f"{path}.draft")
    write_text(spark, temp_path, json.dumps(document, indent=1))
    move(spark, temp_path, path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or ""
    ).rstrip("/")


def _list_status(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    fs, hadoop_path = _resolve_fs_and_path(spark, folder)
    return (
        fs.listStatus(hadoop_path, _hadoop_fs_package(spark).GlobFilter(pattern))
        if fs.exists(hadoop_path)
        else []
    )


def _delete(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def _hadoop_fs_package(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs


def _resolve_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and qualified ``Path`` for a path or URI."""
    hadoop_path = _hadoop_fs_package(spark).Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
