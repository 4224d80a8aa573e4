"""Fault-tolerant outputs: data is written to new directories and committed with a journal entry.

Nothing is overwritten or deleted. Directories not referenced by any entry are orphaned and never read.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from wingtally.storage import count_files, exists, read_json, unique_name, write_json


class Journal:
    """A commit log of versioned JSON states under ``root``; the latest is current. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root.rstrip("/")
        self._version = 0
        self.state: dict = {}

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def latest(self) -> dict:
        """Return the latest committed state, or an empty dict before the first commit."""
        version = self._version or count_files(
            self._spark, self.path("_journal"), "*.json"
        )
        while exists(self._spark, self._entry(version + 1)):
            version += 1
        if version != self._version:
            self._version, self.state = version, read_json(
                self._spark, self._entry(version)
            )
        return self.state

    def commit(self, **changes) -> None:
        """Commit the next state version. Fails if another writer has committed since ``latest`` was called."""
        state = self.state | changes
        write_json(self._spark, self._entry(self._version + 1), state)
        self._version, self.state = self._version + 1, state

    def _entry(self, version: int) -> str:
        return self.path(f"_journal/{version:010d}.json")


class JobCheckpoints:
    """Stage checkpoints that let a job resume when restarted with the same ``inputs`` and working directory."""

    def __init__(self, spark: SparkSession, root: str, inputs: dict):
        self._journal = Journal(spark, root)
        self._inputs = inputs
        if (previous_inputs := self._journal.latest().get("inputs", inputs)) != inputs:
            raise ValueError(
                f"{root} belongs to a run over other inputs: {previous_inputs}"
            )

    def run(
        self,
        stage: str,
        write_fn: Callable[[str], object],
        dependencies: Sequence[str] = (),
    ) -> str:
        """Return the stage's output directory, calling ``write_fn`` unless its checkpoint matches ``dependencies``.

        The dependencies identify everything the stage reads: input file digests and upstream stage directories.
        """
        state = self._journal.latest()
        stage_dirs = state.get("finished", {})
        stage_deps = state.get("bases", {})
        if stage_deps.get(stage) != list(dependencies):
            stage_dirs = stage_dirs | {stage: unique_name(stage)}
            write_fn(self._journal.path(stage_dirs[stage]))
            self._journal.commit(
                inputs=self._inputs,
                finished=stage_dirs,
                bases=stage_deps | {stage: list(dependencies)},
            )
        return self._journal.path(stage_dirs[stage])


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of the files Spark would read, without opening them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .drop("content")
    )


def files_digest(spark: SparkSession, path: str) -> str:
    """Return a digest that changes when a file under ``path`` is added, removed or modified."""
    files_df = list_files(spark, path)
    return "{} files, {}".format(
        *files_df.agg(count("*"), bit_xor(xxhash64(*files_df.columns))).first()
    )
