"""Tables for incremental, idempotent file ingestion."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, xxhash64

from wingtally.dataflow import (
    lookup_join,
    many_small_files,
    create_small_df,
    materialize,
)
from wingtally.sources.journal import Journal, list_files
from wingtally.sources.lines import read_text_lines
from wingtally.sources.tables import LINE_SCHEMA
from wingtally.storage import unique_name

_FILES_SCHEMA = "file_name string, fingerprint string, first_line_id bigint, last_line_id bigint, load_id string"
_MAX_REPORTED_FILES = 5


class FileTable:
    """A table stored under ``root`` with one row per line of each ingested file.

    Files are identified by name and content fingerprint. A load is committed only once its journal entry
    is written, so an interrupted load is invisible to readers and safe to retry.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.journal = Journal(spark, root)

    def load(
        self,
        lines_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        *,
        replace: bool,
        partition_by: Sequence[str] = (),
        **metadata,
    ) -> None:
        """Transform and store lines from new files, recording ``metadata`` in the journal. Skip unchanged files.

        A changed file replaces its previous lines if ``replace`` is true and otherwise fails the load. ``transform``
        must preserve ``line_id``, ``file_name`` and ``line_hash``. Line IDs are offset past those of previous loads.
        """
        state = self.journal.latest()
        manifest_df = self.files()
        load_id = unique_name("load")
        lines_df = lines_df.withColumn("line_hash", xxhash64("line_text"))
        changed_files = []
        if state:
            lines_df, changed_files = _find_new_lines(lines_df, manifest_df)
        if changed_files and not replace:
            raise ValueError(
                f"files were loaded before with other content, among them {', '.join(changed_files)}"
            )
        transformed_df = transform(lines_df)
        stored_df = materialize(
            transformed_df, self._folder("lines", load_id), partition_by
        )
        loaded_files_df = _fingerprint_files(stored_df).withColumn(
            "load_id", lit(load_id)
        )
        materialize(
            manifest_df.join(loaded_files_df, "file_name", "left_anti").unionByName(
                loaded_files_df
            ),
            self._folder("files", load_id),
        )
        self.journal.commit(
            loads=[*state.get("loads", []), load_id],
            schema=transformed_df.schema.toDDL(),
            has_replaced=state.get("has_replaced") or bool(changed_files),
            **metadata,
        )

    def files(self) -> DataFrame:
        """Return the current manifest: each file's fingerprint, line ID range and load ID."""
        if load_ids := self.journal.latest().get("loads"):
            return self._spark.read.schema(_FILES_SCHEMA).parquet(
                self._folder("files", load_ids[-1])
            )
        return create_small_df(self._spark, [], _FILES_SCHEMA)

    def read(self) -> DataFrame:
        if not (state := self.journal.latest()):
            raise FileNotFoundError(
                f"nothing has been loaded into {self.journal.path('')}"
            )
        reader = self._spark.read.schema(f"{state['schema']}, load_id string")
        load_paths = [self._folder("lines", load_id) for load_id in state["loads"]]
        df = reader.option("basePath", self.journal.path("lines")).parquet(*load_paths)
        if state["has_replaced"]:
            df = lookup_join(
                df,
                self.files().select("file_name", "load_id"),
                ["file_name", "load_id"],
                "left_semi",
            )
        return df.drop("load_id", "line_hash")

    def _folder(self, table: str, load_id: str) -> str:
        return self.journal.path(f"{table}/load_id={load_id}")


class LineStore:
    """A table of numbered lines, incrementally synced from a directory of plain and compressed text files."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._table = FileTable(spark, root)

    def follow(self, source_dir: str) -> None:
        """Load new files and replace the lines of files whose content has changed.

        Files with unchanged size and modification time are not opened. Lines of deleted or emptied files are retained.
        """
        journal = self._table.journal
        listing_name = unique_name("listings/files")
        with many_small_files(self._spark):
            # Listing reads only metadata, so file size should not determine the task count.
            listing_df = list_files(self._spark, source_dir).coalesce(
                self._spark.sparkContext.defaultParallelism
            )
            modified_df = materialize(listing_df, journal.path(listing_name))
            if previous_listing := journal.latest().get("listing"):
                modified_df = modified_df.subtract(
                    self._spark.read.schema(modified_df.schema).parquet(
                        journal.path(previous_listing)
                    )
                )
            # Spark's reader also holds this list on the driver. It treats paths as globs, so escape them.
            paths = [
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path)
                for row in modified_df.collect()
            ]
            lines_df = (
                read_text_lines(self._spark, paths)
                if paths
                else create_small_df(self._spark, [], LINE_SCHEMA)
            )
        self._table.load(lines_df, replace=True, listing=listing_name)

    def read(self) -> DataFrame:
        """Return the line table with ``line_no``, the 1-based line number within each file."""
        lines_df = lookup_join(
            self._table.read(),
            self._table.files().select("file_name", "first_line_id"),
            "file_name",
        )
        line_no = (col("line_id") - col("first_line_id") + 1).alias("line_no")
        return lines_df.select(
            "line_id", "file_name", "received_at", "line_text", line_no
        )


def _fingerprint_files(lines_df: DataFrame) -> DataFrame:
    """Compute each file's line ID range and an order-sensitive content fingerprint unaffected by ID offsets."""
    line_hash = col("line_hash").cast("decimal(20)")
    line_id = col("line_id").cast("decimal(20)")
    weight = col("line_hash").bitwiseAND(0xFFFFFF).cast("decimal(8)")
    order_checksum = F.sum(weight * line_id) - F.sum(weight) * F.min(line_id)
    return lines_df.groupBy("file_name").agg(
        concat_ws(" ", count("*"), F.sum(line_hash), order_checksum).alias(
            "fingerprint"
        ),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )


def _find_new_lines(
    lines_df: DataFrame, manifest_df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return lines from new and changed files, with IDs above all existing ones, and a sample of changed file names."""
    redelivered_df = materialize(
        _fingerprint_files(
            lookup_join(
                lines_df, manifest_df.select("file_name"), "file_name", "left_semi"
            )
        )
    )
    unchanged_df, changed_df = (
        redelivered_df.join(manifest_df, ["file_name", "fingerprint"], how).select(
            "file_name"
        )
        for how in ("left_semi", "left_anti")
    )
    lines_df = lookup_join(lines_df, unchanged_df, "file_name", "left_anti")
    min_new_id = lines_df.agg(F.min("line_id")).first()[0]
    max_existing_id = manifest_df.agg(F.max("last_line_id")).first()[0]
    if None not in (min_new_id, max_existing_id) and min_new_id <= max_existing_id:
        lines_df = lines_df.withColumn(
            "line_id", col("line_id") + (max_existing_id + 1 - min_new_id)
        )
    return lines_df, [
        row.file_name
        for row in changed_df.orderBy("file_name").take(_MAX_REPORTED_FILES)
    ]
