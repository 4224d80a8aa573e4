"""A keyed Parquet table that supports upserts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright
from pyspark.sql.types import StructType

from wingtally.dataflow import cached, run_concurrently, create_small_df
from wingtally.functions.values import quoted
from wingtally.sources.journal import Journal
from wingtally.storage import ManagedFolders, file_sizes, folder_size_bytes

MAX_REWRITE_BYTES = 32 << 20

# An ID bucket spans about three Parquet pages. A filter covers at most _MAX_BUCKETS buckets.
_BUCKET_BITS = 16
_MAX_BUCKETS = 128

type Transform = Callable[[DataFrame], DataFrame]


class MergedTable:
    """A table with one row per key, produced by applying ``combine`` to all rows merged so far.

    ``combine`` aggregates by key and must be commutative and associative, like a sum or selecting the
    latest record. Each merge writes a new directory before committing a journal entry, so the last
    committed version remains readable after an interruption.

    A table within ``rewrite_limit_bytes`` is rewritten on every merge. A larger table is rewritten
    only once the newly merged data matches it in size. Until then, that data is stored in a logarithmic
    number of delta directories that are merged on read, which keeps writes small for small batches.

    Directories written by this instance are deleted by the second merge after their last use, so long-running
    streams do not accumulate stale data and a DataFrame from ``read`` stays valid across one merge.
    Directories from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        combine: Transform,
        rewrite_limit_bytes: int = MAX_REWRITE_BYTES,
    ):
        self._spark = spark
        self._journal = Journal(spark, root)
        self._written = ManagedFolders(spark)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._combine = combine
        self._rewrite_limit_bytes = rewrite_limit_bytes

    def read(self) -> DataFrame:
        return self._read(self._journal.latest().get("rows", []))

    def merge(self, df: DataFrame) -> None:
        """Upsert rows that have the table's columns. Idempotent if ``combine`` ignores duplicates."""
        self._commit(rows=self._add_rows(self._journal.latest(), df))

    def merge_batch(self, df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch, skipping replayed batches to avoid inflating counts and sums."""
        state = self._journal.latest()
        if batch_id > state.get("batch_no", -1):
            self._commit(rows=self._add_rows(state, df), batch_no=batch_id)

    def merge_once(
        self, df: DataFrame, id_column: str, summarize: Transform = lambda df: df
    ) -> None:
        """Merge only rows with a previously unseen integer ID, deduplicating across batches.

        IDs must be unique within ``df`` and are committed in the same journal entry as the table data.
        They are stored in sorted files, so Parquet reads only the pages for the ID buckets present in
        the batch. ``summarize`` transforms the new rows to the table's schema.
        """
        state = self._journal.latest()
        id_folders = state.get("ids", [])
        with cached(df):
            ids = df.select(id_column)
            # Duplicates are rare, so checking the IDs first usually avoids joining the full rows.
            if (
                id_folders
                and not (
                    duplicate_ids := self.seen_near(ids).join(
                        ids, id_column, "left_semi"
                    )
                ).isEmpty()
            ):
                df = df.join(duplicate_ids, id_column, "left_anti")
            row_folders, ids = run_concurrently(
                self._spark,
                lambda: self._add_rows(state, summarize(df)),
                lambda: self._add(
                    "ids",
                    id_folders,
                    df.select(id_column),
                    lambda id_df: id_df.sortWithinPartitions(1),
                ),
            )
        self._commit(rows=row_folders, ids=ids)

    def seen_near(self, ids: DataFrame) -> DataFrame:
        """Return stored IDs within the per-bucket ranges of ``ids``, widening buckets to fit ``_MAX_BUCKETS``."""
        [id_col] = ids.columns
        for bits in (*range(_BUCKET_BITS, 63, 4), 63):
            ranges = (
                ids.groupBy(shiftright(id_col, bits))
                .agg(F.min(id_col), F.max(id_col))
                .take(_MAX_BUCKETS + 1)
            )
            if len(ranges) <= _MAX_BUCKETS:
                break
        predicate = " OR ".join(
            f"{quoted(id_col)} BETWEEN {min_id}L AND {max_id}L"
            for _, min_id, max_id in ranges
        )
        return self._scan(self._journal.latest()["ids"], ids.schema).where(
            predicate or "false"
        )

    def compact(self) -> None:
        """Compact the table into a single directory so that reads need no shuffle."""
        folders = self._journal.latest().get("rows", [])
        if len(folders) > 1:
            self._commit(rows=[self._write("rows", self._read(folders))])

    def live_folders(self) -> list[str]:
        """Return the data directories referenced by the latest commit."""
        state = self._journal.latest()
        return self._paths([*state.get("rows", []), *state.get("ids", [])])

    def unused_folders(self) -> list[str]:
        """Return unreferenced data directories, which are safe to delete once no job reads or writes the table."""
        names = file_sizes(self._spark, self._journal.path(""), "{rows,ids}-*")
        return sorted(
            set(map(self._journal.path, names)).difference(self.live_folders())
        )

    def _commit(self, **changes) -> None:
        previous_paths = self._paths(
            [*self._journal.state.get("rows", []), *self._journal.state.get("ids", [])]
        )
        self._journal.commit(**changes)
        self._written.remove_all_but([*previous_paths, *self.live_folders()])

    def _read(self, folders: list[dict]) -> DataFrame:
        if not folders:
            return create_small_df(self._spark, [], self._schema)
        df = self._scan(folders, self._schema)
        return df if len(folders) == 1 else self._combine(df).select(*self._columns)

    def _add_rows(self, state: dict, df: DataFrame) -> list[dict]:
        return self._add(
            "rows", state.get("rows", []), df.select(*self._columns), self._combine
        )

    def _add(
        self, kind: str, folders: list[dict], df: DataFrame, combine: Transform
    ) -> list[dict]:
        """Write ``df`` merged with any directories due for compaction, and return the updated directory list."""
        sizes = [folder["bytes"] for folder in folders]
        n_kept = 0
        while n_kept < len(sizes) and sizes[n_kept] > max(
            self._rewrite_limit_bytes, sum(sizes[n_kept + 1 :])
        ):
            n_kept += 1
        if folders[n_kept:]:
            df = self._scan(folders[n_kept:], df.schema).unionByName(df)
        return [*folders[:n_kept], self._write(kind, combine(df))]

    def _write(self, kind: str, df: DataFrame) -> dict:
        folder = self._written.new(self._journal.path(kind))
        df.write.parquet(folder)
        return {
            "name": folder.rpartition("/")[2],
            "bytes": folder_size_bytes(self._spark, folder),
        }

    def _scan(self, folders: list[dict], schema: StructType | str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(*self._paths(folders))

    def _paths(self, folders: list[dict]) -> list[str]:
        return [self._journal.path(folder["name"]) for folder in folders]
