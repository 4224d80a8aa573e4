"""Read Parquet directories as streaming sources and run streaming queries."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wingtally.sources.tables import SCHEMAS, read_table, table_path
from wingtally.storage import new_scratch_path

_POLL_SECONDS = 5


def read_folder_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str] = ("*",),
    n_batches: int = 3,
) -> DataFrame:
    """Replay a stored table in approximately ``n_batches`` micro-batches to backfill a streaming job.

    The table is normally streamed in place. Micro-batches consume whole files, so if there are fewer
    files than batches, the selected ``columns`` are first copied to smaller files in scratch storage.
    """
    folder = table_path(data_dir, table)
    df = read_table(spark, data_dir, table).select(*columns)
    n_files = len(df.inputFiles())
    if n_files < n_batches:
        folder = new_scratch_path(spark, "replay")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            folder
        )
        n_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return read_folder_stream(
        spark, folder, table, math.ceil(n_files / n_batches)
    ).select(*columns)


def run_streams(
    writers: Iterable[DataStreamWriter], trigger_interval: str | None = None
) -> None:
    """Process all data since the last checkpoints and stop, or keep running if ``trigger_interval`` is set.

    If any query fails, all queries are stopped and the error is raised.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
