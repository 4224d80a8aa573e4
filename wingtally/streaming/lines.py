"""Streaming job that prepares raw lines as input files arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wingtally.layout import SCORING_SLICES
from wingtally.operators.preparation import prepare_records
from wingtally.sources.lines import Header, LineTable
from wingtally.sources.tables import LINE_SCHEMA


class PreparedLinesSink:
    """Appends prepared records to one directory and quarantines lines with the wrong cell count in another.

    The job is stateless and needs no shuffle. Each file sink keeps a commit log, which gives
    exactly-once output across restarts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def follow(
        self,
        lines: DataFrame,
        header: Header,
        column_slices: Sequence[slice] = SCORING_SLICES,
    ) -> list[DataStreamWriter]:
        table = LineTable(lines, header)
        outputs = {
            "prepared": prepare_records(table.records(), column_slices).rows,
            "quarantine": table.misfits(),
        }
        return [
            df.writeStream.format("parquet").options(
                path=f"{self._root}/{name}",
                checkpointLocation=f"{self._root}/checkpoint/{name}",
            )
            for name, df in outputs.items()
        ]

    def read(self) -> DataFrame:
        return self._spark.read.schema(LINE_SCHEMA).parquet(f"{self._root}/prepared")

    def quarantine(self) -> DataFrame:
        return self._spark.read.schema(LINE_SCHEMA).parquet(f"{self._root}/quarantine")
