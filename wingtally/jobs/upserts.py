"""Tables maintained by idempotent upserts. Batches can arrive in any order and be replayed safely.

Each class exposes its underlying merged tables as ``parts``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wingtally.dataflow import run_concurrently
from wingtally.functions.dates import period_start
from wingtally.functions.values import is_finite
from wingtally.layout import COVARIATE_TYPES
from wingtally.operators.imputation import fill_value_history
from wingtally.operators.runs import latest_entries
from wingtally.operators.statistics import TOTALS_SCHEMA, add_up, column_totals
from wingtally.operators.versions import latest_per_key
from wingtally.sources.merged_table import MergedTable
from wingtally.sources.tables import SCHEMAS


class CurrentChecklists:
    """The latest full record for each event, with the number of versions received."""

    def __init__(self, spark: SparkSession, root: str):
        def get_latest_versions(df: DataFrame) -> DataFrame:
            return latest_per_key(
                df,
                ["sampling_event_id"],
                ["received_at", "row_id"],
                summed=["n_versions"],
            )

        schema = SCHEMAS["checklists"]
        self._events = MergedTable(
            spark, f"{root}/events", f"{schema}, n_versions bigint", get_latest_versions
        )
        self._without_id = MergedTable(
            spark,
            f"{root}/without_id",
            schema,
            lambda df: latest_per_key(df, ["row_id"], ["received_at"]),
        )
        self.parts = [self._events, self._without_id]

    def merge(self, batch_df: DataFrame) -> None:
        has_id = col("sampling_event_id").isNotNull()
        versions = batch_df.where(has_id).withColumn(
            "n_versions", lit(1).cast("bigint")
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._events.merge_once(versions, "row_id"),
            lambda: self._without_id.merge(batch_df.where(~has_id)),
        )

    def read(self) -> DataFrame:
        return self._events.read()

    def without_id(self) -> DataFrame:
        """Return the rows stored separately because their event id is null."""
        return self._without_id.read()


class LatestPredictions:
    """The latest valid prediction per run and event. Late-arriving entries never overwrite newer ones."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = MergedTable(
            spark, root, SCHEMAS["prediction_log"], latest_entries
        )
        self.parts = [self._table]

    def merge(self, entries: DataFrame) -> None:
        self._table.merge(
            entries.where(
                col("sampling_event_id").isNotNull() & is_finite(col("prediction"))
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()


class FillHistory:
    """Sums and counts per covariate for each UTC quarter of ``received_at``, deduplicated by ``row_id``."""

    def __init__(self, spark: SparkSession, root: str):
        def aggregate_by_quarter(totals: DataFrame) -> DataFrame:
            return add_up(totals, "quarter_start", "col_name", "col_type")

        self._table = MergedTable(
            spark, root, f"quarter_start date, {TOTALS_SCHEMA}", aggregate_by_quarter
        )
        self.parts = [self._table]

    def merge(self, checklists: DataFrame) -> None:
        """Merge rows not seen in earlier batches. A batch may contain partial data for any number of quarters."""
        quarter = period_start(col("received_at"), "quarter").alias("quarter_start")
        df = checklists.select("row_id", quarter, *COVARIATE_TYPES)
        self._table.merge_once(
            df,
            "row_id",
            lambda new_df: column_totals(new_df, COVARIATE_TYPES, ["quarter_start"]),
        )

    def read(self) -> DataFrame:
        """Return the fill values as of the end of each quarter."""
        return fill_value_history(self._table.read(), "quarter_start")
