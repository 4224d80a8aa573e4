"""Result tables that are updated after every micro-batch.

Late data is always included, so aggregates are never finalized. They are therefore persisted in the
table rather than in executor state, which would grow without bound. Spark replays the in-flight batch
after a restart, so every update here is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from wingtally.functions.dates import period_start, utc_date
from wingtally.layout import PREDICTION_COLUMN, COVARIATE_TYPES
from wingtally.models.stored import Scorer, bounded_scorer
from wingtally.operators.features import with_label
from wingtally.operators.imputation import fill_values_of_totals
from wingtally.operators.metrics import (
    is_correct,
    has_label_and_prediction,
    with_accuracy,
)
from wingtally.operators.statistics import TOTALS_SCHEMA, add_up, column_totals
from wingtally.operators.versions import latest_per_key
from wingtally.sources.merged_table import MergedTable


class _StreamTable(ABC):
    _SCHEMA: str

    def __init__(self, spark: SparkSession, root: str):
        self._checkpoint = f"{root}/checkpoint"
        self._table = MergedTable(spark, f"{root}/table", self._SCHEMA, self._combine)
        self.parts = [self._table]

    @abstractmethod
    def _combine(self, df: DataFrame) -> DataFrame:
        """Reduce existing and new rows to one row per key."""

    def _for_each_batch(
        self, stream: DataFrame, update: Callable[[DataFrame, int], None]
    ) -> list[DataStreamWriter]:
        """Build a writer that calls ``update`` with each micro-batch and its batch ID."""
        return [
            stream.writeStream.option(
                "checkpointLocation", self._checkpoint
            ).foreachBatch(update)
        ]


class LivePredictions(_StreamTable):
    """The current prediction for each event, based on the most recently received version of its checklist."""

    _SCHEMA = "sampling_event_id string, row_id bigint, received_at timestamp, probability double, prediction int"

    def follow(self, checklists: DataFrame, model: Scorer) -> list[DataStreamWriter]:
        features_df = checklists.dropna(subset=["sampling_event_id"]).select(
            "sampling_event_id",
            "row_id",
            "received_at",
            model.vector().alias("features"),
        )
        scorer = bounded_scorer(checklists.sparkSession, model)
        return self._for_each_batch(
            features_df, lambda batch_df, _: self._table.merge(scorer.predict(batch_df))
        )

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .drop("received_at")
            .withColumnRenamed("prediction", PREDICTION_COLUMN)
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["sampling_event_id"], ["received_at", "row_id"])


class RunningFillValues(_StreamTable):
    """The running mean and fill value of each covariate, stored with the totals needed for incremental updates."""

    _SCHEMA = f"{TOTALS_SCHEMA}, mean_value double, fill_value double"
    _WORKING_COLUMNS = ("col_type", "scaled_total")

    def follow(self, checklists: DataFrame) -> list[DataStreamWriter]:
        def merge_batch_totals(batch_df: DataFrame, batch_id: int) -> None:
            totals = column_totals(batch_df, COVARIATE_TYPES)
            self._table.merge_batch(
                fill_values_of_totals(totals, self._WORKING_COLUMNS), batch_id
            )

        return self._for_each_batch(
            checklists.select(*COVARIATE_TYPES), merge_batch_totals
        )

    def read(self) -> DataFrame:
        return self._table.read().drop(*self._WORKING_COLUMNS)

    def _combine(self, df: DataFrame) -> DataFrame:
        totals = add_up(df.drop("mean_value", "fill_value"), "col_name", "col_type")
        return fill_values_of_totals(totals, self._WORKING_COLUMNS)


class LabelBalance(_StreamTable):
    """Label counts per site and UTC observation month. Partial aggregation avoids skew from high-volume sites."""

    _SCHEMA = "loc_id string, month_start date, n_seen bigint, n_not_seen bigint, n_unlabeled bigint"

    def follow(self, checklists: DataFrame) -> list[DataStreamWriter]:
        label = col("label")
        conditions = {
            "n_seen": label.eqNullSafe(1),
            "n_not_seen": label.eqNullSafe(0),
            "n_unlabeled": label.isNull(),
        }
        visits = with_label(checklists).select(
            "loc_id",
            period_start(col("observed_at"), "month").alias("month_start"),
            *[
                condition.cast("bigint").alias(name)
                for name, condition in conditions.items()
            ],
        )
        return self._for_each_batch(visits, self._table.merge_batch)

    def read(self) -> DataFrame:
        return self._table.read().withColumn(
            "seen_share", expr("try_divide(n_seen, n_seen + n_not_seen)")
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return add_up(df, "loc_id", "month_start")


class DailyAccuracy(_StreamTable):
    """Accuracy per run and UTC scoring date, counting each log entry exactly once.

    Duplicate entries may arrive at any time, so processed IDs are stored alongside the table.
    """

    _SCHEMA = "run_id bigint, scored_date date, n_pairs bigint, n_hits bigint"

    def follow(self, prediction_log: DataFrame) -> list[DataStreamWriter]:
        entries = prediction_log.where(
            col("scored_at").isNotNull() & has_label_and_prediction()
        ).select(
            "entry_id",
            "run_id",
            utc_date(col("scored_at")).alias("scored_date"),
            lit(1).cast("bigint").alias("n_pairs"),
            is_correct().cast("bigint").alias("n_hits"),
        )
        return self._for_each_batch(
            entries, lambda df, _: self._table.merge_once(df.distinct(), "entry_id")
        )

    def read(self) -> DataFrame:
        return with_accuracy(self._table.read())

    def _combine(self, df: DataFrame) -> DataFrame:
        return add_up(df, "run_id", "scored_date")
