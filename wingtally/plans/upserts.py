"""Queries that upsert incremental batches into a stored table and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from wingtally.jobs.upserts import CurrentChecklists, LatestPredictions
from wingtally.operators.features import with_label
from wingtally.operators.versions import split_by_period
from wingtally.plans import sql_terms as sql
from wingtally.sources.tables import read_table
from wingtally.storage import new_scratch_path


def upsert_corrected_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert checklists in yearly batches and return the latest version of each event."""
    target_table = CurrentChecklists(
        spark, new_scratch_path(spark, "current-checklists")
    )
    for batch_df in split_by_period(
        read_table(spark, data_dir, "checklists"), "received_at", "year"
    ):
        target_table.merge(batch_df)
    return with_label(target_table.read()).select(
        "sampling_event_id", "row_id", "loc_id", "label", "n_versions"
    )


UPSERT_CORRECTED_CHECKLISTS_SQL = f"""
SELECT sampling_event_id, row_id, loc_id, {sql.LABEL} AS label, count(*) OVER event AS n_versions
FROM checklists WHERE sampling_event_id IS NOT NULL
WINDOW event AS (PARTITION BY sampling_event_id)
QUALIFY row_number() OVER (event ORDER BY received_at DESC, row_id DESC) = 1
"""


def upsert_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the prediction log in weekly batches and return the latest prediction per run and event."""
    target_table = LatestPredictions(
        spark, new_scratch_path(spark, "latest-predictions")
    )
    for batch_df in split_by_period(
        read_table(spark, data_dir, "prediction_log"), "logged_at", "week"
    ):
        target_table.merge(batch_df)
    return target_table.read().select(
        "run_id", "sampling_event_id", "entry_id", "prediction", "probability"
    )


UPSERT_LATEST_PREDICTIONS_SQL = """
SELECT run_id, sampling_event_id, entry_id, prediction, probability
FROM prediction_log WHERE sampling_event_id IS NOT NULL AND isfinite(prediction)
QUALIFY row_number() OVER (
    PARTITION BY run_id, sampling_event_id ORDER BY scored_at DESC NULLS LAST, entry_id DESC) = 1
"""
