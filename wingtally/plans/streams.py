"""Queries that backfill a streaming job from a stored table and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from wingtally.layout import COVARIATES, TARGET_COLUMN
from wingtally.models.node_forest import NodeForest
from wingtally.plans import sql_terms as sql
from wingtally.sources.lines import find_header
from wingtally.sources.tables import read_table
from wingtally.storage import new_scratch_path
from wingtally.streaming.files import replay_table, run_streams
from wingtally.streaming.lines import PreparedLinesSink
from wingtally.streaming.tables import (
    DailyAccuracy,
    LabelBalance,
    LivePredictions,
    RunningFillValues,
)


def stream_prepare_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess unlabeled lines for scoring as files arrive, quarantining malformed lines."""
    header = find_header(read_table(spark, data_dir, "unlabeled_lines"))
    sink = PreparedLinesSink(spark, new_scratch_path(spark, "prepared-lines"))
    run_streams(sink.follow(replay_table(spark, data_dir, "unlabeled_lines"), header))
    return sink.read().select("line_id", "file_name", "line_text")


STREAM_PREPARE_LINES_SQL = f"""
WITH {sql.line_table_ctes("unlabeled_lines")}
SELECT line_id, file_name, {sql.prepared_text_sql(0)} AS line_text FROM records
"""


def stream_score_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming checklists and corrections with the saved forest, keeping the latest prediction per event."""
    forest = NodeForest(read_table(spark, data_dir, "forest_nodes"))
    sink = LivePredictions(spark, new_scratch_path(spark, "live-predictions"))
    run_streams(sink.follow(replay_table(spark, data_dir, "new_checklists"), forest))
    return sink.read()


STREAM_SCORE_CHECKLISTS_SQL = f"""
WITH RECURSIVE {sql.checklist_scores_ctes("new_checklists")}
SELECT sampling_event_id, row_id, probability, (probability > 0.5)::INT AS saw_agelaius_phoeniceus
FROM new_checklists LEFT JOIN forest_scores ON id = row_id WHERE sampling_event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sampling_event_id ORDER BY received_at DESC, row_id DESC) = 1
"""


def stream_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each covariate's running mean and fill value as checklists arrive."""
    sink = RunningFillValues(spark, new_scratch_path(spark, "running-fill-values"))
    run_streams(sink.follow(replay_table(spark, data_dir, "checklists", COVARIATES)))
    return sink.read()


STREAM_FILL_VALUES_SQL = f"""
WITH {sql.covariate_values_cte("checklists")}
SELECT col_name, count(value) AS n_present, count(*) - count(value) AS n_missing, avg(value) AS mean_value,
       {sql.fill_value_sql("avg(value)")} AS fill_value
FROM observed JOIN covariates USING (cov_no) GROUP BY col_name, col_type
"""


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy per run from the prediction log stream, handling duplicate and late entries."""
    sink = DailyAccuracy(spark, new_scratch_path(spark, "daily-accuracy"))
    columns = ("entry_id", "run_id", "scored_at", "label", "prediction")
    run_streams(sink.follow(replay_table(spark, data_dir, "prediction_log", columns)))
    return sink.read()


STREAM_DAILY_ACCURACY_SQL = f"""
WITH {sql.PAIRS_CTE}
SELECT run_id, {sql.utc_period_sql("scored_at", "day")} AS scored_date, count(DISTINCT entry_id) AS n_pairs,
       count(DISTINCT entry_id) FILTER (label = prediction) AS n_hits, n_hits / n_pairs AS accuracy
FROM pairs WHERE scored_at IS NOT NULL GROUP BY run_id, scored_date
"""


def stream_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive label rate per site and month, including late-arriving checklists."""
    sink = LabelBalance(spark, new_scratch_path(spark, "label-balance"))
    run_streams(
        sink.follow(
            replay_table(
                spark, data_dir, "checklists", ("loc_id", "observed_at", TARGET_COLUMN)
            )
        )
    )
    return sink.read()


STREAM_LABEL_BALANCE_SQL = f"""
SELECT loc_id, {sql.utc_period_sql("observed_at", "month")} AS month_start, count(*) FILTER (label = 1) AS n_seen,
       count(*) FILTER (label = 0) AS n_not_seen, count(*) FILTER (label IS NULL) AS n_unlabeled,
       avg(label) AS seen_share
FROM (SELECT *, {sql.LABEL} AS label FROM checklists) GROUP BY loc_id, month_start
"""
