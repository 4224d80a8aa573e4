"""Queries that evaluate model runs from their logged labels and predictions."""

from pyspark.sql import DataFrame, SparkSession

from wingtally.jobs.exports import publish_predictions
from wingtally.operators.metrics import (
    accuracy_breakdown,
    class_metrics,
    confusion_matrix,
    overall_metrics,
)
from wingtally.operators.roc import (
    auc_of_predictions,
    auc_of_probabilities,
    sweep_thresholds,
)
from wingtally.operators.runs import (
    compare_runs,
    summarize_depth_tuning,
    summarize_runs,
)
from wingtally.plans import sql_terms as sql
from wingtally.sources.tables import read_table
from wingtally.storage import new_scratch_path

_RUN = ("run_id",)

_SCORED = "scored AS (SELECT * FROM prediction_log WHERE label IN (0, 1) AND isfinite(probability))"


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _read_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run."""
    return confusion_matrix(_read_prediction_log(spark, data_dir), _RUN)


CONFUSION_COUNTS_SQL = f"""
WITH {sql.PAIRS_CTE}
SELECT run_id, label, prediction, count(*) AS n_pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, label) AS label_share
FROM pairs GROUP BY run_id, label, prediction
"""


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and its majority-class baseline."""
    return summarize_runs(
        _read_prediction_log(spark, data_dir), _read_model_runs(spark, data_dir)
    )


ACCURACY_BY_RUN_SQL = f"""
WITH {sql.PAIRS_CTE},
logged AS (SELECT run_id, count(*) AS n_logged FROM prediction_log GROUP BY run_id),
paired AS (
    SELECT run_id, count(*) AS n, count(*) FILTER (label = prediction) AS hits, max(n_label) AS commonest
    FROM (SELECT *, count(*) OVER (PARTITION BY run_id, label) AS n_label FROM pairs) GROUP BY run_id)
SELECT run_id, study, model_kind, coalesce(n, 0) AS n_pairs, coalesce(n_logged, 0) - n_pairs AS n_skipped,
       coalesce(hits, 0) AS n_hits, hits / n AS accuracy, commonest / n AS baseline_accuracy
FROM model_runs FULL JOIN logged USING (run_id) LEFT JOIN paired USING (run_id)
"""


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per run and class, since averages hide poor results on a minority class."""
    return class_metrics(_read_prediction_log(spark, data_dir), _RUN)


PER_CLASS_METRICS_SQL = f"""
WITH {sql.PAIRS_CTE},
classes AS (SELECT run_id, label AS class_index FROM pairs UNION SELECT run_id, prediction FROM pairs)
SELECT run_id, class_index, count(*) FILTER (label = class_index) AS n_labeled,
       count(*) FILTER (prediction = class_index) AS n_predicted,
       count(*) FILTER (label = class_index AND prediction = class_index) AS n_hits,
       coalesce(n_hits / nullif(n_predicted, 0), 0) AS class_precision,
       coalesce(n_hits / nullif(n_labeled, 0), 0) AS class_recall,
       2 * n_hits / (n_labeled + n_predicted) AS class_f1
FROM classes JOIN pairs USING (run_id) GROUP BY run_id, class_index
"""


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and support-weighted precision, recall and F1."""
    return overall_metrics(_read_prediction_log(spark, data_dir), _RUN)


WEIGHTED_METRICS_SQL = f"""
SELECT run_id, sum(n_labeled)::BIGINT AS n_pairs, sum(n_hits) / n_pairs AS accuracy,
       sum(n_labeled * class_precision) / n_pairs AS weighted_precision,
       sum(n_labeled * class_recall) / n_pairs AS weighted_recall,
       sum(n_labeled * class_f1) / n_pairs AS weighted_f1
FROM ({PER_CLASS_METRICS_SQL}) GROUP BY run_id
"""


def auc_hard_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC AUC using the 0/1 prediction as the score."""
    return auc_of_predictions(_read_prediction_log(spark, data_dir), _RUN)


AUC_HARD_PREDICTION_SQL = """
SELECT run_id, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       avg(prediction) FILTER (label = 1) AS true_positive_rate,
       avg(1 - prediction) FILTER (label = 0) AS true_negative_rate,
       (true_positive_rate + true_negative_rate) / 2 AS auc
FROM prediction_log WHERE label IN (0, 1) AND prediction IN (0, 1) GROUP BY run_id
"""


def auc_by_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC from its predicted probabilities."""
    return auc_of_probabilities(_read_prediction_log(spark, data_dir), _RUN)


AUC_BY_PROBABILITY_SQL = f"""
WITH {_SCORED},
ranked AS (
    SELECT run_id, label, rank() OVER (PARTITION BY run_id ORDER BY probability)
                          + (count(*) OVER (PARTITION BY run_id, probability) - 1) / 2 AS mid_rank
    FROM scored)
SELECT run_id, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY run_id
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion counts at thresholds in 1% steps, and flag the most accurate threshold."""
    return sweep_thresholds(_read_prediction_log(spark, data_dir), _RUN)


THRESHOLD_SWEEP_SQL = f"""
WITH {_SCORED},
cut AS (
    SELECT run_id, threshold_pct::INT AS threshold_pct, label = 1 AS seen, probability > threshold_pct / 100 AS said
    FROM (SELECT *, unnest(range(101)) AS threshold_pct FROM scored))
SELECT run_id, threshold_pct, count(*) FILTER (seen AND said) AS tp, count(*) FILTER (NOT seen AND said) AS fp,
       count(*) FILTER (NOT seen AND NOT said) AS tn, count(*) FILTER (seen AND NOT said) AS fn,
       (tp + tn) / count(*) AS accuracy,
       row_number() OVER (PARTITION BY run_id ORDER BY tp + tn DESC, threshold_pct) = 1 AS is_best
FROM cut GROUP BY run_id, threshold_pct
"""


def accuracy_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy per site and excluding that site, to locate errors and influential sites."""
    return accuracy_breakdown(_read_prediction_log(spark, data_dir), _RUN, "loc_id")


ACCURACY_BY_SITE_SQL = f"""
WITH {sql.PAIRS_CTE},
sites AS (
    SELECT run_id, loc_id, count(*) AS n_pairs, count(*) FILTER (label = prediction) AS n_hits
    FROM pairs GROUP BY run_id, loc_id)
SELECT *, n_hits / n_pairs AS accuracy,
       (sum(n_hits) OVER run - n_hits) / nullif(sum(n_pairs) OVER run - n_pairs, 0) AS accuracy_elsewhere,
       rank() OVER (run ORDER BY n_pairs - n_hits DESC) AS error_rank
FROM sites WINDOW run AS (PARTITION BY run_id)
"""


def paired_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prediction correctness for each pair of runs in a study, on the events that both scored."""
    return compare_runs(
        _read_prediction_log(spark, data_dir), _read_model_runs(spark, data_dir)
    )


PAIRED_RUN_COMPARISON_SQL = f"""
WITH {sql.PAIRS_CTE},
verdicts AS (
    SELECT run_id, study, sampling_event_id, label = prediction AS ok
    FROM pairs JOIN model_runs USING (run_id) WHERE sampling_event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, sampling_event_id ORDER BY scored_at DESC NULLS LAST, entry_id DESC) = 1)
SELECT a.run_id AS run_a, b.run_id AS run_b, study, count(*) AS n_events,
       count(*) FILTER (a.ok AND b.ok) AS both_right, count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
       count(*) FILTER (b.ok AND NOT a.ok) AS only_b_right, count(*) FILTER (NOT (a.ok OR b.ok)) AS both_wrong
FROM verdicts a JOIN verdicts b USING (study, sampling_event_id) WHERE a.run_id < b.run_id GROUP BY ALL
"""


def select_best_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best forest depth for each tuning study from its logged cross-validation predictions."""
    return summarize_depth_tuning(
        _read_prediction_log(spark, data_dir), _read_model_runs(spark, data_dir)
    )


SELECT_BEST_DEPTH_SQL = f"""
WITH {sql.PAIRS_CTE},
runs AS (SELECT run_id, count(*) AS n, avg((label = prediction)::INT) AS accuracy FROM pairs GROUP BY run_id),
depths AS (
    SELECT study, max_depth, count(*) AS n_runs, sum(n)::BIGINT AS n_pairs, avg(accuracy) AS mean_accuracy,
           min(accuracy) AS min_accuracy, max(accuracy) AS max_accuracy
    FROM runs JOIN model_runs USING (run_id) WHERE max_depth IS NOT NULL AND fold IS NOT NULL GROUP BY ALL),
leaders AS (FROM depths QUALIFY mean_accuracy >= max(mean_accuracy) OVER (PARTITION BY study) - 1e-12)
SELECT *, max_depth = (SELECT min(max_depth) FROM leaders WHERE leaders.study = depths.study) AS chosen FROM depths
"""


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logged class indices to class values, and publish each run's predictions as CSV.

    Index 0 is a run's majority class, so publishing raw indices would invert any run where "seen" is the majority.
    """
    return publish_predictions(
        _read_prediction_log(spark, data_dir),
        _read_model_runs(spark, data_dir),
        new_scratch_path(spark, "decoded"),
    )


DECODE_PREDICTIONS_SQL = """
SELECT DISTINCT entry_id, run_id, sampling_event_id,
       list_filter(class_values, lambda class, i: i - 1 = prediction)[1] AS predicted_class,
       list_filter(class_values, lambda class, i: i - 1 = label)[1] AS true_class
FROM prediction_log LEFT JOIN model_runs USING (run_id)
"""
