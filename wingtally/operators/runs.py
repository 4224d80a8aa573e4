"""Reports that join the prediction log with the model run registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from wingtally.dataflow import lookup_join
from wingtally.functions.labels import decode_index
from wingtally.operators.metrics import (
    accuracy_and_baseline,
    count_correct_predictions,
    is_correct,
    has_label_and_prediction,
    mark_best_depth,
    with_accuracy,
)
from wingtally.operators.versions import latest_per_key


def latest_entries(log: DataFrame) -> DataFrame:
    """Return the latest log entry for each run and sampling event."""
    return latest_per_key(
        log, ["run_id", "sampling_event_id"], ["scored_at", "entry_id"]
    )


def decode_log_entries(log: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Deduplicate log entries and decode their class indices using each run's class values."""
    entries_df = log.select(
        "entry_id", "run_id", "sampling_event_id", "prediction", "label"
    ).distinct()
    classes = col("class_values")
    return lookup_join(
        entries_df, runs_df.select("run_id", "class_values"), "run_id", "left"
    ).select(
        "entry_id",
        "run_id",
        "sampling_event_id",
        decode_index(col("prediction"), classes).alias("predicted_class"),
        decode_index(col("label"), classes).alias("true_class"),
    )


def summarize_runs(log: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the accuracy and baseline of every run in the registry or the log."""
    return (
        runs_df.select("run_id", "study", "model_kind")
        .join(accuracy_and_baseline(log, ["run_id"]), "run_id", "full")
        .fillna(0, ["n_pairs", "n_skipped", "n_hits"])
    )


def summarize_depth_tuning(log: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return cross-validation accuracy per tuning study and depth, flagging the chosen depth."""
    fold_runs_df = runs_df.dropna(subset=["max_depth", "fold"]).select(
        "run_id", "study", "max_depth"
    )
    grid_df = (
        with_accuracy(count_correct_predictions(log, ["run_id"]))
        .join(fold_runs_df, "run_id")
        .groupBy("study", "max_depth")
        .agg(
            count("*").alias("n_runs"),
            F.sum("n_pairs").alias("n_pairs"),
            avg("accuracy").alias("mean_accuracy"),
            F.min("accuracy").alias("min_accuracy"),
            F.max("accuracy").alias("max_accuracy"),
        )
    )
    return mark_best_depth(grid_df, ["study"])


def compare_runs(log: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return a correct/incorrect contingency table for each pair of runs in a study, over the events both scored.

    To avoid a self-join on the log, each event is reduced to a pattern: an array of per-run outcomes,
    bounded by the size of the run registry. Events are counted by pattern, and run pairs are
    generated only for the distinct patterns.
    """
    valid_df = log.where(
        col("sampling_event_id").isNotNull() & has_label_and_prediction()
    )
    outcomes_df = latest_entries(
        valid_df.select(
            "run_id",
            "sampling_event_id",
            "scored_at",
            "entry_id",
            is_correct().alias("is_right"),
        )
    )
    patterns_df = (
        lookup_join(outcomes_df, runs_df.select("run_id", "study"), "run_id")
        .groupBy("study", "sampling_event_id")
        .agg(sort_array(collect_list(struct("run_id", "is_right"))).alias("pattern"))
        .groupBy("study", "pattern")
        .count()
    )

    def count_events(a_correct: bool, b_correct: bool) -> Column:
        matches = (col("a.is_right") == a_correct) & (col("b.is_right") == b_correct)
        return F.sum(when(matches, col("count")).otherwise(0))

    return (
        patterns_df.select("*", posexplode("pattern").alias("index", "a"))
        .withColumn("b", explode(F.slice("pattern", col("index") + 2, size("pattern"))))
        .groupBy(
            col("a.run_id").alias("run_a"), col("b.run_id").alias("run_b"), "study"
        )
        .agg(
            F.sum("count").alias("n_events"),
            count_events(True, True).alias("both_right"),
            count_events(True, False).alias("only_a_right"),
            count_events(False, True).alias("only_b_right"),
            count_events(False, False).alias("both_wrong"),
        )
    )
