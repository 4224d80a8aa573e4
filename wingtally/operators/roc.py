"""ROC AUC and threshold metrics for binary classifiers. Label 1 is positive; labels other than 0 and 1 are ignored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    rint,
    row_number,
    sequence,
    try_divide,
    when,
)

from wingtally.dataflow import with_range_partition_id
from wingtally.functions.values import is_finite
from wingtally.operators.metrics import binary_confusion_aggregates


def auc_of_predictions(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ROC AUC of a 0/1 ``prediction``: the mean of the true positive and true negative rates."""
    n_positive = col("tp") + col("fn")
    n_negative = col("tn") + col("fp")
    tpr = try_divide("tp", n_positive)
    tnr = try_divide("tn", n_negative)
    return (
        rows.where(col("label").isin(0, 1) & col("prediction").isin(0, 1))
        .groupBy(*by)
        .agg(*binary_confusion_aggregates())
        .select(
            *by,
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            tpr.alias("true_positive_rate"),
            tnr.alias("true_negative_rate"),
            ((tpr + tnr) / 2).alias("auc"),
        )
    )


def auc_of_probabilities(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact ROC AUC: the fraction of positive-negative pairs that ``probability`` ranks correctly.

    Ties count as half. To avoid materializing pairs or sorting a group in a single task, rows are
    aggregated by score and the distinct scores are range-partitioned. Pairs are counted within each
    partition, then across partitions from their totals.
    """
    counts_df = _class_counts(_filter_valid_scores(rows), [*by, "probability"])
    blocks_df = counts_df.withColumn(
        "n_won", col("n_positive") * (col("n_negative") / 2)
    )
    partition_totals_df = _merge_score_blocks(
        with_range_partition_id(blocks_df, [*by, "probability"]),
        [*by, "slice_no"],
        "probability",
    )
    return _merge_score_blocks(partition_totals_df, by, "slice_no").select(
        *by,
        "n_positive",
        "n_negative",
        try_divide("n_won", col("n_positive").cast("double") * col("n_negative")).alias(
            "auc"
        ),
    )


def sweep_thresholds(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return confusion counts and accuracy for each ``threshold_pct`` from 0 to 100, flagging the best.

    Scores above the threshold predict 1. Each row is counted once, in the bucket of the highest threshold
    it exceeds. The 102 bucket counts per group are then summed for each threshold.
    """
    probability = col("probability")
    threshold = col("threshold_pct")
    nearest_pct = rint(least(greatest(probability, lit(0.0)), lit(1.0)) * 100).cast(
        "int"
    )
    bucket = when(probability > nearest_pct / 100.0, nearest_pct).otherwise(
        nearest_pct - 1
    )
    counts_df = _class_counts(
        _filter_valid_scores(rows).withColumn("exceeded", bucket), [*by, "exceeded"]
    )

    def sum_counts(count_col: str, predicted_positive: bool) -> Column:
        return F.sum(
            when(
                (threshold <= col("exceeded")) == predicted_positive, col(count_col)
            ).otherwise(0)
        )

    n_correct = col("tp") + col("tn")
    rank_window = Window.partitionBy(*by).orderBy(n_correct.desc(), threshold)
    return (
        counts_df.withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy(*by, "threshold_pct")
        .agg(
            sum_counts("n_positive", True).alias("tp"),
            sum_counts("n_negative", True).alias("fp"),
            sum_counts("n_negative", False).alias("tn"),
            sum_counts("n_positive", False).alias("fn"),
        )
        .withColumn("accuracy", n_correct / (n_correct + col("fp") + col("fn")))
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def _filter_valid_scores(rows: DataFrame) -> DataFrame:
    return rows.where(col("label").isin(0, 1) & is_finite(col("probability")))


def _class_counts(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    label = col("label")
    return rows.groupBy(*by).agg(
        count_if(label == 1).alias("n_positive"),
        count_if(label == 0).alias("n_negative"),
    )


def _merge_score_blocks(
    blocks_df: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge blocks in ascending score order. A block's positives outrank all negatives in earlier blocks."""
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    negatives_below = (
        F.sum("n_negative").over(cumulative_window) - col("n_negative")
    ).cast("double")
    return (
        blocks_df.withColumn(
            "n_won", col("n_won") + col("n_positive") * negatives_below
        )
        .groupBy(*by)
        .agg(
            *[F.sum(name).alias(name) for name in ("n_positive", "n_negative", "n_won")]
        )
    )
