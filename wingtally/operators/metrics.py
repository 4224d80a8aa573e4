"""Classification metrics per group, from ``label`` and ``prediction`` columns.

All metrics derive from confusion counts. Map-side aggregation reduces the only large shuffle to
one row per group and class pair, so skewed groups add no cost. ``by`` lists the grouping
columns; leave it empty to evaluate a single model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StringType

from wingtally.functions.values import is_finite, ratio_or_zero

# Mean accuracies within this tolerance are treated as tied, to allow for floating-point error.
_TIE_TOLERANCE = 1e-12


def has_label_and_prediction() -> Column:
    """Return a predicate for rows whose label and prediction are both finite."""
    return is_finite(col("label")) & is_finite(col("prediction"))


def is_correct() -> Column:
    return col("label") == col("prediction")


def confusion_matrix(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_pairs`` per label and prediction, and its share of the label's total. Classes may be strings."""
    is_string_label = isinstance(df.schema["label"].dataType, StringType)
    valid_df = (
        df.dropna(subset=["label", "prediction"])
        if is_string_label
        else df.where(has_label_and_prediction())
    )
    counts_df = valid_df.groupBy(*by, "label", "prediction").agg(
        count("*").alias("n_pairs")
    )
    label_total = F.sum("n_pairs").over(Window.partitionBy(*by, "label"))
    return counts_df.withColumn("label_share", col("n_pairs") / label_total)


def class_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return precision, recall and F1 for each class that occurs as a label or as a prediction."""
    class_index = col("class_index")
    n_labeled = col("n_labeled")
    n_predicted = col("n_predicted")
    n_correct = col("n_hits")

    def count_pairs_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n_pairs")).otherwise(0))

    return (
        confusion_matrix(df, by)
        .withColumn(
            "class_index", explode(array_distinct(array("label", "prediction")))
        )
        .groupBy(*by, "class_index")
        .agg(
            count_pairs_if(col("label") == class_index).alias("n_labeled"),
            count_pairs_if(col("prediction") == class_index).alias("n_predicted"),
            count_pairs_if(is_correct()).alias("n_hits"),
        )
        .withColumns(
            {
                "class_precision": ratio_or_zero(n_correct, n_predicted),
                "class_recall": ratio_or_zero(n_correct, n_labeled),
                "class_f1": 2 * n_correct / (n_labeled + n_predicted),
            }
        )
    )


def overall_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return accuracy and support-weighted precision, recall and F1."""
    n_pairs = F.sum("n_labeled")
    weighted_metrics = [
        (F.sum(col("n_labeled") * col(f"class_{metric}")) / n_pairs).alias(
            f"weighted_{metric}"
        )
        for metric in ("precision", "recall", "f1")
    ]
    accuracy = (F.sum("n_hits") / n_pairs).alias("accuracy")
    return (
        class_metrics(df, by)
        .groupBy(*by)
        .agg(n_pairs.alias("n_pairs"), accuracy, *weighted_metrics)
    )


def count_correct_predictions(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (
        df.where(has_label_and_prediction())
        .groupBy(*by)
        .agg(count("*").alias("n_pairs"), count_if(is_correct()).alias("n_hits"))
    )


def with_accuracy(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("accuracy", try_divide("n_hits", "n_pairs"))


def accuracy_and_baseline(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return accuracy, the majority-class baseline and the number of rows missing a label or prediction."""
    n_pairs = count_if(has_label_and_prediction())
    label_counts_df = df.groupBy(*by, "label").agg(
        n_pairs.alias("n_pairs"),
        (count("*") - n_pairs).alias("n_skipped"),
        count_if(has_label_and_prediction() & is_correct()).alias("n_hits"),
    )
    return label_counts_df.groupBy(*by).agg(
        *[F.sum(name).alias(name) for name in ("n_pairs", "n_skipped", "n_hits")],
        try_divide(F.sum("n_hits"), F.sum("n_pairs")).alias("accuracy"),
        try_divide(F.max("n_pairs"), F.sum("n_pairs")).alias("baseline_accuracy"),
    )


def binary_confusion_aggregates() -> list[Column]:
    """Return the aggregates ``tp``, ``fp``, ``tn``, ``fn`` and ``accuracy``, with 1 as the positive class."""
    tp, fp, tn, fn = (
        count_if((col("label") == label) & (col("prediction") == prediction))
        for label, prediction in ((1, 1), (0, 1), (0, 0), (1, 0))
    )
    accuracy = try_divide(tp + tn, tp + fp + tn + fn)
    return [
        tp.alias("tp"),
        fp.alias("fp"),
        tn.alias("tn"),
        fn.alias("fn"),
        accuracy.alias("accuracy"),
    ]


def accuracy_breakdown(df: DataFrame, by: Sequence[str], segment_col: str) -> DataFrame:
    """Return each segment's accuracy, the accuracy of the rest of its group, and its rank by error count.

    The number of segments per group is unbounded, so no window runs over them. Ranks and totals come from
    the histogram of error counts, which has at most about sqrt(2n) entries for n total errors.
    """
    segments_df = count_correct_predictions(df, [*by, segment_col]).withColumn(
        "n_wrong", col("n_pairs") - col("n_hits")
    )
    window = Window.partitionBy(*by)
    error_ranks_df = (
        segments_df.groupBy(*by, "n_wrong")
        .agg(
            count("*").alias("n_parts"),
            F.sum("n_pairs").alias("n_pairs"),
            F.sum("n_hits").alias("n_hits"),
        )
        .select(
            struct(*by, "n_wrong").alias("standing"),
            (
                F.sum("n_parts").over(window.orderBy(desc("n_wrong")))
                - col("n_parts")
                + 1
            ).alias("error_rank"),
            F.sum("n_pairs").over(window).alias("all_pairs"),
            F.sum("n_hits").over(window).alias("all_hits"),
        )
    )
    accuracy_elsewhere = expr(
        "try_divide(all_hits - n_hits, all_pairs - n_pairs) AS accuracy_elsewhere"
    )
    return (
        with_accuracy(segments_df)
        .withColumn("standing", struct(*by, "n_wrong"))
        .join(error_ranks_df, "standing")
        .select(
            *by,
            segment_col,
            "n_pairs",
            "n_hits",
            "accuracy",
            accuracy_elsewhere,
            "error_rank",
        )
    )


def mark_best_depth(grid_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``chosen`` to a tuning grid, flagging the smallest ``max_depth`` with the best ``mean_accuracy``."""
    window = Window.partitionBy(*by)
    is_best = (
        col("mean_accuracy") >= F.max("mean_accuracy").over(window) - _TIE_TOLERANCE
    )
    return (
        grid_df.withColumn("best_depth", when(is_best, col("max_depth")))
        .withColumn("chosen", col("max_depth") == F.min("best_depth").over(window))
        .drop("best_depth")
    )
