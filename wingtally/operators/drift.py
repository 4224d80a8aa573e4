"""Feature drift between a model's training data and the data to be scored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, posexplode, try_divide

from wingtally.dataflow import with_exclusive_prefix_sum, create_small_df, materialize
from wingtally.functions.values import double_array, finite_or_null


def feature_drift(
    train_df: DataFrame, score_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's missing rate in both datasets and the exact Kolmogorov-Smirnov statistic ``max_gap``.

    The statistic imputes missing values as 0, matching the models. Values are pre-aggregated before the
    shuffle, and the cumulative sum is range-partitioned, so no task holds an entire feature. Metrics that
    depend on an empty dataset are null.
    """
    n_train, n_score = (
        lit(df.count()).cast("decimal(18)") for df in (train_df, score_df)
    )
    exploded_features = posexplode(double_array(features)).alias("position", "value")
    in_train = col("in_train")
    value = finite_or_null(col("value"))
    counts_df = materialize(
        train_df.select(lit(True).alias("in_train"), exploded_features)
        .unionByName(score_df.select(lit(False).alias("in_train"), exploded_features))
        .withColumns(
            {"is_missing": value.isNull(), "value": coalesce(value, lit(0.0)) + 0.0}
        )
        .groupBy("position", "value")
        .agg(
            (count_if(in_train) * n_score - count_if(~in_train) * n_train).alias(
                "excess"
            ),
            count_if(in_train & col("is_missing")).alias("train_missing"),
            count_if(~in_train & col("is_missing")).alias("score_missing"),
        )
    )
    # ``excess`` sums to zero within each feature, so a global prefix sum resets at every feature boundary.
    drift_df = (
        with_exclusive_prefix_sum(
            counts_df, ["position", "value"], col("excess"), "excess_below"
        )
        .groupBy("position")
        .agg(
            try_divide(F.sum("train_missing"), n_train.cast("double")).alias(
                "train_missing_share"
            ),
            try_divide(F.sum("score_missing"), n_score.cast("double")).alias(
                "score_missing_share"
            ),
            try_divide(
                F.max(F.abs("excess_below")), (n_train * n_score).cast("double")
            ).alias("max_gap"),
        )
    )
    names_df = create_small_df(
        train_df.sparkSession, enumerate(features), "position int, feature_name string"
    )
    return names_df.join(drift_df, "position", "left").drop("position")
