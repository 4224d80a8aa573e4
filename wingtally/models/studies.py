"""Model interpretation and comparison experiments. Those that use a test set read the split from ``side``."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    exp,
    greatest,
    lit,
    log1p,
    posexplode,
    row_number,
    when,
)

from wingtally.dataflow import map_concurrently, create_small_df, union_all
from wingtally.models import presets
from wingtally.models.classifier import (
    SEEN,
    Classifier,
    features_to_vector,
    fit,
    label_index,
    predict,
)
from wingtally.operators.metrics import binary_confusion_aggregates, is_correct
from wingtally.operators.sampling import TEST, TRAIN, in_sample, filter_by_split


def compare_models(
    estimators: Mapping[str, Estimator],
    df: DataFrame,
    features: Sequence[str],
    key: str,
) -> DataFrame:
    """Fit all estimators concurrently on the same train/test split and rank them by test accuracy."""
    train_df = filter_by_split(df, TRAIN)
    test_df = filter_by_split(df, TEST)
    counts = df.agg(
        F.count("*").alias("n_used"),
        count_if(col("label") == SEEN).alias("n_seen"),
        count_if(col("side") == TRAIN).alias("n_train"),
    ).first()
    count_cols = [
        lit(count).cast("bigint").alias(name) for name, count in counts.asDict().items()
    ]

    def evaluate(model_kind: str) -> DataFrame:
        classifier = fit(estimators[model_kind], train_df, features, key)
        metrics_df = (
            predict(classifier, test_df)
            .agg(*binary_confusion_aggregates())
            .where(lit(classifier is not None))
        )
        return metrics_df.select(lit(model_kind).alias("model_kind"), *count_cols, "*")

    results_df = union_all(
        map_concurrently(df.sparkSession, evaluate, list(estimators))
    )
    # An unpartitioned window is safe here because there is only one row per model.
    return results_df.withColumn(
        "accuracy_rank",
        row_number().over(Window.orderBy(desc("accuracy"), "model_kind")),
    )


def learning_curve(
    estimator: Estimator,
    df: DataFrame,
    features: Sequence[str],
    key: str,
    permilles: Sequence[int],
) -> DataFrame:
    """Compute the test accuracy of models fitted on nested samples of the training set."""
    train_df = filter_by_split(df, TRAIN)
    test_df = filter_by_split(df, TEST)
    sample_filters = {
        permille: in_sample(key, permille / 1000) for permille in permilles
    }
    is_train = col("side") == TRAIN
    n_used, *sizes = df.agg(
        F.count("*"),
        *[count_if(is_train & is_sampled) for is_sampled in sample_filters.values()],
    ).first()
    n_train = dict(zip(sample_filters, sizes, strict=True))

    def evaluate(permille: int) -> DataFrame:
        classifier = fit(
            estimator.copy(), train_df.where(sample_filters[permille]), features, key
        )
        return predict(classifier, test_df).agg(
            lit(permille).alias("sample_permille"),
            lit(n_used).cast("bigint").alias("n_used"),
            lit(n_train[permille]).cast("bigint").alias("n_train"),
            F.count("*").alias("n_test"),
            avg(is_correct().cast("int")).alias("accuracy"),
        )

    return union_all(map_concurrently(df.sparkSession, evaluate, permilles))


def boosting_curve(
    estimator: Estimator, df: DataFrame, features: Sequence[str], key: str
) -> DataFrame:
    """Compute log loss and accuracy after each boosting round, using one fit and one scoring pass."""
    schema = "round_no int, n_used bigint, n_train bigint, train_loss double, test_loss double, test_accuracy double"
    classifier = fit(estimator, filter_by_split(df, TRAIN), features, key)
    if classifier is None:
        return create_small_df(df.sparkSession, [], schema)
    model = classifier.final_stage
    scored_df = df.select(
        "side", label_index(classifier.classes).alias("label"), features_to_vector()
    )
    margins = [lit(0.0)]
    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        prediction_col = f"step_{len(margins)}"
        scored_df = tree.setPredictionCol(prediction_col).transform(scored_df)
        margins.append(margins[-1] + weight * col(prediction_col))
    is_train = col("side") == TRAIN
    is_test = col("side") == TEST
    # Spark's boosting margin is half the log-odds.
    loss = _log_loss(2 * col("margin"))
    return (
        scored_df.select(
            "side", "label", posexplode(array(*margins[1:])).alias("index", "margin")
        )
        .withColumn("prediction", (col("margin") > 0).cast("int"))
        .groupBy((col("index") + 1).alias("round_no"))
        .agg(
            F.count("*").alias("n_used"),
            count_if(is_train).alias("n_train"),
            avg(when(is_train, loss)).alias("train_loss"),
            avg(when(is_test, loss)).alias("test_loss"),
            avg(when(is_test, is_correct().cast("int"))).alias("test_accuracy"),
        )
    )


def logistic_terms(df: DataFrame, features: Sequence[str], key: str) -> DataFrame:
    """Fit a logistic regression and return its coefficients (log-odds of ``SEEN`` per unit) and log loss.

    The result is empty unless both labels occur, since the intercept would be infinite.
    """
    spark = df.sparkSession
    schema = "term string, coefficient double, n_used bigint, log_loss double"
    has_both_labels = df.select("label").distinct().count() == 2
    classifier = fit(presets.logistic(), df, features, key) if has_both_labels else None
    if classifier is None:
        return create_small_df(spark, [], schema)
    model = classifier.final_stage
    sign = 1 if classifier.classes[1] == SEEN else -1
    scored_df = df.select(
        "label", (sign * model.log_odds(col("features"))).alias("log_odds")
    )
    n_used, log_loss = scored_df.agg(
        F.count("*"), avg(_log_loss(col("log_odds")))
    ).first()
    terms = zip([*features, "intercept"], model.getOrDefault(model.terms), strict=True)
    return create_small_df(
        spark,
        [(term, sign * value or 0.0, n_used, log_loss) for term, value in terms],
        schema,
    )


def feature_importance(spark: SparkSession, forest: Classifier | None) -> DataFrame:
    """Rank features by Gini importance, normalized per tree and averaged over the forest."""
    importances = (
        [] if forest is None else forest.final_stage.featureImportances.toArray()
    )
    ranking = sorted(range(len(importances)), key=lambda idx: -importances[idx])
    rows = [
        (forest.features[idx], idx, importances[idx], rank)
        for rank, idx in enumerate(ranking, start=1)
    ]
    return create_small_df(
        spark,
        rows,
        "feature_name string, feature_pos int, importance double, importance_rank int",
    )


def _log_loss(log_odds: Column) -> Column:
    """Return the log loss for a 0/1 ``label``, in a numerically stable form that avoids overflow."""
    negative_margin = (1 - 2 * col("label")) * log_odds
    return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))
