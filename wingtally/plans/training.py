"""Queries that train, tune and compare classifiers. A prediction of 1 always means the species was observed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wingtally.dataflow import create_small_df
from wingtally.jobs.species_models import species_forests_job
from wingtally.jobs.train import (
    imputed_forest_job,
    large_forest_job,
    quick_forest_job,
    tuned_forest_job,
)
from wingtally.models import presets
from wingtally.models.classifier import fit, fit_predict_holdout
from wingtally.models.studies import (
    boosting_curve,
    compare_models,
    feature_importance,
    logistic_terms,
    learning_curve,
)
from wingtally.models.tuning import out_of_fold, search_grid, validate_depths
from wingtally.operators.sampling import NUM_FOLDS, with_fold, with_train_test_split
from wingtally.plans.inputs import (
    read_feature_list,
    read_labeled_vectors,
    read_line_table,
)
from wingtally.sources.tables import read_table, table_path
from wingtally.storage import new_scratch_path

_SCORED_COLUMNS = ("row_id", "side", "label", "probability", "prediction")


def train_tuned_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main training job: fit a cross-validated forest on raw labeled lines and report holdout accuracy."""
    source = read_line_table(spark, data_dir, "labeled_lines")
    names_path = table_path(data_dir, "feature_names")
    work_dir = new_scratch_path(spark, "tuned-forest")
    return tuned_forest_job(
        spark, source, f"{work_dir}/prepared", names_path, f"{work_dir}/model"
    )


def train_quick_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 10-tree trial forest on a 0.5% sample of the labeled file to predict the raw target values."""
    source = read_line_table(spark, data_dir, "labeled_lines")
    names_path = table_path(data_dir, "feature_names")
    return quick_forest_job(
        spark, source, new_scratch_path(spark, "trial-sample"), names_path
    )


def train_large_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 300-tree forest on a 20% sample of the extract and report weighted precision."""
    return large_forest_job(
        spark,
        read_line_table(spark, data_dir, "extract_lines"),
        table_path(data_dir, "feature_names"),
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression on a 70/30 train/test split of the checklists."""
    labeled_df, features = read_labeled_vectors(spark, data_dir)
    return fit_predict_holdout(
        presets.logistic(),
        with_train_test_split(labeled_df, "row_id"),
        features,
        "row_id",
    ).select(*_SCORED_COLUMNS)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees on a 70/30 train/test split of the checklists."""
    labeled_df, features = read_labeled_vectors(spark, data_dir)
    scored_df = fit_predict_holdout(
        presets.boosted_trees(),
        with_train_test_split(labeled_df, "row_id"),
        features,
        "row_id",
    )
    return scored_df.select(*_SCORED_COLUMNS)


def train_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the deep multilayer perceptron on a 70/30 train/test split of the checklists."""
    labeled_df, features = read_labeled_vectors(spark, data_dir)
    scored_df = fit_predict_holdout(
        presets.build_perceptron(len(features)),
        with_train_test_split(labeled_df, "row_id"),
        features,
        "row_id",
    )
    return scored_df.select(*_SCORED_COLUMNS)


def train_on_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on features imputed by data type, computing fill values from the training split only."""
    checklists_df = read_table(spark, data_dir, "checklists")
    features = read_feature_list(spark, data_dir)
    return imputed_forest_job(
        spark, checklists_df, features, new_scratch_path(spark, "imputed-forest")
    )


def train_per_species_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a presence model for each of the five most frequently observed species."""
    source = read_line_table(spark, data_dir, "labeled_lines")
    names_path = table_path(data_dir, "feature_names")
    return species_forests_job(
        spark, source, names_path, new_scratch_path(spark, "species-forests")
    )


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank random forest, logistic regression and boosted trees on the same train/test split."""
    labeled_df, features = read_labeled_vectors(spark, data_dir)
    estimators = {
        "forest": presets.forest(),
        "logistic": presets.logistic(),
        "boosted": presets.boosted_trees(),
    }
    return compare_models(
        estimators, with_train_test_split(labeled_df, "row_id"), features, "row_id"
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a logistic regression model fitted on all labeled checklists."""
    return logistic_terms(*read_labeled_vectors(spark, data_dir), "row_id")


def boosting_loss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test loss per boosting round to check whether ten rounds underfit or overfit."""
    labeled_df, features = read_labeled_vectors(spark, data_dir)
    return boosting_curve(
        presets.boosted_trees(),
        with_train_test_split(labeled_df, "row_id"),
        features,
        "row_id",
    )


def forest_depth_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation accuracy per max depth and fold. The result is empty if any fold is empty."""
    labeled_df, features = read_labeled_vectors(spark, data_dir)
    depth_window = Window.partitionBy("max_depth")
    return (
        validate_depths(with_fold(labeled_df, "row_id"), features, "row_id")
        .withColumns(
            {
                "n_used": F.sum("n_validation").over(depth_window),
                "n_folds": count("*").over(depth_window),
            }
        )
        .where(col("n_folds") == NUM_FOLDS)
        .select(
            "max_depth",
            "fold",
            "n_used",
            "n_validation",
            "n_correct",
            "accuracy",
            "mean_accuracy",
            "chosen",
        )
    )


def quick_forest_depth_by_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the quick forest at default and double depth, using F1 because accuracy masks rare classes."""
    labeled_df, features = read_labeled_vectors(spark, data_dir)
    _, scores = search_grid(
        presets.quick_forest(),
        {"maxDepth": (5, 10)},
        labeled_df,
        features,
        "row_id",
        metric="f1",
    )
    best = max(scores, key=lambda params_and_score: params_and_score[1], default=None)
    grid_rows = [
        (params["maxDepth"], score, params is best[0]) for params, score in scores
    ]
    return create_small_df(
        spark, grid_rows, "max_depth int, mean_f1 double, chosen boolean"
    )


def out_of_fold_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions with folds grouped by site, to estimate accuracy on unseen sites."""
    labeled_df, features = read_labeled_vectors(spark, data_dir, keep=["loc_id"])
    predictions_df = out_of_fold(
        presets.forest(), with_fold(labeled_df, "loc_id"), features, "row_id"
    )
    return predictions_df.select("row_id", "loc_id", "fold", "label", "prediction")


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features in the names file by random forest importance to guide feature selection."""
    return feature_importance(
        spark, fit(presets.forest(), *read_labeled_vectors(spark, data_dir), "row_id")
    )


def forest_sample_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's learning curve: accuracy when trained on 0.5%, 20% and 100% of the rows."""
    labeled_df, features = read_labeled_vectors(spark, data_dir)
    return learning_curve(
        presets.forest(),
        with_train_test_split(labeled_df, "row_id"),
        features,
        "row_id",
        permilles=(5, 200, 1000),
    )
