"""Queries that persist models and run batch scoring with saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from wingtally.dataflow import cached, map_concurrently, create_small_df, union_all
from wingtally.functions.values import feature_vector
from wingtally.jobs.end_to_end import raw_to_submission
from wingtally.jobs.ingest import read_accepted, write_screened
from wingtally.jobs.score import score_file
from wingtally.layout import PREDICTION_COLUMN
from wingtally.models import presets
from wingtally.models.classifier import (
    PRESENCE_CLASSES,
    Classifier,
    fit,
    predict_if_fitted,
)
from wingtally.models.node_forest import NodeForest
from wingtally.models.stored import export_nodes, save_form, spark_forms
from wingtally.models.tuning import fit_tuned_forest
from wingtally.operators.features import build_training_rows
from wingtally.operators.metrics import binary_confusion_aggregates
from wingtally.plans import sql_terms as sql
from wingtally.plans.inputs import (
    read_feature_list,
    read_labeled_vectors,
    read_line_table,
)
from wingtally.sources.lines import LineTable
from wingtally.sources.tables import NODE_SCHEMA, read_table, table_path
from wingtally.storage import new_scratch_path


def score_unlabeled_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw unlabeled file with the saved forest and write a CSV of IDs and predictions."""
    input_paths = [
        table_path(data_dir, name) for name in ("feature_names", "forest_nodes")
    ]
    unlabeled_table = read_line_table(spark, data_dir, "unlabeled_lines")
    return score_file(
        spark, *input_paths, unlabeled_table, new_scratch_path(spark, "submission")
    )


SCORE_UNLABELED_SUBMISSION_SQL = f"""
WITH RECURSIVE {sql.line_table_ctes("unlabeled_lines")}, {sql.FEATURE_CELLS_CTES},
subjects AS (
    SELECT line_id AS id, parts[1] AS sampling_event_id FROM records
    WHERE line_id NOT IN (SELECT line_id FROM feature_cells WHERE is_bad)),
inputs AS (
    SELECT line_id AS id, name, {sql.parse_number_sql("cell")} AS value FROM cells JOIN positions USING (col_pos)
    WHERE name IN (SELECT col_name FROM covariates)),
{sql.FOREST_SCORES_CTES}
SELECT id AS line_id, sampling_event_id, (probability > 0.5)::INT AS saw_agelaius_phoeniceus
FROM subjects LEFT JOIN forest_scores USING (id)
"""


def evaluate_stored_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a previous season's forest on the labeled checklists, grouped by region."""
    forest = NodeForest(read_table(spark, data_dir, "forest_nodes"))
    labeled_df = build_training_rows(
        read_table(spark, data_dir, "checklists"),
        forest.features,
        keep=["state_province"],
    )
    return (
        forest.predict(labeled_df.where(lit(forest.n_trees > 0)))
        .groupBy("state_province")
        .agg(
            *binary_confusion_aggregates(), avg("probability").alias("mean_probability")
        )
    )


EVALUATE_STORED_FOREST_SQL = f"""
WITH RECURSIVE {sql.checklist_scores_ctes("checklists")}
SELECT state_province, count(*) FILTER (seen AND said) AS tp, count(*) FILTER (NOT seen AND said) AS fp,
       count(*) FILTER (NOT seen AND NOT said) AS tn, count(*) FILTER (seen AND NOT said) AS fn,
       avg((seen = said)::INT) AS accuracy, avg(probability) AS mean_probability
FROM (SELECT state_province, {sql.LABEL} = 1 AS seen, probability, probability > 0.5 AS said
      FROM checklists JOIN forest_scores ON id = row_id WHERE agelaius_phoeniceus IS NOT NULL)
GROUP BY state_province
"""


def raw_to_submission_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preprocessing, training, model save/load and scoring as a single resumable job."""
    input_paths = [
        table_path(data_dir, name)
        for name in ("labeled_lines", "unlabeled_lines", "feature_names")
    ]
    predictions_df, _ = raw_to_submission(
        spark,
        *input_paths,
        new_scratch_path(spark, "raw-to-submission"),
        read=LineTable.read,
    )
    return predictions_df


def model_save_load_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new checklists before and after a model save/load round trip to check parity."""
    labeled_df, features = read_labeled_vectors(spark, data_dir)
    fitted_model = fit(presets.forest(), labeled_df, features, "row_id")
    loaded_model = None
    if fitted_model:
        model_path = new_scratch_path(spark, "forest")
        fitted_model.save(spark, model_path)
        loaded_model = Classifier.load(spark, model_path)
    scored_df = read_table(spark, data_dir, "new_checklists")
    for model, column in (
        (fitted_model, "probability_before"),
        (loaded_model, "probability_after"),
    ):
        features_df = scored_df.drop("prediction").withColumn(
            "features", model.vector() if model else feature_vector([])
        )
        scored_df = predict_if_fitted(model, features_df).withColumnRenamed(
            "probability", column
        )
    return scored_df.select(
        "row_id",
        "sampling_event_id",
        "probability_before",
        "probability_after",
        "prediction",
    )


def score_any_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabeled file with one tuned forest saved as a standalone model, a pipeline and a tuning result."""
    work_dir = new_scratch_path(spark, "saved-forms")
    features = read_feature_list(spark, data_dir)
    names_path = table_path(data_dir, "feature_names")
    unlabeled_table = read_line_table(spark, data_dir, "unlabeled_lines")
    write_screened(
        read_line_table(spark, data_dir, "labeled_lines"),
        features,
        f"{work_dir}/screened",
        labeled=True,
    )
    with cached(read_accepted(spark, f"{work_dir}/screened")) as labeled_df:
        tuning_result = fit_tuned_forest(
            labeled_df, features, "line_id", classes=PRESENCE_CLASSES
        )
    models_by_format = spark_forms(tuning_result) if tuning_result.forest else {}

    def save_and_score(fmt: str) -> DataFrame:
        save_form(models_by_format[fmt], f"{work_dir}/{fmt}")
        scored_df = score_file(
            spark,
            names_path,
            f"{work_dir}/{fmt}",
            unlabeled_table,
            f"{work_dir}/{fmt}-scored",
            with_probability=True,
        )
        return scored_df.withColumns(
            {"model_form": lit(fmt), "max_depth": lit(tuning_result.depth)}
        )

    schema = "model_form string, line_id bigint, sampling_event_id string, max_depth int, probability double"
    empty_df = create_small_df(spark, [], f"{schema}, {PREDICTION_COLUMN} int")
    return union_all(
        [empty_df, *map_concurrently(spark, save_and_score, list(models_by_format))]
    )


def export_trained_forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest on all labeled checklists and export it as a node table for scoring."""
    forest = fit(presets.forest(), *read_labeled_vectors(spark, data_dir), "row_id")
    if forest is None:
        return create_small_df(spark, [], NODE_SCHEMA)
    return export_nodes(spark, forest, new_scratch_path(spark, "forest-nodes"))
