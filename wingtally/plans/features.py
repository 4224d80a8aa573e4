"""Queries that produce labels and feature vectors."""

from pyspark.sql import DataFrame, SparkSession

from wingtally.functions.labels import label_of_count
from wingtally.functions.values import feature_vector
from wingtally.jobs.exports import write_class_list, write_training_table
from wingtally.layout import TARGET_COLUMN
from wingtally.operators.columns import (
    cast_to_double,
    map_columns,
    rename_columns,
    select_columns,
)
from wingtally.operators.features import with_label
from wingtally.operators.parsing import cast_features
from wingtally.plans import sql_terms as sql
from wingtally.plans.inputs import read_feature_list, read_line_table
from wingtally.sources.tables import read_table
from wingtally.storage import new_scratch_path


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each checklist's target species count to a label: seen, not seen or unknown."""
    return with_label(read_table(spark, data_dir, "checklists")).select(
        "row_id", "sampling_event_id", "label"
    )


BINARIZE_LABEL_SQL = (
    f"SELECT row_id, sampling_event_id, {sql.LABEL} AS label FROM checklists"
)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the raw target values by frequency, save the mapping for decoding, and encode each record."""
    return write_class_list(
        read_line_table(spark, data_dir, "labeled_lines").records(),
        new_scratch_path(spark, "classes"),
    )


LABEL_INDEX_SQL = f"""
WITH {sql.line_table_ctes("labeled_lines")},
classed AS (
    SELECT line_id, CASE cell WHEN '?' THEN '0' ELSE cell END AS class_value,
           count(*) OVER (PARTITION BY class_value) AS class_count
    FROM cells JOIN positions USING (col_pos) WHERE name = 'agelaius_phoeniceus' AND cell <> '')
SELECT *, (dense_rank() OVER (ORDER BY class_count DESC, class_value) - 1)::INT AS class_index FROM classed
"""


def cast_features_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the listed features of each labeled record to double. Invalid values become null and are counted."""
    return cast_features(
        read_line_table(spark, data_dir, "labeled_lines").records(),
        read_feature_list(spark, data_dir),
    )


CAST_FEATURES_LENIENT_SQL = f"""
WITH {sql.line_table_ctes("labeled_lines")}, {sql.FEATURE_CELLS_CTES}
SELECT line_id, parts[1] AS sampling_event_id,
       coalesce(list(value ORDER BY feature_pos) FILTER (name IS NOT NULL), []) AS feature_values,
       count(*) FILTER (is_missing)::INT AS n_missing, count(*) FILTER (is_bad)::INT AS n_bad
FROM records LEFT JOIN feature_cells USING (line_id) GROUP BY line_id, sampling_event_id
"""


def select_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the listed features as double columns, plus the label and IDs, from the checklists for external tools."""
    checklists = read_table(spark, data_dir, "checklists")
    features = read_feature_list(spark, data_dir)
    selected_df = select_columns(
        checklists, features, also=[TARGET_COLUMN, "sampling_event_id", "row_id"]
    )
    binarized_df = map_columns(
        cast_to_double(selected_df, features), [TARGET_COLUMN], label_of_count
    )
    return rename_columns(binarized_df, {TARGET_COLUMN: "label"})


def assemble_scoring_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector for each checklist to be scored, in feature list order."""
    vector = feature_vector(read_feature_list(spark, data_dir)).alias("features")
    return read_table(spark, data_dir, "new_checklists").select(
        "row_id", "sampling_event_id", vector
    )


ASSEMBLE_SCORING_VECTORS_SQL = f"""
WITH {sql.FEATURES_CTES} SELECT row_id, sampling_event_id, {sql.FEATURE_VECTOR} AS features FROM new_checklists
"""


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table shared by the training jobs, and read it back."""
    checklists = read_table(spark, data_dir, "checklists")
    features = read_feature_list(spark, data_dir)
    return write_training_table(
        checklists, features, new_scratch_path(spark, "training-table")
    )


BUILD_TRAINING_TABLE_SQL = f"""
WITH {sql.FEATURES_CTES}
SELECT row_id, {sql.LABEL} AS label,
       CASE WHEN avg(label) OVER () > 0.5 THEN 1 - label ELSE label END AS label_index,
       {sql.FEATURE_VECTOR} AS features
FROM checklists WHERE agelaius_phoeniceus IS NOT NULL
"""
