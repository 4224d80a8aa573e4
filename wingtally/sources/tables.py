"""Schemas and read helpers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wingtally.layout import COVARIATE_TYPES, TARGET_COLUMN

_VISIT_SCHEMA = (
    "row_id bigint, sampling_event_id string, loc_id string, observer_id string, observed_at timestamp, "
    "received_at timestamp, state_province string, count_type string, effort_hrs double, remarks string"
)
_COVARIATE_SCHEMA = ", ".join(
    f"{name} {col_type}" for name, col_type in COVARIATE_TYPES.items()
)

LINE_SCHEMA = (
    "line_id bigint, file_name string, received_at timestamp, line_text string"
)
NODE_SCHEMA = "node_id bigint, tree_no int, node_no int, feature_name string, threshold double, seen_share double"

WIDE_TABLES = ("labeled_lines", "unlabeled_lines")
LINE_TABLES = (*WIDE_TABLES, "extract_lines")

SCHEMAS = {
    **dict.fromkeys(LINE_TABLES, LINE_SCHEMA),
    "feature_names": "line_id bigint, line_text string",
    "checklists": f"{_VISIT_SCHEMA}, {TARGET_COLUMN} double, {_COVARIATE_SCHEMA}",
    "new_checklists": f"{_VISIT_SCHEMA}, {_COVARIATE_SCHEMA}",
    "forest_nodes": NODE_SCHEMA,
    "prediction_log": (
        "entry_id bigint, run_id bigint, sampling_event_id string, loc_id string, scored_at timestamp, "
        "logged_at timestamp, label double, prediction double, probability double"
    ),
    "model_runs": (
        "run_id bigint, study string, model_kind string, max_depth int, fold int, class_values array<int>"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job over the file footers."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
