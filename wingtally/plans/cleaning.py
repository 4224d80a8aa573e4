"""Queries that clean, subset and repair raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, TimestampType

from wingtally.functions.values import double_array
from wingtally.jobs.prepare import (
    compact_files,
    load_as_doubles,
    prepare_file,
    recover_headless_files,
)
from wingtally.layout import COVARIATES, SCORING_SLICES, TRAINING_SLICES
from wingtally.operators.columns import drop_by_type
from wingtally.operators.parsing import named_cells
from wingtally.operators.preparation import numeric_columns_only
from wingtally.operators.sampling import TRIAL_FRACTION
from wingtally.plans import sql_terms as sql
from wingtally.plans.inputs import read_line_table
from wingtally.sources.delimited import read_csv, write_csv
from wingtally.sources.lines import read_text_lines
from wingtally.sources.tables import read_table
from wingtally.storage import new_scratch_path


def prepare_training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the labeled file for training by replacing markers and dropping the ID and remarks columns."""
    source = read_line_table(spark, data_dir, "labeled_lines")
    output = new_scratch_path(spark, "training-lines")
    return prepare_file(spark, source, output, TRAINING_SLICES).with_header_line()


PREPARE_TRAINING_LINES_SQL = f"""
WITH {sql.line_table_ctes("labeled_lines")}
SELECT line_id, {sql.prepared_text_sql(2)} AS line_text FROM (FROM header UNION ALL FROM records)
"""


def prepare_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 0.5% sample of the prepared labeled data to a single file for quick experiments."""
    source = read_line_table(spark, data_dir, "labeled_lines")
    output = new_scratch_path(spark, "training-sample")
    sample = prepare_file(
        spark,
        source,
        output,
        TRAINING_SLICES,
        fraction=TRIAL_FRACTION,
        single_file=True,
    )
    return sample.with_header_line()


def prepare_scoring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the unlabeled file for scoring, keeping the leading ID columns that predictions are keyed by."""
    source = read_line_table(spark, data_dir, "unlabeled_lines")
    output = new_scratch_path(spark, "scoring-lines")
    return prepare_file(spark, source, output, SCORING_SLICES).with_header_line()


PREPARE_SCORING_LINES_SQL = f"""
WITH {sql.line_table_ctes("unlabeled_lines")}
SELECT line_id, {sql.prepared_text_sql(0)} AS line_text FROM (FROM header UNION ALL FROM records)
"""


def drop_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the fully numeric columns of the labeled file, with the target binarized to 0/1."""
    return numeric_columns_only(
        read_line_table(spark, data_dir, "labeled_lines").records()
    ).with_header_line()


DROP_TEXT_COLUMNS_SQL = f"""
WITH {sql.line_table_ctes("labeled_lines")},
resolved AS (
    SELECT line_id, col_pos, col_name,
           CASE WHEN name = 'agelaius_phoeniceus' THEN coalesce(({sql.bird_count_sql("cell")} >= 1)::INT::TEXT, '')
                WHEN cell = 'X' THEN '1' WHEN cell = '?' THEN '0' ELSE cell END AS text
    FROM cells JOIN positions USING (col_pos)),
kept AS (
    SELECT col_pos, col_name FROM resolved WHERE text <> ''
    GROUP BY ALL HAVING bool_and({sql.parse_number_sql("text")} IS NOT NULL)),
texts AS (
    SELECT line_id, string_agg(text, ',' ORDER BY col_pos) AS text
    FROM resolved SEMI JOIN kept USING (col_pos) GROUP BY line_id)
SELECT line_id, coalesce(text, '') AS line_text FROM records LEFT JOIN texts USING (line_id)
UNION ALL
SELECT line_id, (SELECT coalesce(string_agg(col_name, ',' ORDER BY col_pos), '') FROM kept) FROM header
"""


def load_all_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the extract with every column as a double, and return each record's values and unparseable cell count."""
    df = load_as_doubles(
        spark,
        read_line_table(spark, data_dir, "extract_lines"),
        new_scratch_path(spark, "doubles"),
    )
    value_cols = df.drop("line_id", "n_unreadable").columns
    return df.select(
        "line_id", double_array(value_cols).alias("cell_values"), "n_unreadable"
    )


LOAD_ALL_DOUBLE_SQL = f"""
WITH {sql.line_table_ctes("extract_lines")}
SELECT line_id, list({sql.parse_number_sql("text")} ORDER BY col_pos) AS cell_values,
       count(*) FILTER (text <> '' AND {sql.parse_number_sql("text")} IS NULL)::INT AS n_unreadable
FROM (SELECT *, replace(cell, '?', '0') AS text FROM cells) GROUP BY line_id
"""


def name_headless_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of the headerless extract files, with column names assigned by position."""
    source = read_line_table(spark, data_dir, "extract_lines")
    output = new_scratch_path(spark, "recovered")
    return named_cells(recover_headless_files(spark, source, output))


NAME_HEADLESS_COLUMNS_SQL = f"""
WITH {sql.line_table_ctes("extract_lines")}
SELECT line_id, col_pos, file_name, col_name, CASE WHEN cell NOT IN ('', '?') THEN cell END AS cell_text
FROM cells JOIN positions USING (col_pos) JOIN records USING (line_id)
WHERE file_name NOT IN (SELECT file_name FROM lines WHERE is_header)
"""


def compact_to_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the extract files into one file with a single header, and read it back."""
    output = new_scratch_path(spark, "compacted")
    compact_files(spark, read_line_table(spark, data_dir, "extract_lines"), output)
    return read_text_lines(spark, output, line_end="\n").selectExpr(
        "line_id AS line_no", "line_text"
    )


COMPACT_TO_SINGLE_FILE_SQL = f"""
WITH {sql.line_table_ctes("extract_lines")}
SELECT row_number() OVER (ORDER BY NOT is_header, line_id) AS line_no, line_text
FROM (FROM header UNION ALL FROM records)
"""


def export_numeric_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the numeric checklist columns to CSV, and read them back with schema inference."""
    numeric_df = drop_by_type(
        read_table(spark, data_dir, "checklists"), StringType, TimestampType
    )
    output = new_scratch_path(spark, "numeric-checklists")
    write_csv(numeric_df, output)
    return read_csv(spark, output).selectExpr(
        *[f"CAST({name} AS {col_type})" for name, col_type in numeric_df.dtypes]
    )


EXPORT_NUMERIC_CHECKLISTS_SQL = f"""
SELECT row_id, effort_hrs, agelaius_phoeniceus, {", ".join(COVARIATES)} FROM checklists
"""
