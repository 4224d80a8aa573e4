"""Queries that profile column types, markers, distributions and species."""

from pyspark.sql import DataFrame, SparkSession

from wingtally.dataflow import ensure_parallelism
from wingtally.layout import COVARIATE_TYPES
from wingtally.operators.drift import feature_drift
from wingtally.operators.profiling import (
    estimate_distinct,
    infer_types,
    profile_columns,
)
from wingtally.operators.sampling import LARGE_FRACTION, in_sample
from wingtally.operators.species import compute_prevalence, extract_sightings
from wingtally.operators.statistics import bin_borders, estimate_means
from wingtally.plans import sql_terms as sql
from wingtally.plans.inputs import (
    union_line_table_reports,
    read_feature_list,
    read_line_table,
)
from wingtally.sources.lines import LineTable
from wingtally.sources.tables import WIDE_TABLES, read_table


def infer_wide_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in the two wide files from a full scan."""

    def infer_schema(table: LineTable) -> DataFrame:
        return infer_types(table.records(), presence_is_one=True).select(
            "col_pos", "col_name", "col_type"
        )

    return union_line_table_reports(spark, data_dir, WIDE_TABLES, infer_schema)


INFER_WIDE_SCHEMA_SQL = sql.union_line_tables_sql(
    f"""
    SELECT col_pos, col_name, {sql.inferred_type_sql("text")} AS col_type
    FROM positions LEFT JOIN (SELECT col_pos, {sql.NORMALIZED_CELL} AS text FROM cells) USING (col_pos)
    GROUP BY col_pos, col_name
    """,
    *WIDE_TABLES,
)


def column_marker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the empty, marker, numeric and other text cells in each column of the labeled file."""
    profile = profile_columns(
        read_line_table(spark, data_dir, "labeled_lines").records()
    )
    count_cols = ("n_empty", "n_question", "n_presence", "n_number", "n_text")
    return profile.select("col_pos", "col_name", *count_cols, "min_value", "max_value")


COLUMN_MARKER_PROFILE_SQL = f"""
WITH {sql.line_table_ctes("labeled_lines")}
SELECT col_pos, col_name, count(*) FILTER (cell = '') AS n_empty, count(*) FILTER (cell = '?') AS n_question,
       count(*) FILTER (cell = 'X') AS n_presence, count(value) AS n_number,
       count(*) FILTER (cell NOT IN ('', '?', 'X') AND value IS NULL) AS n_text,
       min(value) AS min_value, max(value) AS max_value
FROM positions LEFT JOIN (SELECT *, {sql.parse_number_sql("cell")} AS value FROM cells) USING (col_pos)
GROUP BY col_pos, col_name
"""


def approx_distinct_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each column in the labeled file, to detect constant and ID columns."""
    return estimate_distinct(
        read_line_table(spark, data_dir, "labeled_lines").records()
    )


def species_sightings_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sparse species columns to one row per sighting."""
    return extract_sightings(
        read_line_table(spark, data_dir, "labeled_lines").records()
    )


SPECIES_SIGHTINGS_LONG_SQL = f"""
WITH {sql.line_table_ctes("labeled_lines")},
seen AS (
    SELECT line_id, col_pos, {sql.bird_count_sql("cell")} AS bird_count, cell = 'X' AS presence_only
    FROM cells WHERE col_pos BETWEEN 19 AND 952 AND bird_count >= 1)
SELECT line_id, col_pos, col_name AS species, parts[1] AS sampling_event_id, parts[2] AS loc_id,
       bird_count, presence_only
FROM seen JOIN positions USING (col_pos) JOIN records USING (line_id)
"""


def species_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of each species, to identify those with enough sightings to train a model."""
    return compute_prevalence(
        read_line_table(spark, data_dir, "labeled_lines").records()
    )


SPECIES_PREVALENCE_SQL = f"""
WITH {sql.line_table_ctes("labeled_lines")}
SELECT col_pos, col_name AS species, count(*) FILTER (birds >= 1) AS n_seen,
       count(*) FILTER (birds < 1) AS n_not_seen, count(cell) - count(birds) AS n_unlabeled,
       n_seen / nullif(count(birds), 0) AS seen_share,
       row_number() OVER (ORDER BY n_seen DESC, col_pos)::INT AS seen_rank
FROM positions LEFT JOIN (SELECT *, {sql.bird_count_sql("cell")} AS birds FROM cells) USING (col_pos)
WHERE col_pos BETWEEN 19 AND 952 GROUP BY col_pos, col_name
"""


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each feature at the bin resolution used by the random forest."""
    checklists = ensure_parallelism(read_table(spark, data_dir, "checklists"), "row_id")
    return bin_borders(checklists, read_feature_list(spark, data_dir))


def approx_means_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate covariate means and standard errors from a deterministic 20% sample of the checklists."""
    sample = read_table(spark, data_dir, "checklists").where(
        in_sample("row_id", LARGE_FRACTION)
    )
    return estimate_means(sample, COVARIATE_TYPES)


def scoring_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and scoring checklists."""
    train_df, scoring_df = (
        read_table(spark, data_dir, name) for name in ("checklists", "new_checklists")
    )
    return feature_drift(train_df, scoring_df, read_feature_list(spark, data_dir))


SCORING_FEATURE_DRIFT_SQL = f"""
WITH {sql.FEATURES_CTES},
both_tables AS (
    SELECT true AS in_train, {sql.COVARIATE_VALUES} AS cells FROM checklists
    UNION ALL SELECT false, {sql.COVARIATE_VALUES} FROM new_checklists),
observed AS (SELECT in_train, name, {sql.finite_or_null("cells[cov_no]")} AS value FROM both_tables, features),
gaps AS (
    SELECT *, abs(sum(in_train::INT) OVER below / nullif((SELECT count(*) FROM checklists), 0)
                  - sum((NOT in_train)::INT) OVER below / nullif((SELECT count(*) FROM new_checklists), 0)) AS gap
    FROM observed WINDOW below AS (PARTITION BY name ORDER BY coalesce(value, 0)))
SELECT name AS feature_name, avg((value IS NULL)::INT) FILTER (in_train) AS train_missing_share,
       avg((value IS NULL)::INT) FILTER (NOT in_train) AS score_missing_share, max(gap) AS max_gap
FROM features LEFT JOIN gaps USING (name) GROUP BY name
"""
