"""Data quality queries that catch input problems before an expensive run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wingtally.functions.event_ids import format_event_id, parse_event_id
from wingtally.jobs.ingest import ChecklistStore
from wingtally.operators.parsing import junk_feature_cells
from wingtally.operators.preparation import presence_rule_conflicts
from wingtally.operators.validation import (
    QUARANTINED,
    check_feature_list,
    check_file_headers,
    screen_lines,
)
from wingtally.plans import sql_terms as sql
from wingtally.plans.inputs import (
    union_line_table_reports,
    read_feature_list,
    read_line_table,
)
from wingtally.sources.lines import find_header
from wingtally.sources.tables import LINE_TABLES, WIDE_TABLES, read_table
from wingtally.storage import new_scratch_path


def ingest_checklist_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labeled files into a typed table, quarantine invalid lines and return each line's status."""
    store = ChecklistStore(spark, new_scratch_path(spark, "ingest"))
    store.load(
        read_line_table(spark, data_dir, "labeled_lines"),
        read_feature_list(spark, data_dir),
    )
    return store.statuses()


INGEST_CHECKLIST_FILES_SQL = f"""
WITH {sql.line_table_ctes("labeled_lines")}, {sql.FEATURE_CELLS_CTES},
with_label AS (
    SELECT line_id FROM cells JOIN positions USING (col_pos)
    WHERE name = 'agelaius_phoeniceus' AND {sql.bird_count_sql("cell")} IS NOT NULL)
SELECT line_id, file_name, len(parts)::INT AS n_cells,
       CASE WHEN is_header THEN 'header'
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN NOT EXISTS (FROM header) THEN 'no_header'
            WHEN len(parts) < (SELECT len(parts) FROM header) THEN 'too_short'
            WHEN len(parts) > (SELECT len(parts) FROM header) THEN 'too_long'
            WHEN line_id NOT IN (FROM with_label) THEN 'bad_label'
            WHEN line_id IN (SELECT line_id FROM feature_cells WHERE is_bad) THEN 'bad_feature'
            ELSE 'ok' END AS status
FROM lines
"""


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each input file starts with its table's header and count lines with the expected column count."""
    return union_line_table_reports(spark, data_dir, LINE_TABLES, check_file_headers)


FILE_HEADER_CHECK_SQL = sql.union_line_tables_sql(
    """
    SELECT file_name,
           arg_min(CASE WHEN line_text = (SELECT line_text FROM header) THEN 'same'
                        WHEN is_header THEN 'different' ELSE 'absent' END, line_id) AS header_status,
           arg_min(len(parts), line_id)::INT AS first_line_cells,
           count(*) AS n_lines,
           count(*) FILTER (is_header) AS n_header_lines,
           count(*) FILTER (is_record) AS n_records,
           count(*) FILTER (NOT is_header AND NOT is_record) AS n_rejected
    FROM (SELECT *, line_id IN (SELECT line_id FROM records) AS is_record FROM lines) GROUP BY file_name
    """,
    *LINE_TABLES,
)


def feature_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each entry in the feature names file and its column position in both wide files."""
    headers = {
        f"{dataset}_pos": find_header(read_table(spark, data_dir, f"{dataset}_lines"))
        for dataset in ("labeled", "unlabeled")
    }
    return check_feature_list(
        read_table(spark, data_dir, "feature_names"),
        headers,
        read_feature_list(spark, data_dir),
    )


FEATURE_LIST_CHECK_SQL = f"""
WITH {sql.FEATURES_CTES},
labeled AS (WITH {sql.line_table_ctes("labeled_lines")} SELECT name, col_pos AS labeled_pos FROM positions),
unlabeled AS (WITH {sql.line_table_ctes("unlabeled_lines")} SELECT name, col_pos AS unlabeled_pos FROM positions),
listed AS (
    SELECT line_id, trim(split_part(line_text, ':', 1), ' ') AS listed_name, {sql.lower("listed_name")} AS name,
           nullif(regexp_replace(trim(split_part(line_text, ':', 2), ' '), '[.]$', ''), '') AS kind
    FROM feature_names WHERE trim(line_text, ' ') <> '')
SELECT line_id, listed_name, kind,
       CASE WHEN line_id > min(line_id) OVER (PARTITION BY name) THEN 'repeat'
            WHEN name = 'agelaius_phoeniceus' THEN 'label'
            WHEN cov_no IS NOT NULL THEN 'feature' ELSE 'unknown' END AS status,
       CASE WHEN status = 'feature' THEN features.feature_pos END AS feature_pos, labeled_pos, unlabeled_pos
FROM listed LEFT JOIN features USING (name) LEFT JOIN labeled USING (name) LEFT JOIN unlabeled USING (name)
"""


def cast_features_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature cells in the wide files that would cause ``cast_features(strict=True)`` to fail."""
    features = read_feature_list(spark, data_dir)
    return union_line_table_reports(
        spark,
        data_dir,
        WIDE_TABLES,
        lambda table: junk_feature_cells(table.records(), features),
    )


CAST_FEATURES_REJECTS_SQL = sql.union_line_tables_sql(
    f""", {sql.FEATURE_CELLS_CTES}
    SELECT line_id, name AS feature_name, parts[1] AS sampling_event_id, raw AS cell_text
    FROM feature_cells JOIN records USING (line_id) WHERE is_bad
    """,
    *WIDE_TABLES,
)


def unscorable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlabeled lines that cannot be scored, with the rejection reason, so they can be re-requested."""
    table = read_line_table(spark, data_dir, "unlabeled_lines")
    features = read_feature_list(spark, data_dir)
    rejected_df = screen_lines(table, features, labeled=False).where(
        col("outcome") == QUARANTINED
    )
    return rejected_df.select(
        "line_id", "file_name", col("status").alias("reason"), "line_text"
    )


UNSCORABLE_LINES_SQL = f"""
WITH {sql.line_table_ctes("unlabeled_lines")}, {sql.FEATURE_CELLS_CTES}
SELECT line_id, file_name,
       CASE WHEN NOT EXISTS (FROM header) THEN 'no_header'
            WHEN len(parts) < (SELECT len(parts) FROM header) THEN 'too_short'
            WHEN len(parts) > (SELECT len(parts) FROM header) THEN 'too_long'
            ELSE 'bad_feature' END AS reason, line_text
FROM lines
WHERE NOT is_header AND trim(line_text, ' ') <> ''
  AND line_id NOT IN (SELECT line_id FROM records EXCEPT SELECT line_id FROM feature_cells WHERE is_bad)
"""


def presence_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labeled cells mishandled by a naive string replacement of ",X", to audit files cleaned that way."""
    return presence_rule_conflicts(
        read_line_table(spark, data_dir, "labeled_lines").records()
    )


PRESENCE_RULE_DIFFERENCES_SQL = f"""
WITH {sql.line_table_ctes("labeled_lines")}
SELECT line_id, col_pos, col_name, raw AS cell_text, CASE WHEN cell = 'X' THEN '1' ELSE raw END AS by_cell,
       CASE WHEN col_pos > 0 THEN regexp_replace(raw, '^ ?X', '1') ELSE raw END AS by_prefix
FROM cells JOIN positions USING (col_pos) WHERE by_cell <> by_prefix
"""


def event_id_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert event IDs to 64-bit integers and back, flagging those that round-trip losslessly."""
    event_id = col("sampling_event_id")
    return (
        read_table(spark, data_dir, "new_checklists")
        .select("row_id", event_id, parse_event_id(event_id).alias("event_no"))
        .withColumn("rebuilt_id", format_event_id(col("event_no")))
        .withColumn("lossless", coalesce(col("rebuilt_id") == event_id, lit(False)))
    )


EVENT_ID_ROUNDTRIP_SQL = """
SELECT row_id, sampling_event_id,
       TRY_CAST(regexp_extract(sampling_event_id, '(?s)^.([0-9]+)$', 1) AS BIGINT) AS event_no,
       'S' || event_no AS rebuilt_id, coalesce(rebuilt_id = sampling_event_id, false) AS lossless
FROM new_checklists
"""
