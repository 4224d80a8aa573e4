"""Shared DuckDB SQL fragments for headers, records, numeric parsing, features, labels and forest scoring.

These definitions favor readability over performance and share no logic with the Spark implementation.
"""

import string

from wingtally.layout import COVARIATE_TYPES, COVARIATES

COVARIATE_VALUES = "[" + ", ".join(f"{name}::DOUBLE" for name in COVARIATES) + "]"

COVARIATES_CTE = (
    "covariates(cov_no, col_name, col_type) AS (VALUES "
    + ", ".join(
        f"({index}, '{name}', '{dtype}')"
        for index, (name, dtype) in enumerate(COVARIATE_TYPES.items(), 1)
    )
    + ")"
)

# Detect NaN by its string form: after a null filter on Parquet, DuckDB 2.0 constant-folds isnan to false.
LABEL = "CASE WHEN agelaius_phoeniceus::TEXT LIKE '%nan' THEN 0 ELSE (agelaius_phoeniceus >= 1)::INT END"

NORMALIZED_CELL = (
    "CASE WHEN cell = 'X' THEN '1' WHEN cell NOT IN ('', '?') THEN cell END"
)

PAIRS_CTE = "pairs AS (SELECT * FROM prediction_log WHERE isfinite(label) AND isfinite(prediction))"


def lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_number_sql(cell: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN {finite_or_null(f'TRY_CAST({cell} AS DOUBLE)')} END"


def bird_count_sql(cell: str) -> str:
    return (
        f"CASE {cell} WHEN 'X' THEN 1 WHEN '?' THEN 0 ELSE {parse_number_sql(cell)} END"
    )


def inferred_type_sql(cell: str) -> str:
    """Build an aggregate expression that infers a column's type from its cells. Missing cells must be null."""

    def all_match(condition: str) -> str:
        return f"count({cell}) = count(*) FILTER ({condition})"

    is_integer = f"regexp_full_match({cell}, '[+-]?[0-9]+')"
    return f"""CASE WHEN count({cell}) = 0 THEN 'string'
        WHEN {all_match(f"{is_integer} AND TRY_CAST({cell} AS INT) IS NOT NULL")} THEN 'int'
        WHEN {all_match(f"{is_integer} AND TRY_CAST({cell} AS BIGINT) IS NOT NULL")} THEN 'bigint'
        WHEN {all_match(f"{parse_number_sql(cell)} IS NOT NULL")} THEN 'double' ELSE 'string' END"""


def fill_value_sql(mean: str) -> str:
    return f"""CASE col_type WHEN 'double' THEN coalesce({mean}, 0)
        WHEN 'int' THEN coalesce({mean} >= 0.5, false)::INT END"""


def utc_period_sql(timestamp: str, unit: str) -> str:
    return f"date_trunc('{unit}', make_timestamp(epoch_us({timestamp})))::DATE"


def line_table_ctes(table: str) -> str:
    """Build the ``header``, ``positions``, ``records`` and ``cells`` (one row per record and position) CTEs."""
    return f"""
    lines AS (
        SELECT line_id, file_name, line_text, string_split(line_text, ',') AS parts,
               starts_with(line_text, 'SAMPLING_EVENT_ID,') AS is_header
        FROM {table}),
    header AS (SELECT * FROM lines WHERE is_header ORDER BY line_id LIMIT 1),
    positions AS (
        SELECT col_pos::INT AS col_pos, col_name,
               CASE WHEN col_pos = min(col_pos) OVER (PARTITION BY {lower("col_name")})
                    THEN {lower("col_name")} END AS name
        FROM (SELECT generate_subscripts(parts, 1) - 1 AS col_pos, unnest(parts) AS col_name FROM header)),
    records AS (SELECT * FROM lines WHERE NOT is_header AND len(parts) = (SELECT len(parts) FROM header)),
    cells AS (
        SELECT *, trim(raw, ' ') AS cell
        FROM (SELECT line_id, (generate_subscripts(parts, 1) - 1)::INT AS col_pos, unnest(parts) AS raw
              FROM records))"""


def union_line_tables_sql(query: str, *tables: str) -> str:
    """Build a UNION ALL of ``query`` over each line table, tagging rows with ``source_table``."""
    return " UNION ALL ".join(
        f"SELECT '{table}' AS source_table, * FROM (WITH {line_table_ctes(table)} {query})"
        for table in tables
    )


FEATURES_CTES = f"""{COVARIATES_CTE},
    features AS (
        SELECT col_name AS name, cov_no, (row_number() OVER (ORDER BY min(line_id)) - 1)::INT AS feature_pos
        FROM feature_names JOIN covariates ON col_name = {lower("trim(split_part(line_text, ':', 1), ' ')")}
        GROUP BY col_name, cov_no)"""

FEATURE_VECTOR = f"""list_transform(
    list_select({COVARIATE_VALUES}, (SELECT coalesce(list(cov_no ORDER BY feature_pos), []) FROM features)),
    lambda v: coalesce({finite_or_null("v")}, 0))"""

# One row per record and feature. Features missing from the header get a null cell.
FEATURE_CELLS_CTES = f"""{FEATURES_CTES},
    feature_places AS (
        SELECT list({{'name': name, 'feature_pos': feature_pos, 'col_pos': col_pos}}) AS places
        FROM features LEFT JOIN positions USING (name)),
    feature_cells AS (
        SELECT line_id, place.name, place.feature_pos, raw, {parse_number_sql("cell")} AS value,
               coalesce(cell, '') IN ('', '?') AS is_missing, value IS NULL AND NOT is_missing AS is_bad
        FROM (SELECT line_id, unnest((SELECT places FROM feature_places)) AS place FROM records) r
        LEFT JOIN (SELECT line_id AS cell_line, * EXCLUDE (line_id) FROM cells)
               ON cell_line = line_id AND col_pos = place.col_pos)"""


def covariate_values_cte(table: str) -> str:
    """Build the ``observed`` CTE: one row per checklist and covariate, with null for missing values."""
    return f"""{COVARIATES_CTE},
    observed AS (
        SELECT row_id, received_at, cov_no, {finite_or_null("v")} AS value
        FROM (SELECT row_id, received_at, generate_subscripts(vs, 1) AS cov_no, unnest(vs) AS v
              FROM (SELECT row_id, received_at, {COVARIATE_VALUES} AS vs FROM {table})))"""


# Defines ``forest_scores(id, probability)`` from ``inputs(id, name, value)`` and ``subjects(id)``.
FOREST_SCORES_CTES = f"""
    nodes AS (
        SELECT tree_no, node_no::BIGINT AS node_no, col_name AS name, threshold, seen_share
        FROM forest_nodes LEFT JOIN covariates ON col_name = {lower("feature_name")}
        WHERE isfinite(seen_share)
        QUALIFY row_number() OVER (PARTITION BY tree_no, node_no ORDER BY node_id) = 1),
    walk AS (
        SELECT id, unnest((SELECT list(tree_no) FROM nodes WHERE node_no = 1)) AS tree_no, 1::BIGINT AS node_no
        FROM subjects
        UNION ALL
        SELECT w.id, w.tree_no, 2 * w.node_no + (coalesce(i.value, 0) > n.threshold)::INT
        FROM walk w JOIN nodes n USING (tree_no, node_no) LEFT JOIN inputs i ON i.id = w.id AND i.name = n.name
        WHERE n.name IS NOT NULL AND isfinite(n.threshold)),
    forest_scores AS (
        SELECT id, avg(share) AS probability
        FROM (SELECT id, arg_max(seen_share, node_no) AS share
              FROM walk JOIN nodes USING (tree_no, node_no) GROUP BY id, tree_no)
        GROUP BY id)"""


def checklist_scores_ctes(table: str) -> str:
    """Build the ``forest_scores`` CTE for a typed checklist table, using ``row_id`` as the ID."""
    return f"""{covariate_values_cte(table)},
    subjects AS (SELECT row_id AS id FROM {table}),
    inputs AS (SELECT row_id AS id, col_name AS name, value FROM observed JOIN covariates USING (cov_no)),
    {FOREST_SCORES_CTES}"""


def prepared_text_sql(first_position: int) -> str:
    """Build SQL that cleans a header or record, replacing markers and dropping duplicate ID cells and the last cell."""
    selected_cells = f"""list_filter(parts, lambda c, i:
        i > {first_position} AND i - 1 NOT IN (953, 954, 1016, 1017) AND i < len(parts))"""
    cleaned_cell = "CASE WHEN is_header THEN c WHEN trim(c, ' ') = 'X' THEN '1' ELSE replace(c, '?', '0') END"
    return f"coalesce(array_to_string(list_transform({selected_cells}, lambda c: {cleaned_cell}), ','), '')"
