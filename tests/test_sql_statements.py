"""Test that every query with a reference SQL statement matches its rows, column names and types exactly."""

import re
from pathlib import Path

import pytest

from tests.datasets import DATASET_BUILDERS
from tests.support import assert_matches_sql
from wingtally.plans.catalog import QUERIES, SQL_STATEMENTS

_DATASETS = {
    name: DATASET_BUILDERS[name]()
    for name in ("awkward", "narrow", "featureless", "empty")
}
_TABLE_CONTENTS = {
    name: {table: repr(rows) for table, rows in tables.items()}
    for name, tables in _DATASETS.items()
}


def get_distinct_datasets(statement: str) -> list[str]:
    """Return the generated datasets' names, deduplicated by the contents of the tables the statement reads."""
    tokens = set(re.findall(r"\w+", statement))
    names_by_contents = {}
    for name, contents in _TABLE_CONTENTS.items():
        names_by_contents.setdefault(
            tuple(rows for table, rows in contents.items() if table in tokens), name
        )
    return list(names_by_contents.values())


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        (name, tables)
        for name, statement in SQL_STATEMENTS.items()
        for tables in ("sf0.01", *get_distinct_datasets(statement))
    ],
)
def test_query_matches_reference_sql(spark, data_dir, name, tables):
    folder = data_dir(tables)
    assert_matches_sql(QUERIES[name](spark, folder), folder, SQL_STATEMENTS[name])


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in docs_text] == []
