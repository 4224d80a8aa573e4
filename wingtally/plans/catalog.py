"""Registry of queries and their reference SQL statements, keyed by query name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wingtally.plans import (
    cleaning,
    evaluation,
    features,
    imputation,
    profiling,
    sampling,
    scoring,
    streams,
    training,
    upserts,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    validation,
    cleaning,
    profiling,
    imputation,
    sampling,
    features,
    training,
    scoring,
    evaluation,
    upserts,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

SQL_STATEMENTS: dict[str, str] = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
