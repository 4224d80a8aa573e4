"""Helpers shared by the tests."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from wingtally.dataflow import create_small_df
from wingtally.session import build_session
from wingtally.sources.lines import LineTable
from wingtally.sources.tables import SCHEMAS, table_path

_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR": "string",
}

# Simulate large inputs on small tables: many input splits and shuffle partitions, no automatic broadcast joins.
LARGE_INPUT_CONF = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def start_session(base_dir: Path) -> SparkSession:
    """Start a local session in a time zone far from UTC to expose any dependence on the session time zone."""
    spark = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return spark


def sql(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection.sql(statement)


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    expected = sql(data_dir, statement)
    assert result_df.dtypes == [
        (name, _DUCKDB_TO_SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(collect_rows(result_df), expected.fetchall())


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def read_raw_records(
    data_dir: str, name: str
) -> tuple[list[str], dict[int, list[str]]]:
    """Parse a line table in pure Python, returning its header and each record's fields keyed by ``line_id``."""
    lines = sorted(
        (row["line_id"], row["line_text"].split(","))
        for row in read_table_rows(data_dir, name)
    )
    header = next(
        (fields for _, fields in lines if fields[0] == "SAMPLING_EVENT_ID"), []
    )
    return header, {
        line_id: fields
        for line_id, fields in lines
        if len(fields) == len(header) and fields[0] != header[0]
    }


def parse_number(field: str) -> float | None:
    """Parse a field as a float in pure Python, returning None unless it is a finite number."""
    is_numeric = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", field
    )
    return float(field) if is_numeric and math.isfinite(float(field)) else None


def is_finite_value(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def labels_by_row(data_dir: str) -> dict[int, int]:
    counts = {
        row["row_id"]: row["agelaius_phoeniceus"]
        for row in read_table_rows(data_dir, "checklists")
    }
    return {
        row_id: int(count >= 1) for row_id, count in counts.items() if count is not None
    }


@contextmanager
def settings(spark: SparkSession, changes: dict[str, object]) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class SimulatedInterruption(Exception):
    """Raised to simulate a job being killed."""


def interrupt(*_args, **_kwargs):
    raise SimulatedInterruption


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    assert [pair for pair in zip(actual, expected) if not _approx_equal(*pair)][
        :3
    ] == []


def make_line_table(spark: SparkSession, *lines: str) -> LineTable:
    rows = [(line_id, "delivery.csv", text) for line_id, text in enumerate(lines, 1)]
    return LineTable.of(
        create_small_df(
            spark, rows, "line_id bigint, file_name string, line_text string"
        )
    )


def list_data_files(directory: Path | str) -> list[Path]:
    return sorted(Path(str(directory).removeprefix("file:")).rglob("part-*"))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts its rows as they are computed."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def assert_binomial(count: int, trials: int, probability: float) -> None:
    """Assert that ``count`` is within five standard deviations, plus one, of the binomial mean."""
    assert (
        abs(count - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 1
    )


def accuracy(rows: Sequence) -> float:
    return sum(row.label == row.prediction for row in rows) / len(rows)


def accuracy_over_baseline(rows: Sequence) -> float:
    """Return the accuracy gain over the majority-class baseline."""
    return accuracy(rows) - max(Counter(row.label for row in rows).values()) / len(rows)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (2, [_sort_key(element) for element in value])
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.7g}"))
    return (0, 0) if value is None else (2, value)


def _approx_equal(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_approx_equal, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
