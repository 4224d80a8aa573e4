"""Helpers that select, rename and cast the columns of a typed DataFrame, each in a single projection."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    trim,
    when,
)
from pyspark.sql.types import DataType

from wingtally.dataflow import create_small_df
from wingtally.functions.cells import is_missing, to_number
from wingtally.functions.values import quoted


def select_columns(
    df: DataFrame,
    names: Sequence[str],
    *,
    exclude: Sequence[str] = (),
    also: Sequence[str] = (),
) -> DataFrame:
    """Select ``names`` in order, followed by ``also`` (e.g. ids), omitting ``exclude`` (e.g. the label)."""
    excluded_names = {name.lower() for name in exclude}
    return df.select(
        *[
            quoted(name)
            for name in [*names, *also]
            if name.lower() not in excluded_names
        ]
    )


def select_or_null(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns, filling any missing column with null doubles."""
    existing_names = {name.lower() for name in df.columns}
    exprs = {
        name: quoted(name) if name.lower() in existing_names else "double(NULL)"
        for name in names
    }
    return df.selectExpr(*[f"{expr} AS {quoted(name)}" for name, expr in exprs.items()])


def select_by_position(df: DataFrame, spans: Sequence[slice]) -> DataFrame:
    """Select columns by position range. Ranges may extend past the last column."""
    return df.select(*[quoted(name) for span in spans for name in df.columns[span]])


def drop_by_type(df: DataFrame, *data_types: type[DataType]) -> DataFrame:
    """Drop every column of the given types, such as ``StringType``."""
    return df.drop(
        *[field.name for field in df.schema if isinstance(field.dataType, data_types)]
    )


def rename_columns(
    df: DataFrame, names: Mapping[str, str] | Sequence[str]
) -> DataFrame:
    """Rename columns using a mapping, whose keys must all exist, or rename all columns by position."""
    if not isinstance(names, Mapping):
        return df.toDF(*names)
    existing_names = {name.lower() for name in df.columns}
    if unknown := [name for name in names if name.lower() not in existing_names]:
        raise KeyError(f"no such columns: {unknown}")
    return df.withColumnsRenamed(dict(names))


def map_columns(
    df: DataFrame, names: Sequence[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Replace each listed column with the result of applying ``transform`` to it."""
    return df.withColumns({name: transform(col(quoted(name))) for name in names})


def cast_to_double(
    df: DataFrame, names: Sequence[str], *, strict: bool = True
) -> DataFrame:
    """Cast the listed columns to double. Missing-value markers become null.

    Any other non-numeric string fails the job with an error naming the column and value, or becomes
    null if ``strict`` is false.
    """
    string_columns = {
        name.lower() for name, col_type in df.dtypes if col_type == "string"
    }

    def cast_column(name: str) -> Column:
        column = col(quoted(name))
        if name.lower() not in string_columns:
            return column.cast("double")
        trimmed = trim(column)
        error = raise_error(
            format_string("column %s: '%s' is not a number", lit(name), column)
        )
        return (
            coalesce(to_number(trimmed), when(~is_missing(trimmed), error))
            if strict
            else to_number(trimmed)
        )

    return df.withColumns({name: cast_column(name) for name in names})


def array_to_columns(df: DataFrame, array_col: str, names: Sequence[str]) -> DataFrame:
    """Replace an array column with one column per element."""
    other_cols = [quoted(name) for name in df.columns if name != array_col]
    return df.selectExpr(
        *other_cols,
        *[
            f"{quoted(array_col)}[{i}] AS {quoted(name)}"
            for i, name in enumerate(names)
        ],
    )


def schema_to_dataframe(df: DataFrame) -> DataFrame:
    """Return the schema as a DataFrame with one row per column."""
    fields = [
        (position, name, col_type)
        for position, (name, col_type) in enumerate(df.dtypes)
    ]
    return create_small_df(
        df.sparkSession, fields, "col_pos int, col_name string, col_type string"
    )


def preview(df: DataFrame, sort_key: str, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows ordered by ``sort_key``. Unlike ``show``, this is deterministic."""
    return df.orderBy(sort_key).limit(n_rows)
