"""Deduplicate versioned rows and split tables into incremental batches."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, unix_date

from wingtally.functions.dates import day_start, period_start


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls sort first), with ``summed`` columns totaled per key.

    Uses an aggregate rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *summed)]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("latest")
    aggregated_df = df.groupBy(*keys).agg(
        latest, *[F.sum(name).alias(name) for name in summed]
    )
    return aggregated_df.select(*keys, "latest.*", *summed)


def split_by_period(df: DataFrame, timestamp_col: str, unit: str) -> list[DataFrame]:
    """Return one DataFrame per UTC week, quarter or year present in the data, oldest first.

    Each uses a simple time range filter, which allows data skipping with Parquet statistics.
    """
    start_days = (
        df.select(unix_date(period_start(col(timestamp_col), unit)))
        .distinct()
        .dropna()
        .collect()
    )
    boundaries = [day_start(day) for (day,) in sorted(start_days)]

    def in_range(start: Column, end: Column | None) -> Column:
        return (col(timestamp_col) >= start) & (
            lit(True) if end is None else col(timestamp_col) < end
        )

    return [
        df.where(in_range(start, end)) for start, end in pairwise([*boundaries, None])
    ]
