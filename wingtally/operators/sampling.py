"""Deterministic samples, splits and folds, computed per row from a key without a shuffle.

Rows with the same key get the same assignment, so the key sets the unit that must not leak across
splits: a row, an event or a whole site.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, when

from wingtally.functions.draws import DEFAULT_SEED, md5_uniform_draw, uniform_draw

TRIAL_FRACTION = 0.005
LARGE_FRACTION = 0.2
TRAIN_FRACTION = 0.7
NUM_FOLDS = 4

TRAIN, TEST = "train", "test"


def in_sample(key: Column | str, fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Return a predicate that is true with probability ``fraction``. Samples with the same seed are nested."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a sample fraction lies between 0 and 1, not at {fraction}")
    return uniform_draw(key, "sample", seed) < fraction


def nested_samples(
    df: DataFrame,
    key: str,
    large_fraction: float = LARGE_FRACTION,
    small_fraction: float = TRIAL_FRACTION,
) -> DataFrame:
    """Draw the large sample by the MD5 hash of a string key and add ``in_small_sample``. Null keys are excluded."""
    draw = md5_uniform_draw(col(key))
    return df.where(draw < large_fraction).withColumn(
        "in_small_sample", draw < small_fraction
    )


def with_train_test_split(
    df: DataFrame,
    key: Column | str,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``side`` column that assigns each row to the train or test split."""
    is_train = uniform_draw(key, "split", seed) < train_fraction
    return df.withColumn("side", when(is_train, TRAIN).otherwise(TEST))


def with_fold(
    df: DataFrame, key: Column | str, n_folds: int = NUM_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based cross-validation ``fold`` column."""
    return df.withColumn(
        "fold", floor(uniform_draw(key, "fold", seed) * n_folds).cast("int")
    )


def filter_by_split(df: DataFrame, split: str) -> DataFrame:
    return df.where(col("side") == split)
