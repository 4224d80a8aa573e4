"""Queries for samples, splits and folds that are reproducible on any cluster."""

from pyspark.sql import DataFrame, SparkSession

from wingtally.functions.draws import event_key
from wingtally.jobs.exports import write_split
from wingtally.layout import TARGET_COLUMN
from wingtally.operators.features import labeled
from wingtally.operators.sampling import (
    LARGE_FRACTION,
    in_sample,
    nested_samples,
    with_fold,
)
from wingtally.sources.tables import read_table
from wingtally.storage import new_scratch_path


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 20% row-level sample of the checklists."""
    sample = read_table(spark, data_dir, "checklists").where(
        in_sample("row_id", LARGE_FRACTION)
    )
    return sample.select("row_id", "sampling_event_id", "loc_id", TARGET_COLUMN)


def sample_by_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nested 20% and 0.5% event samples, reproducible in any tool that supports MD5."""
    events = read_table(spark, data_dir, "checklists").select(
        "row_id", "sampling_event_id"
    )
    return nested_samples(events, "sampling_event_id")


SAMPLE_BY_EVENT_ID_SQL = """
SELECT row_id, sampling_event_id, draw < 0.005 AS in_small_sample
FROM (SELECT *, ('0x' || left(md5(sampling_event_id), 8))::BIGINT / 4294967296 AS draw FROM checklists)
WHERE draw < 0.2
"""


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the checklists to train and test directories, split 70/30 by event, and return each row's split."""
    split_df = write_split(
        read_table(spark, data_dir, "checklists"), new_scratch_path(spark, "split")
    )
    return split_df.select("row_id", "sampling_event_id", "side")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labeled checklist to a cross-validation fold. All versions of an event share the same fold."""
    folds_df = with_fold(
        labeled(read_table(spark, data_dir, "checklists")), event_key()
    )
    return folds_df.select("row_id", "label", "fold")
