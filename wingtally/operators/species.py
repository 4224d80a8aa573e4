"""Operators for the wide file's species columns, any of which can be used as a label."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, try_divide

from wingtally.functions.labels import parse_count
from wingtally.functions.lines import first_cell, keep_cells
from wingtally.layout import PRESENCE_MARKER, SPECIES_SLICE
from wingtally.operators.profiling import profile_columns
from wingtally.operators.sparse_cells import explode_nonzero_cells
from wingtally.sources.lines import Records


def extract_sightings(records: Records) -> DataFrame:
    """Return one row per record and observed species. Presence-only sightings get a count of 1."""
    line, cell = col("line_text"), col("cell")
    id_cols = {
        "sampling_event_id": first_cell(line),
        "loc_id": keep_cells(line, records.header.width, [1]),
    }
    species_records = _select_species_columns(
        Records(records.rows.withColumns(id_cols), records.header)
    )
    return (
        explode_nonzero_cells(species_records, ["line_id", *id_cols])
        .select(
            "line_id",
            (col("col_pos") + SPECIES_SLICE.start).alias("col_pos"),
            species_records.header.name_at(col("col_pos")).alias("species"),
            *id_cols,
            parse_count(cell).alias("bird_count"),
            (cell == PRESENCE_MARKER).alias("presence_only"),
        )
        .where(col("bird_count") >= 1)
    )


def compute_prevalence(records: Records) -> DataFrame:
    """Compute the class balance of each species, ranked by number of sightings and then by column position."""
    n_seen = col("n_presence") + col("n_at_least_one")
    n_labeled = col("n_presence") + col("n_question") + col("n_number")
    prevalence_df = profile_columns(_select_species_columns(records)).select(
        (col("col_pos") + SPECIES_SLICE.start).alias("col_pos"),
        col("col_name").alias("species"),
        n_seen.alias("n_seen"),
        (n_labeled - n_seen).alias("n_not_seen"),
        (col("n_records") - n_labeled).alias("n_unlabeled"),
        try_divide(n_seen, n_labeled).alias("seen_share"),
    )
    # The unpartitioned window is safe: it holds only one row per species column.
    return prevalence_df.withColumn(
        "seen_rank", row_number().over(Window.orderBy(desc("n_seen"), "col_pos"))
    )


def _select_species_columns(records: Records) -> Records:
    return records.keep(range(records.header.width)[SPECIES_SLICE])
