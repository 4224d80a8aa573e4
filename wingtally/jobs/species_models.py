"""Train a presence model for each of the most frequently observed species."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, transform, trim

from wingtally.dataflow import map_concurrently, create_small_df, materialize, union_all
from wingtally.functions.labels import label_of_cell
from wingtally.functions.lines import extract_cells
from wingtally.functions.values import fill_missing
from wingtally.models import presets
from wingtally.models.classifier import fit, predict
from wingtally.operators.parsing import readable_records
from wingtally.operators.sampling import TRAIN, filter_by_split, with_train_test_split
from wingtally.operators.species import compute_prevalence
from wingtally.sources.lines import Source, open_line_table
from wingtally.sources.names import Names, read_features
from wingtally.storage import require_paths_absent

_SCHEMA = "col_pos int, line_id bigint, species string, side string, label int, prediction int"


def species_forests_job(
    spark: SparkSession,
    source: Source,
    names: Names,
    models_dir: str,
    n_species: int = 5,
) -> DataFrame:
    """Fit a small forest per species on a shared train/test split and save it to ``models_dir/column-<position>``.

    The wide file is scanned twice: once to rank the species and once to extract a narrow table with all
    their labels. The forests are then trained concurrently, each distributed across the cluster.
    """
    require_paths_absent(spark, models_dir)
    features = read_features(spark, names)
    records = readable_records(open_line_table(spark, source).records(), features)
    top_species = compute_prevalence(records).orderBy("seen_rank").take(n_species)
    if not top_species:
        return create_small_df(spark, [], _SCHEMA)
    cells = extract_cells(
        col("line_text"),
        records.header.width,
        [species.col_pos for species in top_species],
    )
    labeled_df = records.rows.select(
        "line_id",
        fill_missing(col("readings")).alias("features"),
        transform(cells, lambda cell: label_of_cell(trim(cell))).alias("labels"),
    )
    split_df = with_train_test_split(materialize(labeled_df), "line_id")

    def train_and_predict(species: Row) -> DataFrame:
        species_df = split_df.withColumn(
            "label", col("labels")[species.seen_rank - 1]
        ).dropna(subset=["label"])
        forest = fit(
            presets.quick_forest(),
            filter_by_split(species_df, TRAIN),
            features,
            "line_id",
        )
        if forest:
            forest.save(spark, f"{models_dir}/column-{species.col_pos}")
        return predict(forest, species_df).select(
            lit(species.col_pos).alias("col_pos"),
            "line_id",
            lit(species.species).alias("species"),
            "side",
            "label",
            "prediction",
        )

    return union_all(map_concurrently(spark, train_and_predict, top_species))
