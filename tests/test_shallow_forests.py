"""Test shallow forests on large synthetic inputs."""

from wingtally.models import growing, presets
from wingtally.models.classifier import fit
from wingtally.models.forest_folder import ForestFolder
from wingtally.models.split_arrays import Splitter


def test_shallow_forest_on_large_input_trains_from_histograms_only(spark, monkeypatch):
    features_expr = "array(double(id % 7), double(id % 11)) AS features"
    df = spark.range(100_001).selectExpr(
        "id", "int(id % 7 > 2 AND id % 11 > 4) AS label", features_expr
    )
    monkeypatch.delattr(growing, "_lower_splits")
    forest = fit(presets.forest(), df, ["latitude", "longitude"], "id")
    assert isinstance(forest.final_stage, ForestFolder)
    assert forest.predict(df).where("probability = label").count() == 100_001
    assert forest.final_stage.featureImportances.numNonzeros() == 2


def test_each_row_is_bagged_once_per_tree_regardless_of_depth(spark, monkeypatch):
    bagged_row_count = spark.sparkContext.accumulator(0)

    class CountingSplitter(Splitter):
        def bag(self, tree, bins, counts):
            bagged_row_count.add(len(bins))
            return super().bag(tree, bins, counts)

    monkeypatch.setattr(growing, "Splitter", CountingSplitter)
    monkeypatch.setattr(growing, "_BLOCK_ROWS", 7, raising=False)
    features_expr = "array(double(id % 7), double(id % 11)) AS features"
    df = spark.range(77_000).selectExpr(
        "id", "int(id % 7 > 2 AND id % 11 > 4) AS label", features_expr
    )
    forest = growing.fit_forest(presets.forest(trees=3), df, "id", 77_000)
    assert forest.totalNumNodes == 3 * 5
    assert bagged_row_count.value == 3 * 77
