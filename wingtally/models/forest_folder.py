"""Random forests in Spark ML's persistence format, which can be copied and queried without loading their trees."""

from __future__ import annotations

import json

from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.linalg import Vector
from pyspark.ml.util import DefaultParamsReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from wingtally.dataflow import create_small_df
from wingtally.storage import file_sizes, new_scratch_path

# Each loaded node allocates about six objects, both on the driver and in every task that applies the forest.
MAX_NODES_TO_LOAD = 100_000

_PACKAGE = "org.apache.spark.ml.classification"
_NODE_DATA_EXPR = """named_struct(
    'id', int(id), 'prediction', double(second > first), 'impurity', 2 * first * second / pow(first + second, 2),
    'impurityStats', array(first, second), 'rawCount', bigint(first + second), 'gain', gain,
    'leftChild', int(`left`), 'rightChild', int(IF(`left` < 0, -1, `left` + 1)),
    'split', named_struct(
        'featureIndex', feature, 'leftCategoriesOrThreshold', IF(`left` < 0, array(), array(threshold)),
        'numCategories', -1)) AS nodeData"""


class ForestFolder(Model, MLWritable):
    """A saved random forest, loaded on demand by ``transform``, ``trees`` and ``featureImportances``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__()
        self._spark, self.path = spark, path
        self._metadata = DefaultParamsReader.loadMetadata(path, spark)
        self.uid, self.numFeatures, self.numClasses = map(
            self._metadata.get, ("uid", "numFeatures", "numClasses")
        )

    @classmethod
    def of_nodes(
        cls, estimator: RandomForestClassifier, nodes_df: DataFrame, n_features: int
    ) -> ForestFolder:
        """Create a binary forest model by saving the output of ``build_tree_nodes`` to a scratch directory."""
        spark = nodes_df.sparkSession
        path = new_scratch_path(nodes_df.sparkSession, "forest")
        params = {
            param.name: value for param, value in estimator.extractParamMap().items()
        }
        base_meta = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": estimator.uid,
            "defaultParamMap": {},
        }
        sizes = {
            "numFeatures": n_features,
            "numClasses": 2,
            "numTrees": estimator.getNumTrees(),
        }
        forest_meta = (
            {"class": f"{_PACKAGE}.RandomForestClassificationModel", "paramMap": params}
            | base_meta
            | sizes
        )
        tree_meta = json.dumps(
            {"class": f"{_PACKAGE}.DecisionTreeClassificationModel", "paramMap": {}}
            | base_meta
        )
        tree_rows = [
            (tree_id, tree_meta, 1.0) for tree_id in range(estimator.getNumTrees())
        ]
        nodes_df.selectExpr("int(tree_no) AS treeID", _NODE_DATA_EXPR).write.parquet(
            f"{path}/data"
        )
        trees_df = create_small_df(
            spark, tree_rows, "treeID int, metadata string, weights double"
        )
        trees_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
        create_small_df(spark, [(json.dumps(forest_meta),)], "value string").coalesce(
            1
        ).write.text(f"{path}/metadata")
        return cls(spark, path)

    @property
    def totalNumNodes(self) -> int:
        return self._spark.read.parquet(f"{self.path}/data").count()

    @property
    def trees(self) -> list:
        return self.loaded().trees

    @property
    def featureImportances(self) -> Vector:
        return self.loaded().featureImportances

    def getFeaturesCol(self) -> str:
        return self._metadata["paramMap"].get("featuresCol", "features")

    def getLabelCol(self) -> str:
        return self._metadata["paramMap"].get("labelCol", "label")

    def loaded(self) -> RandomForestClassificationModel:
        return RandomForestClassificationModel.load(self.path)

    def write(self) -> MLWriter:
        return _ModelCopyWriter(self.path).session(self._spark)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_default_columns(self.loaded()).transform(dataset)


def with_default_columns(
    forest: RandomForestClassificationModel,
) -> RandomForestClassificationModel:
    return (
        forest.setFeaturesCol("features")
        .setPredictionCol("prediction")
        .setProbabilityCol("probability")
    )


def read_model_class_name(spark: SparkSession, path: str) -> str:
    return DefaultParamsReader.loadMetadata(path, spark)["class"].rpartition(".")[2]


def load_stages(spark: SparkSession, path: str) -> list[Transformer]:
    """Load the stages of a saved model, pipeline or tuning result, in order. Large forests are loaded lazily."""
    class_name = read_model_class_name(spark, path)
    if class_name in ("CrossValidatorModel", "TrainValidationSplitModel"):
        return load_stages(spark, f"{path}/bestModel")
    if class_name == PipelineModel.__name__:
        stage_dirs = sorted(file_sizes(spark, f"{path}/stages", "[0-9]*"))
        return [
            stage
            for stage_dir in stage_dirs
            for stage in load_stages(spark, f"{path}/stages/{stage_dir}")
        ]
    if class_name == RandomForestClassificationModel.__name__:
        forest = ForestFolder(spark, path)
        return [forest if forest.totalNumNodes > MAX_NODES_TO_LOAD else forest.loaded()]
    return [DefaultParamsReader.loadParamsInstance(path, spark)]


class _ModelCopyWriter(MLWriter):
    def __init__(self, source: str):
        super().__init__()
        self._source = source

    def saveImpl(self, path: str) -> None:
        for subdir, fmt in (
            ("data", "parquet"),
            ("treesMetadata", "parquet"),
            ("metadata", "text"),
        ):
            self.sparkSession.read.load(f"{self._source}/{subdir}", fmt).write.save(
                f"{path}/{subdir}", fmt
            )
