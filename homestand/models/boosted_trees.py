"""Wrappers for MLlib's gradient-boosted trees, with support for truncating a fitted ensemble."""

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import SparkSession


class BoostedTreesModel(GBTClassificationModel):
    """A fitted ensemble that is saved and loaded as a standard MLlib model."""

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        """The individual trees. Must be a plain property, or PySpark eagerly wraps every tree when it wraps a model."""
        return super().trees


class BoostedTrees(GBTClassifier):
    """Estimator that fits a :class:`BoostedTreesModel`."""

    def _create_model(self, java_model: JavaObject) -> BoostedTreesModel:
        return BoostedTreesModel(java_model)


def truncate_ensemble(
    spark: SparkSession, model: GBTClassificationModel, num_trees: int
) -> BoostedTreesModel:
    """Build a model from the first ``num_trees`` trees of ``model``. Only MLlib's Scala API supports this."""
    jvm, java_model = spark._jvm, model._java_obj
    trees, weights = (
        jvm.scala.Array.copyOf(array, num_trees)
        for array in (java_model.trees(), java_model.treeWeights())
    )
    java_model_class = jvm.org.apache.spark.ml.classification.GBTClassificationModel
    return BoostedTreesModel(java_model_class(java_model.uid(), trees, weights))
