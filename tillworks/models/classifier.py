"""Logistic regression on hashed features, trained once and loaded from storage for scoring."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tillworks.operators.frames import literal_frame, union_by_name
from tillworks.runtime import checkpoint_frame

# Round scores to this many decimals to remove floating-point noise caused by summation order.
SCORE_DECIMALS = 6


@dataclass(frozen=True)
class Classifier:
    """Predicts the boolean column `label`. String features are categorical; the rest are numeric.

    Feature hashing needs no vocabulary, so a category unseen in training simply has no weight.
    `shrinkage` is the L2 penalty (precision of a zero-mean prior) that regularizes rare categories.
    """

    label: str
    features: Mapping[str, Column]
    shrinkage: float = 1.0
    hash_slots: int = 2**14

    def train(self, examples: DataFrame, path: str) -> None:
        """Fit the model on the labelled examples and save it to the new directory `path`."""
        labelled = examples.filter(isnotnull(self.label)).select(
            col(self.label).cast("double").alias("_label"), *self._feature_columns()
        )
        # Aggregate duplicate examples into weighted rows so each optimizer iteration reads less.
        weighted = labelled.groupBy(*labelled.columns).count()
        # Add one featureless example per class so the fit is defined even if a class is absent.
        pseudo_counts = [(0.0, 1), (1.0, 1)]
        prior = literal_frame(
            examples.sparkSession, pseudo_counts, "_label double, count long"
        )
        rebalanced = union_by_name([weighted, prior]).hint("rebalance")
        # Sort within partitions to make each task's summation order deterministic.
        weighted = checkpoint_frame(
            rebalanced.sortWithinPartitions(*rebalanced.columns)
        )
        total_weight = weighted.agg(F.sum("count")).first()[0]

        hasher = FeatureHasher(
            inputCols=[f"_{name}" for name in self.features],
            outputCol="_vector",
            numFeatures=self.hash_slots,
        )
        regression = LogisticRegression(
            featuresCol="_vector",
            labelCol="_label",
            weightCol="count",
            regParam=self.shrinkage / total_weight,
            standardization=False,
            maxIter=50,
            tol=1e-5,
        )
        Pipeline(stages=[hasher, regression]).fit(weighted).save(path)

    def score(self, examples: DataFrame, path: str, score_column: str) -> DataFrame:
        """Add the saved model's positive-class probability to `examples` as `score_column`."""
        scored = PipelineModel.load(path).transform(
            examples.select("*", *self._feature_columns())
        )
        probability = F.round(vector_to_array(col("probability"))[1], SCORE_DECIMALS)
        return scored.select(*examples.columns, probability.alias(score_column))

    def _feature_columns(self) -> list[Column]:
        return [column.alias(f"_{name}") for name, column in self.features.items()]
