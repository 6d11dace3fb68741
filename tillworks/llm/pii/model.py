"""A classifier that estimates the probability that an unvalidated candidate span is PII."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exists, explode, lit, xxhash64

from tillworks.llm.columns import literal_table, let, to_valid_utf8
from tillworks.llm.pii.boosting import (
    Tree,
    calibrate,
    fit_trees,
    tree_to_sql,
    predict_tree,
)
from tillworks.llm.pii.candidates import PII_KINDS, candidates
from tillworks.llm.pii.features import features
from tillworks.llm.pii.starter_examples import generate_seed_examples

EXAMPLE_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and their calibration parameters. All fields are JSON-serialisable."""

    trees: list[Tree]
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        *,
        max_candidates: int = 50_000,
        num_trees: int = 40,
        depth: int = 5,
    ) -> SpanModel:
        """Train on rows of `text` and ground-truth `spans`, each with `kind`, `start` and `end`.

        A candidate is positive if it exactly matches a ground-truth span. At most `max_candidates`
        are sampled by hash, which bounds the data collected to the driver. Candidates from a
        quarter of the texts are held out from training and used for calibration.
        """
        candidates_df = examples.select(
            "spans",
            xxhash64("text").alias("lot"),
            explode(let(to_valid_utf8("text"), candidates)).alias("candidate"),
        ).filter("NOT candidate.proven")
        candidate = col("candidate")
        is_positive = exists(
            "spans",
            lambda span: (span.kind == lit(PII_KINDS)[candidate.kind])
            & (span.start == candidate.start)
            & (span.end == candidate.end),
        )
        labelled_df = candidates_df.select(
            "lot",
            features(candidate).alias("features"),
            coalesce(is_positive, lit(False)).alias("label"),
        )
        sample = (
            labelled_df.orderBy(*labelled_df.columns).limit(max_candidates).collect()
        )
        if len({(row.label, row.lot % 4 == 0) for row in sample}) < 4:
            raise ValueError(
                "too few right and wrong candidates to fit and calibrate a model"
            )
        text_hashes, feature_matrix, labels = map(np.array, zip(*sample, strict=True))
        held_out = text_hashes % 4 == 0
        trees = fit_trees(
            feature_matrix[~held_out], labels[~held_out], num_trees, depth
        )
        margins = sum(predict_tree(tree, feature_matrix[held_out]) for tree in trees)
        return cls(trees, *calibrate(margins, labels[held_out]))

    @classmethod
    def starter(cls, spark: SparkSession) -> SpanModel:
        """Train on the built-in seed examples, for use with an unannotated corpus."""
        return cls.fit(literal_table(spark, generate_seed_examples(), EXAMPLE_SCHEMA))

    def probability_sql(self, feature_array: str) -> str:
        """Return a SQL expression for the calibrated probability."""
        margin = " + ".join(tree_to_sql(tree, feature_array) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D)))"
