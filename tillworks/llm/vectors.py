"""Shared helpers for embedding vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite_vector(vector: Column | str) -> Column:
    """Return whether the vector is non-null and has no null, NaN or infinite components."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def as_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padding shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
