"""Shared helpers for operators on the ``vec_id`` and ``embedding`` columns."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    desc,
    lit,
    xxhash64,
)

from graftline.llm.arrays import to_matrix


def is_valid_vector(dimension: int | None = None) -> Column:
    """Return whether a row has an id and a finite, non-zero vector, of length ``dimension`` if given."""
    low = array_min("embedding")
    high = array_max("embedding")
    # A null component makes this null rather than false, so the row is still rejected.
    has_nan = array_contains(col("embedding").cast("array<double>"), float("nan"))
    is_valid = (
        col("vec_id").isNotNull()
        & ~has_nan
        & (low > -np.inf)
        & (high < np.inf)
        & ((low != 0) | (high != 0))
    )
    return coalesce(
        (
            is_valid
            if dimension is None
            else is_valid & (F.size("embedding") == dimension)
        ),
        lit(False),
    )


def most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common dimension among valid vectors and the number of vectors that have it."""
    dimension_counts = (
        vectors.filter(is_valid_vector())
        .groupBy(F.size("embedding").alias("dimension"))
        .count()
    )
    return tuple(dimension_counts.orderBy(desc("count"), "dimension").first() or (0, 0))


def sample_matrix(
    vectors: DataFrame, size: int, dimension: int, seed: int
) -> np.ndarray:
    """Collect at most ``size`` vectors into a matrix, sampled deterministically by id hash."""
    sample = (
        vectors.orderBy(xxhash64("vec_id", lit(seed)), "embedding")
        .limit(size)
        .select("embedding")
        .toArrow()
    )
    return to_matrix(sample["embedding"]) if len(sample) else np.zeros((0, dimension))


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, avoiding overflow and underflow for extreme components."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
