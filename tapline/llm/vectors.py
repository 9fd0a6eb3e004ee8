"""Embedding vectors as whole numbers, so that distances and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = 2**53  # below it, doubles hold every whole number


def usable(vector: Column) -> Column:
    """The vector and all its components are there and finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def scaled(vector: Column, scale: int) -> Column:
    """Each component as floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def dimensions(rows: DataFrame, col: str = "vector") -> int:
    """How many components each vector of ``rows`` has; 0 for no rows.

    Raises ValueError if vectors differ in that or have none, or if a sum of products of their
    components could pass ``EXACT``.
    """
    least, most, largest = rows.agg(F.min(F.size(col)), F.max(F.size(col)), F.max(
        F.aggregate(col, F.lit(0).cast("long"), lambda most, x: F.greatest(most, F.abs(x))))).first()
    if least != most or least == 0:
        raise ValueError(f"vectors have from {least} to {most} components")
    if least and 4 * least * (largest + 1) ** 2 > EXACT:
        raise ValueError(f"components of up to {largest} are too large for exact products")
    return least or 0


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """An Arrow column of vectors as doubles that hold whole numbers, a row each."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
