"""Vectors from array columns: which of them have a direction, and unit vectors in double precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_direction(vector: Column) -> Column:
    """False for null vectors, those with null or non-finite components, and zero vectors."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def directed(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of the rows that have an id and a direction."""
    vector = F.col(vector_column)
    return table.where(F.col(id_column).isNotNull() & has_direction(vector)).select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))


def units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of length 1, one for each row of equally long arrays."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))
