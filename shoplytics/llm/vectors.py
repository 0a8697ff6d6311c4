"""Embeddings as packed rows that numpy reads without conversion."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def usable(vector: Column) -> Column:
    """True for a vector with a non-zero component and only finite ones."""
    return F.coalesce(F.forall(vector, _finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of the rows that can be compared."""
    return (table.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")))


def element_type(table: DataFrame, vector_col: str) -> str:
    """numpy's name for the stored precision, so that packing loses nothing."""
    return "f4" if isinstance(table.schema[vector_col].dataType.elementType, T.FloatType) else "f8"


def lists_to_rows(column: pa.Array) -> list[np.ndarray]:
    """The vectors of a list column; their lengths may differ."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.split(flat, np.cumsum(pa.compute.list_value_length(column).to_numpy(zero_copy_only=False))[:-1])


def unpack(packed: list[bytes], kind: str) -> np.ndarray:
    """Packed vectors of one length as a matrix in double precision."""
    return np.frombuffer(b"".join(packed), dtype=kind).reshape(len(packed), -1).astype(np.float64)


def unit(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
