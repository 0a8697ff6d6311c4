"""Bounded samples of documents for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(documents: DataFrame, ids: DataFrame, id_col: str, rows: int) -> DataFrame:
    """The documents of up to ``rows`` ids, the same ones in every run.

    The ids are few by construction, so they are sent to where the texts are.
    """
    chosen = ids.orderBy(F.xxhash64(id_col), id_col).limit(rows)
    return documents.join(F.broadcast(chosen), id_col)
