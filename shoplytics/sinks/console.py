"""Printing a result in full."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def print_rows(df: DataFrame, most: int | None = None) -> None:
    """Print all rows, or the first ``most``, as tab-separated lines under a header.

    Rows arrive one partition at a time, so a long report needs no more
    memory than its largest partition.  Spark turns the values into text,
    so times that Python cannot hold are printed too.
    """
    print(*df.columns, sep="\t")
    as_text = df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    for row in islice(as_text.toLocalIterator(), most):
        print(*row, sep="\t")
