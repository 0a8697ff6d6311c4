"""Rendering of ranked lists for keyed stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ranked_pairs_json(ranked: Column, key_field: str, value_field: str) -> Column:
    """Render an array of structs as a JSON array of one-key objects.

    ``[{ad: "17", n: 40}, {ad: "3", n: 12}]`` becomes ``[{"17":40},{"3":12}]``,
    in array order and without white space.
    """
    return F.to_json(F.transform(ranked, lambda x: F.create_map(x[key_field], x[value_field])))
