"""Connected components of a link table, for grouping near duplicates.

Every partition first reduces its own links with union-find to one link
per node.  What remains is finished by one more union-find if it fits a
task's memory for certain.  Otherwise two alternating steps hang nodes
below their smallest neighbour until all groups are stars.  Hot nodes cost
one partially aggregated row per task in each minimum, and the joins
around them can be split by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.storage import stored

MAX_LOCAL_NODES = 1_000_000


class UnionFind:
    """Disjoint sets of integers whose root is their smallest member."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent, root = self.parent, x
        while (up := parent.get(root, root)) != root:
            root = up
        while x != root:
            parent[x], x = root, parent.get(x, x)
        return root

    def union(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = self.parent[min(a, b)] = min(a, b)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Each non-root member with its root."""
        pairs = [(x, r) for x in list(self.parent) if (r := self.find(x)) != x]
        both = np.array(pairs, dtype=np.int64).reshape(-1, 2)
        return both[:, 0], both[:, 1]


def _contract(most: float) -> Callable:
    """Reduce links to one per node.

    Sets of more than ``most`` nodes are passed on and forgotten, so a
    group may come out in parts that later steps have to link again.
    """
    def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = UnionFind()
        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sets.union(a, b)
            if len(sets.parent) > most:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, sets.links())), ["u", "v"])
                sets = UnionFind()
        yield pa.RecordBatch.from_arrays(list(map(pa.array, sets.links())), ["u", "v"])
    return contract


def _star_round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links with ``u > v``."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    large = (both.where("v > u").join(lowest, "u")
             .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    root = large.groupBy("u").agg(F.min("v").alias("m"))
    moved = (large.join(root, "u").where("v > m")
             .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.union(root.select("u", F.col("m").alias("v"))).distinct()


def _all_stars(links: DataFrame) -> bool:
    several = links.groupBy("u").count().where("count > 1").select("u")
    inner = links.select(F.col("v").alias("u")).join(links.select("u"), "u", "left_semi")
    return several.union(inner).isEmpty()


def distributed_stars(links: DataFrame) -> DataFrame:
    """Links with ``u > v`` rewritten so that every node hangs on the smallest of its group."""
    current = stored(links.distinct(), "links")
    while not _all_stars(current):
        current = stored(_star_round(current), "links")
    return current


def connected_components(links: DataFrame, local_nodes: int = MAX_LOCAL_NODES) -> DataFrame:
    """Group nodes that links reach: ``(node, component)`` for every linked node.

    ``links`` holds two long columns in any order and direction; repeats
    and self links are allowed, rows with a null are ignored.  The
    component is the smallest node id reachable.  Nodes without a link to
    another node are absent.  A task holds about ``local_nodes`` nodes,
    at most twice as many in the last step.
    """
    a, b = links.columns[:2]
    pairs = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u != v")
    current = stored(pairs.mapInArrow(_contract(local_nodes), "u long, v long"), "links")
    if current.count() <= local_nodes:
        # Nothing may be forgotten here; the number of links bounds the sets.
        current = stored(current.coalesce(1).mapInArrow(_contract(float("inf")), "u long, v long"), "links")
    else:
        current = distributed_stars(current)
    roots = current.select(F.col("v").alias("node")).distinct()
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
