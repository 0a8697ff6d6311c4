"""Near-duplicate embeddings by counting collisions in sorted projections.

Every table of the index sorts the vectors by one random projection and
cuts the list into the cells of a few random hyperplanes.  Around each
vector lies a window as wide as a linked vector's projection can be away;
a pair that meets in one cell and window collides in that table.  Pairs
that collide in at least ``MIN_COLLISIONS`` tables are verified by exact
cosine.  The number of tables follows from the wanted recall and the cell
size, so unrelated pairs are rare however many vectors there are.

No pair leaves the task that finds it.  A task knows from the vectors
alone in which earlier tables a pair collides, and verifies the pair only
where its count reaches the minimum, so every link is counted once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.components import UnionFind, connected_components
from shoplytics.llm.storage import stored
from shoplytics.llm.vectors import element_type, lists_to_rows, unit, unpack, usable, usable_vectors

MIN_COLLISIONS = 2
CELL_ROWS = 512
BLOCK_ROWS = 4096
WINDOW_SPREADS = 2.0
PAIRS_AT_ONCE = 2_000_000


def plan_tables(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Hyperplanes per cell for ``rows`` vectors, and tables that reach the recall.

    A pair exactly at the threshold shares a hyperplane's side with the
    chance ``1 - angle / pi`` and a window with that of a normal variable
    within its bounds.
    """
    planes = max(0, math.ceil(math.log2(max(rows, 1) / CELL_ROWS)))
    hit = (1 - math.acos(cosine) / math.pi) ** planes * math.erf(WINDOW_SPREADS / math.sqrt(2))
    tables = MIN_COLLISIONS
    while sum(math.comb(tables, k) * hit ** k * (1 - hit) ** (tables - k)
              for k in range(MIN_COLLISIONS)) > 1 - recall:
        tables += 1
    return planes, tables


class Projections:
    """The random directions of all tables for vectors of one length."""

    def __init__(self, length: int, planes: int, tables: int, cosine: float, seed: int) -> None:
        rng = np.random.default_rng((seed, length))
        self.planes, self.tables = planes, tables
        self.sides = rng.standard_normal((length, tables * planes))
        self.lines = rng.standard_normal((length, tables))
        self.window = WINDOW_SPREADS * math.sqrt(2 - 2 * cosine)

    def cells(self, units: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table."""
        bits = (units @ self.sides > 0).reshape(len(units), self.tables, self.planes)
        return bits @ (1 << np.arange(self.planes, dtype=np.int64))

    def places(self, units: np.ndarray) -> np.ndarray:
        return units @ self.lines


def _assign(kind: str, setup: tuple) -> Callable:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[int, Projections] = {}
        for batch in batches:
            rows = lists_to_rows(batch.column(1)) if batch.num_rows else []
            lengths = np.array([len(r) for r in rows])
            for length in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == length)
                space = made.setdefault(length, Projections(length, *setup))
                matrix = np.stack([rows[i] for i in at]).astype(kind)
                cells = space.cells(unit(matrix.astype(np.float64)))
                n = space.tables
                chosen = batch.take(pa.array(np.repeat(at, n)))
                packed = pa.array([m.tobytes() for m in matrix], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [chosen.column(0), chosen.column(2),
                     packed.take(pa.array(np.repeat(np.arange(len(at)), n))),
                     pa.array(np.full(n * len(at), length, np.int32)),
                     pa.array(np.tile(np.arange(n, dtype=np.int32), len(at))), pa.array(cells.ravel())],
                    ["id", "copies", "packed", "length", "table", "cell"])
    return assign


def _window_pairs(places: np.ndarray, window: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs whose sorted places lie within the window, a bounded number at a time."""
    ends = np.searchsorted(places, places + window, side="right")
    counts = ends - np.arange(len(places)) - 1
    start, total = 0, np.cumsum(counts)
    while start < len(places):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE)))
        part = counts[start:stop]
        left = np.repeat(np.arange(start, min(stop, len(places))), part)
        offset = np.arange(part.sum()) - np.repeat(np.cumsum(part) - part, part)
        yield left, left + 1 + offset
        start = stop


def _link(kind: str, setup: tuple, cosine: float) -> Callable:
    def link(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        length, table, first, second = int(key[0]), int(key[1]), int(key[3]), int(key[4])
        space = Projections(length, *setup)
        units = unit(unpack(block["packed"].tolist(), kind))
        order = np.argsort(space.places(units)[:, table], kind="stable")
        units, block = units[order], block.iloc[order]
        places, cells = space.places(units), space.cells(units)
        ids, chunk = block["id"].to_numpy(), block["chunk"].to_numpy()
        copies, links, groups = block["copies"].to_numpy(), np.zeros(len(ids), np.int64), UnionFind()
        for a, b in _window_pairs(places[:, table], space.window):
            if first != second:
                a, b = (side[chunk[a] != chunk[b]] for side in (a, b))
            earlier = np.zeros(len(a), np.int16)
            for t in range(table):
                earlier += (cells[a, t] == cells[b, t]) & (np.abs(places[a, t] - places[b, t]) <= space.window)
            due = earlier == MIN_COLLISIONS - 1
            a, b = a[due], b[due]
            near = np.einsum("ij,ij->i", units[a], units[b]) >= cosine
            a, b = a[near], b[near]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            for x, y in zip(ids[a].tolist(), ids[b].tolist()):
                groups.union(x, y)
        linked = links > 0
        return pd.DataFrame({"id": ids[linked], "links": links[linked],
                             "root": [groups.find(x) for x in ids[linked].tolist()]})
    return link


def near_duplicates(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    cosine: float = 0.95, recall: float = 0.9999, seed: int = 11) -> DataFrame:
    """Link vectors with a cosine of ``cosine`` or more and group what links reach.

    Returns ``id_col, n_links, component_id, kept``, one row per input
    row: the number of other vectors linked directly, the smallest id
    reachable, and whether the row carries it.  Vectors that are null,
    empty, zero or hold a null or non-finite component link with nothing,
    and neither do vectors of different lengths.  Equal vectors are
    compared once and counted as often as they occur.  Rows with a null id
    link with nothing and are kept.  Ids are expected to be unique; rows
    that share one are copies of each other in its group.  An empty table
    gives an empty result.
    """
    kind = element_type(table, vector_col)
    vectors = usable_vectors(table, id_col, vector_col)
    distinct = stored(vectors.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
                      "distinct-vectors")
    planes, tables = plan_tables(distinct.count(), cosine, recall)
    setup = (planes, tables, cosine, seed)

    placed = stored(distinct.select("id", "vector", "copies").mapInArrow(
        _assign(kind, setup),
        "id long, copies long, packed binary, length int, table int, cell long"), "cells")
    cell = ["length", "table", "cell"]
    chunks = (placed.groupBy(*cell).agg(F.count("*").alias("rows")).where("rows > 1")
              .select(*cell, F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("chunks")))
    blocks = (placed.join(chunks, cell)
              .withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other")))
    found = stored(blocks.groupBy(*cell, "low", "high")
                   .applyInPandas(_link(kind, setup, cosine), "id long, links long, root long"), "links")

    groups = connected_components(found.select("id", "root")).withColumnRenamed("node", "id")
    per_vector = stored(distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                        .join(groups, "id", "left")
                        .select("vector", F.col("copies") - 1 + F.coalesce("links", F.lit(0)),
                                F.coalesce("component", "id")).toDF("vector", "n_links", "component_id"),
                        "groups")
    linked = vectors.join(per_vector, "vector").select("id", "n_links", "component_id")
    alone = table.where(F.col(id_col).isNull() | ~usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.lit(0).cast("long"), F.col(id_col).cast("long"))
    return (linked.union(alone).toDF(id_col, "n_links", "component_id")
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
