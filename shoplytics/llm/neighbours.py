"""Nearest neighbours through balanced posting lists around centroids.

Centroids come from a bounded sample of the vectors, with crowded ones
pushed away while they are fitted.  Every vector is listed under its
nearest centroid, and one near a boundary also under the others that are
nearly as close.  A graph of the centroids, small enough for memory, finds
those around a vector.  A query reads the lists whose centroid is at most
``ratio`` times as far as its nearest one, or as the one at which the
lists so far hold several times the wanted rows; the ratio is set from
queries of the sample so that they find what a full search finds.

Long lists are cut into blocks, so that a list of many equal vectors is
searched by many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.storage import slices, stored
from shoplytics.llm.vectors import element_type, lists_to_rows, usable_vectors

SAMPLE_ROWS = 20_000
LIST_ROWS = 400
MAX_CENTROIDS = 2_000
GRAPH_LINKS = 16
REPLICAS = 3
BOUNDARY = 1.05
BLOCK_ROWS = 8_192
WANTED_RECALL = 0.99
MARGIN = 4


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``a`` to all rows of ``b``, up to rounding.

    Taken from the middle of ``b``, as squares of far-off values would round the differences away.
    """
    middle = b.mean(0)
    a, b = a - middle, b - middle
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def fit_centroids(sample: np.ndarray, count: int, seed: int = 5, rounds: int = 8) -> np.ndarray:
    """Centroids of about equally large clusters."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.choice(len(sample), count, replace=False)]
    crowd = np.ones(count)
    for _ in range(rounds):
        nearest = (distances(sample, centroids) * crowd).argmin(1)
        sizes = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        filled = sizes > 0
        centroids[filled] = sums[filled] / sizes[filled, None]
        crowd *= (np.maximum(sizes, 1) * count / len(sample)) ** 0.05
    return np.unique(centroids, axis=0)


class CentroidGraph:
    """Each centroid linked with its nearest ones, searched from the middle outwards.

    ``sizes`` are the numbers of distinct rows that the lists add to one
    another, of which a search wants ``enough``.
    """

    def __init__(self, centroids: np.ndarray, sizes: np.ndarray, enough: int) -> None:
        self.sizes, self.enough = sizes, enough
        between = distances(centroids, centroids)
        order = between.argsort(1)[:, :GRAPH_LINKS + 1]
        # A ring through all centroids keeps the graph in one piece.
        ring = np.roll(np.arange(len(centroids)), -1)[:, None]
        self.centroids, self.links = centroids, np.hstack([order, ring])
        self.entry = int(between.sum(1).argmin())

    def _reach(self, known: np.ndarray) -> float:
        """The distance of the nearest centroid, or of the first one at which the lists hold enough."""
        nearest = known.argmin()
        if self.sizes[nearest] >= self.enough:
            return known[nearest]
        order = known.argsort(kind="stable")
        return known[order[min(np.searchsorted(self.sizes[order].cumsum(), self.enough), len(order) - 1)]]

    def within(self, vector: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Centroids up to ``ratio`` times as far as the reach, nearest first, with their distances."""
        known = np.full(len(self.centroids), np.inf)
        opened = np.zeros(len(self.centroids), bool)
        front = np.array([self.entry])
        while len(front):
            opened[front] = True
            new = np.unique(self.links[front])
            new = new[np.isinf(known[new])]
            known[new] = np.sqrt(((self.centroids[new] - vector) ** 2).sum(1))
            close = known <= max(ratio * self._reach(known), np.partition(known, min(GRAPH_LINKS, len(known) - 1))[min(GRAPH_LINKS, len(known) - 1)])
            front = np.flatnonzero(close & ~opened & np.isfinite(known))
        found = np.flatnonzero(known <= ratio * self._reach(known))
        found = found[known[found].argsort(kind="stable")]
        return found, known[found]


def tune_ratio(sample: np.ndarray, centroids: np.ndarray, k: int) -> float:
    """The smallest ratio at which sample queries find their neighbours among the rest."""
    if len(sample) < 2:
        return 1.0
    queries = sample[:: max(1, len(sample) // 200)]
    near = distances(queries, sample).argsort(1)[:, 1:k + 1]
    home = distances(sample, centroids).argmin(1)
    to_lists = distances(queries, centroids)
    ratios = np.take_along_axis(to_lists, home[near], 1) / np.maximum(to_lists.min(1, keepdims=True), 1e-300)
    return float(max(1.0, np.quantile(ratios, WANTED_RECALL)))


def _matrices(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in slices(batches):
        rows = lists_to_rows(batch.column(1))
        fits = [i for i, r in enumerate(rows) if len(r) == length]
        if fits:
            yield batch.column(0).to_numpy()[fits], np.stack([rows[i] for i in fits])


def _listed(centroids: np.ndarray, ratio: float, most: int | None, kind: str, sizes: np.ndarray,
            enough: int) -> Callable:
    """Rows ``(id, list, packed)`` of the lists that each vector belongs to or searches."""
    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = CentroidGraph(centroids, sizes, enough)
        for ids, matrix in _matrices(batches, centroids.shape[1]):
            lists = [graph.within(v, ratio)[0][:most] for v in matrix.astype(np.float64)]
            owner = np.repeat(np.arange(len(ids)), [len(x) for x in lists])
            packed = pa.array([v.astype(kind).tobytes() for v in matrix], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[owner]), pa.array(np.concatenate(lists).astype(np.int32)), packed.take(pa.array(owner))],
                ["id", "list", "packed"])
    return place


def _search(k: int, kind: str) -> Callable:
    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            left, right = (np.frombuffer(b"".join(x["packed"]), kind).reshape(len(x), -1).astype(np.float64)
                           for x in (queries, vectors))
            ids = vectors["id"].to_numpy()
            for query, vector, near in zip(queries["id"].to_numpy(), left, distances(left, right)):
                near[ids == query] = np.inf
                # A little slack, as these distances are rounded; the exact ones decide, then the ids.
                limit = np.partition(near, min(k, len(near)) - 1)[min(k, len(near)) - 1]
                at = np.flatnonzero((near <= limit + 1e-6 * (1 + limit)) & np.isfinite(near))
                exact = np.sqrt(((right[at] - vector) ** 2).sum(1))
                best = np.lexsort((ids[at], exact))[:k]
                found.append(pd.DataFrame({"query_id": query, "id": ids[at][best], "score": exact[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})
    return search


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``table`` for each row of ``queries`` by Euclidean distance.

    Returns ``query_id, rank, id_col, score`` with ranks from 1, nearest
    first and ties by the smaller id.  A row is never its own neighbour.
    Vectors that are null, empty, zero or hold a null or non-finite
    component take no part, and only vectors of the same length meet.  A
    query gets fewer rows only if the table holds fewer others.  Repeated
    ids count once.  An empty table or no queries give an empty result.

    Each length among the queries has an index of its own.
    """
    kind = element_type(table, vector_col)
    vectors, asked = (usable_vectors(t, id_col, vector_col) for t in (table, queries))
    lengths = sorted(r[0] for r in asked.select(F.size("vector")).distinct().collect()) or [1]
    found = reduce(DataFrame.unionByName, [_found_in_index(*(t.where(F.size("vector") == n) for t in (vectors, asked)), k, kind)
                                           for n in lengths])
    nearest = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _found_in_index(vectors: DataFrame, queries: DataFrame, k: int, kind: str) -> DataFrame:
    """``(query_id, id, score)`` of the best rows in the lists that each query reads; all vectors have one length."""
    sampled = vectors.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).toPandas()["vector"].tolist()
    sample = np.array(sampled or np.zeros((1, 1)), dtype=np.float64)
    wanted = min(MAX_CENTROIDS, max(1, vectors.count() // LIST_ROWS), max(1, len(sample) // 8))
    centroids = fit_centroids(sample, wanted)
    ratio = tune_ratio(sample, centroids, k) * 1.0001

    schema = "id long, list int, packed binary"
    lists = stored(vectors.mapInArrow(_listed(centroids, BOUNDARY, REPLICAS, kind, np.zeros(len(centroids)), 0), schema),
                   "posting-lists")
    # Each id counts in one of its lists only, so that sums over lists are never too high.
    sizes = np.zeros(len(centroids))
    for row in lists.groupBy("id").agg(F.min("list").alias("list")).groupBy("list").agg(F.count("*").alias("n")).collect():
        sizes[row.list] = row.n
    asked = stored(queries.mapInArrow(_listed(centroids, ratio, None, kind, sizes, MARGIN * k + 1), schema), "queries")
    cuts = (lists.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
            .join(asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts")), "list"))

    def spread(rows: DataFrame, own: str, others: str) -> DataFrame:
        """Put a row into one of its own side's blocks, once for each block of the other side."""
        return (rows.join(cuts, "list").withColumn(own[:-1], F.pmod(F.xxhash64("id"), own).cast("int"))
                .withColumn(others[:-1], F.explode(F.sequence(F.lit(0), F.col(others) - 1)))
                .select("id", "packed", "list", "block", "part"))
    key = ["list", "block", "part"]
    return (spread(asked, "parts", "blocks").groupBy(*key)
            .cogroup(spread(lists, "blocks", "parts").groupBy(*key))
            .applyInPandas(_search(k, kind), "query_id long, id long, score double"))
