"""Exact top-k by inner product with a three-phase uniform threshold.

The components of all vectors are dealt to a few lists, so a score is the
sum of one partial score from each list.  For every query

1. each list names its best rows in every block of the table; their full
   scores give a cutoff that the k-th best score cannot lie below,
2. each list sends every row whose partial score reaches its even share of
   the cutoff.  A row that reaches it in no list cannot reach the cutoff,
3. rows that not all lists have sent, but that may still reach the k-th
   best score known by now, get their missing partial scores.

Rows and queries are packed into blocks, and each task multiplies a block
of queries with a block of rows.  Of equal vectors, only those with the
smallest ids can be among the best, so a large group of copies shrinks to
a few rows before any score is computed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.storage import stored

ROW_BLOCK = 4_096
QUERY_BLOCK = 512
LISTS = 2
_EXACT_DOUBLES = 2.0 ** 53
_NO_CUTOFF = -(2 ** 63)
_PAIRS = "query long, query_id long, uid long, id long, q_block int, block int, length int, partial long"


def partial_scores(queries: np.ndarray, rows: np.ndarray, lists: int = 1) -> np.ndarray:
    """Exact integer products of all queries with all rows, held within a ``lists``-th of a long's range."""
    most = (2 ** 63 - 1) // lists
    left, right = queries.astype(np.float64), rows.astype(np.float64)
    rounded = left @ right.T
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * max(1, left.shape[1]) < _EXACT_DOUBLES:
        return rounded.astype(np.int64)
    # Doubles are too coarse here; they only tell which products leave the range.
    limit = np.sign(rounded).astype(np.int64) * most
    return np.where(np.abs(rounded) < most * 0.999, queries @ rows.T, limit)


def _members(column: pa.Array, at: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The plain fields of a block's members, and their vectors as a matrix."""
    packed = column[at].values
    plain = {f.name: packed.field(f.name).to_numpy(zero_copy_only=False) for f in packed.type if f.name != "part"}
    return plain, packed.field("part").flatten().to_numpy(zero_copy_only=False).reshape(len(packed), -1)


def _cell_pairs(choose: Callable, lists: int) -> Callable:
    """For each pair of blocks, the pairs of queries and rows that ``choose`` picks, with partial scores."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asked, left = _members(batch.column("queries"), i)
                given, right = _members(batch.column("rows"), i)
                scores = partial_scores(left, right, lists)
                q, r = choose(scores, asked, given, batch, i)
                place = [np.full(len(q), batch.column(c)[i].as_py(), np.int32) for c in ("q_block", "block", "length")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (asked["uid"][q], asked["id"][q], given["uid"][r], given["id"][r], *place,
                                           scores[q, r])],
                    ["query", "query_id", "uid", "id", "q_block", "block", "length", "partial"])
    return run


def _best(k: int) -> Callable:
    """Each query's ``k`` best rows of the block, itself left out."""
    def choose(scores, asked, given, batch, i):
        other = asked["id"][:, None] != given["id"]
        ranked = np.where(other, scores, np.iinfo(np.int64).min)
        kept = min(k, scores.shape[1])
        r = np.argpartition(ranked, scores.shape[1] - kept, axis=1)[:, -kept:]
        q = np.repeat(np.arange(len(scores)), kept)
        found = other[q, r.ravel()]
        return q[found], r.ravel()[found]
    return choose


def _reaching(scores, asked, given, batch, i):
    """All rows whose partial score reaches the query's share of its cutoff."""
    return np.nonzero((scores >= asked["share"][:, None]) & (asked["id"][:, None] != given["id"]))


def _wanted(scores, asked, given, batch, i):
    """The pairs that are asked for by number."""
    pairs = batch.column("wanted")[i].values
    return (np.searchsorted(asked["uid"], pairs.field("query").to_numpy()),
            np.searchsorted(given["uid"], pairs.field("uid").to_numpy()))


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def _scaled(table: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(id, v)`` with whole-number components of the vectors that take part."""
    vector = F.col(vector_col).cast("array<double>")
    return (table.where(F.col(id_col).isNotNull() & (F.size(vector) > 0) & F.forall(vector, _finite))
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(vector, lambda x: F.floor(x * F.lit(float(scale)))).alias("v")))


def _blocks(rows: DataFrame, count: int, size: int, lists: int, *extra: str) -> DataFrame:
    """``(block, length, list, members)``: about ``size`` rows each, with their part of the vector for the list."""
    width = F.ceil(F.size("v") / lists).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.lit(lists - 1)),
                        lambda i: F.struct(i.alias("list"), F.slice("v", i * width + 1, width).alias("part")))
    dealt = rows.select(*extra, "uid", "id", F.size("v").alias("length"), F.explode(parts).alias("p"),
                        F.pmod(F.xxhash64("uid"), F.lit(max(1, ceil(count / size)))).cast("int").alias("block"))
    member = F.struct("uid", "id", F.col("p.part").alias("part"), *extra)
    return (dealt.groupBy("block", "length", F.col("p.list").alias("list"))
            .agg(F.sort_array(F.collect_list(member)).alias("members")))


def _kth_best(scores: DataFrame, k: int) -> DataFrame:
    """``(query, cutoff)`` of the queries that have ``k`` different rows."""
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    return (scores.groupBy("query", "id").agg(F.max("score").alias("score"))
            .withColumn("place", place).where(F.col("place") <= k).where(F.col("place") == k)
            .select("query", F.col("score").alias("cutoff")))


def top_inner_products(table: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = 1024, lists: int = LISTS) -> DataFrame:
    """The ``k`` rows of ``table`` with the highest inner product for each row of ``queries``.

    Components are multiplied by ``scale`` and rounded down, so scores are
    whole numbers and the result is exact.  Returns ``query_id, rank,
    id_col, score``, highest first and ties by the smaller id; a query
    gets fewer rows only if the table holds fewer others.  A row is never
    its own result.  Vectors that are null or empty or hold a null or
    non-finite component take no part, and only vectors of the same length
    meet.  Rows that share an id count once, with their highest score.
    Partial scores are held within a ``lists``-th of a long's range.
    Other columns are ignored.  An empty table or no queries give an empty
    result.
    """
    numbered = F.monotonically_increasing_id().alias("uid")
    same = Window.partitionBy("v").orderBy("id")
    rows = stored(_scaled(table, id_col, vector_col, scale).withColumn("copy", F.dense_rank().over(same))
                  .where(F.col("copy") <= k + 1).select(numbered, "id", "v"), "search-rows")
    asked = stored(_scaled(queries, id_col, vector_col, scale).select(numbered, "id", "v"), "search-queries")
    asked_count = asked.count()
    q_blocks = max(1, ceil(asked_count / QUERY_BLOCK))
    blocks = stored(_blocks(rows, rows.count(), ROW_BLOCK, lists).withColumnRenamed("members", "rows"), "row-blocks")

    def cells(query_blocks: DataFrame) -> DataFrame:
        """Every block of rows beside every block of queries of the same list."""
        met = query_blocks.withColumnsRenamed({"block": "q_block", "members": "queries"})
        return (blocks.withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))))
                .join(met, ["q_block", "length", "list"]))

    def missing_scores(pairs: DataFrame) -> DataFrame:
        """The partial scores of ``pairs`` in all lists."""
        wanted = (pairs.groupBy("q_block", "block", "length")
                  .agg(F.collect_set(F.struct("query", "uid")).alias("wanted")))
        return (cells(plain).join(wanted, ["q_block", "block", "length"])
                .mapInArrow(_cell_pairs(_wanted, lists), _PAIRS))

    def summed(partials: DataFrame) -> DataFrame:
        return (partials.groupBy("query", "query_id", "uid", "id", "q_block", "block", "length")
                .agg(F.sum("partial").alias("score"), F.count("*").alias("seen")))

    plain = stored(_blocks(asked, asked_count, QUERY_BLOCK, lists), "query-blocks")
    local = stored(cells(plain).mapInArrow(_cell_pairs(_best(k), lists), _PAIRS), "local-lists")
    cutoffs = stored(_kth_best(summed(missing_scores(local)), k), "cutoffs")

    # Rounded down, so that no row is missed.
    share = F.coalesce(F.expr(f"cutoff div {lists} - 1"), F.lit(_NO_CUTOFF))
    with_share = asked.join(cutoffs, F.col("uid") == F.col("query"), "left").withColumn("share", share)
    reaching = cells(_blocks(with_share, asked_count, QUERY_BLOCK, lists, "share"))
    found = stored(summed(reaching.mapInArrow(_cell_pairs(_reaching, lists), _PAIRS)), "reaching")

    complete = found.where(F.col("seen") == lists)
    known = _kth_best(complete, k).withColumnRenamed("cutoff", "better")
    most = F.col("score").cast("decimal(38,0)") + (lists - F.col("seen")) * F.expr(f"cutoff div {lists}")
    open_pairs = (found.where(F.col("seen") < lists).join(cutoffs, "query").join(known, "query", "left")
                  .where(most >= F.greatest("cutoff", "better")))
    scores = complete.unionByName(summed(missing_scores(open_pairs)))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (scores.groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
