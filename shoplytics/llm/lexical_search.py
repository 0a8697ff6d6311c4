"""Ranked lexical search that scores equal bags of words once.

A document's score for an item depends only on how often it holds the
item's terms and on its length.  So each document is reduced to its bag:
the counts of the terms that occur in any item, and a length factor ``m``.
Documents with the same bag and factor form a class, found by hash and
confirmed by the bag itself.  One member of a class is scored, and the
best classes give their members in ascending order of id.

Items are taken in groups with a bounded vocabulary, so that every task
can hold a group's terms and weights; the documents are read once a group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.storage import slices, stored

GROUP_BYTES = 8_000_000
_BAG = np.dtype([("term", "<i4"), ("count", "<i4")])
_NO_SCORE = -1

# Terms are runs of ASCII letters and digits and of everything beyond ASCII, in lower-case A-Z.
_TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TO_TERMS).split()


class Items(NamedTuple):
    """A group of items: their ids, the vocabulary, and for each entry its item, term and repeats."""

    ids: list
    vocabulary: dict[bytes, int]
    entries: np.ndarray


def read_items(rows: Iterable[tuple]) -> Items:
    """Number the items and terms of ``(id, text)`` rows in order of id."""
    ids, vocabulary, entries = [], {}, []
    for item_id, texts in groupby(rows, key=itemgetter(0)):
        counts = Counter(vocabulary.setdefault(term, len(vocabulary)) for _, text in texts for term in terms_of(text))
        entries += [(len(ids), term, n) for term, n in counts.items()]
        ids.append(item_id)
    return Items(ids, vocabulary, np.array(entries, np.int64).reshape(-1, 3))


def _bags(vocabulary: dict[bytes, int]) -> Callable:
    """Each document's number of terms and its counts of the vocabulary's terms, packed in order of term."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, packed = [], []
            for text in batch.column(1):
                terms = terms_of(text.as_py())
                known = np.array([t for t in map(vocabulary.get, terms) if t is not None], np.int64)
                numbers, counts = np.unique(known, return_counts=True)
                bag = np.empty(len(numbers), _BAG)
                bag["term"], bag["count"] = numbers, counts
                sizes.append(len(terms))
                packed.append(bag.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())],
                                             ["id", "n", "bag"])
    return count


def _bag_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(term, df)``: how many of a task's documents hold each term."""
    held = np.zeros(0, np.int64)
    for batch in batches:
        terms = np.frombuffer(b"".join(batch.column(0).to_pylist()), _BAG)["term"]
        counts = np.bincount(terms, minlength=len(held))
        counts[:len(held)] += held
        held = counts
    present = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(present, pa.int64()), pa.array(held[present], pa.int64())], ["term", "df"])


def term_weights(document_counts: np.ndarray, documents: int) -> np.ndarray:
    """1000 times the log of how rare a term is, rounded down."""
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * document_counts + 1))).astype(np.int64)


def _scorer(items: Items, weights: np.ndarray, k: int) -> Callable:
    """Each item's ``k`` best classes among those of a task."""
    order = items.entries[items.entries[:, 1].argsort(kind="stable")]
    first = np.searchsorted(order[:, 1], np.arange(len(items.vocabulary) + 1))
    gain = order[:, 2] * weights[order[:, 1]]

    def scores_of(bag: np.ndarray, m: int) -> np.ndarray:
        counts = bag["count"].astype(np.int64)
        filled = 1_000_000_000 * counts // (1000 * counts + 8 * m)
        start, stop = first[bag["term"]], first[bag["term"] + 1]
        lengths = stop - start
        at = np.repeat(start - np.concatenate([[0], lengths.cumsum()[:-1]]), lengths) + np.arange(lengths.sum())
        total = np.zeros(len(items.ids), np.int64)
        np.add.at(total, order[at, 0], gain[at] * np.repeat(filled, lengths))
        return total

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(items.ids), k), _NO_SCORE, np.int64)
        ids, classes = np.zeros_like(best), np.zeros_like(best)
        for batch in slices(batches, 1024):
            new = np.array([scores_of(np.frombuffer(bag, _BAG), m) for bag, m in
                            zip(batch.column("bag").to_pylist(), batch.column("m").to_pylist())]).T
            beside = [np.broadcast_to(batch.column(c).to_numpy(), new.shape) for c in ("id", "class")]
            all_scores = np.hstack([best, new])
            all_ids, all_classes = np.hstack([ids, beside[0]]), np.hstack([classes, beside[1]])
            top = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            best, ids, classes = (np.take_along_axis(x, top, 1) for x in (all_scores, all_ids, all_classes))
        item, place = np.nonzero(best > 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int64()), pa.array(classes[item, place]), pa.array(ids[item, place]),
             pa.array(best[item, place])], ["item", "class", "first_id", "score"])
    return run


def _search_group(texts: DataFrame, items: Items, k: int) -> DataFrame:
    """``(item, id, score)`` of the best documents, up to ``k`` for each item by its number in the group."""
    bags = stored(texts.mapInArrow(_bags(items.vocabulary), "id long, n long, bag binary").where("n > 0")
                  .withColumn("row", F.monotonically_increasing_id()), "bags")
    documents, length = bags.agg(F.count("*"), F.sum("n")).first()
    document_counts = np.zeros(len(items.vocabulary), np.int64)
    for term, df in (bags.select("bag").mapInArrow(_bag_terms, "term long, df long")
                     .groupBy("term").agg(F.sum("df")).collect()):
        document_counts[term] = df

    factor = F.lit(25) + F.expr(f"(75 * n * {documents}L) div {length or 1}L")
    held = bags.where((F.length("bag") > 0) & F.col("id").isNotNull()).select("row", "id", "bag", factor.alias("m"))
    alike = Window.partitionBy(F.xxhash64("bag", "m"), "bag", "m").orderBy("id", "row")
    members = stored(held.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k)
                     .withColumn("class", F.first("row").over(alike)), "bag-classes")
    scored = (members.where("place = 1").select("class", "id", "bag", "m")
              .mapInArrow(_scorer(items, term_weights(document_counts, documents), k),
                          "item long, class long, first_id long, score long"))
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), "first_id", "class")
    best = scored.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= k).drop("place")
    return stored(best, "best-classes").join(members.select("class", "id"), "class").select("item", "id", "score")


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id",
                     text_col: str = "text", item_col: str = "item_id", group_bytes: int = GROUP_BYTES) -> DataFrame:
    """The ``k`` documents that match each item's text best, by a whole-number BM25 score.

    Returns ``item_col, rank, id_col, score``, highest first and equal
    scores by ascending id; documents without a term of the item are left
    out.  Terms are runs of letters, digits and non-ASCII characters, and
    A-Z count as a-z.  Null and empty texts have no terms: such documents
    count nowhere, and such items have no rows.  Documents that share an
    id count apart, and those without an id count but are not returned.
    Repeated items count once, and different texts under one item id are
    one text.  Other columns are ignored.  An empty table on either side
    gives an empty result.

    Items are searched in groups of about ``group_bytes`` of text.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = stored(items.select(F.col(item_col).alias("item"), F.col(text_col).cast("binary").alias("text"))
                   .where(F.length("text") > 0).distinct(), "items")
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = max(1, ceil(size / group_bytes))
    kind = items.schema[item_col].dataType
    spark, found = documents.sparkSession, []
    for group in range(groups):
        own = asked.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).orderBy("item", "text")
        chosen = read_items(own.collect())
        names = spark.createDataFrame([(i, x) for i, x in enumerate(chosen.ids)],
                                      f"item long, item_name {kind.simpleString()}")
        found.append(_search_group(texts, chosen, k).join(F.broadcast(names), "item").drop("item"))
    ranked = Window.partitionBy("item_name").orderBy(F.desc("score"), "id")
    return (reduce(DataFrame.unionByName, found)
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select(F.col("item_name").alias(item_col), "rank", F.col("id").alias(id_col), "score"))
