"""Long passages that repeat across documents, by a sparse suffix array.

A suffix array sorts every position of the corpus by the text that
follows it.  This one keeps only the positions that hold the smallest
hash of a window of word sequences, about one in eleven.  The choice
depends on the words alone, so both copies of a passage of
``SEED_WORDS + WINDOW - 1`` words keep the same position.  Where the first
``SEED_WORDS`` words of a kept suffix occur again, every passage of the
wanted length around it is hashed and sorted over the cluster.  Neighbours
that agree in a whole passage are compared, and each match is extended
word by word to the left and right.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.storage import slices, stored
from shoplytics.llm.words import WordHasher, mix

SEED_WORDS = 30
WINDOW = 21
PIECE_WORDS = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WORD = re.compile(r"[^\t-\r ]+")
SUFFIX = "seed long, id {id}, version long, place int"
PASSAGE = "seed long, passage long, id {id}, version long, place int"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the first smallest of every ``width`` consecutive values."""
    at, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        left, right = at[:-step], at[step:]
        at = np.where(values[left] <= values[right], left, right)
        done += step
    return at


class PassageHasher:
    """Hashes every ``min_words`` consecutive words and chooses the position that is kept for them."""

    def __init__(self, min_words: int) -> None:
        self.min_words = min_words
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _hashes(self, words: np.ndarray, width: int) -> np.ndarray:
        """A hash of the ``width`` words from each position on."""
        if len(words) > len(self.powers):
            n = 2 * len(words)
            one = np.ones(1, np.uint64)
            self.powers = np.concatenate([one, np.cumprod(np.full(n, _BASE, np.uint64))])
            self.inverses = np.concatenate([one, np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64))])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.powers[:len(words)])])
        return mix((sums[width:] - sums[:-width]) * self.inverses[:len(words) - width + 1])

    def __call__(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Kept position, its seed and the whole hash of each passage; shorter texts have none."""
        overlap = self.min_words - 1
        parts = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64))]
        for start in range(0, max(len(words) - overlap, 0), PIECE_WORDS):
            piece = words[start:start + PIECE_WORDS + overlap]
            seeds, whole = self._hashes(piece, SEED_WORDS), self._hashes(piece, self.min_words)
            at = _lowest(seeds, WINDOW)[:len(whole)]
            parts.append((at + start, seeds[at], whole))
        places, seeds, whole = map(np.concatenate, zip(*parts))
        return places, seeds, whole


def _sample(min_words: int) -> Callable:
    """The kept suffixes of each text."""
    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, passages = WordHasher(), PassageHasher(min_words)
        for batch in slices(batches):
            rows = []
            for text in batch.column(2):
                places, seeds, _ = passages(hasher(text.as_py()))
                places, first = np.unique(places, return_index=True)
                rows.append((places, seeds[first]))
            owner = pa.array(np.repeat(np.arange(len(rows)), [len(p) for p, _ in rows]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([s for _, s in rows]).view(np.int64)),
                 batch.column(0).take(owner), batch.column(1).take(owner),
                 pa.array(np.concatenate([p for p, _ in rows]).astype(np.int32))],
                ["seed", "id", "version", "place"])
    return sample


def _passages(min_words: int) -> Callable:
    """All passages whose kept position is among the given ``places`` of their text."""
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, passages = WordHasher(), PassageHasher(min_words)
        for batch in slices(batches, 200):
            rows = []
            for text, wanted in zip(batch.column(2), batch.column(3)):
                found = passages(hasher(text.as_py().encode()))
                again = np.isin(found[0], wanted.values.to_numpy())
                rows.append([x[again] for x in found])
            owner = pa.array(np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows]))
            places, seeds, whole = map(np.concatenate, zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(seeds.view(np.int64)), pa.array(whole.view(np.int64)), batch.column(0).take(owner),
                 batch.column(1).take(owner), pa.array(places.astype(np.int32))],
                ["seed", "passage", "id", "version", "place"])
    return hashed


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pairs of kept positions from sorted neighbours with one passage.

    The first and last row of a task also come out alone, the last one
    with an earlier place of -1.
    """
    names = ["seed", "passage", "id", "version", "place", "before_id", "before_version", "before_place"]
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if last is None:
            alone = batch.slice(0, 1)
            yield pa.RecordBatch.from_arrays([*alone.columns, *(pa.nulls(1, c.type) for c in alone.columns[2:])], names)
            rows = pa.Table.from_batches([batch])
        else:
            rows = pa.Table.from_batches([last, batch])
        last = batch.slice(batch.num_rows - 1)
        passages = rows.column(1).to_numpy()
        at = np.flatnonzero(passages[1:] == passages[:-1])
        after, before = rows.take(pa.array(at + 1)), rows.take(pa.array(at))
        pairs = pa.table([*after.columns[2:], *before.columns[2:]], names=names[2:]).group_by(names[2:]).aggregate([])
        none = pa.nulls(pairs.num_rows, pa.int64())
        yield from pa.table([none, none, *pairs.select(names[2:]).columns], names=names).to_batches()
    if last is not None:
        unknown = [pa.nulls(1, c.type) for c in last.columns[2:-1]]
        yield pa.RecordBatch.from_arrays([*last.columns, *unknown, pa.array([-1], pa.int32())], names)


def _extend(min_words: int) -> Callable:
    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            owner, spans = [], []
            for row, (seeds, text, before) in enumerate(zip(*(c.to_pylist() for c in batch.columns[2:]))):
                found = list(_WORD.finditer(text))
                words, earlier = [m[0].lower() for m in found], [m[0].lower() for m in _WORD.finditer(before)]
                reached: dict[int, int] = {}
                for a, b in sorted((s["place"], s["before_place"]) for s in seeds):
                    if a < reached.get(a - b, -1):
                        continue
                    start, shift = a, a - b
                    while start and start > shift and words[start - 1] == earlier[start - 1 - shift]:
                        start -= 1
                    stop = a
                    while stop < len(words) and stop - shift < len(earlier) and words[stop] == earlier[stop - shift]:
                        stop += 1
                    reached[shift] = stop
                    if stop - start >= min_words:
                        owner.append(row)
                        spans.append((found[start].start(), found[stop - 1].end(), stop - start))
            starts, stops, counts = zip(*spans) if spans else ((), (), ())
            rows = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), *(pa.array(c, pa.int32()) for c in (starts, stops, counts))],
                ["id", "before_id", "start", "stop", "n_words"])
    return extend


def repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = SEED_WORDS + WINDOW - 1) -> DataFrame:
    """Passages of ``min_words`` words or more that stand earlier in the corpus too.

    Returns ``id_col, earlier_id, start, stop, n_words``: each row is a
    stretch of characters (from 0, end exclusive) of a document that an
    earlier one also holds, of which the nearest is named; with
    these stretches removed only a passage's first copy stays.  Documents
    are ordered by id; words are compared in lower case.  Null, empty and
    shorter texts and rows with a null id have no passages.  Repeated rows
    are one document.  An empty table gives an empty result.
    """
    if min_words < SEED_WORDS + WINDOW - 1:
        raise ValueError(f"passages are found from {SEED_WORDS + WINDOW - 1} words on")
    kind = documents.schema[id_col].dataType.simpleString()
    texts = (documents.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text")))
    suffixes = stored(texts.withColumn("text", F.col("text").cast("binary"))
                      .mapInArrow(_sample(min_words), SUFFIX.format(id=kind)), "suffixes")
    again = suffixes.groupBy("seed").count().where("count > 1").select("seed")
    places = (suffixes.join(again, "seed", "left_semi")
              .groupBy("id", "version").agg(F.collect_set("place").alias("places")))
    texts = stored(texts.join(places, ["id", "version"]).dropDuplicates(["id", "version"]), "texts")
    order = ["seed", "passage", "id", "version", "place"]
    passages = texts.mapInArrow(_passages(min_words), PASSAGE.format(id=kind))
    compared = stored(passages.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _neighbours, f"{PASSAGE.format(id=kind)}, before_id {kind}, before_version long, before_place int"),
        "neighbours")

    # Two rows per task: the places where the sorted order was cut.
    edge = Window.orderBy(*order, "before_place")
    across = (compared.where("before_id is null")
              .select(*order, F.col("before_place").alias("mark"),
                      *[F.lag(c).over(edge).alias(f"before_{c}") for c in order])
              .where("mark is null and passage = before_passage").drop("mark", "before_seed", "before_passage"))
    seeds = (compared.where("before_id is not null").unionByName(across)
             .where("id != before_id or version != before_version or place != before_place")
             .groupBy("id", "version", "before_id", "before_version")
             .agg(F.collect_set(F.struct("place", "before_place")).alias("seeds")))
    seeds = stored(seeds, "seeds")
    texts = texts.drop("places")
    both = (seeds.join(texts, ["id", "version"])
            .join(texts.toDF("before_id", "before_version", "before"), ["before_id", "before_version"])
            .select("id", "before_id", "seeds", "text", "before"))
    return (both.mapInArrow(_extend(min_words), f"id {kind}, before_id {kind}, start int, stop int, n_words int")
            .groupBy("id", "start", "stop", "n_words").agg(F.max("before_id").alias("earlier_id"))
            .select(F.col("id").alias(id_col), "earlier_id", "start", "stop", "n_words"))
