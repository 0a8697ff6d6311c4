"""Removing runs of lines that an earlier document, or an earlier part of the same one, holds.

Each document becomes a list of line hashes.  Winnowing hashes every
``GRAM`` consecutive lines and keeps the smallest hash of every window as
a fingerprint, so two documents that share ``GRAM + WINDOW - 1`` lines in
a row share a fingerprint for certain.  One or two lines of ``LONG_WORDS``
words or more are fingerprints too, and so is a whole text of one or two
lines.  Every fingerprint is matched with
its first place in the corpus, the match is extended line by line both
ways, and the later run is deleted.  The first copy of a run always stays.

The first place may hold less of a run than another earlier copy.  So the
three-line grams across both ends of a deleted run are looked up among all
grams, and where one stands earlier the run grows from there, until no end
moves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.storage import stored

GRAM = 2
WINDOW = 2
LONG_WORDS = 10


def _count_words(line: Column) -> Column:
    trimmed = F.trim(line)
    return F.when(trimmed == "", 0).otherwise(F.length(trimmed) - F.length(F.translate(trimmed, " ", "")) + 1)


def _winnowed(lines: Column) -> Column:
    """The smallest gram of each window of grams with its place, from 0; null for fewer lines than a window spans."""
    grams = F.transform(F.sequence(F.lit(0), F.size(lines) - GRAM),
                        lambda i: F.xxhash64(*[F.get(lines, i + k) for k in range(GRAM)]))
    windows = F.transform(
        F.sequence(F.lit(0), F.size(lines) - GRAM - WINDOW + 1),
        lambda i: F.struct(*[F.get(grams, i + k).alias(f"g{k}") for k in range(WINDOW)], i.alias("i")))
    smallest = F.transform(windows, lambda w: F.least(*[
        F.struct(w[f"g{k}"].alias("gram"), (w["i"] + k).alias("place")) for k in range(WINDOW)]))
    return F.when(F.size(lines) >= GRAM + WINDOW - 1, smallest)


def _long(lines: Column, words: Column, size: int) -> Column:
    """Every ``size`` consecutive lines that hold ``LONG_WORDS`` words together."""
    places = F.filter(F.sequence(F.lit(0), F.size(lines) - 1),
                      lambda i: sum(F.get(words, i + k) for k in range(size)) >= LONG_WORDS)
    return F.transform(places, lambda i: F.struct(
        F.xxhash64(*[F.get(lines, i + k) for k in range(size)]).alias("gram"), i.alias("place")))


def _fingerprints(lines: Column, words: Column) -> Column:
    """``(gram, place)`` of all lines from which a repeated run is found."""
    whole = F.when((F.size(lines) < GRAM + WINDOW - 1) & F.exists(words, lambda n: n > 0),
                   F.array(F.struct(F.xxhash64(F.lit("whole"), lines).alias("gram"), F.lit(0).alias("place"))))
    found = F.array(_winnowed(lines), _long(lines, words, 1), _long(lines, words, 2), whole)
    return F.array_distinct(F.flatten(F.filter(found, lambda x: x.isNotNull())))


def _extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From matches ``(place, first_place)`` of two documents, the later one's repeated lines."""
    for batch in batches:
        found = []
        for same, matches, later, first in zip(*(c.to_pylist() for c in batch.columns[2:])):
            gone: set[int] = set()
            done: set[tuple[int, int]] = set()
            for match in matches:
                a, b = match["place"], match["first_place"]
                if (a, b) in done:
                    continue
                while b and (a - 1 > b - 1 or not same) and a and later[a - 1] == first[b - 1]:
                    a, b = a - 1, b - 1
                while a < len(later) and b < len(first) and later[a] == first[b]:
                    gone.add(a)
                    done.add((a, b))
                    a, b = a + 1, b + 1
            found.append(sorted(gone))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(found, pa.list_(pa.int32()))], ["id", "version", "gone"])


def _ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Three lines in a row of which some are deleted and some are not, with their place."""
    for batch in batches:
        for i in range(batch.num_rows):
            lines = batch.column("lines")[i].values.to_numpy(zero_copy_only=False)
            deleted = np.zeros(len(lines), np.int64)
            deleted[batch.column("gone")[i].values.to_numpy(zero_copy_only=False)] = 1
            covered = deleted[:-2] + deleted[1:-1] + deleted[2:]
            at = np.flatnonzero((covered > 0) & (covered < 3))
            own = [pa.array([batch.column(c)[i].as_py()] * len(at), batch.schema.field(c).type) for c in ("id", "version")]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(at, pa.int32()), *(pa.array(lines[at + k]) for k in range(3))],
                ["id", "version", "place", "a", "b", "c"])


def _deleted(matches: DataFrame, lines: DataFrame) -> DataFrame:
    """``(id, version, gone)`` from places whose lines stand at ``first`` too, extended both ways.

    Line tables grow with the corpus, so they are never sent to every task.
    """
    paired = (matches.groupBy("id", "version", F.col("first.id").alias("first_id"),
                              F.col("first.version").alias("first_version"))
              .agg(F.collect_list(F.struct("place", F.col("first.place").alias("first_place"))).alias("matches")))
    earlier = lines.toDF("first_id", "first_version", "first_lines")
    pairs = (stored(paired, "line-matches").join(lines.hint("merge"), ["id", "version"])
             .join(earlier.hint("merge"), ["first_id", "first_version"])
             .select("id", "version", ((F.col("id") == F.col("first_id"))
                                       & (F.col("version") == F.col("first_version"))).alias("same"),
                     "matches", "lines", "first_lines"))
    kind = lines.schema["id"].dataType.simpleString()
    return _merged(pairs.mapInArrow(_extend, f"id {kind}, version long, gone array<int>"))


def _merged(gone: DataFrame) -> DataFrame:
    return (gone.groupBy("id", "version")
            .agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone")))


def _grown(gone: DataFrame, lines: DataFrame) -> DataFrame:
    """What an earlier copy of the grams across the ends of deleted runs adds to them."""
    kind = lines.schema["id"].dataType.simpleString()
    ends = stored(gone.join(lines.hint("merge"), ["id", "version"])
                  .mapInArrow(_ends, f"id {kind}, version long, place int, a long, b long, c long"), "run-ends")
    grams = (lines.where(F.size("lines") > 2)
             .select("id", "version", "lines", F.explode(F.sequence(F.lit(0), F.size("lines") - 3)).alias("place"))
             .select("id", "version", "place", *[F.get("lines", F.col("place") + k).alias(c) for k, c in enumerate("abc")]))
    first = (grams.join(ends.select("a", "b", "c").distinct(), ["a", "b", "c"]).groupBy("a", "b", "c")
             .agg(F.min(F.struct("id", "version", "place")).alias("first")))
    return _deleted(ends.join(first, ["a", "b", "c"]).where(F.struct("id", "version", "place") > F.col("first")), lines)


def repeated_lines(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, version, gone)``: the lines, numbered from 0, that each document repeats from before it.

    ``version`` is a hash of the text, which keeps apart rows that share an id.
    """
    lines = stored(documents.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
                   .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                           F.transform(F.split(text_col, "\n"), lambda x: F.xxhash64(x)).alias("lines"),
                           F.transform(F.split(text_col, "\n"), _count_words).alias("words"))
                   .dropDuplicates(["id", "version"]), "line-hashes")
    places = (lines.select("id", "version", F.explode(_fingerprints(F.col("lines"), F.col("words"))).alias("f"))
              .select("id", "version", "f.gram", "f.place"))
    places, lines = stored(places, "fingerprints"), lines.drop("words")
    first = (places.groupBy("gram")
             .agg(F.min(F.struct("id", "version", "place")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    matches = places.join(first.hint("merge"), "gram").where(F.struct("id", "version", "place") > F.col("first"))
    gone = stored(_deleted(matches, lines), "repeated-lines")
    fresh = gone
    # Every document that comes back has lost another line, so this ends.
    while not (more := stored(_grown(fresh, lines), "longer-runs")).isEmpty():
        gone = stored(_merged(gone.unionByName(more)), "repeated-lines")
        fresh = gone.join(more.select("id", "version"), ["id", "version"], "left_semi")
    return gone


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        count_col: str = "lines_removed") -> DataFrame:
    """Delete the lines that repeat a run of lines from earlier in the corpus.

    A run has three lines or ``LONG_WORDS`` words at least, or is the whole
    text of both documents.  Documents are ordered by id.  Returns the input's columns with the
    remaining text and adds the number of removed lines; a column already
    called ``count_col`` is replaced.  A text whose lines all go becomes
    empty.  Null and empty texts, and rows with a null id, stay as they
    are.  Repeated rows are one document and lose the same lines.  An
    empty table gives an empty result.
    """
    gone = repeated_lines(documents, id_col, text_col).toDF("_gone_id", "_gone_version", "_gone")
    left = F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains("_gone", i))
    columns = [F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n")).alias(text_col)
               if c == text_col else F.col(f"`{c}`") for c in documents.columns if c != count_col]
    return (documents.join(gone.hint("merge"), (F.col(id_col) == F.col("_gone_id"))
                           & (F.xxhash64(text_col) == F.col("_gone_version")), "left")
            .select(*columns, F.coalesce(F.size("_gone"), F.lit(0)).alias(count_col)))
