"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

Two bytes that are neighbours in no token of the vocabulary can never be
merged, so a word is certain to be cut between them.  Each fragment
between such cuts is encoded on its own and the results are put together,
which gives the same ids as encoding the word at once while long runs
fall apart into short pieces that repeat and are remembered.

The vocabulary file is the JSON form with an end-of-word suffix: texts are
composed (NFC), lower-cased and split into words; white space is dropped.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.llm.storage import slices

CACHED_RUNS, CACHED_LETTERS = 250_000, 50
# Up to so many symbols, a search through all pairs is quicker than a heap.
SHORT, UNJOINED = 60, 1 << 40


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next free one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class _Known(dict[str, tuple[int, ...]]):
    """Remembers the ids of short strings, and works out those it lacks."""

    def __init__(self, work: Callable[[str], tuple[int, ...]]) -> None:
        super().__init__()
        self.work = work

    def __missing__(self, text: str) -> tuple[int, ...]:
        ids = self.work(text)
        if len(text) <= CACHED_LETTERS:
            if len(self) >= CACHED_RUNS:
                self.clear()
            self[text] = ids
        return ids


class Tokenizer:
    """A vocabulary with its merge order, its certain cuts and the words seen so far."""

    def __init__(self, description: str) -> None:
        parts = json.loads(description)
        model = parts["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.order = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.letters = _byte_letters()
        inside = {token.removesuffix(self.suffix) for token in self.ids}
        self.neighbours = {a + b for token in inside for a, b in zip(token, token[1:])}
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.added = added
        self.tokens = {i: t for t, i in chain(self.ids.items(), added.items())}
        longest_first = sorted(added, key=len, reverse=True)
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        split = next(p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.known_words, self.known_runs = _Known(self._word_ids), _Known(self._run_ids)

    def fragments(self, word: str) -> list[str]:
        """Cut a word, written in byte letters, between letters that no token holds side by side."""
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.neighbours]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])] if cuts else [word]

    def merge(self, symbols: list[str]) -> list[int]:
        """Join neighbouring symbols, always the pair earliest in the merge order and leftmost."""
        if len(symbols) > SHORT:
            return self._merge_long(symbols)
        ranks = list(map(self.order.get, zip(symbols, symbols[1:]), repeat(UNJOINED)))
        while ranks and (rank := min(ranks)) != UNJOINED:
            i = ranks.index(rank)
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = self.order.get((symbols[i - 1], symbols[i]), UNJOINED)
            if i < len(ranks):
                ranks[i] = self.order.get((symbols[i], symbols[i + 1]), UNJOINED)
        return list(map(self.ids.__getitem__, symbols))

    def _merge_long(self, symbols: list[str]) -> list[int]:
        """The same with a heap, whose time hardly grows faster than the number of symbols."""
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        order = self.order
        heap = [(rank, i) for i, pair in enumerate(zip(symbols, symbols[1:]))
                if (rank := order.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if j >= len(symbols) or order.get((symbols[i], symbols[j])) != rank:
                continue
            symbols[i], symbols[j], after[i] = symbols[i] + symbols[j], "", after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(symbols):
                    new = order.get((symbols[left], symbols[after[left]]))
                    if new is not None:
                        heapq.heappush(heap, (new, left))
        return [self.ids[s] for s in symbols if s]

    def _word_ids(self, word: str) -> tuple[int, ...]:
        if not (word.isascii() and word.isprintable()):
            word = "".join([self.letters[b] for b in word.encode()])
        pieces = list(map(list, self.fragments(word)))
        pieces[-1][-1] += self.suffix
        return tuple(chain.from_iterable(map(self.merge, pieces)))

    def _run_ids(self, run: str) -> tuple[int, ...]:
        """The ids of all words in a run of text between two spaces."""
        return tuple(chain.from_iterable(map(self.known_words.__getitem__, self.words.findall(run))))

    def encode(self, text: str) -> list[int]:
        """The ids of a text; added tokens in it stand for themselves."""
        ids: list[int] = []
        for part in self.added_pattern.split(text) if self.added_pattern else [text]:
            if part in self.added:
                ids.append(self.added[part])
            elif part:
                # A capital sigma becomes the same letter everywhere, also at a word's end.
                plain = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3").lower()
                ids.extend(chain.from_iterable(map(self.known_runs.__getitem__, plain.split(" "))))
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens joined by spaces, in byte letters and with their word ends."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def tokenizer_of(description: str) -> Tokenizer:
    """The tokenizer of a vocabulary, which a worker keeps with its known words for later tasks."""
    return Tokenizer(description)


def read_vocabulary(path: str) -> str:
    """The description in a vocabulary file, which is then sent along with the tasks."""
    return Path(path).read_text(encoding="utf-8")


def _with_column(batch: pa.RecordBatch, values: pa.Array, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], values], [*batch.schema.names[:-1], name])


def _apply(table: DataFrame, source: str, target: str, kind: T.DataType, work: Callable) -> DataFrame:
    """Add a column computed from ``source`` by a function of Arrow batches whose last column it is."""
    kept = [F.col(f"`{c}`") for c in table.columns if c != target]
    given = table.select(*kept, F.col(f"`{source}`").alias("_given"))
    schema = table.select(*kept).schema.add(target, kind)
    return given.mapInArrow(work, schema)


def encode(documents: DataFrame, vocabulary: str, text_col: str = "text",
           ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array of integers.

    ``vocabulary`` is the content of a vocabulary file.  All rows and
    columns stay; a column already called ``ids_col`` is replaced.  Null
    and empty texts have no tokens and get an empty array.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(shared.value)
        for batch in slices(batches):
            ids, ends = array("i"), [0]
            for text in batch.columns[-1]:
                ids.extend(tokenizer.encode(text.as_py() or ""))
                ends.append(len(ids))
            flat = pa.array(np.frombuffer(ids, np.int32) if ids else np.empty(0, np.int32))
            yield _with_column(batch, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), ids_col)
    return _apply(documents, text_col, ids_col, T.ArrayType(T.IntegerType()), work)


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "token_ids",
           text_col: str = "decoded") -> DataFrame:
    """Add the decoded text of each array of token ids; null and empty arrays give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(shared.value)
        for batch in slices(batches):
            texts = [tokenizer.decode(ids.values.to_numpy().tolist() if ids.is_valid else [])
                     for ids in batch.columns[-1]]
            yield _with_column(batch, pa.array(texts, pa.string()), text_col)
    return _apply(encoded, ids_col, text_col, T.StringType(), work)
