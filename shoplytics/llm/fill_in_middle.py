"""Fill-in-the-middle training texts by rotating blocks in place.

Two cuts hashed from a document's id split its text into prefix, middle
and suffix.  Sentinels are inserted at the cuts in one byte buffer, and
the suffix then changes places with what stands before it by three
reversals, which need no second copy of the text.  The same rotation the
other way round, with the sentinels taken out, gives back the exact text.

Everything works on UTF-8 bytes, so a text comes back byte for byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.llm.storage import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
_SWAP_BYTES = 1 << 16


class Form(NamedTuple):
    """How a text is rewritten; the lengths are in characters and null for a plain text."""

    name: str
    prefix_chars: int | None = None
    middle_chars: int | None = None


def _reverse(buffer: bytearray, start: int, stop: int) -> None:
    """Reverse a stretch of the buffer by swapping bounded pieces from both ends."""
    while stop - start > 1:
        size = min(_SWAP_BYTES, (stop - start) // 2)
        left = buffer[start:start + size]
        buffer[start:start + size] = buffer[stop - size:stop][::-1]
        buffer[stop - size:stop] = left[::-1]
        start, stop = start + size, stop - size


def rotate(buffer: bytearray, start: int, cut: int, stop: int) -> None:
    """Exchange the blocks ``start:cut`` and ``cut:stop``: reverse each, then both together."""
    _reverse(buffer, start, cut)
    _reverse(buffer, cut, stop)
    _reverse(buffer, start, stop)


def count_characters(text: bytes) -> int:
    """Code points: all bytes but those that continue one."""
    return len(text.decode("utf-8", "surrogateescape"))


def byte_cuts(text: bytes, first: int, second: int) -> tuple[int, int]:
    """The byte positions after ``first`` and after ``second`` characters."""
    characters = text.decode("utf-8", "surrogateescape")
    start = len(characters[:first].encode("utf-8", "surrogateescape"))
    return start, start + len(characters[first:second].encode("utf-8", "surrogateescape"))


def choose_form(identity: str, text: bytes, n: int, seed: int, plain_percent: int, spm_percent: int) -> Form:
    """The form and cuts that the id and the seed draw for a text of ``n`` characters."""
    drawn = hashlib.sha256(f"{seed}:{identity}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or h3 % 100 >= 100 - plain_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return Form(PLAIN)
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    return Form(SUFFIX_FIRST if h4 % 100 < spm_percent else PREFIX_FIRST, first, second - first)


def transform(text: bytes, form: Form) -> bytearray:
    """The text in its form."""
    buffer = bytearray(text)
    if form.name == PLAIN:
        return buffer
    start, stop = byte_cuts(text, form.prefix_chars, form.prefix_chars + form.middle_chars)
    buffer[stop:stop] = SUFFIX
    buffer[start:start] = MIDDLE
    buffer[:0] = PREFIX
    kept = 0 if form.name == SUFFIX_FIRST else len(PREFIX) + start
    rotate(buffer, kept, len(PREFIX) + len(MIDDLE) + stop, len(buffer))
    return buffer


def restore(output: bytes, form: str) -> bytearray:
    """The exact text behind an output of :func:`transform`, from the output and its form's name."""
    buffer = bytearray(output)
    if form == PLAIN:
        return buffer
    moved = buffer.index(SUFFIX)
    behind = buffer.index(PREFIX if form == SUFFIX_FIRST else MIDDLE, moved)
    rotate(buffer, moved, behind, len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(mark)
        del buffer[at:at + len(mark)]
    return buffer


def _transformer(seed: int, plain_percent: int, spm_percent: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns: list[list] = [[] for _ in range(5)]
            for identity, text in zip(batch.column(1), batch.column(2)):
                text = text.as_py() or b""
                n = count_characters(text)
                form = choose_form(identity.as_py() or "", text, n, seed, plain_percent, spm_percent)
                for column, value in zip(columns, (n, *form, bytes(transform(text, form)))):
                    column.append(value)
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)],
                                             ["row", "n", "form", "prefix_chars", "middle_chars", "output"])
    return run


def _restorer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = [bytes(restore(output.as_py(), form.as_py())) if output.is_valid and form.is_valid else None
                 for output, form in zip(batch.column(1), batch.column(2))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["row", "restored"])


def _mapped(table: DataFrame, run: Callable, given: list, added: T.StructType) -> DataFrame:
    """``table`` with the columns ``added`` that ``run`` makes of ``given``; they replace any of the same name."""
    kept = [F.col(f"`{c}`") for c in table.columns if c not in added.fieldNames()]
    row = F.struct(*kept) if kept else F.struct(F.lit(0).alias("_none"))
    packed = table.select(row.alias("row"), *given)
    made = packed.mapInArrow(run, T.StructType([packed.schema["row"], *added.fields]))
    return made.select(*(["row.*"] if kept else []), *added.fieldNames())


def fill_in_middle(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Rewrite whole texts so that a model learns to fill in their middle.

    Adds ``n`` (the text's characters), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``; columns of these names are replaced,
    all others and all rows stay.  ``psm`` puts the suffix before the
    middle, ``spm`` puts it first of all, and ``plain`` leaves the text as
    it is: ``plain_percent`` of the texts, those that are null or empty
    and those that hold a sentinel.  Rows with equal ids and texts come
    out alike, and null ids are one id.  An empty table gives an empty
    result.
    """
    added = T.StructType().add("n", "long").add("form", "string").add("prefix_chars", "long").add(
        "middle_chars", "long").add("output", "binary")
    made = _mapped(documents, _transformer(seed, plain_percent, spm_percent),
                   [F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("binary").alias("given")], added)
    return made.withColumn("output", F.col("output").cast("string"))


def restored_texts(transformed: DataFrame, output_col: str = "output", form_col: str = "form") -> DataFrame:
    """Add ``restored``, the exact text behind each output; null where output or form is null."""
    made = _mapped(transformed, _restorer, [F.col(output_col).cast("binary").alias("output"),
                                            F.col(form_col).alias("form")], T.StructType().add("restored", "binary"))
    return made.withColumn("restored", F.col("restored").cast("string"))
