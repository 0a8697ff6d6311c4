"""Personal data in texts: strict formats, and boosted trees for what looks like them.

E-mail addresses, IP addresses, card numbers and phone numbers in their
strict formats are always found.  Generous patterns propose further,
overlapping spans.  Boosted trees score these by their format and the
words before them, and those above a threshold calibrated for each kind
are added where they do not overlap a span already chosen.  The trees
learn from the strict spans in a sample of the documents, rewritten in
looser formats where they stand, and from dates, article numbers and
ordinary words put in the same places.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.samples import sample_rows
from shoplytics.llm.storage import slices
from shoplytics.llm.trees import BoostedTrees, fit_trees

KINDS = ["email", "ip", "card", "phone"]
TRAINING_DOCUMENTS = 4_000
WANTED_PRECISION = 0.99
SPANS = "array<struct<kind:string,start:int,stop:int,strict:boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9A-Za-z])[(+]?[0-9](?:[ ().\-/]{0,2}[0-9]){6,}+")
_SPELLED_AT = re.compile(r"[(\[]at[)\]]", re.I)
_SPELLED_SITE = re.compile(r" ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++", re.I)
_CONTEXT = [re.compile(p, re.I) for p in (r"mail|contact|write", r"\bip\b|host|server|address",
                                          r"card|visa|credit|pay", r"phone|tel|call|fax|mobile")]


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(number)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans in their strict formats, by kind and then by place."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text)
              if 16 <= len(number := digits(m[0])) <= 19 and luhn(number)]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15]


def _spelled_mails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses with a spelled-out sign, each looked for around its sign, so that long words cost nothing."""
    done = 0
    for sign in _SPELLED_AT.finditer(text):
        stop = start = sign.start() - (text[sign.start() - 1:sign.start()] == " ")
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        site = _SPELLED_SITE.match(text, sign.end()) if start < stop else None
        if site:
            done = site.end()
            yield start, done


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Spans that may be personal data; every number is proposed as each kind that has digits."""
    found = [("email", *span) for span in _spelled_mails(text)]
    return found + [(kind, *m.span()) for m in _NUMBER.finditer(text) for kind in KINDS[1:]]


def describe(text: str, kind: str, start: int, stop: int) -> list[float]:
    """Format and context of a candidate as numbers."""
    span, number = text[start:stop], digits(text[start:stop])
    groups = [len(g) for g in re.findall("[0-9]+", span)] or [0]
    before = text[max(0, start - 25):start]
    ending = len(span) - len(span.rstrip(ascii_letters))
    return [KINDS.index(kind), ending, span.count(". "), span.lower().count("dot"), len(span), len(number), len(groups), groups[0], groups[-1], max(groups),
            luhn(number), *(span.count(c) for c in "+(.- /@"),
            *(bool(p.search(before)) for p in _CONTEXT), text[stop:stop + 1].isalnum()]


class PersonalDataModel(NamedTuple):
    trees: BoostedTrees
    thresholds: dict[str, float]

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """All spans by kind and place, each with whether its format is strict."""
        chosen = [(*span, True) for span in strict_spans(text)]
        proposed = candidates(text)
        if proposed:
            taken = bytearray(len(text))
            for _, start, stop, _ in chosen:
                taken[start:stop] = b"\1" * (stop - start)
            scores = self.trees.predict(np.array([describe(text, *c) for c in proposed], dtype=float))
            for score, (kind, start, stop) in sorted(zip(scores.tolist(), proposed), reverse=True):
                if score >= self.thresholds[kind] and taken.find(1, start, stop) < 0:
                    taken[start:stop] = b"\1" * (stop - start)
                    chosen.append((kind, start, stop, False))
        return sorted(chosen, key=lambda span: (KINDS.index(span[0]), span[1]))


def fit(rows: np.ndarray, labels: np.ndarray) -> PersonalDataModel:
    """Fit trees on half of the candidates and set each kind's threshold on the other half."""
    if not labels.any():
        return PersonalDataModel(BoostedTrees(0.0, []), dict.fromkeys(KINDS, 2.0))
    half = np.arange(len(labels)) % 2 == 0
    trees = fit_trees(rows[half], labels[half])
    scores, thresholds = trees.predict(rows[~half]), {}
    for i, kind in enumerate(KINDS):
        own = rows[~half][:, 0] == i
        right, score = labels[~half][own], scores[own]
        precise = [t for t in np.arange(0.5, 1, 0.02)
                   if (score >= t).any() and right[score >= t].mean() >= WANTED_PRECISION]
        thresholds[kind] = float(precise[0]) if precise else 2.0
    return PersonalDataModel(trees, thresholds)


def loose_formats(kind: str, span: str) -> list[str]:
    """A strict span as people also write it, outside the strict formats."""
    number, groups = digits(span), re.findall("[0-9]+", span)
    if kind == "email":
        name, _, site = span.partition("@")
        return [f"{name} (at) {site.replace('.', ' (dot) ')}", f"{name} [at] {site.replace('.', ' [dot] ')}",
                f"{name}(at){site}", f"{name} [at] {site}"]
    if kind == "ip":
        return [". ".join(groups)]
    if kind == "card":
        return [mark.join(re.findall("[0-9]{1,4}", number)) for mark in (".", "/", "  ")]
    local = groups[1:] if len(groups) > 2 and len("".join(groups[1:])) >= 7 else groups
    return [span.lstrip("+"), *(mark.join(x) for x in (groups, local) for mark in " -./"),
            *([f"({local[0]}) {'-'.join(local[1:])}"] if len(local) > 1 else [])]


def harmless(kind: str, span: str, before: str) -> list[str]:
    """What looks like personal data but is none, made from a strict span or the words before it."""
    if kind == "email":
        found = re.findall("[A-Za-z]+", before)[-3:]
        return [f"{found[0]} (at) {found[1]}. {found[2].capitalize()}"] if len(found) == 3 else []
    n = (digits(span) * 4)[:13]
    year, month, day = 1950 + int(n[-2:]), 1 + int(n[-3:]) % 12, 1 + int(n[-4:]) % 28
    return [f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{day:02}/{month:02}/{year}",
            f"{year}-{month:02}-{day:02} {int(n[:2]) % 24:02}.{int(n[2:4]) % 60:02}", f"{year}-{year + 1}",
            f"978-{n[0]}-{n[1:3]}-{n[3:9]}-{n[9]}", n[:7], n[:10], n]


def examples(text: str) -> Iterator[tuple[list[float], float]]:
    """Descriptions of candidates that rewritten strict spans give, and whether each is right."""
    for kind, start, stop in strict_spans(text):
        before, after, span = text[max(0, start - 40):start], text[stop:stop + 10], text[start:stop]
        written = [(x, True) for x in loose_formats(kind, span)] + [(x, False) for x in harmless(kind, span, before)]
        for form, personal in written:
            changed, end = before + form + after, len(before) + len(form)
            for found in candidates(changed):
                if found[1] < end and found[2] > len(before):
                    # A bracket or sign at the edge may belong to the span or not.
                    same = changed[found[1]:found[2]].strip("(+ ") == form.strip("(+ ")
                    yield describe(changed, *found), float(personal and same and found[0] == kind)


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [x for text in batch.column(0).to_pylist() for x in examples(text)]
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.list_(pa.float64())),
                                          pa.array([y for _, y in found], pa.float64())], ["features", "label"])


def train(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          rows: int = TRAINING_DOCUMENTS) -> PersonalDataModel:
    """Fit on the strict spans in up to ``rows`` documents."""
    ids = documents.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(id_col)
    sample = sample_rows(documents.select(id_col, text_col), ids, id_col, rows).select(text_col)
    found: pd.DataFrame = (sample.where(F.col(text_col).isNotNull())
                           .mapInArrow(_examples, "features array<double>, label double")
                           .orderBy("features", "label").toPandas())
    return fit(np.array(found["features"].tolist(), dtype=float), found["label"].to_numpy())


def _finder(model: PersonalDataModel) -> Callable:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()),
                               ("strict", pa.bool_())]))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = [[dict(zip(("kind", "start", "stop", "strict"), s)) for s in model.spans(text.as_py() or "")]
                     for text in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, kind)],
                                             [*batch.schema.names[:-1], "_spans"])
    return find


def find_personal_data(documents: DataFrame, model: PersonalDataModel, text_col: str = "text",
                       spans_col: str = "personal_data") -> DataFrame:
    """Add the spans of personal data in each whole text, by kind and then by place.

    A span has its ``kind``, ``start`` and ``stop`` in characters (end
    exclusive) and whether its format is ``strict``.  All rows and columns
    stay; a column already called ``spans_col`` is replaced.  Null and
    empty texts have no spans, repeated rows get the same ones, and an
    empty table gives an empty result.
    """
    kept = documents.select(*[F.col(f"`{c}`") for c in documents.columns if c != spans_col])
    given = kept.select("*", documents[text_col].alias("_given"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), f"_spans {SPANS}"])
    return given.mapInArrow(_finder(model), schema).withColumnRenamed("_spans", spans_col)
