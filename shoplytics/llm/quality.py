"""Document quality from a conditional random field over lines.

A linear-chain conditional random field labels each line good or bad.  Its
features are the shares of unusual characters and repeated words in the
line and in its two neighbours, and its transitions learn that good and bad lines come in
runs.  Forward and backward passes give each line's chance of being good;
their mean weighted by length, calibrated on labelled documents, is the
document's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.samples import sample_rows
from shoplytics.llm.storage import slices
from shoplytics.llm.words import WordHasher

TRAINING_DOCUMENTS = 4_000
TRAINING_LINES = 60
ROUNDS = 150
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"?-", b"!", b"|", b"#$%&*^~@", b"<>{}[]()=+_/\\`"]
FEATURES = 3 * (len(KINDS) + 1) + 1
# Short lines count as if this many ordinary bytes and words came with them.
ORDINARY_BYTES, ORDINARY_WORDS = 30, 4


def _kind_table() -> np.ndarray:
    table = np.full(256, len(KINDS))
    for kind, letters in enumerate(KINDS):
        table[list(letters)] = kind
    return table


class Lines(NamedTuple):
    """The non-blank lines of some documents: features, lengths in bytes and where documents start."""

    features: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray


def describe_lines(texts: Iterable[bytes | None]) -> Lines:
    """Shares of unusual characters and of words that repeat the one before, with those of both neighbours."""
    kinds, hasher, parts, lengths, starts = _kind_table(), WordHasher(), [], [], [0]
    n = len(KINDS) + 1
    for text in texts:
        data = np.frombuffer(text or b"", np.uint8)
        line = np.cumsum(data == 10)
        n_lines = int(line[-1]) + 1 if len(line) else 0
        counts = np.bincount(line * n + kinds[data], minlength=n * n_lines).reshape(-1, n)[:, :n - 1]
        spaces = hasher.is_space[data]
        word_line = line[np.flatnonzero(~spaces & np.append(True, spaces[:-1])[:len(spaces)])]
        words = hasher(text)
        repeats = np.bincount(word_line[1:][words[1:] == words[:-1]], minlength=n_lines)
        n_words, size = np.bincount(word_line, minlength=n_lines), np.bincount(line[~spaces], minlength=n_lines)
        own = np.column_stack([counts / (size + ORDINARY_BYTES)[:, None], repeats / (n_words + ORDINARY_WORDS)])
        own, size = own[size > 0], size[size > 0]
        around = np.pad(own, ((1, 1), (0, 0)), mode="edge") if len(own) else np.zeros((2, n))
        parts.append(np.hstack([own, around[:-2], around[2:], np.ones((len(own), 1))]))
        lengths.append(size)
        starts.append(starts[-1] + len(own))
    return Lines(np.concatenate(parts), np.concatenate(lengths), np.array(starts))


def _by_step(starts: np.ndarray) -> list[np.ndarray]:
    """For each place in a document, the rows of the lines at that place; longer documents come first."""
    counts = np.diff(starts)
    order = np.argsort(-counts, kind="stable")
    first, sizes = starts[:-1][order], counts[order]
    alive = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")
    return [first[:n] + step for step, n in enumerate(alive)]


def line_marginals(emission: np.ndarray, transition: np.ndarray,
                   starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of each line's label, and the expected count of each transition.

    ``emission`` holds the log potential of good over bad, ``transition``
    the potentials of a label after another.
    """
    steps, potential = _by_step(starts), np.column_stack([np.zeros(len(emission)), emission])
    potential = np.exp(potential - potential.max(1, keepdims=True))
    moves = np.exp(transition - transition.max())
    forward, backward, expected = potential.copy(), np.ones_like(potential), np.zeros((2, 2))
    for step, rows in enumerate(steps):
        if step:
            forward[rows] *= forward[steps[step - 1][:len(rows)]] @ moves
        forward[rows] /= forward[rows].sum(1, keepdims=True)
    for step in range(len(steps) - 1, 0, -1):
        rows = steps[step]
        before, message = steps[step - 1][:len(rows)], backward[rows] * potential[rows]
        backward[before] = message @ moves.T
        backward[before] /= backward[before].sum(1, keepdims=True)
        both = forward[before][:, :, None] * moves * message[:, None, :]
        expected += (both / both.sum((1, 2), keepdims=True)).sum(0)
    marginal = forward * backward
    return marginal / marginal.sum(1, keepdims=True), expected


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1])
        weights += np.linalg.solve(hessian, x.T @ (y - p) - penalty * weights)
    return weights


class QualityModel(NamedTuple):
    weights: np.ndarray
    transition: np.ndarray
    calibration: np.ndarray
    empty_score: float

    def score(self, texts: Iterable[bytes | None]) -> np.ndarray:
        """The chance that each text is good; texts without a line get the share of good ones in training."""
        lines = describe_lines(texts)
        good = line_marginals(lines.features @ self.weights, self.transition, lines.starts)[0][:, 1]
        share = good_share(good, lines)
        x = np.column_stack([share, np.ones(len(share))])
        scores = 1 / (1 + np.exp(-np.clip(x @ self.calibration, -30, 30)))
        return np.where(np.diff(lines.starts) > 0, scores, self.empty_score)


def good_share(good: np.ndarray, lines: Lines) -> np.ndarray:
    """The mean chance of a document's lines, weighted by their lengths."""
    sums = [np.concatenate([[0], np.cumsum(x)])[lines.starts] for x in (good * lines.lengths, lines.lengths)]
    return np.diff(sums[0]) / np.maximum(np.diff(sums[1]), 1)


def fit(texts: list[bytes | None], labels: np.ndarray) -> QualityModel:
    """Fit the field and its calibration on whole documents with labels 0 and 1.

    Lines take their document's label at first.  Lines of bad documents
    that a first model finds clearly good are then taken as good, as bad
    documents may hold good lines too.  Without both labels, or without
    any line, every score is the share of good documents.
    """
    lines = describe_lines(texts)
    if len(set(labels.tolist())) < 2 or not len(lines.lengths):
        rate = float(labels.mean()) if len(labels) else 0.5
        return QualityModel(np.zeros(FEATURES), np.zeros((2, 2)), np.array([0.0, np.log((rate + 1e-3) / (1 - rate + 1e-3))]), rate)
    document = np.repeat(np.arange(len(texts)), np.diff(lines.starts))
    target = labels[document].astype(float)
    weights = _logistic(lines.features, target, 1.0)
    own = lines.features @ weights
    target = np.where((target == 0) & (own > np.median(own[target == 1])), 1.0, target)
    weights, transition = _logistic(lines.features, target, 1.0), np.zeros((2, 2))
    inner = np.flatnonzero(document[1:] == document[:-1])
    seen = np.zeros((2, 2))
    np.add.at(seen, (target[inner].astype(int), target[inner + 1].astype(int)), 1)
    speed = [np.zeros_like(weights), np.zeros_like(transition)]
    for _ in range(ROUNDS):
        marginal, expected = line_marginals(lines.features @ weights, transition, lines.starts)
        slopes = (lines.features.T @ (target - marginal[:, 1]) - weights, seen - expected - transition)
        for i, (slope, values) in enumerate(zip(slopes, (weights, transition))):
            speed[i] = 0.9 * speed[i] + slope / len(target)
            values += 0.2 * speed[i]
    marginal, _ = line_marginals(lines.features @ weights, transition, lines.starts)
    share, filled = good_share(marginal[:, 1], lines), np.diff(lines.starts) > 0
    calibration = _logistic(np.column_stack([share, np.ones(len(share))])[filled], labels[filled].astype(float), 0.01)
    return QualityModel(weights, transition, calibration, float(labels.mean()))


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", rows: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on up to ``rows`` labelled documents; of long ones, on ``TRAINING_LINES`` consecutive filled lines.

    Fails if there are documents but none has a label.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, label_col)
    sample = sample_rows(documents.select(id_col, text_col), known, id_col, rows)
    lines = F.filter(F.split(text_col, "\n"), lambda line: F.trim(line) != "")
    first = 1 + F.pmod(F.xxhash64(id_col), F.greatest(F.size(lines) - TRAINING_LINES + 1, F.lit(1)))
    text = (F.when(F.size(lines) > TRAINING_LINES, F.array_join(F.slice(lines, first.cast("int"), TRAINING_LINES), "\n"))
            .otherwise(F.col(text_col)))
    found = sample.select(text.cast("binary").alias("text"), F.col(label_col).alias("label"),
                          id_col).toPandas().sort_values(id_col)
    if found.empty and not documents.isEmpty():
        raise ValueError("no document has a quality label to learn from")
    return fit([bytes(t) if t is not None else None for t in found["text"]], found["label"].to_numpy(dtype=np.int64))


def _scorer(model: QualityModel) -> Callable:
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 400):
            scores = model.score(batch.columns[-1].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)],
                                             [*batch.schema.names[:-1], "score"])
    return score


def score_documents(documents: DataFrame, model: QualityModel, text_col: str = "text",
                    score_col: str = "score") -> DataFrame:
    """Add the chance, from 0 to 1, that each whole text is good.

    All rows and columns stay; a column already called ``score_col`` is
    replaced.  Null, empty and blank texts get the share of good documents
    in training.  Only the text counts, so repeated rows score alike.  An
    empty table gives an empty result.
    """
    kept = documents.select(*[F.col(f"`{c}`") for c in documents.columns if c != score_col])
    given = kept.select("*", documents[text_col].cast("binary").alias("_given"))
    return given.mapInArrow(_scorer(model), kept.schema.add("_score", "double")).withColumnRenamed("_score", score_col)
