"""Near-duplicate documents by SuperMinHash signatures, banding and exact checks.

A signature slot keeps the smallest ``rank + uniform`` value that any
shingle of the document throws into it.  A shingle visits the slots in a
random order and adds its step number, so its ranks in different slots
are correlated and all slots fill evenly: the estimate varies less than
with independent hashes, and once every slot holds a value below the next
step, no later step can lower one and the document is done.

Documents with equal shingle sets are grouped first.  Bands of equal
slots then name candidates, full shingle sets confirm them, and
union-find groups the links.  A band bucket does not expand to all its
pairs: one member is compared with the rest, which joins up a group of near
copies.  Members left outside meet the others in blocks, where one count
over the shingles of a whole block gives their similarities, and only the
best match with each other group becomes a row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.components import connected_components
from shoplytics.llm.storage import slices, stored
from shoplytics.llm.words import WordHasher, mix, shingle_hashes, words_of

_STEP = np.uint64(0x9E3779B97F4A7C15)
BLOCK_ROWS = 256


def superminhash(shingles: np.ndarray, slots: int) -> np.ndarray:
    """The signature of a non-empty array of distinct 64-bit shingle hashes.

    Steps are taken a few at a time, as many as should fill all slots.
    """
    lowest, rows = np.full(slots, np.inf), np.arange(len(shingles))
    order, first = None, np.zeros(len(rows), np.int64)
    at_once = max(1, min(slots, math.ceil(slots * math.log(slots + 1) / len(rows))))
    for start in range(0, slots, at_once):
        steps = np.arange(start, min(start + at_once, slots), dtype=np.uint64)
        drawn = mix(shingles + (steps[:, None] + np.uint64(1)) * _STEP)
        value = (drawn >> np.uint64(24)) * 2.0 ** -40 + steps[:, None]
        pick = ((drawn & np.uint64(0xFFFFFF)) * (np.uint64(slots) - steps)[:, None] >> np.uint64(24))
        slot = pick.astype(np.int64) + steps.astype(np.int64)[:, None]
        if start == 0 and len(steps) == 1:
            first = slot[0]
        else:
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.int16), (len(rows), 1))
                order[rows, first] = 0
            for step, chosen in zip(steps.tolist(), slot):
                picked = order[rows, chosen]
                order[rows, chosen] = order[:, step]
                chosen[:] = picked
        np.minimum.at(lowest, slot.ravel(), value.ravel())
        if lowest.max() < start + len(steps):
            break
    return lowest


def band_hashes(signatures: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit hash per signature and band of consecutive slots, unlike those of other bands."""
    parts = signatures.view(np.uint64).reshape(len(signatures), bands, -1)
    total = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for slot in range(parts.shape[2]):
        total = mix(total * _STEP + parts[:, :, slot])
    return total.view(np.int64)


def _features(shingle_words: int, bands: int, rows: int) -> Callable:
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in slices(batches):
            sizes, keys, signatures = [], [], []
            for text in batch.column(1):
                found = np.unique(shingle_hashes(hasher(text.as_py()), shingle_words))
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                signatures.append(superminhash(found, bands * rows) if len(found) else np.zeros(bands * rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(list(band_hashes(np.stack(signatures), bands)), pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_key", "bands"])
    return describe


def _shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    words = words_of(text)
    size = min(size, len(words))
    return set(zip(*(words[i:] for i in range(size))))


def _confirm(shingle_words: int, percent: int) -> Callable:
    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, set()
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(*(batch.column(c).to_pylist() for c in ("a", "text_a", "text_b"))):
                if a != last:
                    last, left = a, _shingle_set(text_a, shingle_words)
                right = _shingle_set(text_b, shingle_words)
                common = len(left & right)
                keep.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return check


def _pairs(leaders: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a < b`` of leaders and members of one bucket that no link has joined yet."""
    lead = leaders.select("band", F.col("id").alias("lead"), F.col("n_shingles").alias("lead_n"),
                          F.col("component").alias("lead_component"))
    return (members.join(lead, "band").where("component != lead_component")
            .where(100 * F.least("n_shingles", "lead_n") >= percent * F.greatest("n_shingles", "lead_n"))
            .select(F.least("id", "lead").alias("a"), F.greatest("id", "lead").alias("b")).distinct())


def _packed_sets(shingle_words: int) -> Callable:
    """The sorted shingle hashes of each text, packed."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in slices(batches):
            sets = [np.unique(shingle_hashes(hasher(text.as_py()), shingle_words)).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])
    return pack


def best_matches(left: list[np.ndarray], left_groups: np.ndarray, right: list[np.ndarray], right_groups: np.ndarray,
                 percent: int) -> Iterator[tuple[int, int]]:
    """For each set on the left, its most similar one in every other group on the right, if similar enough."""
    sizes = np.array([len(s) for s in right])
    shingles, owner = np.concatenate(right), np.repeat(np.arange(len(right)), sizes)
    order = shingles.argsort(kind="stable")
    shingles, owner = shingles[order], owner[order]
    for i, own in enumerate(left):
        start, stop = np.searchsorted(shingles, own), np.searchsorted(shingles, own, "right")
        counts = stop - start
        at = np.repeat(start - counts.cumsum() + counts, counts) + np.arange(counts.sum())
        common = np.bincount(owner[at], minlength=len(right))
        union = len(own) + sizes - common
        near = np.flatnonzero((100 * common >= percent * union) & (right_groups != left_groups[i]))
        near = near[np.argsort(-common[near] / union[near], kind="stable")]
        for j in near[np.unique(right_groups[near], return_index=True)[1]]:
            yield i, int(j)


def _block_links(percent: int) -> Callable:
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for outside, members in zip(batch.column("outside"), batch.column("members")):
                parts = []
                for side in (outside.values, members.values):
                    parts.append(side.field("id").to_numpy())
                    parts.append([np.frombuffer(s, np.uint64) for s in side.field("shingles").to_pylist()])
                    parts.append(side.field("component").to_numpy())
                left_ids, left, left_groups, right_ids, right, right_groups = parts
                found = np.array(list(best_matches(left, left_groups, right, right_groups, percent)), np.int64).reshape(-1, 2)
                a, b = left_ids[found[:, 0]], right_ids[found[:, 1]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
    return link


def _outside_pairs(open_buckets: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs ``a < b`` that join members outside a bucket's largest group to other groups.

    Buckets with the same leader, as those of one large group have, are
    taken together, so their members meet once and not once for each band.
    """
    lead = open_buckets.groupBy("band").agg(F.min_by("id", F.xxhash64("id")).alias("lead"))
    flocks = stored(open_buckets.join(lead.hint("merge"), "band").groupBy("lead", "id", "component")
                    .agg(F.max(F.col("component") != F.col("largest")).alias("out")), "flocks")
    sets = texts.join(flocks.select("id").distinct(), "id", "left_semi").mapInArrow(
        _packed_sets(shingle_words), "id long, shingles binary")
    blocks = flocks.groupBy("lead").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = stored(flocks.join(blocks, "lead").join(sets.hint("merge"), "id")
                   .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")), "flock-sets")
    packed = F.collect_list(F.struct("id", "component", "shingles"))
    outside = (dealt.where("out").groupBy("lead", "block", "blocks").agg(packed.alias("outside"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))
    members = dealt.groupBy("lead", "block").agg(packed.alias("members"))
    return outside.join(members, ["lead", "block"]).mapInArrow(_block_links(percent), "a long, b long").distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    left, right = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    joined = stored(pairs, "pairs").join(right.hint("merge"), "b").join(left.hint("merge"), "a").select("a", "b", "text_a", "text_b")
    return stored(joined.mapInArrow(_confirm(shingle_words, percent), "a long, b long"), "confirmed")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80, bands: int = 28,
                    rows: int = 6) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``id_col, n_shingles, component_id, kept``, one row per input
    row.  ``component_id`` is the smallest id that links reach and
    ``kept`` marks the document that carries it.  Texts are lower-cased
    (A-Z) and split at ASCII white space; a text with fewer words than a
    shingle is one shingle.  Null and blank texts have no shingles and
    link with nothing.  Rows that share an id count as one document.  Rows
    with a null id link with nothing, have a null component and are kept.
    Other columns are ignored.  An empty table gives an empty result.

    With 28 bands of 6 slots a pair at a similarity of exactly 0.8 is
    found with a chance over 0.9997, and closer pairs more surely.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"),
                             F.col(text_col).cast("binary").alias("text"))
    features = stored(texts.mapInArrow(_features(shingle_words, bands, rows),
                                       "id long, n_shingles long, set_key binary, bands array<long>"),
                      "signatures")
    usable = features.where("set_key is not null and id is not null")
    first = usable.groupBy("set_key").agg(F.min("id").alias("first_id"))
    same_set = stored(usable.select("id", "set_key").join(first, "set_key").select("id", "first_id"), "same-sets")
    bands = (usable.join(same_set.where("id = first_id").select("id"), "id", "left_semi")
             .select("id", "n_shingles", F.explode("bands").alias("band"), F.col("id").alias("component")))
    sizes = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(bands.join(sizes, "band"), "buckets")
    nearby = stored(texts.join(members.select("id").distinct().hint("merge"), "id", "left_semi"), "candidate-texts")

    # The order of leaders is the same everywhere, so the buckets of a large group share theirs.
    leaders = (members.groupBy("band").agg(F.min(F.struct(F.xxhash64("id"), "id", "n_shingles")).alias("lead"))
               .select("band", "lead.id", "lead.n_shingles", F.col("lead.id").alias("component")))
    links = _confirmed(_pairs(leaders, members, percent), nearby, shingle_words, percent)
    groups = stored(connected_components(links), "groups")

    # Where a bucket still falls into several groups, all outside its largest one meet the others.
    labelled = (members.where("size > 2").drop("component")
                .join(groups.withColumnRenamed("node", "id"), "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
    largest = (labelled.groupBy("band", "component").count().groupBy("band")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    still_open = stored(labelled.join(largest, "band"), "open-buckets")
    rest = _confirmed(_outside_pairs(still_open, nearby, shingle_words, percent), nearby, shingle_words, percent)
    if not rest.isEmpty():
        groups = stored(connected_components(links.union(rest)), "groups")

    by_id = (same_set.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("id", F.coalesce("component", "first_id").alias("component"))
             .groupBy("id").agg(F.min("component").alias("component")))
    return (features.select("id", "n_shingles").join(by_id, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
