"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: the size it should have over the
size it has.  A document's number of copies is the inverse of the Poisson
distribution with that mean, taken at a uniform number hashed from its id
and the seed, so a rerun or a retried task makes the same copies.  The
copies are then dealt out and ordered by another hash, which shuffles them
over the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.storage import stored

# Larger means are drawn as a sum of equal parts, whose probabilities stay above the smallest double.
LARGEST_MEAN = 256.0


def _uniform(*columns: Column) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0 ** -53)


def _poisson_steps(mean: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2, ... until the rest is below double precision."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 24).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("total"),
                     F.array(F.exp(-mean)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), (state["total"] + p).alias("total"),
                        F.concat(state["steps"], F.array(state["total"] + p)).alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["steps"])


def source_rates(documents: DataFrame, weights: Mapping[str, float] | None, source_col: str = "source",
                 text_col: str = "text", total: float = 1.0) -> DataFrame:
    """``(source, rate, parts, steps)`` for every source.

    Sizes are characters.  ``weights`` maps sources to their shares of the
    mix; sources it lacks are left out of the mix, and without it all
    sources get the same share.  ``total`` is the size of the mix over
    that of the input.
    """
    sizes = documents.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.length(text_col), F.lit(0))).alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.lit(1.0))
    else:
        wanted = sizes.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
        sizes = (sizes.join(wanted.withColumnRenamed("source", "wanted"),
                            F.col("source").eqNullSafe(F.col("wanted")), "left")
                 .withColumn("weight", F.coalesce("weight", F.lit(0.0))).drop("wanted"))
    sums = sizes.agg(F.sum("size").alias("all_size"),
                     F.sum(F.when(F.col("size") > 0, F.col("weight"))).alias("all_weight"))
    all_size, all_weight = sums.first()
    rate = F.coalesce(F.try_divide(F.col("weight") * float((all_size or 0) * total / (all_weight or 1)),
                                   F.col("size")), F.lit(0.0))
    parts = F.greatest(F.ceil(rate / LARGEST_MEAN), F.lit(1)).cast("int")
    return (sizes.select("source", rate.alias("rate"), parts.alias("parts"))
            .withColumn("steps", _poisson_steps(F.col("rate") / F.col("parts"))))


def mix_sources(documents: DataFrame, weights: Mapping[str, float] | None = None, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", total: float = 1.0,
                seed: int = 17) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights, in random order.

    Returns the input's columns and ``copy``, which numbers a document's
    copies from 0 (a column of that name is replaced).  Repeated rows are
    drawn alike.  A null source is a source of its own, which equal
    weights include.  A source without any text is left out, as no
    repetition could give it a share.  An empty table gives an empty mix.
    """
    rates = stored(source_rates(documents, weights, source_col, text_col, total), "source-rates")
    rates = rates.select(*[F.col(c).alias(f"_mix_{c}") for c in rates.columns])
    columns = [F.col(f"`{c}`") for c in documents.columns if c != "copy"]
    identity = F.coalesce(F.col(id_col).cast("string"), F.xxhash64(text_col).cast("string"))
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("_mix_parts")), F.lit(0),
        lambda n, part: n + F.size(F.filter("_mix_steps", lambda step: step <= _uniform(identity, part, F.lit(seed)))))
    drawn = (documents.join(rates, F.col(source_col).eqNullSafe(F.col("_mix_source")))
             .withColumn("_mix_n", copies).where("_mix_n > 0")
             .select(*columns, F.explode(F.sequence(F.lit(0), F.col("_mix_n") - 1)).alias("copy")))
    place = F.xxhash64(identity, F.col("copy"), F.lit(seed + 1))
    return (drawn.withColumn("_mix_place", place).repartition("_mix_place")
            .sortWithinPartitions("_mix_place").drop("_mix_place"))
