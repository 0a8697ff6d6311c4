"""The corpus pipeline: from raw documents to token ids, stage by stage.

Every stage is a function of ``(spark, docs, folder)``.  Its result is
written as Parquet and read back as the next stage's documents, so a lost
executor never costs more than the stage at hand.  The last stage adds
token ids; all others return the columns of the documents table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import bpe, line_dedup, minhash_dedup, mixing, queries
from shoplytics.llm.storage import stored
from shoplytics.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality classifier scores as bad."""
    scored = queries.quality_scores(spark, folder, docs)
    return scored.where(F.col("score") >= queries.GOOD_SCORE).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete runs of lines that stand earlier in the corpus, and documents that held nothing else."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    left = cleaned.where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    length = F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = minhash_dedup.near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until all sources have the same share, in random order."""
    return mixing.mix_sources(docs).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's token ids."""
    return bpe.encode(docs, bpe.read_vocabulary(str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")))


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the tokenized corpus."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
