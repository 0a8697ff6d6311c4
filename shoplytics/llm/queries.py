"""The operators over the stored corpus tables, as functions of ``(spark, folder)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import (
    bpe,
    embedding_dedup,
    fill_in_middle,
    inner_product_search,
    lexical_search,
    line_dedup,
    minhash_dedup,
    mixing,
    neighbours,
    passage_dedup,
    quality,
    url_filter,
)
from shoplytics.llm import personal_data as pii
from shoplytics.sources.tables import read_table


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their two-word shingles."""
    return minhash_dedup.near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    vocabulary = bpe.read_vocabulary(str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"))
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode(documents, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), "token_ids")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that all sources have the same share, in random order."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


SITE_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
              ("allow", "com/fr/"), ("block", "com/de/")]
# Single words block a host wherever they stand between its dots and hyphens; pairs are harmless apart.
BLOCKED_WORDS = """
    casino casinos bet bets betting bookie bookies gamble gambling poker roulette slots jackpot jackpots lottery
    adult adults porn porno pornos sex sexy xxx nude nudes escort escorts camgirl camgirls webcams erotic erotica
    ads adserver adservers adserve adclick adclicks advert adverts advertising banners popup popups popunder
    track tracker trackers tracking clicktrack doubleclick telemetry
    pill pills viagra cialis steroids
    spam spams spammer spammers spamming phish phishing malware spyware scam scams clickbait
    warez keygen keygens torrent torrents payday
    fake-news click-bait
""".split()


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used: by the site rules, else by words in its host."""
    sites = [url_filter.site_rule(*rule) for rule in SITE_RULES]
    rules = [*sites, *map(url_filter.word_rule, BLOCKED_WORDS)]
    judged = url_filter.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules)
    listed = F.when(F.col("rule").isin([r.name for r in sites]), F.col("rule"))
    return judged.select("page_id", "host", "path", listed.alias("rule"), "verdict")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds too."""
    return passage_dedup.repeated_passages(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without runs of lines that stand earlier in the corpus."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))


def _held_out(doc_id: str) -> Column:
    """A fixed quarter of the documents, which no quality model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, folder: str, documents: DataFrame) -> DataFrame:
    """``documents`` with the score of a model trained on the folder's labelled documents."""
    labels = read_table(spark, folder, "labels").where(~_held_out("doc_id"))
    model = quality.train(read_table(spark, folder, "documents"), labels)
    return quality.score_documents(documents, model)


GOOD_SCORE = 0.7


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score and whether it counts as good."""
    scored = quality_scores(spark, folder, read_table(spark, folder, "documents").select("doc_id", "text"))
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    table = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of personal data in each document and where it stands."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = pii.find_personal_data(documents, pii.train(documents)).drop("text")
    strict = F.filter("personal_data", lambda s: s["strict"])
    counts = [_count(strict, kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(strict), 256).alias("base_sha256"),
                        _joined(F.col("personal_data")).alias("spans"))


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one."""
    table = read_table(spark, folder, "embeddings")
    return inner_product_search.top_inner_products(table, table.where("vec_id % 100 = 0"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked_documents(read_table(spark, folder, "documents"),
                                           read_table(spark, folder, "benchmark"))


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts and form of each document's fill-in-the-middle text, with digests of it and of the text restored from it."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    made = fill_in_middle.restored_texts(fill_in_middle.fill_in_middle(documents).drop("text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
