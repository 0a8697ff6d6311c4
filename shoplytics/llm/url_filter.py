"""Filtering pages by rules on their URLs.

A rule is a pair of regular expressions for a URL's host and path, with
the literal tokens that every match must contain.  Rules are indexed by
the one of their tokens that is rarest among the URLs at hand.  A URL's
own tokens fetch the rules indexed under them, and only those rules run
their expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.storage import stored

_TOKEN = "[A-Za-z0-9]+"


class Rule(NamedTuple):
    """``name`` and ``verdict`` are reported; of several fitting rules the highest ``rank`` wins."""

    name: str
    verdict: str
    host: str
    path: str
    tokens: list[str]
    rank: int


def site_rule(verdict: str, site: str) -> Rule:
    """A rule such as ``example.org/en/`` for a host, its subdomains and the paths that start so."""
    host, _, path = site.partition("/")
    path = f"/{path}"
    # The last token of the path may go on in the URL, unless a separator closes it.
    closed = re.findall(f"{_TOKEN}(?=[^A-Za-z0-9])", path)
    return Rule(site, verdict, rf"^(?:.*\.)?{_quoted(host)}\z", rf"^{_quoted(path)}",
                [*re.findall(_TOKEN, host), *closed], len(site))


def word_rule(words: str) -> Rule:
    """Block hosts that contain hyphenated words such as ``cheap-pills`` as a whole."""
    return Rule(words, "block", rf"(?:^|[.-]){_quoted(words)}(?:[.-]|\z)", "", re.findall(_TOKEN, words), 0)


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9_/])", r"\\\1", text)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url_col: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` to each page; columns of these names are replaced.

    The verdict is that of the highest-ranking rule that fits, ``allow``
    if none does.  Every distinct URL is judged once.  Null, empty and
    malformed URLs have an empty host and path, fit no rule and are
    allowed.  An empty table gives an empty result.
    """
    spark = pages.sparkSession
    listed = spark.createDataFrame(
        list(rules), "name string, verdict string, host_pattern string, path_pattern string, "
                     "tokens array<string>, rank int")
    urls = (pages.select(F.col(url_col).alias("_url")).where("_url is not null").distinct()
            .withColumn("host", host_of(F.col("_url"))).withColumn("path", path_of(F.col("_url"))))
    tokens = stored(urls.withColumn("token", F.explode(F.array_distinct(
        F.regexp_extract_all(F.concat_ws("/", "host", "path"), F.lit(f"({_TOKEN})"))))), "url-tokens")

    of_rules = listed.withColumn("token", F.explode("tokens"))
    seen = (tokens.groupBy("token").agg(F.count("*").alias("seen"))
            .join(of_rules.select("token").distinct(), "token", "left_semi"))
    index = stored(of_rules.join(seen, "token")
                   .groupBy("name", "verdict", "host_pattern", "path_pattern", "rank", F.size("tokens").alias("n"))
                   .agg(F.min_by("token", F.struct("seen", "token")).alias("token"), F.count("*").alias("present"))
                   .where("present = n").drop("n", "present"), "rule-index")
    fitting = (tokens.join(index, "token")
               .where(F.expr("host rlike host_pattern") & F.expr("path rlike path_pattern"))
               .groupBy("_url").agg(F.max(F.struct("rank", "name", "verdict")).alias("best"))
               .select("_url", F.col("best.name").alias("rule"), F.col("best.verdict").alias("verdict")))
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (pages.select(*kept, F.col(url_col).alias("_page_url"))
            .join(fitting, F.col("_page_url") == F.col("_url"), "left")
            .select(*kept, host_of(F.col("_page_url")).alias("host"), path_of(F.col("_page_url")).alias("path"),
                    "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")))
