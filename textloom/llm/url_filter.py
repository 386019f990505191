"""Judging urls: hand-made rules first, then what the words of a site's name suggest.

Site names often join words (``cheapflights``).  They are cut into their most
likely words by a unigram model, and a multinomial naive Bayes model learns
from the urls that a rule decides which words go with blocked sites.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.tables import ascii_lower, kept_table
from textloom.sources.tables import table_path

# The longest word that a name is searched for.
MAX_WORD = 24

_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
_LETTERS = r"\p{L}+"

# Verdict and url prefix of the hand-made rules.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit("")) for i in (1, 2))
    return ascii_lower(host), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``verdict, rule`` of the longest rule that fits, else null.

    A rule ``site/start`` fits the site and its subdomains where the path
    begins with ``/start``.  Of rules equally long, the one with the longer
    site counts.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1].find("/")), reverse=True):
        site, slash, start = rule.partition("/")
        fit = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        fits.append(F.when(fit, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits)


def likely_words(name: str, found: Sequence, total: float) -> list[str]:
    """The words that most likely make up ``name``, by the unigram model.

    ``found`` holds ``(start, size, n)`` for each known word inside the name
    and its count.  A stretch of ``k`` letters between known words counts as
    one unknown word of probability ``10 / (total * 10**k)``.
    """
    ending = [[] for _ in range(len(name) + 1)]
    for start, size, n in found:
        ending[start + size].append((start, math.log(total / n)))
    best, back = [0.0], [0]
    stretch, opened = math.inf, 0
    for at in range(1, len(name) + 1):
        anew = best[-1] + math.log(max(total, 10) / 10)
        if anew < stretch:
            stretch, opened = anew, at - 1
        stretch += math.log(10)
        cost, start = min([(stretch, opened), *((best[i] + c, i) for i, c in ending[at])])
        best.append(cost)
        back.append(start)
    words, at = [], len(name)
    while at:
        words.append(name[back[at]:at])
        at = back[at]
    return words[::-1]


def split_names(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``name, words``: each distinct name of ``names`` cut into its most likely words.

    The pieces of the names meet the vocabulary (``word, n``) in a join, so
    that it may grow with the corpus; only the words found inside a name are
    brought together.
    """
    total = float(vocabulary.agg(F.sum("n")).first()[0] or 1)
    names = names.select("name").distinct()
    size = F.length("name")
    starts = F.sequence(F.lit(0), size - 2)
    pieces = names.where(size >= 2).select("name", F.explode(starts).alias("start")).select(
        "name", "start", F.explode(F.sequence(F.lit(2), F.least(F.lit(MAX_WORD), size - F.col("start")))).alias("size"))
    pieces = pieces.withColumn("word", F.substring("name", F.col("start") + 1, F.col("size")))
    found = pieces.join(vocabulary, "word").groupBy("name").agg(
        F.collect_list(F.struct("start", "size", "n")).alias("found"))

    @F.pandas_udf("array<string>")
    def cut(names: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([likely_words(name, [(w["start"], w["size"], w["n"]) for w in ws] if ws is not None else [],
                                       total) for name, ws in zip(names, found, strict=True)])

    return names.join(found, "name", "left").select("name", cut("name", "found").alias("words"))


def page_words(pages: DataFrame) -> DataFrame:
    """``word, n``: words of the pages' text, and of site names that are written with hyphens."""
    text = F.regexp_replace(F.coalesce("html", F.lit("")), r"<[^>]*>", " ")
    named = F.regexp_replace(host_and_path(F.col("url"))[0], r"(?<![^.])[^.-]+(?![^.])", "")
    words = F.regexp_extract_all(F.lower(F.concat_ws(" ", text, named)), F.lit(_LETTERS), F.lit(0))
    return kept_table(pages.select(F.explode(words).alias("word")).where(
        F.length("word").between(2, MAX_WORD)).groupBy("word").agg(F.count(F.lit(1)).alias("n")), "page_words")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], vocabulary: DataFrame,
               url_col: str = "url") -> DataFrame:
    """``row, host, path, rule, verdict, score`` for each row of ``pages``.

    ``row`` is the whole input row, so its column names clash with nothing.
    The longest fitting rule decides; ``rules`` is a hand-kept list that goes
    into the plan.  For other urls ``score`` is the log odds that they are
    blocked, and above 0 they are.  The evidence is the words of path and host,
    but for the host's last label (``com``), so that a site name blocked in one
    top-level domain counts against it in the others.  A null
    url, or one without ``://``, has an empty host and path and is judged by
    the shares of blocked and allowed urls alone.  Without any url that a rule
    decides, all are allowed.  Repeated rows each get their verdict.
    """
    def letters(text: Column) -> Column:
        return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_LETTERS), F.lit(0)))

    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    judged = parts.withColumn("by_rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "path_words", letters(F.col("path")))
    taught = [F.count_if(F.col("by_rule.verdict") == v).alias(v) for v in ("allow", "block")]

    hosts = judged.groupBy("host").agg(*taught)
    names = hosts.select("host", F.explode(letters(F.regexp_replace("host", r"\.[^.]*\z", ""))).alias("name"))
    words = names.join(split_names(names, vocabulary), "name").groupBy("host").agg(
        F.array_distinct(F.flatten(F.collect_list("words"))).alias("words"))
    sites = kept_table(hosts.join(words, "host"), "site_words")
    paths = judged.groupBy("path_words").agg(*taught)

    uses = sites.select(F.explode("words").alias("word"), "allow", "block").union(
        paths.select(F.explode("path_words"), "allow", "block"))
    counts = uses.groupBy("word").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    sums = counts.agg(F.sum("allow"), F.sum("block"), F.count(F.lit(1))).first()
    allow, block, size = (float(x or 0) for x in sums)
    weights = counts.select("word", F.log(
        (F.col("block") + 1) * (allow + size) / ((F.col("allow") + 1) * (block + size))).alias("weight"))
    urls = hosts.agg(F.sum("allow"), F.sum("block")).first()
    prior = math.log((urls[1] + 1) / (urls[0] + 1)) if urls[0] or urls[1] else 0.0

    def scored(table: DataFrame, key: str, words: str, name: str) -> DataFrame:
        # As a table of its own, so that a very common host or path can be dealt out when it is joined.
        return kept_table(table.select(key, F.explode(words).alias("word")).join(weights, "word").groupBy(key).agg(
            F.sum("weight").alias(name)), name)

    found = judged.join(scored(sites, "host", "words", "host_score"), "host", "left").join(
        scored(paths, "path_words", "path_words", "path_score"), "path_words", "left")
    score = F.lit(prior) + F.coalesce("host_score", F.lit(0.0)) + F.coalesce("path_score", F.lit(0.0))
    return found.select(
        "row", "host", "path", F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", F.when(score > 1e-9, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("by_rule").isNull(), score).alias("score"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of every page."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return judge_urls(pages, RULES, page_words(pages)).select("row.page_id", "host", "path", "rule", "verdict", "score")
