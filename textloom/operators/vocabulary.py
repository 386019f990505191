"""Searching a vocabulary: words spelt nearly alike, that match a pattern, or that make up another word.

The first two searches index the vocabulary by short strings, so that a search
reads the words that share one with it and not the whole vocabulary.  The words
found are then compared in full, so the index decides only the cost.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters at the start of a word that its deletion index covers.
INDEXED_START = 8
# Stands for either end of a word in its n-grams; words hold no white space.
EDGE = "\n"


def deletions(word: Column, edits: int = 2) -> Column:
    """What is left of the word's start after deleting up to ``edits`` characters, in every way.

    Two words at most ``edits`` insertions, deletions and replacements apart
    always have one of these strings in common.
    """
    def shorter(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        return F.transform(places, lambda i: F.concat(
            F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    level = found = F.array(F.substring(word, F.lit(1), F.lit(INDEXED_START)))
    for _ in range(edits):
        level = F.array_distinct(F.flatten(F.transform(level, shorter)))
        found = F.array_union(found, level)
    return found


def words_within(asked: DataFrame, words: DataFrame, edits: int = 2) -> DataFrame:
    """``asked, word, distance, n``: the ``words`` at most ``edits`` edits from each ``asked``.

    ``asked`` has one column of distinct words, ``words`` has ``word, n``.
    """
    asked = asked.toDF("asked")
    left = asked.select("asked", F.explode(deletions(F.col("asked"), edits)).alias("key"))
    right = words.select("word", "n", F.explode(deletions(F.col("word"), edits)).alias("key"))
    distance = F.levenshtein("asked", "word", edits)
    return left.join(right, (left.key == right.key) & (distance >= 0)).select("asked", "word", "n").distinct().select(
        "asked", "word", distance.alias("distance"), "n")


def _ngrams(text: Column, n: int) -> Column:
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
    return F.transform(places, lambda i: F.substring(text, i, F.lit(n)))


def matches(word: Column, pattern: Column) -> Column:
    """Whether ``pattern`` covers ``word``; ``*`` stands for any characters, also none.

    The parts between the stars are looked for from left to right, each at its
    first place after the one before, so no pattern takes long.
    """
    parts = F.split(pattern, r"\*", -1)
    first, last = F.get(parts, F.lit(0)), F.element_at(parts, -1)
    middle = F.filter(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 2, F.lit(0))), lambda p: p != "")

    def after(at: Column, part: Column) -> Column:
        found = F.position(part, word, at + 1)
        return F.when((at >= 0) & (found > 0), found - 1 + F.length(part)).otherwise(-1)

    end = F.aggregate(middle, F.length(first), after)
    room = (end >= 0) & (end + F.length(last) <= F.length(word))
    return F.when(F.size(parts) == 1, word == pattern).otherwise(word.startswith(first) & word.endswith(last) & room)


def words_matching(patterns: DataFrame, words: DataFrame) -> DataFrame:
    """``pattern, word, n``: the ``words`` that each pattern matches.

    ``patterns`` has one column of distinct patterns, ``words`` has ``word, n``.
    A pattern looks up the words that hold the rarest of its n-grams, of up to
    three characters.  A pattern of stars alone has only the empty one, which
    every word holds.
    """
    patterns = patterns.toDF("pattern")
    edged = F.concat(F.lit(EDGE), "word", F.lit(EDGE))
    index = words.select("word", "n", F.explode(F.array_distinct(F.concat(
        F.array(F.lit("")), *[_ngrams(edged, n) for n in (1, 2, 3)]))).alias("gram"))
    parts = F.split(F.concat(F.lit(EDGE), "pattern", F.lit(EDGE)), r"\*", -1)
    grams = F.flatten(F.transform(F.filter(parts, lambda p: ~p.isin("", EDGE)), lambda p: _ngrams(p, 3)))
    asked = patterns.select("pattern", F.explode(F.when(F.size(grams) > 0, grams).otherwise(
        F.array(F.lit("")))).alias("gram"))
    sizes = index.join(asked.select("gram").distinct(), "gram", "left_semi").groupBy("gram").agg(
        F.count(F.lit(1)).alias("size"))
    rarest = asked.join(sizes, "gram", "left").groupBy("pattern").agg(
        F.min(F.struct(F.coalesce("size", F.lit(0)), "gram")).alias("best")).select("pattern", "best.gram")
    return rarest.join(index, "gram").where(matches(F.col("word"), F.col("pattern"))).select("pattern", "word", "n")


def best_parts(word: str, found: Sequence[tuple[int, int, int]], total: int) -> list[str]:
    """The known words that together make up ``word`` with the largest product of their shares of ``total``.

    ``found`` has ``start, size, n`` of each known word in it.  Of equal
    products, up to rounding, the one with fewest parts counts, then the one
    with the longest first part, second part and so on.  Without any such
    words, ``word`` is its own only part.
    """
    starting = [[] for _ in word]
    for start, size, n in found:
        starting[start].append((size, math.log(total / n)))
    best = [None] * len(word) + [(0.0, 0, 0)]  # for the rest from each place: cost, parts, size of the first
    for at in range(len(word) - 1, -1, -1):
        for size, cost in sorted(starting[at], reverse=True):
            if (rest := best[at + size]) is None:
                continue
            split, now = (cost + rest[0], rest[1] + 1, size), best[at]
            if now is None or split[0] < now[0] - 1e-9 or (split[0] <= now[0] + 1e-9 and split[1] < now[1]):
                best[at] = split
    parts, at = [], 0
    while at < len(word) and best[0]:
        parts.append(word[at:at + best[at][2]])
        at += best[at][2]
    return parts or [word]


def split_words(joined: DataFrame, known: DataFrame) -> DataFrame:
    """``word, parts``: each of the ``joined`` words cut into the ``known`` words that most likely made it up.

    ``joined`` has distinct ``word``, ``known`` has ``word, n``.  Only pieces of
    lengths that known words have are looked up; the driver gets these lengths
    and the total of ``n``.
    """
    summary = known.agg(F.sum("n").alias("total"), F.collect_set(F.length("word")).alias("sizes")).first()
    total, sizes = int(summary.total or 1), F.array(*map(F.lit, sorted(summary.sizes))).cast("array<int>")
    starts = joined.select("word", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("start"))
    pieces = starts.select("word", "start", F.explode(sizes).alias("size")).where(
        F.col("start") + F.col("size") <= F.length("word"))
    pieces = pieces.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("size")))
    found = pieces.join(known.select(F.col("word").alias("piece"), "n"), "piece").groupBy("word").agg(
        F.collect_list(F.struct("start", "size", "n")).alias("found"))

    @F.pandas_udf("array<string>")
    def parts(words: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([best_parts(w, [(x["start"], x["size"], x["n"]) for x in f] if f is not None else [], total)
                          for w, f in zip(words, found, strict=True)], dtype=object)

    return joined.join(found, "word", "left").select("word", parts("word", "found").alias("parts"))
