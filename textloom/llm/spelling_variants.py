"""Grouping the spellings of a word: rare words next to a much more frequent one.

Words one edit apart are found with asymmetric chunks.  The shorter word of a
pair gives two chunks that do not overlap, so one edit leaves at least one of
them whole.  The longer word gives all its substrings of that length.  Equal
pieces whose places differ by one at most make a candidate pair, which is then
compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.tables import kept_table


def letter_runs(text: Column, min_length: int = 1) -> Column:
    """The runs of letters (basic Latin and Latin-1) of ``text`` that have ``min_length`` or more."""
    return F.regexp_extract_all(text, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{min_length},}}"), F.lit(0))


def near_words(words: DataFrame) -> DataFrame:
    """``word, other``, both ``struct<n, word>``: each pair one insertion, deletion or replacement apart, once.

    ``words`` has ``word``, distinct and of two characters or more, and ``n``.
    """
    sized = words.select(F.struct("n", "word").alias("word"), F.length("word").alias("size"))
    text, size = F.col("word.word"), F.col("size")

    half = F.floor(size / 2).cast("int")
    # A letter that the other word has before the chunk moves it by one place.
    chunks = sized.select("word", "size", F.inline(F.array(*[
        F.struct(F.substring(text, at + 1, half).alias("piece"), (at + shift).alias("place"))
        for at in (F.lit(0), half) for shift in (0, 1)])))
    lengths = F.array_distinct(F.array(half, F.floor((size - 1) / 2).cast("int")))
    grams = sized.select("word", "size", F.explode(lengths).alias("length")).where("length > 0").select(
        "*", F.explode(F.sequence(F.lit(0), size - F.col("length"))).alias("place")).select(
        F.col("word").alias("other"), F.col("size").alias("other_size"),
        F.substring(text, F.col("place") + 1, F.col("length")).alias("piece"), "place")
    fits = (F.col("other_size") == size + 1) | ((F.col("other_size") == size) & (text < F.col("other.word")))
    same = (chunks["piece"] == grams["piece"]) & (chunks["place"] == grams["place"])
    return chunks.join(grams, same & fits & (F.levenshtein(text, F.col("other.word"), 1) == 1)).select(
        "word", "other").distinct()


def spelling_variants(occurrences: DataFrame, min_length: int = 6, min_count: int = 5, ratio: float = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word frequent and long enough.

    ``occurrences`` has a column ``word``, one row per occurrence; nulls are
    left out.  Words have ``min_length`` characters and ``min_count``
    occurrences (``n``) or more.  ``form`` is the most frequent of the
    ``n_near`` words one edit away, the smallest of equals, if it occurs at
    least ``ratio`` times as often as the word; else it is null.  ``root`` is
    where the forms lead: the last word that has no form itself.
    """
    if min_length < 2 or ratio <= 1:
        raise ValueError("words need two characters or more, and ratio must exceed 1")
    words = kept_table(occurrences.where(F.length("word") >= min_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "word_counts")
    pairs = kept_table(near_words(words), "near_words")
    near = pairs.union(pairs.select("other", "word")).groupBy("word.word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("other.n")).alias("n"), F.col("other.word").alias("word"))).alias("best"))
    formed = -F.col("best.n") >= ratio * F.col("n")
    found = kept_table(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, F.col("best.word")).alias("form"), F.when(formed, -F.col("best.n")).alias("form_n")), "word_forms")

    # Counts rise by ``ratio`` at every step, which bounds the chains; each round doubles the steps taken.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    low, high = words.agg(F.min("n"), F.max("n")).first()
    steps = math.log((high or 1) / (low or 1), ratio)
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        roots = kept_table(roots.join(further, "root", "left").select(
            "word", F.coalesce("_further", "root").alias("root")), "word_roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
