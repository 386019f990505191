"""Finding licence notices with a positional index of rare words.

The index holds every word of the licence templates with its place in them.
Per template, the words with the highest inverse document frequency in the
corpus are looked up first.  Each find gives a place where the template would
begin; the other words are then checked at their relative positions, and a
notice counts only if all words of the template's key phrase are there.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.tables import ascii_lower, documents, kept_table

# What parts words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Licence families: every place of the phrase counts.
BASE_PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Opening words of public licence notices; the key phrase stands in brackets.
# A label may have several wordings.
NOTICES = (
    ("agpl-3.0", "[gnu affero general public license] version 3"),
    ("agpl-3.0", "[spdx license identifier agpl 3 0]"),
    ("apache-2.0", "licensed under the [apache license version 2 0]"),
    ("apache-2.0", "[spdx license identifier apache 2 0]"),
    ("bsd", "[redistribution and use in source and binary forms] with or without modification are permitted"),
    ("bsd-2-clause", "[materials provided with the distribution this software is provided by]"),
    ("bsd-2-clause", "[spdx license identifier bsd 2 clause]"),
    ("bsd-3-clause", "[contributors may be used to endorse or promote products] derived from this software"),
    ("bsd-3-clause", "[spdx license identifier bsd 3 clause]"),
    ("cc-by-4.0", "licensed under [cc by 4 0]"),
    ("cc-by-4.0", "[creative commons attribution 4 0]"),
    ("cc-by-4.0", "[spdx license identifier cc by 4 0]"),
    ("cc-by-nc-4.0", "licensed under [cc by nc 4 0]"),
    ("cc-by-nc-4.0", "[creative commons attribution noncommercial 4 0]"),
    ("cc-by-nc-4.0", "[spdx license identifier cc by nc 4 0]"),
    ("cc-by-sa-4.0", "licensed under [cc by sa 4 0]"),
    ("cc-by-sa-4.0", "[creative commons attribution sharealike 4 0]"),
    ("cc-by-sa-4.0", "[spdx license identifier cc by sa 4 0]"),
    ("gpl-2.0", "under the [gnu general public license version 2]"),
    ("gpl-2.0", "[gnu general public license] as published by the free software foundation either [version 2]"),
    ("gpl-2.0", "[gnu general public license] as published by the free software foundation [version 2]"),
    ("gpl-2.0", "[spdx license identifier gpl 2 0]"),
    ("gpl-3.0", "under the [gnu general public license version 3]"),
    ("gpl-3.0", "[gnu general public license] as published by the free software foundation either [version 3]"),
    ("gpl-3.0", "[gnu general public license] as published by the free software foundation [version 3]"),
    ("gpl-3.0", "[spdx license identifier gpl 3 0]"),
    ("isc", "[permission to use copy modify and or distribute this software] for any purpose"),
    ("isc", "[spdx license identifier isc]"),
    ("lgpl-2.1", "under the [gnu lesser general public license version 2 1]"),
    ("lgpl-2.1", "[gnu lesser general public license] as published by the free software foundation either [version 2 1]"),
    ("lgpl-2.1", "[gnu lesser general public license] as published by the free software foundation [version 2 1]"),
    ("lgpl-2.1", "[spdx license identifier lgpl 2 1]"),
    ("lgpl-3.0", "under the [gnu lesser general public license version 3]"),
    ("lgpl-3.0", "[gnu lesser general public license] as published by the free software foundation either [version 3]"),
    ("lgpl-3.0", "[gnu lesser general public license] as published by the free software foundation [version 3]"),
    ("lgpl-3.0", "[spdx license identifier lgpl 3 0]"),
    ("mit-notice", "released under the [mit license]"),
    ("mit-notice", "[spdx license identifier mit]"),
    ("mit-text", "[permission is hereby granted free of charge] to any person obtaining a copy of this software"),
    ("mpl-2.0", "subject to the terms of the [mozilla public license v 2 0]"),
    ("mpl-2.0", "[spdx license identifier mpl 2 0]"),
    ("unlicense", "this is [free and unencumbered software] released into the public domain"),
    ("unlicense", "[spdx license identifier unlicense]"),
)


def template_rows() -> list[tuple[int, str, bool, int, str, bool]]:
    """``template, label, base, place, word, required`` for each word of each template."""
    rows = []
    templates = [(k, True, f"[{p}]") for k, p in BASE_PHRASES] + [(k, False, text) for k, text in NOTICES]
    for template, (label, base, text) in enumerate(templates):
        inside = False
        for place, word in enumerate(text.split()):
            inside = inside or word.startswith("[")
            rows.append((template, label, base, place, word.strip("[]"), inside))
            inside = inside and not word.endswith("]")
    return rows


def _index(spark: SparkSession, idf: dict[str, float], anchors_per_template: int) -> DataFrame:
    """The templates' postings with each word's weight and whether it is looked up first."""
    rows, keys = template_rows(), {}
    for template, _, _, _, word, required in rows:
        if required:
            keys.setdefault(template, set()).add(word)
    rare = {k: sorted(words, key=lambda w: (-idf[w], w))[:anchors_per_template] for k, words in keys.items()}
    names = ("template", "label", "base", "place", "term", "required", "idf", "anchor")
    structs = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, (*r, idf[r[4]], r[4] in rare[r[0]]), strict=True)])
               for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def inverse_frequencies(docs: DataFrame, words: list[str], text_col: str = "text") -> dict[str, float]:
    """Inverse document frequency over all rows of each word of a fixed, short list."""
    wanted = F.array(*[F.lit(w) for w in words])
    found = F.array_intersect(F.split(F.lower(F.col(text_col)), SEPARATORS), wanted)
    every_row = F.array(F.lit(""))
    counts = docs.select(F.explode(F.concat(every_row, F.coalesce(found, F.array().cast("array<string>")))).alias("w"))
    seen = {r.w: r.n for r in counts.groupBy("w").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = seen.get("", 0)
    return {w: math.log((rows + 1) / (seen.get(w, 0) + 1)) for w in words}


def scan_licenses(docs: DataFrame, min_share: float = 0.6, anchors_per_template: int = 1,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` per input row.

    Words are runs of ASCII letters and digits and of all non-ASCII
    characters, with A-Z in lower case.  ``n_base`` counts all places of the
    base phrases; ``first_word`` and ``last_word`` are the smallest and
    largest word number at which one starts, or null.  ``labels`` adds the
    notices whose key phrase is whole and whose words at their places hold at
    least ``min_share`` of the template's inverse document frequency;
    ``score`` is the best such share, 1 for a base phrase and 0 without any
    find.  Label lists are sorted, distinct and joined by commas, or empty.
    A null or empty text has no words.  Repeated rows and rows without an
    identifier are each scanned by themselves.  Other columns are ignored.
    """
    idf = inverse_frequencies(docs, sorted({r[4] for r in template_rows()}), text_col)
    index = _index(docs.sparkSession, idf, anchors_per_template)
    anchors = sorted(r.term for r in index.where("anchor").select("term").distinct().collect())

    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = kept_table(docs.select(
        F.monotonically_increasing_id().alias("scan_id"), F.col(id_col).alias("doc_id"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"),
        F.when(text.rlike("(?i)" + "|".join(anchors)),
               F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))).alias("words")), "license_scan")

    terms = F.array(*[F.lit(w) for w in sorted(idf)])
    words = scanned.select("scan_id", F.posexplode("words").alias("at", "word")).select(
        "scan_id", "at", ascii_lower(F.col("word")).alias("term")).where(F.array_contains(terms, F.col("term")))
    begins = words.join(index.where("anchor"), "term").select(
        "scan_id", "template", (F.col("at") - F.col("place")).alias("start")).distinct()
    expected = begins.join(index, "template").withColumn("at", F.col("start") + F.col("place"))
    found = words.select("scan_id", "at", "term", F.lit(True).alias("found"))
    checked = expected.join(found, ["scan_id", "at", "term"], "left").groupBy(
        "scan_id", "template", "label", "base", "start").agg(
        F.every(F.col("found").isNotNull() | ~F.col("required")).alias("phrase"),
        F.sum(F.when(F.col("found"), F.col("idf")).otherwise(F.lit(0.0))).alias("matched"),
        F.sum("idf").alias("total"))
    share = F.when(F.col("base"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.coalesce(F.col("matched") / F.nullif(F.col("total"), F.lit(0.0)), F.lit(1.0))))
    finds = checked.where("phrase").withColumn("share", share).where(F.col("share") >= min_share)
    base_start = F.when(F.col("base"), F.col("start"))
    per_row = finds.groupBy("scan_id").agg(
        F.count(base_start).alias("n_base"), F.min(base_start).cast("long").alias("first_word"),
        F.max(base_start).cast("long").alias("last_word"),
        F.collect_set(F.when(F.col("base"), F.col("label"))).alias("base_set"),
        F.collect_set("label").alias("set"), F.max("share").alias("score"))
    none = F.array().cast("array<string>")
    return scanned.drop("words").join(per_row, "scan_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        F.array_join(F.sort_array(F.coalesce("base_set", none)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.coalesce("set", none)), ",").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return scan_licenses(documents(spark, data_dir))
