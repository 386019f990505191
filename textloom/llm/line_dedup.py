"""Removing lines that many documents share, with levelled sorted runs.

The counts of line keys live in sorted runs, as in a log-structured store.
Each batch of documents adds one run.  When a level holds enough runs they are
merged into one run of the next level, and keys that have reached the document
threshold move to the settled keys.  A new batch is anti-joined with the
settled keys first, so only undecided keys are counted again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.tables import ascii_lower, documents, kept_table

KEY = ["key1", "key2"]
_BLANKS = "\t\n\x0b\x0c\r "


def fingerprint(text: Column) -> Column:
    """``text`` as two independent 64-bit hashes in the fields of ``KEY``."""
    return F.struct(F.xxhash64(text).alias("key1"), F.xxhash64(F.lit(1), text).alias("key2"))


def line_keys(text: Column) -> Column:
    """The lines of ``text``, each without ASCII white space at both ends and with A-Z in lower case."""
    return F.transform(F.transform(F.split(text, "\n"), lambda line: F.trim(line, F.lit(_BLANKS))), ascii_lower)


class LineRuns:
    """Document counts per line key, kept in levels of sorted runs."""

    def __init__(self, min_docs: int, fanout: int = 2):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]
        self.settled: list[DataFrame] = []

    def add(self, counts: DataFrame) -> None:
        """Add a batch's counts ``key1, key2, n_docs``, one row per key."""
        for known in self.settled:
            counts = counts.join(known, KEY, "left_anti")
        self.levels[0].append(self._run(counts))
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = self._run(self._merged(self.levels[level]))
            self.settled.append(merged.where(F.col("n_docs") >= self.min_docs).select(*KEY))
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level], level = [], level + 1
            self.levels[level].append(merged.where(F.col("n_docs") < self.min_docs))

    def frequent(self) -> DataFrame:
        """``key1, key2`` of all keys found in at least ``min_docs`` documents."""
        runs = [run for level in self.levels for run in level]
        late = [self._merged(runs).where(F.col("n_docs") >= self.min_docs).select(*KEY)] if runs else []
        return reduce(DataFrame.union, self.settled + late).distinct()

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"))

    @staticmethod
    def _run(counts: DataFrame) -> DataFrame:
        return kept_table(counts.repartition(*KEY).sortWithinPartitions(*KEY), "line_runs")


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4,
                      text_col: str = "text") -> DataFrame:
    """``row, text, n_lines, n_dropped``: each document without the lines that many share.

    ``row`` is the whole input row, so its column names clash with nothing, and
    ``text`` the cleaned text.  Lines end at ``\\n``.  A line's key is the line
    without white space at its ends and with A-Z in lower case.  Keys of at
    least ``min_chars`` characters found in ``min_docs`` or more rows lose all
    their lines; a line repeated inside one row counts once.  A null or empty
    text is one empty line, and its cleaned text is empty.  A text that loses
    every line becomes empty.  Equal texts are counted together before
    anything is dealt out by key, so groups of copies cost one row.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    prints = keyed.select(fingerprint(F.col("text")).alias("doc"), F.transform(
        line_keys(F.col("text")), lambda key: F.when(F.length(key) >= min_chars, fingerprint(key))).alias("lines"))
    texts = kept_table(prints.groupBy("doc").agg(
        F.count(F.lit(1)).alias("n_docs"), F.first("lines").alias("lines")), "line_texts")

    runs = LineRuns(min_docs)
    for batch in range(batches):
        part = texts.where(F.pmod("doc.key1", F.lit(batches)) == batch)
        keys = part.select("n_docs", F.explode(F.array_distinct("lines")).alias("line")).where("line is not null")
        runs.add(keys.groupBy("line.key1", "line.key2").agg(F.sum("n_docs").alias("n_docs")))

    places = texts.select("doc", F.posexplode("lines").alias("place", "line")).select(
        "doc", "place", "line.key1", "line.key2")
    stay = places.join(runs.frequent(), KEY, "left_anti").groupBy("doc").agg(
        F.sort_array(F.collect_list("place")).alias("stay"))
    lines = F.col("lines")
    joined = keyed.withColumn("doc", fingerprint(F.col("text"))).join(stay, "doc", "left").withColumn(
        "lines", F.split("text", "\n"))
    kept = F.coalesce("stay", F.array().cast("array<int>"))
    return joined.select(
        "row",
        F.when(F.size(kept) == F.size(lines), F.col("text")).otherwise(
            F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(kept)).cast("long").alias("n_dropped"))


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_sha256`` after dropping lines that 10 documents share."""
    cleaned = drop_shared_lines(documents(spark, data_dir))
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
