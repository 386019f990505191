"""Removing word passages that occur more than once in the corpus.

A window is ``size`` consecutive words.  Of the short word runs inside a
window, the one with the smallest hash is its anchor, so equal windows have
equal anchors.  Neighbouring windows mostly share their anchor and form one
stretch, which makes about one row for ten words.

Anchors that occur once rule out all their windows.  If every occurrence of an
anchor has the same stretch, the whole stretch is repeated.  Only where
stretches differ, at the edges of a passage or of an edit, are single windows
counted.  All counts are grouped sums, so a passage in very many documents
never gathers in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.line_dedup import fingerprint
from textloom.llm.tables import documents, kept_table
from textloom.llm.words import Words, run_hashes, sliced_words

ANCHOR_WORDS = 12


class Stretches:
    """The runs of neighbouring windows with one anchor, over several texts."""

    def __init__(self, words: Words, size: int):
        run = min(ANCHOR_WORDS, size)
        self.size, self.hashes = size, words.hashes()
        counts = np.maximum(np.diff(words.first) - size + 1, 0)
        text = np.repeat(np.arange(len(counts)), counts)
        self.windows = np.arange(counts.sum()) + np.repeat(words.first[:-1] - np.cumsum(counts) + counts, counts)
        if not len(self.windows):
            self.first = self.last = self.text = self.anchor = self.windows
        else:
            at = np.arange(len(self.hashes) - run + 1)
            runs = run_hashes(self.hashes, at, at + run)
            low = np.lib.stride_tricks.sliding_window_view(runs, size - run + 1)
            anchor = self.windows + low[self.windows].argmin(1)
            new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))
            opens = np.flatnonzero(new)
            self.first, self.text = self.windows[opens], text[opens]
            self.last = self.windows[np.append(opens[1:], len(new)) - 1]
            self.anchor = runs[anchor[opens]]
        self.begin = np.searchsorted(self.text, np.arange(len(counts) + 1))


def _lists(begin: np.ndarray, *columns: np.ndarray, names: tuple[str, ...]) -> pa.Array:
    values = pa.StructArray.from_arrays([pa.array(c.view(np.int64)) for c in columns], list(names))
    return pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), values)


def _stretches(size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in sliced_words(batch["text"]):
                found = Stretches(words, size)
                whole = run_hashes(found.hashes, found.first, found.last + size)
                yield pa.RecordBatch.from_arrays(
                    [*[batch[c].slice(at, len(words.first) - 1) for c in ("row_id", "doc")],
                     _lists(found.begin, found.anchor, whole, names=("anchor", "stretch"))],
                    ["row_id", "doc", "stretches"])
    return find


def _windows(size: int):
    """Single windows of the stretches numbered in ``parts``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in sliced_words(batch["text"]):
                found, starts, owner = Stretches(words, size), [], []
                for i, parts in enumerate(batch["parts"].slice(at, len(words.first) - 1)):
                    for part in found.begin[i] + np.array(parts.as_py(), np.int64):
                        run = np.arange(found.first[part], found.last[part] + 1)
                        starts.append(run)
                        owner.append(np.full(len(run), i))
                if starts:
                    start, text = np.concatenate(starts), np.concatenate(owner)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc"].take(pa.array(at + text)), batch["copies"].take(pa.array(at + text)),
                         pa.array(start - words.first[text]),
                         pa.array(run_hashes(found.hashes, start, start + size).view(np.int64))],
                        ["doc", "copies", "start", "window"])
    return find


def _cleaned(size: int):
    """Each text without the words under its repeated stretches and windows."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed, totals = [], [], []
            for at, words in sliced_words(batch["text"]):
                n = len(words.first) - 1
                wholes, singles = batch["wholes"].slice(at, n), batch["starts"].slice(at, n)
                found = Stretches(words, size) if wholes.null_count < n else None
                for i in range(n):
                    a, b = words.first[i], words.first[i + 1]
                    own = batch["text"][at + i].as_py() or ""
                    pieces = own.encode().split()
                    edges = np.zeros(b - a + 1, np.int64)
                    if wholes[i].is_valid:
                        part = found.begin[i] + np.array(wholes[i].as_py(), np.int64)
                        np.add.at(edges, found.first[part] - a, 1)
                        np.add.at(edges, found.last[part] + size - a, -1)
                    if singles[i].is_valid:
                        start = np.array(singles[i].as_py(), np.int64)
                        np.add.at(edges, start, 1)
                        np.add.at(edges, start + size, -1)
                    stay = np.cumsum(edges[:-1]) == 0
                    texts.append(b" ".join(pieces if stay.all() else compress(pieces, stay.tolist())))
                    totals.append(b - a)
                    removed.append(len(stay) - int(stay.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["row_id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array([t.decode() for t in texts], pa.string()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())],
                ["doc_id", "n_words", "n_removed", "text", "kept_sha256"])
    return clean


def remove_repeated_passages(docs: DataFrame, size: int = 35, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, text, kept_sha256``: one row per input row.

    Every word is removed that lies in a window of ``size`` words whose words
    also start anywhere else, in the same text or another one.  Words are runs
    without ASCII white space and count as they are written; those that stay
    are joined by one space in ``text``.  Windows are judged on the input, so
    each copy of a passage goes, the first one too.  Texts with fewer words
    than ``size``, and null or empty ones, lose nothing.  Repeated rows are
    copies of each other; rows without an identifier take part like all
    others.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("row_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("doc", fingerprint(F.col("text")))
    doc_type = "doc struct<key1:long,key2:long>"
    found = kept_table(texts.mapInArrow(
        _stretches(size), f"row_id long, {doc_type}, stretches array<struct<anchor:long,stretch:long>>"), "stretches")
    distinct = kept_table(found.where(F.size("stretches") > 0).groupBy("doc").agg(
        F.count(F.lit(1)).alias("copies"), F.min("row_id").alias("first_id"),
        F.first("stretches").alias("stretches")), "distinct_texts")
    rows = distinct.select("doc", "copies", "first_id", F.posexplode("stretches").alias("part", "s")).select(
        "doc", "copies", "first_id", "part", "s.anchor", "s.stretch")
    shared = rows.groupBy("anchor").agg(
        F.sum("copies").alias("n"), F.min("stretch").alias("low"), F.max("stretch").alias("high")).where("n > 1")
    marked = kept_table(rows.join(shared, "anchor").groupBy("doc", "copies", "first_id").agg(
        F.collect_list(F.when(F.col("low") == F.col("high"), F.col("part"))).alias("wholes"),
        F.collect_list(F.when(F.col("low") != F.col("high"), F.col("part"))).alias("parts")), "repeated_stretches")

    mixed = marked.where(F.size("parts") > 0).select("doc", "copies", "first_id", "parts")
    once = texts.join(mixed, "doc").where(F.col("row_id").eqNullSafe(F.col("first_id")))
    windows = kept_table(once.select("doc", "text", "copies", "parts").mapInArrow(
        _windows(size), f"{doc_type}, copies long, start long, window long"), "windows")
    repeated = windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    starts = windows.join(repeated, "window").groupBy("doc").agg(F.collect_set("start").alias("starts"))
    cuts = marked.select("doc", "wholes").join(starts, "doc", "left")
    return texts.join(cuts, "doc", "left").select("row_id", "text", "wholes", "starts").mapInArrow(
        _cleaned(size), "doc_id long, n_words long, n_removed long, text string, kept_sha256 string")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` after removing passages of 35 words that repeat."""
    return remove_repeated_passages(documents(spark, data_dir)).select("doc_id", "n_words", "n_removed", "kept_sha256")
