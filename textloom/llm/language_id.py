"""Language identification by cross-parsing.

For each language, a suffix automaton of a labelled sample holds every
substring of that sample.  A text is cut greedily into the longest phrases
found there.  The language whose sample needs the fewest phrases per character
is the closest one; this count estimates the cross-entropy of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.tables import documents

UNKNOWN = "und"
# Texts are parsed in stretches of this many characters, each of which starts a new phrase.
STRETCH = 256
_SLICE_CHARS = 1 << 20


def suffix_automaton(symbols: np.ndarray, n_symbols: int) -> np.ndarray:
    """Transitions ``[state, symbol]`` of the automaton of all substrings; -1 where none is."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols.tolist():
        new, p = len(steps), last
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.full((len(steps), n_symbols), -1, np.int32)
    for state, out in enumerate(steps):
        table[state, list(out)] = list(out.values())
    return table


@dataclass
class LanguageModel:
    """Automata by language over one alphabet; symbol 0 parts words, the last one is any other letter."""

    languages: list[str]
    symbol_of: np.ndarray
    tables: list[np.ndarray]

    def __getstate__(self) -> dict:
        """Only the transitions that exist travel to the workers; the full tables are many times larger."""
        known = [(len(t), np.maximum(t[0], 0), np.flatnonzero(t >= 0), t[t >= 0]) for t in self.tables]
        return self.__dict__ | {"tables": known}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.tables = []
        for n_states, starts, places, targets in state["tables"]:
            table = np.tile(~starts, (n_states, 1))
            table.flat[places] = targets
            self.tables.append(table)

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per language and text, the number of phrases; per text, the number of symbols."""
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        symbols = self.symbol_of[codes]
        repeated = np.zeros(len(symbols), bool)
        repeated[1:] = (symbols[1:] == 0) & (symbols[:-1] == 0) & (owner[1:] == owner[:-1])
        symbols, owner = symbols[~repeated], owner[~repeated]
        sizes = np.bincount(owner, minlength=len(texts))
        rows = -(-sizes // STRETCH)
        place = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        row = np.repeat(np.cumsum(rows) - rows, sizes) + place // STRETCH
        grid = np.full((STRETCH, int(rows.sum())), -1, np.int32)
        grid[place % STRETCH, row] = symbols
        text_of_row = np.repeat(np.arange(len(texts)), rows)
        lengths = (grid >= 0).sum(0)
        order = np.argsort(-lengths, kind="stable")
        grid, text_of_row = grid[:, order], text_of_row[order]
        used = (grid >= 0).sum(1)
        return np.stack([np.bincount(text_of_row, self._parse(t, grid, used), len(texts)) for t in self.tables]), sizes

    @staticmethod
    def _parse(table: np.ndarray, grid: np.ndarray, used: np.ndarray) -> np.ndarray:
        """Phrases of each column of ``grid``; rows are stepped through for all columns at once.

        ``table`` holds, where a phrase cannot go on, the complement of the
        state that a new phrase starts with.
        """
        flat, width = table.ravel(), table.shape[1]
        state, count = np.zeros(grid.shape[1], np.int32), np.ones(grid.shape[1], np.int32)
        for symbols, n in zip(grid, used, strict=True):
            if not n:
                break
            ahead = flat[state[:n] * width + symbols[:n]]
            ends = ahead >> 31
            count[:n] -= ends
            state[:n] = ahead ^ ends
        return count


def fit_languages(samples: dict[str, str]) -> LanguageModel:
    """Automata of one sample text per language."""
    letters = sorted({c for text in samples.values() for c in text.lower() if c.isalpha()})
    n_symbols = len(letters) + 2
    every = (chr(i) for i in range(0x110000))
    symbol_of = np.fromiter((n_symbols - 1 if c.isalpha() else 0 for c in every), np.int32, 0x110000)
    for i, c in enumerate(letters):
        for form in {c, c.upper(), c.title()}:
            if len(form) == 1:
                symbol_of[ord(form)] = i + 1
    tables = []
    for text in samples.values():
        codes = symbol_of[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
        table = suffix_automaton(codes, n_symbols)
        starts = np.maximum(table[0], 0)
        tables.append(np.where(table >= 0, table, ~starts))
    return LanguageModel(list(samples), symbol_of, tables)


def training_texts(docs: DataFrame, passages: int = 400, chars: int = 300) -> dict[str, str]:
    """A bounded sample per language: ``passages`` labelled passages of up to ``chars`` characters.

    Every labelled text is cut into passages from end to end, and each distinct
    passage is as likely to be drawn.  The draw depends on the passage alone,
    so reruns agree.  The bound holds for fitting only.
    """
    cut = docs.where("lang is not null and text is not null").select(
        "lang", F.explode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chars}}}"), F.lit(0))).alias("text")).select(
        "lang", "text", F.xxhash64("text").alias("draw"))
    known = cut.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n")).collect()
    share = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    limits = [(F.col("lang") == r.lang) & (share < 2 * passages / max(1, r.n)) for r in known]
    samples: dict[str, list[str]] = {}
    for row in cut.where(reduce(or_, limits, F.lit(False))).distinct().orderBy("lang", "draw", "text").toLocalIterator():
        some = samples.setdefault(row.lang, [])
        if len(some) < passages:
            some.append(row.text)
    return {lang: "\n".join(texts) for lang, texts in samples.items()}


def _identified(model: Broadcast):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            ends, at = np.cumsum([len(t) for t in texts]), 0
            while at < len(texts):
                done = ends[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(ends, done + _SLICE_CHARS, "right")))
                phrases, sizes = model.value.phrases(texts[at:to])
                ranked = np.sort(phrases, 0)
                second = ranked[1] if len(ranked) > 1 else np.maximum(sizes, ranked[0])
                best = np.array(model.value.languages, object)[phrases.argmin(0)]
                score = 1 - ranked[0] / np.maximum(second, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, to - at), batch["letters"].slice(at, to - at),
                     pa.array(best, pa.string()), pa.array(score)], ["doc_id", "letters", "lang", "score"])
                at = to
    return identify


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for each input row.

    ``score`` is the share of phrases that the best language saves over the
    second, from 0 to 1.  A text that is null or has no letter, and any text
    when no language was learnt, is ``und`` with score 0.  Ties go to the
    language first in order.  Repeated rows are judged each by itself; other
    columns play no part.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if not model.languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = rows.select("doc_id", "letters").schema.add("lang", "string").add("score", "double")
    found = rows.mapInArrow(_identified(shared), schema)
    return found.select("doc_id", F.when(F.col("letters"), F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("letters"), F.greatest("score", F.lit(0.0))).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of all documents.

    Documents whose hashed identifier is divisible by 5 are held out: their
    languages teach nothing.
    """
    docs = documents(spark, data_dir)
    model = fit_languages(training_texts(docs.where(~_held_out())))
    return identify_languages(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
