"""Periods in which a word is used far more often than usual."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def burst_runs(days: Sequence[int], counts: Sequence[int], before: np.ndarray, rate: float) -> list[tuple[int, int, int, float]]:
    """``first, last, n, weight`` of the bursts in one word's days.

    ``days`` are the numbers of the days with occurrences, ``counts`` how many
    there are.  ``before[i]`` is the number of all words on the days before
    ``i``.  In a burst the word's rate is twice ``rate``.  A burst gains how
    much likelier it makes its days, and beginning one costs the logarithm of
    the number of days; the bursts found have the largest total, with as few
    days as possible.  Days without the word only ever cost, so bursts begin
    and end on days that have it.
    """
    absent = math.log((1 - 2 * rate) / (1 - rate))  # for each other word of a burst
    entry = math.log(len(before) - 1)
    # Best (total, -burst days, runs) outside a burst and inside one, where the last run is still open.
    outside, inside = (0.0, 0, ()), None
    last = None
    for day, n in zip(days, counts, strict=True):
        gain = n * math.log(2) + (before[day + 1] - before[day] - n) * absent
        choices = [(outside[0] - entry, outside[1], (*outside[2], (day, day, 0, 0.0)))]
        if inside:
            closed = max(outside, inside, key=lambda x: x[:2])
            choices[0] = (closed[0] - entry, closed[1], (*closed[2], (day, day, 0, 0.0)))
            gap = (before[day] - before[last + 1]) * absent
            first, _, total, weight = inside[2][-1]
            choices.append((inside[0] + gap, inside[1] - (day - last - 1), (*inside[2][:-1], (first, day, total, weight + gap))))
            outside = closed
        total, size, runs = max(choices, key=lambda x: x[:2])
        first, _, seen, weight = runs[-1]
        inside, last = (total + gain, size - 1, (*runs[:-1], (first, day, seen + n, weight + gain))), day
    return list(max(outside, inside or outside, key=lambda x: x[:2])[2])


def word_bursts(daily: DataFrame) -> DataFrame:
    """``word, first_day, last_day, n, weight`` for each burst of each word in ``daily`` (``day, word, n``).

    Words that make up half of all occurrences or more have none.  A word's
    days are brought together, as many as there are days at most; the day
    totals, one row a day, go to every task.
    """
    totals = daily.groupBy("day").agg(F.sum("n").alias("n")).orderBy("day").collect()
    days = [r.day for r in totals]
    number = {day: i for i, day in enumerate(days)}
    before = np.append(0, np.cumsum([r.n for r in totals], dtype=np.int64))
    schema = "word string, first_day date, last_day date, n long, weight double"

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, uses in zip(batch["word"], batch["uses"], strict=True):
                at, counts = [number[u["day"]] for u in uses], [int(u["n"]) for u in uses]
                for first, last, n, weight in burst_runs(at, counts, before, sum(counts) / int(before[-1])):
                    rows.append((word, days[first], days[last], n, float(weight)))
            yield pd.DataFrame(rows, columns=["word", "first_day", "last_day", "n", "weight"])

    words = daily.groupBy("word").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("day", "n"))).alias("uses"))
    # An occurrence gains the logarithm of 2 at most, so rarer words cannot pay for a burst.
    frequent = (F.col("n") * math.log(2) > math.log(max(len(days), 1))) & (2 * F.col("n") < int(before[-1]))
    return words.where(frequent).select("word", "uses").mapInPandas(find, schema)
