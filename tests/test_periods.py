"""Distinct words of date ranges within the stated error; bursts against every possible choice of days."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from textloom.operators.bursts import burst_runs
from textloom.plans.corpus import Corpus
from textloom.plans.periods import daily_summaries, distinct_words_by_range, distinct_words_in, word_bursts
from textloom.plans.words import daily_word_counts


def best_days(counts, totals, rate):
    """The cheapest choice of burst days, by trying all."""
    best = None
    for chosen in itertools.product([0, 1], repeat=len(counts)):
        cost = 0.0
        for i, burst in enumerate(chosen):
            r = rate * (1 + burst)
            cost -= counts[i] * math.log(r) + (totals[i] - counts[i]) * math.log(1 - r)
            cost += math.log(len(counts)) * (burst and not (i and chosen[i - 1]))
        if best is None or (round(cost, 9), sum(chosen)) < best[:2]:
            best = round(cost, 9), sum(chosen), chosen
    return [i for i, burst in enumerate(best[2]) if burst]


def test_bursts_are_the_cheapest_choice():
    pick, found = random.Random(8), 0
    for _ in range(150):
        totals = [pick.randrange(20, 200) for _ in range(9)]
        counts = [min(t, pick.choice([0, 0, 1, 2, pick.randrange(30)])) for t in totals]
        rate = sum(counts) / sum(totals)
        if not 0 < rate < 0.5:
            continue
        at = [i for i, n in enumerate(counts) if n]
        runs = burst_runs(at, [counts[i] for i in at], np.append(0, np.cumsum(totals)), rate)
        assert [i for first, last, *_ in runs for i in range(first, last + 1)] == best_days(counts, totals, rate)
        for first, last, n, weight in runs:
            gain = sum(counts[i] * math.log(2) + (totals[i] - counts[i]) * math.log((1 - 2 * rate) / (1 - rate))
                       for i in range(first, last + 1))
            assert n == sum(counts[first:last + 1]) and weight == pytest.approx(gain) and weight >= math.log(9) - 1e-9
        found += len(runs)
    assert found > 50


def test_bursts_of_the_corpus(spark, sf001):
    uses = defaultdict(dict)
    for r in daily_word_counts(spark, sf001).collect():
        uses[r.word][r.day] = r.n
    days = sorted({day for days in uses.values() for day in days})
    rows = word_bursts(spark, sf001).collect()
    assert rows and len({(r.word, r.first_day) for r in rows}) == len(rows)
    for r in rows:
        assert r.n == sum(n for day, n in uses[r.word].items() if r.first_day <= day <= r.last_day)
        assert r.weight >= math.log(len(days)) - 1e-9 and not r.word.isdecimal()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_words_of_all_month_ranges(spark, request, folder):
    folder = request.getfixturevalue(folder)
    words = defaultdict(set)
    for r in daily_word_counts(spark, folder).collect():
        words[r.day].add(r.word)
    months = sorted({(day.year, day.month) for day in words})
    found = {((r.first_day.year, r.first_day.month), (r.last_day.year, r.last_day.month)): r
             for r in distinct_words_by_range(spark, folder).collect()}
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), r in found.items():
        exact = len(set().union(*(w for day, w in words.items() if a <= (day.year, day.month) <= b)))
        assert abs(r.n_words - exact) <= 0.05 * exact
        assert r.first_day.day == 1 and (r.last_day + dt.timedelta(days=1)).day == 1


def test_any_range_is_answered(spark, sf001):
    day = min(r.day for r in daily_word_counts(spark, sf001).select("day").distinct().collect())
    asked = spark.createDataFrame([(day, day), (day, day)], "first_day date, last_day date")
    exact = daily_word_counts(spark, sf001).where(f"day = DATE '{day}'").count()
    (found,) = distinct_words_in(daily_summaries(Corpus(spark, sf001)), asked).collect()
    assert abs(found.n_words - exact) <= 0.05 * exact
