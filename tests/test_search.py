"""Searches by spelling and by pattern against full scans; closest places against all runs."""

import random
import re

import pytest
from textloom.operators.vocabulary import words_matching, words_within


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(last[j] + (x != y), last[j + 1] + 1, row[-1] + 1))
    return row[-1]


def made_up_words(seed, n, longest):
    pick = random.Random(seed)
    return sorted({"".join(pick.choice("abé𝔸,") for _ in range(pick.randrange(1, longest))) for _ in range(n)})


def test_words_within_two_edits(spark):
    words = made_up_words(1, 250, 14) + ["long" * 200, "long" * 199 + "xong", "long" * 199]
    asked = made_up_words(2, 60, 14) + ["long" * 200]
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = words_within(spark.createDataFrame([(w,) for w in asked], "term string"), table).collect()
    wanted = [(a, w, d, i) for a in asked for i, w in enumerate(words)
              if abs(len(a) - len(w)) < 3 and (d := edit_distance(a, w)) <= 2]
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_words_matching_patterns(spark):
    words = made_up_words(3, 400, 9) + ["a*b", "a.b", "river", "a\\b"]
    pick = random.Random(4)
    patterns = {"".join(pick.choice("abé𝔸,**") for _ in range(pick.randrange(7))) for _ in range(200)}
    patterns |= {"*", "**", "", "riv*r", "r*v*r", "*a*b*a*", "a.b", "a\\*", "%", "_", "river*river", "no such*"}
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = words_matching(spark.createDataFrame([(p,) for p in patterns], "wanted string"), table).collect()
    wanted = [(p, w, i) for p in patterns for i, w in enumerate(words)
              if re.fullmatch(".*".join(map(re.escape, p.split("*"))), w, re.DOTALL)]
    assert sorted(map(tuple, found)) == sorted(wanted)
