"""Joined words against every way to cut them."""

import math
import random
import re
from collections import Counter

from textloom.operators.vocabulary import best_parts
from textloom.plans.corpus import Corpus
from textloom.plans.words import split_joined_words


def all_cuts(word, known):
    if not word:
        return [[]]
    return [[word[:i], *rest] for i in range(1, len(word) + 1) if word[:i] in known for rest in all_cuts(word[i:], known)]


def best_cut(word, known, total):
    cuts = all_cuts(word, known)
    if not cuts:
        return [word]
    costs = [sum(math.log(total / known[p]) for p in cut) for cut in cuts]
    good = [cut for cut, cost in zip(cuts, costs, strict=True) if cost <= min(costs) + 1e-9]
    return min(good, key=lambda cut: (len(cut), [-len(p) for p in cut]))


def test_best_parts():
    pick = random.Random(9)
    for _ in range(500):
        known = {"".join(pick.choice("ab") for _ in range(pick.randrange(1, 5))): pick.choice([1, 1, 10, 100]) for _ in range(8)}
        total = sum(known.values())
        word = "".join(pick.choice("ab") for _ in range(pick.randrange(1, 11)))
        found = [(i, len(w), n) for w, n in known.items() for i in range(len(word)) if word.startswith(w, i)]
        assert best_parts(word, found, total) == best_cut(word, known, total)


def test_joined_words_of_the_corpus(spark, sf001):
    known, joined = Counter(), set()
    for r in Corpus(spark, sf001).current_rows().where("line is not null").select("line").collect():
        for token in re.findall(r"\S+", r.line):
            pieces = [p for p in re.split(r"[^\w]+", token) if p]
            if len(pieces) == 1:
                known[pieces[0].lower()] += 1
            elif pieces:
                joined.add("".join(pieces).lower())
    found = {r.word: r.parts for r in split_joined_words(spark, sf001).collect()}
    total = sum(known.values())
    short = [w for w in joined if len(w) < 25]
    assert set(found) == joined and len(short) > 20
    for word in short:
        assert found[word] == best_cut(word, known, total)
    assert all("".join(parts) == word for word, parts in found.items())
