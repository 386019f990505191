"""Jobs without an exact SQL statement, checked against brute force or stated bounds."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.oracle import run_sql
from textloom.functions.text import is_marker
from textloom.plans import  quality, words
from textloom.plans.corpus import CORPUS_SQL, Corpus


def test_approx_distinct_words_within_five_percent(spark, sf001):
    est = {(r.scope, r.lang): r.n_words for r in words.approx_distinct_words(spark, sf001).collect()}
    exact = words.word_counts_by_language(spark, sf001).groupBy("lang").agg(
        F.countDistinct("word").alias("n")).collect()
    total = words.word_counts(spark, sf001).count()
    assert abs(est[("all", None)] - total) <= 0.05 * total
    for r in exact:
        assert abs(est[("lang", r.lang)] - r.n) <= 0.05 * r.n


def test_heavy_hitters_bounds(spark, sf001):
    counts = {r.word: r.n for r in words.word_counts(spark, sf001).collect()}
    total = sum(counts.values())
    got = {r.word: r.n_est for r in words.approx_heavy_hitters(spark, sf001).collect()}
    for w, n in counts.items():
        if n >= 0.001 * total:
            assert w in got and abs(got[w] - n) <= 0.01 * n
        if n < 0.0009 * total:
            assert w not in got


def test_line_length_quantiles_rank_bounds(spark, sf001):
    lengths = sorted(len(r.line) for r in Corpus(spark, sf001).lines().collect())
    m = len(lengths)
    for r in words.approx_line_length_quantiles(spark, sf001).collect():
        lo, hi = max(0, math.floor((r.q - 0.01) * m)), min(m - 1, math.ceil((r.q + 0.01) * m))
        assert r.length in lengths[lo:hi + 1]


def test_sample_lines_is_reproducible_and_about_one_percent(spark, sf001):
    a = quality.sample_lines(spark, sf001)
    b = quality.sample_lines(spark, sf001)
    m = Corpus(spark, sf001).lines().count()
    n = a.count()
    assert abs(n - 0.01 * m) <= 4 * math.sqrt(m * 0.01 * 0.99)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.select("file_id", "line_idx").distinct().count() == n


def test_marker_gaps_match_brute_force(spark, sf001):
    import unicodedata

    sql = CORPUS_SQL + """,
    firsts AS (SELECT file_id, line_idx, toks[1] AS t FROM tokens
               WHERE file_id IN (SELECT file_id FROM labelled) AND len(toks) > 0)
    SELECT file_id, line_idx, t FROM firsts ORDER BY file_id, line_idx"""
    _, rows = run_sql(sql, sf001)
    want, prev = set(), {}
    for fid, idx, tok in rows:
        if not tok or not all(unicodedata.category(c) == "Nd" for c in tok):
            continue
        value = int("".join(str(unicodedata.digit(c)) for c in tok))
        if fid in prev and value <= prev[fid]:
            want.add((fid, idx, value, prev[fid]))
        prev[fid] = value
    got = {tuple(r) for r in quality.marker_sequence_gaps(spark, sf001).collect()}
    assert got == want


def _dense_pagerank(words_, edges, d=0.85):
    n = len(words_)
    pos = {w: i for i, w in enumerate(words_)}
    m = np.zeros((n, n))
    for a, b in edges:
        m[pos[b], pos[a]] = 1.0
    deg = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        share = np.where(deg > 0, r / np.where(deg > 0, deg, 1), 0)
        r = (1 - d) / n + d * (m @ share + r[deg == 0].sum() / n)
    return dict(zip(words_, r))
