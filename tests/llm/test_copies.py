"""Exact copies, near copies, shared lines and repeated passages against plain Python."""

import re
from collections import Counter, defaultdict

from textloom.llm.exact_dedup import exact_duplicates
from textloom.llm.line_dedup import drop_shared_lines
from textloom.llm.minhash_dedup import near_duplicates
from textloom.llm.substring_dedup import remove_repeated_passages

from .texts import lower, ordered, prose, rows, sha, table, words


def test_exact_duplicates(spark):
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows()]
    groups = defaultdict(list)
    for r, text in zip(rows(), norm, strict=True):
        groups[text].append(r[0])
    low = {t: min((i for i in g if i is not None), default=None) for t, g in groups.items()}
    expected = [(r[0], low[t], len(groups[t]), r[0] == low[t], sha(t)) for r, t in zip(rows(), norm, strict=True)]
    assert ordered(exact_duplicates(table(spark)).collect()) == ordered(expected)
    assert exact_duplicates(table(spark, [])).count() == 0


def test_a_group_of_copies_over_many_partitions(spark):
    data = [(i, "the same text", None, None, 0, None, None, None) for i in range(500)]
    found = exact_duplicates(table(spark, data)).collect()
    assert {(r.keep_id, r.group_size) for r in found} == {(0, 500)} and sum(r.kept for r in found) == 1


def test_shared_lines(spark):
    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    docs = Counter(k for r in rows() for k in {key(x) for x in (r[1] or "").split("\n")})
    expected = []
    for r in rows():
        lines = (r[1] or "").split("\n")
        stay = [x for x in lines if not key(x) or docs[key(x)] < 10]
        expected.append((r[0], "\n".join(stay), len(lines), len(lines) - len(stay)))
    found = drop_shared_lines(table(spark)).select("row.doc_id", "text", "n_lines", "n_dropped")
    assert ordered(found.collect()) == ordered(expected)
    assert drop_shared_lines(table(spark, [])).count() == 0


def test_repeated_passages(spark):
    size, seen = 35, Counter()
    for r in rows():
        w = words(r[1])
        seen.update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    expected = []
    for r in rows():
        w = words(r[1])
        gone = {k for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for k in range(i, i + size)}
        stay = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected.append((r[0], len(w), len(gone), stay, sha(stay)))
    assert ordered(remove_repeated_passages(table(spark)).collect()) == ordered(expected)
    assert remove_repeated_passages(table(spark, [])).count() == 0


def _components(data, percent=80):
    sets = []
    for r in data:
        w = words(lower(r[1]))
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    part = {r[0]: r[0] for r in data}
    links = [(a[0], b[0]) for i, a in enumerate(data) for j, b in enumerate(data[:i])
             if None not in (a[0], b[0]) and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(part[a], part[b])
            changed |= part[a] != low or part[b] != low
            part[a] = part[b] = low
    return [(r[0], len(s), part[r[0]], True if r[0] is None else part[r[0]] == r[0])
            for r, s in zip(data, sets, strict=True)]


def test_near_duplicates(spark):
    chain, text = [], prose(50, 200).split()
    for i in range(30):  # each text is close to the next one only
        text[i * 6:i * 6 + 6] = [f"new{i}"] * 6
        chain.append((1000 + i, " ".join(text), None, None, 0, None, None, None))
    data = rows() + chain
    assert ordered(near_duplicates(table(spark, data)).collect()) == ordered(_components(data))
    assert near_duplicates(table(spark, [])).count() == 0


def test_near_duplicates_read_the_texts_twice(spark):
    """Once for their signatures and once for their full sets, however many turns the comparison takes."""
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    texts, text = [], prose(50, 200).split()
    for i in range(30):  # each text is close to the next one only
        text[i * 6:i * 6 + 6] = [f"new{i}"] * 6
        texts.append((i, " ".join(text)))
    docs = spark.createDataFrame(texts, "doc_id long, text string").mapInArrow(counted, "doc_id long, text string")
    near_duplicates(docs).collect()
    assert reads.value == 2 * len(texts)
