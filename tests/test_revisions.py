"""Changes between revisions: smallest sets, and the new text from the old one."""

import random
from collections import defaultdict

import pytest

from tests.corpus_builder import T0, write_corpus
from textloom.operators import diff
from textloom.plans.revisions import revision_changes


def lcs_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(row[-1], last[j + 1]))
    return row[-1]


@pytest.mark.parametrize("table_bits", [1 << 28, 20])
def test_common_subsequence_is_longest(monkeypatch, table_bits):
    monkeypatch.setattr(diff, "TABLE_BITS", table_bits)
    pick = random.Random(table_bits)
    for _ in range(400):
        a, b = ([pick.randrange(pick.choice([2, 5, 30])) for _ in range(pick.randrange(25))] for _ in range(2))
        pairs = diff.common_subsequence(a, b)
        assert all(a[i] == b[j] for i, j in pairs) and len(pairs) == lcs_length(a, b)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:], strict=False))


def check(found, revisions):
    """``found`` turns each revision into the next one with as few rows as possible."""
    rows = defaultdict(lambda: ({}, {}))
    for r in found:
        side = rows[r.file_id, r.old_revision, r.new_revision][r.change == "added"]
        assert r.line_idx not in side
        side[r.line_idx] = r.line
    for file_id, texts in revisions.items():
        numbers = sorted(texts)
        for old, new in zip(numbers, numbers[1:], strict=False):
            removed, added = rows.pop((file_id, old, new), ({}, {}))
            a, b = texts[old], texts[new]
            assert all(a[i] == x for i, x in removed.items())
            kept, out = iter([x for i, x in enumerate(a) if i not in removed]), []
            while len(out) in added or (x := next(kept, None)) is not None:
                out.append(added[len(out)] if len(out) in added else x)
            assert out == b
            assert len(removed) + len(added) == len(a) + len(b) - 2 * lcs_length(a, b)
    assert not rows


def test_made_up_revisions(spark, tmp_path):
    """Long texts with moved, repeated, edited and blank lines, made up for the test."""
    pick = random.Random(7)

    def edited(lines, n):
        lines = list(lines)
        for _ in range(n):
            at = pick.randrange(len(lines) + 1)
            kind = pick.randrange(4)
            if kind == 0:
                lines[at:at] = [pick.choice(["", "new", f"line {pick.randrange(3000)}"])] * pick.randrange(1, 4)
            elif kind == 1:
                del lines[at:at + pick.randrange(1, 40)]
            else:
                moved = lines[at:at + pick.randrange(1, 200)]
                del lines[at:at + len(moved)]
                to = pick.randrange(len(lines) + 1)
                lines[to:to] = moved * (kind - 1)
        return lines

    base = [pick.choice(["", "", f"line {i}", f"line {i}", f"often {i % 50}"]) for i in range(2500)]
    revisions = {
        1: {1: base, 2: edited(base, 4), 3: edited(base, 30)},
        2: {1: ["a", "b"], 5: ["a", "b"]},
        3: {1: ["a", "b"], 2: []},
        4: {2: ["only"]},
        5: {1: base[:900], 2: base[1500:]},
        6: {1: ["", "x", ""], 2: ["", "", "x"], 3: ["X"]},
    }
    rows = [(f, r, i, line, T0) for f, texts in revisions.items() for r, lines in texts.items()
            for i, line in enumerate(lines)]
    folder = write_corpus(spark, str(tmp_path), {}, extra_rows=[*rows, *rows[::7], (3, 2, 0, None, T0)])
    check(revision_changes(spark, folder).collect(), revisions)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_corpus_revisions(spark, request, folder):
    from textloom.operators.lines import ingest_revision_lines
    from textloom.sources.tables import read_table

    folder = request.getfixturevalue(folder)
    rows = read_table(spark, folder, "file_lines")
    revisions = defaultdict(dict)
    for r in rows.select("file_id", "revision").distinct().collect():
        revisions[r.file_id][r.revision] = []
    several = {f: texts for f, texts in revisions.items() if len(texts) > 1}
    lines = ingest_revision_lines(rows).orderBy("file_id", "revision", "line_idx").collect()
    for r in lines:
        if r.file_id in several:
            several[r.file_id][r.revision].append(r.line)
    assert several
    check(revision_changes(spark, folder).collect(), several)
