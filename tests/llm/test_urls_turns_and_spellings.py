"""Url verdicts, conversation trees and spelling variants on small tables made up for the tests."""

import hashlib
import math
import random
from collections import defaultdict

import pytest

from textloom.llm.conversation_tree import conversation_tree, conversation_turns
from textloom.llm.spelling_variants import near_words, spelling_variants
from textloom.llm.url_filter import RULES, judge_urls, likely_words, page_words, split_names

PAGES = "page_id long, url string, html string, host string, verdict int"


def _verdicts(spark, urls, rules=RULES, html=""):
    pages = spark.createDataFrame([(i, u, html, "x", 1) for i, u in enumerate(urls)], PAGES)
    found = judge_urls(pages, rules, page_words(pages)).collect()
    return {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}


def test_the_longest_rule_decides(spark):
    urls = ["https://Example.com/en/1?q=://", "http://www.EXAMPLE.com/en/", "http://a.www.example.com/en/x#y",
            "http://example.com/de", "http://myexample.com/en/", "x://shop.net/fr/1", "x://net/es/", "http://com",
            None, "", "no-scheme.com/en/", "http://shop.org/en?x", "http:///en/", "x://" + "long" * 3000 + ".org/a"]
    found = _verdicts(spark, urls)
    assert [found[i][:3] for i in range(13)] == [
        ("example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"),
        ("a.www.example.com", "/en/x", "www.example.com/en/"), ("example.com", "/de", "com/"),
        ("myexample.com", "/en/", "com/"), ("shop.net", "/fr/1", "net/fr/"), ("net", "/es/", "net/es/"),
        ("com", "", None), ("", "", None), ("", "", None), ("", "", None), ("shop.org", "/en", None), ("", "/en/", None)]
    assert [found[i][3] for i in range(7)] == ["block", "allow", "allow", "allow", "allow", "block", "block"]
    assert {v[3] for v in found.values()} == {"allow", "block"} and len(found) == len(urls)
    assert _verdicts(spark, []) == {}


def test_names_of_blocked_sites_count_elsewhere(spark):
    bad, good = ["casino", "poker", "bets"], ["garden", "school", "museum"]
    rules = [("block", f"{b}{w}.com/") for b in bad for w in ("best", "free")] + [("allow", "com/")]
    taught = [f"http://{x}{w}.com/{i}" for x in bad + good for w in ("best", "free") for i in range(5)]
    asked = [f"http://my{x}.org/" for x in bad + good]
    html = "<p class='x'>my best free casino poker bets garden school museum</p>"
    found = _verdicts(spark, taught + asked, rules, html)
    assert [found[len(taught) + i][3] for i in range(6)] == ["block"] * 3 + ["allow"] * 3


def test_names_are_cut_into_likely_words(spark):
    words = {"foot": 50, "bridge": 30, "foo": 2, "the": 900, "ab": 5}
    total = sum(words.values())
    vocabulary = spark.createDataFrame(list(words.items()), "word string, n long")
    names = ["footbridge", "thexqfoot", "x", "ab", "é" * 300, "thethe"]
    found = {r.name: r.words for r in split_names(spark.createDataFrame([(n,) for n in names], "name string"),
                                                 vocabulary).collect()}
    assert found == {"footbridge": ["foot", "bridge"], "thexqfoot": ["the", "xq", "foot"], "x": ["x"], "ab": ["ab"],
                     "é" * 300: ["é" * 300], "thethe": ["the", "the"]}

    def chance(parts):
        return -sum(math.log(words[p] / total if p in words else 10 / total / 10 ** len(p)) for p in parts)

    pick = random.Random(3)
    for _ in range(50):  # every way of cutting a short name
        name = "".join(pick.choice(["foot", "ab", "the", "o", "x"]) for _ in range(3))[:10]
        cuts = [[name[i:j] for i, j in zip((0, *c), (*c, len(name)), strict=True)]
                for m in range(1 << len(name) - 1) for c in [tuple(k + 1 for k in range(len(name)) if m >> k & 1)]]
        inside = [(i, len(w), n) for w, n in words.items() for i in range(len(name)) if name.startswith(w, i)]
        assert chance(likely_words(name, inside, total)) == pytest.approx(min(map(chance, cuts)))


def _tree(chats):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    out = []
    for node, of in members.items():
        under = [x for x in members if x[:len(node)] == node]
        leaves = [x for x in under if not any(y != x and y[:len(x)] == x for y in under)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in under if x)
        ids = ",".join(map(str, sorted(ends[node])))
        out.append((min(of), len(node), min(members[node[:-1]]) if node else None, len(of),
                    sum(len(x) == len(node) + 1 for x in under), len(leaves), saved, hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("rows_at_once", [1, 3, 10_000])
def test_conversation_tree(spark, rows_at_once):
    pick = random.Random(rows_at_once)
    chats = {c: tuple((pick.choice("ua"), " ".join("w" * pick.randrange(1, 3))) for _ in range(pick.randrange(6)))
             for c in range(-30, 170)}
    chats |= {c: (("u", "a very common chat"),) for c in (70_000, 70_001, 3_000_000)}
    chats[500] = tuple(("u", str(i)) for i in range(400))
    chats[501] = chats[500][:200] + (("", ""),)
    rows = [(c, i, r or None, t or None, "x") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    pick.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "u", "lost", "x")], "conv_id long, turn long, role string, text string, turns string")
    some = conversation_turns(table)
    silent = spark.createDataFrame([(c,) for c, turns in chats.items() if not turns], "conv_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_at_once)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = conversation_tree(some.unionByName(silent, allowMissingColumns=True)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((tuple(r) for r in found), key=str) == _tree(chats)
    assert conversation_tree(some.limit(0)).count() == 0


def test_turns_are_in_order(spark):
    rows = [(1, 2, "u", "b"), (1, None, "u", "a"), (1, 2, "u", "b"), (2, 0, "u", "a"), (2, 1, "u", "b"), (2, 1, "u", "b")]
    found = {r.conv_id: r.turns for r in conversation_turns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found[1] == found[2] and len(found[1]) == 3


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def test_near_words(spark):
    pick = random.Random(5)
    words = sorted({"".join(pick.choice("aбé𝔸") for _ in range(pick.randrange(2, 9))) for _ in range(400)})
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    found = sorted(tuple(sorted((r.word.word, r.other.word))) for r in near_words(table).collect())
    assert found == [(a, b) for i, a in enumerate(words) for b in words[i + 1:] if _near(a, b)]


def test_spelling_variants(spark):
    counts = {"because": 700, "becaus": 30, "becuse": 30, "becusse": 5, "becauxe": 141, "another": 9, "short": 99, "rarest": 4}
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1)]
    found = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string, n int")).collect()}
    assert found == {
        "because": (None, "because", 700, 3, None), "becaus": ("because", "because", 30, 1, 700),
        "becuse": ("because", "because", 30, 2, 700), "becusse": ("becuse", "because", 5, 1, 30),
        "becauxe": (None, "becauxe", 141, 1, None), "another": (None, "another", 9, 0, None)}
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
